"""Keyed reconciliation against a brute-force model of sequential apply."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from feedloom.operators.reconcile import FLAGS, apply_alone_metrics, label_rows, next_table, replay


def fold(s):
    return s.rstrip(" ").lower()


def model_apply(table, records, full):
    """table: fold key -> [spelling, value]; returns (table, inserted, updated, deleted)."""
    table = {k: list(v) for k, v in table.items()}
    seen = set()
    ins = upd = 0
    for spelled, value in records:
        k = fold(spelled)
        seen.add(k)
        if k in table:
            if table[k][1] != value:
                upd += 1
            table[k][1] = value
        else:
            table[k] = [spelled, value]
            ins += 1
    dele = 0
    if full:
        for k in list(table):
            if k not in seen:
                del table[k]
                dele += 1
    return table, ins, upd, dele


def random_case(rng, base):
    s = "".join(c.upper() if rng.random() < 0.3 else c for c in base)
    return s + " " * rng.choice([0, 0, 1, 2])


def scenario(rng, n_keys=30, n_deliveries=6):
    keys = [f"id-{i}" for i in range(n_keys)]
    stored = {}
    for k in rng.sample(keys, n_keys // 2):
        stored[fold(k)] = [random_case(rng, k), rng.randint(0, 1)]
    deliveries = []
    for d in range(n_deliveries):
        chosen = rng.sample(keys, rng.randint(1, n_keys))
        recs = [(random_case(rng, k), rng.randint(0, 1)) for k in chosen]
        deliveries.append((1000 + d, d + 1, rng.random() < 0.4, recs))
    return stored, deliveries


def frames(spark, stored, deliveries):
    st = spark.createDataFrame([(s, v) for s, v in stored.values()], "id_1c string, it_ya tinyint")
    recs = spark.createDataFrame(
        [(d, s, v) for d, _, _, rs in deliveries for s, v in rs], "delivery_id long, id_1c string, it_ya tinyint"
    )
    applied = spark.createDataFrame([(d, seq, full) for d, seq, full, _ in deliveries], "delivery_id long, seq long, flag boolean")
    return st, recs, applied


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_replay_equals_sequential_model(spark, seed):
    rng = random.Random(seed)
    stored, deliveries = scenario(rng)
    table = stored
    expected_counts = {}
    for d, _, full, recs in deliveries:
        table, ins, upd, dele = model_apply(table, recs, full)
        expected_counts[d] = (ins, upd, dele)
    st, recs, applied = frames(spark, stored, deliveries)
    final, counts = replay(st, recs, applied, FLAGS)
    got = sorted((r.id_1c, r.it_ya) for r in final.collect())
    assert got == sorted((s, v) for s, v in table.values())
    got_counts = {r.delivery_id: (r.db_inserted, r.db_updated, r.db_deleted) for r in counts.collect()}
    assert got_counts == expected_counts


@pytest.mark.parametrize("seed", [5, 6])
def test_label_rows_and_alone_metrics(spark, seed):
    rng = random.Random(seed)
    stored, deliveries = scenario(rng)
    st, recs, applied = frames(spark, stored, deliveries)
    alone = {r.delivery_id: (r.db_inserted, r.db_updated, r.db_deleted) for r in apply_alone_metrics(st, recs, applied, FLAGS).collect()}
    for d, _, full, rs in deliveries:
        table, ins, upd, dele = model_apply(stored, rs, full)
        assert alone[d] == (ins, upd, dele)
        staged = recs.filter(F.col("delivery_id") == d)
        labelled = label_rows(st, staged, FLAGS, delete=full)
        got = sorted((r.id_1c, r.it_ya) for r in next_table(labelled, FLAGS).collect())
        assert got == sorted((s, v) for s, v in table.values())
        labels = [r.label for r in labelled.collect()]
        assert labels.count("insert") == ins and labels.count("update") == upd and labels.count("delete") == dele
