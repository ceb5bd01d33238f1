"""Versions and retractions against a model that applies deliveries one by one."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from feedloom.operators.reconcile import FLAGS, PRICES
from feedloom.operators.versions import corrected, retraction, standing, versions
from feedloom.plans import jobs
from feedloom.plans.context import FeedData
from feedloom.plans.price_history import price_delivery_retraction, price_replay_history, price_table_at
from feedloom.plans.replay import replay_prices
from feedloom.sources.tables import read_table
from tests.test_reconcile import fold, frames, model_apply, scenario


def states(stored, deliveries, without=None):
    """The table before all deliveries and after each one."""
    out = [stored]
    for d, _, full, records in deliveries:
        out.append(out[-1] if d == without else model_apply(out[-1], records, full)[0])
    return [sorted((s, v) for s, v in table.values()) for table in out]


def table(df):
    return sorted(tuple(r) for r in df.select("id_1c", "it_ya").collect())


@pytest.mark.parametrize("seed", range(4))
def test_versions_are_all_states_of_the_table(spark, seed):
    stored, deliveries = scenario(random.Random(seed), n_keys=25, n_deliveries=7)
    st, records, applied = frames(spark, stored, deliveries)
    past = versions(st, records, applied, FLAGS).cache()
    for at, expected in enumerate(states(stored, deliveries)):
        assert table(past.where(standing(at))) == expected
    by_key = {}
    for r in past.collect():
        by_key.setdefault(fold(r.id_1c), []).append(r)
    for rows in by_key.values():
        rows.sort(key=lambda r: r.from_seq)
        for a, b in zip(rows, rows[1:]):
            assert a.to_seq is not None and a.to_seq <= b.from_seq
            # Neighbours differ, or the row was gone in between or replaced.
            assert a.to_seq < b.from_seq or a.it_ya != b.it_ya
    past.unpersist()


@pytest.mark.parametrize("seed", range(3))
def test_retraction_gives_the_table_without_the_delivery(spark, seed):
    stored, deliveries = scenario(random.Random(10 + seed), n_keys=25, n_deliveries=6)
    st, records, applied = frames(spark, stored, deliveries)
    past = versions(st, records, applied, FLAGS).cache()
    for d, seq, _, _ in deliveries:
        changes = retraction(past, records, applied, FLAGS, seq).cache()
        target, current = states(stored, deliveries, without=d)[-1], states(stored, deliveries)[-1]
        assert table(corrected(past, changes, FLAGS)) == target
        now, then = ({fold(s): (s, v) for s, v in rows} for rows in (current, target))
        expected = [
            ("insert" if k not in now else "delete" if k not in then else "update", *(then.get(k) or now[k]))
            for k in now.keys() | then.keys()
            if now.get(k) != then.get(k)
        ]
        assert sorted(tuple(r) for r in changes.select("action", "id_1c", "it_ya").collect()) == sorted(expected)
        changes.unpersist()
    past.unpersist()


def rows(df):
    return sorted((tuple(r) for r in df.select(*PRICES.columns).collect()), key=repr)


def test_price_history_holds_the_stored_and_the_final_table(spark, sf01):
    history = price_replay_history(spark, sf01)
    final = rows(jobs.price_snapshot_replay(spark, sf01))
    assert rows(history.where("to_delivery is null")) == final
    assert rows(history.where("from_delivery is null")) == rows(read_table(spark, sf01, "warehouses")) == rows(price_table_at(history))
    assert rows(price_table_at(history, dt.datetime(2100, 1, 1))) == final
    # The first delivery applies to the stored table, as on its own.
    first = FeedData(spark, sf01).first_delivery("price")
    assert rows(price_table_at(history, delivery_id=first)) == rows(jobs.price_feed_import(spark, sf01))
    with pytest.raises(ValueError):
        price_table_at(history, delivery_id=-5)


def test_price_retraction_makes_the_table_without_the_delivery(spark, sf01):
    current = rows(jobs.price_snapshot_replay(spark, sf01))
    key = lambda r: (fold(r[0]), fold(r[1]))
    table = {key(r): r for r in current}
    changes = price_delivery_retraction(spark, sf01).collect()
    for r in changes:
        row = tuple(r)[2:]
        assert (r["action"] == "insert") == (key(row) not in table)
        if r["action"] == "delete":
            del table[key(row)]
        else:
            table[key(row)] = row
    data = FeedData(spark, sf01, feeds=("price",))
    first = data.first_delivery("price")
    others = [r["delivery_id"] for r in data.applied("price").collect() if r["delivery_id"] != first]
    without, _ = replay_prices(FeedData(spark, sf01, delivery_ids=others, feeds=("price",)))
    assert sorted(table.values(), key=repr) == rows(without)
    assert price_delivery_retraction(spark, sf01, delivery_id=-5).count() == 0
