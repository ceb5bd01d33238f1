"""Open rejects against a model, and the tables validators write."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from feedloom.operators import validate as va
from feedloom.plans.context import FeedData
from feedloom.plans.jobs import validated_tables
from feedloom.plans.monitors import open_rejects as open_rejects_job
from feedloom.sources.snapshots import SnapshotStore
from feedloom.sources.tables import read_table


def model(records):
    """records: (feed, ids, at, delivery, error) with ``at`` as the order; one key at a time."""
    by_key = {}
    for feed, ids, at, delivery, error in records:
        if all(ids):
            by_key.setdefault((feed, *(i.rstrip(" ").lower() for i in ids)), []).append((at, delivery, error))
    out = []
    for key, found in by_key.items():
        found.sort(key=lambda r: r[0])
        streak = []
        for r in found:
            streak = [*streak, r] if r[2] else []
        if streak:
            feed, product, *stock = key
            out.append((feed, product, stock[0] if stock else None, streak[-1][1], *streak[-1][2], len(streak), streak[0][0][0]))
    return sorted(out, key=repr)


def found(df):
    epoch = F.unix_micros("since").alias("since")
    return sorted((tuple(r) for r in df.withColumn("since", epoch).collect()), key=repr)


def test_open_rejects_of_the_inbox(spark, sf001):
    data = FeedData(spark, sf001)
    moment = {r[0]: r[1] for r in data.deliveries.select("delivery_id", F.unix_micros("arrival")).collect()}
    records = []
    for feed, v in data.validated().items():
        ids = {"flag": ["id_1c"], "price": ["product_id_1c", "stock_id_1c"], "stock": ["product_id_1c"]}[feed]
        for r in v.collect():
            error = (r.error_field, r.error_code, r.raw_value) if r.error_field else None
            at = (moment[r.delivery_id], r.delivery_id, r.file_id, r.line_no)
            records.append((feed, [r[c] for c in ids], at, r.delivery_id, error))
    result = found(open_rejects_job(spark, sf001))
    assert result == model(records) and result


def test_validators_write_rejects_and_stock_entries(spark, sf001, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    records = va.validate_stock(read_table(spark, sf001, "stock_feed_lines"))
    tables = validated_tables(records, va.STOCK_OUTPUT, store)
    every = tables["validated"].collect()
    errors = [(r.file_id, r.error_line, r.error_field, r.error_code, r.raw_value) for r in every if r.error_field]
    assert sorted(map(tuple, store.current("rejects").collect()), key=repr) == sorted(errors, key=repr) and errors
    entries = store.current("entries")
    assert dict(entries.dtypes)["quantity"] == "decimal(15,3)"
    per_record = {(r["file_id"], r["line_no"]): r["count"] for r in entries.groupBy("file_id", "line_no").count().collect()}
    assert per_record == {(r.file_id, r.line_no): r.stock_rows for r in every if r.stock_rows}
