"""Streams give the batch answer, also when stopped and restarted."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from feedloom.sources.snapshots import SnapshotStore
from feedloom.streaming.monitors import reject_counts, stream_reject_counts_from
from feedloom.sources.tables import read_table
from feedloom.schemas import TABLES


def inbox_copy(src: str, streamed: str) -> str:
    """A folder linking to ``src``'s tables, with ``streamed`` as an empty folder."""
    root = tempfile.mkdtemp(prefix="feedloom-inbox-")
    for name in TABLES:
        if name != streamed:
            os.symlink(os.path.join(src, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    os.mkdir(os.path.join(root, f"{streamed}.parquet"))
    return root


def land(src: str, root: str, name: str, part: int, rows) -> None:
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    pq.write_table(table.take(rows), os.path.join(root, f"{name}.parquet", f"part-{part}.parquet"))


def ledger_rows(df):
    return sorted(tuple(r) for r in df.collect())


def table_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reject_counts_stream_restart(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="feedloom-rejects-")
    root = inbox_copy(sf001, "price_feed_lines")
    n = pq.read_metadata(os.path.join(sf001, "price_feed_lines.parquet")).num_rows
    rows = list(range(n))
    store = SnapshotStore(spark, f"{scratch}/tables")
    checkpoint = f"{scratch}/checkpoint"
    land(sf001, root, "price_feed_lines", 0, rows[::2])
    stream_reject_counts_from(spark, root, store, checkpoint)
    land(sf001, root, "price_feed_lines", 1, rows[1::2])
    got = stream_reject_counts_from(spark, root, store, checkpoint)
    expected = reject_counts(read_table(spark, sf001, "price_feed_lines"))
    assert table_rows(got) == table_rows(expected)
    law = got.filter(
        (F.col("valid_records") + F.col("rejected_records") != F.col("records"))
        | (F.col("missing") + F.col("invalid") != F.col("rejected_records"))
    )
    assert law.count() == 0
