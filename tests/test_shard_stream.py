"""Deliveries split into raw XML files: seen in any order and across restarts, they
give what one batch run over the complete deliveries gives."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedloom.operators.deliveries import delivery_progress
from feedloom.schemas import TABLES
from feedloom.sources.snapshots import SnapshotStore
from feedloom.sources.tables import read_table
from feedloom.streaming.shards import ShardStream


def as_inbox(spark, base, folder):
    """The complete deliveries as whole files that arrive with their last part."""
    shards, manifest = (read_table(spark, base, name) for name in ("feed_shards", "feed_manifest"))
    complete = delivery_progress(manifest, shards).where("complete").select("delivery_id", "complete_at")
    files = shards.join(complete, "delivery_id").join(manifest, ["delivery_id", "file_id"], "left_semi")
    described = files.select(
        "file_id", "delivery_id", "file_name", F.col("complete_at").alias("received_at"), F.length("content").cast("long").alias("size_bytes"),
        F.lit(None).cast("string").alias("export_date"), F.lit(None).cast("string").alias("flag_text"),
    )
    tables = {"feed_files": described, "feed_xml": files.select("file_id", "content")}
    tables |= {name: spark.createDataFrame([], TABLES[name]) for name in ("price_feed_lines", "stock_feed_lines")}
    for name in TABLES:
        if name in tables:
            tables[name].write.parquet(f"{folder}/{name}.parquet")
        else:
            os.symlink(os.path.join(base, f"{name}.parquet"), f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_describing_files_moves_no_documents(spark, tmp_path):
    """The documents are made up for the test."""
    rows = [(1, 5, "a.xml", "<a/>"), (1, 5, "a.xml", "<a/>"), (2, 5, "b.xml", None)]
    files = spark.createDataFrame(rows, "file_id long, delivery_id long, file_name string, content string")
    stream = ShardStream(spark, str(tmp_path), SnapshotStore(spark, str(tmp_path)))
    found = stream._described(files.withColumn("received_at", F.current_timestamp()), "scan")
    assert sorted((r["file_id"], r["size_bytes"]) for r in found.collect()) == [(1, 4), (2, 0)]
    plan = found._jdf.queryExecution().sparkPlan().toString().splitlines()
    merged = next(i for i, step in enumerate(plan) if "Aggregate" in step)
    assert "content" not in "".join(plan[: merged + 1])
