"""Streaming jobs over a data folder, run to the end of the available input.

Each run takes a fresh workspace (snapshots and checkpoint) under the
session's ``spark.checkpoint.dir``; pass an existing workspace to
:mod:`feedloom.streaming` functions to resume a stopped stream instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators.deliveries import delivery_progress
from feedloom.session import new_workspace
from feedloom.sources.snapshots import SnapshotStore
from feedloom.sources.tables import read_table, stream_table
from feedloom.streaming.inbox import stream_inbox
from feedloom.streaming.shards import stream_shards
from feedloom.streaming.monitors import stream_movement_windows_from, stream_reject_counts_from


def _workspace(spark: SparkSession, job: str) -> tuple[SnapshotStore, str]:
    root = new_workspace(spark, job)
    return SnapshotStore(spark, f"{root}/tables"), f"{root}/checkpoint"


def inbox_stream_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger after streaming every delivered file through the inbox."""
    store, checkpoint = _workspace(spark, "inbox_stream_import")
    return stream_inbox(spark, base_dir, store, checkpoint)


def shard_stream_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger of the price and stock deliveries that arrive in files of raw XML."""
    store, checkpoint = _workspace(spark, "shard_stream_import")
    return stream_shards(spark, base_dir, store, checkpoint)


def stream_reject_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    store, checkpoint = _workspace(spark, "stream_reject_counts")
    return stream_reject_counts_from(spark, base_dir, store, checkpoint)


def stream_stock_movement_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    store, checkpoint = _workspace(spark, "stream_stock_movement_windows")
    return stream_movement_windows_from(spark, base_dir, store, checkpoint)


def delivery_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Announced against landed files per delivery, over both inboxes.

    The arrivals of each inbox stream into one table of landed files; its file
    sink keeps every arrival exactly once across restarts.
    """
    root = new_workspace(spark, "delivery_manifest")
    queries = [
        stream_table(spark, base_dir, inbox)
        .select("delivery_id", "file_id", "received_at")
        .writeStream.option("checkpointLocation", f"{root}/checkpoint/{inbox}")
        .trigger(availableNow=True)
        .start(f"{root}/landed/{inbox}", format="parquet")
        for inbox in ("feed_files", "feed_shards")
    ]
    for query in queries:
        query.awaitTermination()
    files, shards = (
        spark.read.schema("delivery_id long, file_id long, received_at timestamp").parquet(f"{root}/landed/{inbox}")
        for inbox in ("feed_files", "feed_shards")
    )
    return delivery_progress(read_table(spark, base_dir, "feed_manifest"), files.unionByName(shards))
