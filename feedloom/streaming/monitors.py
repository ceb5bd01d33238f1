"""Continuous counts over streaming feed records and movement logs.

Both queries keep their running aggregates in Structured Streaming state,
with progress in a checkpoint folder: a stopped query restarted on the same
checkpoint resumes after the last committed micro-batch, so no row is
counted twice or skipped. Each micro-batch's complete result is written as
a new committed snapshot, and readers take the latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.functions.parsing import INVALID, MISSING
from feedloom.operators import validate as va
from feedloom.sources.snapshots import SnapshotStore
from feedloom.sources.tables import stream_table


def reject_counts(lines: DataFrame) -> DataFrame:
    """Records, valid and rejected (by code) per file of price records."""
    v = va.validate_price(lines)
    ok = F.col("error_field").isNull()
    return v.groupBy("file_id").agg(
        F.count("*").alias("records"),
        F.count_if(ok).alias("valid_records"),
        F.count_if(~ok).alias("rejected_records"),
        F.count_if(F.col("error_code") == MISSING).alias("missing"),
        F.count_if(F.col("error_code") == INVALID).alias("invalid"),
    )


def hourly_movements(log: DataFrame) -> DataFrame:
    """Movements and net change per warehouse and whole-hour window.

    No watermark: late rows must still count, so every window stays open;
    the state holds one row per (hour, warehouse), which grows with time
    span and warehouses, not with log volume.
    """
    w = F.window(F.col("datetime"), "1 hour")
    g = log.filter(F.col("datetime").isNotNull()).groupBy(w.alias("w"), "stock_id").agg(
        F.count("*").alias("movements"),
        F.coalesce(F.sum("diff_count"), F.lit(0)).cast("decimal(25,3)").alias("net"),
    )
    return g.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "stock_id", "movements", "net")


def run_complete_aggregate(
    stream: DataFrame, store: SnapshotStore, table: str, checkpoint: str, available_now: bool = True
) -> DataFrame | None:
    """Run a streaming aggregate to the end of its input (``availableNow``)
    and commit the complete result after each micro-batch; return the
    latest committed result."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        path = store.write(table, batch)
        store.commit({table: path}, label=f"{table}:batch:{batch_id}")

    writer = stream.writeStream.outputMode("complete").foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return store.current(table)


def stream_reject_counts_from(spark: SparkSession, base_dir: str, store: SnapshotStore, checkpoint: str) -> DataFrame | None:
    lines = stream_table(spark, base_dir, "price_feed_lines")
    return run_complete_aggregate(reject_counts(lines), store, "reject_counts", checkpoint)


def stream_movement_windows_from(spark: SparkSession, base_dir: str, store: SnapshotStore, checkpoint: str) -> DataFrame | None:
    log = stream_table(spark, base_dir, "shop_product_stocks_log")
    return run_complete_aggregate(hourly_movements(log), store, "movement_windows", checkpoint)
