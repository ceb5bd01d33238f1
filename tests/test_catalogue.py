"""The fused catalogue steps agree with the step-by-step definitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedloom.functions.times import instant, local_clock
from feedloom.operators import catalogue as cat
from feedloom.plans.context import FeedData
from feedloom.plans.imports import stored_catalogue


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_fused_equals_steps(spark, sf01):
    data = FeedData(spark, sf01)
    stock = data.applied_in_order("stock")
    assert stock
    for v in stock[:3]:
        d = v["delivery_id"]
        feed = data.stock_feed().filter(F.col("delivery_id") == d)
        entries = data.stock_entries.filter(F.col("delivery_id") == d)
        c = stored_catalogue(data)
        as_of = local_clock(instant(v["arrival"]))
        for reset in (False, True):
            steps = cat.sync_stock(c, feed, entries, reset, as_of)
            fused = cat.fused_sync(c, feed, entries, reset, as_of)
            pcols = ["id", "id_1c", "sku_id", "price", "base_price", "min_price", "max_price", "count"]
            scols = ["id", "product_id", "id_1c", "price", "primary_price", "count", "available"]
            tcols = ["sku_id", "stock_id", "product_id", "count"]
            assert rows(fused.products, pcols) == rows(steps.products_final, pcols)
            assert rows(fused.skus, scols) == rows(steps.skus_final, scols)
            kept = fused.stocks.filter(~F.col("_pruned") & ~F.col("_deleted"))
            assert rows(kept, tcols) == rows(steps.stocks_final, tcols)
            m = cat.fused_metrics(fused.products, fused.skus, fused.stocks)
            assert m == cat.stock_metrics(steps)


def test_log_retention_boundary(spark):
    # Made-up log rows around a leap day.
    log = spark.createDataFrame(
        [(1, "2023-02-28 10:00:00"), (2, "2023-02-28 09:59:59"), (3, None), (4, "2024-02-29 10:00:00")],
        "product_id long, datetime string",
    ).select("product_id", F.col("datetime").cast("timestamp_ntz").alias("datetime"))
    as_of = F.lit("2024-02-29 10:00:00").cast("timestamp_ntz")
    kept = sorted(r.product_id for r in cat.retain_log(log, as_of).collect())
    assert kept == [1, 3, 4]
