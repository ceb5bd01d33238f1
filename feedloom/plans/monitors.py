"""Monitoring jobs over deliveries, prices, the catalogue and the history.

Each takes ``(spark, base_dir)``; parameters have data-derived defaults.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from feedloom.functions.keys import fold
from feedloom.operators import audits, ledger
from feedloom.operators.deliveries import PRICE, STOCK
from feedloom.plans.context import FeedData

# ------------------------------------------------------------ deliveries


def late_delivery_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.late_deliveries(FeedData(spark, base_dir).deliveries)


def open_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records still wrong in the latest export that carried them, with their age."""
    data = FeedData(spark, base_dir)
    return ledger.open_rejects(data.validated(), data.facts, data.deliveries)


def export_gap_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.export_gaps(FeedData(spark, base_dir).deliveries)


def feed_volume_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    t = FeedData(spark, base_dir).t
    return audits.feed_volume_by_day(t.feed_files, t.price_feed_lines, t.stock_feed_lines)


def _sequences(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Records with their delivery and ``run``, which is how often the line numbers of
    the delivery's files started again before. Run and line number give a record's
    place, so deliveries hold the same sequence if they hold the same records in the
    same runs. Only a few numbers per file are needed, and no record moves."""
    ends = lines.groupBy("file_id").agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    order = Window.partitionBy("delivery_id").orderBy("file_id")
    again = (F.col("first") <= F.lag("last").over(order)).cast("int")
    runs = files.select("file_id", "delivery_id").join(ends, "file_id").select("file_id", "delivery_id", again.alias("again"))
    runs = runs.select("file_id", "delivery_id", F.coalesce(F.sum("again").over(order), F.lit(0)).alias("run"))
    return lines.join(F.broadcast(runs), "file_id").drop("file_id")


def resent(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Deliveries that repeat an earlier one. Fingerprints are added up where the
    records are; only deliveries with equal ones are compared record by record."""
    rec = _sequences(lines, files)
    record = [c for c in rec.columns if c != "delivery_id"]
    body = F.to_json(F.struct(*record), {"ignoreNullFields": "false"})
    prints = [F.sum(F.xxhash64(*x).cast("decimal(38,0)")).alias(f"print{i}") for i, x in enumerate([("run", body), (body, "run")])]
    found = rec.groupBy("delivery_id").agg(F.count("*").alias("records"), *prints)
    found = found.join(files.groupBy("delivery_id").agg(F.min("received_at").alias("arrival")), "delivery_id")
    alike = Window.partitionBy("records", "print0", "print1")
    found = found.select(
        "delivery_id", "records", F.first("delivery_id").over(alike.orderBy("arrival", "delivery_id")).alias("same_as"), F.count("*").over(alike).alias("alike")
    ).where("alike > 1")

    # One shuffle brings the records of one place together; all else follows there.
    rows = rec.join(F.broadcast(found.select("delivery_id", "same_as")), "delivery_id").repartition("same_as", "run", "line_no")
    first = F.max(F.when(F.col("delivery_id") == F.col("same_as"), F.col("n"))).over(Window.partitionBy("same_as", *record))
    same = rows.groupBy("same_as", "delivery_id", *record).agg(F.count("*").alias("n")).withColumn("first", first).where("n = first")
    matched = same.groupBy("delivery_id").agg(F.sum("n").alias("matched"))
    return found.join(matched, "delivery_id").where("matched = records and delivery_id != same_as").select("delivery_id", "same_as", "records")


def resent_delivery_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price or stock deliveries repeating an earlier delivery's records."""
    t = FeedData(spark, base_dir).t
    return resent(t.price_feed_lines, t.feed_files).unionByName(resent(t.stock_feed_lines, t.feed_files))


# ------------------------------------------------------------ prices


def reject_caused_deletions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored price rows a full snapshot deletes only because their record
    in it was rejected (each delivery applied alone to the stored table)."""
    data = FeedData(spark, base_dir)
    full = data.verdicts.filter((F.col("feed") == PRICE) & F.col("apply") & F.col("flag")).select("delivery_id")
    v = data.price_valid.join(full, "delivery_id", "left_semi").select(
        "delivery_id", "file_id", "line_no", "error_field", "error_line",
        fold("product_id_1c").alias("k0"), fold("stock_id_1c").alias("k1"),
    )
    valid_keys = v.filter(F.col("error_field").isNull()).select("delivery_id", "k0", "k1").distinct()
    rejected = (
        v.filter(F.col("error_field").isNotNull() & F.col("k0").isNotNull() & F.col("k1").isNotNull())
        .groupBy("delivery_id", "k0", "k1")
        .agg(F.min_by(F.struct("error_field", "error_line"), F.struct("file_id", "line_no")).alias("first"))
        .join(valid_keys, ["delivery_id", "k0", "k1"], "left_anti")
    )
    stored = data.t.warehouses.select(
        "product_id_1c", "stock_id_1c", fold("product_id_1c").alias("k0"), fold("stock_id_1c").alias("k1")
    )
    return rejected.join(stored, ["k0", "k1"]).select(
        "delivery_id", "product_id_1c", "stock_id_1c",
        F.col("first.error_field").alias("error_field"), F.col("first.error_line").alias("error_line"),
    )


def price_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price changes per key across applied price deliveries in arrival order."""
    data = FeedData(spark, base_dir)
    applied = data.applied(PRICE)
    recs = data.staged_prices(applied).join(applied.select("delivery_id", "seq"), "delivery_id").select(
        "delivery_id", "seq", fold("product_id_1c").alias("product_key"),
        fold("stock_id_1c").alias("stock_key"), "price",
    )
    w = Window.partitionBy("product_key", "stock_key").orderBy("seq")
    recs = recs.select("*", F.lag("price").over(w).alias("prev"), F.lag("seq").over(w).alias("prev_seq"))
    stored = data.t.warehouses.select(
        fold("product_id_1c").alias("product_key"), fold("stock_id_1c").alias("stock_key"),
        F.col("price").alias("stored_price"),
    )
    j = recs.join(stored, ["product_key", "stock_key"], "left")
    old = F.when(F.col("prev_seq").isNotNull(), F.col("prev")).otherwise(F.col("stored_price"))
    return j.select("delivery_id", "product_key", "stock_key", old.alias("old_price"), F.col("price").alias("new_price")).filter(
        F.col("old_price").isNull() | (F.col("old_price") != F.col("new_price"))
    )


def price_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    data = FeedData(spark, base_dir)
    v = data.price_valid
    ok = F.col("error_field").isNull()
    g = v.groupBy("delivery_id", fold("stock_id_1c").alias("stock_key")).agg(
        F.count("*").alias("records"),
        F.count_if(ok).alias("valid_records"),
        F.count_if(~ok).alias("rejected_records"),
        F.count_distinct(F.when(ok, fold("product_id_1c"))).alias("products"),
    )
    return g.select("delivery_id", "stock_key", *[F.col(c).cast("long").alias(c) for c in ("records", "valid_records", "rejected_records", "products")])


def price_jump_outliers(spark: SparkSession, base_dir: str, factor: float = 3.0) -> DataFrame:
    data = FeedData(spark, base_dir)
    v = data.price_valid.filter(F.col("error_field").isNull() & F.col("price").isNotNull()).select(
        "delivery_id", "file_id", "line_no", "price",
        fold("product_id_1c").alias("k0"), fold("stock_id_1c").alias("k1"),
    )
    stored = data.t.warehouses.filter(F.col("price") > 0).select(
        "product_id_1c", "stock_id_1c", F.col("price").alias("stored_price"),
        fold("product_id_1c").alias("k0"), fold("stock_id_1c").alias("k1"),
    )
    j = v.join(stored, ["k0", "k1"])
    p, s = F.col("price"), F.col("stored_price")
    f = F.lit(Decimal(str(factor)))  # exact, so that exactly ``factor`` times is no jump
    jump = (p <= 0) | (p > f * s) | (p * f < s)
    return j.filter(jump).select(
        "delivery_id", "file_id", "line_no", "product_id_1c", "stock_id_1c", "stored_price",
        F.col("price").alias("new_price"), (p.cast("double") / s.cast("double")).alias("ratio"),
    )


def approx_distinct_products_per_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ distinct counts (1% relative standard error)."""
    lines = FeedData(spark, base_dir).t.price_feed_lines
    return lines.filter(F.col("stock_id_1c").isNotNull()).groupBy(fold("stock_id_1c").alias("stock_key")).agg(
        F.approx_count_distinct(fold("product_id_1c"), 0.01).cast("double").alias("products_est")
    )


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per price delivery: exact count and approximate percentiles of valid prices."""
    data = FeedData(spark, base_dir)
    v = data.price_valid.filter(F.col("error_field").isNull() & F.col("price").isNotNull())
    v = v.join(data.deliveries.filter(F.col("feed") == PRICE).select("delivery_id"), "delivery_id", "left_semi")
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], 1000)
    g = v.groupBy("delivery_id").agg(F.count("*").alias("n"), q.alias("q"))
    return g.select(
        "delivery_id", "n",
        *[F.col("q")[i].cast("decimal(15,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_heavy_warehouses(spark: SparkSession, base_dir: str, threshold: float = 0.05) -> DataFrame:
    """Warehouses holding at least ``threshold`` of all price records.

    Counted exactly: partial aggregation already reduces each partition to
    one row per warehouse before the shuffle, so exact shares cost no more
    than a sketch here.
    """
    lines = FeedData(spark, base_dir).t.price_feed_lines
    total = lines.count()
    g = lines.filter(F.col("stock_id_1c").isNotNull()).groupBy(fold("stock_id_1c").alias("stock_key")).agg(
        F.count("*").alias("_n")
    )
    share = (F.col("_n") / F.lit(max(total, 1))).cast("double")
    return g.select("stock_key", share.alias("share_est")).filter(F.col("share_est") >= threshold)


# ------------------------------------------------------------ stock feed


def unresolved_feed_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    data = FeedData(spark, base_dir)
    t = data.t
    e = data.stock_entries
    p = t.shop_product.filter(F.col("id_1c").isNotNull()).select(fold("id_1c").alias("product_key")).distinct()
    s = t.shop_product_skus.filter(F.col("id_1c").isNotNull()).select(fold("id_1c").alias("product_key")).distinct()
    w = t.shop_stock.filter(F.col("id_1c").isNotNull()).select(fold("id_1c").alias("stock_key")).distinct()
    j = (
        e.join(p.select("product_key", F.lit(True).alias("_p")), "product_key", "left")
        .join(s.select("product_key", F.lit(True).alias("_s")), "product_key", "left")
        .join(w.select("stock_key", F.lit(True).alias("_w")), "stock_key", "left")
    )
    reason = (
        F.when(F.col("_p").isNull(), F.lit("product"))
        .when(F.col("_s").isNull(), F.lit("sku"))
        .when(F.col("_w").isNull(), F.lit("warehouse"))
    )
    return j.select("delivery_id", "file_id", "line_no", "stock_pos", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def feed_total_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    from feedloom.operators import validate as va

    data = FeedData(spark, base_dir)
    v = va.validate_stock(data.t.stock_feed_lines).filter(F.col("error_field").isNull())
    from feedloom.functions.parsing import strip

    def add(acc, e):
        q = strip(e.getField("quantity")).try_cast("decimal(25,3)")
        return (acc + F.coalesce(q, F.lit(0))).cast("decimal(25,3)")

    total = F.aggregate("kept", F.lit(0).cast("decimal(25,3)"), add)
    out = v.select("file_id", "line_no", "product_id_1c", "total_quantity", total.alias("stock_sum"))
    return out.filter(F.col("total_quantity").cast("decimal(25,3)") != F.col("stock_sum"))


# ------------------------------------------------------------ catalogue


def stock_totals_by_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    t = FeedData(spark, base_dir).t
    return audits.stock_totals_by_warehouse(t.shop_product_stocks, t.shop_stock)


def sku_availability_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = FeedData(spark, base_dir).t
    return audits.sku_availability_audit(t.shop_product_skus, t.shop_product)


def catalogue_integrity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = FeedData(spark, base_dir).t
    return audits.catalogue_integrity_audit(t.shop_product, t.shop_product_skus, t.shop_stock, t.shop_product_stocks)


def shared_external_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    t = FeedData(spark, base_dir).t
    return audits.shared_external_ids(t.shop_product, t.shop_product_skus)


def product_count_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    t = FeedData(spark, base_dir).t
    return audits.product_count_drift(t.shop_product, t.shop_product_stocks)


def product_price_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.product_price_spread(FeedData(spark, base_dir).t.warehouses)


def stock_movement_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.stock_movement_daily(FeedData(spark, base_dir).t.shop_product_stocks_log)


def top_moved_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.top_moved_products(FeedData(spark, base_dir).t.shop_product_stocks_log)


def stock_as_of(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Stock at a past moment; by default when the month of the last logged
    movement began."""
    t = FeedData(spark, base_dir).t
    if as_of is None:
        last = t.shop_product_stocks_log.agg(F.max("datetime").alias("last"))
        as_of = last.select(F.trunc(F.to_date("last"), "month").cast("string")).first()[0]
    return audits.stock_as_of(t.shop_product_stocks, t.shop_product_stocks_log, F.lit(as_of).cast("timestamp_ntz"))


# ------------------------------------------------------------ history


def run_history_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.run_history_summary(FeedData(spark, base_dir).t.import_reports)


def report_error_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.report_error_lines(FeedData(spark, base_dir).t.import_reports)
