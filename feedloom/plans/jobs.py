"""Ready-to-run jobs over a data folder: each takes ``(spark, base_dir)``.

``base_dir`` holds the input tables as ``<name>.parquet``. Jobs about "one
delivery" act on the earliest-arriving delivery of their feed unless a
``delivery_id`` is given; jobs that need a clock take ``as_of`` and default
to a time derived from the data, so reruns give the same answer. Jobs that
produce table states write them as committed snapshots under the session's
``spark.checkpoint.dir`` and return the frames read back from there.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.operators import catalogue as cat
from feedloom.operators import checks, ledger, validate as va
from feedloom.operators.deliveries import FLAG, PRICE, STOCK, UNKNOWN
from feedloom.operators.reconcile import FLAGS, PRICES, apply_alone_metrics
from feedloom.plans import imports as im
from feedloom.plans.context import FeedData
from feedloom.plans.inbox import latest_arrival, run_inbox
from feedloom.plans.replay import replay_flags, replay_prices, replay_stock
from feedloom.session import new_workspace
from feedloom.sources.snapshots import SnapshotStore


def _one(spark: SparkSession, base_dir: str, feed: str, delivery_id: int | None) -> tuple[FeedData, int | None]:
    if delivery_id is None:
        delivery_id = FeedData(spark, base_dir).first_delivery(feed)
    ids = [] if delivery_id is None else [delivery_id]
    return FeedData(spark, base_dir, ids, feeds=(feed,)), delivery_id


def _store(spark: SparkSession, job: str) -> SnapshotStore:
    return SnapshotStore(spark, new_workspace(spark, job))


# ---------------------------------------------------------------- imports


def price_feed_import(
    spark: SparkSession, base_dir: str, delivery_id: int | None = None, store: SnapshotStore | None = None
) -> DataFrame:
    """Next ``warehouses`` state after one price delivery (written, committed).

    With a ``store`` of earlier imports, the delivery applies to the table there.
    """
    data, d = _one(spark, base_dir, PRICE, delivery_id)
    return im.import_keyed(data, d, PRICE, store or _store(spark, "price_feed_import"))


def flag_feed_import(
    spark: SparkSession, base_dir: str, delivery_id: int | None = None, store: SnapshotStore | None = None
) -> DataFrame:
    """Next ``tbl_prod_dop`` state after one flag delivery (written, committed).

    With a ``store`` of earlier imports, the delivery applies to the table there.
    """
    data, d = _one(spark, base_dir, FLAG, delivery_id)
    return im.import_keyed(data, d, FLAG, store or _store(spark, "flag_feed_import"))


def stock_feed_import(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    """Apply one stock delivery to the catalogue, all tables or none.

    Returns the step metrics of the delivery as one row; the next catalogue
    tables, the movement log and the run history are written and committed
    together.
    """
    data, d = _one(spark, base_dir, STOCK, delivery_id)
    store = _store(spark, "stock_feed_import")
    run_time = im.arrival_time(data, d)
    v = data.verdict_of(d)
    applied = bool(v is not None and v["apply"])
    paths: dict[str, str] = {}
    counts: dict[str, int] = {}
    if applied:
        catalogue = im.stored_catalogue(data)
        as_of = im.local_time(run_time)
        paths, counts = im.apply_stock_delivery(data, d, catalogue, as_of, bool(v["flag"]), store)
        moved = store.read(paths.pop("movements"))
        log = im.finish_log(catalogue.log, [moved], as_of)
        paths["shop_product_stocks_log"] = store.write("shop_product_stocks_log", log)
    metrics = spark.createDataFrame([(d, {k: int(x) for k, x in counts.items()})], "delivery_id long, metrics map<string,bigint>")
    rejects = im.data_rejects(data).persist()
    report = im.delivery_report(data, d, metrics, run_time, rejects)
    paths["import_reports"] = store.write("import_reports", data.t.import_reports.unionByName(report))
    paths["rejects"] = store.write("rejects", rejects)
    store.commit(paths, label=f"stock:{d}")
    rejects.unpersist()
    if applied:
        return spark.createDataFrame([(d, *[counts[c] for c in _STOCK_METRIC_NAMES])], _STOCK_METRICS_SCHEMA)
    return spark.createDataFrame([], _STOCK_METRICS_SCHEMA)


_STOCK_METRIC_NAMES = (
    "products_updated", "skus_updated", "stocks_inserted", "stocks_changed", "stocks_upserted",
    "stocks_pruned", "products_reset", "skus_reset", "stocks_deleted",
)


_STOCK_METRICS_SCHEMA = (
    "delivery_id long, products_updated long, skus_updated long, stocks_inserted long, "
    "stocks_changed long, stocks_upserted long, stocks_pruned long, products_reset long, "
    "skus_reset long, stocks_deleted long"
)


# ------------------------------------------------------------ replays / inbox


def flag_snapshot_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final ``tbl_prod_dop`` after every flag delivery in arrival order."""
    data = FeedData(spark, base_dir, feeds=(FLAG,))
    final, _ = replay_flags(data)
    store = _store(spark, "flag_snapshot_replay")
    return store.write_and_commit({"tbl_prod_dop": final}, "flag replay")["tbl_prod_dop"]


def price_snapshot_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final ``warehouses`` after every price delivery in arrival order."""
    data = FeedData(spark, base_dir, feeds=(PRICE,))
    final, _ = replay_prices(data)
    store = _store(spark, "price_snapshot_replay")
    return store.write_and_commit({"warehouses": final}, "price replay")["warehouses"]


def stock_snapshot_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final catalogue after every stock delivery in arrival order; returns
    the final stock per SKU and warehouse (all four tables are committed)."""
    data = FeedData(spark, base_dir, feeds=(STOCK,))
    store = _store(spark, "stock_snapshot_replay")
    result = replay_stock(data, store, im.stored_catalogue(data))
    paths = dict(result.paths)
    if not paths:
        for name in ("shop_product", "shop_product_skus", "shop_product_stocks", "shop_product_stocks_log"):
            paths[name] = store.write(name, getattr(data.t, name))
    store.commit(paths, "stock replay")
    return store.read(paths["shop_product_stocks"])


def inbox_batch_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole inbox; return the ledger (one row per delivery)."""
    run = run_inbox(spark, base_dir, _store(spark, "inbox_batch_import"))
    return run.ledger


# ------------------------------------------------------------ scans, headers


def feed_reject_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    data = FeedData(spark, base_dir)
    store = _store(spark, "feed_reject_quarantine")
    return store.write_and_commit({"rejects": im.data_rejects(data)}, "rejects")["rejects"]


def xml_record_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line`` records of every well-formed raw XML file, attributes as text."""
    data = FeedData(spark, base_dir)
    from feedloom.sources.xml_scan import attr, xml_records

    return xml_records(data.scan).select(
        "file_id", "line_no", attr("id_1c").alias("id_1c"), attr("it_ya").alias("it_ya")
    )


def record_ordinal(spark: SparkSession, base_dir: str) -> DataFrame:
    data = FeedData(spark, base_dir)
    from feedloom.sources.xml_scan import xml_records

    return xml_records(data.scan).select(
        "file_id", F.col("line_no").alias("position"), va.error_line("line_no").alias("error_line")
    )


def xml_nested_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    data = FeedData(spark, base_dir)
    return va.explode_first_stocks(data.t.stock_feed_lines)


def feed_control_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    from feedloom.operators.deliveries import control_flags

    return control_flags(FeedData(spark, base_dir).facts)


def feed_export_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeedData(spark, base_dir).facts.select("file_id", "export_date")


def feed_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    from feedloom.operators.deliveries import route_files

    return route_files(FeedData(spark, base_dir).t.feed_files)


def feed_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    from feedloom.sources.xml_scan import xml_verdicts

    v = xml_verdicts(FeedData(spark, base_dir).scan)
    return v.select("file_id", "well_formed", F.when(~F.col("well_formed"), F.col("error")).alias("error"))


def delivery_shard_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    from feedloom.operators.deliveries import shard_consistency

    return shard_consistency(FeedData(spark, base_dir).t.feed_files)


def bulk_table_load(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    """Stage the valid records of one price delivery as a table (empty when
    the delivery fails); later steps read the written table."""
    data, d = _one(spark, base_dir, PRICE, delivery_id)
    v = data.verdict_of(d)
    staged = data.staged_prices().filter(F.col("delivery_id") == F.lit(d)).drop("delivery_id")
    failed = v is None or v["status"] == checks.FAILED
    if failed:
        staged = staged.limit(0)
    cols = ["product_id_1c", "stock_id_1c", "price", "edit_date", "load_price_date", "change_price_date", "it_rrc", "arch"]
    store = _store(spark, "bulk_table_load")
    return store.write_and_commit({"staged_prices": staged.select(*cols)}, f"stage:{d}")["staged_prices"]


# ------------------------------------------------------------ history


def run_history_read(spark: SparkSession, base_dir: str) -> DataFrame:
    from feedloom.sources.history import drop_empty_rows

    return drop_empty_rows(FeedData(spark, base_dir).t.import_reports)


def run_history_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the history as one JSON array file and read it back."""
    from feedloom.session import new_workspace
    from feedloom.sources.history import read_history, write_history_json

    history = FeedData(spark, base_dir).t.import_reports
    path = write_history_json(history, new_workspace(spark, "run_history_write"))
    return read_history(spark, path)


def _history_as_of(history: DataFrame):
    """Default retention time: the latest finish time in the history."""
    return history.agg(F.max(ledger.finished_instant("finished_at"))).first()[0]


def run_history_retention(spark: SparkSession, base_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    history = FeedData(spark, base_dir).t.import_reports
    as_of = as_of or _history_as_of(history)
    return ledger.retain_history(history, F.lit(as_of).cast("timestamp"))


def run_history_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """History plus one report per delivery of a known feed of this run."""
    run = run_inbox(spark, base_dir, _store(spark, "run_history_append"))
    return run.history


def stock_log_retention(
    spark: SparkSession, base_dir: str, as_of: _dt.datetime | None = None, store: SnapshotStore | None = None
) -> DataFrame:
    """The movement log without rows older than a year before ``as_of``
    (written by month, committed). With a ``store`` of an earlier run, the log there."""
    log = FeedData(spark, base_dir).t.shop_product_stocks_log
    return im.retain_log_parts(log, as_of, store or _store(spark, "stock_log_retention"))


# ------------------------------------------------------------ field parsers


def required_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    from feedloom.functions.parsing import required

    lines = FeedData(spark, base_dir).t.price_feed_lines
    return lines.select(
        "file_id", "line_no", required("product_id_1c").alias("product_code"), required("stock_id_1c").alias("stock_code")
    )


def normalize_booleans(spark: SparkSession, base_dir: str) -> DataFrame:
    from feedloom.functions.parsing import parse_bool

    lines = FeedData(spark, base_dir).t.price_feed_lines
    cols = []
    for c in ("it_rrc", "arch"):
        v, code = parse_bool(c)
        cols += [v.alias(c), code.alias(f"{c}_code")]
    return lines.select("file_id", "line_no", *cols)


def normalize_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    from feedloom.functions.parsing import parse_date

    lines = FeedData(spark, base_dir).t.price_feed_lines
    cols = []
    for c in va.PRICE_DATE_FIELDS:
        v, code = parse_date(c)
        cols += [v.alias(c), code.alias(f"{c}_code")]
    return lines.select("file_id", "line_no", *cols)


def normalize_decimals(spark: SparkSession, base_dir: str) -> DataFrame:
    from feedloom.functions.parsing import parse_decimal

    lines = FeedData(spark, base_dir).t.price_feed_lines
    v, code = parse_decimal("price", 2, 13)
    return lines.select("file_id", "line_no", v.alias("price"), code.alias("price_code"))


def default_zero_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    from feedloom.functions.parsing import first_amount

    lines = FeedData(spark, base_dir).t.stock_feed_lines
    p, pc = first_amount("price", 4, 11)
    q, qc = first_amount("total_quantity", 3, 12)
    return lines.select(
        "file_id", "line_no", p.alias("price"), pc.alias("price_code"), q.alias("total_quantity"), qc.alias("total_quantity_code")
    )


# ------------------------------------------------------------ validation


def validated_tables(records: DataFrame, output: list[str], store: SnapshotStore) -> dict[str, DataFrame]:
    """Write validated records, their rejects and, in the stock feed, the typed
    stock entries of valid records (``entries``) in one commit. Each record is
    parsed once."""
    kept = [*output, "stocks"] if "stocks" in records.columns else output
    written = store.read(store.write("validated", records.select(*kept)))
    errors = ["file_id", "error_line", "error_field", "error_code", "raw_value"]
    tables = {"rejects": written.filter(F.col("error_field").isNotNull()).select(*errors)}
    if "stocks" in kept:
        entries = va.stock_entries(written)
        tables["entries"] = entries.select("file_id", "line_no", "product_id_1c", "stock_id_1c", "quantity")
    return {"validated": written.select(*output)} | store.write_and_commit(tables, "validated")


def validate_flag_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    records = va.validate_flags(FeedData(spark, base_dir).flag_lines)
    return validated_tables(records, va.FLAG_OUTPUT, _store(spark, "validate_flag_feed"))["validated"]


def validate_price_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    records = va.validate_price(FeedData(spark, base_dir).t.price_feed_lines)
    return validated_tables(records, va.PRICE_OUTPUT, _store(spark, "validate_price_feed"))["validated"]


def validate_stock_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    records = va.validate_stock(FeedData(spark, base_dir).t.stock_feed_lines)
    return validated_tables(records, va.STOCK_OUTPUT, _store(spark, "validate_stock_feed"))["validated"]


def conform_to_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    data = FeedData(spark, base_dir)
    t = data.t
    with_records = (
        t.price_feed_lines.select("file_id").unionByName(t.stock_feed_lines.select("file_id")).distinct()
        .join(t.feed_files.select("file_id", "delivery_id"), "file_id")
        .select("delivery_id").distinct()
    )
    price = va.validate_price(t.price_feed_lines)
    p = price.select("file_id", va.price_violation(price).alias("violation"))
    s = va.validate_stock(t.stock_feed_lines).select("file_id", "violation")
    v = (
        p.unionByName(s)
        .join(t.feed_files.select("file_id", "delivery_id"), "file_id")
        .groupBy("delivery_id")
        .agg(F.count_if("violation").alias("violations"))
    )
    out = with_records.join(v, "delivery_id", "left")
    n = F.coalesce(F.col("violations"), F.lit(0)).cast("long")
    return out.select("delivery_id", n.alias("violations"), (n > 0).alias("fails"))


def empty_feed_guard(spark: SparkSession, base_dir: str) -> DataFrame:
    data = FeedData(spark, base_dir)
    v = data.verdicts.filter(F.col("feed") != F.lit(UNKNOWN))
    valid = F.col("readable_valid_records").cast("long")
    return v.select("delivery_id", "feed", valid.alias("valid_records"), (valid > 0).alias("apply"))


def duplicate_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    d = FeedData(spark, base_dir, feeds=(PRICE, STOCK)).duplicate_keys
    return d.select("delivery_id", "kind", "product_key", "stock_key", F.col("occurrences").cast("long"))


def key_match_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    from feedloom.functions.keys import fold

    t = FeedData(spark, base_dir).t
    recs = t.price_feed_lines.select(
        "file_id", "line_no", fold("product_id_1c").alias("k0"), fold("stock_id_1c").alias("k1")
    )
    stored = t.warehouses.select(
        "product_id_1c", "stock_id_1c", fold("product_id_1c").alias("k0"), fold("stock_id_1c").alias("k1")
    )
    return recs.join(stored, ["k0", "k1"]).select("file_id", "line_no", "product_id_1c", "stock_id_1c")


# ------------------------------------------------------------ one delivery: keyed


def _labelled(spark: SparkSession, base_dir: str, feed: str, delivery_id: int | None):
    data, d = _one(spark, base_dir, feed, delivery_id)
    result = im.price_import(data, d) if feed == PRICE else im.flag_import(data, d)
    return result


def flags_update_changed(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    r = _labelled(spark, base_dir, FLAG, delivery_id)
    return r.labelled.filter(F.col("label") == "update").select(
        "id_1c", F.col("old_it_ya").alias("old_it_ya"), F.col("it_ya").alias("new_it_ya")
    )


def flags_insert_new(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    r = _labelled(spark, base_dir, FLAG, delivery_id)
    return r.labelled.filter(F.col("label") == "insert").select("id_1c", "it_ya")


def flags_delete_missing(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    r = _labelled(spark, base_dir, FLAG, delivery_id)
    return r.labelled.filter(F.col("label") == "delete").select("id_1c", "it_ya")


def prices_update_changed(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    r = _labelled(spark, base_dir, PRICE, delivery_id)
    return r.labelled.filter(F.col("label") == "update").select(*PRICES.columns)


def prices_insert_new(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    r = _labelled(spark, base_dir, PRICE, delivery_id)
    return r.labelled.filter(F.col("label") == "insert").select(*PRICES.columns)


def prices_delete_missing(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    r = _labelled(spark, base_dir, PRICE, delivery_id)
    return r.labelled.filter(F.col("label") == "delete").select(*PRICES.columns)


def keyed_sync(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    r = _labelled(spark, base_dir, PRICE, delivery_id)
    return r.labelled.select("product_id_1c", "stock_id_1c", "label")


def sync_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of each flag or price delivery applied alone to the stored table."""
    data = FeedData(spark, base_dir)
    out = None
    for feed, spec, stored, staged in (
        (FLAG, FLAGS, data.t.tbl_prod_dop, data.staged_flags()),
        (PRICE, PRICES, data.t.warehouses, data.staged_prices()),
    ):
        applicable = data.verdicts.filter((F.col("feed") == F.lit(feed)) & F.col("apply"))
        m = apply_alone_metrics(stored, staged, applicable.select("delivery_id", "flag"), spec)
        out = m if out is None else out.unionByName(m)
    every = data.verdicts.filter(F.col("feed").isin(FLAG, PRICE)).select("delivery_id")
    return every.join(out, "delivery_id", "left").select(
        "delivery_id", *[F.col(c).cast("long").alias(c) for c in ("db_inserted", "db_updated", "db_deleted")]
    )


# ------------------------------------------------------------ one delivery: stock


PRODUCT_COLUMNS = ["id", "id_1c", "sku_id", "price", "base_price", "min_price", "max_price", "count"]
SKU_COLUMNS = ["id", "product_id", "id_1c", "price", "primary_price", "count", "available"]
STOCK_COLUMNS = ["sku_id", "stock_id", "product_id", "count"]


def _stock_sync(spark: SparkSession, base_dir: str, delivery_id: int | None):
    data, d = _one(spark, base_dir, STOCK, delivery_id)
    run_time = im.arrival_time(data, d)
    result = im.stock_import(data, d, im.stored_catalogue(data), im.local_time(run_time))
    return data, d, result


def product_price_update(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    data, d, r = _stock_sync(spark, base_dir, delivery_id)
    out = r.sync.products_priced if r.applied else data.t.shop_product
    return out.select(*PRODUCT_COLUMNS)


def sku_price_update(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    data, d, r = _stock_sync(spark, base_dir, delivery_id)
    out = r.sync.skus_priced if r.applied else data.t.shop_product_skus
    return out.select(*SKU_COLUMNS)


def stock_key_resolve(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    data, d, r = _stock_sync(spark, base_dir, delivery_id)
    if not r.applied:
        return spark.createDataFrame([], "sku_id long, stock_id long, product_id long, count decimal(15,3)")
    return r.sync.resolved.select(*STOCK_COLUMNS)


def stock_upsert(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    data, d, r = _stock_sync(spark, base_dir, delivery_id)
    out = r.sync.upserted if r.applied else data.t.shop_product_stocks
    return out.select(*STOCK_COLUMNS)


def stock_prune_scoped(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    data, d, r = _stock_sync(spark, base_dir, delivery_id)
    out = r.sync.pruned if r.applied else data.t.shop_product_stocks
    return out.select(*STOCK_COLUMNS)


def product_reset_missing(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    data, d, r = _stock_sync(spark, base_dir, delivery_id)
    out = r.sync.products_final if r.applied else data.t.shop_product
    return out.select(*PRODUCT_COLUMNS)


def sku_reset_missing(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    data, d, r = _stock_sync(spark, base_dir, delivery_id)
    out = r.sync.skus_final if r.applied else data.t.shop_product_skus
    return out.select(*SKU_COLUMNS)


def stock_delete_missing_products(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    data, d, r = _stock_sync(spark, base_dir, delivery_id)
    out = r.sync.stocks_final if r.applied else data.t.shop_product_stocks
    return out.select(*STOCK_COLUMNS)


def stock_movement_log(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    """Movement rows of one stock delivery, appended to the log snapshot."""
    data, d, r = _stock_sync(spark, base_dir, delivery_id)
    if not r.applied:
        return spark.createDataFrame([], data.t.shop_product_stocks_log.schema)
    store = _store(spark, "stock_movement_log")
    paths = {
        "movements": store.write("movements", r.sync.movements),
    }
    paths["shop_product_stocks_log"] = store.write(
        "shop_product_stocks_log", data.t.shop_product_stocks_log.unionByName(store.read(paths["movements"]))
    )
    store.commit(paths, f"movements:{d}")
    return store.read(paths["movements"])


def stock_sync_metrics(spark: SparkSession, base_dir: str, delivery_id: int | None = None) -> DataFrame:
    data, d, r = _stock_sync(spark, base_dir, delivery_id)
    if not r.applied:
        nulls = [(d,) + (None,) * 9]
        return spark.createDataFrame(nulls, _STOCK_METRICS_SCHEMA)
    m = cat.stock_metrics(r.sync)
    return spark.createDataFrame([(d, *[m[c] for c in _STOCK_METRIC_NAMES])], _STOCK_METRICS_SCHEMA)


# ------------------------------------------------------------ reports


def run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    data = FeedData(spark, base_dir)
    return ledger.run_reports(data.verdicts, im.data_rejects(data))


def file_disposition(spark: SparkSession, base_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    data = FeedData(spark, base_dir)
    as_of = as_of or latest_arrival(data)
    return ledger.dispositions(data.t.feed_files, data.verdicts, F.lit(as_of).cast("timestamp"))
