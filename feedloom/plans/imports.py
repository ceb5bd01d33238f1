"""One-delivery imports of the flag, price and stock feeds.

Each import validates the delivery, quarantines its rejects, checks it as a
whole (readable files, unique folded keys, values that fit the stored
columns), and - only when it passes and has valid records - computes the
next table state. Results are written as new snapshots and committed
together with the quarantine and the run report, so a failure anywhere
leaves the previous state current.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from feedloom.operators import catalogue as cat
from feedloom.functions.times import instant, local_clock
from feedloom.operators import ledger
from feedloom.operators.deliveries import FLAG, PRICE, STOCK
from feedloom.operators.reconcile import FLAGS, PRICES, KeyedTable, label_rows, next_table
from feedloom.plans.context import FeedData
from feedloom.schemas import TABLES
from feedloom.sources.parts import PART_ROWS, PartedTable, key_part, month_part
from feedloom.sources.snapshots import SnapshotStore


@dataclass
class KeyedImport:
    """Outcome of a flag or price delivery against a stored table."""

    delivery_id: int
    applied: bool
    flag: bool
    labelled: DataFrame  # every stored row and inserted record, labelled
    table: DataFrame  # next table state


def keyed_import(data: FeedData, delivery_id: int, feed: str, stored: DataFrame) -> KeyedImport:
    spec: KeyedTable = PRICES if feed == PRICE else FLAGS
    v = data.verdict_of(delivery_id)
    applied = bool(v is not None and v["apply"] and v["feed"] == feed)
    flag = bool(v is not None and v["flag"])
    if applied:
        staged = data.staged_prices() if feed == PRICE else data.staged_flags()
        staged = staged.filter(F.col("delivery_id") == F.lit(delivery_id))
        labelled = label_rows(stored, staged, spec, delete=flag)
    else:
        labelled = label_rows(stored, stored.limit(0), spec, delete=False)
    return KeyedImport(delivery_id, applied, flag, labelled, next_table(labelled, spec))


def price_import(data: FeedData, delivery_id: int) -> KeyedImport:
    return keyed_import(data, delivery_id, PRICE, data.t.warehouses)


def flag_import(data: FeedData, delivery_id: int) -> KeyedImport:
    return keyed_import(data, delivery_id, FLAG, data.t.tbl_prod_dop)


def keyed_metrics(result: KeyedImport) -> DataFrame:
    """``db_inserted``, ``db_updated``, ``db_deleted`` of an applied import,
    as a one-row metrics map (empty when nothing was applied)."""
    if not result.applied:
        return result.labelled.sparkSession.createDataFrame(
            [(result.delivery_id, {})], "delivery_id long, metrics map<string,bigint>"
        )
    c = result.labelled.agg(
        F.count_if(F.col("label") == "insert").alias("db_inserted"),
        F.count_if(F.col("label") == "update").alias("db_updated"),
        F.count_if(F.col("label") == "delete").alias("db_deleted"),
    )
    return c.select(
        F.lit(result.delivery_id).cast("long").alias("delivery_id"),
        F.create_map(
            *[x for k in ("db_inserted", "db_updated", "db_deleted") for x in (F.lit(k), F.col(k).cast("long"))]
        ).alias("metrics"),
    )


def delivery_report(
    data: FeedData, delivery_id: int, metrics: DataFrame, run_time: Column, rejects: DataFrame | None = None
) -> DataFrame:
    """The run-history row of one delivery."""
    rejects = data_rejects(data) if rejects is None else rejects
    reports = ledger.run_reports(data.verdicts.filter(F.col("delivery_id") == F.lit(delivery_id)), rejects)
    v = data.verdict_of(delivery_id)
    if v is not None and v["status"] == "failed":
        errors = failure_messages(data)
    else:
        errors = data.spark.createDataFrame([], "delivery_id long, error_message string")
    return ledger.history_rows(reports, metrics, errors, run_time, run_time)


def data_rejects(data: FeedData) -> DataFrame:
    return ledger.rejects(data.validated(), data.facts)


def failure_messages(data: FeedData) -> DataFrame:
    """A short message per failed delivery: parser error, repeated key or
    the number of values that do not fit."""
    first_bad = (
        data.facts.filter(~F.col("readable"))
        .groupBy("delivery_id")
        .agg(F.min_by(F.coalesce("xml_error", F.lit("empty file")), "file_id").alias("xml_msg"))
    )
    dup = data.duplicate_keys.groupBy("delivery_id").agg(
        F.min_by(F.concat_ws("/", "product_key", "stock_key"), F.struct("kind", "product_key", "stock_key")).alias("dup_key"),
        F.count("*").alias("dups"),
    )
    v = data.verdicts.filter(F.col("error_type").isNotNull()).join(first_bad, "delivery_id", "left").join(
        dup, "delivery_id", "left"
    )
    msg = (
        F.when(F.col("error_type") == "not_well_formed", F.col("xml_msg"))
        .when(
            F.col("error_type") == "duplicate_key",
            F.format_string("Duplicate entry '%s' (%d repeated keys)", F.col("dup_key"), F.col("dups")),
        )
        .otherwise(F.format_string("%d records hold values the stored columns cannot take", F.col("violations")))
    )
    return v.select("delivery_id", msg.alias("error_message"))


def arrival_time(data: FeedData, delivery_id: int) -> Column:
    """The delivery's arrival, used as the run time of a one-delivery import."""
    row = data.deliveries.filter(F.col("delivery_id") == F.lit(delivery_id)).select(F.unix_micros("arrival")).first()
    return instant(row[0] if row else None)


def local_time(ts: Column) -> Column:
    """Server-local wall time of an instant (the movement log's clock)."""
    return local_clock(ts)


def import_keyed(data: FeedData, delivery_id: int, feed: str, store: SnapshotStore) -> DataFrame:
    """Apply one flag or price delivery; write and commit the next table, the
    quarantine and the history together. Returns the next table.

    The store keeps the table in parts by the hash of its keys. The first import
    takes the stored table of the data folder and splits it. From then on, a
    partial delivery reads and writes only the parts that hold keys of its own,
    and a delivery that does not apply none; a full snapshot concerns all parts.
    """
    spec, name = (PRICES, "warehouses") if feed == PRICE else (FLAGS, "tbl_prod_dop")
    table = PartedTable(store, name, TABLES[name])
    folders = table.folders()
    kept: dict[str, str] = {}
    if folders:
        parts = int(next(iter(folders)).split("-")[0])
        v = data.verdict_of(delivery_id)
        touched = set()
        if v is not None and v["apply"] and v["feed"] == feed:
            staged = data.staged_prices() if feed == PRICE else data.staged_flags()
            own = staged.filter(F.col("delivery_id") == F.lit(delivery_id)).select(key_part(spec.keys, parts))
            touched = set(folders) if v["flag"] else {r[0] for r in own.distinct().collect()}
        kept = {part: folder for part, folder in folders.items() if part not in touched}
        stored = table.read({part: folder for part, folder in folders.items() if part in touched})
    else:
        stored = getattr(data.t, name) if folders is None else table.read({})
        parts = 1 + stored.count() // PART_ROWS
    history = store.current("import_reports")

    # The labelled rows and the rejects feed the table, the counts and the report.
    result = keyed_import(data, delivery_id, feed, stored)
    result.labelled = result.labelled.persist()
    rej = data_rejects(data).filter(F.col("delivery_id") == F.lit(delivery_id)).persist()
    try:
        folders, paths = table.write(next_table(result.labelled, spec), key_part(spec.keys, parts), kept)
        paths["rejects"] = store.write("rejects", rej)
        report = delivery_report(data, delivery_id, keyed_metrics(result), arrival_time(data, delivery_id), rej)
        history = data.t.import_reports if history is None else history
        paths["import_reports"] = store.write("import_reports", history.unionByName(report))
        store.commit(paths, label=f"{name}:{delivery_id}")
    finally:
        result.labelled.unpersist()
        rej.unpersist()
    return table.read(folders)


def retain_log_parts(log: DataFrame, as_of: _dt.datetime | None, store: SnapshotStore) -> DataFrame:
    """Drop movements older than a year before ``as_of`` (default: the latest
    movement) and commit the rest. Returns the log.

    The store keeps the log in parts by month; the first run takes ``log`` and
    splits it. Older months are dropped unread, and only the month of the limit is
    filtered and written again.
    """
    table = PartedTable(store, "shop_product_stocks_log", TABLES["shop_product_stocks_log"])
    month = month_part("datetime")
    folders = table.folders()
    if folders is None:
        folders, paths = table.write(log, month, {})
        store.commit(paths, "log by month")
    months = {int(part): part for part in folders if part != "none"}
    if not months:
        return table.read(folders)
    if as_of is None:
        latest = months[max(months)]
        as_of = table.read({latest: folders[latest]}).agg(F.max("datetime")).first()[0]
    limit = (as_of.year - 1) * 100 + as_of.month
    at_limit = {part: folders[part] for m, part in months.items() if m == limit}
    kept = {part: folder for part, folder in folders.items() if part == "none" or int(part) > limit}
    rows = cat.retain_log(table.read(at_limit), F.lit(as_of).cast("timestamp_ntz"))
    folders, paths = table.write(rows, month, kept)
    store.commit(paths, "log retention")
    return table.read(folders)


# ------------------------------------------------------------------ stock


@dataclass
class StockImport:
    delivery_id: int
    applied: bool
    reset: bool
    sync: cat.StockSync | None
    catalogue: cat.Catalogue


def stock_import(data: FeedData, delivery_id: int, catalogue: cat.Catalogue, as_of: Column) -> StockImport:
    v = data.verdict_of(delivery_id)
    applied = bool(v is not None and v["apply"] and v["feed"] == STOCK)
    reset = bool(v is not None and v["flag"])
    if not applied:
        return StockImport(delivery_id, False, reset, None, catalogue)
    feed = data.stock_feed().filter(F.col("delivery_id") == F.lit(delivery_id))
    entries = data.stock_entries.filter(F.col("delivery_id") == F.lit(delivery_id))
    sync = cat.sync_stock(catalogue, feed, entries, reset, as_of)
    return StockImport(delivery_id, True, reset, sync, catalogue)


def stored_catalogue(data: FeedData) -> cat.Catalogue:
    t = data.t
    return cat.Catalogue(t.shop_product, t.shop_product_skus, t.shop_stock, t.shop_product_stocks, t.shop_product_stocks_log)


STOCK_TABLE_COLUMNS = {
    "shop_product_stocks": ["sku_id", "stock_id", "product_id", "count"],
}


def apply_stock_delivery(
    data: FeedData, delivery_id: int, catalogue: cat.Catalogue, as_of: Column, reset: bool, store: SnapshotStore
) -> tuple[dict[str, str], dict[str, int]]:
    """Write the next catalogue tables of one applicable stock delivery.

    Uses the fused steps: the marked tables are persisted once, counted,
    and written without their markers. The delivery's movement rows are
    written on their own (``movements``); the log itself is appended and
    trimmed once per run by :func:`finish_log`, not rewritten per delivery.
    Returns the written (uncommitted) snapshot paths and the step counts.
    """
    feed = data.stock_feed().filter(F.col("delivery_id") == F.lit(delivery_id))
    entries = data.stock_entries.filter(F.col("delivery_id") == F.lit(delivery_id))
    fs = cat.fused_sync(catalogue, feed, entries, reset, as_of)
    marked = [fs.products.persist(), fs.skus.persist(), fs.stocks.persist()]
    try:
        metrics = cat.fused_metrics(*marked)
        products, skus, stocks = marked
        paths = {
            "shop_product": store.write("shop_product", products.drop("_k1", "_k6")),
            "shop_product_skus": store.write("shop_product_skus", skus.drop("_k2", "_k7")),
            "shop_product_stocks": store.write(
                "shop_product_stocks",
                stocks.filter(~F.col("_pruned") & ~F.col("_deleted")).select(*STOCK_TABLE_COLUMNS["shop_product_stocks"]),
            ),
            "movements": store.write("movements", fs.movements),
        }
    finally:
        for m in marked:
            m.unpersist()
    return paths, metrics


def finish_log(log: DataFrame, movements: list[DataFrame], last_as_of: Column) -> DataFrame:
    """The movement log after a run: stored rows plus every applied
    delivery's movements, trimmed to one year before the last run time.

    Run times never decrease along arrival order, so trimming once at the
    last run time removes exactly what trimming after each delivery would.
    """
    out = log
    for m in movements:
        out = out.unionByName(m)
    return cat.retain_log(out, last_as_of)
