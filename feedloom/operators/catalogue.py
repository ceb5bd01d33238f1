"""Stock feed propagation through the shop catalogue.

One stock delivery, already validated, sets product and SKU prices and
counts, upserts stock rows per SKU and warehouse, prunes stock rows the
delivery no longer lists and - when it is a full snapshot (``Reset``) -
zeroes or removes what it does not list. Steps run in the order

    product prices, SKU prices, resolve + upsert, prune,
    [reset: product reset, SKU reset, delete stocks of missing products]

and each step sees the previous steps' writes. All are joins on surrogate
ids or folded external ids; nothing is inserted into products, SKUs or
warehouses.

Inputs:
* ``feed``: valid stock records with ``product_key`` (folded id),
  ``price`` DECIMAL(15,4) and ``total_quantity`` DECIMAL(15,3);
* ``entries``: kept stock entries of valid records with ``product_key``,
  ``stock_key`` and ``quantity`` DECIMAL(15,3).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from feedloom.functions.keys import fold

PRODUCT_PRICE_COLUMNS = ("price", "base_price", "min_price", "max_price")
SKU_PRICE_COLUMNS = ("price", "primary_price")

# Type and description of stock movements written by an import.
MOVEMENT_TYPE = "import"
MOVEMENT_DESCRIPTION = "Update from XML"


def feed_keys(feed: DataFrame) -> DataFrame:
    return feed.select("product_key").distinct()


def product_keys(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), fold("id_1c").alias("pkey"))


# ------------------------------------------------------------- prices


def update_products(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Listed products take the feed price (all four) and total as count.

    Adds ``_changed``: whether the row's values actually changed.
    """
    f = feed.select(
        F.col("product_key").alias("_k"),
        F.col("price").alias("_price"),
        F.col("total_quantity").alias("_total"),
    )
    j = products.join(f, fold("id_1c") == F.col("_k"), "left")
    hit = F.col("_k").isNotNull()
    cols = []
    for c in products.columns:
        if c in PRODUCT_PRICE_COLUMNS:
            cols.append(F.when(hit, F.col("_price")).otherwise(F.col(c)).alias(c))
        elif c == "count":
            cols.append(F.when(hit, F.col("_total")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    changed = hit & (
        _any_differs([*PRODUCT_PRICE_COLUMNS], "_price") | ~F.col("count").eqNullSafe(F.col("_total"))
    )
    return j.select(*cols, changed.alias("_changed"))


def _any_differs(cols: list[str], new: str) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(c).eqNullSafe(F.col(new))
    return out


def update_skus(skus: DataFrame, products: DataFrame, feed: DataFrame) -> DataFrame:
    """SKUs whose own id is listed and whose parent exists take the feed
    price, total and ``available = 1``. Adds ``_changed``."""
    f = feed.select(
        F.col("product_key").alias("_k"),
        F.col("price").alias("_price"),
        F.col("total_quantity").alias("_total"),
    )
    parents = products.select(F.col("id").alias("_parent"))
    j = skus.join(f, fold("id_1c") == F.col("_k"), "left").join(
        parents, F.col("product_id") == F.col("_parent"), "left"
    )
    hit = F.col("_k").isNotNull() & F.col("_parent").isNotNull()
    cols = []
    for c in skus.columns:
        if c in SKU_PRICE_COLUMNS:
            cols.append(F.when(hit, F.col("_price")).otherwise(F.col(c)).alias(c))
        elif c == "count":
            cols.append(F.when(hit, F.col("_total")).otherwise(F.col(c)).alias(c))
        elif c == "available":
            cols.append(F.when(hit, F.lit(1).cast("tinyint")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    changed = hit & (
        _any_differs([*SKU_PRICE_COLUMNS], "_price")
        | ~F.col("count").eqNullSafe(F.col("_total"))
        | ~F.col("available").eqNullSafe(F.lit(1).cast("tinyint"))
    )
    return j.select(*cols, changed.alias("_changed"))


def reset_products(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Full snapshot: zero prices and count of products it does not list
    (a null id is never listed). Adds ``_changed``."""
    keys = feed_keys(feed).select(F.col("product_key").alias("_k"))
    j = products.join(keys, fold("id_1c") == F.col("_k"), "left")
    miss = F.col("_k").isNull()
    cols = []
    for c in products.columns:
        if c in PRODUCT_PRICE_COLUMNS:
            cols.append(F.when(miss, F.lit(0).cast("decimal(15,4)")).otherwise(F.col(c)).alias(c))
        elif c == "count":
            cols.append(F.when(miss, F.lit(0).cast("decimal(15,3)")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    j = j.select(
        "*",
        F.lit(0).cast("decimal(15,4)").alias("_z4"),
        F.lit(0).cast("decimal(15,3)").alias("_z3"),
    )
    changed = miss & (
        _any_differs([*PRODUCT_PRICE_COLUMNS], "_z4") | ~F.col("count").eqNullSafe(F.col("_z3"))
    )
    return j.select(*cols, changed.alias("_changed"))


def missing_products(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Ids of existing products a delivery does not list (null ids included)."""
    keys = feed_keys(feed).select(F.col("product_key").alias("_k"))
    return (
        products.join(keys, fold("id_1c") == F.col("_k"), "left_anti")
        .select(F.col("id").alias("product_id"))
    )


def reset_skus(skus: DataFrame, products: DataFrame, feed: DataFrame) -> DataFrame:
    """Full snapshot: zero prices and count of SKUs whose parent exists and
    is not listed; ``available`` is left alone. Adds ``_changed``."""
    miss = missing_products(products, feed).select(F.col("product_id").alias("_miss"))
    j = skus.join(miss, F.col("product_id") == F.col("_miss"), "left")
    hit = F.col("_miss").isNotNull()
    cols = []
    for c in skus.columns:
        if c in SKU_PRICE_COLUMNS:
            cols.append(F.when(hit, F.lit(0).cast("decimal(15,4)")).otherwise(F.col(c)).alias(c))
        elif c == "count":
            cols.append(F.when(hit, F.lit(0).cast("decimal(15,3)")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    zero4 = F.lit(0).cast("decimal(15,4)")
    changed = hit & (
        ~F.col("price").eqNullSafe(zero4)
        | ~F.col("primary_price").eqNullSafe(zero4)
        | ~F.col("count").eqNullSafe(F.lit(0).cast("decimal(15,3)"))
    )
    return j.select(*cols, changed.alias("_changed"))


# ------------------------------------------------------------- stocks


def resolve_stock_keys(
    entries: DataFrame, products: DataFrame, skus: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Map feed entries to (sku_id, stock_id, product_id, count).

    Product and SKU are matched to the entry's product key independently,
    so ids shared by several rows fan out; unmatched entries vanish. When a
    (sku_id, stock_id) repeats, the row with the lowest product_id stays.
    """
    p = products.select(F.col("id").alias("product_id"), fold("id_1c").alias("product_key"))
    s = skus.select(F.col("id").alias("sku_id"), fold("id_1c").alias("product_key"))
    w = warehouses.select(F.col("id").alias("stock_id"), fold("id_1c").alias("stock_key"))
    e = entries.select("product_key", "stock_key", "quantity")
    j = e.join(p, "product_key").join(s, "product_key").join(w, "stock_key")
    best = j.groupBy("sku_id", "stock_id").agg(
        F.min_by(F.struct("product_id", "quantity"), F.col("product_id")).alias("b")
    )
    return best.select(
        "sku_id",
        "stock_id",
        F.col("b.product_id").alias("product_id"),
        F.col("b.quantity").cast("decimal(15,3)").alias("count"),
    )


def upsert_stocks(stocks: DataFrame, resolved: DataFrame) -> DataFrame:
    """Resolved rows replace the count of existing (sku, stock) rows and are
    inserted otherwise; stored product ids are kept. Adds ``_op``:
    ``insert``, ``change`` or null."""
    s = stocks.alias("s")
    r = resolved.alias("r")
    j = s.join(
        r,
        (F.col("s.sku_id") == F.col("r.sku_id")) & (F.col("s.stock_id") == F.col("r.stock_id")),
        "full_outer",
    )
    has_s = F.col("s.sku_id").isNotNull()
    has_r = F.col("r.sku_id").isNotNull()
    op = F.when(~has_s, F.lit("insert")).when(
        has_r & ~F.col("s.count").eqNullSafe(F.col("r.count")), F.lit("change")
    )
    return j.select(
        F.coalesce("s.sku_id", "r.sku_id").alias("sku_id"),
        F.coalesce("s.stock_id", "r.stock_id").alias("stock_id"),
        F.when(has_s, F.col("s.product_id")).otherwise(F.col("r.product_id")).alias("product_id"),
        F.when(has_r, F.col("r.count")).otherwise(F.col("s.count")).alias("count"),
        op.alias("_op"),
    )


def prune_candidates(
    stocks: DataFrame, products: DataFrame, warehouses: DataFrame, feed: DataFrame, entries: DataFrame
) -> DataFrame:
    """(sku_id, stock_id) rows of listed products at known warehouses whose
    (product, warehouse) pair the delivery does not list."""
    keys = feed_keys(feed)
    p = product_keys(products).join(
        keys, F.col("pkey") == F.col("product_key"), "left_semi"
    )
    w = warehouses.filter(F.col("id_1c").isNotNull()).select(
        F.col("id").alias("stock_id"), fold("id_1c").alias("skey")
    )
    pairs = entries.select(F.col("product_key").alias("pkey"), F.col("stock_key").alias("skey"))
    cand = stocks.select("sku_id", "stock_id", "product_id").join(p, "product_id").join(w, "stock_id")
    return cand.join(pairs, ["pkey", "skey"], "left_anti").select("sku_id", "stock_id")


def drop_rows(stocks: DataFrame, rows: DataFrame) -> DataFrame:
    return stocks.join(rows, ["sku_id", "stock_id"], "left_anti")


def movement_log(
    entries: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    stocks_before: DataFrame,
    as_of: Column,
) -> DataFrame:
    """Before/after/difference where a fed quantity differs from the stored
    one (absent counts as 0), for each product's own SKU."""
    p = products.select(
        F.col("id").alias("product_id"), "sku_id", fold("id_1c").alias("product_key")
    )
    w = warehouses.select(
        F.col("id").alias("stock_id"), F.col("name").alias("stock_name"), fold("id_1c").alias("stock_key")
    )
    e = entries.select("product_key", "stock_key", "quantity")
    j = e.join(p, "product_key").join(w, "stock_key")
    before = stocks_before.select(
        "product_id", "sku_id", "stock_id", F.col("count").alias("before")
    )
    j = j.join(before, ["product_id", "sku_id", "stock_id"], "left")
    before_c = F.coalesce(F.col("before"), F.lit(0).cast("decimal(15,3)"))
    after_c = F.col("quantity").cast("decimal(15,3)")
    return j.filter(~before_c.eqNullSafe(after_c)).select(
        "product_id",
        "sku_id",
        "stock_id",
        "stock_name",
        before_c.cast("decimal(15,3)").alias("before_count"),
        after_c.alias("after_count"),
        (after_c - before_c).cast("decimal(15,3)").alias("diff_count"),
        F.lit(MOVEMENT_TYPE).alias("type"),
        F.lit(MOVEMENT_DESCRIPTION).alias("description"),
        as_of.cast("timestamp_ntz").alias("datetime"),
    )


def retain_log(log: DataFrame, as_of: Column) -> DataFrame:
    """Keep log rows not older than one calendar year before ``as_of``
    (the boundary and null times are kept; 29 February maps to 28 February)."""
    cutoff = _minus_year(as_of)
    return log.filter(F.col("datetime").isNull() | (F.col("datetime") >= cutoff))


def _minus_year(as_of: Column) -> Column:
    return (as_of.cast("timestamp_ntz") - F.expr("INTERVAL 1 YEAR")).cast("timestamp_ntz")


# ---------------------------------------------------------- one delivery


@dataclass
class Catalogue:
    products: DataFrame
    skus: DataFrame
    warehouses: DataFrame
    stocks: DataFrame
    log: DataFrame


@dataclass
class StockSync:
    """Next catalogue state of one delivery and its step outputs."""

    products_priced: DataFrame
    skus_priced: DataFrame
    resolved: DataFrame
    upserted: DataFrame
    pruned: DataFrame
    products_final: DataFrame
    skus_final: DataFrame
    stocks_final: DataFrame
    movements: DataFrame
    log_final: DataFrame
    pruned_rows: DataFrame
    deleted_rows: DataFrame


def sync_stock(cat: Catalogue, feed: DataFrame, entries: DataFrame, reset: bool, as_of: Column) -> StockSync:
    """All steps of one applicable stock delivery, in order."""
    products_priced = update_products(cat.products, feed)
    p1 = products_priced.drop("_changed")
    skus_priced = update_skus(cat.skus, p1, feed)
    s1 = skus_priced.drop("_changed")
    resolved = resolve_stock_keys(entries, p1, s1, cat.warehouses)
    upserted = upsert_stocks(cat.stocks, resolved)
    st1 = upserted.drop("_op")
    pruned_rows = prune_candidates(st1, p1, cat.warehouses, feed, entries)
    pruned = drop_rows(st1, pruned_rows)
    if reset:
        products_final = reset_products(p1, feed)
        skus_final = reset_skus(s1, p1, feed)
        miss = missing_products(p1, feed)
        deleted_rows = pruned.join(miss, "product_id", "left_semi").select("sku_id", "stock_id")
        stocks_final = drop_rows(pruned, deleted_rows)
    else:
        products_final = p1.select("*", F.lit(False).alias("_changed"))
        skus_final = s1.select("*", F.lit(False).alias("_changed"))
        deleted_rows = pruned.limit(0).select("sku_id", "stock_id")
        stocks_final = pruned
    movements = movement_log(entries, cat.products, cat.warehouses, cat.stocks, as_of)
    log_final = retain_log(cat.log.unionByName(movements), as_of)
    return StockSync(
        products_priced=products_priced,
        skus_priced=skus_priced,
        resolved=resolved,
        upserted=upserted,
        pruned=pruned,
        products_final=products_final,
        skus_final=skus_final,
        stocks_final=stocks_final,
        movements=movements,
        log_final=log_final,
        pruned_rows=pruned_rows,
        deleted_rows=deleted_rows,
    )


def _counts(parts: list[tuple[DataFrame, dict[str, Column]]]) -> dict[str, int]:
    """Named counts over several frames, gathered as (name, value) rows of
    one union and collected once (a handful of numbers)."""
    rows = None
    for df, exprs in parts:
        agg = df.agg(*[e.alias(n) for n, e in exprs.items()])
        kv = agg.select(
            F.inline(F.array(*[F.struct(F.lit(n).alias("k"), F.col(n).cast("long").alias("v")) for n in exprs]))
        )
        rows = kv if rows is None else rows.unionByName(kv)
    return {r["k"]: r["v"] for r in rows.collect()}


def stock_metrics(sync: StockSync) -> dict[str, int]:
    """Affected-row counts of each step."""
    c = _counts(
        [
            (sync.products_priced, {"products_updated": F.count_if("_changed")}),
            (sync.skus_priced, {"skus_updated": F.count_if("_changed")}),
            (
                sync.upserted,
                {
                    "stocks_inserted": F.count_if(F.col("_op") == "insert"),
                    "stocks_changed": F.count_if(F.col("_op") == "change"),
                },
            ),
            (sync.pruned_rows, {"stocks_pruned": F.count("*")}),
            (sync.products_final, {"products_reset": F.count_if("_changed")}),
            (sync.skus_final, {"skus_reset": F.count_if("_changed")}),
            (sync.deleted_rows, {"stocks_deleted": F.count("*")}),
        ]
    )
    return ordered_counts(c)


# Steps whose changed rows are counted.
STEP_COUNTS = (
    "products_updated", "skus_updated", "stocks_inserted", "stocks_changed", "stocks_pruned", "products_reset", "skus_reset", "stocks_deleted",
)


def ordered_counts(c: dict[str, int]) -> dict[str, int]:
    return {
        "products_updated": c["products_updated"],
        "skus_updated": c["skus_updated"],
        "stocks_inserted": c["stocks_inserted"],
        "stocks_changed": c["stocks_changed"],
        "stocks_upserted": c["stocks_inserted"] + 2 * c["stocks_changed"],
        "stocks_pruned": c["stocks_pruned"],
        "products_reset": c["products_reset"],
        "skus_reset": c["skus_reset"],
        "stocks_deleted": c["stocks_deleted"],
    }


# ------------------------------------------------ fused, for replays


@dataclass
class FusedSync:
    """One delivery's next catalogue with per-row change markers.

    ``products``: ``_k1`` (price step changed it), ``_k6`` (reset changed
    it); ``skus``: ``_k2``, ``_k7``; ``stocks``: every row after the upsert
    with ``_op`` (insert/change), ``_pruned`` and ``_deleted``. Each table
    takes one pass of joins instead of one pass per step; the step
    functions above remain the reference for each step on its own.
    """

    products: DataFrame
    skus: DataFrame
    stocks: DataFrame
    movements: DataFrame


def listed_products(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Every product with its folded id and whether the delivery lists it."""
    keys = feed_keys(feed).select(F.col("product_key").alias("_lk"), F.lit(True).alias("_listed"))
    p = products.select(F.col("id").alias("product_id"), fold("id_1c").alias("pkey"))
    return p.join(keys, F.col("pkey") == F.col("_lk"), "left").select(
        "product_id", "pkey", F.coalesce("_listed", F.lit(False)).alias("listed")
    )


def fused_products(products: DataFrame, feed: DataFrame, reset: bool) -> DataFrame:
    f = feed.select(
        F.col("product_key").alias("_k"), F.col("price").alias("_price"), F.col("total_quantity").alias("_total")
    )
    j = products.join(f, fold("id_1c") == F.col("_k"), "left")
    hit = F.col("_k").isNotNull()
    zero = reset
    z4, z3 = F.lit(0).cast("decimal(15,4)"), F.lit(0).cast("decimal(15,3)")
    cols, k1, k6 = [], F.lit(False), F.lit(False)
    for c in products.columns:
        if c in PRODUCT_PRICE_COLUMNS or c == "count":
            new = F.col("_price") if c != "count" else F.col("_total")
            z = z4 if c != "count" else z3
            k1 = k1 | (hit & ~F.col(c).eqNullSafe(new))
            if zero:
                k6 = k6 | (~hit & ~F.col(c).eqNullSafe(z))
                cols.append(F.when(hit, new).otherwise(z).alias(c))
            else:
                cols.append(F.when(hit, new).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols, k1.alias("_k1"), k6.alias("_k6"))


def fused_skus(skus: DataFrame, listed: DataFrame, feed: DataFrame, reset: bool) -> DataFrame:
    f = feed.select(
        F.col("product_key").alias("_k"), F.col("price").alias("_price"), F.col("total_quantity").alias("_total")
    )
    parents = listed.select(F.col("product_id").alias("_parent"), F.col("listed").alias("_parent_listed"))
    j = skus.join(f, fold("id_1c") == F.col("_k"), "left").join(
        parents, F.col("product_id") == F.col("_parent"), "left"
    )
    k2hit = F.col("_k").isNotNull() & F.col("_parent").isNotNull()
    k7hit = F.lit(reset) & F.col("_parent").isNotNull() & ~F.col("_parent_listed")
    one = F.lit(1).cast("tinyint")
    z4, z3 = F.lit(0).cast("decimal(15,4)"), F.lit(0).cast("decimal(15,3)")
    after2 = {
        "price": F.when(k2hit, F.col("_price")).otherwise(F.col("price")),
        "primary_price": F.when(k2hit, F.col("_price")).otherwise(F.col("primary_price")),
        "count": F.when(k2hit, F.col("_total")).otherwise(F.col("count")),
        "available": F.when(k2hit, one).otherwise(F.col("available")),
    }
    k2 = F.lit(False)
    for c, v in after2.items():
        k2 = k2 | (k2hit & ~F.col(c).eqNullSafe(v))
    k7 = k7hit & (
        ~after2["price"].eqNullSafe(z4) | ~after2["primary_price"].eqNullSafe(z4) | ~after2["count"].eqNullSafe(z3)
    )
    cols = []
    for c in skus.columns:
        if c in ("price", "primary_price"):
            cols.append(F.when(k7hit, z4).otherwise(after2[c]).alias(c))
        elif c == "count":
            cols.append(F.when(k7hit, z3).otherwise(after2[c]).alias(c))
        elif c == "available":
            cols.append(after2[c].alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols, k2.alias("_k2"), k7.alias("_k7"))


def fused_stocks(
    stocks: DataFrame,
    products: DataFrame,
    skus: DataFrame,
    warehouses: DataFrame,
    listed: DataFrame,
    entries: DataFrame,
    reset: bool,
) -> DataFrame:
    resolved = resolve_stock_keys(entries, products, skus, warehouses)
    up = upsert_stocks(stocks, resolved)
    w = warehouses.select(
        F.col("id").alias("_wid"), F.when(F.col("id_1c").isNotNull(), fold("id_1c")).alias("_skey"),
        F.col("id_1c").isNotNull().alias("_known"),
    )
    pairs = entries.select(
        F.col("product_key").alias("_pk"), F.col("stock_key").alias("_sk"), F.lit(True).alias("_in_feed")
    ).distinct()
    p = listed.select(F.col("product_id").alias("_pid"), F.col("pkey").alias("_pkey"), F.col("listed").alias("_listed"))
    j = (
        up.join(p, F.col("product_id") == F.col("_pid"), "left")
        .join(w, F.col("stock_id") == F.col("_wid"), "left")
        .join(pairs, (F.col("_pkey") == F.col("_pk")) & (F.col("_skey") == F.col("_sk")), "left")
    )
    pruned = (
        F.coalesce(F.col("_listed"), F.lit(False))
        & F.coalesce(F.col("_known"), F.lit(False))
        & F.col("_in_feed").isNull()
    )
    deleted = F.lit(reset) & F.col("_pid").isNotNull() & ~F.col("_listed") & ~pruned
    return j.select("sku_id", "stock_id", "product_id", "count", "_op", pruned.alias("_pruned"), deleted.alias("_deleted"))


def fused_sync(cat: Catalogue, feed: DataFrame, entries: DataFrame, reset: bool, as_of: Column) -> FusedSync:
    listed = listed_products(cat.products, feed)
    return FusedSync(
        products=fused_products(cat.products, feed, reset),
        skus=fused_skus(cat.skus, listed, feed, reset),
        stocks=fused_stocks(cat.stocks, cat.products, cat.skus, cat.warehouses, listed, entries, reset),
        movements=movement_log(entries, cat.products, cat.warehouses, cat.stocks, as_of),
    )


def fused_metrics(products: DataFrame, skus: DataFrame, stocks: DataFrame) -> dict[str, int]:
    """Step counts from the marked tables (three small aggregations)."""
    c = _counts(
        [
            (products, {"products_updated": F.count_if("_k1"), "products_reset": F.count_if("_k6")}),
            (skus, {"skus_updated": F.count_if("_k2"), "skus_reset": F.count_if("_k7")}),
            (
                stocks,
                {
                    "stocks_inserted": F.count_if(F.col("_op") == "insert"),
                    "stocks_changed": F.count_if(F.col("_op") == "change"),
                    "stocks_pruned": F.count_if("_pruned"),
                    "stocks_deleted": F.count_if("_deleted"),
                },
            ),
        ]
    )
    return ordered_counts(c)
