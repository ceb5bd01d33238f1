"""A whole sequence of stock deliveries applied to the catalogue at once.

Deliveries never change which products, SKUs and warehouses exist or what their
external ids are. So every catalogue row can follow its own history: the deliveries
that list it, and the full snapshots, which reset or remove what they do not list.
That history is an array per row, no longer than the sequence of deliveries, and one
fold over it gives the row's final state and what each delivery changed about it.
The number of Spark jobs does not depend on the number of deliveries.

The steps of one delivery and their order are those of
:mod:`feedloom.operators.catalogue`. Inputs are the valid records of the applied
deliveries: ``feed`` (seq, product_key, price, total_quantity) and ``entries`` (seq,
product_key, stock_key, quantity). ``seq`` is 1 or more and rises from delivery to
delivery; ``fulls`` are those of full snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from feedloom.functions.keys import fold
from feedloom.operators.catalogue import MOVEMENT_DESCRIPTION, MOVEMENT_TYPE, PRODUCT_PRICE_COLUMNS

PRICE, COUNT = "decimal(15,4)", "decimal(15,3)"
EVENTS = f"array<struct<seq: bigint, kind: int, price: {PRICE}, count: {COUNT}>>"
OPS = "array<struct<seq: bigint, op: string>>"
STATES = f"array<struct<seq: bigint, op: string, product_id: bigint, count: {COUNT}>>"


def _events(array: str | Column, kind: int, price: str | None = None, count: str | None = None) -> Column:
    """Members of an array of structs with ``seq`` as events of one kind."""
    value = lambda x, name, kind: (F.lit(None) if name is None else x[name]).cast(kind)
    event = lambda x: F.struct(
        x["seq"].alias("seq"), F.lit(kind).alias("kind"), value(x, price, PRICE).alias("price"), value(x, count, COUNT).alias("count")
    )
    return F.coalesce(F.transform(array, event).cast(EVENTS), F.array().cast(EVENTS))


def _full_snapshots(fulls: list[int], kind: int) -> Column:
    return _events(F.array(*[F.struct(F.lit(seq).cast("bigint").alias("seq")) for seq in fulls]) if fulls else F.lit(None).cast("array<struct<seq: bigint>>"), kind)


def _history(*events: Column) -> Column:
    """Events by delivery, then kind."""
    return F.sort_array(F.concat(*events))


def _added(items: Column, item: Column, when: Column) -> Column:
    return F.when(when, F.concat(items, F.array(item))).otherwise(items)


def listings(feed: DataFrame) -> DataFrame:
    """Per product key the deliveries that list it."""
    row = F.struct("seq", F.col("price").cast(PRICE).alias("price"), F.col("total_quantity").cast(COUNT).alias("count"))
    return feed.groupBy("product_key").agg(F.collect_list(row).alias("listed"))


def replay_products(products: DataFrame, listed: DataFrame, fulls: list[int]) -> DataFrame:
    """Products after all deliveries, with ``_ops``: what each one changed."""
    names = [*PRODUCT_PRICE_COLUMNS, "count"]
    row = lambda price, count: F.struct(*[price.cast(PRICE).alias(c) for c in PRODUCT_PRICE_COLUMNS], count.cast(COUNT).alias("count"))
    start = F.struct(F.struct(*names).alias("now"), F.lit(0).cast("bigint").alias("listed"), F.array().cast(OPS).alias("ops"))

    def step(was: Column, event: Column) -> Column:
        lists = event["kind"] == 0
        new = F.when(lists, row(event["price"], event["count"])).when(was["listed"] != event["seq"], row(F.lit(0), F.lit(0))).otherwise(was["now"])
        op = F.struct(event["seq"].alias("seq"), F.when(lists, "products_updated").otherwise("products_reset").alias("op"))
        changed = ~new.eqNullSafe(was["now"])
        last = F.when(lists, event["seq"]).otherwise(was["listed"])
        return F.struct(new.alias("now"), last.alias("listed"), _added(was["ops"], op, changed).alias("ops"))

    history = _history(_events("listed", 0, "price", "count"), _full_snapshots(fulls, 1))
    found = products.join(listed, fold("id_1c") == F.col("product_key"), "left").withColumn("_end", F.aggregate(history, start, step))
    return found.select(*[F.col(f"_end.now.{c}").alias(c) if c in names else c for c in products.columns], F.col("_end.ops").alias("_ops"))


def replay_skus(skus: DataFrame, products: DataFrame, listed: DataFrame, fulls: list[int]) -> DataFrame:
    """SKUs after all deliveries, with ``_ops``. A SKU takes prices listed under its
    own id; a full snapshot resets it when it does not list the parent product.
    SKUs without a parent stay as they are."""
    names = ["price", "primary_price", "count", "available"]
    parents = products.select(F.col("id").alias("_parent"), fold("id_1c").alias("product_key")).join(listed, "product_key", "left")
    parents = parents.select("_parent", F.col("listed").alias("_parent_listed"))
    start = F.struct(F.struct(*names).alias("now"), F.lit(0).cast("bigint").alias("listed"), F.array().cast(OPS).alias("ops"))

    def step(was: Column, event: Column) -> Column:
        row = lambda price, count, available: F.struct(
            price.cast(PRICE).alias("price"), price.cast(PRICE).alias("primary_price"), count.cast(COUNT).alias("count"), available.cast("tinyint").alias("available")
        )
        sets, resets = event["kind"] == 0, (event["kind"] == 2) & (was["listed"] != event["seq"])
        zero = row(F.lit(0), F.lit(0), was["now"]["available"])
        new = F.when(sets, row(event["price"], event["count"], F.lit(1))).when(resets, zero).otherwise(was["now"])
        op = F.struct(event["seq"].alias("seq"), F.when(sets, "skus_updated").otherwise("skus_reset").alias("op"))
        last = F.when(event["kind"] == 1, event["seq"]).otherwise(was["listed"])
        return F.struct(new.alias("now"), last.alias("listed"), _added(was["ops"], op, ~new.eqNullSafe(was["now"])).alias("ops"))

    history = _history(_events("listed", 0, "price", "count"), _events("_parent_listed", 1), _full_snapshots(fulls, 2))
    history = F.when(F.col("_parent").isNotNull(), history).otherwise(F.array().cast(EVENTS))
    found = (
        skus.join(listed, fold("id_1c") == F.col("product_key"), "left")
        .join(parents, F.col("product_id") == F.col("_parent"), "left")
        .withColumn("_end", F.aggregate(history, start, step))
    )
    return found.select(*[F.col(f"_end.now.{c}").alias(c) if c in names else c for c in skus.columns], F.col("_end.ops").alias("_ops"))


def quantities(entries: DataFrame) -> DataFrame:
    """Per product and warehouse key the quantities that deliveries give."""
    row = F.struct("seq", F.col("quantity").cast(COUNT).alias("count"))
    # Plain rows are smaller to move than lists of one.
    entries = entries.select("product_key", "stock_key", "seq", "quantity").repartition("product_key", "stock_key")
    return entries.groupBy("product_key", "stock_key").agg(F.collect_list(row).alias("given"))


def replay_stocks(
    stocks: DataFrame, products: DataFrame, skus: DataFrame, warehouses: DataFrame, listed: DataFrame, given: DataFrame, fulls: list[int]
) -> DataFrame:
    """Every (sku_id, stock_id) that was or becomes a stock row, with ``states``: the
    row as first stored (seq 0) and after each change.

    A row keeps its product while it lasts. Stored rows may belong to a product
    with another id than their SKU; a row inserted later belongs to the first product
    with the SKU's id. Both decide what removes a row, so the history tells apart
    what is listed for the stored and for the later product.
    """
    known = warehouses.where("id_1c is not null").select(F.col("id").alias("stock_id"), fold("id_1c").alias("stock_key"))
    keyed = products.select(F.col("id").alias("product_id"), fold("id_1c").alias("product_key"))
    own = (
        stocks.select("sku_id", "stock_id", "product_id", "count")
        .join(keyed.withColumn("exists", F.lit(True)), "product_id", "left")
        .join(known, "stock_id", "left")
        .join(listed.select("product_key", F.col("listed").alias("own_listed")), "product_key", "left")
        .join(given.withColumnRenamed("given", "own_given"), ["product_key", "stock_key"], "left")
        .select(
            "sku_id", "stock_id", "product_id", "count", "own_listed", "own_given",
            F.coalesce("exists", F.lit(False)).alias("exists"), F.col("stock_key").isNotNull().alias("known"), F.lit(True).alias("stored"),
        )
    )
    first = keyed.groupBy("product_key").agg(F.min("product_id").alias("new_product"))
    fed = (
        given.join(first, "product_key")
        .join(skus.select(F.col("id").alias("sku_id"), fold("id_1c").alias("product_key")), "product_key")
        .join(known, "stock_key")
        .join(listed.select("product_key", F.col("listed").alias("new_listed")), "product_key")
        .select("sku_id", "stock_id", "new_product", "given", "new_listed")
    )
    rows = own.join(fed, ["sku_id", "stock_id"], "full")

    state = lambda seq, op, product, count: F.struct(
        seq.cast("bigint").alias("seq"), op.alias("op"), product.cast("bigint").alias("product_id"), count.cast(COUNT).alias("count")
    )
    there = F.coalesce("stored", F.lit(False))
    zero = F.lit(0).cast("bigint")
    start = F.struct(
        there.alias("alive"), there.alias("own"), F.col("count").cast(COUNT).alias("count"),
        zero.alias("fed"), zero.alias("own_fed"), zero.alias("listed"),
        F.when(there, F.array(state(zero, F.lit("stored"), F.col("product_id"), F.col("count")))).otherwise(F.array().cast(STATES)).cast(STATES).alias("states"),
    )

    def step(was: Column, event: Column) -> Column:
        kind, seq = event["kind"], event["seq"]
        alive, own = was["alive"], was["own"]
        feeds, insert = kind == 0, (kind == 0) & ~alive
        listing = alive & F.when(own, kind == 2).otherwise(kind == 3)
        prune = listing & F.when(own, F.col("known") & (was["own_fed"] != seq)).otherwise(was["fed"] != seq)
        delete = alive & (kind == 4) & (was["listed"] != seq) & (~own | F.col("exists"))
        change = feeds & alive & ~was["count"].eqNullSafe(event["count"])
        own_now = own & ~insert
        count = F.when(feeds, event["count"]).otherwise(was["count"])
        op = F.when(insert, "stocks_inserted").when(change, "stocks_changed").when(prune, "stocks_pruned").otherwise("stocks_deleted")
        product = F.when(own_now, F.col("product_id")).otherwise(F.col("new_product"))
        return F.struct(
            ((alive | insert) & ~prune & ~delete).alias("alive"),
            own_now.alias("own"),
            count.alias("count"),
            F.when(feeds, seq).otherwise(was["fed"]).alias("fed"),
            F.when(kind == 1, seq).otherwise(was["own_fed"]).alias("own_fed"),
            F.when(listing, seq).otherwise(was["listed"]).alias("listed"),
            _added(was["states"], state(seq, op, product, count), insert | change | prune | delete).alias("states"),
        )

    history = _history(
        _events("given", 0, count="count"), _events("own_given", 1), _events("own_listed", 2), _events("new_listed", 3), _full_snapshots(fulls, 4)
    )
    as_flags = {name: F.coalesce(name, F.lit(False)) for name in ("exists", "known")}
    return rows.withColumns(as_flags).select("sku_id", "stock_id", F.aggregate(history, start, step)["states"].alias("states"))


def final_stocks(replayed: DataFrame) -> DataFrame:
    last = replayed.select("sku_id", "stock_id", F.try_element_at("states", F.lit(-1)).alias("last"))
    there = last.where(~F.col("last.op").isin("stocks_pruned", "stocks_deleted"))
    return there.select("sku_id", "stock_id", "last.product_id", "last.count")


def replay_movements(replayed: DataFrame, given: DataFrame, products: DataFrame, warehouses: DataFrame, times: DataFrame) -> DataFrame:
    """Log rows of all deliveries: where a quantity differs from what the product's
    own SKU had just before. ``times`` has each delivery's seq and datetime."""
    owned = products.select(F.col("id").alias("product_id"), "sku_id", fold("id_1c").alias("product_key"))
    places = warehouses.select(F.col("id").alias("stock_id"), F.col("name").alias("stock_name"), fold("id_1c").alias("stock_key"))
    pairs = given.join(owned, "product_key").join(places, "stock_key").join(replayed, ["sku_id", "stock_id"], "left")

    def moved(x: Column) -> Column:
        before = F.try_element_at(F.filter("states", lambda s: s["seq"] < x["seq"]), F.lit(-1))
        there = (before["product_id"] == F.col("product_id")) & ~before["op"].isin("stocks_pruned", "stocks_deleted")
        return F.struct(x["seq"].alias("seq"), F.when(there, before["count"]).alias("before"), x["count"].alias("after"))

    found = pairs.select("product_id", "sku_id", "stock_id", "stock_name", F.inline(F.transform("given", moved)))
    before = F.coalesce("before", F.lit(0).cast(COUNT)).cast(COUNT)
    return found.where(~before.eqNullSafe(F.col("after"))).join(times, "seq").select(
        "product_id", "sku_id", "stock_id", "stock_name",
        before.alias("before_count"), F.col("after").alias("after_count"), (F.col("after") - before).cast(COUNT).alias("diff_count"),
        F.lit(MOVEMENT_TYPE).alias("type"), F.lit(MOVEMENT_DESCRIPTION).alias("description"), "datetime",
    )


def change_counts(*operations: DataFrame) -> DataFrame:
    """Changes per delivery and step, from tables with ``seq`` and ``op``."""
    every = operations[0]
    for more in operations[1:]:
        every = every.unionByName(more)
    return every.groupBy("seq", "op").count()
