"""Applying many deliveries in arrival order.

All tables replay in closed form, in a number of Spark jobs that does not depend
on the number of deliveries: flag and price tables by
:func:`feedloom.operators.reconcile.replay`, the catalogue by
:mod:`feedloom.operators.catalogue_replay`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from feedloom.functions.times import instant, local_clock
from feedloom.operators import catalogue as cat, catalogue_replay as cr
from feedloom.operators.deliveries import FLAG, PRICE, STOCK
from feedloom.operators.reconcile import FLAGS, PRICES, replay
from feedloom.plans.context import FeedData
from feedloom.plans.imports import finish_log
from feedloom.sources.snapshots import SnapshotStore


def replay_flags(data: FeedData, stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    applied = data.applied(FLAG)
    stored = data.t.tbl_prod_dop if stored is None else stored
    return replay(stored, data.staged_flags(applied), applied, FLAGS)


def replay_prices(data: FeedData, stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    applied = data.applied(PRICE)
    stored = data.t.warehouses if stored is None else stored
    return replay(stored, data.staged_prices(applied), applied, PRICES)


CATALOGUE_TABLES = ("shop_product", "shop_product_skus", "shop_product_stocks", "shop_product_stocks_log")


@dataclass
class StockReplay:
    catalogue: cat.Catalogue
    paths: dict[str, str]
    metrics: dict[int, dict[str, int]]


def replay_stock(data: FeedData, store: SnapshotStore, catalogue: cat.Catalogue) -> StockReplay:
    """Apply every applicable stock delivery in arrival order.

    The run time of each delivery is its arrival (server-local clock for the
    movement log and its retention). Returns the final catalogue, its snapshot
    paths (not yet committed) and per-delivery step counts.
    """
    deliveries = data.applied_in_order(STOCK)
    if not deliveries:
        return StockReplay(catalogue, {}, {})
    fulls = [v["apply_order"] for v in deliveries if v["flag"]]
    written = lambda name, df: store.read(store.write(name, df))
    applied = data.applied(STOCK).select("delivery_id", "seq")
    listed = written("listed", cr.listings(data.stock_feed().join(applied, "delivery_id")))
    given = written("given", cr.quantities(data.stock_entries.join(applied, "delivery_id")))

    products = written("replayed_products", cr.replay_products(catalogue.products, listed, fulls))
    skus = written("replayed_skus", cr.replay_skus(catalogue.skus, catalogue.products, listed, fulls))
    stocks = cr.replay_stocks(catalogue.stocks, catalogue.products, catalogue.skus, catalogue.warehouses, listed, given, fulls)
    stocks = written("replayed_stocks", stocks)
    times = data.verdicts.select(F.col("apply_order").cast("long").alias("seq"), local_clock(F.col("arrival")).alias("datetime"))
    movements = cr.replay_movements(stocks, given, catalogue.products, catalogue.warehouses, times)

    last = local_clock(instant(deliveries[-1]["arrival"]))
    paths = {
        "shop_product": store.write("shop_product", products.drop("_ops")),
        "shop_product_skus": store.write("shop_product_skus", skus.drop("_ops")),
        "shop_product_stocks": store.write("shop_product_stocks", cr.final_stocks(stocks)),
        "shop_product_stocks_log": store.write("shop_product_stocks_log", finish_log(catalogue.log, [movements], last)),
    }
    ops = [df.select(F.inline("_ops")) for df in (products, skus)]
    ops.append(stocks.select(F.inline("states")).where("seq > 0").select("seq", "op"))
    # A few counts per delivery.
    metrics = {v["apply_order"]: dict.fromkeys(cat.STEP_COUNTS, 0) for v in deliveries}
    for r in cr.change_counts(*ops).collect():
        metrics[r["seq"]][r["op"]] = r["count"]
    catalogue = cat.Catalogue(*(store.read(paths[n]) for n in CATALOGUE_TABLES[:2]), catalogue.warehouses, *(store.read(paths[n]) for n in CATALOGUE_TABLES[2:]))
    return StockReplay(catalogue, paths, {v["delivery_id"]: cat.ordered_counts(metrics[v["apply_order"]]) for v in deliveries})
