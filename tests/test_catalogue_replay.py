"""The catalogue replay equals applying deliveries one by one, step by step."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedloom.operators import catalogue as cat, catalogue_replay as cr

PRODUCT = "id long, id_1c string, sku_id long, price decimal(15,4), base_price decimal(15,4), min_price decimal(15,4), max_price decimal(15,4), count decimal(15,3)"
SKU = "id long, product_id long, id_1c string, price decimal(15,4), primary_price decimal(15,4), count decimal(15,3), available tinyint"
STOCK = "sku_id long, stock_id long, product_id long, count decimal(15,3)"
LOG = (
    "product_id long, sku_id long, stock_id long, stock_name string, before_count decimal(15,3), after_count decimal(15,3), "
    "diff_count decimal(15,3), type string, description string, datetime timestamp_ntz"
)


def made_up_catalogue(spark, rng):
    """Few rows, with shared, missing and clashing ids."""
    number = lambda: Decimal(rng.choice([0, 0, 1, 2, 3]))
    ids = ["a", "b", "C ", "d", "shared", "shared", None]
    products = [(i, ids[i], 10 + rng.randrange(9), *[number() for _ in range(5)]) for i in range(7)]
    skus = [(10 + i, rng.choice([0, 1, 2, 3, 4, 5, 6, 99]), rng.choice(ids), number(), number(), number(), rng.randrange(2)) for i in range(9)]
    places = [(1, "w1", "first "), (2, "W2 ", "second"), (3, None, "own"), (4, "w4", "fourth")]
    pairs = [(s, w) for s in range(10, 19) for w in (1, 2, 3, 4, 77)]
    stocks = [(s, w, rng.choice([0, 1, 2, 3, 4, 5, 6, 99]), number()) for s, w in rng.sample(pairs, 18)]
    frame = spark.createDataFrame
    return cat.Catalogue(frame(products, PRODUCT), frame(skus, SKU), frame(places, "id long, id_1c string, name string"), frame(stocks, STOCK), frame([], LOG))


def rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.mark.parametrize("seed", range(3))
def test_replay_equals_steps(spark, seed):
    rng = random.Random(seed)
    catalogue = made_up_catalogue(spark, rng)
    feed, entries, deliveries = [], [], []
    for seq in (2, 3, 5, 6):
        deliveries.append((seq, rng.random() < 0.5, dt.datetime(2026, 1, seq)))
        for key in rng.sample(["a", "b", "c", "d", "shared", "nowhere"], rng.randint(1, 5)):
            feed.append((seq, key, Decimal(rng.randrange(4)), Decimal(rng.randrange(3))))
            entries += [(seq, key, w, Decimal(rng.randrange(3))) for w in rng.sample(["w1", "w2", "w4", "w9"], rng.randint(0, 4))]
    feed = spark.createDataFrame(feed, "seq long, product_key string, price decimal(15,4), total_quantity decimal(15,3)")
    entries = spark.createDataFrame(entries, "seq long, product_key string, stock_key string, quantity decimal(15,3)")
    times = spark.createDataFrame([(seq, at) for seq, _, at in deliveries], "seq long, datetime timestamp_ntz")

    fulls = [seq for seq, full, _ in deliveries if full]
    listed, given = cr.listings(feed), cr.quantities(entries)
    products = cr.replay_products(catalogue.products, listed, fulls).cache()
    skus = cr.replay_skus(catalogue.skus, catalogue.products, listed, fulls).cache()
    stocks = cr.replay_stocks(catalogue.stocks, catalogue.products, catalogue.skus, catalogue.warehouses, listed, given, fulls).cache()
    movements = cr.replay_movements(stocks, given, catalogue.products, catalogue.warehouses, times)
    ops = [df.select(F.inline("_ops")) for df in (products, skus)] + [stocks.select(F.inline("states")).where("seq > 0").select("seq", "op")]
    counts = {(r["seq"], r["op"]): r["count"] for r in cr.change_counts(*ops).collect()}

    now, expected = catalogue, {}
    local = lambda df: spark.createDataFrame(df.collect(), df.schema)
    for seq, full, at in deliveries:
        sync = cat.sync_stock(now, feed.where(F.col("seq") == seq), entries.where(F.col("seq") == seq), full, F.lit(at).cast("timestamp_ntz"))
        expected |= {(seq, op): n for op, n in cat.stock_metrics(sync).items() if n and op != "stocks_upserted"}
        log = local(now.log.unionByName(sync.movements))
        now = cat.Catalogue(*(local(df.drop("_changed")) for df in (sync.products_final, sync.skus_final)), now.warehouses, local(sync.stocks_final), log)
    assert rows(products, now.products.columns) == rows(now.products, now.products.columns)
    assert rows(skus, now.skus.columns) == rows(now.skus, now.skus.columns)
    assert rows(cr.final_stocks(stocks), now.stocks.columns) == rows(now.stocks, now.stocks.columns)
    assert rows(movements, now.log.columns) == rows(now.log, now.log.columns)
    assert counts == expected
