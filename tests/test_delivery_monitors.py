"""Delivery monitors against brute-force versions over the same deliveries."""

from __future__ import annotations
from feedloom.plans.context import FeedData
from tests.compare import shuffled_rows


def test_resent_deliveries_brute_force(spark, sf01):
    from feedloom.plans import monitors
    from feedloom.sources.tables import read_table

    got = {r.delivery_id: (r.same_as, r.records) for r in monitors.resent_delivery_detection(spark, sf01).collect()}
    files = read_table(spark, sf01, "feed_files").toPandas()
    arrival = files.groupby("delivery_id")["received_at"].min()
    expected = {}
    for table in ("price_feed_lines", "stock_feed_lines"):
        lines = read_table(spark, sf01, table).toPandas().merge(files[["file_id", "delivery_id"]], on="file_id")
        lines = lines.sort_values(["file_id", "line_no"])
        content = {
            d: tuple(repr(tuple(r)) for r in g.drop(columns=["file_id", "delivery_id"]).itertuples(index=False))
            for d, g in lines.groupby("delivery_id")
        }
        order = sorted(content, key=lambda d: (arrival[d], d))
        for i, d in enumerate(order):
            same = [e for e in order[:i] if content[e] == content[d]]
            if same:
                expected[d] = (same[0], len(content[d]))
    assert got == expected


def test_resent_deliveries_move_only_records_of_equal_deliveries(spark):
    from feedloom.plans.monitors import resent

    hours = {1: 5, 2: 4, 3: 3, 4: 2, 5: 1}
    files = spark.createDataFrame(
        [(10, 1, hours[1]), (20, 2, hours[2]), (21, 2, hours[2]), (30, 3, hours[3]), (40, 4, hours[4]), (50, 5, hours[5])],
        "file_id long, delivery_id long, received_at int",
    )
    # Delivery 1 repeats 2, which came in two files; 4 has other values, 5 its nulls elsewhere.
    small = [(10, 1, "a", None), (10, 2, "b", None), (20, 1, "a", None), (21, 2, "b", None), (50, 1, None, "a"), (50, 2, None, "b")]
    large = [(file, i, str(i + file), "x") for file in (30, 40) for i in range(1, 2001)]
    lines = spark.createDataFrame(small + large, "file_id long, line_no long, p string, q string")
    found = resent(lines, files)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 2)]
    assert shuffled_rows(found) < 500


def test_price_change_events_brute_force(spark, sf01):
    from feedloom.plans import monitors

    data = FeedData(spark, sf01, feeds=("price",))
    got = sorted(
        (r.delivery_id, r.product_key, r.stock_key, r.old_price, r.new_price)
        for r in monitors.price_change_events(spark, sf01).collect()
    )

    def fold(s):
        return s.rstrip(" ").lower()

    last = {(fold(r.product_id_1c), fold(r.stock_id_1c)): r.price for r in data.t.warehouses.collect()}
    valid = data.price_valid.filter("error_field IS NULL").collect()
    by_delivery = {}
    for r in valid:
        by_delivery.setdefault(r.delivery_id, []).append(r)
    expected = []
    for v in data.applied_in_order("price"):
        for r in by_delivery.get(v["delivery_id"], []):
            key = (fold(r.product_id_1c), fold(r.stock_id_1c))
            old = last.get(key)
            if old is None or old != r.price:
                expected.append((v["delivery_id"], key[0], key[1], old, r.price))
            last[key] = r.price
    assert got == sorted(expected)
    assert expected
