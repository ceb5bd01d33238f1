"""Price and stock files held as raw XML validate exactly like the same
records given pre-scanned."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from feedloom.operators import validate as va
from feedloom.plans.context import FeedData
from feedloom.schemas import TABLES

# Made-up price records: (product, warehouse, price, edit_date, it_rrc, arch).
PRICE_RECORDS = [
    ("p-1", "s-1", "10.50", "2026-01-08T09:15:00", "true", "false"),
    ("p-1", "s-2", "10,50", "2026-01-08", "maybe", "false"),
    ("", "s-3", "1", None, "false", "false"),
    ("P-2 ", "s-1", "1e3", "2023-02-29", "TRUE", "false"),
]

PRICE_XML = (
    '<?xml version="1.0" encoding="UTF-8"?>\n<export>\n<info_update date="2026-01-09"/>\n<delete>true</delete>\n<lines>\n'
    + "\n".join(
        "<line"
        + "".join(
            f' {k}="{v}"'
            for k, v in zip(("product_id_1c", "stock_id_1c", "price", "edit_date", "it_rrc", "arch"), rec)
            if v is not None
        )
        + "/>"
        for rec in PRICE_RECORDS
    )
    + "\n</lines>\n</export>\n"
).encode()

# Made-up stock records; the second has a bad quantity, the third no stocks.
STOCK_XML = b"""<export><Reset>true</Reset><lines>
<line product_id_1c="p-1"><price>199.9900</price><total_quantity>7.5</total_quantity>
<stocks><stock stock_id_1c="s-1" Quantity="7.5"/><stock stock_id_1c="s-2" Quantity=""/></stocks></line>
<line product_id_1c="p-2"><price>5</price><stocks><stock stock_id_1c="s-1" Quantity="abc"/></stocks></line>
<line product_id_1c="p-3"><price/></line>
</lines></export>"""

STOCK_LINES = [
    (2, 1, "p-1", ["199.9900"], ["7.5"], [{"stock": [{"stock_id_1c": "s-1", "quantity": "7.5"}, {"stock_id_1c": "s-2", "quantity": ""}]}]),
    (2, 2, "p-2", ["5"], [], [{"stock": [{"stock_id_1c": "s-1", "quantity": "abc"}]}]),
    (2, 3, "p-3", [""], [], []),
]


def test_xml_and_prescanned_records_validate_alike(spark):
    root = tempfile.mkdtemp(prefix="feedloom-xmlfeeds-")
    t0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    data = {
        "feed_files": [
            (1, 10, "warehouses.xml", t0, len(PRICE_XML), None, None),
            (2, 20, "stock_prices.xml", t0, len(STOCK_XML), None, None),
        ],
        "feed_xml": [(1, PRICE_XML), (2, STOCK_XML)],
    }
    for name, schema in TABLES.items():
        spark.createDataFrame(data.get(name, []), schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    fd = FeedData(spark, root)

    price_given = spark.createDataFrame(
        [(1, i + 1, r[0], r[1], r[2], r[3], None, None, r[4], r[5]) for i, r in enumerate(PRICE_RECORDS)],
        TABLES["price_feed_lines"],
    )
    cols = va.PRICE_OUTPUT
    got = sorted(tuple(r) for r in fd.price_valid.select(*cols).collect())
    want = sorted(tuple(r) for r in va.validate_price(price_given).select(*cols).collect())
    assert got == want
    assert [r.error_field for r in sorted(fd.price_valid.collect(), key=lambda r: r.line_no)] == [
        None, "price", "product_id_1c", "edit_date",
    ]

    stock_given = spark.createDataFrame(STOCK_LINES, TABLES["stock_feed_lines"])
    scols = va.STOCK_OUTPUT
    got = sorted(tuple(r) for r in fd.stock_valid.select(*scols).collect())
    want = sorted(tuple(r) for r in va.validate_stock(stock_given).select(*scols).collect())
    assert got == want
    entries = sorted((r.line_no, r.stock_pos, r.stock_id_1c, str(r.quantity)) for r in fd.stock_entries.collect())
    assert entries == [(1, 1, "s-1", "7.500")]

    flags = {r.file_id: r.flag for r in fd.facts.select("file_id", "flag").collect()}
    assert flags == {1: True, 2: True}
    v = {r.delivery_id: r.status for r in fd.verdicts.collect()}
    assert v == {10: "completed_with_errors", 20: "completed_with_errors"}
