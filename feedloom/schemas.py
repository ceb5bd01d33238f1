"""Explicit schemas of every table the engine reads or writes.

Nothing is inferred: feeds are read as text and typed by the validators, and
stored tables are read with the types below so that a drifting file fails
loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
B = T.ByteType()
D = T.DateType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED_FILES = struct(
    ("file_id", L),
    ("delivery_id", L),
    ("file_name", S),
    ("received_at", T.TimestampType()),
    ("size_bytes", L),
    ("export_date", S),
    ("flag_text", S),
)

FEED_XML = struct(("file_id", L), ("content", T.BinaryType()))

FEED_SHARDS = struct(
    ("file_id", L),
    ("delivery_id", L),
    ("file_name", S),
    ("received_at", T.TimestampType()),
    ("content", T.BinaryType()),
)

# The files each delivery was announced to consist of.
FEED_MANIFEST = struct(("file_id", L), ("delivery_id", L))

PRICE_FEED_LINES = struct(
    ("file_id", L),
    ("line_no", L),
    ("product_id_1c", S),
    ("stock_id_1c", S),
    ("price", S),
    ("edit_date", S),
    ("load_price_date", S),
    ("change_price_date", S),
    ("it_rrc", S),
    ("arch", S),
)

STOCK_ENTRY = struct(("stock_id_1c", S), ("quantity", S))
STOCKS_ELEMENT = struct(("stock", T.ArrayType(STOCK_ENTRY)))

STOCK_FEED_LINES = struct(
    ("file_id", L),
    ("line_no", L),
    ("product_id_1c", S),
    ("price", T.ArrayType(S)),
    ("total_quantity", T.ArrayType(S)),
    ("stocks", T.ArrayType(STOCKS_ELEMENT)),
)

TBL_PROD_DOP = struct(("id_1c", S), ("it_ya", B))

WAREHOUSES = struct(
    ("product_id_1c", S),
    ("stock_id_1c", S),
    ("edit_date", D),
    ("price", dec(15, 2)),
    ("it_rrc", B),
    ("change_price_date", D),
    ("load_price_date", D),
    ("arch", B),
    ("change_rrc_date", D),
)

SHOP_STOCK = struct(("id", L), ("id_1c", S), ("name", S))

SHOP_PRODUCT = struct(
    ("id", L),
    ("id_1c", S),
    ("sku_id", L),
    ("name", S),
    ("price", dec(15, 4)),
    ("base_price", dec(15, 4)),
    ("min_price", dec(15, 4)),
    ("max_price", dec(15, 4)),
    ("count", dec(15, 3)),
)

SHOP_PRODUCT_SKUS = struct(
    ("id", L),
    ("product_id", L),
    ("id_1c", S),
    ("price", dec(15, 4)),
    ("primary_price", dec(15, 4)),
    ("count", dec(15, 3)),
    ("available", B),
)

SHOP_PRODUCT_STOCKS = struct(
    ("sku_id", L),
    ("stock_id", L),
    ("product_id", L),
    ("count", dec(15, 3)),
)

SHOP_PRODUCT_STOCKS_LOG = struct(
    ("product_id", L),
    ("sku_id", L),
    ("stock_id", L),
    ("stock_name", S),
    ("before_count", dec(15, 3)),
    ("after_count", dec(15, 3)),
    ("diff_count", dec(15, 3)),
    ("type", S),
    ("description", S),
    ("datetime", T.TimestampNTZType()),
)

ROW_ERROR = struct(("line", L), ("message", S))
RUN_ERROR = struct(("type", S), ("message", S))

IMPORT_REPORTS = struct(
    ("info_update_date", S),
    ("file", S),
    ("status", S),
    ("started_at", S),
    ("finished_at", S),
    ("products_parsed", L),
    ("metrics", T.MapType(S, L)),
    ("row_errors", T.ArrayType(ROW_ERROR)),
    ("error", RUN_ERROR),
)

# Column order of the run history as exported.
REPORT_COLUMNS = [f.name for f in IMPORT_REPORTS.fields]

TABLES: dict[str, T.StructType] = {
    "feed_files": FEED_FILES,
    "feed_xml": FEED_XML,
    "feed_shards": FEED_SHARDS,
    "feed_manifest": FEED_MANIFEST,
    "price_feed_lines": PRICE_FEED_LINES,
    "stock_feed_lines": STOCK_FEED_LINES,
    "tbl_prod_dop": TBL_PROD_DOP,
    "warehouses": WAREHOUSES,
    "shop_stock": SHOP_STOCK,
    "shop_product": SHOP_PRODUCT,
    "shop_product_skus": SHOP_PRODUCT_SKUS,
    "shop_product_stocks": SHOP_PRODUCT_STOCKS,
    "shop_product_stocks_log": SHOP_PRODUCT_STOCKS_LOG,
    "import_reports": IMPORT_REPORTS,
}
