"""Record validation: typed valid rows, rejects with their first error.

Each validator keeps one output row per input record (valid plus rejected
equals scanned) and decides the error by a fixed field order: the first
failing field wins, later ones are not reported. The decision is a single
projection of built-in expressions, so validation is a narrow,
shuffle-free stage fused with the scan.

Error lines follow the feeds' convention: a record's 1-based position in
its file plus five (the five header lines that precede the records).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from feedloom.functions.keys import fold, id_too_long
from feedloom.functions.parsing import (
    INVALID,
    stage_parse_date,
    stage_parse_decimal,
    stage_strip,
    staged_bool,
    staged_date,
    staged_decimal,
    NUMBER_PATTERN,
    OVERFLOW,
    first_amount,
    parse_bool,
    parse_date,
    parse_decimal,
    required,
    strip,
)
from feedloom.sources.xml_scan import attr, xml_records

# Offset from a record's position to the line number error reports cite.
LINE_OFFSET = 5

PRICE_DATE_FIELDS = ("edit_date", "load_price_date", "change_price_date")
PRICE_BOOL_FIELDS = ("it_rrc", "arch")
PRICE_FIELD_ORDER = (
    "product_id_1c",
    "stock_id_1c",
    "price",
    *PRICE_DATE_FIELDS,
    *PRICE_BOOL_FIELDS,
)
PRICE_VALUE_COLUMNS = ("price", *PRICE_DATE_FIELDS, *PRICE_BOOL_FIELDS)


def error_line(line_no: str | Column = "line_no") -> Column:
    c = F.col(line_no) if isinstance(line_no, str) else line_no
    return c + F.lit(LINE_OFFSET)


def _first_error(checks: list[tuple[str, Column, Column]]) -> tuple[Column, Column, Column]:
    """(field, code, raw) of the first check whose code is set."""
    field = code = raw = None
    for name, c, r in reversed(checks):
        hit = c.isNotNull()
        field = F.when(hit, F.lit(name)) if field is None else F.when(hit, F.lit(name)).otherwise(field)
        code = F.when(hit, c) if code is None else F.when(hit, c).otherwise(code)
        raw = F.when(hit, r) if raw is None else F.when(hit, r).otherwise(raw)
    return field, code, raw


# ---------------------------------------------------------------- records


def xml_price_records(scan: DataFrame, price_files: DataFrame) -> DataFrame:
    """Price records of price-feed files held as raw XML, as scanned rows."""
    recs = xml_records(scan).join(price_files.select("file_id"), "file_id", "left_semi")
    return recs.select(
        "file_id",
        "line_no",
        *[attr(c).alias(c) for c in PRICE_FIELD_ORDER],
    )


def xml_stock_records(scan: DataFrame, stock_files: DataFrame) -> DataFrame:
    recs = xml_records(scan).join(stock_files.select("file_id"), "file_id", "left_semi")
    return recs.select(
        "file_id",
        "line_no",
        attr("product_id_1c").alias("product_id_1c"),
        "price",
        "total_quantity",
        "stocks",
    )


def xml_flag_records(scan: DataFrame, flag_files: DataFrame) -> DataFrame:
    """``line`` records of flag-feed files: ``id_1c`` and ``it_ya`` as text."""
    recs = xml_records(scan).join(flag_files.select("file_id"), "file_id", "left_semi")
    return recs.select(
        "file_id", "line_no", attr("id_1c").alias("id_1c"), attr("it_ya").alias("it_ya")
    )


# ------------------------------------------------------------- price feed


def price_field_codes(lines: DataFrame) -> DataFrame:
    """Per record and field: typed value and code (before the first-error rule).

    Three narrow projections: strip each text once, parse each once, then
    derive codes and values from the parsed columns.
    """
    text_fields = ("price", *PRICE_DATE_FIELDS, *PRICE_BOOL_FIELDS)
    keep = ["file_id", "line_no", "product_id_1c", "stock_id_1c", *text_fields]
    stripped = lines.select(*keep, *[stage_strip(c) for c in text_fields])
    parsed = stripped.select(
        "*",
        *stage_parse_decimal("price", 2),
        *[stage_parse_date(c) for c in PRICE_DATE_FIELDS],
    )
    price, price_code = staged_decimal("price", 2, 13)
    cols = [
        "file_id",
        "line_no",
        "product_id_1c",
        "stock_id_1c",
        required("product_id_1c").alias("product_id_1c_code"),
        required("stock_id_1c").alias("stock_id_1c_code"),
        price.alias("price_value"),
        price_code.alias("price_code"),
        F.col("price").alias("price_raw"),
    ]
    for c in PRICE_DATE_FIELDS:
        v, code = staged_date(c)
        cols += [v.alias(f"{c}_value"), code.alias(f"{c}_code"), F.col(c).alias(f"{c}_raw")]
    for c in PRICE_BOOL_FIELDS:
        v, code = staged_bool(c)
        cols += [v.alias(f"{c}_value"), code.alias(f"{c}_code"), F.col(c).alias(f"{c}_raw")]
    return parsed.select(*cols)


def validate_price(lines: DataFrame) -> DataFrame:
    """Typed price records with first-error columns.

    Price overflow is not a row error: the value is null and the record
    counts as a schema violation of its delivery (``price_overflow``).
    """
    c = price_field_codes(lines)
    row_price_code = F.when(F.col("price_code") != F.lit(OVERFLOW), F.col("price_code"))
    checks = [
        ("product_id_1c", F.col("product_id_1c_code"), F.col("product_id_1c")),
        ("stock_id_1c", F.col("stock_id_1c_code"), F.col("stock_id_1c")),
        ("price", row_price_code, F.col("price_raw")),
    ] + [(f, F.col(f"{f}_code"), F.col(f"{f}_raw")) for f in (*PRICE_DATE_FIELDS, *PRICE_BOOL_FIELDS)]
    field, code, raw = _first_error(checks)
    c = c.select("*", field.alias("error_field"), code.alias("error_code"), raw.alias("raw_value"))
    ok = F.col("error_field").isNull()
    return c.select(
        "file_id",
        "line_no",
        "product_id_1c",
        "stock_id_1c",
        F.when(ok, F.col("price_value")).alias("price"),
        *[F.when(ok, F.col(f"{f}_value")).alias(f) for f in PRICE_DATE_FIELDS],
        *[F.when(ok, F.col(f"{f}_value")).alias(f) for f in PRICE_BOOL_FIELDS],
        "error_field",
        "error_code",
        F.when(~ok, error_line()).alias("error_line"),
        "raw_value",
        (ok & (F.col("price_code") == F.lit(OVERFLOW))).alias("price_overflow"),
    )


PRICE_OUTPUT = [
    "file_id",
    "line_no",
    "product_id_1c",
    "stock_id_1c",
    "price",
    "edit_date",
    "load_price_date",
    "change_price_date",
    "it_rrc",
    "arch",
    "error_field",
    "error_code",
    "error_line",
    "raw_value",
]


def price_violation(v: DataFrame) -> Column:
    """A valid price record that the stored columns cannot hold."""
    return F.col("error_field").isNull() & (
        id_too_long("product_id_1c") | F.col("price_overflow")
    )


# -------------------------------------------------------------- flag feed


def validate_flags(records: DataFrame) -> DataFrame:
    """Typed flag records: ``id_1c`` required, ``it_ya`` a text boolean."""
    it_ya, it_code = parse_bool("it_ya")
    field, code, raw = _first_error(
        [
            ("id_1c", required("id_1c"), F.col("id_1c")),
            ("it_ya", it_code, F.col("it_ya")),
        ]
    )
    ok = field.isNull()
    return records.select(
        "file_id",
        "line_no",
        "id_1c",
        F.when(ok, it_ya).alias("it_ya"),
        field.alias("error_field"),
        code.alias("error_code"),
        F.when(~ok, error_line()).alias("error_line"),
        raw.alias("raw_value"),
    )


FLAG_OUTPUT = [
    "file_id",
    "line_no",
    "id_1c",
    "it_ya",
    "error_field",
    "error_code",
    "error_line",
    "raw_value",
]


def flag_violation() -> Column:
    return F.col("error_field").isNull() & id_too_long("id_1c")


# ------------------------------------------------------------- stock feed


def _entries() -> Column:
    """Entries of the first ``stocks`` element (empty when there is none)."""
    first = F.try_element_at(F.col("stocks"), F.lit(1))
    return F.coalesce(first.getField("stock"), F.array().cast("array<struct<stock_id_1c:string,quantity:string>>"))


def _kept(e: Column) -> Column:
    sid, q = e.getField("stock_id_1c"), e.getField("quantity")
    return sid.isNotNull() & (sid != F.lit("")) & q.isNotNull() & (q != F.lit(""))


def validate_stock(lines: DataFrame) -> DataFrame:
    """Typed stock records; a badly formed kept quantity rejects the record.

    ``kept`` holds the entries that become stock rows (those with both an id
    and a quantity); skipped entries vanish silently.
    """
    price, price_code = first_amount("price", 4, 11)
    total, total_code = first_amount("total_quantity", 3, 12)
    kept = F.filter(_entries(), _kept)
    bad_q = F.try_element_at(
        F.filter(kept, lambda e: ~strip(e.getField("quantity")).rlike(NUMBER_PATTERN)),
        F.lit(1),
    )
    base = lines.select(
        "file_id",
        "line_no",
        "product_id_1c",
        "stocks",
        required("product_id_1c").alias("p_code"),
        price.alias("price_value"),
        price_code.alias("price_code"),
        F.try_element_at("price", F.lit(1)).alias("price_raw"),
        total.alias("total_value"),
        total_code.alias("total_code"),
        F.try_element_at("total_quantity", F.lit(1)).alias("total_raw"),
        kept.alias("kept"),
        bad_q.getField("quantity").alias("bad_quantity"),
    )

    def row_code(c: str) -> Column:
        return F.when(F.col(c) != F.lit(OVERFLOW), F.col(c))

    field, code, raw = _first_error(
        [
            ("product_id_1c", F.col("p_code"), F.col("product_id_1c")),
            ("price", row_code("price_code"), F.col("price_raw")),
            ("total_quantity", row_code("total_code"), F.col("total_raw")),
            (
                "quantity",
                F.when(F.col("bad_quantity").isNotNull(), F.lit(INVALID)),
                F.col("bad_quantity"),
            ),
        ]
    )
    ok = field.isNull()
    q_overflow = F.exists(
        "kept",
        lambda e: parse_decimal(e.getField("quantity"), 3, 12)[1] == F.lit(OVERFLOW),
    )
    sid_too_long = F.exists("kept", lambda e: id_too_long(e.getField("stock_id_1c")))
    return base.select(
        "file_id",
        "line_no",
        "product_id_1c",
        F.when(ok, F.col("price_value")).alias("price"),
        F.when(ok, F.col("total_value")).alias("total_quantity"),
        F.when(ok, F.size("kept")).otherwise(F.lit(0)).cast("int").alias("stock_rows"),
        field.alias("error_field"),
        code.alias("error_code"),
        F.when(~ok, error_line()).alias("error_line"),
        raw.alias("raw_value"),
        F.when(ok, F.col("kept")).alias("kept"),
        (
            ok
            & (
                id_too_long("product_id_1c")
                | (F.col("price_code") == F.lit(OVERFLOW))
                | (F.col("total_code") == F.lit(OVERFLOW))
                | q_overflow
                | sid_too_long
            )
        ).alias("violation"),
        "stocks",
    )


STOCK_OUTPUT = [
    "file_id",
    "line_no",
    "product_id_1c",
    "price",
    "total_quantity",
    "stock_rows",
    "error_field",
    "error_code",
    "error_line",
    "raw_value",
]


def explode_first_stocks(lines: DataFrame) -> DataFrame:
    """One row per entry of each record's first ``stocks`` element that has
    both an id and a quantity; positions count the skipped entries too."""
    e = lines.select(
        "file_id",
        "line_no",
        "product_id_1c",
        F.posexplode(_entries()).alias("pos", "entry"),
    )
    return e.filter(_kept(F.col("entry"))).select(
        "file_id",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("stock_pos"),
        "product_id_1c",
        F.col("entry.stock_id_1c").alias("stock_id_1c"),
        F.col("entry.quantity").alias("quantity"),
    )


def stock_entries(valid_stock: DataFrame) -> DataFrame:
    """Kept entries of valid stock records as typed (product, warehouse,
    quantity) rows with folded keys."""
    e = valid_stock.filter(F.col("error_field").isNull()).select(
        "file_id",
        "line_no",
        "product_id_1c",
        F.posexplode(_entries()).alias("pos", "entry"),
    )
    q, _ = parse_decimal(F.col("entry.quantity"), 3, 12)
    return e.filter(_kept(F.col("entry"))).select(
        "file_id",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("stock_pos"),
        "product_id_1c",
        F.col("entry.stock_id_1c").alias("stock_id_1c"),
        q.alias("quantity"),
        fold("product_id_1c").alias("product_key"),
        fold(F.col("entry.stock_id_1c")).alias("stock_key"),
    )
