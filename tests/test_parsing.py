"""Field parsers on hand-written values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from feedloom.functions.keys import fold, id_too_long
from feedloom.functions.parsing import first_amount, flag_is_true, parse_bool, parse_date, parse_decimal, required


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def evaluate(spark, values, fn):
    df = one_col(spark, values)
    v, c = fn(F.col("s"))
    return [(r[0], r[1]) for r in df.select(v, c).collect()]


def test_required(spark):
    df = one_col(spark, [None, "", " ", "x"])
    assert [r[0] for r in df.select(required("s")).collect()] == ["missing", "missing", None, None]


def test_booleans(spark):
    got = evaluate(spark, ["TRUE", "\tfalse\t", "", " ", "1", None, "да", " True \n"], parse_bool)
    assert got == [
        (1, None), (0, None), (None, "missing"), (None, "invalid"),
        (None, "invalid"), (None, "missing"), (None, "invalid"), (1, None),
    ]


def test_dates_accepted(spark):
    got = evaluate(
        spark,
        ["2024-01-05T23:30:00-05:00", "2024-01-05", "0001-01-01T00:00:00", " ", None,
         "2024-01-05 10:00", "2024-01-05T10:00:00.123456789Z", "2024-01-05T10:00:00+0300"],
        parse_date,
    )
    d = dt.date(2024, 1, 5)
    assert got == [
        (d, None), (d, None), (dt.date(1, 1, 1), None), (None, None), (None, None),
        (d, None), (d, None), (d, None),
    ]


def test_dates_rejected(spark):
    bad = ["2024-99-99", "2023-02-29T00:00:00", "2024-1-5", "2024-01-05T25:00:00", "20240105",
           "05.01.2024", "2024-W01-1", "0000-01-01", "2024-01-05Tjunk"]
    assert all(r == (None, "invalid") for r in evaluate(spark, bad, parse_date))


def test_decimals(spark):
    got = evaluate(
        spark,
        ["1.005", "-1.005", "1e3", ".5", " 1.5 ", None, "", "1,5", "NaN", "Infinity", "1_000",
         "9999999999999.995", "n/a"],
        lambda c: parse_decimal(c, 2, 13),
    )
    assert got == [
        (Decimal("1.01"), None), (Decimal("-1.01"), None), (Decimal("1000.00"), None),
        (Decimal("0.50"), None), (Decimal("1.50"), None), (None, "missing"), (None, "invalid"),
        (None, "invalid"), (None, "invalid"), (None, "invalid"), (None, "invalid"),
        (None, "overflow"), (None, "invalid"),
    ]


def test_first_amount(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([""],), ([" "],), (["2.5", "9"],), (["abc"],), ([None, "1"],)], "a array<string>"
    )
    v, c = first_amount(F.col("a"), 4, 11)
    got = [(r[0], r[1]) for r in df.select(v, c).collect()]
    assert got == [
        (Decimal("0"), None), (Decimal("0"), None), (Decimal("0"), None), (None, "invalid"),
        (Decimal("2.5"), None), (None, "invalid"), (Decimal("0"), None),
    ]


def test_flags(spark):
    df = one_col(spark, [None, "1", " TRUE ", "true", "yes", "\ttrue\t", "false"])
    assert [r[0] for r in df.select(flag_is_true("s")).collect()] == [False, False, True, True, False, True, False]


def test_fold_and_length(spark):
    df = one_col(spark, ["AbC  ", " abc", "abc\t", "x" * 36 + "   ", "x" * 37])
    rows = df.select(fold("s"), id_too_long("s")).collect()
    assert [r[0] for r in rows] == ["abc", " abc", "abc\t", "x" * 36, "x" * 37]
    assert [r[1] for r in rows] == [False, False, False, False, True]
