"""Typed parsing of feed text as Spark column expressions.

Each parser returns a ``(value, code)`` pair of columns: ``code`` is null for
a good value, else ``missing``, ``invalid`` or ``overflow``; ``value`` is null
whenever ``code`` is set. They never use Spark's lenient casts on raw text
(``yes`` casts to true, ``2024`` to a date): a regular-expression guard
decides the shape first, and only then a ``try_`` cast or parse computes the
value. All of it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MISSING = "missing"
INVALID = "invalid"
OVERFLOW = "overflow"

# Optional sign; digits with an optional fraction, or a fraction alone; then
# an optional exponent. Python-only forms (NaN, Infinity, 1_000) and comma
# decimals do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ZERO_PATTERN = r"^[+-]?(0+(\.0*)?|\.0+)[eE]"

# ISO calendar date, optionally with a time (T or one space), seconds and a
# fraction, and then Z or a numeric offset. Field ranges are checked here;
# whether the day exists is checked by the date parse.
DATE_PATTERN = (
    r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?"
    r"(Z|[+-]([01][0-9]|2[0-3]):?[0-5][0-9])?)?$"
)

# Date-time with seconds, used by report times: optional fraction and offset.
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around values: the Unicode White_Space characters.
WHITE_SPACE = (
    " \t\n\r\f\u000b\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(c: str | Column) -> Column:
    """Remove surrounding white space (Unicode-aware, tabs and newlines too)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def normalized_flag(c: str | Column) -> Column:
    """Stripped, lower-cased text of a control flag element."""
    return F.lower(strip(c))


def flag_is_true(c: str | Column) -> Column:
    """A control flag counts only when its text is ``true``; never null."""
    return F.coalesce(normalized_flag(c) == F.lit("true"), F.lit(False))


def required(c: str | Column) -> Column:
    """Code of a required id: missing when null or empty; never trimmed."""
    c = _col(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(MISSING))


def parse_bool(c: str | Column) -> tuple[Column, Column]:
    """``true``/``false`` in any case, surrounding blanks ignored, to 1/0."""
    c = _col(c)
    s = F.lower(strip(c))
    value = (
        F.when(s == F.lit("true"), F.lit(1))
        .when(s == F.lit("false"), F.lit(0))
        .cast("tinyint")
    )
    code = F.when(c.isNull() | (c == F.lit("")), F.lit(MISSING)).when(
        value.isNull(), F.lit(INVALID)
    )
    return F.when(code.isNull(), value), code


def parse_date(c: str | Column) -> tuple[Column, Column]:
    """ISO date or date-time to the calendar date as written.

    Blank or null text is an absent date (null value, null code). An offset
    never shifts the date.
    """
    s = strip(c)
    head = F.substring(s, 1, 10)
    parsed = F.when(
        s.rlike(DATE_PATTERN) & (F.substring(s, 1, 4) != F.lit("0000")),
        F.try_to_date(head, "yyyy-MM-dd"),
    )
    blank = _col(c).isNull() | (s == F.lit(""))
    code = F.when(~blank & parsed.isNull(), F.lit(INVALID))
    return F.when(~blank, parsed), code


def _wide(s: Column, scale: int) -> Column:
    """The number rounded to ``scale`` places, null beyond 38 digits. The cast
    alone gives null for a zero with a large exponent."""
    zero = F.when(s.rlike(ZERO_PATTERN), F.lit(0).cast(f"decimal(38,{scale})"))
    return F.coalesce(s.try_cast(f"decimal(38,{scale})"), zero)


def parse_decimal(
    c: str | Column, scale: int, int_digits: int, missing_if_empty: bool = False
) -> tuple[Column, Column]:
    """Exact decimal rounded half away from zero to ``scale`` places.

    Null text is missing (and so is empty text when ``missing_if_empty``);
    text not of the numeric form is invalid; a rounded magnitude of
    ``10 ** int_digits`` or more is overflow.
    """
    c = _col(c)
    s = strip(c)
    wide = _wide(s, scale)
    limit = F.lit(10**int_digits).cast(f"decimal(38,{scale})")
    absent = c.isNull() | (c == F.lit("")) if missing_if_empty else c.isNull()
    code = (
        F.when(absent, F.lit(MISSING))
        .when(~s.rlike(NUMBER_PATTERN), F.lit(INVALID))
        .when(wide.isNull() | (F.abs(wide) >= limit), F.lit(OVERFLOW))
    )
    value = F.when(code.isNull(), wide.cast(f"decimal({int_digits + scale},{scale})"))
    return value, code


def first_amount(arr: str | Column, scale: int, int_digits: int) -> tuple[Column, Column]:
    """First element of a repeated amount element; absent or empty is zero."""
    first = F.try_element_at(_col(arr), F.lit(1))
    value, code = parse_decimal(first, scale, int_digits)
    zero = first.isNull() | (first == F.lit(""))
    target = f"decimal({int_digits + scale},{scale})"
    return (
        F.when(zero, F.lit(0).cast(target)).otherwise(value),
        F.when(~zero, code),
    )


# --------------------------------------------------------------- staged
#
# The functions above build each check from raw text in one expression,
# which is convenient for a single column. For many columns per record the
# validators stage the work instead: strip once, parse once, then derive
# codes and values from those columns, so no regular expression or parse
# runs twice per value.


def stage_strip(c: str) -> Column:
    return strip(c).alias(f"_s_{c}")


def stage_parse_date(c: str) -> Column:
    s = F.col(f"_s_{c}")
    return F.when(
        s.rlike(DATE_PATTERN) & (F.substring(s, 1, 4) != F.lit("0000")),
        F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"),
    ).alias(f"_p_{c}")


def staged_date(c: str) -> tuple[Column, Column]:
    blank = F.col(c).isNull() | (F.col(f"_s_{c}") == F.lit(""))
    parsed = F.col(f"_p_{c}")
    return F.when(~blank, parsed), F.when(~blank & parsed.isNull(), F.lit(INVALID))


def staged_bool(c: str) -> tuple[Column, Column]:
    raw = F.col(c)
    low = F.lower(F.col(f"_s_{c}"))
    value = F.when(low == F.lit("true"), F.lit(1)).when(low == F.lit("false"), F.lit(0)).cast("tinyint")
    code = (
        F.when(raw.isNull() | (raw == F.lit("")), F.lit(MISSING))
        .when(~low.isin("true", "false"), F.lit(INVALID))
    )
    return F.when(code.isNull(), value), code


def stage_parse_decimal(c: str, scale: int) -> list[Column]:
    s = F.col(f"_s_{c}")
    return [
        s.rlike(NUMBER_PATTERN).alias(f"_n_{c}"),
        _wide(s, scale).alias(f"_w_{c}"),
    ]


def staged_decimal(c: str, scale: int, int_digits: int) -> tuple[Column, Column]:
    wide = F.col(f"_w_{c}")
    limit = F.lit(10**int_digits).cast(f"decimal(38,{scale})")
    code = (
        F.when(F.col(c).isNull(), F.lit(MISSING))
        .when(~F.col(f"_n_{c}"), F.lit(INVALID))
        .when(wide.isNull() | (F.abs(wide) >= limit), F.lit(OVERFLOW))
    )
    return F.when(code.isNull(), wide.cast(f"decimal({int_digits + scale},{scale})")), code
