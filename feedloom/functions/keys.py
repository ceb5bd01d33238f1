"""Key folding: how feed ids match stored ids.

The stored tables compare external ids the way a case-insensitive SQL
collation with trailing-space padding does: case does not matter and
trailing U+0020 spaces do not matter, while leading spaces, tabs and accents
do. Folding both sides to ``lower(rtrim(id))`` turns that match into a plain
equi-join, which Spark can hash-partition, broadcast or sort-merge.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Longest external id a stored table accepts, not counting trailing spaces.
MAX_ID_LENGTH = 36


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_spaces(c: str | Column) -> Column:
    return F.rtrim(_col(c))


def fold(c: str | Column) -> Column:
    """Match key of an external id: lower case, trailing spaces removed."""
    return F.lower(strip_trailing_spaces(c))


def id_too_long(c: str | Column) -> Column:
    """True when an id exceeds the stored width once trailing spaces go."""
    return F.length(strip_trailing_spaces(c)) > MAX_ID_LENGTH
