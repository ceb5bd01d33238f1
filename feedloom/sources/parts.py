"""Stored tables in parts, so that a small change leaves most files as they are.

A part is what shares a value of an expression over the rows, such as the hash of
the key or the month. Each part has a folder of its own, and a snapshot of the
table is a short list of such folders. A job writes the parts that it changes and
takes over the folders of all others unread; one that only drops parts writes no
rows at all. Earlier snapshots stay readable, since no folder is ever changed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F, types as T

from feedloom.functions.keys import fold
from feedloom.sources.snapshots import SnapshotStore

PART_ROWS = 1_000_000


def key_part(keys: Iterable[str], parts: int) -> Column:
    """The part of a row by its folded keys, such as ``64-17``: of 64 parts, number 17."""
    number = F.pmod(F.xxhash64(*(fold(k) for k in keys)), F.lit(parts))
    return F.concat_ws("-", F.lit(parts), number)


def month_part(time: str) -> Column:
    """The month of a row, such as ``202611``; ``none`` without a time."""
    return F.coalesce((F.year(time) * 100 + F.month(time)).cast("string"), F.lit("none"))


class PartedTable:
    """The table ``name`` of a store, which must not have a column ``part``."""

    def __init__(self, store: SnapshotStore, name: str, schema: T.StructType):
        self.store = store
        self.name = name
        self.schema = schema

    def folders(self) -> dict[str, str] | None:
        """Part to folder in the current snapshot; None if there is no snapshot."""
        parts = self.store.current(f"{self.name}_parts")
        return None if parts is None else {r["part"]: r["folder"] for r in parts.collect()}

    def read(self, folders: dict[str, str]) -> DataFrame:
        if not folders:
            return self.store.spark.createDataFrame([], self.schema)
        return self.store.spark.read.schema(self.schema).parquet(*folders.values())

    def write(self, rows: DataFrame, part: Column, kept: dict[str, str]) -> tuple[dict[str, str], dict[str, str]]:
        """Write ``rows`` as parts next to the ``kept`` ones. Returns the folders of
        the new snapshot, and what to commit to make it current."""
        spark = self.store.spark
        path = f"{self.store.root}/{self.name}/{self.store.new_id()}"
        # Brings the rows of a part together, but splits parts that are too large for one task.
        rows.withColumn("part", part).hint("rebalance", F.col("part")).write.partitionBy("part").parquet(path)
        written = spark.read.schema("part string").parquet(path).distinct().collect()
        folders = kept | {r["part"]: f"{path}/part={r['part']}" for r in written}
        listed = spark.createDataFrame(list(folders.items()), "part string, folder string").coalesce(1)
        return folders, {f"{self.name}_parts": self.store.write(f"{self.name}_parts", listed)}
