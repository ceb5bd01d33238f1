"""Immutable table snapshots and the commit ledger that names them.

Parquet tables cannot be updated in place, and overwriting a directory that
is also being read empties it. So every job writes each next table state to
a new directory and then commits by appending one row to a small ledger
table naming all directories written together. Readers take each table
from the latest committed row naming it: a run that dies before its commit
is invisible, and the previous snapshot stays the backup. Written snapshots
also cut the query lineage, so long chains of deliveries never grow a plan.

This is a naming convention over ``DataFrame.write`` for a single writer,
not a table format.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("commit_id", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("label", T.StringType()),
        T.StructField("tables", T.MapType(T.StringType(), T.StringType())),
    ]
)


class SnapshotStore:
    """Snapshots under ``root``; ``root`` should be a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger_path = f"{self.root}/_commits"

    @staticmethod
    def new_id() -> str:
        return uuid.uuid4().hex

    def write(self, name: str, df: DataFrame, partitions: int | None = None) -> str:
        """Write ``df`` as a new snapshot directory of table ``name``."""
        path = f"{self.root}/{name}/{self.new_id()}"
        out = df if partitions is None else df.repartition(partitions)
        out.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return path

    def read(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def commit(self, tables: dict[str, str], label: str = "") -> str:
        """Make the given snapshot paths current, all at once."""
        commit_id = uuid.uuid4().hex
        row = [(commit_id, _dt.datetime.now(_dt.timezone.utc), label, tables)]
        self.spark.createDataFrame(row, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.ledger_path
        )
        return commit_id

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        except Exception as exc:  # no commit yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], LEDGER_SCHEMA)
            raise

    def current_paths(self) -> dict[str, str]:
        """Latest committed path of every table (a handful of rows)."""
        c = self.commits().select("committed_at", "commit_id", F.explode("tables").alias("t", "p"))
        latest = c.groupBy("t").agg(F.max_by("p", F.struct("committed_at", "commit_id")).alias("p"))
        return {r["t"]: r["p"] for r in latest.collect()}

    def current(self, name: str) -> DataFrame | None:
        path = self.current_paths().get(name)
        return None if path is None else self.read(path)

    def write_and_commit(self, tables: dict[str, DataFrame], label: str = "") -> dict[str, DataFrame]:
        """Write all tables, commit them together, return them read back."""
        paths = {name: self.write(name, df) for name, df in tables.items()}
        self.commit(paths, label)
        return {name: self.read(p) for name, p in paths.items()}


def load_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_rows: int = 10_000) -> None:
    """Append ``df`` to a database table over JDBC in batches of ``batch_rows``.

    Each task opens its own connection and sends inserts in batches; the
    degree of parallelism is the frame's partition count.
    """
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_rows))
        .options(**(properties or {}))
        .mode("append")
        .save()
    )
