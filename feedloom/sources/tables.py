"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.schemas import TABLES

# Tables that are empty until something is reported or announced.
OPTIONAL = ("import_reports", "feed_manifest")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named table from ``base_dir`` with its explicit schema.

    Columns are selected by name, so extra columns in the files are ignored
    and the column order always matches the schema.
    """
    schema = TABLES[name]
    if name in OPTIONAL and not _exists(spark, table_path(base_dir, name)):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    return df.select(*schema.fieldNames())


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` of ``base_dir`` as a file stream.

    A table stored as a folder streams its new files as they land; a table
    stored as a single file is picked out of its folder by name.
    """
    schema = TABLES[name]
    path = table_path(base_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path).select(*schema.fieldNames())
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir).select(*schema.fieldNames())


class Tables:
    """Lazy access to the input tables of one data folder.

    ``overrides`` replaces named tables, for example with the current
    committed snapshots of the stored tables or with the file rows a stream
    has delivered so far.
    """

    def __init__(self, spark: SparkSession, base_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
