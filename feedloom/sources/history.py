"""Run history as a JSON array file: reading it back and exporting it.

The exported history is the retained window (24 hours of reports), which
is what a report endpoint serves; the committed ``import_reports``
snapshots hold the full history as Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from feedloom.schemas import IMPORT_REPORTS, REPORT_COLUMNS

EXPORT_NAME = "import_reports.json"


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Reports of a JSON array file with the fixed nested schema.

    A missing file is an empty history; an unreadable one yields only
    all-null rows, which are dropped.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], IMPORT_REPORTS)
    df = spark.read.schema(IMPORT_REPORTS).option("multiLine", "true").option("mode", "PERMISSIVE").json(path)
    return drop_empty_rows(df)


def drop_empty_rows(df: DataFrame) -> DataFrame:
    any_set = F.lit(False)
    for c in REPORT_COLUMNS:
        any_set = any_set | F.col(c).isNotNull()
    return df.filter(any_set)


def history_json_lines(history: DataFrame) -> DataFrame:
    """Text lines forming one JSON array: ``[obj``, ``,obj`` ..., ``]``.

    Every field is written, nulls included; non-ASCII text stays as is.
    """
    obj = F.to_json(F.struct(*REPORT_COLUMNS), {"ignoreNullFields": "false"})
    order = Window.orderBy("_seq")
    rows = history.select(obj.alias("j"), F.monotonically_increasing_id().alias("_seq"))
    body = rows.select(
        F.concat(F.when(F.row_number().over(order) == 1, F.lit("[")).otherwise(F.lit(",")), "j").alias("value"),
        F.lit(0).alias("_part"),
        "_seq",
    )
    spark = history.sparkSession
    empty = history.limit(1).count() == 0
    close = spark.createDataFrame([("[]" if empty else "]", 1, 0)], "value string, _part int, _seq long")
    return body.unionByName(close)


def write_history_json(history: DataFrame, folder: str) -> str:
    """Write ``folder/import_reports.json`` as one UTF-8 JSON array.

    The file is written to a fresh staging folder first and then renamed
    over the previous export in one step, so readers see either the old or
    the new export, never a partial one.
    """
    spark = history.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    lines = history_json_lines(history)
    lines.coalesce(1).sortWithinPartitions("_part", "_seq").select("value").write.text(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    stage_path = Path(staging)
    fs = stage_path.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(stage_path) if s.getPath().getName().startswith("part-")]
    target = Path(f"{folder.rstrip('/')}/{EXPORT_NAME}")
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    opts = spark.sparkContext._gateway.new_array(rename, 1)
    opts[0] = rename.OVERWRITE
    fc.rename(parts[0], target, opts)
    fs.delete(stage_path, True)
    return target.toString()
