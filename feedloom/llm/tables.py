"""Reading the corpus tables and cutting lineages between steps."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedloom.session import checkpoint_root
from feedloom.sources.tables import table_path


# Bytes of rows that Spark hands to Python at a time. With a last row, texts still fit
# into one slice of ``text_slices``.
BATCH_BYTES = 15 << 18
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started in here hand rows to Python in small batches. Spark and Python both
    hold a batch in every task, which by default may take 64 MB."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``, where a
    lost executor can't take results along. A local session without that
    setting gets a temporary folder."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        try:
            root = checkpoint_root(spark)
        except RuntimeError:
            if not context.master.startswith("local["):
                raise
            root = tempfile.mkdtemp(prefix="feedloom-")
        context.setCheckpointDir(root)
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once. As a Parquet table its size is known, so Spark reads
    small steps in few tasks and joins them without a shuffle."""
    return written(df, "step")


def written(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table of its own in the shared folder, compressed
    as the session says if ``compression`` names nothing else."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    with small_batches(df.sparkSession):
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
