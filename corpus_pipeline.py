"""From raw documents to packed training sequences, in five stages.

Each stage takes and returns the columns of ``documents``; the last one returns
the pieces of the training sequences. ``run`` reads the result of every stage from
a written table, so a failure never costs more than one stage.

Stages whose last step hands whole texts to Python write their result themselves.
That step then gets its rows in small batches whoever reads the result; by default
a batch may hold all texts of a task, several times over in Spark and in Python, and
executors keep the memory that it took.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.llm.decontamination import without_passages
from feedloom.llm.language_id import UNKNOWN, identify, train
from feedloom.llm.ngram_join import similar_documents
from feedloom.llm.packing import packed
from feedloom.llm.secrets import mask_secrets
from feedloom.llm.tables import read, saved, written


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit no language better
    than all others together. The labels in ``lang`` teach the languages; where
    there are none to learn from, all texts with letters stay."""
    model = train(docs)
    if not model.languages:
        return written(docs.where(F.col("text").rlike(r"\p{L}")), "language", "zstd")
    # Columns of the documents may have any names.
    plain = docs.toDF(*(name if name == "text" else f"_{i}" for i, name in enumerate(docs.columns)))
    found = identify(plain, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5))
    return written(found.select(plain.columns).toDF(*docs.columns), "language", "zstd")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of documents that links of 0.8 similarity in five-word shingles connect,
    keep the one with the smallest doc_id. Rows without a doc_id and rows that
    share one are judged by their texts like all others: one of several equal
    rows stays, and a row without a doc_id only if no linked one has any."""
    ids = docs.agg(F.count("*").alias("rows"), F.count_distinct("doc_id").alias("different")).first()
    numbered = docs.withColumn("_row", F.col("doc_id"))
    if ids["rows"] != ids["different"]:
        numbered = saved(docs.orderBy(F.asc_nulls_last("doc_id")).withColumn("_row", F.monotonically_increasing_id()))
    found = similar_documents(numbered.select(F.col("_row").alias("doc_id"), "text"))
    # As a written table its size is known, so texts only move if it is large.
    copies = saved(found.where("component_id != doc_id").select(F.col("doc_id").alias("_row")).distinct())
    return numbered.join(copies, "_row", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more,
    and cut the passages out of all others. Every row is judged by its own text."""
    kept = without_passages(docs, read(spark, base_dir, "benchmark"))
    return written(kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns), "decontamination", "zstd")


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mask credentials in the texts and keep all documents."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the texts into sequences of 1,024 tokens."""
    return packed(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", training_sequences),
]
# Stages that return a written table.
WRITTEN = (known_language, without_benchmarks)


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of ``base_dir``."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stage(spark, docs, base_dir)
        if stage not in WRITTEN:
            docs = written(docs, name)
    return docs
