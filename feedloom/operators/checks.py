"""Per-delivery checks: repeated keys, schema violations, the empty guard
and the resulting status.

A delivery fails as a whole - and changes no table - when one of its files
is empty or not well formed, when two valid records share a folded key, or
when a valid record holds a value the stored columns cannot take. A
delivery without valid records is not applied either (even as a full
snapshot) but does not fail. Everything here is a grouped aggregation by
``delivery_id`` (and key), with map-side partial aggregation, so a delivery
with billions of records is counted without gathering its records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from feedloom.functions.keys import fold
from feedloom.operators.deliveries import UNKNOWN

SUCCESS = "success"
COMPLETED_WITH_ERRORS = "completed_with_errors"
FAILED = "failed"

NOT_WELL_FORMED = "not_well_formed"
DUPLICATE_KEY = "duplicate_key"
SCHEMA_VIOLATION = "schema_violation"


def duplicate_keys(
    price_valid: DataFrame | None = None,
    stock_valid: DataFrame | None = None,
    entries: DataFrame | None = None,
    flag_valid: DataFrame | None = None,
    stage: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Folded keys held by two or more valid records of one delivery.

    Inputs carry ``delivery_id``; any may be left out. Kinds: ``price``
    (product, warehouse), ``stock_product`` (product), ``stock_entry``
    (product, warehouse of kept entries) and ``flag`` (id).

    Only hashes of all keys move; the keys themselves do where a hash repeats.
    ``stage`` writes those hashes, so that Spark knows how few they are.
    """
    ok = F.col("error_field").isNull()
    parts = []
    if price_valid is not None:
        parts.append(
            price_valid.filter(ok).select(
                "delivery_id",
                F.lit("price").alias("kind"),
                fold("product_id_1c").alias("product_key"),
                fold("stock_id_1c").alias("stock_key"),
            )
        )
    if stock_valid is not None:
        parts.append(
            stock_valid.filter(ok).select(
                "delivery_id",
                F.lit("stock_product").alias("kind"),
                fold("product_id_1c").alias("product_key"),
                F.lit(None).cast("string").alias("stock_key"),
            )
        )
    if entries is not None:
        parts.append(entries.select("delivery_id", F.lit("stock_entry").alias("kind"), "product_key", "stock_key"))
    if flag_valid is not None:
        parts.append(
            flag_valid.filter(ok).select(
                "delivery_id",
                F.lit("flag").alias("kind"),
                fold("id_1c").alias("product_key"),
                F.lit(None).cast("string").alias("stock_key"),
            )
        )
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    key = ["delivery_id", "kind", "product_key", "stock_key"]
    # 40 bits take less room, and few different keys share them by chance.
    u = u.withColumn("hash", F.shiftrightunsigned(F.xxhash64(*key), 24))
    again = stage(u.groupBy("hash").count().filter(F.col("count") > 1).select("hash"))
    return (
        u.join(again, "hash", "left_semi")
        .groupBy("hash", *key)
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .drop("hash")
    )


def record_counts(validated: list[DataFrame]) -> DataFrame:
    """Valid and rejected records and schema violations per delivery.

    Each input has ``delivery_id``, ``error_field`` and ``violation``.
    """
    u = None
    for v in validated:
        part = v.select("delivery_id", "error_field", "violation")
        u = part if u is None else u.unionByName(part)
    return u.groupBy("delivery_id").agg(
        F.count_if(F.col("error_field").isNull()).alias("valid_records"),
        F.count_if(F.col("error_field").isNotNull()).alias("rejected_records"),
        F.count_if("violation").alias("violations"),
    )


def verdicts(deliveries: DataFrame, counts: DataFrame, dups: DataFrame) -> DataFrame:
    """Status of every delivery.

    ``status``: ``unknown`` for unrouted names; ``failed`` for an unreadable
    file, a repeated key or a schema violation (``error_type`` names the
    first that applies); ``completed_with_errors`` when records were
    rejected; ``success`` otherwise. ``apply``: the delivery changes tables
    (not failed, at least one valid record).
    """
    dup = dups.groupBy("delivery_id").agg(F.count("*").alias("dup_keys"))
    d = deliveries.join(counts, "delivery_id", "left").join(dup, "delivery_id", "left")
    valid = F.coalesce(F.col("valid_records"), F.lit(0)).cast("long")
    rejected = F.coalesce(F.col("rejected_records"), F.lit(0)).cast("long")
    violations = F.coalesce(F.col("violations"), F.lit(0)).cast("long")
    known = F.col("feed") != F.lit(UNKNOWN)
    readable = F.col("readable")
    error_type = (
        F.when(~known, F.lit(None).cast("string"))
        .when(~readable, F.lit(NOT_WELL_FORMED))
        .when(F.coalesce(F.col("dup_keys"), F.lit(0)) > 0, F.lit(DUPLICATE_KEY))
        .when(violations > 0, F.lit(SCHEMA_VIOLATION))
    )
    status = (
        F.when(~known, F.lit(UNKNOWN))
        .when(error_type.isNotNull(), F.lit(FAILED))
        .when(rejected > 0, F.lit(COMPLETED_WITH_ERRORS))
        .otherwise(F.lit(SUCCESS))
    )
    return d.select(
        *deliveries.columns,
        F.when(readable, valid).otherwise(F.lit(0)).alias("valid_records"),
        rejected.alias("rejected_records"),
        F.when(readable, violations).otherwise(F.lit(0)).alias("violations"),
        # Valid records of the delivery's readable files (unreadable XML
        # files yield no records at all).
        valid.alias("readable_valid_records"),
        error_type.alias("error_type"),
        status.alias("status"),
        (known & error_type.isNull() & readable & (valid > 0)).alias("apply"),
    )
