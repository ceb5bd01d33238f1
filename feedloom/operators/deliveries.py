"""Inbox metadata: routing, control flags, export dates and arrival order.

A delivery is one logical export that may arrive as several shard files
sharing its ``delivery_id``. Everything here works on file-level metadata
(one row per file, or per delivery), never on records, so these frames stay
small even when the record tables are huge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from feedloom.functions.parsing import DATE_PATTERN, flag_is_true, strip
from feedloom.sources.xml_scan import xml_verdicts

FLAG = "flag"
PRICE = "price"
STOCK = "stock"
UNKNOWN = "unknown"

# File names that select a feed, compared exactly (case and blanks matter).
FEED_FILE_NAMES = {
    "prod_dop.xml": FLAG,
    "warehouses.xml": PRICE,
    "stock_prices.xml": STOCK,
}
FEED_FILE_OF = {feed: name for name, feed in FEED_FILE_NAMES.items()}
KNOWN_FEEDS = (FLAG, PRICE, STOCK)


def feed_of(name: str | Column) -> Column:
    """Feed selected by an exact file name, ``unknown`` otherwise."""
    name = F.col(name) if isinstance(name, str) else name
    expr = F.lit(UNKNOWN)
    for file_name, feed in reversed(FEED_FILE_NAMES.items()):
        expr = F.when(name == F.lit(file_name), F.lit(feed)).otherwise(expr)
    return expr


def route_files(feed_files: DataFrame) -> DataFrame:
    """Every ``*.xml`` file (case-sensitive suffix) with its feed."""
    return feed_files.filter(F.col("file_name").endswith(".xml")).select(
        "file_id", "delivery_id", "file_name", feed_of("file_name").alias("feed")
    )


def file_facts(feed_files: DataFrame, scan: DataFrame) -> DataFrame:
    """Per file: feed, readability, control flag and export date.

    Files held as raw XML take their header from the scan (first ``delete``
    or, for the stock feed, first ``Reset`` element; first ``info_update``);
    pre-scanned files take it from their metadata columns. A file is
    readable when it is not empty and, if held as XML, well formed.
    """
    v = xml_verdicts(scan).select(
        "file_id",
        "well_formed",
        F.col("error").alias("xml_error"),
        F.col("export_date").alias("xml_export_date"),
        "delete_text",
        "reset_text",
    )
    f = feed_files.join(v, "file_id", "left")
    feed = feed_of("file_name")
    in_xml = F.col("well_formed").isNotNull()
    raw_flag = F.when(
        in_xml,
        F.when(feed == F.lit(STOCK), F.col("reset_text")).otherwise(F.col("delete_text")),
    ).otherwise(F.col("flag_text"))
    readable = (F.col("size_bytes") != 0) & F.coalesce(F.col("well_formed"), F.lit(True))
    return f.select(
        "file_id",
        "delivery_id",
        "file_name",
        "received_at",
        "size_bytes",
        feed.alias("feed"),
        in_xml.alias("in_xml"),
        readable.alias("readable"),
        "xml_error",
        raw_flag.alias("flag_raw"),
        F.when(in_xml & ~F.col("well_formed"), F.lit(None).cast("boolean"))
        .otherwise(flag_is_true(raw_flag))
        .alias("flag"),
        F.when(in_xml, F.col("xml_export_date"))
        .otherwise(F.col("export_date"))
        .alias("export_date"),
    )


def control_flags(facts: DataFrame) -> DataFrame:
    """Full-snapshot flag per file of a known feed."""
    return facts.filter(F.col("feed") != F.lit(UNKNOWN)).select("file_id", "flag")


def export_dates(facts: DataFrame) -> DataFrame:
    return facts.select("file_id", "export_date")


def deliveries(facts: DataFrame) -> DataFrame:
    """One row per delivery: its feed, header (from the file with the
    smallest id), arrival time, readability and arrival rank.

    ``apply_order`` ranks all deliveries by earliest ``received_at``, ties by
    ``delivery_id``. The window is global, but this frame has one row per
    delivery, so the single sorted partition holds metadata only.
    """
    first = F.min_by(
        F.struct("file_name", "feed", "flag", "export_date", "file_id"), F.col("file_id")
    )
    d = facts.groupBy("delivery_id").agg(
        first.alias("first"),
        F.count("*").alias("files"),
        F.min("received_at").alias("arrival"),
        F.max("received_at").alias("last_received"),
        F.bool_and("readable").alias("readable"),
    )
    order = Window.orderBy("arrival", "delivery_id")
    return d.select(
        "delivery_id",
        F.col("first.file_name").alias("file_name"),
        F.col("first.feed").alias("feed"),
        F.coalesce(F.col("first.flag"), F.lit(False)).alias("flag"),
        F.col("first.export_date").alias("export_date"),
        F.col("first.file_id").alias("first_file_id"),
        "files",
        "arrival",
        "last_received",
        "readable",
        F.row_number().over(order).cast("int").alias("apply_order"),
    )


def shard_consistency(feed_files: DataFrame) -> DataFrame:
    """Per delivery: do its files agree on name, flag text and export date?

    Null counts as a value of its own when counting distinct values.
    """

    def distinct_with_null(c: str) -> Column:
        return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))

    g = feed_files.groupBy("delivery_id").agg(
        F.count("*").alias("files"),
        distinct_with_null("file_name").alias("names"),
        distinct_with_null("flag_text").alias("flags"),
        distinct_with_null("export_date").alias("export_dates"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return g.select(
        "delivery_id",
        "files",
        F.col("names").cast("long").alias("names"),
        F.col("flags").cast("long").alias("flags"),
        F.col("export_dates").cast("long").alias("export_dates"),
        ((F.col("names") == 1) & (F.col("flags") == 1) & (F.col("export_dates") == 1)).alias(
            "consistent"
        ),
        "first_received",
        "last_received",
    )


def export_timestamp(c: str | Column) -> Column:
    """Export time as written: date-only means midnight, offsets ignored.

    Accepts the same forms as :func:`feedloom.functions.parsing.parse_date`;
    anything else is null. Fractions beyond microseconds are truncated.
    """
    s = strip(c)
    ok = s.rlike(DATE_PATTERN) & (F.substring(s, 1, 4) != F.lit("0000"))
    date_part = F.substring(s, 1, 10)
    hm = F.regexp_extract(s, r"^.{10}[T ]([0-9]{2}:[0-9]{2})", 1)
    sec = F.regexp_extract(s, r"^.{10}[T ][0-9]{2}:[0-9]{2}:([0-9]{2})", 1)
    frac = F.regexp_extract(s, r"^.{10}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]{1,6})", 1)
    clock = F.concat(
        F.when(hm == F.lit(""), F.lit("00:00")).otherwise(hm),
        F.lit(":"),
        F.when(sec == F.lit(""), F.lit("00")).otherwise(sec),
        F.when(frac == F.lit(""), F.lit("")).otherwise(F.concat(F.lit("."), frac)),
    )
    day = F.try_to_date(date_part, "yyyy-MM-dd")
    return F.when(
        ok & day.isNotNull(),
        F.concat(date_part, F.lit(" "), clock).try_cast("timestamp_ntz"),
    )


def delivery_progress(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Announced against landed files, one row per delivery of either side.

    A delivery is complete when all its announced files have landed, at the
    moment the last of them did; files nobody announced play no part. A file
    reported more than once counts once, at its earliest arrival.
    """
    key = ["delivery_id", "file_id"]
    files = manifest.select(*key).distinct().withColumn("announced", F.lit(True)).join(
        landed.groupBy(*key).agg(F.min("received_at").alias("received_at")), key, "full"
    )
    here = F.col("announced") & F.col("received_at").isNotNull()
    counts = files.groupBy("delivery_id").agg(
        F.count("announced").alias("expected_files"),
        F.count_if(here).alias("landed_files"),
        F.count_if(F.col("announced").isNull()).alias("unannounced_files"),
        F.max(F.when(here, F.col("received_at"))).alias("last"),
    )
    complete = (F.col("expected_files") > 0) & (F.col("expected_files") == F.col("landed_files"))
    return counts.withColumn("complete", complete).select(
        "delivery_id",
        "expected_files",
        "landed_files",
        "unannounced_files",
        "complete",
        F.when(F.col("complete"), F.col("last")).alias("complete_at"),
    )
