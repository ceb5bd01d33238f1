"""Wiring of one data folder: inputs, scanned XML, validated records and
per-delivery verdicts, built once and shared by every job.

``FeedData(spark, base_dir)`` covers the whole inbox. ``FeedData(spark,
base_dir, delivery_ids=[...])`` restricts every record table to the files
of the given deliveries with a ``file_id IN (...)`` filter that reaches the
Parquet scans, so a one-delivery job reads only that delivery's row groups.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.functions.keys import fold
from feedloom.operators import checks, deliveries as dl, validate as va
from feedloom.session import new_workspace
from feedloom.sources.tables import Tables
from feedloom.sources.xml_scan import SCAN_SCHEMA, scan_xml


class FeedData:
    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        delivery_ids: list[int] | None = None,
        tables: dict[str, DataFrame] | None = None,
        feeds: tuple[str, ...] = (dl.FLAG, dl.PRICE, dl.STOCK),
        scan: DataFrame | None = None,
    ):
        self.spark = spark
        self.base_dir = base_dir
        self.t = Tables(spark, base_dir, tables)
        # Feeds whose records are read; a one-delivery job reads only its own.
        self.feeds = tuple(feeds)
        self.delivery_ids = delivery_ids
        # Raw XML that was scanned and written before.
        self._scanned = scan
        self._file_ids: list[int] | None = None
        self._workspace = new_workspace(spark, "staged")
        if delivery_ids is not None:
            rows = (
                self.t.feed_files.filter(F.col("delivery_id").isin(delivery_ids))
                .select("file_id")
                .collect()
            )
            self._file_ids = sorted(r[0] for r in rows)

    def _staged(self, name: str, df: DataFrame) -> DataFrame:
        """Compute ``df`` once: write it to this job's own folder and read it
        back. Nothing is shared with other jobs, which see the inbox afresh, and
        Spark knows the table's size when it chooses a join."""
        path = f"{self._workspace}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # ------------------------------------------------------------ inputs

    def _restrict(self, df: DataFrame) -> DataFrame:
        if self._file_ids is None:
            return df
        return df.filter(F.col("file_id").isin(self._file_ids))

    @cached_property
    def files(self) -> DataFrame:
        return self._restrict(self.t.feed_files)

    @cached_property
    def scan(self) -> DataFrame:
        """Expat scan of the raw XML files, staged: it feeds verdicts,
        headers and records, and parsing is the costliest step per byte.
        Skipped outright when the selected files include no raw XML."""
        if self._scanned is not None:
            return self._scanned
        xml = self._restrict(self.t.feed_xml)
        if self._file_ids is not None and xml.select("file_id").limit(1).count() == 0:
            # An empty frame the planner knows is empty (no scan, no shuffle).
            return self.spark.range(0).select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in SCAN_SCHEMA.fields]
            )
        return self._staged("scan", scan_xml(xml))

    @cached_property
    def facts(self) -> DataFrame:
        return self._staged("facts", dl.file_facts(self.files, self.scan))

    @cached_property
    def deliveries(self) -> DataFrame:
        return self._staged("deliveries", dl.deliveries(self.facts))

    def files_of(self, feed: str) -> DataFrame:
        return self.facts.filter(F.col("feed") == F.lit(feed)).select("file_id")

    def _with_delivery(self, df: DataFrame) -> DataFrame:
        return df.join(self.facts.select("file_id", "delivery_id"), "file_id")

    # ----------------------------------------------------------- records

    @cached_property
    def price_lines(self) -> DataFrame:
        """Price records: pre-scanned rows plus records of XML-held price files."""
        scanned = self._restrict(self.t.price_feed_lines)
        xml = va.xml_price_records(self.scan, self.files_of(dl.PRICE))
        return scanned.unionByName(xml)

    @cached_property
    def stock_lines(self) -> DataFrame:
        scanned = self._restrict(self.t.stock_feed_lines)
        xml = va.xml_stock_records(self.scan, self.files_of(dl.STOCK))
        return scanned.unionByName(xml)

    @cached_property
    def flag_lines(self) -> DataFrame:
        return va.xml_flag_records(self.scan, self.files_of(dl.FLAG))

    # Validated records feed the verdicts, the quarantine, the reports and the
    # staged rows; they are written once so each
    # record is parsed and checked once per job.

    @cached_property
    def price_valid(self) -> DataFrame:
        v = va.validate_price(self.price_lines)
        out = self._with_delivery(v.select("*", va.price_violation(v).alias("violation")))
        return self._staged("price", out)

    @cached_property
    def flag_valid(self) -> DataFrame:
        v = va.validate_flags(self.flag_lines)
        out = self._with_delivery(v.select("*", va.flag_violation().alias("violation")))
        return self._staged("flags", out)

    @cached_property
    def stock_valid(self) -> DataFrame:
        return self._staged("stock", self._with_delivery(va.validate_stock(self.stock_lines)))

    @cached_property
    def stock_entries(self) -> DataFrame:
        entries = va.stock_entries(self.stock_valid)
        return self._staged("entries", entries.join(self.facts.select("file_id", "delivery_id"), "file_id"))

    # ----------------------------------------------------------- checks

    def validated(self) -> dict[str, DataFrame]:
        """Validated records of the feeds this data covers, by feed."""
        frames = {dl.FLAG: lambda: self.flag_valid, dl.PRICE: lambda: self.price_valid, dl.STOCK: lambda: self.stock_valid}
        return {feed: make() for feed, make in frames.items() if feed in self.feeds}

    @cached_property
    def duplicate_keys(self) -> DataFrame:
        """Repeated keys, staged: verdicts and failure messages both need them, and
        finding them takes all records."""
        found = checks.duplicate_keys(
            price_valid=self.price_valid if dl.PRICE in self.feeds else None,
            stock_valid=self.stock_valid if dl.STOCK in self.feeds else None,
            entries=self.stock_entries if dl.STOCK in self.feeds else None,
            flag_valid=self.flag_valid if dl.FLAG in self.feeds else None,
            stage=lambda hashes: self._staged("repeated_hashes", hashes),
        )
        return self._staged("duplicate_keys", found)

    @cached_property
    def verdicts(self) -> DataFrame:
        """Status of every delivery, computed once and kept as a small local
        table: it is metadata (one row per delivery), and every later step
        that branches on it would otherwise re-run validation."""
        counts = checks.record_counts(list(self.validated().values()))
        return self._staged("verdicts", checks.verdicts(self.deliveries, counts, self.duplicate_keys))

    def applied(self, feed: str) -> DataFrame:
        """Deliveries of ``feed`` that change tables, with ``seq`` = arrival rank."""
        return self.verdicts.filter((F.col("feed") == F.lit(feed)) & F.col("apply")).select(
            "delivery_id", F.col("apply_order").cast("long").alias("seq"), "flag"
        )

    # ------------------------------------------------- staged valid rows

    def staged_prices(self, applied: DataFrame | None = None) -> DataFrame:
        v = self.price_valid.filter(F.col("error_field").isNull())
        if applied is not None:
            v = v.join(applied.select("delivery_id"), "delivery_id", "left_semi")
        return v.select("delivery_id", *[c for c in va.PRICE_OUTPUT if c not in ("error_field", "error_code", "error_line", "raw_value", "file_id", "line_no")])

    def staged_flags(self, applied: DataFrame | None = None) -> DataFrame:
        v = self.flag_valid.filter(F.col("error_field").isNull())
        if applied is not None:
            v = v.join(applied.select("delivery_id"), "delivery_id", "left_semi")
        return v.select("delivery_id", "id_1c", "it_ya")

    def stock_feed(self, applied: DataFrame | None = None) -> DataFrame:
        """Valid stock records keyed by folded product id."""
        v = self.stock_valid.filter(F.col("error_field").isNull())
        if applied is not None:
            v = v.join(applied.select("delivery_id"), "delivery_id", "left_semi")
        return v.select(
            "delivery_id",
            "product_id_1c",
            fold("product_id_1c").alias("product_key"),
            "price",
            "total_quantity",
        )

    def first_delivery(self, feed: str) -> int | None:
        """The earliest-arriving delivery of ``feed`` (one id to the driver).

        Decided from file metadata alone: the feed of a delivery is the one
        its smallest file's name routes to.
        """
        f = self.t.feed_files
        per = f.groupBy("delivery_id").agg(
            F.min("received_at").alias("arrival"),
            F.min_by("file_name", "file_id").alias("file_name"),
        )
        row = (
            per.filter(dl.feed_of("file_name") == F.lit(feed))
            .orderBy("arrival", "delivery_id")
            .select("delivery_id")
            .first()
        )
        return None if row is None else row[0]

    @cached_property
    def verdict_rows(self) -> dict[int, dict]:
        """Verdicts as plain rows, one per delivery (metadata, not records);
        the control flow of imports and replays branches on them."""
        cols = ["delivery_id", "feed", "flag", "apply", "status", "apply_order", F.unix_micros("arrival").alias("arrival")]
        return {r["delivery_id"]: r.asDict() for r in self.verdicts.select(*cols).collect()}

    def verdict_of(self, delivery_id: int) -> dict | None:
        return self.verdict_rows.get(delivery_id)

    def applied_in_order(self, feed: str) -> list[dict]:
        rows = [v for v in self.verdict_rows.values() if v["feed"] == feed and v["apply"]]
        return sorted(rows, key=lambda v: v["apply_order"])
