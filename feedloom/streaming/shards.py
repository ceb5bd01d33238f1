"""Price and stock deliveries that arrive split into files of raw XML.

Each file is parsed in the micro-batch that brings it, and only its scanned
records are kept. A delivery consists of the files that were announced for it; it
is applied, by the inbox rules, once they have all landed. Deliveries apply in the
order of their last files. One that turns out to be complete before others that
were applied already takes the stream back to the tables before those, so neither
the order in which files are seen nor a restart changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.functions.times import utc_datetime
from feedloom.operators.deliveries import PRICE, STOCK, delivery_progress, feed_of
from feedloom.plans.context import FeedData
from feedloom.plans.inbox import LEDGER_COLUMNS, apply_inbox
from feedloom.schemas import FEED_FILES, TABLES
from feedloom.sources.snapshots import SnapshotStore
from feedloom.sources.tables import read_table
from feedloom.sources.xml_scan import SCAN_SCHEMA, scan_xml
from feedloom.streaming.inbox import STORED_TABLES, InboxStream, _first

# Landed files, and where the scan of their micro-batch lies.
LANDED = "file_id long, delivery_id long, file_name string, received_at timestamp, size_bytes long, scan string"
LEDGER = "delivery_id long, feed string, status string, valid_records long, rejected_records long, apply_order int, metrics map<string,bigint>"
# Steps whose counts the ledger shows.
METRICS = (
    "db_inserted", "db_updated", "db_deleted",
    "products_updated", "skus_updated", "stocks_upserted", "products_reset", "skus_reset", "stocks_deleted",
)


class ShardStream(InboxStream):
    source = "feed_shards"

    def _described(self, files: DataFrame, scan: str) -> DataFrame:
        """What is kept of landed files. Their sizes are taken before repeated files
        are dropped, so no documents move."""
        size = F.coalesce(F.length("content"), F.lit(0)).cast("long").alias("size_bytes")
        described = files.select("file_id", "delivery_id", "file_name", "received_at", size, F.lit(scan).alias("scan"))
        return described.dropDuplicates(["file_id"])

    def _landed(self, paths: dict[str, str], batch: DataFrame) -> DataFrame:
        """All files landed so far, committed with those of this batch."""
        seen = self._table(paths, "landed_files", LANDED)
        new = batch.join(seen.select("file_id"), "file_id", "left_anti")
        scan = self.store.write("scans", scan_xml(new.dropDuplicates(["file_id"])))
        described = self._described(batch, scan).join(seen.select("file_id"), "file_id", "left_anti")
        return self.store.write_and_commit({"landed_files": seen.unionByName(described)}, "landed")["landed_files"]

    def process(self, batch: DataFrame, batch_id: int, drain: bool = False) -> None:
        paths = self.store.current_paths()
        files = self._landed(paths, batch)
        manifest = read_table(self.spark, self.base_dir, "feed_manifest")
        complete = delivery_progress(manifest, files).where("complete")
        complete = complete.select("delivery_id", F.unix_micros("complete_at").alias("arrival"))
        complete = self.store.read(self.store.write("complete_deliveries", complete))
        due = _first(complete.join(self._table(paths, "run_ledger", "delivery_id long"), "delivery_id", "left_anti"))
        if due is None:
            return

        done, state, earlier = self._state_before(paths, complete, due)
        ledger = self._table(state, "run_ledger", "delivery_id long")
        todo = complete.join(ledger, "delivery_id", "left_anti")
        now = files.join(todo, "delivery_id").join(manifest, ["delivery_id", "file_id"], "left_semi")
        now = self.store.read(self.store.write("files_to_apply", now))
        # One path per micro-batch that brought a file of these deliveries.
        scans = [r["scan"] for r in now.select("scan").distinct().collect()]
        scan = self.spark.read.schema(SCAN_SCHEMA).parquet(*scans).join(now.select("file_id"), "file_id", "left_semi")
        # A delivery arrives with its last file.
        metadata = {"received_at": F.timestamp_micros("arrival"), "export_date": F.lit(None).cast("string"), "flag_text": F.lit(None).cast("string")}
        feed_files = now.withColumns(metadata).select(*FEED_FILES.fieldNames())
        none = {name: self.spark.createDataFrame([], TABLES[name]) for name in ("price_feed_lines", "stock_feed_lines")}
        stored = {name: self.store.read(path) for name, path in state.items() if name in STORED_TABLES}
        data = FeedData(self.spark, self.base_dir, tables=stored | none | {"feed_files": feed_files}, feeds=(PRICE, STOCK), scan=scan)
        run_time = utc_datetime(now.agg(F.max("arrival")).first()[0])
        apply_inbox(data, self.store, run_time, ledger if "run_ledger" in state else None, done, {"earlier_states": earlier})


def stream_shards(spark: SparkSession, base_dir: str, store: SnapshotStore, checkpoint: str) -> DataFrame:
    """Process every file available now; one row per delivery that has landed files.

    ``status`` is ``waiting`` while announced files are missing, or if none were
    announced. ``metrics`` counts what the delivery changed in the tables as earlier
    ones left them, and is empty if it was not applied.
    """
    stream = ShardStream(spark, base_dir, store)
    stream.run(checkpoint, drain=False)
    paths = store.current_paths()
    files, ledger = stream._table(paths, "landed_files", LANDED), stream._table(paths, "run_ledger", LEDGER)
    landed = files.groupBy("delivery_id").agg(feed_of(F.min_by("file_name", "file_id")).alias("landed_feed"))
    return landed.join(ledger, "delivery_id", "left").select(
        "delivery_id",
        F.coalesce("feed", "landed_feed").alias("feed"),
        F.coalesce("status", F.lit("waiting")).alias("status"),
        *LEDGER_COLUMNS[3:],
        F.map_filter("metrics", lambda name, _: name.isin(*METRICS)).alias("metrics"),
    )
