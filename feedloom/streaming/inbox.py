"""Applying deliveries as their files arrive.

The file-metadata table is read as a file stream. Every micro-batch first
commits the files it brought, then applies the deliveries that are ready, in
arrival order and by the inbox rules, and commits the next tables together
with the ledger and the list of applied files.

* A delivery that was announced is ready once all its announced files have
  landed. One that was not is ready once no file of it has arrived for
  ``settle`` seconds (by ``received_at``, against the newest arrival seen).
  When the input is drained, :func:`stream_inbox` applies what still waits.
* A delivery never overtakes an earlier one that is still waiting.
* A file may land after its delivery, or a later one, was applied. Then the
  stream goes back to the tables as they were before that delivery and applies
  everything from there on again, so the result is always that of one batch run
  over all files.
* Arrived and applied files are part of the committed state, so a micro-batch
  repeated after a failure neither loses a delivery nor applies one twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F

from feedloom.functions.times import utc_datetime
from feedloom.operators.deliveries import delivery_progress
from feedloom.plans.context import FeedData
from feedloom.plans.inbox import LEDGER_COLUMNS, apply_inbox
from feedloom.schemas import FEED_FILES
from feedloom.sources.snapshots import SnapshotStore
from feedloom.sources.tables import read_table, stream_table

STORED_TABLES = (
    "tbl_prod_dop",
    "warehouses",
    "shop_product",
    "shop_product_skus",
    "shop_product_stocks",
    "shop_product_stocks_log",
    "import_reports",
)
# What a state consists of: the tables, and the deliveries and files in them.
STATE = (*STORED_TABLES, "run_ledger", "applied_files")
EARLIER_STATES = "applied long, tables map<string,string>"
ARRIVAL_ORDER = ("arrival", "delivery_id")


def _before(bound: Row | None) -> Column:
    """Deliveries that arrived before ``bound``; all of them without one."""
    if bound is None:
        return F.lit(True)
    return F.struct(*ARRIVAL_ORDER) < F.struct(*(F.lit(bound[c]).cast("long").alias(c) for c in ARRIVAL_ORDER))


def _first(deliveries: DataFrame) -> Row | None:
    return deliveries.orderBy(*ARRIVAL_ORDER).select(*ARRIVAL_ORDER).first()


class InboxStream:
    source = "feed_files"

    def __init__(self, spark: SparkSession, base_dir: str, store: SnapshotStore, settle_seconds: int = 0):
        self.spark = spark
        self.base_dir = base_dir
        self.store = store
        self.settle = settle_seconds * 1_000_000

    def _table(self, paths: dict[str, str], name: str, schema) -> DataFrame:
        return self.store.read(paths[name]) if name in paths else self.spark.createDataFrame([], schema)

    def _arrived(self, paths: dict[str, str], batch: DataFrame) -> DataFrame:
        """All files seen so far, committed with those of this batch."""
        seen = self._table(paths, "inbox_files", FEED_FILES)
        new = batch.select(*FEED_FILES.fieldNames()).dropDuplicates(["file_id"])
        files = seen.unionByName(new.join(seen.select("file_id"), "file_id", "left_anti"))
        return self.store.write_and_commit({"inbox_files": files}, "arrivals")["inbox_files"]

    def _deliveries(self, files: DataFrame, applied: DataFrame, drain: bool) -> DataFrame:
        """Per delivery its arrival, whether files of it still have to be
        applied (``open``), and whether it is ready. Times are microseconds, so
        no time zone can change their order."""
        newest = files.agg(F.max(F.unix_micros("received_at"))).first()[0]
        per = (
            files.join(applied.select("file_id", F.lit(True).alias("applied")), "file_id", "left")
            .groupBy("delivery_id")
            .agg(
                F.min(F.unix_micros("received_at")).alias("arrival"),
                F.max(F.unix_micros("received_at")).alias("last"),
                (F.count_if(F.col("applied").isNull()) > 0).alias("open"),
            )
        )
        progress = delivery_progress(read_table(self.spark, self.base_dir, "feed_manifest"), files)
        settled = F.col("last") + F.lit(self.settle) <= F.lit(newest)
        ready = F.when(F.col("expected_files") > 0, F.col("complete")).otherwise(settled)
        per = per.join(progress, "delivery_id", "left").select(
            "delivery_id", "arrival", "last", "open", (F.lit(drain) | ready).alias("ready")
        )
        return self.store.read(self.store.write("inbox_deliveries", per))

    def _state_before(self, paths: dict[str, str], deliveries: DataFrame, due: Row) -> tuple[int, dict[str, str], DataFrame]:
        """The latest state that holds nothing from the delivery ``due`` on: the
        number of deliveries in it, its tables, and the states up to it."""
        ledger = self._table(paths, "run_ledger", "delivery_id long")
        state = {name: path for name, path in paths.items() if name in STATE}
        earlier = self._table(paths, "earlier_states", EARLIER_STATES)
        done = ledger.count()
        keep = ledger.join(deliveries.filter(_before(due)), "delivery_id", "left_semi").count()
        if keep < done:
            done, state = earlier.filter(F.col("applied") <= keep).orderBy(F.desc("applied")).first()
        own = self.spark.createDataFrame([(done, state)], EARLIER_STATES)
        return done, state, earlier.filter(F.col("applied") < done).unionByName(own)

    def process(self, batch: DataFrame, batch_id: int, drain: bool = False) -> None:
        paths = self.store.current_paths()
        files = self._arrived(paths, batch)
        deliveries = self._deliveries(files, self._table(paths, "applied_files", "file_id long"), drain)
        waiting = _first(deliveries.filter("open and not ready"))
        due = _first(deliveries.filter("open").filter(_before(waiting)))
        if due is None:
            return

        done, state, earlier = self._state_before(paths, deliveries, due)
        ledger = self._table(state, "run_ledger", "delivery_id long")
        todo = deliveries.filter(_before(waiting)).join(ledger, "delivery_id", "left_anti").select("delivery_id", "last")
        # One row per delivery that this batch applies.
        rows = todo.collect()
        ids = [r["delivery_id"] for r in rows]
        run_time = utc_datetime(max(r["last"] for r in rows))
        now = files.filter(F.col("delivery_id").isin(ids))
        tables = {name: self.store.read(path) for name, path in state.items() if name in STORED_TABLES}
        data = FeedData(self.spark, self.base_dir, delivery_ids=ids, tables=tables | {"feed_files": now})
        applied = self._table(state, "applied_files", "file_id long").unionByName(now.select("file_id"))
        extra = {"applied_files": applied, "earlier_states": earlier}
        apply_inbox(data, self.store, run_time, ledger if "run_ledger" in state else None, done, extra)

    def run(self, checkpoint: str, drain: bool = True) -> DataFrame | None:
        """Process every file available now, then apply what still waits,
        unless ``drain`` is off. Returns the ledger, if there is one yet."""
        source = stream_table(self.spark, self.base_dir, self.source)
        q = (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        if drain:
            self.process(self.spark.createDataFrame([], FEED_FILES), -1, drain=True)
        ledger = self.store.current("run_ledger")
        return None if ledger is None else ledger.select(*LEDGER_COLUMNS)


def stream_inbox(
    spark: SparkSession,
    base_dir: str,
    store: SnapshotStore,
    checkpoint: str,
    settle_seconds: int = 0,
    drain: bool = True,
) -> DataFrame | None:
    return InboxStream(spark, base_dir, store, settle_seconds).run(checkpoint, drain)
