"""Tables in parts: the same rows as without parts, and few files rewritten."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedloom.operators.catalogue import retain_log
from feedloom.plans import imports, jobs
from feedloom.schemas import TABLES
from feedloom.sources.parts import PartedTable
from feedloom.sources.snapshots import SnapshotStore
from tests.test_flag_feed import doc, table

STORED = [(f"id-{i}", i % 2) for i in range(200)] + [(None, 1)]
# Made-up deliveries in arrival order, each with the ids that it should leave.
PARTIAL = doc("false", [("ID-7 ", "false"), ("new", "true")])
MALFORMED = b"<export><lines>"
FULL = doc("true", [("id-7", "true"), ("id-8", "true"), ("other", "false")])
NOTHING_LEFT = doc("true", [("last", "true")])


@pytest.fixture
def inbox(spark, tmp_path):
    t0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    contents = enumerate([PARTIAL, MALFORMED, FULL, NOTHING_LEFT], 1)
    xml = [(d, c) for d, c in contents]
    files = [(d, d, "prod_dop.xml", t0 + dt.timedelta(hours=d), len(c), None, None) for d, c in xml]
    data = {"feed_files": files, "feed_xml": xml, "tbl_prod_dop": STORED}
    for name, schema in TABLES.items():
        spark.createDataFrame(data.get(name, []), schema).write.parquet(f"{tmp_path}/in/{name}.parquet")
    return f"{tmp_path}/in"


def test_partial_delivery_rewrites_few_parts(spark, inbox, tmp_path, monkeypatch):
    monkeypatch.setattr(imports, "PART_ROWS", 5)
    store = SnapshotStore(spark, f"{tmp_path}/tables")
    parted = PartedTable(store, "tbl_prod_dop", TABLES["tbl_prod_dop"])
    run = lambda d: {(r.id_1c, r.it_ya) for r in jobs.flag_feed_import(spark, inbox, d, store).collect()}

    assert run(2) == set(STORED)  # malformed: the table is only split
    split = parted.folders()
    assert len(split) > 30
    assert run(1) == set(STORED) - {("id-7", 1)} | {("id-7", 0), ("new", 1)}
    after = parted.folders()
    assert 1 <= sum(split.get(part) != folder for part, folder in after.items()) <= 2
    run(2)
    assert parted.folders() == after
    assert run(3) == {("id-7", 1), ("id-8", 1), ("other", 0)}
    assert run(4) == {("last", 1)}
    assert table(parted.read(parted.folders())) == [("last", 1)]
    history = store.current("import_reports")
    assert history.count() == 5


def test_log_retention_rewrites_one_month(spark, tmp_path):
    times = [dt.datetime(2024, 1, 31, 23, 59) + dt.timedelta(days=11 * k) for k in range(60)]
    limit = dt.datetime(2024, 9, 15, 12)
    times += [None, limit, limit, limit - dt.timedelta(microseconds=1), dt.datetime(2024, 9, 30, 23, 59, 59)]
    schema = TABLES["shop_product_stocks_log"]
    rows = [(k, k, 1, None, None, None, None, None, None, t) for k, t in enumerate(times)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/in/shop_product_stocks_log.parquet")
    store = SnapshotStore(spark, f"{tmp_path}/tables")
    parted = PartedTable(store, "shop_product_stocks_log", schema)

    everything = jobs.stock_log_retention(spark, f"{tmp_path}/in", dt.datetime(2025, 1, 1), store)
    assert everything.count() == len(rows)
    before = parted.folders()
    as_of = dt.datetime(2025, 9, 15, 12)
    kept = jobs.stock_log_retention(spark, f"{tmp_path}/in", as_of, store)
    expected = retain_log(spark.createDataFrame(rows, schema), F.lit(as_of).cast("timestamp_ntz"))
    assert sorted(r.product_id for r in kept.collect()) == sorted(r.product_id for r in expected.collect())
    after = parted.folders()
    assert [part for part, folder in after.items() if before[part] != folder] == ["202409"]
    assert set(before) - set(after) == {"202401", "202402", "202403", "202404", "202405", "202406", "202407", "202408"}


def test_empty_log(spark, tmp_path):
    spark.createDataFrame([], TABLES["shop_product_stocks_log"]).write.parquet(f"{tmp_path}/shop_product_stocks_log.parquet")
    assert jobs.stock_log_retention(spark, str(tmp_path)).count() == 0


def test_snapshots_take_little_room(spark, tmp_path):
    texts = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("key"))
    path = SnapshotStore(spark, str(tmp_path)).write("keys", texts.repartition(1))
    (file,) = [name for name in os.listdir(path) if name.endswith(".parquet")]
    assert os.path.getsize(f"{path}/{file}") < 0.7 * 20_000 * 64
