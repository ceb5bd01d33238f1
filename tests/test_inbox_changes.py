"""An inbox that changes between runs, and one where nothing has arrived yet."""

from __future__ import annotations

import datetime as dt
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedloom.functions.keys import fold
from feedloom.functions.parsing import parse_decimal
from feedloom.plans import jobs
from feedloom.plans.imports import arrival_time
from feedloom.schemas import TABLES
from feedloom.sources.xml_scan import scan_xml, xml_records

# Documents made up for the test.
DOCUMENT = '<export><line id_1c="{}" it_ya="true"/></export>'
ARRIVAL = dt.datetime(2026, 10, 25, 0, 30, tzinfo=dt.timezone.utc)


def deliver(spark, folder, number, delivery=None):
    """Land one file of a flag delivery; the files are written without Spark."""
    content = DOCUMENT.format(f"id-{number}").encode()
    file = (number, delivery or number, "prod_dop.xml", ARRIVAL + dt.timedelta(hours=number), len(content), None, None)
    for name, row in (("feed_files", file), ("feed_xml", (number, content))):
        table = spark.createDataFrame([row], TABLES[name]).toArrow()
        pq.write_table(table, f"{folder}/{name}.parquet/{number}.parquet")


@pytest.fixture
def empty_inbox(spark, tmp_path):
    for name, schema in TABLES.items():
        if name != "import_reports":
            spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_a_later_run_sees_new_files(spark, empty_inbox):
    for number in (1, 2):
        deliver(spark, empty_inbox, number)
        found = {r["delivery_id"]: (r["status"], r["valid_records"]) for r in jobs.inbox_batch_import(spark, empty_inbox).collect()}
        assert found == {n: ("success", 1) for n in range(1, number + 1)}


def ledger(df):
    return sorted(tuple(r) for r in df.collect()) if df is not None else []


def test_first_runs(spark, empty_inbox):
    assert jobs.run_history_read(spark, empty_inbox).count() == 0
    for job in (jobs.price_feed_import, jobs.flag_feed_import):
        assert job(spark, empty_inbox).count() == 0
    jobs.stock_feed_import(spark, empty_inbox).collect()


def test_records_inside_records(spark):
    content = b'<a><line id_1c="outer"><line id_1c="inner"/></line><line id_1c="last"/></a>'
    scan = scan_xml(spark.createDataFrame([(1, content)], "file_id long, content binary"))
    rows = xml_records(scan).orderBy("line_no").select(F.col("attrs")["id_1c"]).collect()
    assert [r[0] for r in rows] == ["outer", "inner", "last"]


def test_values(spark):
    rows = [("0e50", "ab  \n"), ("-.0E99", "AB  "), ("1e50", " ab")]
    values = spark.createDataFrame(rows, "price string, id string")
    value, code = parse_decimal("price", 2, 13)
    found = values.select(value.cast("string").alias("v"), code.alias("c"), fold("id").alias("k")).collect()
    assert [tuple(r) for r in found] == [("0.00", None, "ab  \n"), ("0.00", None, "ab"), (None, "overflow", " ab")]
