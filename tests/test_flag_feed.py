"""The flag feed end to end on a small made-up inbox of raw XML files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from feedloom.plans import jobs
from feedloom.schemas import TABLES


def doc(delete: str | None, lines: list[tuple[str | None, str | None]]) -> bytes:
    """A made-up flag-feed document."""
    parts = ['<?xml version="1.0" encoding="UTF-8"?>', "<export>", '<info_update date="2026-01-09T18:00:00"/>']
    if delete is not None:
        parts.append(f"<delete>{delete}</delete>")
    parts.append("<lines>")
    for id_1c, it_ya in lines:
        attrs = ""
        if id_1c is not None:
            attrs += f' id_1c="{id_1c}"'
        if it_ya is not None:
            attrs += f' it_ya="{it_ya}"'
        parts.append(f"<line{attrs}/>")
    parts += ["</lines>", "</export>"]
    return "\n".join(parts).encode()


# Deliveries in arrival order: (delivery_id, document).
DELIVERIES = [
    # Partial update: case and trailing spaces match stored ids; one insert.
    (1, doc("false", [("A-1 ", "false"), ("b-2", "TRUE"), ("new-1", "true")])),
    # Malformed: changes nothing.
    (2, b"<export><lines><line id_1c='a-1' it_ya='true'></export>"),
    # Full snapshot with a rejected record: c-3 counts as absent and goes.
    (3, doc(" True ", [("a-1", "true"), ("b-2", "true"), ("new-1", "true"), ("c-3", "maybe")])),
    # Repeated folded id: fails as a whole.
    (4, doc("true", [("a-1", "false"), ("A-1", "false")])),
    # Full snapshot without valid records: changes nothing.
    (5, doc("true", [("", "true")])),
    # Id longer than 36 characters: fails as a whole.
    (6, doc("false", [("x" * 37, "true")])),
]

STORED = [("a-1", 1), ("B-2", 0), ("c-3", 1)]


@pytest.fixture(scope="module")
def inbox(spark):
    root = tempfile.mkdtemp(prefix="feedloom-flag-")
    t0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    files = [
        (100 + d, d, "prod_dop.xml", t0 + dt.timedelta(hours=d), len(content), None, None)
        for d, content in DELIVERIES
    ]
    data = {
        "feed_files": files,
        "feed_xml": [(100 + d, content) for d, content in DELIVERIES],
        "tbl_prod_dop": STORED,
    }
    for name, schema in TABLES.items():
        spark.createDataFrame(data.get(name, []), schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def table(df):
    return sorted((r.id_1c, r.it_ya) for r in df.collect())


def test_first_delivery_alone(spark, inbox):
    got = table(jobs.flag_feed_import(spark, inbox))
    assert got == [("B-2", 1), ("a-1", 0), ("c-3", 1), ("new-1", 1)]


def test_replay_in_arrival_order(spark, inbox):
    got = table(jobs.flag_snapshot_replay(spark, inbox))
    assert got == [("B-2", 1), ("a-1", 1), ("new-1", 1)]


def test_inbox_ledger(spark, inbox):
    rows = {r.delivery_id: r for r in jobs.inbox_batch_import(spark, inbox).collect()}
    assert {d: r.status for d, r in rows.items()} == {
        1: "success",
        2: "failed",
        3: "completed_with_errors",
        4: "failed",
        5: "completed_with_errors",
        6: "failed",
    }
    assert rows[2].valid_records is None
    assert (rows[3].valid_records, rows[3].rejected_records) == (3, 1)
    assert [rows[d].apply_order for d in range(1, 7)] == [1, 2, 3, 4, 5, 6]


def test_quarantine_and_sync_counts(spark, inbox):
    rejects = sorted((r.delivery_id, r.line, r.field, r.code, r.raw_value) for r in jobs.feed_reject_quarantine(spark, inbox).collect())
    assert rejects == [(3, 9, "it_ya", "invalid", "maybe"), (5, 6, "id_1c", "missing", "")]
    counts = {r.delivery_id: (r.db_inserted, r.db_updated, r.db_deleted) for r in jobs.sync_metrics(spark, inbox).collect()}
    assert counts[1] == (1, 2, 0)
    assert counts[3] == (1, 1, 1)
    assert counts[2] == counts[4] == counts[5] == counts[6] == (None, None, None)
