"""Run-history retention, file dispositions and the JSON export."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from feedloom.schemas import IMPORT_REPORTS
from feedloom.sources.history import read_history, write_history_json


def reports(spark, finished: list[str | None]):
    # Made-up run reports for the test.
    rows = [
        ("2026-11-05T08:00:00", "prod_dop.xml", "success", "2026-11-05T09:00:00+03:00", f, 3, {"db_inserted": 1},
         [(6, "Поле it_ya: неверное значение")], None)
        for f in finished
    ]
    return spark.createDataFrame(rows, IMPORT_REPORTS)


def test_history_json_round_trip(spark):
    history = reports(spark, ["2026-11-05T09:00:01+03:00", None, "2026-11-05T09:00:01+03:00"])
    folder = tempfile.mkdtemp(prefix="feedloom-history-")
    path = write_history_json(history, folder)
    text = open(path.replace("file:", ""), encoding="utf-8").read()
    assert text.startswith("[") and text.rstrip().endswith("]")
    assert "Поле" in text and '"error":null' in text and '"finished_at":null' in text
    back = read_history(spark, path)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, history.collect()))
    assert read_history(spark, os.path.join(folder, "missing.json")).count() == 0
    corrupt = os.path.join(folder, "corrupt.json")
    with open(corrupt, "w", encoding="utf-8") as fh:
        fh.write('[{"file": "prod_dop.xml", "status": ')  # made-up truncated export
    assert read_history(spark, corrupt).count() == 0
    empty = spark.createDataFrame([], IMPORT_REPORTS)
    assert read_history(spark, write_history_json(empty, tempfile.mkdtemp(prefix="feedloom-empty-"))).count() == 0
