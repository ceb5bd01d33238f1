"""Every job that has reference SQL returns exactly what the SQL states,
on the regular data and on the copy with nulls, repeats and odd keys."""

from __future__ import annotations

import os

import pytest

from feedloom.plans import jobs, monitors, streams
from feedloom.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duckdb_rows, multiset, spark_rows
from tests.conftest import data_root


def job(name):
    for mod in (jobs, monitors, streams):
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, folder, name):
    base = os.path.join(data_root(), folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} data")
    scols, srows = spark_rows(job(name)(spark, base))
    dcols, drows = duckdb_rows(REFERENCE_SQL[name], base)
    assert scols == dcols
    a, b = multiset(srows), multiset(drows)
    assert a == b, diff(a, b)
