import os

import numpy as np
import pytest

from feedloom.llm import nearest_neighbours
from feedloom.llm.nearest_neighbours import cosines, is_usable, nearest
from tests.conftest import data_root


def exact(vectors, query, count):
    ids = np.array([i for i in vectors if i != query])
    score = cosines(np.array([vectors[i] for i in ids]), np.array(vectors[query]))
    return [(int(ids[k]), score[k]) for k in np.lexsort((ids, -score))[:count]]


def test_recall_and_ties(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "BLOCK_VECTORS", 700)
    monkeypatch.setattr(nearest_neighbours, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(2)
    vectors = {i: v.tolist() for i, v in enumerate(rng.standard_normal((2000, 32)))}
    vectors |= {i: vectors[3] for i in range(3000, 3010)}  # equal vectors: ties
    odd = [(5000, None), (5001, []), (5002, [0.0] * 32), (5003, [None] * 32), (5004, [float("nan")] * 32), (5005, [float("inf")] * 32)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    rows = nearest(table, table.where("vec_id % 50 = 0")).collect()
    queries = [i for i in vectors if i % 50 == 0]
    found = {q: [(r["vec_id"], r["score"]) for r in sorted(rows, key=lambda r: r["rank"]) if r["query_id"] == q] for q in queries}
    assert {r["query_id"] for r in rows} == set(queries)
    assert found[3000] == exact(vectors, 3000, 5) and [i for i, _ in found[3000]] == [3, 3001, 3002, 3003, 3004]
    hits = sum(len(set(found[q]) & set(exact(vectors, q, 5))) for q in queries)
    assert hits >= 0.9 * 5 * len(queries)


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0])], "vec_id long, embedding array<float>")
    assert [(r["vec_id"], r["rank"]) for r in nearest(table, table.where("vec_id = 0")).collect()] == [(1, 1)]
    assert nearest(table.limit(0), table).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_recall_of_the_query(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = spark.read.parquet(f"{base}/embeddings.parquet").where(is_usable("embedding")).select("vec_id", "embedding").collect()
    vectors = {r["vec_id"]: np.array(r["embedding"], dtype=float) for r in rows}
    pairs = {(q, i) for q in vectors if q % 50 == 0 for i, _ in exact(vectors, q, 5)}
    found = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours.nearest_neighbours(spark, base).collect()}
    assert len(found) == len(pairs) and len(found & pairs) >= 0.9 * len(pairs)
