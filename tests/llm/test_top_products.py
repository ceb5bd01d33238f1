import math

import numpy as np
import pyarrow.parquet as pq

from feedloom.llm.top_products import SortedLists, top_products, top_scores


def brute_force(vectors, queries, count):
    out = {}
    for q, x in queries:
        scores = sorted((-sum(a * b for a, b in zip(x, y)), v) for v, y in vectors if v != q and len(x) == len(y))
        out[q] = [(v, -s) for s, v in scores[:count]]
    return {q: found for q, found in out.items() if found}


def by_query(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_lists_stop_early_on_skewed_components_and_lose_nothing():
    rng = np.random.default_rng(5)
    vectors = (rng.pareto(1.2, (4000, 12)) * 40).astype(np.int64) * rng.choice([-1, 1], (4000, 12))
    ids = rng.permutation(4000)
    lists = SortedLists(ids, vectors)
    queries = vectors[:40]
    found = {}
    for q, v, s in lists.search(ids[:40], queries, 5):
        found.setdefault(q, []).append((v, s))
    every = list(zip(ids.tolist(), vectors.tolist()))
    assert found == brute_force(every, every[:40], 5)
    assert lists.scored < 40 * 4000 / 2


def test_ties_odd_vectors_and_clashing_columns(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [int(x) for x in rng.integers(-3, 4, 4)], 1) for i in range(300)]
    rows += [(300, None, 1), (301, [1, None, 2, 3], 1), (None, [1, 1, 1, 1], 1), (302, [2, 2], 1), (303, [1, 5], 1), (304, [0, 0, 0, 0], 1)]
    rows += [(305, [2**62, -(2**62), 3, 4], 1), (306, [2**40, 7, 2**21, 1], 1), (307, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>, rank int")
    usable = [(i, v) for i, v, _ in rows if i is not None and v is not None and None not in v]
    queries = [(i, v) for i, v in usable if i % 7 == 0 or i > 299]
    found = by_query(top_products(vectors, vectors.where("vec_id % 7 = 0 or vec_id > 299"), 4).collect())
    fit = lambda s: max(-(2**63), min(2**63 - 1, s))
    expected = {}
    for q, x in queries:
        scores = sorted((-fit(sum(a * b for a, b in zip(x, y))), v) for v, y in usable if v != q and len(x) == len(y))
        if scores:
            expected[q] = [(v, -s) for s, v in scores[:4]]
    assert found == expected
    assert top_products(vectors.limit(0), vectors).count() == 0


def test_query_equals_brute_force_on_the_stored_embeddings(spark, sf001):
    table = pq.read_table(f"{sf001}/embeddings.parquet").to_pylist()
    vectors = [(r["vec_id"], [math.floor(256 * x) for x in r["embedding"]]) for r in table]
    expected = brute_force(vectors, [v for v in vectors if v[0] % 50 == 0], 5)
    assert by_query(top_scores(spark, sf001).collect()) == expected
