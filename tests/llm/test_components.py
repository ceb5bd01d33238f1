import random

import numpy as np
import pyarrow as pa

from feedloom.llm.components import connected_components, contracted


def brute_force(edges):
    smallest = {node: node for edge in edges for node in edge}
    for a, b in edges:
        low, high = sorted((smallest[a], smallest[b]))
        smallest = {node: low if x == high else x for node, x in smallest.items()}
    return smallest


def some_edges(seed, nodes=300, count=200):
    rng = random.Random(seed)
    path = [(5000 + i, 5001 + i) for i in range(60)]
    star = [(9000, 8000 + i) for i in range(60)]
    edges = [tuple(rng.sample(range(-nodes, nodes), 2)) for _ in range(count)] + path + star
    return rng.sample(edges, len(edges))


def test_contracted_edges_connect_the_same_nodes():
    for seed in range(20):
        edges = some_edges(seed)
        (got,) = contracted([pa.RecordBatch.from_arrays(list(np.array(edges).T), ["a", "b"])])
        found = dict(zip(got.column("a").to_pylist(), got.column("b").to_pylist()))
        assert found == {node: x for node, x in brute_force(edges).items() if node != x}
    empty = pa.RecordBatch.from_pydict({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    assert [x.num_rows for x in contracted([empty])] == [0]


def test_components_match_brute_force_over_many_parts(spark):
    edges = some_edges(1)
    frame = spark.createDataFrame(edges + [(7, 7)], "a long, b long").repartition(9)
    got = {r["node"]: r["component"] for r in connected_components(frame).collect()}
    assert got == brute_force(edges)


def test_small_graphs_take_few_jobs(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(500)], "a long, b long")
    spark.sparkContext.setJobGroup("small graph", "")
    found = connected_components(path)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("small graph")
    spark.sparkContext.setJobGroup("", "")
    assert {r["component"] for r in found.collect()} == {0}
    assert len(jobs) < 25
