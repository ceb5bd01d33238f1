"""Connected components of a graph that is larger than any one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedloom.llm.tables import saved


def contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch of edges (a, b), link every node to the smallest one that the
    batch's edges reach. That connects the same nodes over short paths."""
    for batch in batches:
        ends = np.concatenate([batch.column(name).to_numpy() for name in ("a", "b")])
        nodes, place = np.unique(ends, return_inverse=True)
        one, other = place.reshape(2, -1)
        root = np.arange(len(nodes))
        while (apart := root[one] != root[other]).any():
            one, other = one[apart], other[apart]
            low, high = np.sort([root[one], root[other]], axis=0)
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
        linked = nodes[root] != nodes
        yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root][linked])], ["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long), where the
    component is the smallest node that links reach.

    Contracts the edges that lie together, which leaves little to do in small
    graphs, and then alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest neighbour, then its smaller ones. The number of
    rounds grows with the logarithm of the longest path, and the number of
    edges never grows. Grouping before each join lets partial aggregation and
    skewed joins deal with nodes that have very many edges.
    """
    larger = lambda x: F.greatest(*x).alias("a")
    smaller = lambda x: F.least(*x).alias("b")
    stars = saved(edges.where("a != b").select(larger(["a", "b"]), smaller(["a", "b"])).distinct())
    stars = saved(stars.mapInArrow(contracted, "a long, b long"))
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = saved(small.union(smallest.select("a", F.col("m").alias("b"))).where("a != b").distinct())
    roots = stars.select("b").distinct().select("b", F.col("b").alias("component"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
