"""Approximate nearest neighbours by cosine with a forest of hash prefixes.

Each tree gives every vector a long string of bits, the sides of random
hyperplanes that it lies on, and keeps the strings in a sorted array, where
those that share a prefix lie together. A search goes down to the longest
prefixes that match the query's string, then up in all trees at once, one bit at
a time, until enough candidates are found. These are compared exactly.

Vectors are dealt into blocks with a forest each. Queries go to all blocks, so
neither the vectors nor the queries have to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from feedloom.llm.tables import read

BITS = 32
TREES = 24
BLOCK_VECTORS = 1 << 13
BLOCK_QUERIES = 1 << 10
LEAST = 1 << 10


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Row by row, so that equal vectors get equal values wherever they are."""
    size = lambda x: np.sqrt((x * x).sum(axis=-1))
    return (vectors * query).sum(axis=1) / (size(vectors) * size(query))


class PrefixForest:
    def __init__(self, vectors: np.ndarray, trees: int = TREES):
        rng = np.random.default_rng(vectors.shape[1])
        self.planes = rng.standard_normal((vectors.shape[1], trees * BITS))
        strings = self.strings(vectors) + self.first(trees)
        self.order = np.argsort(strings, axis=1, kind="stable").ravel()
        self.sorted = np.sort(strings, axis=1).ravel()  # all trees, one after the other
        self.count = len(vectors)

    @staticmethod
    def first(trees: int) -> np.ndarray:
        """What the strings of each tree start from, to tell trees apart."""
        return np.arange(trees, dtype=np.int64)[:, None] << BITS

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """A string of ``BITS`` bits per tree and vector, as numbers."""
        with np.errstate(over="ignore"):
            bits = (vectors / np.abs(vectors).max(axis=1, keepdims=True) @ self.planes > 0).reshape(len(vectors), -1, BITS)
        return (bits << np.arange(BITS - 1, -1, -1, dtype=np.int64)).sum(axis=2).T.copy()

    def candidates(self, queries: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """Per query the vectors with the longest common prefixes in any tree,
        ``enough`` different ones or more if there are so many."""
        strings = self.strings(queries)
        strings += self.first(len(strings))
        free = np.arange(BITS + 1)[:, None, None]  # bits after the prefix
        low = np.searchsorted(self.sorted, strings >> free << free)
        high = np.searchsorted(self.sorted, (strings >> free) + 1 << free)
        # Below this level even all trees together have too few.
        start = np.argmax((high - low).sum(axis=1) >= min(enough, self.count), axis=0)
        for query, level in enumerate(start):
            found = np.zeros(self.count, dtype=bool)
            while True:
                for a, b in zip(low[level, :, query], high[level, :, query]):
                    found[self.order[a:b]] = True
                if level == BITS or np.count_nonzero(found) >= enough:
                    break
                level += 1
            yield np.flatnonzero(found)


def is_usable(name: str) -> Column:
    """Neither null, empty nor zero, and with finite components only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col(name)
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5, share: float = 0.4) -> DataFrame:
    """For each query the ``count`` vectors of the largest cosine that the
    forests find: query_id, rank, vec_id, score. Both tables have vec_id and
    embedding. A query is no neighbour of its own id; ties go to the smaller id.

    ``share`` is the part of each block that is compared exactly, at least: the
    price of recall. A search also ends with no fewer than ``LEAST`` candidates a
    block, if there are so many. Only vectors of the same length are compared.
    """
    usable = lambda df: df.where(is_usable("embedding")).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("size")
    )
    vectors, queries = usable(vectors), usable(queries)
    blocks = lambda df, rows: 1 + df.count() // rows
    across, down = blocks(vectors, BLOCK_VECTORS), blocks(queries, BLOCK_QUERIES)
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.withColumn("block", deal(across)).withColumn("part", every(down))
    right = queries.withColumn("part", deal(down)).withColumn("block", every(across))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if block.num_rows and asked.num_rows:
            ids, ask = (t.column("vec_id").to_numpy() for t in (block, asked))
            own, to = (
                t.column("embedding").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (block, asked)
            )
            found = PrefixForest(own).candidates(to, max(count + 1, LEAST, int(share * len(ids))))
            for query, vector, near in zip(ask, to, found):
                near = near[ids[near] != query]
                score = cosines(own[near], vector)
                best = np.lexsort((ids[near], -score))[:count]
                out += zip([query] * len(best), ids[near][best], score[best])
        columns = list(zip(*out)) or [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["query_id", "vec_id", "score"])

    keys, columns = ["size", "block", "part"], ["size", "block", "part", "vec_id", "embedding"]
    found = (
        left.select(columns)
        .groupBy(keys)
        .cogroup(right.select(columns).toDF(*columns).groupBy(keys))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest neighbours of every 50th embedding."""
    vectors = read(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
