"""Exact search for the largest inner products with the threshold algorithm.

For every dimension the vectors of a block are kept in a list sorted by that
component. A search reads all lists from the side that suits the query's sign
there, and scores each vector that it meets in full. A vector not met yet has in
every dimension a component no better than the last one read, which bounds its
score. As soon as the bound lies below the worst result kept so far, no other
vector can get into the result and the search stops.

Vectors are dealt into blocks with lists of their own, and queries into parts.
Every part meets every block, so neither side has to fit into one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from feedloom.llm.tables import read

BLOCK_VECTORS = 1 << 16
BLOCK_QUERIES = 1 << 13
# Entries of each list read before the bound is first tested; then twice as many.
FIRST_DEPTH = 8
LARGEST = 2**63 - 1


def exact_kind(vectors: np.ndarray, queries: np.ndarray) -> type:
    """The fastest number type that holds all inner products exactly."""
    size = lambda x: max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))
    bound = size(vectors) * size(queries) * max(vectors.shape[1], 1)
    return np.float64 if bound < 2**53 else np.int64 if bound <= LARGEST else object


class SortedLists:
    """One list per dimension over ``vectors``, whole numbers with the ids ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, self.order, axis=0)
        self.scored = 0  # vectors scored in full, over all searches

    def bounds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """No vector outside the first ``depth`` entries scores higher."""
        return np.maximum(queries, 0) @ self.sorted[-depth] + np.minimum(queries, 0) @ self.sorted[depth - 1]

    def best(self, rows: np.ndarray, scores: np.ndarray, own: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` highest scores, ties to the smaller id, without ``own``."""
        keep = self.ids[rows] != own
        rows, scores = rows[keep], scores[keep]
        if scores.dtype == object:
            scores = np.clip(scores, -LARGEST - 1, LARGEST)
        if len(rows) > 4 * count and scores.dtype != object:
            least = np.partition(scores, len(scores) - count)[len(scores) - count]
            rows, scores = rows[scores >= least], scores[scores >= least]
        top = np.lexsort((self.ids[rows], -scores))[:count]
        return rows[top], scores[top]

    def search(self, own: np.ndarray, queries: np.ndarray, count: int) -> list[tuple[int, int, int]]:
        """Rows of (query's id, vector's id, score), up to ``count`` a query."""
        kind = exact_kind(self.vectors, queries)
        vectors, queries = self.vectors.astype(kind), queries.astype(kind)
        total, dimensions = vectors.shape
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        left, depth = np.arange(len(queries)), FIRST_DEPTH
        # Lists read so far that they can hold every vector end the search: what
        # is left then is scored as one matrix product.
        while len(left) and depth < total and 2 * depth * dimensions < total:
            bounds = self.bounds(queries[left], depth)
            going = []
            for query, bound in zip(left, bounds):
                upper = queries[query] > 0
                rows = np.unique(np.concatenate([self.order[-depth:, upper].ravel(), self.order[:depth, ~upper].ravel()]))
                self.scored += len(rows)
                found[query] = self.best(rows, vectors[rows] @ queries[query], own[query], count)
                scores = found[query][1]
                if len(scores) < count or scores[-1] <= bound:
                    going.append(query)
            left, depth = np.array(going, dtype=np.int64), 2 * depth
        everything = np.arange(total)
        for at in range(0, len(left), 64):
            some = left[at : at + 64]
            self.scored += total * len(some)
            for query, scores in zip(some, queries[some] @ vectors.T):
                found[query] = self.best(everything, scores, own[query], count)
        return [(int(own[q]), int(self.ids[r]), int(s)) for q, (rows, scores) in found.items() for r, s in zip(rows, scores)]


def top_products(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """For each query the ``count`` vectors with the largest inner product:
    query_id, rank, vec_id, score. Both tables have vec_id and embedding, whole
    numbers; other columns are ignored.

    A query is no result of its own id; ties go to the smaller id. Null vectors
    and ids and vectors with a null component take no part, and only vectors of
    the same length are compared. Scores beyond a long become the nearest long.
    """
    usable = lambda df: df.where("vec_id is not null and embedding is not null and forall(embedding, x -> x is not null)").select(
        "vec_id", F.col("embedding").cast("array<long>").alias("embedding"), F.size("embedding").alias("size")
    )
    vectors, queries = usable(vectors), usable(queries)
    total = vectors.count()
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    across = 1 + total // min(BLOCK_VECTORS, max(1024, total // tasks))
    down = 1 + queries.count() // BLOCK_QUERIES
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        rows: list[tuple[int, int, int]] = []
        if block.num_rows and asked.num_rows:
            ids, own = (t.column("vec_id").to_numpy() for t in (block, asked))
            matrix = lambda t: t.column("embedding").combine_chunks().flatten().to_numpy().reshape(t.num_rows, t.column("size")[0].as_py())
            rows = SortedLists(ids, matrix(block)).search(own, matrix(asked), count)
        columns = list(zip(*rows)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    keys, columns = ["size", "block", "part"], ["size", "block", "part", "vec_id", "embedding"]
    left = vectors.withColumn("block", deal(across)).withColumn("part", every(down)).select(columns)
    right = queries.withColumn("part", deal(down)).withColumn("block", every(across)).select(columns)
    found = (
        left.groupBy(keys)
        .cogroup(right.toDF(*columns).groupBy(keys))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest inner products of every 50th embedding with all others,
    on components in steps of 1/256. Vectors with components that are null or
    not finite take no part."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = (
        read(spark, base_dir, "embeddings")
        .where(finite)
        .select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("embedding"))
    )
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
