"""Exact similarity join of documents on their sets of word n-grams.

Documents and n-grams form a sparse incidence matrix ``A``, and ``A A^T`` holds
the overlap of every pair. Only pairs that can reach the similarity are worth
computing, and bounds that follow from the set sizes find them:

1. Two sets of x and y n-grams with Jaccard similarity s or more differ in at
   most d = (1 - s) / (1 + s) * (x + y) n-grams. When the columns of the matrix
   are dealt into more than d blocks, the two rows are equal in some block.
   Each document therefore gets a key per block, and only documents that share
   a key can link. Common passages don't matter: a block must agree in full.
2. Documents that share keys may still have only common passages in common.
   Similar sets also share one of their rarest n-grams, in any order of rarity
   that is the same for all documents, and have nearly the same size. Documents
   that do so, class of sizes by class, form clusters.
3. Within a cluster the product is computed in blocks against a bounded set of
   pivot documents, which adds up the overlaps; pairs below the size bound are
   dropped.
4. Documents that pivots already joined need no further comparison with each
   other. Those outside the cluster's largest component become pivots in
   turn, until no link can be missing.

No step lists all pairs of a group, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from feedloom.llm import sketch
from feedloom.llm.components import connected_components
from feedloom.llm.tables import read, saved, written
from feedloom.llm.words import SPACED_LOWER, hashed_words, mix, text_slices, window_hashes

# N-grams that one task compares at a time: of the pivots, and of the others.
PIVOT_NGRAMS = 1 << 20
BLOCK_NGRAMS = 1 << 21
# N-grams that one task counts at a time.
SLICE_NGRAMS = 1 << 19
# Pivots of a cluster in the first round. Clusters that hang together need no others, and
# those that don't get several times as many in each further round.
PIVOTS = 256
MORE_PIVOTS = 4
# N-grams that this many documents have count as common, those of one as unique.
COMMON = 8
# After so many levels of dealing anew, empty blocks count as equal.
LEVELS = 8
# Documents of so many n-grams bring their block keys to one task.
KEY_NGRAMS = 1 << 21
# One in so many block keys of a document, and one more, are compared first.
FIRST_KEYS = 32
# Text whose words are in memory at a time.
WORD_BYTES = 1 << 19


def ngram_sets(batch: pa.RecordBatch, column: str, size: int) -> Iterator[np.ndarray]:
    """Per row the sorted distinct n-gram hashes of its text. Fewer words than
    ``size`` make one n-gram; no words make none."""
    for part in text_slices(batch, column, WORD_BYTES):
        words = hashed_words(part.column(column), SPACED_LOWER)
        for i in range(part.num_rows):
            own = words.hashes[words.of(i)]
            yield np.unique(window_hashes(own, max(1, min(size, len(own)))))


@lru_cache(maxsize=16)
def size_classes(percent: int) -> np.ndarray:
    """Largest set size of each class. Sets that can link are in the same class
    or in neighbouring ones."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, tops[-1] * 100 // percent))
    return np.array(tops)


def classes(count: int, percent: int) -> tuple[int, ...]:
    """The one or two size classes in which a set of ``count`` n-grams meets every
    set that it can link to."""
    tops = size_classes(percent)
    own = int(np.searchsorted(tops, count))
    return (own, own + 1) if count * 100 // percent > tops[own] else (own,)


@lru_cache(maxsize=4096)
def block_count(percent: int, top: int) -> tuple[int, int]:
    """Blocks for sets up to size ``top``, and how many a set may leave empty:
    one block more than differences and empty ones together."""
    differences = (100 - percent) * 2 * top // (100 + percent)
    if not differences:
        return 1, 0
    filled = top * percent * percent / 10_000 / (differences + 1)
    empty = (differences + 1) * exp(-filled)
    spare = ceil(empty + 2 * sqrt(empty))
    return differences + 1 + spare, spare


def block_keys(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share at least one if their similarity is
    ``percent`` or more."""
    if not len(ngrams):
        return np.zeros(0, np.uint64)
    tops, keys = size_classes(percent), []
    for kind in classes(len(ngrams), percent):
        blocks, spare = block_count(percent, int(tops[kind]))
        dealt = ngrams
        for level in range(LEVELS):
            if level:
                dealt = np.sort(mix(ngrams + np.uint64(level)))
            block = ((dealt >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
            place = block[first] + np.uint64(kind << 48 | level << 40)
            keys.append(mix(np.add.reduceat(dealt, first) ^ mix(place)))
            if blocks - len(first) <= spare:
                break
        else:  # too small or too odd a set to fill the blocks at any level
            gaps = np.setdiff1d(np.arange(blocks, dtype=np.uint64), block)
            keys.append(mix(gaps + np.uint64(kind << 48 | LEVELS << 40)))
    return np.concatenate(keys)


def _keyed(ids: np.ndarray, found: list[np.ndarray]) -> pa.RecordBatch:
    """(key, doc_id) for the keys ``found`` per document. Documents of a batch
    that share a key are linked by a key of their own instead, so a key with
    very many documents stays small."""
    doc = np.repeat(np.arange(len(found)), [len(x) for x in found])
    key, first, group = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_index=True, return_inverse=True)
    first = doc[first]
    pairs = np.unique((first[group] * len(found) + doc)[first[group] != doc])
    pairs = np.divmod(pairs, max(1, len(found)))
    link = mix(ids[pairs[0]].astype(np.uint64)) ^ mix(ids[pairs[1]].astype(np.uint64) + np.uint64(1))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([key, link, link]).view(np.int64)),
            pa.array(np.concatenate([ids[first], ids[pairs[0]], ids[pairs[1]]]), pa.int64()),
        ],
        ["key", "doc_id"],
    )


def packed_keys(ids: np.ndarray, found: list[np.ndarray], places: int) -> pa.RecordBatch:
    """What ``_keyed`` finds, as one row per place where keys meet. Keys keep 32 bits
    there: a few more documents share one, never fewer. Bytes of equal rank stand
    together, since most of a doc_id's are the same and then take no room."""
    keyed = _keyed(ids, found)
    keys = keyed.column("key").to_numpy().view(np.uint64)
    docs = keyed.column("doc_id").to_numpy()
    place, short = (keys % np.uint64(places)).astype(np.int32), (keys >> np.uint64(32)).astype("<u4")
    order = np.lexsort((short, place))
    place, first = np.unique(place[order], return_index=True)
    planes = lambda values: [np.ascontiguousarray(x.view(np.uint8).reshape(len(x), -1).T).tobytes() for x in np.split(values[order], first[1:])]
    columns = [planes(short), planes(docs)] if len(keys) else [[], []]
    return pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], ["place", "keys", "docs"])


def met_documents(packed: pa.Table) -> pa.Table:
    """(a, b) for all documents that share a key in the rows of one place, where a
    is the smallest doc_id with that key."""

    def values(name: str, kind: str) -> np.ndarray:
        width = np.dtype(kind).itemsize
        parts = [np.frombuffer(x.as_py(), np.uint8).reshape(width, -1).T for x in packed.column(name)]
        return np.ascontiguousarray(np.concatenate(parts)).view(kind).ravel()

    keys, docs = values("keys", "<u4"), values("docs", "<i8")
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    first = docs[np.flatnonzero(new)][np.cumsum(new) - 1]
    other = first != docs
    pairs = pa.table({"a": first[other], "b": docs[other]})
    return pairs.group_by(["a", "b"]).aggregate([])


def _met_first(originals: DataFrame) -> DataFrame:
    """The documents that share one of their first keys with another one. Near copies
    share most keys, so this finds nearly all of them with few keys."""
    first = originals.select("doc_id", F.explode("first_keys").alias("key"))
    ends = first.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    return first.join(saved(ends.where("a != b").select("key")), "key", "left_semi").select("doc_id").distinct()


def _sharing(docs: DataFrame, originals: DataFrame, size: int, percent: int, places: int) -> DataFrame:
    """(doc_id) of the ``originals`` that share a block key with another one, some
    more than once.

    Near copies share keys in nearly every place where keys meet. They are found by
    their first keys, and the places only report the others, which share few."""
    met = saved(_met_first(originals))
    own, known = _among(originals.select("doc_id")), _among(met)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _texts_among(batches, own):
            found = [block_keys(ngrams, percent) for ngrams in ngram_sets(batch, "text", size)]
            yield packed_keys(batch.column("doc_id").to_numpy(zero_copy_only=False), found, places)

    def others(packed: pa.Table) -> pa.Table:
        # What this filter lets pass by mistake also passes the one of ``_sets``,
        # which has the same bits and more, so no document is lost.
        pairs = met_documents(packed)
        found = np.unique(np.concatenate([pairs.column(end).to_numpy() for end in ("a", "b")]))
        return pa.table({"doc_id": found[~sketch.may_repeat(sketch.unpacked(known.value), found.astype(np.uint64))]})

    packed = docs.select("doc_id", "text").mapInArrow(keys, "place int, keys binary, docs binary")
    return met.union(packed.groupBy("place").applyInArrow(others, "doc_id long"))


def rarest(ngrams: np.ndarray, rarity: np.ndarray, percent: int) -> np.ndarray:
    """The first n-grams by ``rarity`` (0: no other set has it), as many as it
    takes to share one with every set of ``percent`` similarity or more."""
    count = len(ngrams) - -(-percent * len(ngrams) // 100) + 1
    chosen = np.lexsort((ngrams, rarity))[:count]
    return ngrams[chosen[rarity[chosen] > 0]]


def _rare_keys(sets: DataFrame, percent: int) -> DataFrame:
    """(key, doc_id) of the rarest n-grams of every set, where doc_id is twice the
    set's row, and one more in its second size class. A sketch of fixed size tells
    unique, rare and common n-grams apart; where it errs, documents share more keys
    than they need to, never fewer."""

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        for batch in batches:
            size = np.cumsum(batch.column("n").to_numpy())
            at = 0
            while at < len(size):
                before = size[at - 1] if at else 0
                stop = max(at + 1, int(np.searchsorted(size, before + SLICE_NGRAMS, side="right")))
                part = batch.slice(at, stop - at)
                yield part.column("row").to_numpy(), [np.frombuffer(x.as_py(), np.uint64) for x in part.column("ngrams")]
                at = stop

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in slices(batches):
            yield sketch.partial_sketch(np.concatenate(found), COMMON)

    sets = sets.select("row", "n", "ngrams")
    bits = sketch.merged_sketch(sets.mapInArrow(count, sketch.SCHEMA), 2, COMMON)
    bits = sets.sparkSession.sparkContext.broadcast([sketch.packed(part) for part in bits])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = [sketch.unpacked(part) for part in bits.value]
        for ids, found in slices(batches):
            flat = np.concatenate(found)
            rarity = sum(sketch.may_repeat(part, flat).astype(np.int8) for part in marks)
            rarity = np.split(rarity, np.cumsum([len(x) for x in found])[:-1])
            nodes, own = [], []
            for row, ngrams, rare in zip(ids, found, rarity):
                chosen = rarest(ngrams, rare, percent)
                for second, kind in enumerate(classes(len(ngrams), percent)):
                    nodes.append(2 * row + second)
                    own.append(mix(chosen ^ mix(np.full(1, kind, np.uint64))))
            yield _keyed(np.array(nodes, dtype=np.int64), own)

    return sets.mapInArrow(keys, "key long, doc_id long")


def _profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, digest, first_keys): the size of each set, 128 bits of it
    and the smallest of its block keys."""

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            found = list(ngram_sets(batch, "text", size))
            digest = [x.sum(dtype=np.uint64).tobytes() + mix(x).sum(dtype=np.uint64).tobytes() for x in found]
            n = pa.array([len(x) for x in found], pa.int64())
            keys = [np.unique(block_keys(x, percent)).view(np.int64) for x in found]
            first = pa.array([x[: 1 + len(x) // FIRST_KEYS] for x in keys], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), n, pa.array(digest, pa.binary()), first], ["doc_id", "n_shingles", "digest", "first_keys"]
            )

    return docs.select("doc_id", "text").mapInArrow(profiles, "doc_id long, n_shingles long, digest binary, first_keys array<long>")


def _among(ids: DataFrame) -> Broadcast[bytes]:
    """A filter of fixed size that lets the ``ids`` pass, and few others."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield sketch.partial_sketch(np.repeat(batch.column(0).to_numpy().astype(np.uint64), 2))

    (marks,) = sketch.merged_sketch(ids.mapInArrow(mark, sketch.SCHEMA), 2)
    return ids.sparkSession.sparkContext.broadcast(sketch.packed(marks))


def _texts_among(batches: Iterator[pa.RecordBatch], bits: Broadcast[bytes]) -> Iterator[pa.RecordBatch]:
    """The rows (doc_id, text) that the filter ``bits`` lets pass, in slices."""
    marks = sketch.unpacked(bits.value)
    for batch in (part for whole in batches for part in text_slices(whole, "text")):
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.uint64)
        yield batch.filter(pa.array(sketch.may_repeat(marks, ids)))


def _sets(docs: DataFrame, chosen: DataFrame, size: int) -> DataFrame:
    """The n-gram sets of the ``chosen`` documents, as binary columns. A filter
    finds them where their texts are, so neither texts nor sets move. It lets some
    others pass, which are compared too; that changes no link."""
    bits = _among(chosen.select("doc_id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _texts_among(batches, bits):
            found = list(ngram_sets(batch, "text", size))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(x) for x in found], pa.int64()),
                    pa.array([x.tobytes() for x in found], pa.binary()),
                ],
                ["doc_id", "n", "ngrams"],
            )

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, n long, ngrams binary").where("n > 0")


def overlaps(rows: list[np.ndarray], pivots: list[np.ndarray], width: int = 2048) -> np.ndarray:
    """Common n-grams of every row and pivot: the product of their incidence
    matrices, added up over blocks of ``width`` columns."""
    columns = np.unique(np.concatenate(pivots))
    out = np.zeros((len(rows), len(pivots)), dtype=np.float64)

    def entries(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        flat, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        column = np.minimum(np.searchsorted(columns, flat), len(columns) - 1)
        hit = columns[column] == flat
        order = np.argsort(column[hit], kind="stable")
        return row[hit][order], column[hit][order]

    left, right = entries(rows), entries(pivots)
    for at in range(0, len(columns), width):
        blocks = []
        for (row, column), count in ((left, len(rows)), (right, len(pivots))):
            part = slice(*np.searchsorted(column, [at, at + width]))
            block = np.zeros((count, width), dtype=np.float32)
            block[row[part], column[part] - at] = 1
            blocks.append(block)
        out += blocks[0] @ blocks[1].T
    return out.astype(np.int64)


def _root(parent: dict[int, int], x: int) -> int:
    while parent.setdefault(x, x) != x:
        parent[x] = x = parent[parent[x]]
    return x


def join_to_pivots(rows: pa.Table, pivots: pa.Table, percent: int) -> tuple[list[tuple], list[tuple]]:
    """Compare documents (doc_id, group, ngrams) with pivots (group, ngrams). The
    group is null for documents that link to nothing so far.

    Returns (doc_id, group) for each document that links to a pivot, and pairs
    of groups that turned out to be connected, as few as say so.
    """
    sets = [[np.frombuffer(x.as_py(), np.uint64) for x in t.column("ngrams")] for t in (rows, pivots)]
    size = [np.array([len(x) for x in s]) for s in sets]
    ids, group = rows.column("doc_id").to_pylist(), rows.column("group").to_pylist()
    to = pivots.column("group").to_pylist()
    parent: dict[int, int] = {}
    members, pairs = [], []
    for at in range(0, len(ids), 1024):
        common = overlaps(sets[0][at : at + 1024], sets[1])
        union = size[0][at : at + 1024, None] + size[1][None, :] - common
        for i, linked in enumerate(100 * common >= percent * union, start=at):
            found = [to[j] for j in np.flatnonzero(linked)]
            if found:
                members.append((ids[i], found[0]))
                for other in [*found[1:], *([] if group[i] is None else [group[i]])]:
                    if (a := _root(parent, other)) != (b := _root(parent, found[0])):
                        parent[a] = b
                        pairs.append((other, found[0]))
    return members, pairs


def _compare(rows: DataFrame, pivots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Run ``join_to_pivots`` on every cluster, in parts of bounded size.
    Returns cluster, doc_id (null for pairs of groups), group and other.

    The parts are dealt before the n-grams join in. A document that is a pivot of
    its own part is there once, and sets that no part needs stay where they are."""
    parts = rows.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_NGRAMS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    none = F.lit(None).cast("long")
    dealt = rows.join(parts, "cluster").select("cluster", own.alias("part"), "doc_id", "group", none.alias("pivot"), F.lit(True).alias("own"))
    dealt = dealt.union(pivots.join(parts, "cluster").select("cluster", every.alias("part"), "doc_id", none, "group", F.lit(False)))
    places = dealt.groupBy("cluster", "part", "doc_id").agg(F.max("group").alias("group"), F.max("pivot").alias("pivot"), F.bool_or("own").alias("own"))
    places = saved(places.withColumn("row", F.shiftright("doc_id", 1)))
    bits = _among(places.select("row"))

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = sketch.unpacked(bits.value)
        for batch in batches:
            yield batch.filter(pa.array(sketch.may_repeat(marks, batch.column("row").to_numpy().astype(np.uint64))))

    def compare(part: pa.Table) -> pa.Table:
        left = part.filter(part.column("own")).select(["doc_id", "group", "ngrams"])
        right = part.filter(part.column("pivot").is_valid()).select(["pivot", "ngrams"]).rename_columns(["group", "ngrams"])
        members, pairs = join_to_pivots(left, right, percent) if left.num_rows and right.num_rows else ([], [])
        found = [(doc, group, None) for doc, group in members] + [(None, a, b) for a, b in pairs]
        columns = list(zip(*found)) or [[], [], []]
        cluster = [part.column("cluster")[0].as_py()] * len(found)
        return pa.table([pa.array(c, pa.int64()) for c in (cluster, *columns)], names=["cluster", "doc_id", "group", "other"])

    used = sets.select("row", "ngrams").mapInArrow(needed, "row long, ngrams binary")
    used = used.join(places, "row").select("cluster", "part", "doc_id", "group", "pivot", "own", "ngrams")
    return used.groupBy("cluster", "part").applyInArrow(compare, "cluster long, doc_id long, group long, other long")


def _merge_groups(pairs: pa.Table) -> pa.Table:
    """The new name of each group of a cluster. There are no more groups than
    pivots, so this stays small however large the cluster is."""
    parent: dict[int, int] = {}
    for a, b in zip(pairs.column("group").to_pylist(), pairs.column("other").to_pylist()):
        parent[_root(parent, a)] = _root(parent, b)
    names = [(group, _root(parent, group)) for group in list(parent)]
    return pa.table({"group": pa.array([x for x, _ in names], pa.int64()), "name": pa.array([x for _, x in names], pa.int64())})


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Every document with the number of its n-grams and its component.

    Two documents link if their sets of ``size``-word n-grams have a Jaccard
    similarity of ``percent`` or more; component_id is the smallest doc_id that
    links reach, the document's own included. Documents without words (null
    text too) or without doc_id link with nothing. Repeated rows come back as
    often as they are there.
    """
    profiles = saved(_profiles(docs, size, percent))
    # The first of all documents with equal sets stands for them.
    some = profiles.where("n_shingles > 0 and doc_id is not null")
    copies = saved(profiles.join(some.groupBy("digest").agg(F.min("doc_id").alias("original")), "digest", "left"))
    found = _components(docs.where("doc_id is not null and text is not null"), copies, size, percent)
    return copies.join(found.withColumnRenamed("node", "original"), "original", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "original", "doc_id").alias("component_id")
    )


def _components(docs: DataFrame, copies: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, component) of all originals that link to another one."""
    first = F.min("doc_id").over(Window.partitionBy("key"))
    originals = copies.where("doc_id = original")
    ngrams = originals.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    chosen = saved(_sharing(docs, originals, size, percent, 1 + ngrams // KEY_NGRAMS).distinct())
    sets = saved(_sets(docs, chosen, size).withColumn("row", F.monotonically_increasing_id()))
    shared = _rare_keys(sets, percent).select(first.alias("a"), F.col("doc_id").alias("b"))
    clusters = connected_components(shared).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))

    # From here on doc_id is that of _rare_keys: a document in one of its size
    # classes. Per document: the group that links put it in so far (null for none), and
    # whether it was a pivot and so has been compared with its whole cluster.
    row = F.shiftright("doc_id", 1).alias("row")
    state = saved(
        sets.select("row", "n").join(clusters.select("*", row), "row")
        .select("doc_id", "cluster", "n", F.lit(None).cast("long").alias("group"), F.lit(False).alias("pivot"))
    )
    order = Window.partitionBy("cluster").orderBy("doc_id")
    most = PIVOTS
    while True:
        # Documents that were never pivots can only miss a link if they are
        # outside their cluster's largest group.
        sizes = state.where("group is not null").groupBy("cluster", "group").count().groupBy("cluster")
        largest = sizes.agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
        waiting = state.where("not pivot").join(largest, "cluster", "left").where("not (group <=> largest) or largest is null")
        pivots = saved(
            waiting.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= most)
            .withColumn("before", F.sum("n").over(order) - F.col("n"))
            .where(F.col("before") < PIVOT_NGRAMS)
            .select("doc_id", "cluster", F.coalesce("group", "doc_id").alias("group"))
        )
        if pivots.isEmpty():
            break
        most = MORE_PIVOTS * PIVOTS
        busy = state.join(pivots.select("cluster").distinct(), "cluster", "left_semi").select("doc_id", "cluster", "group", "n")
        found = saved(_compare(busy, pivots, sets, percent))
        members = found.where("doc_id is not null").groupBy("doc_id").agg(F.min("group").alias("new"))
        names = found.where("doc_id is null").select("cluster", "group", "other").distinct()
        names = names.groupBy("cluster").applyInArrow(_merge_groups, "group long, name long")
        chosen = pivots.select("doc_id", F.lit(True).alias("chosen")).distinct()
        state = written(
            state.join(members, "doc_id", "left")
            .join(chosen, "doc_id", "left")
            .withColumn("group", F.coalesce("new", "group"))
            .join(names, "group", "left")
            .select(
                "doc_id",
                "cluster",
                "n",
                F.coalesce("name", "group").alias("group"),
                (F.col("pivot") | F.coalesce("chosen", F.lit(False))).alias("pivot"),
            ),
            "groups",
        )
    # Both size classes of a document lead to the same document.
    grouped = saved(state.where("group is not null").select(row, "group").join(sets.select("row", "doc_id"), "row"))
    firsts = grouped.groupBy("group").agg(F.min("doc_id").alias("b"))
    return connected_components(grouped.join(firsts, "group").select(F.col("doc_id").alias("a"), "b"))


def ngram_jaccard_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the size of its set of 3-word shingles and the
    smallest doc_id that it reaches over links of 0.9 similarity or more."""
    return similar_documents(read(spark, base_dir, "documents"), size=3, percent=90)
