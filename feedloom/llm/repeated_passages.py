"""Remove passages that repeat anywhere earlier in the corpus.

A window is a run of consecutive words. Grouping every window of a corpus
would move many times its size, so two things come first:

* Each window is represented by its anchor, the run of ``ANCHOR_WORDS`` words
  in it with the smallest hash. Neighbouring windows mostly share an anchor,
  and equal windows always have equal anchors.
* A merged count-min sketch of all anchors estimates which of them repeat. It
  may overestimate but never misses one.

Only windows whose anchor may repeat are then grouped exactly, by bucket of
their anchor. Where very many windows may have the same anchor, each goes to the
bucket of its own hash, since only equal windows have to meet. A task keeps the
first copy of each window that it sees and marks the others at once, so a
passage with very many copies stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.llm import sketch
from feedloom.llm.tables import read, saved
from feedloom.llm.words import SPACED, hashed_words, mix, text_slices, window_hashes

ANCHOR_WORDS = 8
# Windows of the corpus for each bucket that is grouped as one.
BUCKET_WINDOWS = 1 << 19
# Anchors that occur so often are frequent; a batch counts for a part of it at most.
FREQUENT, FREQUENT_IN_BATCH = 127, 16
STRETCH = np.dtype([("anchor", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("count", "<i4")])


@dataclass
class Stretches:
    """Runs of windows with the same anchor: their first windows and counts,
    and per window of the batch its hash, document and first word."""

    anchor: np.ndarray
    first: np.ndarray
    count: np.ndarray
    windows: np.ndarray
    doc: np.ndarray
    start: np.ndarray


def stretches(batch: pa.RecordBatch, size: int) -> Stretches:
    """All windows of ``size`` words of a batch (doc_id, text)."""
    words = hashed_words(batch.column("text"), SPACED)
    n = np.diff(words.bounds)
    row = np.repeat(np.arange(batch.num_rows), n)
    width = min(ANCHOR_WORDS, size)
    smallest, place = window_hashes(words.hashes, width), None
    place = np.arange(len(smallest))
    reach, goal = 1, size - width + 1
    while reach < goal:  # leftmost smallest hash of ``goal`` places in a row
        step = min(reach, goal - reach)
        later = smallest[step:] < smallest[:-step] if len(smallest) > step else np.zeros(0, bool)
        place = np.where(later, place[step:], place[: len(later)])
        smallest = np.where(later, smallest[step:], smallest[: len(later)])
        reach += step
    windows = window_hashes(words.hashes, size)
    inside = row[: len(windows)] == row[size - 1 :] if len(windows) else np.zeros(0, bool)
    own = np.flatnonzero(inside)
    place, row = place[own], row[own]
    first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (row[1:] != row[:-1])])[: len(own)])
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    return Stretches(
        smallest[own][first],
        first,
        np.diff(np.append(first, len(own))),
        windows[own],
        ids[row] if len(row) else np.zeros(0, np.int64),
        own - words.bounds[row],
    )


def _ranges(doc: np.ndarray, start: np.ndarray, size: int) -> pa.RecordBatch:
    """Words covered by windows, as rows (doc_id, first, last). Windows come in
    order of document and start."""
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + size)])[: len(doc)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[first], pa.int64()), pa.array(start[first], pa.int64()), pa.array(start[last] + size - 1, pa.int64())],
        ["doc_id", "first", "last"],
    )


def _expand(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for every run."""
    total = np.cumsum(count)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(first - total + count, count)


def _later_copies(anchor: np.ndarray, windows: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """True for windows that equal one with a smaller document or start."""
    order = np.lexsort((start, doc, windows, anchor))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (anchor[order][1:] != anchor[order][:-1]) | (windows[order][1:] != windows[order][:-1])
    earliest = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
    later = np.zeros(len(order), dtype=bool)
    later[order] = (doc[order] != doc[earliest]) | (start[order] != start[earliest])
    return later


def repeated_ranges(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, first, last): ranges of words, numbered from 0 and possibly
    overlapping, under windows of ``size`` words that also start earlier: in a
    document with a smaller doc_id, or further ahead in the same one."""

    def group(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        known = part.filter(part.column("known"))
        out = [known.select(["doc_id", "first", "last"])]
        rest = part.filter(pc.invert(part.column("known")))
        if rest.num_rows:
            table = np.frombuffer(b"".join(rest.column("stretches").to_pylist()), dtype=STRETCH)
            windows = np.frombuffer(b"".join(rest.column("windows").to_pylist()), dtype="<u8")
            anchor, doc = (np.repeat(table[name], table["count"]) for name in ("anchor", "doc"))
            start = _expand(table["start"].astype(np.int64), table["count"].astype(np.int64))
            later = _later_copies(anchor, windows, doc, start)
            doc, start = doc[later], start[later]
            order = np.lexsort((start, doc))
            out.append(pa.Table.from_batches([_ranges(doc[order], start[order], size)]))
        return pa.concat_tables(out)

    return candidates(docs, size).groupBy("bucket").applyInArrow(group, "doc_id long, first long, last long")


def candidates(docs: DataFrame, size: int) -> DataFrame:
    """Windows that may repeat, as one row per batch and bucket with stretches
    and the hashes of their windows, and ranges that are already known to repeat."""
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            found = stretches(batch, size)
            total += len(found.windows)
            yield sketch.partial_sketch(found.anchor, FREQUENT_IN_BATCH)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1], pa.int32()), pa.array([str(total).encode()], pa.binary())], ["block", "cells"]
        )

    partial = saved(docs.mapInArrow(count, sketch.SCHEMA))
    total = partial.where("block < 0").agg(F.sum(F.col("cells").cast("string").cast("long"))).first()[0]
    buckets = 1 + (total or 0) // BUCKET_WINDOWS
    bits = docs.sparkSession.sparkContext.broadcast(sketch.merged_sketch(partial.where("block >= 0"), 2, FREQUENT))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, frequent = bits.value
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            found = stretches(batch, size)
            kept = np.flatnonzero(sketch.may_repeat(repeated, found.anchor))
            first, count = found.first[kept], found.count[kept]
            at, anchor = _expand(first, count), np.repeat(found.anchor[kept], count)
            later = _later_copies(anchor, found.windows[at], found.doc[at], found.start[at])
            known = at[later]
            known = known[np.lexsort((found.start[known], found.doc[known]))]
            yield _rows(_ranges(found.doc[known], found.start[known], size), buckets)
            # Of what is left, runs of windows that still follow each other.
            at, anchor, run = at[~later], anchor[~later], np.repeat(np.arange(len(kept)), count)[~later]
            alone = sketch.may_repeat(frequent, found.anchor[kept])[run]
            new = np.concatenate([[True], (run[1:] != run[:-1]) | (at[1:] != at[:-1] + 1)])[: len(at)] | alone
            first = np.flatnonzero(new)
            table = np.zeros(len(first), dtype=STRETCH)
            table["anchor"], table["doc"], table["start"] = anchor[first], found.doc[at[first]], found.start[at[first]]
            table["count"] = np.diff(np.append(first, len(at)))
            meet = np.where(alone[first], found.windows[at[first]], anchor[first])
            yield _rows(_by_bucket(table, meet, first, found.windows[at], buckets), buckets)

    schema = "bucket long, known boolean, doc_id long, first long, last long, stretches binary, windows binary"
    return docs.mapInArrow(find, schema)


def _by_bucket(table: np.ndarray, meet: np.ndarray, first: np.ndarray, windows: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket with its stretches and the hashes of their windows.
    Stretches with equal values in ``meet`` have the same bucket."""
    bucket = (mix(meet) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    table, bucket = table[order], bucket[order]
    count = table["count"].astype(np.int64)
    windows = windows[_expand(first[order], count)]
    ids, at = np.unique(bucket, return_index=True)
    ends = np.append(at[1:], len(table))[: len(at)]
    total = np.concatenate([[0], np.cumsum(count)])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.int64()),
            pa.array([table[a:b].tobytes() for a, b in zip(at, ends)], pa.binary()),
            pa.array([windows[total[a] : total[b]].tobytes() for a, b in zip(at, ends)], pa.binary()),
        ],
        ["bucket", "stretches", "windows"],
    )


def _rows(batch: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
    """Fill the columns that ``batch`` lacks. Known ranges (without a bucket)
    need no grouping; they are spread by document."""
    known = "bucket" not in batch.schema.names
    column = lambda name, kind: batch.column(name) if name in batch.schema.names else pa.nulls(batch.num_rows, kind)
    if known:
        spread = mix(batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.uint64)) % np.uint64(buckets)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(spread.astype(np.int64)) if known else batch.column("bucket"),
            pa.array(np.full(batch.num_rows, known)),
            *[column(name, pa.int64()) for name in ("doc_id", "first", "last")],
            *[column(name, pa.binary()) for name in ("stretches", "windows")],
        ],
        ["bucket", "known", "doc_id", "first", "last", "stretches", "windows"],
    )


def remove_repeated(docs: DataFrame, size: int = 20) -> DataFrame:
    """Texts without the words that repeat an earlier window of ``size`` words.

    Returns doc_id, text (the kept words, joined by one space), n_words and
    n_removed. Windows are judged on the input. A null text has no words and
    comes back empty; rows without doc_id keep all their words, since nothing
    says what is earlier.
    """
    ranges = repeated_ranges(docs, size).groupBy("doc_id")
    ranges = ranges.agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            texts, n_words, n_removed = [], [], []
            for text, first, last in zip(*(batch.column(name) for name in ("text", "first", "last"))):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if first.is_valid and words:
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edges, np.minimum(first.values.to_numpy(), len(words)), 1)
                    np.add.at(edges, np.minimum(last.values.to_numpy() + 1, len(words)), -1)
                    words = list(compress(words, (np.cumsum(edges[:-1]) == 0).tolist()))
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                    pa.array(n_words, pa.int64()),
                    pa.array(n_removed, pa.int64()),
                ],
                ["doc_id", "text", "n_words", "n_removed"],
            )

    joined = docs.select("doc_id", "text").join(ranges.hint("shuffle_hash"), "doc_id", "left")
    return joined.mapInArrow(keep, "doc_id long, text string, n_words long, n_removed long")


def substring_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document after removal of repeated runs of 20 words: doc_id,
    n_words, n_removed and the SHA-256 of the kept text."""
    kept = remove_repeated(read(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
