"""Align the tokens that two tokenizers make of the same texts.

Byte positions where a token of either tokenizer ends cut both token lists into
groups that cover the same bytes. A stretch of text gives a ``Fragment``: tokens
up to its first such position, closed groups, and tokens behind its last one.
Fragments of neighbouring stretches join into the fragment of both, in any order
of joining. So the parts of a very long text are encoded in different tasks, and
their fragments are joined in a tree; all other texts are one fragment each.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.llm.packing import byte_level_encoder, text_parts
from feedloom.llm.tables import read, saved
from feedloom.llm.words import text_slices

# Longer texts are cut into parts of about this many characters.
PART_CHARS = 1 << 20
# Fragments joined at a time.
FANOUT = 8

Tokens = tuple[np.ndarray, np.ndarray]  # ids of both tokenizers
NOTHING: Tokens = (np.zeros(0, np.int64), np.zeros(0, np.int64))


class Fragment(NamedTuple):
    """``head``: tokens up to the first common end, or all tokens without one.
    ``closed``: the groups behind it as text, ``a1,a2|b1`` with ``;`` between
    them. ``links``: the last tokens of both sides of each closed group.
    ``tail``: tokens behind the last common end. ``groups`` counts the groups
    with the head's, 0 without a common end."""

    head: Tokens
    closed: str
    links: Tokens
    tail: Tokens
    groups: int
    sizes: tuple[int, int]


def join_tokens(x: Tokens, y: Tokens) -> Tokens:
    return np.concatenate([x[0], y[0]]), np.concatenate([x[1], y[1]])


def group_text(tokens: Tokens) -> str:
    return "|".join(",".join(map(str, side.tolist())) for side in tokens)


def joined(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring stretches."""
    sizes = (x.sizes[0] + y.sizes[0], x.sizes[1] + y.sizes[1])
    if not y.groups:
        if not x.groups:
            return x._replace(head=join_tokens(x.head, y.head), sizes=sizes)
        return x._replace(tail=join_tokens(x.tail, y.head), sizes=sizes)
    if not x.groups:
        return y._replace(head=join_tokens(x.head, y.head), sizes=sizes)
    bridge = join_tokens(x.tail, y.head)
    links = join_tokens(join_tokens(x.links, (bridge[0][-1:], bridge[1][-1:])), y.links)
    closed = ";".join(part for part in (x.closed, group_text(bridge), y.closed) if part)
    return Fragment(x.head, closed, links, y.tail, x.groups + y.groups, sizes)


@lru_cache(maxsize=2)
def _names(size: int) -> list[str]:
    """Every id as text, followed by a comma, a bar or a semicolon."""
    return [f"{i}{mark}" for i in range(size) for mark in ",|;"]


def fragment(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> Fragment:
    """The fragment of a stretch with the tokens ``a`` and ``b``, given the byte
    positions where they end."""
    sizes = (len(a), len(b))
    last = max(int(ends[-1]) if len(ends) else 0 for ends in (a_ends, b_ends))
    marks = np.zeros((2, last + 1), dtype=bool)
    marks[0, a_ends] = True
    marks[1, b_ends] = True
    a_cuts, b_cuts = np.flatnonzero(marks[1, a_ends]) + 1, np.flatnonzero(marks[0, b_ends]) + 1
    if not len(a_cuts):
        return Fragment((a, b), "", NOTHING, NOTHING, 0, sizes)
    head, tail = (a[: a_cuts[0]], b[: b_cuts[0]]), (a[a_cuts[-1] :], b[b_cuts[-1] :])
    links = (a[a_cuts[1:] - 1], b[b_cuts[1:] - 1])
    # Both sides in order of groups: a token stands behind all tokens of earlier
    # groups, and one of ``b`` behind those of ``a`` in its own group.
    inner, other = a[a_cuts[0] : a_cuts[-1]], b[b_cuts[0] : b_cuts[-1]]
    a_sizes, b_sizes = np.diff(a_cuts), np.diff(b_cuts)
    text = np.empty(len(inner) + len(other), dtype=np.int64)
    a_place = np.arange(len(inner)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)
    b_place = np.arange(len(other)) + np.repeat(np.cumsum(a_sizes), b_sizes)
    text[a_place], text[b_place] = 3 * inner, 3 * other
    text[a_place[np.cumsum(a_sizes) - 1]] += 1
    text[b_place[np.cumsum(b_sizes) - 1]] += 2
    names = _names(1 << int(max(inner.max(initial=0), other.max(initial=0))).bit_length())
    closed = "".join(map(names.__getitem__, text.tolist()))[:-1]
    return Fragment(head, closed, links, tail, len(a_cuts), sizes)


class Tokenizers:
    """A byte-level vocabulary (A), given as a rank file, and a sentencepiece
    model (B), which puts a space before a text. Both get the text behind a space,
    and strings of special tokens are ordinary text."""

    def __init__(self, ranks_file: str, piece_file: str):
        import sentencepiece

        self.encode_a = byte_level_encoder(ranks_file, added_tokens=False)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        as_bytes = lambda i: (
            bytes([int(self.pieces.id_to_piece(i)[3:-1], 16)])
            if self.pieces.is_byte(i)
            else self.pieces.id_to_piece(i).replace("▁", " ").encode()
        )
        self.b_bytes = [as_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        sizes = {i: len(token) for token, i in self.encode_a.ranks.items()}
        self.a_sizes = np.zeros(max(sizes) + 1, dtype=np.int64)
        self.a_sizes[list(sizes)] = list(sizes.values())

    def __call__(self, part: str) -> Fragment | None:
        """Tokens of a part of a text, which starts with a space. None if B's
        tokens do not stand for its very bytes; those of A always do."""
        b = self.pieces.encode(part[1:])
        if b"".join(map(self.b_bytes.__getitem__, b)) != part.encode():
            return None
        a, b = np.array(self.encode_a(part), dtype=np.int64), np.array(b, dtype=np.int64)
        return fragment(a, np.cumsum(self.a_sizes[a]), b, np.cumsum(self.b_sizes[b]))


@lru_cache(maxsize=2)
def tokenizers(ranks_file: str, piece_file: str) -> Tokenizers:
    return Tokenizers(ranks_file, piece_file)


_IDS = pa.list_(pa.int64())
_PARTS = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("exact", pa.bool_()),
    ("head_a", _IDS), ("head_b", _IDS), ("closed", pa.string()), ("links_a", _IDS), ("links_b", _IDS),
    ("tail_a", _IDS), ("tail_b", _IDS), ("groups", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
])
PARTS_SCHEMA = (
    "row long, doc_id long, part long, exact boolean, head_a array<long>, head_b array<long>, closed string, "
    "links_a array<long>, links_b array<long>, tail_a array<long>, tail_b array<long>, groups long, n_a long, n_b long"
)


def _as_row(key: tuple, x: Fragment | None) -> tuple:
    if x is None:
        return (*key, False, *[None] * 10)
    return (*key, True, *x.head, x.closed, *x.links, *x.tail, x.groups, *x.sizes)


def _as_fragment(row: dict) -> Fragment | None:
    if not row["exact"]:
        return None
    pair = lambda name: tuple(np.array(row[f"{name}_{side}"], dtype=np.int64) for side in "ab")
    return Fragment(pair("head"), row["closed"], pair("links"), pair("tail"), row["groups"], (row["n_a"], row["n_b"]))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.table([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def _long_alignments(docs: DataFrame, files: tuple[str, str], part_chars: int) -> DataFrame:
    """Fragments of texts of more than ``part_chars`` characters, one per text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc, text in zip(*(batch.column(i) for i in range(3))):
                for k, part in enumerate(text_parts(" " + text.as_py(), part_chars)):
                    yield pa.RecordBatch.from_pydict({"row": [row.as_py()], "doc_id": [doc.as_py()], "part": [k], "text": [part]})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizers(*files)
        for batch in batches:
            for part in batch.to_pylist():
                row = _as_row((part["row"], part["doc_id"], part["part"]), own(part["text"]))
                yield from _table([row], _PARTS).to_batches()

    def join(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda r: r["part"])
        whole = _as_fragment(rows[0])
        for row in rows[1:]:
            after = _as_fragment(row)
            whole = joined(whole, after) if whole and after else None
        return _table([_as_row((rows[0]["row"], rows[0]["doc_id"], rows[0]["part"] // FANOUT), whole)], _PARTS)

    parts = docs.mapInArrow(cut, "row long, doc_id long, part long, text string")
    # Parts of one text go to different tasks.
    dealt = parts.repartition(docs.sparkSession.sparkContext.defaultParallelism, "row", "part")
    found = saved(dealt.mapInArrow(encode, PARTS_SCHEMA))
    most = found.agg(F.max("part")).first()[0] or 0
    while most:
        found = found.groupBy("row", F.floor(F.col("part") / FANOUT)).applyInArrow(join, PARTS_SCHEMA)
        most //= FANOUT
    return found


_ALIGNED = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("groups", pa.string()), ("links", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())]))),
])
ALIGNED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, times: int>>"


def _aligned(doc: int | None, x: Fragment | None) -> tuple:
    """A whole text: nothing is left behind its last group."""
    if x is None or not x.groups:
        return doc, 0, 0, 0, "", (NOTHING[0],) * 3
    links = join_tokens((x.head[0][-1:], x.head[1][-1:]), x.links)
    pairs, times = np.unique(links[0] << 32 | links[1], return_counts=True)
    groups = f"{group_text(x.head)};{x.closed}" if x.closed else group_text(x.head)
    return doc, *x.sizes, x.groups, groups, (pairs >> 32, pairs & (2**32 - 1), times)


def _aligned_batch(rows: list[tuple]) -> pa.RecordBatch:
    *plain, links = zip(*rows)
    offsets = pa.array(np.concatenate([[0], np.cumsum([len(x[0]) for x in links])]), pa.int32())
    kind = _ALIGNED.field("links").type
    fields = [pa.array(np.concatenate([x[i] for x in links]), pa.int32()) for i in range(3)]
    lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(kind.value_type)))
    return pa.RecordBatch.from_arrays([*(pa.array(c, f.type) for c, f in zip(plain, _ALIGNED)), lists.cast(kind)], schema=_ALIGNED)


def aligned_tokens(docs: DataFrame, ranks_file: str, piece_file: str, part_chars: int = PART_CHARS) -> DataFrame:
    """Groups of tokens that cover the same bytes of every text.

    One row per document: doc_id; the numbers of tokens n_a and n_b and of groups;
    groups, as ``a1,a2|b1;a3|b2,b3`` with the ids of A and B in order; and links,
    the pairs of tokens that end together with how often they do. Null and empty
    texts, and those whose bytes B does not keep, have no tokens. Rows with the same
    or a null doc_id stay apart; other columns are ignored.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.length("text") > part_chars, F.lit(False))
    files = (ranks_file, piece_file)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizers(*files)
        for batch in batches:
            for some in text_slices(batch, "text"):
                texts = some.column("text").to_pylist()
                yield _aligned_batch([_aligned(doc, own(" " + t) if t else None) for doc, t in zip(some.column("doc_id").to_pylist(), texts)])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _aligned_batch([_aligned(row["doc_id"], _as_fragment(row))])

    short = docs.where(~is_long).select("doc_id", "text").mapInArrow(align, ALIGNED_SCHEMA)
    return short.unionByName(_long_alignments(docs.where(is_long), files, part_chars).mapInArrow(finish, ALIGNED_SCHEMA))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the whole corpus: a, b, count, and
    whether no other pair of the same ``b`` has a higher count."""
    pairs = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("times").alias("count"))
    pairs = saved(pairs)
    highest = pairs.groupBy("b").agg(F.max("count").alias("highest"))
    return pairs.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))


def alignment_digests(docs: DataFrame, tokenizer_dir: str | None = None, part_chars: int = PART_CHARS) -> DataFrame:
    """Per document doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair is
    the most frequent one of its B id), count_sum (of the counts of all links) and
    groups_sha256, empty without tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = aligned_tokens(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"), part_chars)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = saved(
        aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links", F.monotonically_increasing_id().alias("row"))
    )
    links = found.select("row", F.inline("links")).join(saved(link_counts(found)), ["a", "b"])
    sums = links.groupBy("row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    of = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return found.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", of("n_links"), of("n_best"), of("count_sum"), "groups_sha256"
    )


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The digests of all documents."""
    return alignment_digests(read(spark, base_dir, "documents"))
