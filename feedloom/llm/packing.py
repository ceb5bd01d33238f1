"""Pack tokenized documents into fixed-length training sequences.

Only the lengths matter for packing, and there are no more different lengths
than tokens in a sequence. So the packing is planned on the histogram of
lengths, a table of bounded size, and every piece then finds its place in the
plan by its rank among the pieces of its length.

* Pieces above a third of the capacity fit at most twice into a sequence.
  They are matched first, longest first, each with the longest that still fits.
* Shorter pieces follow, longest first, each into the tightest gap.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from feedloom.llm.tables import read, saved

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# Texts are encoded in parts of about this many characters.
PART_CHARS = 1 << 18
# How the byte-level vocabulary splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between two other characters always starts a token.
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


class ByteLevelEncoder:
    """Encoder of a byte-level BPE vocabulary given as a rank file. It makes the ids
    of the same vocabulary's JSON file several times faster. That file lies beside
    it and names the added tokens, which have one id each; without
    ``added_tokens`` their strings are ordinary text."""

    def __init__(self, ranks_file: str, added_tokens: bool):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.json_file, self.added_tokens = os.path.splitext(ranks_file)[0] + ".json", added_tokens
        with open(self.json_file, encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"] if added_tokens}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens=added)

    @cached_property
    def patient(self) -> Tokenizer:
        """The JSON file's own tokenizer."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.json_file)
        tokenizer.encode_special_tokens = not self.added_tokens
        return tokenizer

    def __call__(self, text: str) -> list[int]:
        try:
            return self.encoding.encode(text, allowed_special="all", disallowed_special=())
        except ValueError:  # the split pattern gives up on very long runs of white space
            return self.patient.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def byte_level_encoder(ranks_file: str, added_tokens: bool = True) -> ByteLevelEncoder:
    return ByteLevelEncoder(ranks_file, added_tokens)


def text_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text where a token starts anyway."""
    at = 0
    while len(text) - at > size and (cut := _SAFE_CUT.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def token_ids(text: str | None, encode: Callable[[str], list[int]], end_id: int) -> np.ndarray:
    parts = [np.array(encode(part), dtype="<u4") for part in text_parts(text or "")]
    return np.concatenate([*parts, np.array([end_id], dtype="<u4")])


def tokenized_pieces(docs: DataFrame, ranks_file: str, end_id: int, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Encode every text, end it with ``end_id`` and cut what is longer than
    ``capacity`` into full pieces; what is over goes into the first piece.

    Returns doc_id, piece, start, length, ids_crc32 (of the ids as
    little-endian 32-bit numbers) and, with ``keep_ids``, the ids. A null text
    counts as empty and gives one piece, the end id.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(ranks_file)
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = token_ids(text.as_py(), encode, end_id)
                edges = list(range(len(ids), 0, -capacity))[::-1]
                for piece, (start, end) in enumerate(zip([0, *edges], edges)):
                    part = ids[start:end]
                    rows.append((doc.as_py(), piece, start, end - start, zlib.crc32(part), *[part.view("<i4")] * keep_ids))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.list_(pa.int32())] * keep_ids]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(encode_batches, schema)


@dataclass
class Plan:
    """Runs of pieces of one length in consecutive sequences: piece number
    ``rank + i`` of that length goes to sequence ``sequence + i`` at ``offset``."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        runs = self.length.astype(np.int64) << 48 | self.rank
        run = np.searchsorted(runs, length.astype(np.int64) << 48 | rank, side="right") - 1
        return self.sequence[run] + rank - self.rank[run], self.offset[run]


def plan_packing(pieces: dict[int, int], capacity: int) -> Plan:
    """Plan sequences for ``pieces``, the number of pieces by length.

    Whole runs of equal pieces and equal gaps are placed at once, so the work
    depends on the number of lengths, not on the number of pieces.
    """
    left, done = dict(pieces), dict.fromkeys(pieces, 0)
    runs: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences that have it
    open_gaps: list[int] = []
    sequences = 0

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        runs.append((length, done[length], sequence, offset))
        done[length] += count
        left[length] -= count

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if not gaps.get(gap):
                gaps[gap] = []
                insort(open_gaps, gap)
            gaps[gap].append((sequence, count))

    large = sorted(length for length in pieces if 3 * length > capacity)
    for length in reversed(large):
        at = bisect_left(large, min(length, capacity - length) + 1) - 1
        while left[length]:
            while at >= 0 and left[large[at]] < 1 + (large[at] == length):
                at -= 1
            if at < 0:
                count = left[length]
                put(length, count, sequences, 0)
                leave(capacity - length, sequences, count)
            else:
                other = large[at]
                count = left[length] // 2 if other == length else min(left[length], left[other])
                put(length, count, sequences, 0)
                put(other, count, sequences, length)
                leave(capacity - length - other, sequences, count)
            sequences += count

    for length in sorted((x for x in pieces if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                count = -(-left[length] // (capacity // length))
                leave(capacity, sequences, count)
                sequences += count
                continue
            gap = open_gaps[at]
            sequence, there = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps.pop(at)
            count = min(left[length], there)
            put(length, count, sequence, capacity - gap)
            leave(gap - length, sequence, count)
            leave(gap, sequence + count, there - count)

    columns = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4).T
    return Plan(*columns, sequences=sequences)


def pack(pieces: DataFrame, capacity: int, buckets: int = 256) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which needs doc_id, piece and
    length (1 to ``capacity``). Pieces fill each sequence from 0 without gaps.

    ``pieces`` is read twice, so it should be a written table. ``buckets``
    splits the ranking of pieces of one length, however many have it.
    """
    sizes = pieces.groupBy("length").count()
    plan = plan_packing({r["length"]: r["count"] for r in sizes.collect()}, capacity)

    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)).cast("int"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        dealt.groupBy("length", "_bucket")
        .count()
        .select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    )
    order = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    ranked = (
        dealt.withColumn("_row", F.row_number().over(order) - 1)
        .join(firsts, ["length", "_bucket"])
        .withColumn("_rank", F.col("_first") + F.col("_row"))
        .select(*pieces.columns, "_rank")
    )

    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("_rank").to_numpy(zero_copy_only=False)
            sequence, offset = plan.place(batch.column("length").to_numpy(zero_copy_only=False), rank)
            own = batch.select(names)
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(sequence), pa.array(offset)], [*own.schema.names, "sequence_id", "offset"]
            )

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 1,024 tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset. Each document ends with id 2.
    """
    return packed(read(spark, base_dir, "documents"))


def packed(docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer_dir: str | None = None) -> DataFrame:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = tokenized_pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), end_id, capacity)
    return pack(saved(pieces), capacity)
