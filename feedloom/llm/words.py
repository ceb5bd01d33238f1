"""Words of whole text columns as numpy arrays, without a Python object per word.

A text column arrives in Arrow batches, whose UTF-8 bytes lie in one buffer.
``hashed_words`` cuts that buffer into words with a 256-entry byte table and
returns one 64-bit hash per word. All word separators used here are ASCII, so
cutting at bytes and cutting at characters give the same words.

Memory is bounded by the block size plus the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; temporary arrays take about 40 times as much.
BLOCK_BYTES = 1 << 18
# Bytes of text in a slice of a batch.
TEXT_BYTES = 1 << 22

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def byte_table(separators: bytes, lower: bool = False) -> np.ndarray:
    """Byte to byte; 0 marks a separator. ``lower`` maps A-Z to a-z."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[ord("A") : ord("Z") + 1] += 32
    table[0] = 0xFF  # no byte of UTF-8, so NUL counts as a letter
    table[np.frombuffer(separators, dtype=np.uint8)] = 0
    return table


# Words between white space: space and the control characters 9 to 13.
SPACED = byte_table(b" \t\n\v\f\r")
SPACED_LOWER = byte_table(b" \t\n\v\f\r", lower=True)
# Words of letters, digits and everything beyond ASCII, in lower case.
ALPHANUMERIC_LOWER = byte_table(
    bytes(b for b in range(128) if not (chr(b).isalnum())), lower=True
)


@dataclass
class Words:
    """Words of consecutive texts. Text ``i`` of the batch has the words
    ``bounds[i]`` to ``bounds[i + 1]``; ``start`` and ``end`` are byte
    positions in ``data``."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    def of(self, i: int) -> slice:
        return slice(self.bounds[i], self.bounds[i + 1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of an Arrow string array; null texts are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit changes all output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(max(n - 1, 0), _MULTIPLIER)]))


def hash_runs(codes: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Polynomial hash of each run of letters, mixed. ``codes`` has a random
    number per letter, run after run."""
    first = np.cumsum(length) - length
    place = np.arange(len(codes), dtype=np.int64) - np.repeat(first, length)
    return mix(np.add.reduceat(codes * _powers(int(length.max()))[place], first) + length.astype(np.uint64))


def hashed_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Cut every text into words; see ``Words``."""
    raw, offsets = text_bytes(texts)
    n = len(raw)
    hashes, starts, ends = [], [], []
    at = 0
    is_start = np.zeros(n + 1, dtype=bool)
    is_start[offsets] = True  # a word ends where its text ends
    while at < n:
        stop = min(at + BLOCK_BYTES, n)
        while stop < n and not is_start[stop] and table[raw[stop - 1]]:
            # Move on to the end of the word; look a little further each time.
            ahead = table[raw[stop : stop + 4096]] == 0
            ahead |= is_start[stop + 1 : stop + 1 + len(ahead)]
            stop += int(ahead.argmax()) + 1 if ahead.any() else len(ahead)
        data = table[raw[at:stop]]
        inside = data != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | is_start[at + 1 : stop]
        finish = inside.copy()
        finish[:-1] &= ~inside[1:] | is_start[at + 1 : stop]
        start, end = np.flatnonzero(begins), np.flatnonzero(finish) + 1
        if len(start):
            hashes.append(hash_runs(_BYTE_CODES[data[inside]], end - start))
            starts.append(start + at)
            ends.append(end + at)
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    start = join(starts, np.int64)
    return Words(join(hashes, np.uint64), start, join(ends, np.int64), np.searchsorted(start, offsets), raw)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        out *= _MULTIPLIER
        out += words[k : k + len(out)]
    return mix(out)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of at most ``limit`` bytes of text (one row at
    least), so that work arrays stay small whatever the batch holds."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop
