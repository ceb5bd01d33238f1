"""A count-min sketch that says which values of a large table may repeat.

Tasks sketch their own rows, the sketches are merged by blocks of cells, and
what remains is one bit per cell: counted at least twice (or as often as asked
for), or not. A value whose bit is clear in any row of the sketch occurs less
often; the estimate is never too low. The size is fixed, whatever the data, so it can be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedloom.llm.tables import small_batches
from feedloom.llm.words import mix

ROWS = 2
CELL_BITS = 27  # cells in each row; a sketch takes ROWS * 2**CELL_BITS bits
BLOCK_BITS = 22
STEP = (1 << 16) - 1
SCHEMA = "block int, cells binary"


def cells(values: np.ndarray, row: int) -> np.ndarray:
    return (mix(values + np.uint64(row + 1)) >> np.uint64(64 - CELL_BITS)).astype(np.int64) | row << CELL_BITS


def gaps(found: np.ndarray) -> bytes:
    """Sorted cells of a block as distances of two bytes each, half the room of the
    cells. The largest distance stands for a step without a cell."""
    far, rest = np.divmod(np.diff(found, prepend=0), STEP)
    out = np.full(len(found) + far.sum(), STEP, dtype="<u2")
    out[np.cumsum(far + 1) - 1] = rest
    return out.tobytes()


def cells_of(packed: bytes) -> np.ndarray:
    """The cells that ``gaps`` packed."""
    steps = np.frombuffer(packed, "<u2")
    return np.cumsum(steps, dtype=np.int64)[steps != STEP]


def partial_sketch(values: np.ndarray, times: int = 2) -> pa.RecordBatch:
    """Cells of ``values`` by block, each at most ``times`` times."""
    found, count = np.unique(np.concatenate([cells(values, row) for row in range(ROWS)]), return_counts=True)
    found = np.repeat(found, np.minimum(count, times))
    block, first = np.unique(found >> BLOCK_BITS, return_index=True)
    parts = np.split(found & ((1 << BLOCK_BITS) - 1), first[1:]) if len(first) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(block, pa.int32()), pa.array([gaps(x) for x in parts], pa.binary())], ["block", "cells"]
    )


def merged_sketch(partial: DataFrame, *times: int) -> list[np.ndarray]:
    """For each of ``times`` (at most 127), the bits of all cells that were
    counted so often."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Adds up partial sketches as they come; the blocks of a task are its only state.
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total = counts.setdefault(block, np.zeros(1 << BLOCK_BITS, dtype=np.uint8))
                found, count = np.unique(cells_of(part), return_counts=True)
                total[found] = np.minimum(total[found] + np.minimum(count, max(times)), max(times))
        for block, total in counts.items():
            bits = packed(np.concatenate([np.packbits(total >= least, bitorder="little") for least in times]))
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([bits], pa.binary())], ["block", "cells"])

    blocks = ROWS << (CELL_BITS - BLOCK_BITS)
    bits = np.zeros((len(times), blocks, 1 << (BLOCK_BITS - 3)), dtype=np.uint8)
    merged = partial.repartition(blocks, "block").mapInArrow(merge, SCHEMA)
    with small_batches(partial.sparkSession):
        # The size of all blocks together is fixed, so one job brings them.
        for row in merged.collect():
            bits[:, row["block"]] = unpacked(row["cells"], bits[:, 0].size).reshape(len(times), -1)
    return [part.ravel() for part in bits]


def packed(bits: np.ndarray) -> bytes:
    """Bits to send to every task. Spark keeps a file of what it sends on every
    machine, and most bits are clear."""
    return pa.compress(bits, codec="zstd", asbytes=True)


def unpacked(data: bytes, size: int = ROWS << (CELL_BITS - 3)) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size, codec="zstd"), np.uint8)


def may_repeat(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False where a value certainly occurs less often than ``bits`` stand for."""
    out = np.ones(len(values), dtype=bool)
    for row in range(ROWS):
        cell = cells(values, row)
        out &= (bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
    return out
