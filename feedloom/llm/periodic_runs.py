"""Find and collapse runs of words that repeat with a period.

A run is a stretch of words in which words one period apart are the same, which
is long enough to count and which no neighbouring word extends. All runs are
found as follows:

* **Harmonic grid.** For every period, only its multiples are looked at as
  places. A run of four periods covers at least four of them in a row, which hold
  the same word. So the places to look at are ``n/1 + n/2 + n/3 ...`` for ``n``
  words.
* **Common extensions.** From such a place and the one a period later, the words
  agree up to the end of the run and back to its start. ``Extensions`` tells how
  far without comparing word by word: it sorts only the suffixes that start at the
  places of a difference cover. Any two places reach sorted ones within ``COVER``
  words, and the smallest shared prefix between two sorted suffixes answers the rest.

Texts of a batch are searched together, each followed by a word of its own that
occurs nowhere else, so no run crosses them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedloom.llm.words import SPACED, hashed_words, text_slices, window_hashes

# The cover is {0 .. 7} and the multiples of 8: every distance below 64 lies
# between two of its members, modulo 64.
ROOT = 8
COVER = ROOT * ROOT
_MEMBERS = np.unique(np.concatenate([np.arange(ROOT), np.arange(0, COVER, ROOT)]))
# Places compared at a time, ``COVER`` words each.
_COMPARED = 1 << 13


def _steps_to_cover() -> np.ndarray:
    """For the residues of two places, the steps until both lie in the cover."""
    inside = np.isin(np.arange(2 * COVER) % COVER, _MEMBERS)
    steps = np.arange(COVER)
    both = inside[steps[:, None, None] + steps] & inside[steps[None, :, None] + steps]
    return both.argmax(axis=2)


_STEPS = _steps_to_cover()


class Extensions:
    """How many words agree from two places on. ``words`` are numbers below 2**63
    whose last one occurs nowhere else."""

    def __init__(self, words: np.ndarray):
        # Words behind the end differ from all others and from one another.
        size = len(words) + 2 * COVER
        self.words = np.concatenate([words.astype(np.uint64), np.uint64(2**63) + np.arange(2 * COVER, dtype=np.uint64)])
        places = np.arange(len(words) + COVER)
        places = places[np.isin(places % COVER, _MEMBERS)]
        self.number = np.full(size, -1, dtype=np.int64)
        self.number[places] = np.arange(len(places))
        # Rank the first block of COVER words, then twice as many blocks each time.
        # The place that many blocks further has the same residue, so it is ranked too.
        blocks = window_hashes(self.words, COVER)[places]
        levels = [np.unique(blocks, return_inverse=True)[1]]
        reach = 1
        while levels[-1].max() + 1 < len(places):
            levels.append(self._doubled(levels[-1], places, reach))
            reach *= 2
        order = np.argsort(levels[-1])
        self.rank = np.empty(len(places), dtype=np.int64)
        self.rank[order] = np.arange(len(places))
        shared = self._shared_blocks(levels, places, order[:-1], order[1:]).astype(np.int32)
        # Least value of 1, 2, 4 ... neighbours.
        self.least = [shared]
        while 2 ** len(self.least) <= len(shared):
            last, half = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _further(self, places: np.ndarray, blocks: int) -> np.ndarray:
        """Numbers of the places so many blocks further, -1 behind the end."""
        at = places + blocks * COVER
        return np.where(at < len(self.number), self.number[np.minimum(at, len(self.number) - 1)], -1)

    def _doubled(self, ranks: np.ndarray, places: np.ndarray, reach: int) -> np.ndarray:
        later = self._further(places, reach)
        pair = ranks * (len(places) + 1) + np.where(later < 0, 0, ranks[later] + 1)
        return np.unique(pair, return_inverse=True)[1]

    def _shared_blocks(self, levels: list[np.ndarray], places: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whole blocks that two sorted suffixes share, from the largest level down."""
        shared = np.zeros(len(a), dtype=np.int64)
        for level in range(len(levels) - 1, -1, -1):
            same = (a >= 0) & (b >= 0)
            same[same] = levels[level][a[same]] == levels[level][b[same]]
            shared[same] += 2**level
            a, b = a.copy(), b.copy()
            a[same] = self._further(places[a[same]], 2**level)
            b[same] = self._further(places[b[same]], 2**level)
        return shared

    def _near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many of the next COVER words agree."""
        out = np.empty(len(a), dtype=np.int64)
        ahead, last = np.arange(COVER + 1), len(self.words) - 1
        for at in range(0, len(a), _COMPARED):
            some = slice(at, at + _COMPARED)
            take = lambda x: self.words[np.minimum(x[some, None] + ahead, last)]
            differ = take(a) != take(b)
            differ[:, COVER] = True
            out[some] = differ.argmax(axis=1)
        return out

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of words that agree from the places ``a`` and ``b`` on; they differ."""
        agree = self._near(a, b)
        steps = _STEPS[a % COVER, b % COVER]
        far = np.flatnonzero(agree == COVER)
        a, b = a[far] + steps[far], b[far] + steps[far]
        x, y = self.rank[self.number[a]], self.rank[self.number[b]]
        x, y = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((y - x).astype(np.float64))[1] - 1  # largest power of 2 within y - x
        blocks = np.empty(len(x), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            blocks[at] = np.minimum(self.least[k][x[at]], self.least[k][y[at] - 2**k])
        agree[far] = steps[far] + blocks * COVER
        agree[far] += self._near(a + blocks * COVER, b + blocks * COVER)
        return agree


@dataclass
class Runs:
    """Runs by start, then period. ``start`` counts words."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _grid(words: np.ndarray, longest: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods where ``repeats`` multiples of a period in a row hold the
    same word. Every run is met at one of them at least."""
    places, periods = [], []
    for period in range(1, longest // repeats + 1):
        on_grid = words[::period]
        same = on_grid[1:] == on_grid[:-1]
        if len(same) < repeats - 1:
            break
        row = same[: len(same) - repeats + 2].copy()
        for k in range(1, repeats - 1):
            row &= same[k : len(same) - repeats + 2 + k]
        found = np.flatnonzero(row)
        if len(found):
            places.append(found * period)
            periods.append(np.full(len(found), period))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, longest: int | None = None, repeats: int = 4, least: int = 6) -> Runs:
    """All runs of at least ``repeats`` periods and ``least`` words, each with its
    smallest period. No run is longer than ``longest``. The last word must occur
    nowhere else."""
    places, periods = _grid(words, len(words) if longest is None else longest, repeats)
    if not len(places):
        return Runs(*np.zeros((3, 0), np.int64))
    forward = Extensions(words)(places, places + periods)
    # Backwards: the mirrored words, from the places before.
    mirrored = np.append(words[::-1], words.max() + np.uint64(1))
    last = len(words) - 1
    back = Extensions(mirrored)(last - (places + periods) + 1, last - places + 1)
    start, end = places - back, places + periods + forward
    long = end - start >= np.maximum(least, repeats * periods)
    start, end, periods = start[long], end[long], periods[long]
    # A run of period q also has the periods 2q, 3q ...: keep the smallest.
    order = np.lexsort((periods, end, start))
    start, end, periods = start[order], end[order], periods[order]
    first = np.ones(len(start), dtype=bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, periods = start[first], end[first], periods[first]
    order = np.lexsort((periods, start))
    return Runs(start[order], (end - start)[order], periods[order])


RUNS_SCHEMA = (
    "doc_id long, runs array<struct<start: long, length: long, period: long>>, "
    "start long, length long, period long, exponent_milli long, collapsed string"
)


def strongest(runs: Runs) -> tuple[int | None, ...]:
    """The run of the most periods, the first of several: start, length, period
    and thousandths of periods."""
    best: tuple[int, int, int] | None = None
    for start, length, period in zip(runs.start.tolist(), runs.length.tolist(), runs.period.tolist()):
        if best is None or length * best[2] > best[1] * period:  # exact fractions
            best = start, length, period
    return (None,) * 4 if best is None else (*best, 1000 * best[1] // best[2])


def _searched(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Runs and collapsed texts of a slice of documents."""
    words = hashed_words(batch.column("text"), SPACED)
    count = np.diff(words.bounds)
    # A word of its own behind each text. Hashes keep 62 bits, so these differ.
    own = np.insert(words.hashes >> np.uint64(2), words.bounds[1:], np.uint64(2**62) + np.arange(len(count), dtype=np.uint64))
    first = words.bounds[:-1] + np.arange(len(count))
    longest = int(count.max())
    # Build the sorted suffixes of those texts only that can have a run.
    places, _ = _grid(own, longest, 4)
    some = np.unique(np.searchsorted(first, places, side="right") - 1)
    chosen = np.concatenate([own[first[i] : first[i] + count[i] + 1] for i in some]) if len(some) else own[:0]
    begins = np.concatenate([[0], np.cumsum(count[some] + 1)])
    runs = find_runs(chosen, longest)
    edges = np.searchsorted(runs.start, begins)
    dropped = np.zeros(len(chosen) + 1, dtype=np.int64)
    np.add.at(dropped, runs.start + runs.period, 1)
    np.add.at(dropped, runs.start + runs.length, -1)
    kept = np.cumsum(dropped) == 0

    texts = batch.column("text")
    collapsed = [b" ".join((t.as_py() or "").encode().split()) for t in texts]
    best: list[tuple[int | None, ...]] = [(None,) * 4] * len(texts)
    sizes = np.zeros(len(texts), dtype=np.int32)
    for k, i in enumerate(some):
        own_runs = slice(edges[k], edges[k + 1])
        found = Runs(runs.start[own_runs] - begins[k], runs.length[own_runs], runs.period[own_runs])
        runs.start[own_runs] = found.start
        sizes[i] = len(found.start)
        if sizes[i]:
            best[i] = strongest(found)
            collapsed[i] = b" ".join(compress(collapsed[i].split(b" "), kept[begins[k] : begins[k + 1] - 1].tolist()))
    listed = pa.StructArray.from_arrays([pa.array(c) for c in (runs.start, runs.length, runs.period)], ["start", "length", "period"])
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    columns = [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, listed)]
    columns += [pa.array(c, pa.int64()) for c in zip(*best)]
    columns.append(pa.array(collapsed, pa.binary()).cast(pa.string()))
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "start", "length", "period", "exponent_milli", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of words in every text, of at least four periods and six words.

    One row per document: doc_id; runs by start and period, counted in words from
    0; start, length, period and exponent_milli (thousandths of periods) of the run
    with the most periods, null without runs; and collapsed, the text without the
    words that any run has after its first period, joined by single spaces. Words
    lie between white space. Null and empty texts have no runs and collapse to an
    empty text; other columns are ignored. Words are compared by 62-bit hashes.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_searched, text_slices(batch, "text"))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, RUNS_SCHEMA)


def run_digests(docs: DataFrame) -> DataFrame:
    """``periodic_runs`` with digests in place of lists and texts: doc_id, n_runs,
    start, length, period, exponent_milli, runs_sha256 (of a line
    ``start,length,period`` per run) and collapsed_sha256."""
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *["start", "length", "period", "exponent_milli"],
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
