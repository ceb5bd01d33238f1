"""Find passages of benchmark items in training documents and cut them out.

The items go into one generalised suffix automaton over words. A document runs
through it word by word; the state always knows the longest run of words up to
here that occurs in some item. Where that run is as long as a window, the
document repeats the window, and the state names the items that have it.

Most words can be skipped: only where pairs of neighbouring words occur in the
items, for as long as a window, can a window match at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.llm.tables import read, saved
from feedloom.llm.words import ALPHANUMERIC_LOWER, hashed_words, text_slices, window_hashes

# Characters of item texts in one automaton; more items make more automata.
AUTOMATON_CHARS = 8_000_000


class SuffixAutomaton:
    """All runs of words of all items. ``window`` is the length that counts as
    a match; a shorter item is one window as a whole."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.items: dict[int, set[str]] = {}
        self.short: dict[int, set[tuple[int, str]]] = {}
        for item, words in items:
            state = 0
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                if at >= window:
                    self.items.setdefault(self._suffix(state, window), set()).add(item)
            if 0 < len(words) < window:
                self.short.setdefault(self._suffix(state, len(words)), set()).add((len(words), item))

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``word`` that holds nothing longer than ``state``'s runs and it."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._new(self.length[state] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _suffix(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def match(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str], int]:
        """Ranges of ``words`` under windows, the windows' items, and the
        longest run of words that occurs in an item."""
        ranges, items, longest, state, run = [], set(), 0, 0, 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                run = self.length[state]
            if word in self.next[state]:
                state, run = self.next[state][word], run + 1
            longest = max(longest, run)
            if run >= self.window:
                ranges.append((at - self.window + 1, at))
                items |= self.items[self._suffix(state, self.window)]
            if self.short:
                shorter = state
                while shorter > 0:
                    for length, item in self.short.get(shorter, ()):
                        if length <= run:
                            ranges.append((at - length + 1, at))
                            items.add(item)
                    shorter = self.link[shorter]
        return ranges, items, longest


class Finder:
    """An automaton together with the word pairs that lead to it."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        words = hashed_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC_LOWER)
        split = [words.hashes[words.of(i)] for i in range(len(items))]
        self.automaton = SuffixAutomaton([(item, w.tolist()) for (item, _), w in zip(items, split)], window)
        self.pairs = np.unique(np.concatenate([window_hashes(w, 2) for w in split] + [np.zeros(0, np.uint64)]))
        self.single = np.unique(np.concatenate([w for w in split if len(w) == 1] + [np.zeros(0, np.uint64)]))
        self.shortest = min([min(len(w), window) for w in split if len(w) > 1], default=window)
        sizes = {min(len(w), window) for w in split if len(w)}
        self.windows = {n: np.unique(np.concatenate([window_hashes(w, n) for w in split if min(len(w), window) == n])) for n in sizes}

    def places(self, words: np.ndarray) -> np.ndarray:
        """True for words that may be part of a window."""
        out = np.isin(words, self.single) if len(self.single) else np.zeros(len(words), bool)
        pair = np.zeros(len(words) + 1, dtype=np.int8)
        pair[1:-1] = _member(self.pairs, window_hashes(words, 2)) if len(words) > 1 else 0
        runs = np.flatnonzero(np.diff(np.append(pair, 0))).reshape(-1, 2)
        for first, last in runs[runs[:, 1] - runs[:, 0] >= self.shortest - 1]:
            out[first : last + 1] = True
        return out


def _member(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words under a window of an item),
    longest (run of words that an item has too, where one was looked for),
    spans (first and last word of the hit ranges) and items (their ids as text).

    A null text has no words. Items without id or words match nothing. Every row
    has a result of its own, also where doc_id is null or repeats.
    """
    return _matched(docs, items, window, ["doc_id"])[0].select(
        "doc_id", *[f"_match.{name}" for name in ("n_words", "n_hit", "longest", "spans", "items")]
    )


def _matched(docs: DataFrame, items: DataFrame, window: int, keep: list[str]) -> tuple[DataFrame, list[dict[int, np.ndarray]]]:
    """The columns ``keep`` of every row and in ``_match`` what was found in its text.
    With them come the hashes of all windows by their number of words.

    Large benchmarks are cut into several automata of bounded size, each run over
    all documents. The findings are then merged by the number of the row.
    """
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // AUTOMATON_CHARS
    docs = docs.select(*dict.fromkeys([*keep, "text"]))
    carried = keep
    if parts > 1:
        # Written first, since a second reading may number the rows differently.
        docs, carried = saved(docs.withColumn("_row", F.monotonically_increasing_id())), ["_row"]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.select(*carried).dtypes)
    found, windows = None, []
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part) if parts > 1 else items
        made = Finder([tuple(r) for r in own.collect()], window)
        windows.append(made.windows)
        finder = docs.sparkSession.sparkContext.broadcast(made)
        rows = docs.select(*dict.fromkeys([*carried, "text"])).mapInArrow(
            _matches(finder, carried),
            f"{schema}, _n_words long, _longest long, _spans array<struct<first: long, last: long>>, _items array<string>",
        )
        found = rows if found is None else found.union(rows)
    if parts > 1:
        found = found.groupBy("_row").agg(
            F.max("_n_words").alias("_n_words"),
            F.max("_longest").alias("_longest"),
            F.array_sort(F.flatten(F.collect_list("_spans"))).alias("_spans"),
            F.array_distinct(F.flatten(F.collect_list("_items"))).alias("_items"),
        )
        found = docs.select("_row", *keep).join(found.hint("shuffle_hash"), "_row")
    covered = F.aggregate(
        "_spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a.n + F.greatest(F.lit(0), s.last - F.greatest(s.first - 1, a.end))).alias("n"),
            F.greatest(a.end, s.last).alias("end"),
        ),
    ).n
    match = {"n_words": F.col("_n_words"), "n_hit": covered, "longest": F.col("_longest"), "spans": F.col("_spans"), "items": F.col("_items")}
    return found.select(*keep, F.struct(*[value.alias(name) for name, value in match.items()]).alias("_match")), windows


def _matches(finder, keep: list[str]):
    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text")):
            words = hashed_words(batch.column("text"), ALPHANUMERIC_LOWER)
            n_words, longest, spans, items = [], [], [], []
            for i in range(batch.num_rows):
                own = words.hashes[words.of(i)]
                ranges, found, most = [], set(), 0
                edges = np.flatnonzero(np.diff(np.concatenate([[0], finder.value.places(own).view(np.int8), [0]])))
                for first, last in edges.reshape(-1, 2):
                    more, names, run = finder.value.automaton.match(own[first:last].tolist())
                    ranges += [(int(first) + a, int(first) + b) for a, b in more]
                    found |= names
                    most = max(most, run)
                n_words.append(len(own))
                longest.append(most)
                spans.append(_joined(ranges))
                items.append(sorted(found))
            kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(name) for name in keep],
                    pa.array(n_words, pa.int64()),
                    pa.array(longest, pa.int64()),
                    pa.array(spans, kind),
                    pa.array(items, pa.list_(pa.string())),
                ],
                [*keep, "_n_words", "_longest", "_spans", "_items"],
            )

    return matches


def _joined(ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], last)
        else:
            out.append({"first": first, "last": last})
    return out


def contaminated(share: float = 0.05, n_hit: str = "n_hit", n_words: str = "n_words") -> F.Column:
    """True where windows cover at least ``share`` of a document's words."""
    return (F.col(n_hit) > 0) & (F.col(n_hit) >= F.lit(share) * F.col(n_words))


def without_passages(docs: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """``docs`` without the passages of ``items``.

    Documents of which passages cover ``share`` or more are dropped. All others
    stay, and the words under windows are cut out of their texts. No text that
    comes back has a window of an item.
    """
    found, windows = _matched(docs, items, window, docs.columns)
    known = docs.sparkSession.sparkContext.broadcast(windows)
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column("text"), batch.column("_spans")
            hit = np.flatnonzero(pc.list_value_length(spans).to_numpy(zero_copy_only=False))
            if len(hit):
                new = texts.to_pylist()
                for i in hit:
                    new[i] = _without(new[i], spans[i].as_py(), known.value)
                texts = pa.array(new, texts.type)
            yield pa.RecordBatch.from_arrays([texts if name == "text" else batch.column(name) for name in names], names)

    kept = found.where(~contaminated(share, "_match.n_hit", "_match.n_words"))
    # Written first: two Python steps in one task would take two Python processes, and
    # executors keep these, with their memory, for all that follows.
    return saved(kept.select(*names, F.col("_match.spans").alias("_spans"))).mapInArrow(cut, docs.schema)


def _without(text: str, spans: list[dict[str, int]], windows: list[dict[int, np.ndarray]]) -> str:
    """The text without the words of ``spans``. Where the words around a cut make
    up a window with each other, they are cut out too."""
    words = hashed_words(pa.array([text], pa.string()), ALPHANUMERIC_LOWER)
    gone = np.zeros(len(words.hashes), dtype=bool)
    more = [np.arange(span["first"], span["last"] + 1) for span in spans]
    while more:
        gone[np.concatenate(more)] = True
        left = np.flatnonzero(~gone)
        more = [
            left[at : at + size]
            for part in windows
            for size, known in part.items()
            for at in np.flatnonzero(_member(known, window_hashes(words.hashes[left], size)))
        ]
    data, out, at = text.encode(), [], 0
    for first, end in np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]]))).reshape(-1, 2):
        before = data[at : words.start[first]]
        at = words.end[end - 1]
        out.append(before.rstrip(b" ") if data[at : at + 1].isspace() else before)
    return b"".join([*out, data[at:]]).decode()


def benchmark_decontamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's overlap with the benchmark in windows of 13 words:
    words, hit words, items found (number and SHA-256 of their sorted ids) and
    whether a twentieth of the words or more is hit."""
    found = benchmark_matches(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )
