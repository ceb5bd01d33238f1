"""Tell the language of documents from their words.

Known words count with their frequency in each language. A word that was never
seen is judged by its character n-grams instead: the longest ones first, and
shorter ones only while none of the word's n-grams is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.llm.tables import read
from feedloom.llm.words import hash_runs, mix, text_slices, window_hashes

UNKNOWN = "und"
ORDERS = (5, 4, 3, 2, 1)
SLICE_BYTES = 1 << 18  # texts worked on at once; the arrays take some 50 times as much
# Added to every count, so that what a language lacks does not rule it out. Small, since it
# would favour languages with few documents.
UNSEEN = 0.05


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Code point to the code point of its lower-case letter; 0 for others."""
    lower = ((chr(c).lower(), c) for c in range(0x110000))
    return np.array([(ord(x) if len(x) == 1 else c) if x[0].isalpha() else 0 for x, c in lower], dtype=np.uint32)


def letter_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all texts of a batch: a number per letter, the length of each word,
    and the row that it is in."""
    texts = [text or "" for text in batch.column("text").to_pylist()]
    letters = letter_table()[np.frombuffer("\n".join(texts).encode("utf-32-le"), dtype="<u4")]
    inside = np.concatenate([[0], (letters != 0).view(np.int8), [0]])
    edges = np.flatnonzero(np.diff(inside)).reshape(-1, 2)
    ends = np.cumsum([len(text) + 1 for text in texts])
    codes = mix(letters[letters != 0].astype(np.uint64))
    return codes, edges[:, 1] - edges[:, 0], np.searchsorted(ends, edges[:, 0], side="right")


def ngrams(codes: np.ndarray, length: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all character n-grams inside words, and the word of each."""
    word = np.repeat(np.arange(len(length)), length)
    if len(codes) < order:
        return np.zeros(0, np.uint64), word[:0]
    inside = word[: len(word) - order + 1] == word[order - 1 :]
    return window_hashes(codes, order)[inside], word[: len(inside)][inside]


@dataclass
class LanguageModel:
    """Per unit (0: words, n: character n-grams) the known hashes in order, and
    for each the log share of every language."""

    languages: list[str]
    known: dict[int, np.ndarray]
    shares: dict[int, np.ndarray]

    def _add(self, total: np.ndarray, unit: int, hashes: np.ndarray, to: np.ndarray, weight: np.ndarray | None = None) -> np.ndarray:
        """Add the shares of known ``hashes`` to rows ``to``; True where known."""
        known = self.known.get(unit, np.zeros(0, np.uint64))
        if not len(known) or not len(hashes):
            return np.zeros(len(hashes), dtype=bool)
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = known[at] == hashes
        for k in range(len(self.languages)):
            total[:, k] += np.bincount(to[hit], self.shares[unit][at[hit], k], len(total))
        return hit

    def predict(self, batch: pa.RecordBatch) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text of a batch."""
        codes, length, row = letter_runs(batch)
        total = np.zeros((batch.num_rows, len(self.languages)))
        has_letters = np.bincount(row, minlength=batch.num_rows) > 0
        if len(length) and self.languages:
            open_words = ~self._add(total, 0, hash_runs(codes, length), row)
            for order in ORDERS:
                codes, length, row = codes[np.repeat(open_words, length)], length[open_words], row[open_words]
                hashes, word = ngrams(codes, length, order)
                scores = np.zeros((len(length), len(self.languages)))
                hit = np.bincount(word[self._add(scores, order, hashes, word)], minlength=len(length))
                for k in range(len(self.languages)):
                    total[:, k] += np.bincount(row, scores[:, k] / np.maximum(hit, 1), len(total))
                open_words = hit == 0
        if not self.languages:
            return [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, has_letters)]
        return names, np.where(has_letters, score, 0.0)


def train(docs: DataFrame, per_language: int = 2000) -> LanguageModel:
    """Fit a model on the texts and lang values of ``docs``.

    Of a language with more than ``per_language`` documents about that many are
    used, chosen by a hash of each row. All words and n-grams that occur in them
    more than once are kept.
    """
    # One row per language, each of which is a column of the model.
    sizes = docs.where("lang is not null").groupBy("lang").count().collect()
    if not sizes:
        return LanguageModel([], {}, {})
    languages = sorted(r["lang"] for r in sizes)
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], per_language / r["count"])))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = docs.where("text is not null").where(place < share[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text", SLICE_BYTES)):
            codes, length, row = letter_runs(batch)
            names, language = np.unique(batch.column("lang").to_pylist(), return_inverse=True)
            for unit in (0, *ORDERS):
                if not len(length):
                    continue
                hashes, word = (hash_runs(codes, length), np.arange(len(length))) if not unit else ngrams(codes, length, unit)
                for k, name in enumerate(names):
                    found, n = np.unique(hashes[language[row[word]] == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(found), unit), pa.int32()),
                            pa.array(found.view(np.int64)),
                            pa.array([str(name)] * len(found), pa.string()),
                            pa.array(n, pa.int64()),
                        ],
                        ["unit", "hash", "lang", "n"],
                    )

    counts = sample.mapInArrow(count, "unit int, hash long, lang string, n long")
    by_language = [F.sum(F.when(F.col("lang") == name, F.col("n")).otherwise(0)) for name in languages]
    table = counts.groupBy("unit", "hash").agg(F.array(*by_language).alias("by"), F.sum("n").alias("total"))
    found = table.where("total > 1").select("unit", "hash", "by").toArrow().combine_chunks()
    units, hashes = (found.column(c).to_numpy() for c in ("unit", "hash"))
    n = found.column("by").combine_chunks().flatten().to_numpy().reshape(-1, len(languages)).astype(float)

    seen = n.sum(axis=0) > 0
    known, shares = {}, {}
    for unit in (0, *ORDERS):
        own = units == unit
        frequency = n[own][:, seen] + UNSEEN
        frequency /= frequency.sum(axis=0)
        unsigned = hashes[own].view(np.uint64)
        order = np.argsort(unsigned)
        known[unit] = unsigned[order]
        shares[unit] = np.log(frequency / frequency.sum(axis=1, keepdims=True))[order]
    return LanguageModel([name for name, ok in zip(languages, seen) if ok], known, shares)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) to ``docs``. A text that is null or has
    no letters gets "und" and 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text", SLICE_BYTES)):
            language, score = shared.value.predict(batch)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(language, pa.string()), pa.array(score)], [*names, "lang_pred", "score"]
            )

    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(predict, f"{schema}, lang_pred string, score double")


def held_out() -> F.Column:
    """A third of all documents, which no model is fitted on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def language_identification(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, from a model that only saw
    documents that aren't held out."""
    docs = read(spark, base_dir, "documents")
    model = train(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
