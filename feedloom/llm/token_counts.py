"""Count the tokens of texts under a unigram vocabulary, without making them.

An Aho-Corasick automaton finds all vocabulary entries in a word and the spaces
before it. A pass over its characters keeps, per position, the best score of any way to get there and
the number of tokens on it. Ties go to the way that was found first, from the
earliest start, as in the tokenizer itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedloom.llm.tables import read

SPACE = "▁"
# A run of spaces with the word after it.
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
# What an unknown character scores below the worst entry.
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 1 << 18
CACHED_LENGTH = 24  # in texts without spaces, words are long and rarely come again


def vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Entries and scores of a sentencepiece model, without special ones."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not special(i)]


def word_counter(entries: list[tuple[str, float]]) -> Callable[[str], int]:
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for piece, score in entries:
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    unknown = min(score for _, score in entries) - UNKNOWN_PENALTY
    # No token reaches further back, so that words of any length need little memory.
    kept = 1 + max(len(piece) for piece, _ in entries)

    def count(word: str) -> int:
        # Up to each place: best score, tokens, and whether the last one is unknown.
        best = [(0.0, 0, False)] * kept
        matches = automaton.iter(word)  # by their end, longer ones first
        match = next(matches, None)
        for at in range(len(word)):
            own, known = None, False
            while match is not None and match[0] == at:
                length, score = match[1]
                total, tokens, _ = best[(at + 1 - length) % kept]
                if own is None or total + score > own[0]:
                    own = (total + score, tokens + 1, False)
                known = known or length == 1
                match = next(matches, None)
            if not known:
                total, tokens, after_unknown = best[at % kept]
                if own is None or total + unknown > own[0]:
                    # Neighbouring unknown characters are one token.
                    own = (total + unknown, tokens + (not after_unknown), True)
            best[(at + 1) % kept] = own
        return best[len(word) % kept][1]

    return count


def text_counter(entries: list[tuple[str, float]]) -> Callable[[str | None], int]:
    """Tokens of a text; null has none.

    Words are counted one by one, each with all spaces before it, and known short
    ones are looked up. That needs a vocabulary with the single space and without
    entries that go on from a word into the space behind it. With any other one,
    texts are counted as a whole.
    """
    count = word_counter(entries)
    by_word = any(piece == SPACE for piece, _ in entries) and not any(SPACE in piece.lstrip(SPACE) for piece, _ in entries)
    known = lru_cache(CACHED_WORDS)(count)

    def total(text: str | None) -> int:
        marked = (text or "").replace(" ", SPACE)
        if marked and marked[0] != SPACE:
            marked = SPACE + marked
        if not by_word:
            return count(marked)
        words = (word[0] for word in _WORD.finditer(marked))
        return sum(known(word) if len(word) <= CACHED_LENGTH else count(word) for word in words)

    return total


@lru_cache(maxsize=1)
def model_counter(model_file: str) -> Callable[[str | None], int]:
    """Kept with its known words for all tasks of a Python worker."""
    return text_counter(vocabulary(model_file))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_tokens) for every row of ``docs``."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = model_counter(model_file)
        for batch in batches:
            n = [total(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(counts, "doc_id long, n_tokens long")


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document under the 32,000 entries in ``TOKENIZER_DIR``."""
    return count_tokens(read(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
