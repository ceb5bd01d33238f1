import re

import pyarrow as pa
import pytest

from feedloom.llm import repeated_passages, words as w
from feedloom.llm.repeated_passages import candidates, remove_repeated
from tests.llm.corpora import documents, frame


def brute_force(rows, size):
    split = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    seen, removed = set(), {}
    for doc in sorted(split):
        own = removed[doc] = [False] * len(split[doc])
        for at in range(len(own) - size + 1):
            window = tuple(split[doc][at : at + size])
            if window in seen:
                own[at : at + size] = [True] * size
            seen.add(window)
    return {d: (len(x), sum(removed[d]), " ".join(a for a, r in zip(x, removed[d]) if not r)) for d, x in split.items()}


@pytest.mark.parametrize("size, slice_bytes", [(20, 1 << 20), (20, 900), (3, 1 << 20)])
def test_matches_brute_force(spark, monkeypatch, size, slice_bytes):
    monkeypatch.setattr(w, "BLOCK_BYTES", slice_bytes)
    docs = frame(spark, documents(seed=size))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in remove_repeated(docs, size).collect()}
    assert got == brute_force([(r["doc_id"], r["text"]) for r in docs.collect()], size)


def test_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_removed"]) for r in remove_repeated(docs).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert remove_repeated(docs.limit(0)).count() == 0


def test_windows_around_a_frequent_phrase_are_spread(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BUCKET_WINDOWS", 200)
    phrases = [" ".join(f"p{i}x{k}" for k in range(8)) for i in range(2000)]
    hashes = [w.window_hashes(w.hashed_words(pa.array([p]), w.SPACED).hashes, 8)[0] for p in phrases]
    phrase = phrases[hashes.index(min(hashes))]  # the anchor of all windows that hold it
    around = lambda i, side: " ".join(f"{side}{i}x{k}" for k in range(12))
    texts = [(i, f"{around(i % 390, 'a')} {phrase} {around(i % 390, 'b')}") for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(16)
    windows = candidates(docs, 20).where("not known").selectExpr("bucket", "length(windows) / 8 as n").groupBy("bucket").sum("n")
    found = [r[1] for r in windows.collect()]
    assert sum(found) > 4000 and max(found) < sum(found) / 5
    removed = {r["doc_id"]: r["n_removed"] for r in remove_repeated(docs).collect()}
    assert removed == {i: 32 * (i >= 390) for i in range(400)}
