import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedloom.llm import ngram_join, sketch
from feedloom.llm.ngram_join import block_keys, met_documents, packed_keys, similar_documents
from tests.llm.corpora import documents, frame, words


def brute_force(rows, size, percent):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = max(1, min(size, len(words)))
        sets[doc] = {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}
    component = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    return {d: (len(s), component[d]) for d, s in sets.items()}


@pytest.mark.parametrize("size, percent, pivots", [(3, 90, 256), (5, 80, 8), (1, 70, 24)])
def test_matches_brute_force(spark, monkeypatch, size, percent, pivots):
    monkeypatch.setattr(ngram_join, "PIVOTS", pivots)
    docs = frame(spark, documents(seed=percent, n=90))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs, size, percent).collect()}
    want = brute_force([(r["doc_id"], r["text"]) for r in docs.collect()], size, percent)
    assert got == want
    assert sum(c != d for d, (_, c) in want.items()) > 10


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_key(percent):
    rng = np.random.default_rng(percent)
    for n in [1, 2, 5, 9, 10, 11, 20, 40, 100, 333, 1000, 5000]:
        for _ in range(20):
            changed = rng.integers(0, (100 - percent) * 2 * n // (100 + percent) // 2 + 1)
            one = rng.integers(0, 2**64, n, dtype=np.uint64)
            other = np.concatenate([one[changed:], rng.integers(0, 2**64, changed, dtype=np.uint64)])
            one, other = np.unique(one), np.unique(other)
            common = len(np.intersect1d(one, other))
            if 100 * common >= percent * (2 * n - common):
                assert np.intersect1d(block_keys(one, percent), block_keys(other, percent)).size


def test_odd_rows(spark):
    rows = [(4, "a b c"), (4, "a b c"), (2, "A b  c"), (None, "a b c"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in similar_documents(docs).collect())
    assert got == [(0, 2), (2, 2), (4, 2), (4, 2), (9, 9)]
    assert similar_documents(docs.limit(0)).count() == 0


def test_packed_keys_meet_and_take_little_room():
    rng = np.random.default_rng(1)
    common = rng.integers(0, 2**64, 3, dtype=np.uint64)
    slices = []
    for start in (1000, 2000):
        found = [rng.integers(0, 2**64, 300, dtype=np.uint64) for _ in range(200)]
        found[7] = np.concatenate([found[7], common])
        slices.append(packed_keys(np.arange(start, start + 200), found, 1))
    got = met_documents(pa.Table.from_batches(slices)).to_pylist()
    assert {"a": 1007, "b": 2007} in got
    assert len(got) < 10  # some keys are equal by chance
    packed = sum(len(pa.compress(x.as_py(), "lz4", asbytes=True)) for s in slices for name in ("keys", "docs") for x in s.column(name))
    assert packed < 7 * 2 * 200 * 300  # 16 bytes unpacked


def test_near_copies_are_reported_about_once(spark):
    rng = random.Random(3)
    text = words(rng, 400, 5000)
    texts = [" ".join([*text[:at], f"edit{at}", *text[at + 1 :]]) for at in range(0, 400, 8)]
    docs = frame(spark, texts + [" ".join(words(rng, 400, 5000)) for _ in range(50)]).repartition(20)
    copies = ngram_join._profiles(docs, 3, 90).withColumn("original", F.col("doc_id"))
    found = [r["doc_id"] for r in ngram_join._sharing(docs, copies, 3, 90, places=64).collect()]
    assert set(found) == {10 + 3 * i for i in range(50)}
    assert len(found) < 2 * 50  # not once in each place


def test_sketches_pack_any_distance():
    for found in ([], [0], [5, 5, 5], [0, 65534, 131069, 131070, 4_194_303], list(range(3, 4_000_000, 65535))):
        assert sketch.cells_of(sketch.gaps(np.array(found, dtype=np.int64))).tolist() == found


def test_a_sketch_takes_few_jobs(spark):
    def count(batches):
        for batch in batches:
            yield sketch.partial_sketch(batch.column(0).to_numpy().astype(np.uint64))

    values = spark.range(1000).union(spark.range(100))
    spark.sparkContext.setJobGroup("sketch", "")
    (bits,) = sketch.merged_sketch(values.mapInArrow(count, sketch.SCHEMA), 2)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("sketch")
    spark.sparkContext.setJobGroup("", "")
    assert sketch.may_repeat(bits, np.arange(1000, dtype=np.uint64)).sum() == 100
    assert len(jobs) < 5
