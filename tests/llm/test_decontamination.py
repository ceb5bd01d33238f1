import random
import re

import pytest

from feedloom.llm import decontamination
from feedloom.llm.decontamination import benchmark_matches, without_passages


def split(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    words, hit, found = split(text), set(), set()
    for item, other in items:
        other = split(other)
        size = min(window, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if size else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in windows:
                hit |= set(range(at, at + size))
                found.add(str(item))
    return len(words), len(hit), found


@pytest.mark.parametrize("window, chars, short", [(13, 10**6, False), (4, 10**6, True), (4, 300, True)])
def test_matches_brute_force(spark, monkeypatch, window, chars, short):
    monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", chars)
    rng = random.Random(window)
    word = lambda: rng.choice(["a", "B", "c9", "été", "d"])
    items = [(i, " ".join(word() for _ in range(rng.randint(2 if short else 14, 30)))) for i in range(12)]
    items += [(90, "Single!"), (91, ""), (92, None)] * short
    texts = [None, "", "...", "single", "a single b"]
    for _ in range(80):
        parts = [" ".join(word() for _ in range(rng.randint(0, 9)))]
        if rng.random() < 0.7:
            other = split(rng.choice(items)[1])
            at = rng.randrange(len(other) + 1)
            parts.append(", ".join(other[at : at + rng.randint(1, 20)]))
        texts.append(" ".join([*parts, f"x{rng.random()}"]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], set(r["items"])) for r in benchmark_matches(docs, table, window).collect()}
    assert got == {i: brute_force(t, items, window) for i, t in enumerate(texts)}
    assert benchmark_matches(docs.limit(0), table).count() == 0
    assert {r["n_hit"] for r in benchmark_matches(docs, table.limit(0)).collect()} == {0}


@pytest.mark.parametrize("chars", [10**6, 60])
def test_every_row_has_its_own_result(spark, monkeypatch, chars):
    monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", chars)
    items = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(6))) for i in range(6)], "item_id long, text string")
    texts = [(None, "w1x0 w1x1 w1x2 w1x3"), (None, "a w2x0 w2x1 w2x2 w2x3"), (None, "b"), (7, "w3x0 w3x1 w3x2 w3x3"), (7, "w3x0 w3x1 w3x2 w3x3"), (7, "c d")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = [(r["doc_id"], r["n_words"], r["n_hit"], *r["items"]) for r in benchmark_matches(docs, items, 4).collect()]
    assert sorted(found, key=str) == sorted(
        [(None, 4, 4, "1"), (None, 5, 4, "2"), (None, 1, 0), (7, 4, 4, "3"), (7, 4, 4, "3"), (7, 2, 0)], key=str
    )


@pytest.mark.parametrize("chars", [10**6, 60])
def test_passages_are_cut_out_of_documents_that_stay(spark, monkeypatch, chars):
    monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", chars)
    items = [(i, " ".join(f"w{i}x{k}" for k in range(6))) for i in range(6)] + [(8, "Single")]
    rest = " ".join(f"é{i}" for i in range(100))
    cases = [
        (1, f"Start, w1x0 W1X1; w1x2 w1x3. {rest}", f"Start, . {rest}"),
        (None, f"{rest} w2x1 w2x2 w2x3 w2x4", f"{rest} "),
        (None, f"{rest}\nsingle\n{rest}", f"{rest}\n\n{rest}"),
        (3, f"{rest} w3x0 w3x1 w3x2", f"{rest} w3x0 w3x1 w3x2"),
        # The words around the first passage are one as well.
        (3, f"a w4x0 w4x1 w5x0 w5x1 w5x2 w5x3 w4x2 w4x3 b {rest}", f"a b {rest}"),
        (5, "w1x0 w1x1 w1x2 w1x3 and few others", None),
        (6, None, None),
        (7, "", ""),
    ]
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in cases], "doc_id long, text string, n_hit string")
    found = without_passages(docs, spark.createDataFrame(items, "item_id long, text string"), 4)
    assert found.columns == docs.columns
    expected = [(i, text, "x") for i, _, text in cases if i != 5]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_finding_and_cutting_run_in_separate_tasks(spark, capsys):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "five six")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "five six seven")], "item_id string, text string")
    without_passages(docs, items).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
