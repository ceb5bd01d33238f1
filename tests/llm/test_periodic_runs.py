import random

import numpy as np

from feedloom.llm.periodic_runs import Extensions, find_runs, periodic_runs


def brute_force(words, repeats=4, least=6):
    """Every maximal stretch per period, with its smallest period."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(least, repeats * q):
                found.setdefault((at, end + q - at), q)
            at = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def periodic_words(rng, n, letters):
    """Random words with repeated stretches, also inside one another."""
    words = [rng.choice(letters) for _ in range(n)]
    for _ in range(rng.randrange(4)):
        a = rng.randrange(n)
        p = rng.randint(1, max(1, (n - a) // 4))
        for i in range(a + p, min(n, a + p * rng.randint(3, 9))):
            words[i] = words[i - p]
    return words


def test_extensions_equal_word_by_word_comparison():
    rng = random.Random(3)
    for n in (1, 5, 300, 3000):
        words = np.array([*(periodic_words(rng, n, range(3))), 10**9], dtype=np.uint64)
        a = np.array([rng.randrange(n + 1) for _ in range(400)])
        b = np.array([rng.randrange(n + 1) for _ in range(400)])
        a, b = a[a != b], b[a != b]
        if len(a):
            for x, y, agree in zip(a, b, Extensions(words)(a, b)):
                k = 0
                while max(x, y) + k <= n and words[x + k] == words[y + k]:
                    k += 1
                assert agree == k


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for i in range(150):
        n = rng.choice([0, 1, 5, 6, 30, 200, 700])
        words = periodic_words(rng, n, range(rng.choice([1, 2, 3, 50]))) if n else []
        runs = find_runs(np.array([*words, 10**9], dtype=np.uint64))
        assert list(zip(runs.start, runs.length, runs.period)) == brute_force(words), i


def test_documents_keep_their_first_periods(spark):
    rng = random.Random(7)
    texts = [" \n".join(periodic_words(rng, rng.randint(1, 300), ["ä", "b", "cc d", "x\0"])) for _ in range(60)]
    texts += [None, "", "  \t", "one", " no " * 5, "no " * 6, "a b " * 4 + "a", "tick tock " * 30_000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i % 66, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    rows = periodic_runs(docs.repartition(3)).collect()
    expected = []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = brute_force(words[:20]) if len(words) > 10**4 else brute_force(words)
        if len(words) > 10**4:
            runs = [(0, len(words), 2)]
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        collapsed = b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        milli = 1000 * best[1] // best[2] if runs else None
        expected.append((i % 66, runs, *best, milli, collapsed))
    assert sorted([tuple(r)[:1] + ([tuple(x) for x in r["runs"]],) + tuple(r)[2:] for r in rows], key=repr) == sorted(expected, key=repr)
    assert periodic_runs(docs.limit(0)).count() == 0
