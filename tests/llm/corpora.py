"""Small made-up corpora with copies, near copies and odd rows."""

import random


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(seed=1, n=120):
    """Texts with exact copies, edited copies, shared passages and odd cases."""
    rng = random.Random(seed)
    passage = words(rng, 45)
    texts = []
    for i in range(n):
        kind = rng.random()
        if kind < 0.3 and texts:
            copy = [*(rng.choice(texts) or "").split()]
            for _ in range(rng.randrange(0, 4)):
                if copy:
                    copy[rng.randrange(len(copy))] = f"edit{rng.randrange(99)}"
            texts.append(" ".join(copy))
        elif kind < 0.45:
            texts.append("\n".join([" ".join(words(rng, rng.randrange(30))), " ".join(passage)]))
        else:
            texts.append(rng.choice([" ", "  ", "\n"]).join(words(rng, rng.choice([1, 2, 5, 30, 80, 200]))))
    return [*texts, None, "", " \n ", "One two", "one TWO", "a a a a a " * 12, "été " * 25, "x y z\u0000 q " * 9]


def frame(spark, texts, first=10):
    """As a documents table with an extra column; ids leave gaps and aren't in order."""
    rows = [(first + 3 * i, t, i) for i, t in enumerate(texts)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, key int").repartition(3)
