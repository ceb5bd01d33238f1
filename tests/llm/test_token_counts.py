import os
import random

from tokenizers import Tokenizer, models, pre_tokenizers

from feedloom.llm.token_counts import count_tokens, text_counter, vocabulary


def tokenizer(entries):
    out = Tokenizer(models.Unigram([("<unk>", 0.0), *entries], unk_id=0, byte_fallback=False))
    out.pre_tokenizer = pre_tokenizers.Metaspace(split=False)
    return out


def test_small_vocabularies_with_ties():
    rng = random.Random(8)
    for case in range(80):
        pieces = {"".join(rng.choice("ab▁c") for _ in range(rng.randint(1, 4))) for _ in range(12)}
        if case % 2:  # entries that keep spaces in front, as in large vocabularies
            pieces = {"▁", "▁▁", *("▁" * piece.count("▁") + piece.replace("▁", "") for piece in pieces)}
        entries = [(piece, float(-rng.randint(1, 3))) for piece in sorted(pieces)]
        entries[0] = (entries[0][0], 0.0)  # the special entry must not be the best or worst
        exact, count = tokenizer(entries), text_counter(entries)
        for _ in range(40):
            text = "".join(rng.choice("abc  dx") for _ in range(rng.randint(0, 14)))
            assert count(text) == len(exact.encode(text).ids), (entries, text)


def test_documents(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["", None, "Hello  world", " the tie the tie", "日本 ☃☃☃ x\n\ty", "word " * 5000, "x" * 3000, "日本語の長い文章です" * 2000,
             "a        b", "def f(x):\n    if x:\n        return  1   \n", "   ", "☃   ☃ "]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    exact = tokenizer(vocabulary(model))
    found = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, model).collect()}
    assert found == {i: len(exact.encode(t or "").ids) for i, t in enumerate(texts)}
    assert count_tokens(docs.limit(0), model).count() == 0
