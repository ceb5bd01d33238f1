import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from feedloom.llm.packing import packed, plan_packing, text_parts, tokenized_pieces


def check_layout(rows, capacity):
    """Every sequence is filled from 0 without gaps or overlaps."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def first_fit_decreasing(counts, capacity):
    gaps = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            at = next((i for i, gap in enumerate(gaps) if gap >= length), None)
            if at is None:
                at = len(gaps)
                gaps.append(capacity)
            gaps[at] -= length
    return len(gaps)


def test_plan_needs_no_more_sequences_than_first_fit():
    rng = random.Random(4)
    for capacity in (10, 97, 1024):
        counts = {length: rng.randint(1, 40) for length in rng.sample(range(1, capacity + 1), min(capacity, 60))}
        plan = plan_packing(counts, capacity)
        rows = []
        for length, count in counts.items():
            rank = np.arange(count)
            sequence, offset = plan.place(np.full(count, length), rank)
            rows += [{"sequence_id": s, "offset": o, "length": length} for s, o in zip(sequence, offset)]
        assert check_layout(rows, capacity) == plan.sequences
        assert plan.sequences <= first_fit_decreasing(counts, capacity) * 1.002
    assert plan_packing({}, 8).sequences == 0


def test_long_texts_are_cut_where_tokens_start():
    text = "some words,  more   words and\n numbers 123 " * 50
    assert "".join(text_parts(text, 100)) == text and len(list(text_parts(text, 100))) > 10
    assert list(text_parts("x" * 500, 100)) == ["x" * 500]


def test_documents_keep_their_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["", None, "short", "tie", "tie", "<|endoftext|> at the start", "one  <|endoftext|><|endoftext|> two <|endoftext|", "Ünïcode été 日本 " * 300, "word  " * 3000]
    texts += [f"a{white * 1_000_000}b" for white in " \n\t"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, sequence_id string")
    rows = packed(docs, capacity=64).collect()
    check_layout(rows, 64)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(len(own)))
        at = 0
        for r in own:
            assert r["start"] == at and (r["piece"] == 0 or r["length"] == 64)
            part = np.array(ids[at : at + r["length"]], dtype="<u4")
            assert zlib.crc32(part.tobytes()) == r["ids_crc32"]
            at += r["length"]
        assert at == len(ids)
    assert packed(docs.limit(0)).count() == 0
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    with_ids = tokenized_pieces(docs, ranks, 2, 64, keep_ids=True).where("doc_id = 2").first()
    assert with_ids["ids"] == [*tokenizer.encode("short").ids, 2]
