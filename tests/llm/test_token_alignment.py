import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from feedloom.llm.token_alignment import alignment_digests, fragment, group_text, joined

FOLDER = os.environ["TOKENIZER_DIR"]


def as_bytes(piece):
    """The bytes a byte-level token stands for: printable bytes stand for themselves,
    all others for the characters from 256 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    return bytes(table[c] for c in piece)


@pytest.fixture(scope="module")
def encoders():
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))

    def encode(text):
        left = [(i, as_bytes(a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        right = []
        for i in b.encode(text):
            piece = b.id_to_piece(i)
            right.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
        return left, right

    return encode


def brute_force(text, encode):
    """Groups and links, token by token."""
    if not text:
        return [], []
    left, right = encode(text)
    if any(b"".join(t for _, t in side) != b" " + text.encode() for side in (left, right)):
        return [], []
    ends = []
    for side in (left, right):
        at, own = 0, {}
        for k, (_, token) in enumerate(side):
            at += len(token)
            own[at] = k + 1
        ends.append(own)
    groups, links, i, j = [], [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        p, q = ends[0][end], ends[1][end]
        groups.append(([t for t, _ in left[i:p]], [t for t, _ in right[j:q]]))
        links.append((left[p - 1][0], right[q - 1][0]))
        i, j = p, q
    return groups, links


def as_text(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def test_fragments_join_in_any_order():
    rng = random.Random(8)
    for _ in range(200):
        n = rng.randint(1, 60)
        ends = [np.array(sorted({*rng.sample(range(1, n + 1), rng.randint(0, n - 1)), n})) for _ in "ab"]
        ids = [np.array([rng.randrange(40) for _ in e]) for e in ends]
        cuts = sorted({0, n, *rng.sample(range(n), min(n, rng.randint(0, 6)))})
        parts = []
        for low, high in zip(cuts, cuts[1:]):
            inside = [(e > low) & (e <= high) for e in ends]
            parts.append(fragment(ids[0][inside[0]], ends[0][inside[0]], ids[1][inside[1]], ends[1][inside[1]]))
        text = lambda x: group_text(x.head) + ";" * bool(x.closed) + x.closed
        whole = fragment(ids[0], ends[0], ids[1], ends[1])
        while len(parts) > 1:
            k = rng.randrange(len(parts) - 1)
            parts[k : k + 2] = [joined(*parts[k : k + 2])]
        assert text(parts[0]) == text(whole) and parts[0][4:] == whole[4:]
        assert [x.tolist() for x in parts[0].links] == [x.tolist() for x in whole.links]
        assert not len(parts[0].tail[0]) and not len(parts[0].tail[1])


def test_every_document_equals_brute_force(spark, encoders):
    rng = random.Random(3)
    some = ["the", "cat", "Größe", "日本語の", "x=1;", "<|endoftext|>", "</s>", "don't", "▁", "\n", "  ", "naïve", "<0x41>", "🙂", "3.14"]
    texts = [rng.choice([" ", ""]).join(rng.choices(some, k=rng.randint(1, 30))) for _ in range(60)]
    texts += [None, "", " ", "a", " a", "a\0b", texts[0], texts[0], "word " * 900, "no cut".replace(" ", "") * 400]
    texts.append(" ".join(rng.choices([s for s in some if s != "▁"], k=3000)))
    docs = spark.createDataFrame([(i % 70, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, links string")
    found = [brute_force(text, encoders) for text in texts]
    counts = Counter(link for _, links in found for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    expected = []
    for i, (groups, links) in enumerate(found):
        digest = hashlib.sha256(as_text(groups).encode()).hexdigest() if groups else ""
        sizes = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        best = sum(counts[link] == highest[link[1]] for link in links)
        expected.append((i % 70, *sizes, len(groups), len(links), best, sum(counts[link] for link in links), digest))
    for part_chars in (1 << 20, 500):  # the longer texts in one part, then in many
        rows = alignment_digests(docs.repartition(3), FOLDER, part_chars).collect()
        assert sorted(map(tuple, rows)) == sorted(expected)
    assert alignment_digests(docs.limit(0), FOLDER).count() == 0
