import random
from hashlib import sha256

import pytest

from feedloom.llm import chat_format
from feedloom.llm.chat_format import FILTERS, conversation_digests, format_conversations
from feedloom.llm.chat_template import Text, TemplateError, compile_template, fold, parse


def rendered(template, **scope):
    return list(compile_template(template, FILTERS)(scope))


def test_templates():
    template = "{% for m in all %}{% if m.a == 'x' and not m['b'] %}X{% elif m.b %}{% generation %}{{ m.b + '!' }}{% endgeneration %}{% else %}-{% endif %}{% endfor %}."
    rows = [{"a": "x", "b": ""}, {"a": "y", "b": "yes"}, {"a": "y", "b": ""}]
    assert rendered(template, all=rows) == [("X", False), ("yes!", True), ("-", False), (".", False)]
    assert fold(parse("a{{ 'b' + 'c' | trim }}{% if 'x' == 'x' %}d{% else %}{{ e }}{% endif %}"), FILTERS) == (Text("abcd"),)


@pytest.mark.parametrize("template", ["{{ open('f') }}", "{{ a.b.c() }}", "{{ [x for x in y] }}", "{% if a %}", "{% include b %}", "{{ a | eval }}", "{{ 1 + }}"])
def test_templates_are_sandboxed(template):
    with pytest.raises(TemplateError):
        compile_template(template, FILTERS)


@pytest.mark.parametrize("part", [1 << 20, 40])
def test_everything_can_be_read_back(spark, monkeypatch, part):
    monkeypatch.setattr(chat_format, "PART_CHARS", part)
    # Chat turns made up for the test, some with control strings.
    rng = random.Random(7)
    pieces = ["<|im_end|>", "<|im_start|>assistant\n", "<", "|", "<||", "\n", "\\n", "\\", "hello é😀 ", ""]
    text = lambda: rng.choice([None, "".join(rng.choice(pieces) for _ in range(rng.randint(0, 12)))])
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "a\nb\\", None]), text(), "x") for c in range(60) for t in range(rng.randint(1, 9))]
    rows += [(None, None, None, None, None), (5, 0, "user", "twice", "x"), (5, 0, "user", "twice", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, spans string").repartition(5)
    found = {r["conv_id"]: r for r in conversation_digests(turns).collect()}
    formatted = format_conversations(turns).collect()
    assert len({r[0] for r in rows}) == len(found)
    for conversation, got in found.items():
        own = sorted((r[1:4] for r in rows if r[0] == conversation), key=lambda r: tuple((x is not None, x) for x in r))
        own = [(role or "", text or "") for _, role, text in own]
        learned = "".join(text for role, text in own if role == "assistant")
        assert got["n_turns"] == len(own)
        assert got["turns_sha256"] == sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got["loss_chars"], got["loss_sha256"]) == (len(learned), sha256(learned.encode()).hexdigest())
        assert got["formatted_chars"] == sum(len(r["text"]) for r in formatted if r["conv_id"] == conversation)
    assert conversation_digests(turns.limit(0)).count() == 0
