"""Format conversations for training and mark what the model should learn.

Texts may hold the very strings that mark turns. They are escaped, so that no
text can end its turn or start another one, and the originals can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from feedloom.llm.chat_template import compile_template

CHAT_TEMPLATE = (
    "{% for message in messages %}"
    "{{ '<|im_start|>' }}{{ message.role | line | escape }}\n"
    "{% if message.role == 'assistant' %}"
    "{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}"
    "{{ '<|im_end|>' }}\n"
    "{% endfor %}"
)
# Longer conversations come in several rows.
PART_CHARS = 1 << 20

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Double the first bar after each ``<``; marks have a single one."""
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def one_line(text: str) -> str:
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def from_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS = {"escape": escape, "line": one_line, "trim": str.strip}


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Render the turns (conv_id, turn, role, text) of each conversation.

    Returns conv_id, part, text and spans, the character ranges under the
    template's generation marks. Parts of a conversation come one after the
    other in one partition; a text is never split over two. Turns are in order
    of turn, role and text, null turns first; null roles and texts are empty.
    Only a part is in memory at a time, however long the conversation.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fill = compile_template(template, FILTERS)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conversation, own in groupby(rows, key=lambda row: row[0]):
            messages = ({"role": role or "", "text": text or ""} for _, role, text in own)
            part, size, texts, spans = 0, 0, [], []
            for text, marked in fill({"messages": messages}):
                if marked and text:
                    spans.append({"start": size, "end": size + len(text)})
                texts.append(text)
                size += len(text)
                if size >= PART_CHARS:
                    yield _part(conversation, part, texts, spans)
                    part, size, texts, spans = part + 1, 0, [], []
            if texts or not part:
                yield _part(conversation, part, texts, spans)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return ordered.mapInArrow(
        render, "conv_id long, part int, text string, spans array<struct<start: long, end: long>>"
    )


def _part(conversation: int | None, part: int, texts: list[str], spans: list[dict]) -> pa.RecordBatch:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.RecordBatch.from_arrays(
        [
            pa.array([conversation], pa.int64()),
            pa.array([part], pa.int32()),
            pa.array(["".join(texts)], pa.string()),
            pa.array([spans], kind),
        ],
        ["conv_id", "part", "text", "spans"],
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` with the default template and read the result back.

    Per conversation: n_turns, turns_sha256 (role, newline, text and newline of
    each turn), loss_chars and loss_sha256 (what is under the loss mask, without
    escapes) and formatted_chars.
    """

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conversation, parts in groupby(rows, key=lambda row: row[0]):
            turns, loss, rest = sha256(), sha256(), ""
            n_turns = loss_chars = chars = 0
            for _, text, spans in parts:
                chars += len(text)
                for span in spans:
                    learned = unescape(text[span["start"] : span["end"]])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
                rest, end = rest + text, 0
                for turn in _TURN.finditer(rest):
                    turns.update(f"{from_line(unescape(turn[1]))}\n{unescape(turn[2])}\n".encode())
                    n_turns, end = n_turns + 1, turn.end()
                rest = rest[end:]
            values = [conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

    return format_conversations(turns).select("conv_id", "text", "spans").mapInArrow(
        read_back,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
