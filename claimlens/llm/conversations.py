"""Conversations as training text, with marks on what a model learns to write."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from claimlens.llm.templates import compile_template

# Turns between control strings; only the assistant's texts are learnt.
TURNS = (
    "{% for message in messages %}"
    "<|im_start|>{{ message.role | line }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | plain }}{% endgeneration %}"
    "{% else %}{{ message.text | plain }}{% endif %}<|im_end|>\n"
    "{% endfor %}"
)

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def plain(text: str | None) -> str:
    """Text in which no control string can begin: ``<|`` gets a backslash, ``<\\|`` one more, and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text or "")


def unplain(text: str) -> str:
    """The text that ``plain`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def line(text: str | None) -> str:
    """As ``plain``, and on one line."""
    return plain((text or "").replace("\\", "\\\\").replace("\n", "\\n"))


def unline(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unplain(text))


def formatted(
    messages: DataFrame,
    template: str = TURNS,
    conversation_col: str = "conv_id",
    order_col: str = "turn",
    part_chars: int = 1 << 16,
) -> DataFrame:
    """(conversation, part, text, generated): each conversation rendered by the template.

    A conversation's text is that of its parts, in order; most have one.
    ``generated`` lists where in the part the marked texts stand.  Messages are
    ordered by ``order_col``, then by role and text, nulls first; null texts
    are empty.  All messages without a conversation id form one conversation.

    The rows of a conversation are sorted by Spark and rendered as they stream
    by, so a very long one takes time in its task, but no memory.
    """
    rows = messages.select(
        F.col(conversation_col).alias("conversation"), F.col(order_col).alias("place"), "role", "text"
    )
    kind = rows.schema["conversation"].dataType.simpleString()

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"plain": plain, "line": line})
        stream = (row for batch in batches for row in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))))
        held, size = [], 0
        for conversation, own in groupby(stream, key=lambda row: row[0]):
            turns = ({"role": role, "text": text} for _, role, text in own)
            for number, (text, spans) in enumerate(parts_of(render({"messages": turns}), part_chars)):
                held.append({"conversation": conversation, "part": number, "text": text, "generated": spans})
                size += len(text)
                if size > 16 * part_chars:
                    yield pa.RecordBatch.from_pylist(held, schema=schema)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=schema)

    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    schema = pa.schema(
        [("conversation", to_arrow_type(rows.schema["conversation"].dataType)), ("part", pa.int32())]
        + [("text", pa.string()), ("generated", pa.list_(span))]
    )
    together = rows.repartition("conversation").sortWithinPartitions("conversation", "place", "role", "text")
    return together.mapInArrow(
        rendered, f"conversation {kind}, part int, text string, generated array<struct<start:int,end:int>>"
    )


def parts_of(pieces: Iterable[tuple[str, bool]], part_chars: int) -> Iterator[tuple[str, list[dict]]]:
    """Pieces joined to parts of about ``part_chars`` characters, with the places of marked pieces."""
    texts, spans, size, any_yet = [], [], 0, False
    for text, is_generated in pieces:
        if size >= part_chars:
            yield "".join(texts), spans
            texts, spans, size, any_yet = [], [], 0, True
        if is_generated:
            spans.append({"start": size, "end": size + len(text)})
        texts.append(text)
        size += len(text)
    if texts or not any_yet:
        yield "".join(texts), spans


_DIGEST_TYPE = (
    "conversation {}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def digests(parts: DataFrame) -> DataFrame:
    """Turns and marked texts read back from formatted conversations, as counts and digests.

    ``parts`` is the result of ``formatted`` with the template ``TURNS``, not
    shuffled since, so that the parts of a conversation follow each other.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        rows = [read_back(conversation, own) for conversation, own in groupby(stream, key=lambda row: row[0])]
        if rows:
            columns = [pa.array(column) for column in zip(*rows)]
            names = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = parts.schema["conversation"].dataType.simpleString()
    return parts.mapInArrow(read, _DIGEST_TYPE.format(kind))


def read_back(conversation, parts: Iterable[tuple]) -> tuple:
    """Digests of one conversation from its (conversation, part, text, generated) rows."""
    turns, loss = hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = chars = 0
    rest = ""
    for _, _, text, spans in parts:
        chars += len(text)
        for span in spans:
            learnt = unplain(text[span["start"] : span["end"]])
            loss_chars += len(learnt)
            loss.update(learnt.encode("utf-8", "surrogatepass"))
        rest, end = rest + text, 0
        for turn in _TURN.finditer(rest):
            n_turns, end = n_turns + 1, turn.end()
            turns.update(f"{unline(turn[1])}\n{unplain(turn[2])}\n".encode("utf-8", "surrogatepass"))
        rest = rest[end:]
    if rest:
        raise ValueError(f"conversation {conversation} ends within a turn")
    return conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars
