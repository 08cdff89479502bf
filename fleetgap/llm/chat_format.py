"""Conversations as training texts, with the parts that a model learns to write.

A template sets the marks around turns. Where a turn itself holds such a mark, the mark is
broken up by a backslash, so that no turn can pass for another; reading back undoes this.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetgap.llm.templates import compile_template

# No mark has its first character a second time, so two marks never overlap.
MARKS = {"turn": "<turn>", "says": "<says>", "end": "</turn>"}

TURNS = """\
{% for message in messages %}\
{{ turn }}{{ message.role | escape }}{{ says }}\
{% if message.role == 'assistant' %}\
{% generation %}{{ message.text | escape }}{% endgeneration %}\
{% else %}{{ message.text | escape }}{% endif %}\
{{ end ~ '\\n' }}\
{% endfor %}"""

# A longer conversation is cut between turns into parts of about this many characters.
PART_CHARS = 1 << 20

_TURN = re.compile(f"{MARKS['turn']}(.*?){MARKS['says']}(.*?){MARKS['end']}\n", re.S)
_ESCAPED = re.compile(r"\\(.)", re.S)


def escaper(marks: list[str]) -> Callable[[str | None], str]:
    """Doubles backslashes and puts one behind the first character of every mark in a text."""
    places = re.compile(rf"\\|(?=(?:{'|'.join(map(re.escape, marks))})).", re.S)
    return lambda text: places.sub(r"\g<0>\\", text or "")


def unescape(text: str) -> str:
    """The text as it was before it was escaped."""
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn in a text that ``TURNS`` made."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> tuple[pa.DataType, Iterator[tuple[object, Iterator[tuple]]]]:
    """The type of the first column, and the rows grouped by it."""
    first = next(batches, None)
    if first is None:
        return pa.null(), iter(())

    def rows() -> Iterator[tuple]:
        for batch in chain([first], batches):
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    return first.schema.field(0).type, groupby(rows(), key=lambda row: row[0])


def format_conversations(turns: DataFrame, template: str = TURNS, part_chars: int = PART_CHARS) -> DataFrame:
    """(conv_id, part, text, learnt) of each conversation: its turns in order, by the template.

    ``turns`` has conv_id, turn, role and text; other columns are left out. ``learnt`` are the
    (start, end) places in ``text`` that a model learns to write. Turns that share a number
    are ordered by role and text, NULL first, and repeated ones stay. A NULL role or text is
    empty; turns without a conv_id make one conversation. A conversation has one part, numbered
    0, or several if it is long: turns are read one by one, so its length is not limited by
    memory. All parts of a conversation lie in one partition, in order.
    """
    columns = ("conv_id", "turn", "role", "text")
    ordered = turns.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, part int, text string, learnt array<struct<start:int,end:int>>"

    def parts(conversations: Iterator[tuple[object, Iterator[tuple]]]) -> Iterator[tuple]:
        render = compile_template(template, MARKS, {"escape": escaper([*MARKS.values()])})
        for conversation, own in conversations:
            part, texts, size, learnt = 0, [], 0, []
            for piece in render({"messages": ({"role": role, "text": text} for _, _, role, text in own)}):
                if piece:
                    if piece[1]:
                        learnt.append({"start": size, "end": size + len(piece[0])})
                    texts.append(piece[0])
                    size += len(piece[0])
                elif size > part_chars:
                    yield conversation, part, "".join(texts), learnt
                    part, texts, size, learnt = part + 1, [], 0, []
            if texts or not part:
                yield conversation, part, "".join(texts), learnt

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, conversations = _by_conversation(batches)
        return _batched(parts(conversations), kind, part_chars)

    return ordered.mapInArrow(written, schema)


def _batched(rows: Iterator[tuple], kind: pa.DataType, chars: int) -> Iterator[pa.RecordBatch]:
    """Rows of formatted text in batches of about so many characters."""
    kinds = [kind, pa.int32(), pa.string(), pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))]
    names = ["conv_id", "part", "text", "learnt"]
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names)

    for row in rows:
        held.append(row)
        size += len(row[2])
        if size > chars or len(held) == 10_000:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What reading formatted conversations back gives: counts and SHA-256 digests, one row each.

    ``turns_sha256`` is over role, line feed, text, line feed of each turn, ``learnt_sha256`` over
    the learnt texts one after another, both unescaped. Takes the rows of
    ``format_conversations`` as they come, made by ``TURNS``.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    schema = (
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, "
        "learnt_chars bigint, learnt_sha256 string, formatted_chars bigint"
    )

    names = ["conv_id", "n_turns", "turns_sha256", "learnt_chars", "learnt_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, conversations = _by_conversation(batches)
        found: list[list] = [[] for _ in range(6)]
        for conversation, parts in conversations:
            turns, learnt = hashlib.sha256(), hashlib.sha256()
            n_turns = learnt_chars = chars = 0
            for _, _, text, spans in parts:
                for role, said in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in spans:
                    own = unescape(text[span["start"] : span["end"]])
                    learnt.update(own.encode())
                    learnt_chars += len(own)
                chars += len(text)
            row = conversation, n_turns, turns.hexdigest(), learnt_chars, learnt.hexdigest(), chars
            for column, value in zip(found, row, strict=True):
                column.append(value)
        if found[0]:
            yield pa.RecordBatch.from_arrays([pa.array(found[0], kind), *map(pa.array, found[1:])], names)

    return formatted.select("conv_id", "part", "text", "learnt").mapInArrow(read, schema)
