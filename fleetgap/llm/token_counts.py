"""Token counts of texts by the whole-token shortcut.

Before the corpus is read, every string of the vocabulary is encoded alone;
those that come back as one token are whole tokens. In a text, a pre-token that
is a whole token counts as one without any merging, and only the rest is merged.
Counts equal those of encoding the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetgap.llm.text_pieces import LETTERS, SPACE, added_tokens, blocks, load_tokenizer, word_merger

_PIECE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
_WORD = re.compile(f"( ?[{LETTERS}]+)([.,;:!?]?)")

# Pieces whose counts a task remembers at most, besides the whole tokens.
REMEMBERED = 400_000


def whole_tokens(definition: str) -> list[str]:
    """The strings of the vocabulary that encode alone as one token."""
    tokenizer = load_tokenizer(definition)
    strings = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())])
    found = tokenizer.encode_batch(strings, add_special_tokens=False)
    return sorted({s for s, e in zip(strings, found, strict=True) if s and len(e.ids) == 1})


class PieceCounts(dict):
    """Tokens of each piece of a text; pieces not met before are merged."""

    def __init__(self, definition: str, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.whole = whole
        self.tokenizer = load_tokenizer(definition)
        self.added = added_tokens(self.tokenizer)
        self.merge = word_merger(definition)

    def __missing__(self, piece: str) -> int:
        word = _WORD.fullmatch(piece)
        if word:
            n = len(self.merge(word[1])) + len(word[2])
        else:
            n = self.encoded(piece)
        if len(self) >= len(self.whole) + REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        self[piece] = n
        return n

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str) -> int:
        if any(token in text for token in self.added):
            return self.encoded(text)
        return sum(sum(map(self.__getitem__, _PIECE.findall(block))) for block in blocks(text))


def count_tokens(
    docs: DataFrame, definition: str, limit: int = 512, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, n_bytes, n_tokens, over_limit) for each row of ``docs``.

    ``definition`` is the text of a byte-level BPE tokenizer's JSON file. A
    NULL text counts as an empty one: 0 bytes, 0 tokens. Special strings inside
    a text become their tokens, as the tokenizer does by default. Other columns
    are left out, so their names cannot clash; repeated rows each give a row.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((definition, whole_tokens(definition)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(*shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            n_tokens = [counts.count(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array(n_tokens, pa.int64()),
                    pa.array([n > limit for n in n_tokens], pa.bool_()),
                ],
                [key, "n_bytes", "n_tokens", "over_limit"],
            )

    rows = docs.select(docs[key], docs[text])
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(counted, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
