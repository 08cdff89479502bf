"""Packing documents into fixed-length training sequences.

Every document is cut into pieces of at most ``capacity`` tokens, and pieces are
put together by length alone: how many pieces of each length there are decides
everything, so the plan is made on at most ``capacity`` counts, whatever the
size of the corpus. The plan first fills sequences exactly, by looking up which
single length, pair or triple of lengths adds up to the gap that the longest
piece leaves, as long as such pieces are available. What remains is packed best
fit, longest first. Pieces then find their place from their rank among all
pieces of the same length.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgap.llm.text_pieces import LETTERS, added_tokens, blocks, load_tokenizer, word_merger
from fleetgap.sources.storage import fresh_dir, store_parquet

_WORD = re.compile(f"([{LETTERS}]+)([.,;:!?]?)")

# Words whose tokens a task remembers at most.
REMEMBERED = 1_000_000


class WordIds(dict):
    """Packed token ids (unsigned 32 bits, little-endian) of each word.

    For tokenizers that drop white space and lower the case: words then have
    the same tokens alone as within a text.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = load_tokenizer(definition)
        self.added = added_tokens(self.tokenizer)
        self.merge = word_merger(definition)
        self.marks = {mark: self.encoded(mark) for mark in ".,;:!?"} | {"": b""}

    def __missing__(self, word: str) -> bytes:
        plain = _WORD.fullmatch(word)
        if plain:
            ids = array("I", self.merge(plain[1].lower())).tobytes() + self.marks[plain[2]]
        else:
            ids = self.encoded(word)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def encoded(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def of(self, text: str) -> bytes:
        lowered = text.lower() if "<" in text or "[" in text else ""
        if any(token.lower() in lowered for token in self.added):
            return self.encoded(text)
        plain = (block.replace("\n", " ").split(" ") for block in blocks(text))
        return b"".join(b"".join(map(self.__getitem__, words)) for words in plain)


def token_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int, key: str, text: str) -> DataFrame:
    """One row per piece, with its rank among this task's pieces of its length."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    names = ["key", "piece", "start", "length", "ids_crc32", "task", "rank_in_task"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(shared.value)
        end = array("I", [end_id]).tobytes()
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            row, columns = array("q"), [array("q") for _ in range(5)]
            for i, value in enumerate(batch.column(1).to_pylist()):
                ids = words.of(value or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start : start + 4 * capacity]
                    length = len(own) // 4
                    row.append(i)
                    for column, x in zip(columns, (piece, start // 4, length, zlib.crc32(own), seen[length]), strict=True):
                        column.append(x)
                    seen[length] += 1
            piece, start, length, crc, rank = (pa.array(np.frombuffer(c, np.int64)) for c in columns)
            keys = batch.column(0).take(pa.array(np.frombuffer(row, np.int64)))
            tasks = pa.array(np.full(len(row), task, np.int32))
            yield pa.RecordBatch.from_arrays([keys, piece.cast(pa.int32()), start, length, crc, tasks, rank], names)

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(
        cut, f"key {kind}, piece int, start long, length long, ids_crc32 long, task int, rank_in_task long"
    )


def _complement(available: np.ndarray, longest: int, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``, longest first."""
    left = available.copy()
    left[longest] -= 1
    if left[gap] > 0:
        return (gap,)
    there = left[: gap + 1] > 0
    there[0] = False

    def pair(total: int, least: int = 1) -> tuple[int, int] | None:
        for a in np.flatnonzero(there[:total] & there[total:0:-1][:total])[::-1]:
            b = total - int(a)
            if a >= b >= least and (a != b or left[a] > 1):
                return int(a), b
        return None

    if found := pair(gap):
        return found
    sums = np.convolve(there.astype(np.float32), there.astype(np.float32))[: gap + 1] > 0.5
    for a in np.flatnonzero(there & sums[::-1])[::-1]:
        left[a] -= 1
        there[a] = left[a] > 0
        rest = pair(gap - int(a))
        left[a] += 1
        there[a] = True
        if rest:
            return (int(a), *rest)
    return None


def plan_sequences(available: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """What sequences hold: ({length: pieces}, number of such sequences).

    ``available[n]`` is the number of pieces of length n. Each step uses up some
    length, so the plan stays short however many pieces there are.
    """
    available = available.copy()
    plan = []

    def use(lengths: tuple[int, ...]) -> None:
        need = Counter(lengths)
        times = int(min(available[n] // k for n, k in need.items()))
        for n, k in need.items():
            available[n] -= k * times
        plan.append((dict(sorted(need.items(), reverse=True)), times))

    if available[capacity]:
        use((capacity,))
    for longest in range(capacity - 1, 0, -1):
        while available[longest] and (rest := _complement(available, longest, capacity - longest)):
            use((longest, *rest))
    for longest in range(capacity - 1, 0, -1):
        while available[longest]:
            lengths, gap = [longest], capacity - longest
            available[longest] -= 1
            while len(fit := np.flatnonzero(available[: gap + 1])):
                lengths.append(int(fit[-1]))
                available[fit[-1]] -= 1
                gap -= int(fit[-1])
            for n in lengths:
                available[n] += 1
            use(tuple(lengths))
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first rank, end rank, pieces a sequence, first sequence, offset) of each use of a length."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length, pieces in lengths.items():
            rows.append((length, used[length], used[length] + pieces * times, pieces, sequence, offset))
            used[length] += pieces * times
            offset += pieces * length
        sequence += times
    return rows


def pack_documents(
    docs: DataFrame,
    definition: str,
    capacity: int = 2048,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Where each piece of each document goes, one row per piece.

    Columns: the key, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit numbers), ``sequence_id`` and ``offset`` (its place there, without
    gaps from 0). A document's tokens end with ``end_id``; only those longer than
    ``capacity`` are cut. A NULL text is an empty one and has the end token
    alone. Repeated rows are packed each; other columns are left out.
    """
    spark = docs.sparkSession
    pieces = store_parquet(
        token_pieces(docs, definition, capacity, end_id, key, text), fresh_dir(spark, "packing-pieces")
    )
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    available = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row per length
        available[length] = n
    places = spark.createDataFrame(
        _places(plan_sequences(available, capacity)),
        "length long, first_rank long, end_rank long, pieces long, first_sequence long, first_offset long",
    )
    rank = F.col("rank_in_task") + F.col("before")
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", rank)
    placed = ranked.join(
        F.broadcast(places),  # a few uses of each length, whatever the number of pieces
        (ranked["length"] == places["length"])
        & (ranked["rank"] >= places["first_rank"])
        & (ranked["rank"] < places["end_rank"]),
    ).drop(places["length"])
    within = F.col("rank") - F.col("first_rank")
    return placed.select(
        F.col("key").alias(key),
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("first_sequence") + F.expr("(rank - first_rank) div pieces")).alias("sequence_id"),
        (F.col("first_offset") + within % F.col("pieces") * F.col("length")).alias("offset"),
    )
