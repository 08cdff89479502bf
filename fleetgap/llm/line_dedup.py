"""Removal of passages that documents share, in chunks whose content chooses their bounds.

Lines and sentences are chunks; in long ones, a rolling hash chooses the words at which
further chunks begin. So the bounds within a passage are the same in every document that
has it, wherever it begins and whatever surrounds it. A passage is a run of neighbouring
chunks with some number of words or more. From every chunk on, and back from every chunk,
the shortest such run is a window; the windows of a longer passage cover it.

Windows that several documents have are found by rolling digests over the digests of their
chunks, and compared by their bytes before anything is removed. Each stays in the document
that has it first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetgap.sources.storage import fresh_dir, remove_stage, session_setting, store_parquet

# Texts whose windows are computed together.
TEXTS_AT_ONCE = 500

# How many words on either side a word is compared with, to begin a chunk within a line.
REACH = 3

# The rolling digest of chunks a, b, c... is a + b * _BASE + c * _BASE**2..., in 64 bits.
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)


# A chunk's content, its words, and the line feed or space that ends it.
Chunk = tuple[str, int, str]


def _bounds(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first character, end, words) of each chunk of some texts, each ended by a line feed.

    Chunks begin with lines and sentences. In long ones, they also begin where the rolling
    hash of two words is the least within REACH words on either side, ties included. Lines
    and sentences begin with 0, the least of all, so the next text never changes a text's chunks.
    """
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero((chars == ord(" ")) | (chars == ord("\n")))
    starts = np.concatenate([[0], ends[:-1] + 1])
    words = np.zeros(len(starts), np.uint64)
    for i in range(8):
        words = (words + chars[np.minimum(starts + i, ends)]) * np.uint64(_BASE)
    rolling = ((words + np.roll(words, 1) * np.uint64(_BASE)) >> np.uint64(32)) + np.uint64(1)
    closing = chars[ends] == ord("\n")
    closing |= np.isin(chars[ends - 1], [ord(mark) for mark in ".!?"]) & (ends > starts)
    rolling[0] = 0
    rolling[1:][closing[:-1]] = 0
    around = np.pad(rolling, REACH)
    least = np.lib.stride_tricks.sliding_window_view(around, 2 * REACH + 1).min(axis=1)
    first = np.flatnonzero(rolling == least)
    count = np.add.reduceat(ends > starts, first, dtype=np.int64)
    return starts[first], ends[np.append(first[1:], len(ends)) - 1], count


def line_chunks(text: str | None) -> list[Chunk]:
    """The chunks of a text; contents and ends, joined, give it back."""
    text = text or ""
    bounds = (column.tolist() for column in _bounds(text + "\n"))
    return [(text[start:end], words, text[end : end + 1]) for start, end, words in zip(*bounds, strict=True)]


class Windows(NamedTuple):
    """The windows of some texts: each one's text, first chunk, end (exclusive) and digest.

    Chunks are numbered through all texts, without empty ones. ``chunks`` has their digests,
    ``first``, ``last`` and ``words`` their characters in ``joined`` and their sizes.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    digest: np.ndarray
    chunks: np.ndarray
    first: np.ndarray
    last: np.ndarray
    words: np.ndarray
    joined: str

    def inside(self, chosen: np.ndarray) -> np.ndarray:
        """The chunks that the chosen windows hold."""
        n = len(self.chunks) + 1
        opened, closed = (np.bincount(side[chosen], minlength=n) for side in (self.start, self.end))
        return np.flatnonzero(np.cumsum(opened - closed))


def windows(texts: list[str | None], min_words: int) -> Windows:
    """The shortest runs of ``min_words`` words or more from each chunk on and back from it."""
    joined = "".join([f"{text or ''}\n" for text in texts])
    first, last, words = _bounds(joined)
    first, last, words = (column[words > 0] for column in (first, last, words))
    text = np.searchsorted(np.cumsum([len(text or "") + 1 for text in texts]), first, "right")
    contents = zip(first.tolist(), last.tolist(), strict=True)
    chunks = np.array([xxh64_intdigest(joined[a:b]) for a, b in contents], np.uint64)
    n = len(words)
    before = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(before, before[:-1] + min_words)
    starts = np.searchsorted(before, before[1:] - min_words, "right") - 1
    back = np.flatnonzero(starts >= 0)
    back = back[ends[starts[back]] != back + 1]  # the others are found from their start
    on = np.flatnonzero(ends <= n)
    start, end = np.concatenate([on, starts[back]]), np.concatenate([ends[on], back + 1])
    within = text[start] == text[end - 1]
    start, end = start[within], end[within]
    powers, inverse = (np.multiply.accumulate(np.full(n, x, np.uint64)) for x in (_BASE, _INVERSE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(chunks * powers, dtype=np.uint64)])
    digest = (sums[end] - sums[start]) * inverse[start]
    return Windows(text[start], start, end, digest, chunks, first, last, words, joined)


def _window_digests(docs: DataFrame, min_words: int) -> DataFrame:
    """(key, text_hash, digest) of each distinct window of each row."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                own = windows(part.column(2).to_pylist(), min_words)
                order = np.lexsort((own.digest, own.text))
                row, digest = own.text[order], own.digest[order]
                new = np.ones(len(order), bool)
                new[1:] = (row[1:] != row[:-1]) | (digest[1:] != digest[:-1])
                row = pa.array(row[new])
                columns = [part.column(0).take(row), part.column(1).take(row), pa.array(digest[new].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "text_hash", "digest"])

    return docs.mapInArrow(found, f"key {docs.schema['key'].dataType.simpleString()}, text_hash long, digest long")


def _numbers(column: pa.Array) -> np.ndarray:
    """All digests in a column of lists."""
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)


def _contents(own: Windows, repeated: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(digest, what it stands for) of the repeated windows and of their chunks, each once.

    A window stands for the digests of its chunks, a chunk for its bytes.
    """
    chosen = np.flatnonzero(np.isin(own.digest, repeated))
    inside = own.inside(chosen)
    places = zip(own.first[inside].tolist(), own.last[inside].tolist(), strict=True)
    found = set(zip(own.chunks[inside].tolist(), [own.joined[a:b] for a, b in places], strict=True))
    digests = pa.array(np.array([digest for digest, _ in found], np.uint64).view(np.int64))
    contents = pa.array([content for _, content in found], pa.string()).cast(pa.binary())
    yield pa.RecordBatch.from_arrays([digests, contents], ["digest", "content"])

    size = own.end - own.start
    chosen = chosen[size[chosen] > 1]  # the others are chunks
    chosen = chosen[np.lexsort((size[chosen], own.digest[chosen]))]
    if not len(chosen):
        return
    digest, size = own.digest[chosen], size[chosen]
    begin = np.cumsum(size) - size
    place = np.arange(size.sum())
    held = own.chunks[place + np.repeat(own.start[chosen] - begin, size)]
    differs = np.add.reduceat(held != held[place - np.repeat(size, size)], begin, dtype=np.int64) > 0
    new = np.ones(len(chosen), bool)
    new[1:] = (digest[1:] != digest[:-1]) | (size[1:] != size[:-1]) | differs[1:]
    ends = np.concatenate([[0], np.cumsum(size[new])]).astype(np.int32) * np.int32(8)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(held[np.repeat(new, size)])]
    contents = pa.Array.from_buffers(pa.binary(), int(new.sum()), buffers)
    yield pa.RecordBatch.from_arrays([pa.array(digest[new].view(np.int64)), contents], ["digest", "content"])


def _cut(text: str, passages: Iterable[tuple[int, int]]) -> str:
    """The text without some passages, given by their characters; a line's last one leaves its line feed."""
    kept, at = "", 0
    for start, end in passages:
        kept += text[at:start]
        after = text[end : end + 1]
        if after == " " and "\n" in text[start:end]:
            after = "\n"
        if kept and after != " ":
            kept = kept[:-1] + after
        at = end + 1
    return kept + text[at:]


def without_passages(
    texts: list[str], earlier: list[np.ndarray], wrong: np.ndarray, min_words: int
) -> list[tuple[str, int]]:
    """Each text without the windows that ``earlier`` documents have, and the words removed.

    Digests in ``wrong`` stand for different contents, so they prove nothing.
    """
    own = windows(texts, min_words)
    unproven = np.concatenate([[0], np.cumsum(np.isin(own.chunks, wrong))])
    proven = (unproven[own.end] == unproven[own.start]) & ~np.isin(own.digest, wrong)
    order = np.argsort(own.text, kind="stable")
    bounds = np.searchsorted(own.text[order], np.arange(len(texts) + 1))
    found, begin = [], 0
    for i, text in enumerate(texts):
        chosen = order[bounds[i] : bounds[i + 1]]
        chosen = chosen[np.isin(own.digest[chosen], earlier[i]) & proven[chosen]]
        if len(chosen):
            low, high = own.start[chosen].min(), own.end[chosen].max()
            gone = np.zeros(high - low + 1, np.int64)
            np.add.at(gone, own.start[chosen] - low, 1)
            np.add.at(gone, own.end[chosen] - low, -1)
            gone = low + np.flatnonzero(np.cumsum(gone))
            breaks = np.flatnonzero(np.diff(gone) > 1)
            starts = own.first[gone[np.concatenate([[0], breaks + 1])]] - begin
            ends = own.last[gone[np.append(breaks, len(gone) - 1)]] - begin
            found.append((_cut(text, zip(starts.tolist(), ends.tolist(), strict=True)), int(own.words[gone].sum())))
        else:
            found.append((text, 0))
        begin += len(text) + 1
    return found


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """All rows and columns of ``docs``, with repeated passages cut out of ``text``.

    A passage is one or more neighbouring chunks (lines, sentences or parts of long ones),
    of ``min_words`` words or more together, that a row with a smaller key has in the same order. So each stays in
    the row with the smallest key that has it; a row left with nothing has an empty text.
    The column ``removed_words`` is added (or replaced) and tells how much went. Rows with
    one key count as one document: a passage that only they have stays. So does one that
    only rows without a key have. NULL texts stay NULL. Column names that begin with two
    underscores are reserved.
    """
    spark = docs.sparkSession
    digests = docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("text_hash"), docs[text].alias("text"))
    digests_path = fresh_dir(spark, "window-digests")
    digests = store_parquet(_window_digests(digests, min_words), digests_path)
    repeated = (
        digests.groupBy("digest")
        .agg(F.count("*").alias("rows"), F.min("key").alias("first_key"))
        .filter("rows > 1 and first_key is not null")
        .select("digest", "first_key")
    )
    # Rows that share a key are told apart by their texts; with equal texts, they lose the same.
    is_first = F.col("key").eqNullSafe(F.col("first_key"))
    by_row = (
        digests.join(repeated, "digest")
        .groupBy(F.col("key").alias("__key"), F.col("text_hash").alias("__text_hash"))
        .agg(
            F.collect_set(F.when(is_first, F.col("digest"))).alias("__first"),
            F.collect_set(F.when(~is_first, F.col("digest"))).alias("__earlier"),
        )
    )
    # What was shuffled to find them goes now, not when Spark's driver happens to collect its garbage.
    with session_setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        by_row = store_parquet(by_row, fresh_dir(spark, "repeated-windows"))
    remove_stage(spark, digests_path)
    docs = docs.drop("removed_words")
    place = docs.columns.index(text)
    same_row = (F.xxhash64(docs[text]) == F.col("__text_hash")) & docs[key].eqNullSafe(F.col("__key"))
    joined = docs.join(by_row, same_row, "left").drop("__key", "__text_hash")

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column(-1)))
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                repeated = np.concatenate([_numbers(part.column(-2)), _numbers(part.column(-1))])
                yield from _contents(windows(part.column(place).to_pylist(), min_words), repeated)

    # One digest for different contents: so rare that the list is empty or tiny.
    different = (
        joined.mapInArrow(contents, "digest long, content binary")
        .groupBy("digest")
        .agg(F.min("content").alias("one"), F.max("content").alias("other"))
        .filter("one != other")
        .agg(F.collect_list("digest"))
    )
    schema = docs.withColumn("removed_words", F.lit(0).cast("long")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns[:-3]
            texts, removed = columns[place].to_pylist(), np.zeros(batch.num_rows, np.int64)
            sizes = pc.fill_null(pc.list_value_length(batch.column(-2)), 0)
            rows = np.flatnonzero(sizes.to_numpy(zero_copy_only=False))
            for at in range(0, len(rows), TEXTS_AT_ONCE):
                some = rows[at : at + TEXTS_AT_ONCE]
                earlier = [_numbers(batch.column(-2).slice(row, 1)) for row in some]
                wrong = _numbers(batch.column(-1).slice(0, 1))
                cleaned = without_passages([texts[row] for row in some], earlier, wrong, min_words)
                for row, (value, words) in zip(some, cleaned, strict=True):
                    texts[row], removed[row] = value, words
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], schema.names)

    return joined.withColumn("__different", different.scalar()).mapInArrow(cut, schema)
