"""Benchmark passages in training documents, found with suffix arrays.

Each batch of documents is a shard with suffix arrays of its own: the places of its words,
sorted by the words that follow. Every suffix of every benchmark item is searched in them
by bisection; all matches of at least ``window`` words lie next to each other there, with
the places they come from. A suffix whose first words are not all words of the benchmark
cannot match, so it is left out. Benchmark items have a suffix array as well, in which a
match's neighbours tell how long it is. Only places are sorted, never copies of suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of benchmark text that are searched for in one pass over the documents.
BLOCK_BYTES = 32 << 20

# Places in one suffix array, and bytes of text split into words at once: both bound memory.
_PLACES = 1 << 20
_TEXT_BYTES = 1 << 20

_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_TO_BLANKS = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def words_of(text: str | None) -> Iterator[list[bytes]]:
    """Lower-cased runs of a-z, digits and characters beyond ASCII, part by part."""
    data = (text or "").encode().lower().translate(_TO_BLANKS)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + _TEXT_BYTES)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def _heads(ids: np.ndarray, places: np.ndarray, window: int) -> np.ndarray:
    """The ``window`` words from each place on, as strings that sort like the word numbers."""
    ahead = np.lib.stride_tricks.sliding_window_view(ids.astype(">u4"), window)
    return ahead[places].view(f"S{4 * window}").ravel()


def suffix_order(ids: np.ndarray, longest: int) -> np.ndarray:
    """The places sorted by the ``longest`` words that follow them, or more.

    The order by some number of words gives that by twice as many.
    """
    rank = np.unique(ids, return_inverse=True)[1]
    known = 1
    while True:
        after = np.concatenate([rank[known:] + 1, np.zeros(min(known, len(rank)), rank.dtype)])
        both = rank.astype(np.int64) << 32 | after
        order = np.argsort(both, kind="stable")
        new = np.diff(both[order], prepend=-1) != 0
        rank[order] = np.cumsum(new) - 1
        known *= 2
        if known >= longest or new.all():
            return order


class BenchmarkSuffixes:
    """The suffixes of benchmark items that begin a window: ``order`` has their places, sorted.

    ``heads`` are the distinct first words of theirs, up to ``window``; those of head i begin
    at ``bounds[i]`` in ``order``. Words are numbered from 1; zeros follow each text.
    """

    def __init__(self, items: list[tuple[object, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.window = window
        texts: dict[bytes, list[object]] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for part in words_of(text) for w in part]
            if ids:
                own = texts.setdefault(np.array(ids, np.uint32).tobytes(), [])
                if item is not None:
                    own.append(item)
        lengths = np.array([len(text) // 4 for text in texts], np.int64)
        self.items = [*texts.values()]
        self.least = int(min(lengths.min(initial=window), window))
        self.ids = np.frombuffer(b"".join(text + bytes(4 * window) for text in texts), np.uint32)
        self.first = np.cumsum([0, *(lengths[:-1] + window)]) if len(lengths) else lengths
        begins = np.zeros(len(self.ids), bool)
        for start, length in zip(self.first.tolist(), lengths.tolist(), strict=True):
            begins[start : start + max(length - window, 0) + 1] = True
        order = suffix_order(self.ids, int(lengths.max())) if len(lengths) else np.zeros(0, np.int64)
        self.order = order[begins[order]]
        self.heads = np.zeros(0, f"S{4 * window}")
        self.bounds = np.zeros(1, np.int64)
        if len(self.order):
            self.heads, starts = np.unique(_heads(self.ids, self.order, window), return_index=True)
            self.bounds = np.append(starts, len(self.order))

    def owners(self, head: int) -> set:
        """The items that have a window."""
        places = self.order[self.bounds[head] : self.bounds[head + 1]]
        texts = np.unique(np.searchsorted(self.first, places, "right") - 1)
        return {item for text in texts.tolist() for item in self.items[text]}

    def longest_match(self, ids: np.ndarray, place: int, head: int) -> int:
        """Words that a text has from a place on in common with any item."""
        low, high = int(self.bounds[head]), int(self.bounds[head + 1])
        most = 0
        while low < high:
            middle = (low + high) // 2
            own = int(self.order[middle])
            same = _common(ids, place, self.ids, own)
            most = max(most, same)
            if self.ids[own + same] < ids[place + same]:
                low = middle + 1
            else:
                high = middle
        return most


def _common(one: np.ndarray, a: int, other: np.ndarray, b: int) -> int:
    """Known words that two texts have in common from two places on."""
    same, size = 0, 64
    while True:
        x, y = one[a + same : a + same + size], other[b + same : b + same + size]
        n = min(len(x), len(y))
        ends = np.flatnonzero((x[:n] != y[:n]) | (x[:n] == 0))
        if len(ends):
            return same + int(ends[0])
        same, size = same + n, 2 * size


def _hits(ids: np.ndarray, starts: np.ndarray, benchmark: BenchmarkSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """(place, head) of every benchmark window in a shard."""
    width = (len(benchmark.heads), benchmark.window)
    last = np.frombuffer(benchmark.heads.tobytes(), ">u4").reshape(width).copy()
    last[last == 0] = 0xFFFFFFFF  # a short item's words may be followed by any others
    last = last.view(benchmark.heads.dtype).ravel()
    places, heads = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(starts), _PLACES):
        own = starts[at : at + _PLACES]
        keys = _heads(ids, own, benchmark.window)
        order = np.argsort(keys)
        keys = keys[order]
        low, high = np.searchsorted(keys, benchmark.heads), np.searchsorted(keys, last, "right")
        found = np.flatnonzero(high > low)
        places += [own[order[a:b]] for a, b in zip(low[found].tolist(), high[found].tolist(), strict=True)]
        heads.append(np.repeat(found, (high - low)[found]))
    return np.concatenate(places), np.concatenate(heads)


def search_shard(texts: list[str | None], benchmark: BenchmarkSuffixes) -> list[tuple[int, list, list, int]]:
    """(words, hit spans as (start, end), items, longest match) of each text."""
    known = benchmark.numbers.get
    first, numbers = [0], []
    for text in texts:
        parts = [np.fromiter((known(w, 0) for w in words), np.uint32, len(words)) for words in words_of(text)]
        numbers += [*parts, np.zeros(1, np.uint32)]  # no match goes past the end of a text
        first.append(first[-1] + sum(map(len, parts)) + 1)
    ids = np.concatenate([*numbers, np.zeros(benchmark.window, np.uint32)])
    known_run = np.ones(len(ids) - benchmark.window, bool)
    for i in range(benchmark.least):
        known_run &= ids[i : i + len(known_run)] > 0
    places, heads = _hits(ids, np.flatnonzero(known_run), benchmark)
    order = np.argsort(places, kind="stable")
    places, heads = places[order], heads[order]
    words = (benchmark.ids[benchmark.order[benchmark.bounds[heads]][:, None] + np.arange(benchmark.window)] > 0).sum(axis=1)
    bounds = np.searchsorted(places, first)
    found = []
    for doc, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        spans: list[list[int]] = []
        for place, n in zip(places[low:high].tolist(), words[low:high].tolist(), strict=True):
            if spans and place <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], place + n)
            else:
                spans.append([place, place + n])
        items: set = set()
        for head in np.unique(heads[low:high]).tolist():
            items |= benchmark.owners(head)
        most, at = 0, low
        for _, end in spans:  # no match goes past the end of its span
            while at < high and places[at] < end:
                if end - places[at] > most:
                    most = max(most, benchmark.longest_match(ids, int(places[at]), int(heads[at])))
                at += 1
        start = first[doc]
        found.append((first[doc + 1] - start - 1, [(a - start, b - start) for a, b in spans], [*items], most))
    return found


def _search(docs: DataFrame, items: list[tuple[object, str | None]], window: int, item_type: str) -> DataFrame:
    """(key, text, found): appends what one block of the benchmark finds in each text."""
    shared = docs.sparkSession.sparkContext.broadcast(BenchmarkSuffixes(items, window))
    names = docs.columns
    match = f"struct<n_words:bigint,spans:array<struct<first:bigint,last:bigint>>,items:array<{item_type}>,longest:bigint>"
    schema = docs.select(
        "key", "text", F.concat("found", F.lit(None).cast(f"array<{match}>")).alias("found")
    ).schema

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = shared.value
        for batch in batches:
            found = [
                [*before, {"n_words": n, "spans": [{"first": a, "last": b} for a, b in spans], "items": own, "longest": most}]
                for before, (n, spans, own, most) in zip(
                    batch.column(2).to_pylist(), search_shard(batch.column(1).to_pylist(), benchmark), strict=True
                )
            ]
            kind = batch.schema.field(2).type
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, kind)], names)

    return docs.mapInArrow(searched, schema)


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
) -> DataFrame:
    """The words of each document that lie in a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item, or all words of a
    shorter one. Columns: the key, ``n_words``, ``n_hit`` (words in any passage),
    ``items`` (distinct ids of items with such passages), ``longest_match`` (words
    of the longest verbatim match) and ``spans`` (merged hit words, end exclusive).
    NULL and empty texts have no words, and neither documents nor items without
    words match anything; items that repeat count once per id. Passages of items without
    an id are hits too, only ``items`` can't name them. Other columns of
    both tables are left out. The benchmark is read in blocks of ``BLOCK_BYTES``,
    each searched in a pass of its own, so its size is not limited by memory.
    """
    items = benchmark.select(benchmark[item].alias("item"), benchmark[text].alias("text"))
    item_type = items.schema["item"].dataType.simpleString()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    match = f"struct<n_words:bigint,spans:array<struct<first:bigint,last:bigint>>,items:array<{item_type}>,longest:bigint>"
    found = docs.select(
        docs[key].alias("key"), docs[text].alias("text"), F.array().cast(f"array<{match}>").alias("found")
    )
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        found = _search(found, [tuple(row) for row in own.collect()], window, item_type)
    every = F.flatten("found.spans")
    return found.select(
        F.col("key").alias(key),
        F.col("found")[0]["n_words"].alias("n_words"),
        _covered(every).alias("covered"),
        F.array_distinct(F.flatten("found.items")).alias("items"),
        F.array_max("found.longest").alias("longest_match"),
    ).select(key, "n_words", F.col("covered.n").alias("n_hit"), "items", "longest_match", F.col("covered.spans").alias("spans"))


def _covered(spans: Column) -> Column:
    """Words in any of the spans, and the spans merged, from first to last."""
    nothing = F.struct(
        F.lit(0).cast("long").alias("n"), F.array().cast("array<struct<first:bigint,last:bigint>>").alias("spans")
    )

    def add(done: Column, span: Column) -> Column:
        last = F.coalesce(F.try_element_at(done["spans"], F.lit(-1))["last"], F.lit(-1))
        start = F.greatest(span["first"], last)
        more = F.greatest(span["last"] - start, F.lit(0))
        joined = F.struct(F.try_element_at(done["spans"], F.lit(-1))["first"].alias("first"), F.greatest(last, span["last"]).alias("last"))
        earlier = F.slice(done["spans"], 1, F.size(done["spans"]) - 1)
        return F.struct(
            (done["n"] + more).alias("n"),
            F.when(span["first"] > last, F.concat(done["spans"], F.array(span)))
            .otherwise(F.concat(earlier, F.array(joined)))
            .alias("spans"),
        )

    return F.aggregate(F.array_sort(spans), nothing, add)


def is_contaminated(n_hit: Column, n_words: Column, share: float = 0.05) -> Column:
    """Whether at least ``share`` of a document's words, and any, lie in benchmark passages."""
    return (n_hit > 0) & (n_hit * round(1 / share) >= n_words)
