"""Near-duplicate documents by SimHash fingerprints, linked by generalised pigeonhole.

A fingerprint has 64 bits. Correlated bits are put into the same partition, and
each partition gets a threshold of its own: two fingerprints that differ in at
most d bits must, for thresholds t_i with sum(t_i + 1) = d + 1, differ in at most
t_i bits of some partition i. A dynamic programme chooses the number of
partitions and the thresholds with the least estimated work, from how often each
bit is set. Fingerprints are then probed under each partition's value with up to
t_i bits left out, and those that meet are compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgap.operators.components import connected_components
from fleetgap.sources.storage import fresh_dir, store_parquet

BITS = 64
SEED = 42
_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_BYTE_BITS = np.array([[value >> bit & 1 for bit in range(8)] for value in range(256)])

# Cost of a probe (shuffled, sorted and read back) in comparisons of two fingerprints.
PROBE_COST = 40
# Fingerprints under one probe value that are compared at once; more are split into such blocks.
BLOCK = 65_536


def _shingle_hashes(text: str, shingle: int, block: int = 1 << 22) -> Iterator[np.ndarray]:
    """XXH64 of every shingle of the lower-cased words, block by block."""
    from xxhash import xxh64_intdigest

    data, words, start, some = text.encode().lower(), [], 0, False
    while start < len(data):
        cut = _BLANK.search(data, start + block)
        end = cut.start() if cut else len(data)
        words += data[start:end].split()
        start = end
        if len(words) >= shingle:
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - shingle + 1]
            spans = zip(starts.tolist(), ends[shingle - 1 :].tolist(), strict=True)
            yield np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
            words, some = words[len(words) - shingle + 1 :], True
    if words and not some:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], np.uint64)


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words."""
    counts, total = np.zeros((8, 8), np.int64), 0
    for hashes in _shingle_hashes(text or "", shingle):
        values = hashes.view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
        counts += np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
        total += len(hashes)
    bits = np.packbits((2 * counts > total).ravel(), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint) of each row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t, shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["key", "fingerprint"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(hashed, f"key {rows.schema[0].dataType.simpleString()}, fingerprint long")


def _bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Fingerprints, and how many have both of each two bits set (64 x 64 sums)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((BITS, BITS), np.int64)
        total = 0
        for batch in batches:
            values = np.asarray(batch.column(0), np.int64)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
            sums += (bits.T @ bits).astype(np.int64)
            total += len(values)
        cells = np.append(sums.ravel(), total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells), dtype=np.int32)), pa.array(cells)], ["cell", "n"])

    cells = np.zeros(BITS * BITS + 1, np.int64)
    for cell, n in prints.mapInArrow(counted, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect():
        cells[cell] = n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def group_bits(both: np.ndarray, total: int, groups: int) -> list[list[int]]:
    """Bits in ``groups`` partitions of almost equal size, correlated ones together."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(share * (1 - share)) + 1e-9
    related = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, found = list(range(BITS)), []
    for i in range(groups):
        size = BITS // groups + (i < BITS % groups)
        own = [max(free, key=lambda b: related[b, free].sum())]
        free.remove(own[0])
        while len(own) < size:
            own.append(max(free, key=lambda b: related[b, own].sum()))
            free.remove(own[-1])
        found.append(sorted(own))
    return found


def plan_probes(both: np.ndarray, total: int, max_bits: int) -> list[tuple[list[int], int]]:
    """(bits, threshold) of the partitions to probe, with the least estimated work.

    Partition i has ``units`` = threshold + 1; the units of all add up to
    ``max_bits`` + 1, and a partition without any is not probed.
    """
    share = np.diag(both) / max(total, 1)
    agree = share**2 + (1 - share) ** 2
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for groups in range(1, max_bits + 2):
        spent: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for bits in group_bits(both, total, groups):
            apart = np.zeros(max_bits + 2)  # chance that two differ in so many of these bits
            apart[0] = 1
            for p in agree[bits]:
                apart = apart * p + np.append(0, apart[:-1]) * (1 - p)
            step = dict(spent)
            for used, (cost, chosen) in spent.items():
                for units in range(1, max_bits + 2 - used):
                    met = sum(apart[d] * comb(len(bits) - d, units - 1 - d) for d in range(units))
                    new = cost + comb(len(bits), units - 1) * PROBE_COST + total / 2 * met
                    if new < step.get(used + units, (np.inf,))[0]:
                        step[used + units] = (new, [*chosen, (bits, units - 1)])
            spent = step
        best = min(best, spent[max_bits + 1], key=lambda x: x[0])
    return best[1]


def probe_masks(plan: list[tuple[list[int], int]]) -> list[int]:
    """The bits compared by each probe: a partition's, less each choice of its threshold."""
    masks = []
    for bits, threshold in plan:
        for left_out in combinations(bits, threshold):
            masks.append(sum(1 << b for b in bits if b not in left_out))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of differing bits (of unsigned numbers: numpy counts those of a signed one's size)."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is reachable over at most ``max_bits`` differing bits.

    One link per member at most, not one per pair: a member once reached is not
    compared with the others that were reached before.
    """
    left, nodes, roots = np.sort(members), [], []
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = _differing(left, reached.pop()) <= max_bits
            if near.any():
                nodes.append(left[near])
                roots.append(np.full(len(nodes[-1]), root))
                reached.extend(nodes[-1])
                left = left[~near]
    if not nodes:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(nodes), np.concatenate(roots)


def links_in_groups(keys: np.ndarray, prints: np.ndarray, max_bits: int, small: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal keys: small groups all at once, others one by one."""
    ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
    starts = np.append(0, ends[:-1])
    sizes = ends - starts
    nodes, roots = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    in_small = np.repeat(sizes <= small, sizes)
    for apart in range(1, min(small, int(sizes.max()))):
        a = np.flatnonzero(in_small[:-apart] & (keys[apart:] == keys[:-apart]))
        a = a[_differing(prints[a], prints[a + apart]) <= max_bits]
        nodes.append(prints[a + apart])
        roots.append(prints[a])
    for a, b in zip(starts[sizes > small], ends[sizes > small], strict=True):
        more = spanning_links(prints[a:b], max_bits)
        nodes.append(more[0])
        roots.append(more[1])
    return np.concatenate(nodes), np.concatenate(roots)


def _links_by_probe(probes: DataFrame, max_bits: int, size: int) -> DataFrame:
    """Links among fingerprints under the same probe; of large groups, also their blocks.

    Rows (node, low) are links. Where a probe has more than ``size`` fingerprints,
    each block is linked within and also returned as ``members``, to be compared
    with the probe's other blocks elsewhere.
    """

    names = ["node", "low", "probe", "block", "members"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]

    def links(found: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        empty = [pa.nulls(len(found[0]), kind) for kind in kinds[2:]]
        return pa.RecordBatch.from_arrays([*map(pa.array, found), *empty], names)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints, number = np.zeros(0, np.int64), np.zeros(0, np.int64), 0

        def block(n: int) -> pa.RecordBatch:
            row = [None, None, int(keys[0]), number, prints[:n].tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds, strict=True)], names)

        def complete(n: int) -> Iterator[pa.RecordBatch]:
            """The first n rows end a group; the first of their groups may end a large one."""
            if number:
                yield block(int(np.searchsorted(keys[:n], keys[0], "right")))
            yield links(links_in_groups(keys[:n], prints[:n], max_bits))

        for batch in batches:
            keys = np.concatenate((keys, np.asarray(batch.column(0), np.int64)))
            prints = np.concatenate((prints, np.asarray(batch.column(1), np.int64)))
            while len(keys) >= size:
                last = int(np.searchsorted(keys, keys[-1]))  # the last group may go on
                if last:
                    yield from complete(last)
                    keys, prints, number = keys[last:], prints[last:], 0
                else:
                    yield block(size)
                    yield links(spanning_links(prints[:size], max_bits))
                    keys, prints, number = keys[size:], prints[size:], number + 1
                if last and len(keys) < size:
                    break
        if len(keys):
            yield from complete(len(keys))

    return probes.mapInArrow(linked, "node long, low long, probe long, block int, members binary")


def _links_between_blocks(blocks: DataFrame, max_bits: int) -> DataFrame:
    """Links between the blocks of one probe, two blocks at a time."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column(0), batch.column(1), strict=True):
                both = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in (a, b)])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in spanning_links(both, max_bits)], ["node", "low"])

    a, b = blocks.alias("a"), blocks.alias("b")
    pairs = a.join(b, (F.col("a.probe") == F.col("b.probe")) & (F.col("a.block") < F.col("b.block")))
    return pairs.select(F.col("a.members").alias("one"), F.col("b.members").alias("other")).mapInArrow(
        linked, "node long, low long"
    )


def _split_large(probes: DataFrame, max_bits: int, size: int) -> DataFrame:
    """(probe, print), with finer probes where one has more than ``size`` fingerprints.

    All bits are dealt into one part more than may differ, so similar fingerprints under a
    probe also agree in one of the parts: each makes a finer probe of its own.
    """
    large = probes.groupBy("probe").count().filter(F.col("count") > size).select("probe")
    large = store_parquet(large, fresh_dir(probes.sparkSession, "large-probes"))
    parts = [sum(1 << bit for bit in range(first, BITS, max_bits + 1)) for first in range(max_bits + 1)]
    signed = [part - (1 << BITS) if part >> (BITS - 1) else part for part in parts]
    finer = [F.xxhash64("probe", F.lit(i), F.col("print").bitwiseAND(F.lit(part))) for i, part in enumerate(signed)]
    split = probes.join(large, "probe").select(F.explode(F.array(*finer)).alias("probe"), "print")
    return probes.join(large, "probe", "left_anti").select("probe", "print").unionByName(split)


def similar_fingerprints(prints: DataFrame, max_bits: int, block: int = BLOCK) -> DataFrame:
    """(node, low) links that join all fingerprints within ``max_bits`` bits, and no others.

    ``prints`` has one column of distinct 64-bit numbers.
    """
    spark = prints.sparkSession
    total, both = _bit_counts(prints)
    masks = probe_masks(plan_probes(both, total, max_bits))
    (value,) = prints.columns
    keys = F.array(*[F.xxhash64(F.lit(i), F.col(value).bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    probes = _split_large(prints.select(F.explode(keys).alias("probe"), F.col(value).alias("print")), max_bits, block)
    probes = probes.repartition("probe").sortWithinPartitions("probe", "print")
    found = store_parquet(_links_by_probe(probes, max_bits, block), fresh_dir(spark, "simhash-links"))
    links = found.filter("node is not null").select("node", "low")
    blocks = found.filter("members is not null").select("probe", "block", "members")
    return links.unionByName(_links_between_blocks(blocks, max_bits))


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, fingerprint, component_id) for each row of ``docs``.

    ``fingerprint`` is the SimHash of the text's word shingles as 16 lower-case
    hexadecimal digits; texts of fewer words have one shingle, empty and NULL
    texts the fingerprint zero. Fingerprints link at ``max_bits`` or fewer
    differing bits, and ``component_id`` is the smallest key reachable over links,
    so copies of one text always share it. Rows without a key get the smallest
    key of their group, NULL if it has none. Other columns are left out.
    """
    spark = docs.sparkSession
    prints = store_parquet(fingerprints(docs, shingle, key, text), fresh_dir(spark, "simhash-fingerprints"))
    first = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    links = similar_fingerprints(prints.select("fingerprint").distinct(), max_bits)
    labels = connected_components(links)
    grouped = first.join(labels, first["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")
    )
    lowest = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    components = grouped.join(lowest, "label").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select(
        F.col("key").alias(key),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
