"""Manifests against trees built node by node, on rows made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetgap.llm import merkle


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and the joined siblings on each leaf's way up, by plain recursion."""
    if len(leaves) == 1:
        return leaves[0], [""]
    runs = [leaves[i : i + 2] for i in range(0, len(leaves), 2)]
    root, above = _tree([_hash("".join(run)) for run in runs])
    return root, [(leaves[i ^ 1] if i ^ 1 < len(leaves) else "") + above[i // 2] for i in range(len(leaves))]


def _manifest(spark, rows, **more):
    rows = spark.createDataFrame(rows, "id long, tree string, place string")
    digest = merkle.digest_of(F.col("id"), F.col("tree"), F.col("place"))
    return merkle.merkle_manifest(rows, "id", digest, "tree", **more)


def _expected(rows) -> Counter:
    def leaf(row):
        return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), leaf(row), row[0]))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [_tree([leaf for _, leaf, _ in sorted(groups[name], key=lambda r: r[:2])]) for name in names]
    root, above = _tree([subroot for subroot, _ in trees])
    return Counter(
        (key, leaf, subroot, root, _hash(way + outer), root, True)
        for name, (subroot, ways), outer in zip(names, trees, above, strict=True)
        for (_, leaf, key), way in zip(sorted(groups[name], key=lambda r: r[:2]), ways, strict=True)
    )


@pytest.mark.parametrize("n", [1, 2, 5])
def test_small_trees(spark, n):
    rows = [(i, "é" if i % 3 else None, None) for i in range(n)]
    assert Counter(map(tuple, _manifest(spark, rows).collect())) == _expected(rows)


def test_a_hot_group_of_several_superblocks_among_odd_rows(spark):
    rows = [(i, "en", "x") for i in range(2 * merkle.BLOCK + 1)]
    rows += [(None, "en", None), (7, "en", "x"), (7, "en", "y"), (1, "", ""), (1, None, "a"), (1, None, "a"), (2**60 + 1, "fr", None)]
    # Small partitions are kept apart, as in a large job.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert Counter(map(tuple, _manifest(spark, rows).collect())) == _expected(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_changed_row_leads_elsewhere(spark):
    rows = [(i, "en", "x") for i in range(9)]
    now = merkle.digest_of(F.col("id"), F.col("tree"), F.when(F.col("id") == 3, "y").otherwise(F.col("place")))
    got = _manifest(spark, rows, now=now).collect()
    assert [r.id for r in got if not r.verified] == [3]
    assert {r.folded_root == r.root for r in got if r.id != 3} == {True}


def test_no_rows(spark):
    assert _manifest(spark, []).count() == 0
