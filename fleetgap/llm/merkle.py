"""A manifest of a dataset: a Merkle tree over its rows, with a proof for each of them.

Every row has a digest. The rows of a group, in order, are the leaves of a tree whose nodes
are the digests of two neighbours each; the groups' roots are the leaves of one more tree.
A row and its proof, the digests beside its way up, give the root of all again, so one
stored digest tells whether any row of the dataset has changed.

Trees are worked on in superblocks of ``BLOCK`` neighbouring nodes. Going up, each superblock
is reduced to its top, and the tops are the nodes of the next level. Going down, the nodes of a
superblock are cogrouped with the one proof of its top, which all of them share.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from fleetgap.sources.storage import fresh_dir, store_parquet

_LEVELS = 12
BLOCK = 1 << _LEVELS

_NODE = "tree string, place bigint, size bigint, digest string"


def digest_of(*fields: Column) -> Column:
    """SHA-256 of a row's fields: each its UTF-8 length, a colon and its text; ``-`` if NULL."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reduced(nodes: list[str], size: int) -> list[list[str]]:
    """The levels above the nodes of one superblock, they themselves first.

    ``size`` is how many nodes the whole level of the tree has. A last node without a
    neighbour is hashed alone.
    """
    levels = [nodes]
    while size > 1 and len(levels) <= _LEVELS:
        nodes = [_hash("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        levels.append(nodes)
        size = -(-size // 2)
    return levels


# A way up: one letter a level (L, R: the neighbour is left or right; N: there is none),
# and the neighbours' digests, joined.
Way = tuple[str, str]


def ways_up(levels: list[list[str]], outer: Way) -> list[Way]:
    """The way from each node of a superblock to the root, given the way of its top."""
    ways = [outer]
    for nodes in reversed(levels[:-1]):
        below = []
        for i in range(len(nodes)):
            sides, siblings = ways[i // 2]
            if i % 2:
                below.append(("L" + sides, nodes[i - 1] + siblings))
            elif i + 1 < len(nodes):
                below.append(("R" + sides, nodes[i + 1] + siblings))
            else:
                below.append(("N" + sides, siblings))
        ways = below
    return ways


def fold(digest: str, way: Way) -> str:
    """The root that a digest leads to."""
    sides, siblings = way
    at = 0
    for side in sides:
        if side == "N":
            digest = _hash(digest)
            continue
        sibling = siblings[at : at + 64]
        digest = _hash(sibling + digest if side == "L" else digest + sibling)
        at += 64
    return digest


def _in_order(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """The rows with their ``place`` (from 0) and number (``size``) in each tree, stored.

    Rows are sorted by range, so no task holds a whole tree; then each range learns how many
    rows of the tree lie before it. Rows that are alike are told apart by where they were read.
    """
    columns = rows.columns
    rows = rows.withColumn("_copy", F.monotonically_increasing_id())
    keys = [tree, *order, "_copy"]
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = rows.select(*columns, F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_row"))
    rows = store_parquet(rows, fresh_dir(rows.sparkSession, "ordered-leaves"))
    ranges = rows.groupBy(tree, "_range").agg(F.min("_row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(tree)
    before = F.sum("n").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    ranges = ranges.select(tree, "_range", (before - F.col("first")).alias("_shift"), F.sum("n").over(whole).alias("size"))
    return rows.join(ranges, [tree, "_range"]).select(*columns, (F.col("_row") + F.col("_shift")).alias("place"), "size")


def _superblock() -> Column:
    return F.shiftright("place", _LEVELS).alias("block")


def _tops(nodes: DataFrame) -> DataFrame:
    """The top of each superblock; a tree of one node keeps it."""

    def reduce(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("place")
        size = int(own["size"].iloc[0])
        top = reduced(own["digest"].tolist(), size)[-1]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [-(-size // BLOCK)], "digest": top})

    return nodes.select("tree", "place", "size", "digest").groupBy("tree", _superblock()).applyInPandas(reduce, _NODE)


def _by_superblock(nodes: DataFrame, tops: DataFrame) -> PandasCogroupedOps:
    """The nodes of each superblock together with what is known of its top.

    Both keys have one type, or else equal keys would go to different partitions.
    """
    return nodes.groupBy("tree", _superblock()).cogroup(tops.groupBy("tree", F.col("place").cast("long").alias("block")))


def _ways(own: pd.DataFrame, tops: pd.DataFrame) -> list[Way]:
    levels = reduced(own["digest"].tolist(), int(own["size"].iloc[0]))
    return ways_up(levels, (tops["sides"].iloc[0], tops["siblings"].iloc[0]))


def _with_ways(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes with their ways up, from those of their superblocks' tops."""

    def join(own: pd.DataFrame, tops: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("place")
        own["sides"], own["siblings"] = zip(*_ways(own, tops), strict=True)
        return own

    return _by_superblock(nodes, tops).applyInPandas(join, f"{_NODE}, sides string, siblings string")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes that superblocks start from, level by level; the last has the roots alone."""
    spark = leaves.sparkSession
    levels = [leaves]
    most = leaves.agg(F.max("size")).first()[0] or 1
    while True:
        levels.append(store_parquet(_tops(levels[-1]), fresh_dir(spark, "tree-nodes")))
        most = -(-most // BLOCK)
        if most == 1:
            return levels


def merkle_manifest(
    rows: DataFrame, key: str, digest: Column, group: str, now: Column | None = None
) -> DataFrame:
    """The digest and proof of every row, and what they lead to.

    Columns: the key; ``leaf``, the row's ``digest``; ``subroot`` of its group; ``root`` of all;
    ``proof_sha256``, the digest of its proof; ``folded_root``, which ``now`` (the digest of the row
    as it is now; by default unchanged) and the proof lead to; ``verified``, whether that is the root.
    Groups are ordered by their text, NULL first; rows within one by their key, NULL first, then by
    digest. Repeated rows have a leaf each. Without rows, nothing is returned.
    """
    spark = rows.sparkSession
    # NULL before any text, also before an empty one
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    changed = F.lit(None).cast("string") if now is None else F.nullif(now, digest)
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), digest.alias("digest"), changed.alias("changed"))
    leaves = _in_order(leaves, "tree", "key", "digest")
    own = _levels(leaves)
    # The groups' roots are the leaves of one more tree.
    groups = own[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    groups = store_parquet(_in_order(groups, "tree", "group"), fresh_dir(spark, "group-roots"))
    above = _levels(groups)
    root = above[-1].select("digest").scalar()
    ways = above[-1].withColumns({"sides": F.lit(""), "siblings": F.lit("")})
    for nodes in reversed(above[:-1]):
        ways = _with_ways(nodes.select("tree", "place", "size", "digest"), ways)
    ways = (
        groups.select("place", "group")
        .join(ways.select("place", "digest", "sides", "siblings"), "place")
        .select(F.col("group").alias("tree"), F.lit(0).alias("place"), F.col("digest").alias("subroot"), "sides", "siblings")
    )
    subroots = ways.select("tree", "subroot")
    for nodes in reversed(own[1:-1]):
        ways = _with_ways(nodes, ways)
    tops = ways.select("tree", "place", "sides", "siblings").join(subroots, "tree").withColumn("root", root)

    def finish(own: pd.DataFrame, tops: pd.DataFrame) -> pd.DataFrame:
        own, top = own.sort_values("place"), tops.iloc[0]
        ways = _ways(own, tops)
        now = own["changed"].fillna(own["digest"])
        folded = [fold(digest, way) for digest, way in zip(now, ways, strict=True)]
        return pd.DataFrame(
            {
                "key": own["key"].tolist(),
                "leaf": own["digest"].tolist(),
                "subroot": top["subroot"],
                "root": top["root"],
                "proof_sha256": [_hash(siblings) for _, siblings in ways],
                "folded_root": folded,
                "verified": [found == top["root"] for found in folded],
            }
        )

    # Keys travel as text: pandas would make whole numbers with NULL among them inexact.
    schema = "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    found = _by_superblock(leaves.withColumn("key", F.col("key").cast("string")), tops).applyInPandas(finish, schema)
    return found.withColumn("key", F.col("key").cast(leaves.schema["key"].dataType)).withColumnRenamed("key", key)
