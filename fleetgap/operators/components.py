"""Connected components of links between nodes, by alternating stars.

Each round first links every larger neighbour of a node to the smallest one
(the large star), then the node and its smaller neighbours to the smallest (the
small star). Components keep their nodes and links never grow in number; rounds
grow with the logarithm of the longest chain, so there is no limit on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgap.sources.storage import fresh_dir, remove_stage, store_parquet


def _star_round(links: DataFrame) -> DataFrame:
    """One large and one small star; links are (node, low) with low < node."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    lowest = both.groupBy("node").agg(F.min("low").alias("least"))
    large = (
        both.join(lowest, "node")
        .filter(F.col("low") > F.col("node"))
        .select(F.col("low").alias("node"), F.least("node", "least").alias("low"))
    )
    lowest = large.groupBy("node").agg(F.min("low").alias("least"))
    others = (
        large.join(lowest, "node")
        .filter(F.col("low") != F.col("least"))
        .select(F.col("low").alias("node"), F.col("least").alias("low"))
    )
    return lowest.select("node", F.col("least").alias("low")).unionByName(others).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for each linked node but the smallest of its component.

    ``links`` has two columns of one orderable type; their order, repeated
    links and links of a node to itself do not matter, links with a NULL are
    ignored. The label is the smallest node of the component. Every round is
    stored and read back, so a lost executor costs one round.
    """
    spark = links.sparkSession
    folder = fresh_dir(spark, "components")
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"), (a != b).alias("differ"))
    links = links.filter("differ").select("node", "low").distinct()

    def stored(frame: DataFrame, number: int) -> tuple[DataFrame, tuple]:
        frame = store_parquet(frame, f"{folder}/round-{number}")
        mark = frame.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        return frame, tuple(mark)

    number = 0
    links, mark = stored(links, number)
    while mark[0]:
        moved, new_mark = stored(_star_round(links), number + 1)
        remove_stage(spark, f"{folder}/round-{number}")
        links, number = moved, number + 1
        if new_mark == mark:
            break
        mark = new_mark
    return links.select("node", F.col("low").alias("label"))
