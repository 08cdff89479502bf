"""Airframe identity: registration numbers linked through shared addresses.

A transponder address belongs to an airframe, so numbers (current or
cancelled) that ever carried the same address likely describe one airframe
history. Groups are the connected components of the links between each number
and the smallest number with the same address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgap.functions.keys import clean_address
from fleetgap.operators.components import connected_components


def registration_edges(*tables: DataFrame) -> DataFrame:
    """Distinct (number, address) pairs of registration tables, both trimmed."""
    edges = None
    for t in tables:
        part = t.select(
            F.trim("n_number").alias("number"), clean_address("mode_s_code_hex").alias("address")
        )
        edges = part if edges is None else edges.unionByName(part)
    return edges.filter(F.col("number").isNotNull() & F.col("address").isNotNull()).distinct()


def registration_numbers(*tables: DataFrame) -> DataFrame:
    """Distinct trimmed numbers present in any of the tables."""
    numbers = None
    for t in tables:
        part = t.select(F.trim("n_number").alias("number"))
        numbers = part if numbers is None else numbers.unionByName(part)
    return numbers.filter(F.col("number").isNotNull()).distinct()


def connected_numbers(numbers: DataFrame, edges: DataFrame) -> DataFrame:
    """(n_number, group_id): the smallest number of each connected group."""
    first = edges.groupBy("address").agg(F.min("number").alias("first"))
    groups = connected_components(edges.join(first, "address").select("number", "first"))
    return numbers.join(groups, numbers["number"] == groups["node"], "left").select(
        F.col("number").alias("n_number"), F.coalesce("label", "number").alias("group_id")
    )


def airframe_identity_groups(registry: DataFrame, deregistered: DataFrame) -> DataFrame:
    """Each trimmed number of both tables with its airframe group id."""
    numbers = registration_numbers(registry, deregistered)
    return connected_numbers(numbers, registration_edges(registry, deregistered))
