"""Identity groups over long chains and address checks, on rows made up for the tests."""

from __future__ import annotations

from fleetgap.functions.keys import is_valid_icao
from fleetgap.operators.identity import connected_numbers


def test_long_chain_of_numbers_is_one_group(spark):
    chain = [f"{n:05d}" for n in (0, *range(1000, 0, -1))]
    edges = [(number, f"A{i + step}") for i, number in enumerate(chain) for step in (0, 1)]
    numbers = spark.createDataFrame([(n,) for n in chain], "number string")
    groups = connected_numbers(numbers, spark.createDataFrame(edges, "number string, address string"))
    assert [tuple(r) for r in groups.select("group_id").distinct().collect()] == [("00000",)]


def test_address_with_a_line_break_is_not_valid(spark):
    rows = spark.createDataFrame([("A00001",), ("A00001\n",)], "icao string")
    assert [r.ok for r in rows.select(is_valid_icao("icao").alias("ok")).collect()] == [True, False]
