"""Operators over transponder reports.

The feed is the largest table and one address may carry a large share of all
reports. Every operator here reduces the feed by a grouping whose partial
(map-side) aggregation collapses a hot address before the shuffle, so no task
receives more than one row per key and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgap.functions.keys import is_good_report

# Feed fields the analysis keeps from a report.
SIGHTING_FIELD_COLUMNS = [
    "id", "icao", "bad", "reg", "call", "call_sus", "type", "mdl", "cnum", "op",
    "op_icao", "sqk", "species", "mil", "cou", "trt", "year",
]


def good_sightings(sightings: DataFrame) -> DataFrame:
    """Reports the feed did not flag as unreliable (a NULL flag is dropped)."""
    return sightings.filter(is_good_report("bad"))


def sighting_fields(sightings: DataFrame) -> DataFrame:
    """The listed feed fields of each report."""
    return sightings.select(*SIGHTING_FIELD_COLUMNS)


def distinct_addresses(sightings: DataFrame, key: str = "icao") -> DataFrame:
    """One row per distinct address value, exact text; NULL gives one row."""
    return sightings.select(key).distinct()


def distinct_airframes(sightings: DataFrame) -> DataFrame:
    """Distinct (address, type, operator) triples; an address may repeat."""
    return sightings.select("icao", "type", "op_icao").distinct()


def count_by_type_operator(airframes: DataFrame) -> DataFrame:
    """Airframes per (type, operator), largest first, ties by keys, NULL last."""
    return (
        airframes.groupBy("type", "op_icao")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc_nulls_last("type"), F.asc_nulls_last("op_icao"))
    )


def feed_quality_by_operator(sightings: DataFrame) -> DataFrame:
    """Per operator code: reports, unreliable reports, their share, distinct addresses.

    NULL operator codes form a group of their own. The distinct count is
    exact; partial aggregation on (operator, address) absorbs a hot address.
    """
    per_address = sightings.groupBy("op_icao", "icao").agg(
        F.count(F.lit(1)).alias("_reports"),
        F.sum(F.when(F.col("bad") == F.lit(True), 1).otherwise(0)).alias("_bad"),
    )
    return (
        per_address.groupBy("op_icao")
        .agg(
            F.sum("_reports").cast("bigint").alias("reports"),
            F.sum("_bad").cast("bigint").alias("bad_reports"),
            F.count("icao").alias("addresses"),
        )
        .withColumn("bad_share", F.col("bad_reports").cast("double") / F.col("reports").cast("double"))
    )
