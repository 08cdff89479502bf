"""Data-quality profiles of the registry, the feed and the flight history.

Every defect here silently changes a report: a lost key makes an aircraft
look unseen, a blank tail drops it. Repeated rows are counted by digests of
128 bits, so that no whole rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgap.functions.keys import REGISTRY_ADDRESS_PATTERN, clean_address, is_valid_icao


def _flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as not holding)."""
    return F.when(cond, 1).otherwise(0)


def _weighted(cond: Column, weight: str = "_n") -> Column:
    return F.sum(F.when(cond, F.col(weight)).otherwise(0)).cast("bigint")


def _count_if(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def _repeats(df: DataFrame) -> Column:
    """Rows less the distinct ones among them, NULL being equal to NULL only.

    A hash skips NULLs, so whether a value is NULL is hashed beside it. Two hashes
    with different starts make 128 bits: equal digests of different rows are not
    to be expected at any number of rows.
    """
    values = [part for c in df.columns for part in (F.col(c), F.col(c).isNull())]
    return F.count("*") - F.count_distinct(*(F.xxhash64(F.lit(start), *values) for start in (1, 2)))


def feed_quality_by_day(sightings: DataFrame) -> DataFrame:
    """Per feed day: volume, flags, unusable and lower-case addresses, late and repeated rows.

    Late rows carry a position time before midnight (wall clock) of their
    feed day.
    """
    valid = is_valid_icao("icao")
    day_start = F.expr("try_cast(date AS DATE)").cast("timestamp_ntz")
    return sightings.groupBy("date").agg(
        F.count("*").alias("reports"),
        _count_if(F.col("bad") == F.lit(True)).alias("bad_true"),
        _count_if(F.col("bad").isNull()).alias("bad_null"),
        _count_if(~valid).alias("invalid_icao"),
        _count_if(valid & F.col("icao").rlike("[a-f]")).alias("lower_icao"),
        _count_if(F.col("pos_time") < day_start).alias("late"),
        _repeats(sightings).alias("repeats"),
    )


def registry_quality_profile(registry: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row of registry defects that hide aircraft or drop them from reports."""
    address = clean_address("mode_s_code_hex")
    row_flags = registry.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(_flag(address.isNull() | (address == F.lit("")))).alias("null_address"),
        F.sum(_flag((address != F.lit("")) & ~address.rlike(REGISTRY_ADDRESS_PATTERN))).alias(
            "invalid_address"
        ),
        F.sum(_flag(F.col("mfr_mdl_code").isNull())).alias("null_code"),
        F.sum(_flag(~F.coalesce(F.col("type_aircraft").isin(*"123456789"), F.lit(False)))).alias(
            "other_type"
        ),
    )
    shared = (
        registry.select(address.alias("address"))
        .filter(F.col("address").isNotNull() & (F.col("address") != F.lit("")))
        .groupBy("address")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(_weighted(F.col("_n") >= 2).alias("shared_address_rows"))
    )
    codes = (
        registry.filter(F.col("mfr_mdl_code").isNotNull())
        .groupBy("mfr_mdl_code")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    known = catalog.select(F.col("code")).distinct()
    unknown = (
        codes.join(known, codes["mfr_mdl_code"] == known["code"], "left_anti")
        .agg(F.sum("_n").alias("unknown_code"))
    )
    parts = row_flags.unionByName(shared, allowMissingColumns=True).unionByName(
        unknown, allowMissingColumns=True
    )
    columns = [
        "rows", "null_address", "invalid_address", "shared_address_rows",
        "null_code", "unknown_code", "other_type",
    ]
    return parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns])


def flight_quality_profile(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per calendar year: missing or unusable tails, missing or unknown carriers, repeats."""
    codes = carriers.select(F.col("unique_carrier").alias("_code")).distinct()
    marked = flights.join(codes, flights["uniquecarrier"] == codes["_code"], "left")
    tail = F.col("tailnum")
    return marked.groupBy(F.year("flightdate").alias("year")).agg(
        F.count("*").alias("rows"),
        _count_if(tail.isNull()).alias("null_tail"),
        _count_if(~tail.rlike("^N[0-9]")).alias("unusable_tail"),
        _count_if(F.col("uniquecarrier").isNull()).alias("null_carrier"),
        _count_if(F.col("uniquecarrier").isNotNull() & F.col("_code").isNull()).alias("unknown_carrier"),
        _repeats(flights).alias("repeats"),
    )
