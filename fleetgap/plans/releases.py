"""The registry's history: every version of a registration, kept as releases arrive.

A history is a folder with three parts. ``current/release=<date>`` holds all
registrations after that release, ``ended/release=<date>`` the versions that it
replaced or dropped. ``applied/release=<date>`` records that a release is complete. Each
release writes its own folders from the ones before it, so applying it again, after a stop or
by mistake, gives the same history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgap.schemas import REGISTRY_SCHEMA
from fleetgap.sources.storage import read_stored

VERSION_SCHEMA = T.StructType([*REGISTRY_SCHEMA.fields, T.StructField("valid_from", T.DateType(), True)])
_ENDED_SCHEMA = T.StructType([*VERSION_SCHEMA.fields, T.StructField("valid_to", T.DateType(), True)])


def _releases(spark: SparkSession, history: str) -> list[str]:
    """Dates of the releases applied so far: a short list, one entry per release."""
    schema = T.StructType([T.StructField("applied", T.IntegerType()), T.StructField("release", T.StringType())])
    rows = read_stored(spark, f"{history}/applied", schema).select("release").distinct().collect()
    return sorted(r.release for r in rows)


def apply_registry_release(spark: SparkSession, release: DataFrame, date: str, history: str) -> None:
    """Bring the history up to a release of the registry, given as its whole table.

    Releases come in order of their dates (YYYY-MM-DD); the latest may come again. A
    number occurs once in a release. An empty release ends all versions.
    """
    applied = _releases(spark, history)
    if applied and date < applied[-1]:
        raise ValueError(f"release {date} comes before the last applied release {applied[-1]}")
    before = [d for d in applied if d < date]
    new = release.select(*REGISTRY_SCHEMA.names)
    day = F.lit(date).cast("date")
    if before:
        old = spark.read.schema(VERSION_SCHEMA).parquet(f"{history}/current/release={before[-1]}")
        same = F.struct(*(old[c] for c in REGISTRY_SCHEMA.names)).eqNullSafe(F.struct(*(new[c] for c in REGISTRY_SCHEMA.names)))
        joined = old.join(new, old["n_number"] == new["n_number"], "full_outer")
        ended = joined.filter(old["n_number"].isNotNull() & ~same).select(*(old[c] for c in VERSION_SCHEMA.names))
        ended.withColumn("valid_to", day).write.mode("overwrite").parquet(f"{history}/ended/release={date}")
        current = joined.filter(new["n_number"].isNotNull()).select(
            *(new[c] for c in REGISTRY_SCHEMA.names), F.when(same, old["valid_from"]).otherwise(day).alias("valid_from")
        )
    else:
        current = new.withColumn("valid_from", day)
    current.write.mode("overwrite").parquet(f"{history}/current/release={date}")
    record = spark.range(1).select(F.lit(1).alias("applied"))
    record.write.mode("overwrite").parquet(f"{history}/applied/release={date}")


def registry_history(spark: SparkSession, history: str) -> DataFrame:
    """Every version with all its columns; ``valid_to`` is NULL for current ones."""
    applied = _releases(spark, history)
    if not applied:
        return spark.createDataFrame([], _ENDED_SCHEMA)
    current = spark.read.schema(VERSION_SCHEMA).parquet(f"{history}/current/release={applied[-1]}")
    marked = T.StructType([*_ENDED_SCHEMA.fields, T.StructField("release", T.StringType())])
    # A release that was stopped before it was complete does not count yet.
    ended = read_stored(spark, f"{history}/ended", marked).filter(F.col("release") <= applied[-1]).drop("release")
    return current.withColumn("valid_to", F.lit(None).cast("date")).unionByName(ended)
