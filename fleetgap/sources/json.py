"""JSON feed readers.

The feed spells its keys in mixed case (``Icao``, ``OpIcao``, ``PosTime``) and
JSON key matching is case-sensitive: a schema field named ``icao`` would read
every ``Icao`` as NULL without an error, and an anti join would then report
every aircraft as unseen. Readers therefore declare the source spellings and
rename right after the scan. Day folders (``date=YYYY-MM-DD``) are read as a
text partition column, so a filter on the day prunes whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgap.operators.snapshots import epoch_millis_to_wall_clock
from fleetgap.schemas import SIGHTING_FIELDS, SIGHTING_JSON_SCHEMA, SNAPSHOT_FIELDS, SNAPSHOT_JSON_SCHEMA


def read_sightings(spark: SparkSession, paths, with_date: bool = True) -> DataFrame:
    """Flat transponder reports from JSON lines, one folder per feed day.

    ``paths`` is a folder of ``date=...`` day folders, or one or more of these. PosTime (epoch milliseconds) becomes the wall-clock UTC
    ``pos_time``; ``date`` is the day folder's name, as text.
    """
    schema = SIGHTING_JSON_SCHEMA
    if with_date:
        schema = T.StructType(schema.fields + [T.StructField("date", T.StringType(), True)])
    first = paths if isinstance(paths, str) else paths[0]
    raw = spark.read.schema(schema).option("basePath", first.split("/date=")[0]).json(paths)
    cols = []
    for src, name, _ in SIGHTING_FIELDS:
        value = F.col(src)
        if name == "pos_time":
            value = epoch_millis_to_wall_clock(value)
        cols.append(value.alias(name))
    if with_date:
        cols.append(F.col("date"))
    return raw.select(*cols)


def read_feed_snapshots(spark: SparkSession, path: str, dates: list[str] | None = None) -> DataFrame:
    """Raw feed responses of the chosen days, aircraft entries kept as JSON text.

    The day filter is on the partition column, so other day folders are
    never listed or read.
    """
    raw = spark.read.schema(SNAPSHOT_JSON_SCHEMA).json(path)
    if dates is not None:
        raw = raw.filter(F.col("date").isin(list(dates)))
    return raw.select(*[F.col(src).alias(name) for src, name, _ in SNAPSHOT_FIELDS], "date")
