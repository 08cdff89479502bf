"""Stored input tables: one Parquet folder or file per dataset.

Jobs take the folder that holds the tables and read each by name with its
declared schema, so Spark prunes columns and pushes filters into the
Parquet scan and runs no schema-discovery job over the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgap.schemas import FLIGHT_SCHEMA, TABLE_SCHEMAS

TABLE_NAMES = [
    "registry",
    "deregistered",
    "aircraft_catalog",
    "carriers",
    "sightings",
    "feed_snapshots",
    "flights",
    "receiver_log",
    "carrier_designators",
]

# Tables with one part per feed day, named by the column ``date``.
FEED_TABLES = ("sightings", "feed_snapshots")


@dataclass(frozen=True)
class Source:
    """Where jobs find their tables, if not simply in a folder.

    With ``database`` they are read from the session's catalog by name, else from
    Parquet in ``folder``. ``days`` limits the feed to these days; where it is
    stored by day, the others are not read.
    """

    folder: str = ""
    database: str | None = None
    days: tuple[str, ...] | None = None


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, declared: bool = True) -> DataFrame:
    """Read one stored table of the folder.

    With ``declared`` the table's declared schema is used; otherwise the
    schema is taken from the files.
    """
    reader = spark.read.schema(TABLE_SCHEMAS[name]) if declared and name in TABLE_SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read flight history stored as Parquet."""
    return spark.read.schema(FLIGHT_SCHEMA).parquet(path)


class FleetTables:
    """Lazy access to the stored tables of a folder or other source, by attribute name."""

    def __init__(self, spark: SparkSession, source: str | Source, declared: bool = True):
        self.spark = spark
        self.source = Source(source) if isinstance(source, str) else source
        self.declared = declared

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise AttributeError(name)
        source = self.source
        if source.database:
            table = self.spark.table(f"{source.database}.{name}")
        else:
            table = read_table(self.spark, source.folder, name, self.declared)
        if source.days is not None and name in FEED_TABLES:
            table = table.filter(F.col("date").isin(list(source.days)))
        return table
