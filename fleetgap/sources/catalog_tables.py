"""Named tables in the session catalog.

External tables name existing files so SQL users can scan them by name;
managed snapshots copy a frame into a table the catalog owns. Both work on
Spark's built-in catalog; no Hive metastore is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetgap.sources.storage import fresh_dir


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Declare a named table over files and return it, scanned by name.

    Partition columns belong to ``schema``; existing partition folders are
    discovered right away, since a partitioned table lists none until then.
    An existing external table of that name is redeclared (dropping it
    removes only its metadata); any other existing table is left alone and
    an error is raised.
    """
    if spark.catalog.tableExists(name):
        existing = spark.catalog.getTable(name)
        if existing.tableType != "EXTERNAL":
            raise ValueError(f"{name} exists as a {existing.tableType} table; choose another name")
        spark.sql(f"DROP TABLE {name}")
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(
        f"CREATE TABLE {name} ({_ddl(schema)}) USING {fmt}{opts}{parts} LOCATION '{path}'"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def snapshot_database(spark: SparkSession, name: str) -> str:
    """A database for managed snapshot tables, created on first use.

    A new database gets its own new folder under the shared checkpoint
    folder, so files left by an earlier session can never collide with its
    managed tables.
    """
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{fresh_dir(spark, name)}'")
    return name


def snapshot_table(
    df: DataFrame, name: str, mode: str = "overwrite", database: str | None = None
) -> DataFrame:
    """Copy a frame into a managed table; by default a rerun replaces it."""
    qualified = f"{database}.{name}" if database else name
    df.write.mode(mode).saveAsTable(qualified)
    return df.sparkSession.table(qualified)


def query_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over frames registered as temporary views under the given names."""
    for view, df in frames.items():
        df.createOrReplaceTempView(view)
    return spark.sql(sql)
