"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Stored stages, exports and stream checkpoints must survive the loss of any
executor, so they live under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system path), never on a machine's
local disk. In local mode the local disk is the whole cluster, so a folder is
created there if the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of this session, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetgap-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(HDFS, S3, ...) so stored stages survive executor loss"
    )


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/fleetgap/{label}-{uuid.uuid4().hex[:12]}"


def store_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a stage as Parquet and return it read back, cutting its lineage.

    Reports that share a stage read the stored copy, so the stage runs once
    and a lost executor re-reads files instead of recomputing the scans.
    """
    spark = df.sparkSession
    df.write.mode(mode).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A setting for the jobs run inside, unless the session has chosen one itself."""
    chosen = key in spark.conf.getAll
    if not chosen:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if not chosen:
            spark.conf.unset(key)


# Folders that a task writes at once. Rows for further ones are sorted by folder first.
OPEN_FOLDERS = 32


def store_in_folders(
    df: DataFrame, path: str, by: list[str], fmt: str = "parquet", mode: str = "errorifexists", **options: str
) -> None:
    """Write rows into one folder per value of the ``by`` columns.

    By default, Spark sorts all rows of a task by folder, to write one file after the other,
    and holds them in memory for it. Here a task keeps a file open for each folder instead.
    """
    with session_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FOLDERS)):
        df.write.mode(mode).options(**options).partitionBy(*by).format(fmt).save(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet files of a folder, or no rows if nothing has been stored there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_status(spark: SparkSession, path: str, schema: T.StructType, status: str) -> DataFrame:
    """The rows stored under ``status=...`` partitions of a folder; none if it has no such rows."""
    marked = T.StructType([*schema.fields, T.StructField("status", T.StringType(), True)])
    return read_stored(spark, path, marked).filter(F.col("status") == status).select(*schema.names)


def remove_stage(spark: SparkSession, path: str) -> None:
    """Delete a stage that the calling job wrote to a fresh folder and no longer reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
