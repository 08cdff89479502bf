"""Session settings the jobs are designed for.

The jobs rely on adaptive execution: broadcast joins chosen from measured
sizes (with sort-merge joins beyond the threshold), skewed join partitions
split at run time, and shuffle partitions coalesced to the advisory size.
Settings already present in the session (from spark-defaults or the
submitting command) are kept.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for large inputs: adaptive execution with skew splitting, input
# splits and shuffle partitions of about 256 MB, and a broadcast threshold
# that dimension tables (carriers, catalog, top-k lists) stay under.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}


# Jobs read a few columns and combine rows by key before they shuffle: of the input's
# bytes, about one in so many is shuffled.
INPUT_PER_SHUFFLED = 100


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> int:
    """Initial shuffle partitions of about ``partition_bytes`` for what is shuffled of the input.

    Sized by the whole input, large feeds would give every small shuffle more
    partitions than Spark's driver can keep track of. Adaptive execution merges small
    partitions and splits those of skewed joins.
    """
    return max(200, -(-input_bytes // INPUT_PER_SHUFFLED // partition_bytes))


def cluster_session(app_name: str, input_bytes: int | None = None) -> SparkSession:
    """A session with the settings above, unless the session already sets them."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    submitted = spark.sparkContext.getConf()
    for key, value in CLUSTER_SETTINGS.items():
        if not submitted.contains(key):
            spark.conf.set(key, value)
    if input_bytes is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))
    return spark
