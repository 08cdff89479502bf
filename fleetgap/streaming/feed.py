"""Structured Streaming jobs over the transponder feed and the receiver log.

Every job reads a folder of arriving files as a stream and writes through a
checkpointed sink, so a stopped job restarts from its checkpoint without
losing or repeating rows:

* ``foreachBatch`` writes go to folders (or partitions) named after the
  batch id and are written with overwrite, so a batch replayed after a
  failure replaces its own output and nothing else: exactly-once output.

Deduplicating streams keep, as state, the batch in which each key came first, and
write a key in that batch alone: no batch reads what earlier ones wrote. Keys are
combined before they are shuffled, so no task receives a hot address's rows. The
per-day counter keeps one number per day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetgap.functions.keys import icao_problem, is_valid_icao, right_trimmed_address
from fleetgap.operators.coverage import unseen_aircraft
from fleetgap.operators.sightings import good_sightings
from fleetgap.sources.storage import read_status, store_in_folders


@dataclass
class StreamRun:
    """Where a streaming job keeps its progress and output."""

    checkpoint: str
    output: str
    available_now: bool = True
    processing_time: str | None = None

    def start(self, writer) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.available_now:
            writer = writer.trigger(availableNow=True)
        elif self.processing_time:
            writer = writer.trigger(processingTime=self.processing_time)
        return writer.start()


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the files arriving in a folder, oldest first.

    A batch takes all files that have arrived, or ``max_files_per_trigger`` at most.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def event_instant(c: str | Column) -> Column:
    """A UTC wall-clock timestamp as an instant, whatever the session zone."""
    col = F.col(c) if isinstance(c, str) else c
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, col))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_path(output: str, batch_id: int) -> str:
    return f"{output}/batch={batch_id}"


def read_batches(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """Everything the batch-keyed writers below have stored, without the batch column."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType(), True)])
    return spark.read.schema(full).parquet(output).drop("batch")


def keep_new_keys(reports: DataFrame, run: StreamRun, keys: list[str], schema: T.StructType, then=None) -> StreamingQuery:
    """Write each distinct key once, in the first batch that carries it (NULL equals NULL).

    The state of a key is the time of its first batch, which is the same when a batch is
    replayed; it lives in the state store, beside the checkpoint. New keys, optionally
    transformed by ``then``, go to a folder named after the batch, so a replayed batch
    rewrites its own rows. One row per key and task is shuffled at most.
    """
    this_batch = F.current_timestamp()
    timed = reports.select(*keys, this_batch.alias("_batch"))
    known = timed.groupBy(*keys).agg(F.min("_batch").alias("_first_batch"))
    new = known.filter(F.col("_first_batch") == this_batch).select(*keys)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch if then is None else then(batch)
        rows.select(*schema.names).write.mode("overwrite").parquet(_batch_path(run.output, batch_id))

    return run.start(new.writeStream.outputMode("update").foreachBatch(write_batch))


EXTRACT_STREAM_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ("icao", "type", "op_icao")]
)
SEEN_STREAM_SCHEMA = T.StructType([T.StructField("icao", T.StringType(), True)])
IDENTIFIED_STREAM_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ("hexid", "type_aircraft", "name", "n_number")]
)


def stream_sighting_extract(reports: DataFrame, run: StreamRun) -> StreamingQuery:
    """Keep the distinct reliable airframes (icao, type, op_icao), each written once."""
    return keep_new_keys(good_sightings(reports), run, ["icao", "type", "op_icao"], EXTRACT_STREAM_SCHEMA)


def stream_seen_addresses(reports: DataFrame, run: StreamRun) -> StreamingQuery:
    """Keep the distinct addresses of reliable reports, each written once."""
    seen = good_sightings(reports).filter(F.col("icao").isNotNull())
    return keep_new_keys(seen, run, ["icao"], SEEN_STREAM_SCHEMA)


def unseen_registry(registry: DataFrame, seen_addresses: DataFrame) -> DataFrame:
    """Registry rows not yet sighted, given the addresses seen so far."""
    return unseen_aircraft(registry, seen_addresses)


def stream_reports_per_day(reports: DataFrame, run: StreamRun) -> StreamingQuery:
    """Count reliable reports per event day of their position time.

    Each micro-batch writes the updated day counters to a folder named
    after the batch; ``reports_per_day`` keeps, per day, the latest counter. There
    is no watermark: the state is one counter per day, and one report with a time
    in the future must not make the reports of other days late.
    """
    counted = (
        good_sightings(reports)
        .withColumn("_event", event_instant("pos_time"))
        .groupBy(F.window("_event", "1 day"))
        .agg(F.count(F.lit(1)).alias("reports"))
        .select(
            F.date_from_unix_date(
                F.floor(F.unix_micros(F.col("window.start")) / F.lit(86_400_000_000)).cast("int")
            ).alias("event_day"),
            "reports",
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run.output}/batch={batch_id}")

    return run.start(counted.writeStream.outputMode("update").foreachBatch(write_batch))


def reports_per_day(spark: SparkSession, output: str) -> DataFrame:
    """The latest counter of each event day written by ``stream_reports_per_day``."""
    updates = spark.read.schema("event_day date, reports bigint, batch bigint").parquet(output)
    latest = Window.partitionBy("event_day").orderBy(F.desc("batch"))
    return (
        updates.withColumn("_rn", F.row_number().over(latest))
        .filter(F.col("_rn") == 1)
        .select("event_day", "reports")
    )


def stream_feed_validation(reports: DataFrame, run: StreamRun) -> StreamingQuery:
    """Store valid reports by feed day and quarantine the rest with a reason.

    One pass per micro-batch: every row is marked valid or quarantined and
    written under ``status=.../date=.../batch=...`` with dynamic partition
    overwrite, so a replayed batch replaces exactly its own partitions.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        marked = (
            batch.withColumn("reason", icao_problem("icao"))
            .withColumn(
                "status", F.when(is_valid_icao("icao"), F.lit("valid")).otherwise(F.lit("quarantine"))
            )
            .withColumn("batch", F.lit(batch_id).cast("bigint"))
        )
        folders = ["status", "date", "batch"]
        store_in_folders(marked, run.output, folders, mode="overwrite", partitionOverwriteMode="dynamic")

    return run.start(reports.writeStream.foreachBatch(write_batch))


def validated_reports(spark: SparkSession, output: str, schema: T.StructType, status: str = "valid") -> DataFrame:
    """Reports stored by ``stream_feed_validation`` with the given status.

    ``schema`` is the report schema with ``date`` last; quarantined rows
    also carry their ``reason``.
    """
    fields = schema.fields[:-1]
    if status != "valid":
        fields = fields + [T.StructField("reason", T.StringType(), True)]
    full = T.StructType(
        fields + [schema.fields[-1], T.StructField("batch", T.LongType(), True)]
    )
    return read_status(spark, output, full, status).drop("batch")


def stream_receiver_identify(messages: DataFrame, registry: DataFrame, run: StreamRun) -> StreamingQuery:
    """Identify each newly heard receiver address against the static registry.

    Each address is identified in the first batch that carries it, so every
    (address, registration) row is written once.
    """
    reg = registry.select(
        right_trimmed_address("mode_s_code_hex").alias("_address"), "type_aircraft", "name", "n_number"
    ).filter(F.col("_address").isNotNull())

    def identify(new: DataFrame) -> DataFrame:
        return new.join(reg, new["hexid"] == reg["_address"], "left").select(
            "hexid", "type_aircraft", "name", "n_number"
        )

    return keep_new_keys(messages, run, ["hexid"], IDENTIFIED_STREAM_SCHEMA, then=identify)


def run_to_end(query: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for available-now queries to drain their input, raising their errors."""
    for q in query if isinstance(query, list) else [query]:
        _run(q)

