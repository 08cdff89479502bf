"""Jobs that store what they compute: extracts, exports, ingests and state.

Output folders are new paths under the shared checkpoint folder unless the
caller names one. Each job returns what it stored, read back from storage,
so the returned frame depends on the written files rather than on the scans
that produced them, and rerunning a job never appends twice:

* per-day jobs replace the whole folder of one day and no other;
* the last-seen table is rewritten as a new version per merged day, and a
  day counts as merged only once its version is committed, so a restart
  resumes at the first unmerged day;
* managed tables are replaced, never appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgap.functions.keys import icao_problem, is_valid_icao
from fleetgap.operators import fleet as FL
from fleetgap.operators import reports as R
from fleetgap.operators.sightings import distinct_airframes, good_sightings
from fleetgap.operators.snapshots import sorted_entries
from fleetgap.schemas import SIGHTING_COLUMNS, SIGHTING_TABLE_SCHEMA
from fleetgap.sources import csv as CSV
from fleetgap.sources.catalog_tables import external_table, snapshot_database, snapshot_table
from fleetgap.sources.storage import fresh_dir, read_status, read_stored, store_in_folders, store_parquet
from fleetgap.sources.tables import FleetTables


def sighting_extract(sightings: DataFrame) -> DataFrame:
    """Distinct airframes (icao, type, op_icao) of reliable reports."""
    return distinct_airframes(good_sightings(sightings))


def build_sighting_extract(spark: SparkSession, folder: str, dst: str | None = None) -> DataFrame:
    """Reduce the feed to its distinct reliable airframes, stored as headerless CSV."""
    dst = dst or fresh_dir(spark, "sighting-extract")
    CSV.write_extract_csv(sighting_extract(FleetTables(spark, folder).sightings), dst)
    return CSV.read_sighting_extract(spark, dst)


def extract_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the airframe extract as headerless CSV and read it back unchanged."""
    return build_sighting_extract(spark, folder, fresh_dir(spark, "extract-round-trip"))


_UNSEEN_OPERATED_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType(), True)
        for c in ["n_number", "mfr_mdl_code", "mode_s_code_hex", "type_aircraft", "uniquecarrier", "tailnum"]
    ]
)


def export_unseen_operated_csv(spark: SparkSession, folder: str, dst: str | None = None) -> DataFrame:
    """Export unseen aircraft with their latest carrier as CSV with a header."""
    t = FleetTables(spark, folder)
    dst = dst or fresh_dir(spark, "unseen-operated")
    stage3 = FL.unseen_with_operator(t.registry, good_sightings(t.sightings), t.flights)
    CSV.write_report_csv(stage3, dst)
    return CSV.read_report_back(spark, dst, _UNSEEN_OPERATED_SCHEMA)


def snapshot_source_tables(
    spark: SparkSession, folder: str, suffix: str = "_copy", database: str = "fleetgap_snapshots"
) -> DataFrame:
    """Copy registry, catalog, carriers and the extract into managed tables.

    The tables live in ``database``; a rerun replaces them. The session also finds
    them by their names alone, whatever its current database. Returns each table's
    name and row count, counted from the managed copy.
    """
    t = FleetTables(spark, folder)
    snapshot_database(spark, database)
    copies = {
        f"registry{suffix}": t.registry,
        f"catalog{suffix}": t.aircraft_catalog,
        f"carriers{suffix}": t.carriers,
        f"extract{suffix}": sighting_extract(t.sightings),
    }
    counts = None
    for name, df in copies.items():
        stored = snapshot_table(df, name, mode="overwrite", database=database)
        stored.createOrReplaceTempView(name)
        row = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts


def _feed_days(sightings: DataFrame) -> list[str]:
    """The feed days present, ascending: a short list, one entry per day."""
    return [r["date"] for r in sightings.select("date").distinct().orderBy("date").collect()]


def ingest_sighting_day(sightings: DataFrame, day: str, dst: str) -> None:
    """Validate one feed day and store it, replacing that day only.

    Rows land under ``dst/date=<day>``, in ``status=valid`` or (with the reason)
    ``status=quarantine``. A rerun replaces the day's folder as a whole, so no old
    quarantine stays behind when a corrected day has none.
    """
    rows = sightings.filter(F.col("date") == F.lit(day)).select(*SIGHTING_COLUMNS).drop("date")
    problem = icao_problem("icao")
    marked = rows.withColumn("reason", problem).withColumn(
        "status", F.when(is_valid_icao("icao"), F.lit("valid")).otherwise(F.lit("quarantine"))
    )
    store_in_folders(marked, f"{dst}/date={day}", ["status"], mode="overwrite", partitionOverwriteMode="static")


def stored_valid_sightings(spark: SparkSession, dst: str) -> DataFrame:
    """The valid reports stored by ``ingest_sighting_day``, unchanged."""
    return read_status(spark, dst, SIGHTING_TABLE_SCHEMA, "valid")


def stored_quarantine(spark: SparkSession, dst: str) -> DataFrame:
    """The quarantined reports stored by ``ingest_sighting_day``, with reasons."""
    schema = T.StructType(
        SIGHTING_TABLE_SCHEMA.fields[:-1]
        + [T.StructField("reason", T.StringType(), True), SIGHTING_TABLE_SCHEMA.fields[-1]]
    )
    return read_status(spark, dst, schema, "quarantine")


def _by_day(sightings: DataFrame, *columns: str) -> DataFrame:
    """The feed stored once in day folders, so that work on one day reads that day only."""
    spark, path = sightings.sparkSession, fresh_dir(sightings.sparkSession, "feed-by-day")
    chosen = sightings.select(*columns, "date")
    store_in_folders(chosen, path, ["date"])
    return read_stored(spark, path, chosen.schema)


def ingest_daily_sightings(spark: SparkSession, folder: str, dst: str | None = None) -> DataFrame:
    """Validate and store the feed one day at a time; returns the stored valid rows."""
    sightings = _by_day(FleetTables(spark, folder).sightings, *SIGHTING_COLUMNS[:-1])
    dst = dst or fresh_dir(spark, "daily-sightings")
    for day in _feed_days(sightings):
        ingest_sighting_day(sightings, day, dst)
    return stored_valid_sightings(spark, dst)


_LAST_SEEN_COLUMNS = ["icao", "first_date", "last_date", "days_seen", "reports"]


def _merged_days(spark: SparkSession, state_dir: str) -> list[str]:
    schema = T.StructType().add("merged", T.IntegerType()).add("day", T.StringType())
    log = read_stored(spark, f"{state_dir}/merged", schema)
    return sorted(r["day"] for r in log.select("day").distinct().collect())


def merge_last_seen_day(spark: SparkSession, sightings: DataFrame, day: str, state_dir: str) -> None:
    """Merge one feed day into the last-seen table and record the day as merged.

    The new version is written first and the day recorded after it, so a
    stop between the two leaves the day unmerged and a rerun rewrites the
    same version.
    """
    merged = _merged_days(spark, state_dir)
    if day in merged:
        return
    if merged and day < merged[-1]:
        raise ValueError(f"day {day} comes before the last merged day {merged[-1]}")
    day_counts = (
        good_sightings(sightings)
        .filter((F.col("date") == F.lit(day)) & F.col("icao").isNotNull())
        .groupBy("icao")
        .agg(F.count(F.lit(1)).alias("_reports"))
    )
    if merged:
        old = spark.read.parquet(f"{state_dir}/state/after={merged[-1]}")
        joined = old.join(day_counts, "icao", "full_outer")
        seen_today = F.col("_reports").isNotNull()
        new = joined.select(
            "icao",
            F.coalesce("first_date", F.lit(day)).alias("first_date"),
            F.when(seen_today, F.lit(day)).otherwise(F.col("last_date")).alias("last_date"),
            (F.coalesce("days_seen", F.lit(0)) + F.when(seen_today, 1).otherwise(0))
            .cast("int")
            .alias("days_seen"),
            (F.coalesce("reports", F.lit(0)) + F.coalesce("_reports", F.lit(0)))
            .cast("bigint")
            .alias("reports"),
        )
    else:
        new = day_counts.select(
            "icao",
            F.lit(day).alias("first_date"),
            F.lit(day).alias("last_date"),
            F.lit(1).cast("int").alias("days_seen"),
            F.col("_reports").cast("bigint").alias("reports"),
        )
    new.write.mode("overwrite").parquet(f"{state_dir}/state/after={day}")
    record = spark.range(1).select(F.lit(1).alias("merged"))
    record.write.mode("overwrite").parquet(f"{state_dir}/merged/day={day}")


def last_seen_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current version of the last-seen table."""
    merged = _merged_days(spark, state_dir)
    if not merged:
        raise ValueError(f"no day merged into {state_dir} yet")
    return spark.read.parquet(f"{state_dir}/state/after={merged[-1]}").select(*_LAST_SEEN_COLUMNS)


def daily_last_seen_upsert(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """First and last reliable sighting of each address, merged day by day."""
    sightings = _by_day(FleetTables(spark, folder).sightings, "icao", "bad")
    state_dir = state_dir or fresh_dir(spark, "last-seen")
    for day in _feed_days(sightings):
        merge_last_seen_day(spark, sightings, day, state_dir)
    return last_seen_table(spark, state_dir)


_FLAT_COLUMNS = ["date", "stm", "id", "icao", "bad", "type", "op_icao", "reg", "pos_time"]

FLAT_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("stm", T.LongType(), True),
        T.StructField("id", T.LongType(), True),
        T.StructField("icao", T.StringType(), True),
        T.StructField("bad", T.BooleanType(), True),
        T.StructField("type", T.StringType(), True),
        T.StructField("op_icao", T.StringType(), True),
        T.StructField("reg", T.StringType(), True),
        T.StructField("pos_time", T.TimestampNTZType(), True),
        T.StructField("date", T.StringType(), True),
    ]
)


def flatten_feed_snapshots(spark: SparkSession, folder: str, dst: str | None = None) -> DataFrame:
    """One report per parsable aircraft entry of the raw responses, stored by day.

    The responses are read once: every entry is written under
    ``dst/status=report`` or, when it is not a JSON object,
    ``dst/status=quarantine`` with its snapshot's date and stm and the raw
    text, both partitioned by date.
    """
    snapshots = FleetTables(spark, folder).feed_snapshots
    dst = dst or fresh_dir(spark, "flat-feed")
    store_in_folders(sorted_entries(snapshots), dst, ["status", "date"])
    return flattened_reports(spark, dst)


def flattened_reports(spark: SparkSession, dst: str) -> DataFrame:
    """The parsed reports stored by ``flatten_feed_snapshots``."""
    return read_status(spark, dst, FLAT_REPORT_SCHEMA, "report").select(*_FLAT_COLUMNS)


def quarantined_feed_entries(spark: SparkSession, dst: str) -> DataFrame:
    """The unparsable entries stored by ``flatten_feed_snapshots``, with raw text."""
    schema = T.StructType(
        [
            T.StructField("stm", T.LongType(), True),
            T.StructField("raw", T.StringType(), True),
            T.StructField("reason", T.StringType(), True),
            T.StructField("date", T.StringType(), True),
        ]
    )
    return read_status(spark, dst, schema, "quarantine").select("date", "stm", "raw", "reason")


def _report_schema(*keys: str) -> T.StructType:
    return T.StructType(
        [T.StructField(k, T.StringType(), True) for k in keys]
        + [T.StructField("cnt", T.LongType(), True)]
    )


_REPORT_SCHEMAS = {
    "by_type": _report_schema("type_aircraft"),
    "by_prefix": _report_schema("short_code"),
    "by_model": _report_schema("model"),
    "by_model_airline": _report_schema("model", "unique_carrier_name"),
}


def unseen_fleet_reports(spark: SparkSession, folder: str, dst: str | None = None) -> DataFrame:
    """Run the unseen-airline analysis once and hand off its four reports as CSV.

    Stages 3 and 4 are stored as Parquet and every report reads the stored
    stage, so the feed and flight scans run once for all four reports.
    Returns one row per report: rows read back and the sum of their counts.
    """
    t = FleetTables(spark, folder)
    dst = dst or fresh_dir(spark, "fleet-reports")
    stage3 = store_parquet(
        FL.unseen_with_operator(t.registry, good_sightings(t.sightings), t.flights), f"{dst}/stage3"
    )
    stage4 = store_parquet(
        FL.unseen_airline_fleet_from_stage3(stage3, t.carriers, t.aircraft_catalog), f"{dst}/stage4"
    )
    model_counts = R.count_by_model(stage4)
    reports = {
        "by_type": R.count_by_aircraft_type(stage3),
        "by_prefix": R.count_by_code_prefix(stage3),
        "by_model": model_counts,
        "by_model_airline": R.count_by_top_model_airline(stage4),
    }
    summary = None
    for name, df in reports.items():
        CSV.write_report_csv(df, f"{dst}/{name}")
        back = CSV.read_report_back(spark, f"{dst}/{name}", _REPORT_SCHEMAS[name])
        row = back.agg(
            F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("total")
        ).select(F.lit(name).alias("report"), "rows", "total")
        summary = row if summary is None else summary.unionByName(row)
    return summary


def ingest_registry_release(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Land one registry release from its CSV folders as three Parquet tables.

    ``src`` holds ``registry``, ``deregistered`` and ``aircraft_catalog``
    folders of release-dialect CSV; ``dst`` must not hold those tables yet.
    Returns each table's stored row count.
    """
    readers = {
        "registry": CSV.read_registry,
        "deregistered": CSV.read_deregistered,
        "aircraft_catalog": CSV.read_aircraft_catalog,
    }
    counts = None
    for name, reader in readers.items():
        stored = store_parquet(reader(spark, f"{src}/{name}"), f"{dst}/{name}.parquet")
        row = stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts


def register_feed_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Name a day-partitioned folder of reports as a table; count reports per day by name.

    Every existing day folder is discovered; ``date`` stays text.
    """
    external_table(spark, name, path, SIGHTING_TABLE_SCHEMA, fmt="parquet", partition_by=["date"])
    return spark.sql(f"SELECT date, count(*) AS reports FROM {name} GROUP BY date")


def read_model_airline_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a hand-off model-by-airline CSV by its header: plane, airline, count."""
    return CSV.read_header_csv(spark, path, types={"count": "int"})
