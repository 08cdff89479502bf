"""Streaming jobs: arrivals in several batches, a restart, and the batch answer."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetgap.operators import coverage as V
from fleetgap.operators.sightings import distinct_airframes, good_sightings
from fleetgap.schemas import SIGHTING_TABLE_SCHEMA
from fleetgap.streaming import feed as ST


def _arrive(df, src, days, parts=2):
    """Append each day's rows in ``parts`` separate files, days in order."""
    split = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(parts))
    for day in days:
        for b in range(parts):
            df.filter((F.col("date") == day) & (split == b)).write.mode("append").parquet(src)


def _two_runs(spark, sightings, scratch, start):
    days = [r.date for r in sightings.select("date").distinct().orderBy("date").collect()]
    src = os.path.join(scratch, "arrivals")
    _arrive(sightings, src, days[:3])
    ST.run_to_end(start(ST.file_stream(spark, src, SIGHTING_TABLE_SCHEMA)))
    _arrive(sightings, src, days[3:])
    ST.run_to_end(start(ST.file_stream(spark, src, SIGHTING_TABLE_SCHEMA)))


def _bag(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stream_extract_and_unseen(spark, small_dir, scratch):
    sightings = spark.read.parquet(os.path.join(small_dir, "sightings.parquet"))
    registry = spark.read.parquet(os.path.join(small_dir, "registry.parquet"))
    extract = ST.StreamRun(os.path.join(scratch, "ck1"), os.path.join(scratch, "extract"))
    seen = ST.StreamRun(os.path.join(scratch, "ck2"), os.path.join(scratch, "seen"))

    def start(stream):
        return [ST.stream_sighting_extract(stream, extract), ST.stream_seen_addresses(stream, seen)]

    _two_runs(spark, sightings, scratch, start)
    stored = ST.read_batches(spark, extract.output, ST.EXTRACT_STREAM_SCHEMA)
    assert _bag(stored) == _bag(distinct_airframes(good_sightings(sightings)))
    unseen = ST.unseen_registry(registry, ST.read_batches(spark, seen.output, ST.SEEN_STREAM_SCHEMA))
    assert _bag(unseen) == _bag(V.unseen_aircraft(registry, good_sightings(sightings)))


def test_stream_reports_per_day_counts_late_rows(spark, small_dir, scratch):
    sightings = spark.read.parquet(os.path.join(small_dir, "sightings.parquet"))
    run = ST.StreamRun(os.path.join(scratch, "ck"), os.path.join(scratch, "per_day"))
    _two_runs(spark, sightings, scratch, lambda s: ST.stream_reports_per_day(s, run))
    expected = (
        good_sightings(sightings)
        .groupBy(F.to_date("pos_time").alias("event_day"))
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    assert _bag(ST.reports_per_day(spark, run.output)) == _bag(expected)


def test_stream_validation_is_exactly_once(spark, small_dir, scratch):
    sightings = spark.read.parquet(os.path.join(small_dir, "sightings.parquet"))
    run = ST.StreamRun(os.path.join(scratch, "ck"), os.path.join(scratch, "validated"))
    _two_runs(spark, sightings, scratch, lambda s: ST.stream_feed_validation(s, run))
    stored = ST.validated_reports(spark, run.output, SIGHTING_TABLE_SCHEMA)
    expected = sightings.filter(F.coalesce(F.col("icao").rlike("^[0-9A-Fa-f]{6}$"), F.lit(False)))
    assert _bag(stored) == _bag(expected)
    quarantined = ST.validated_reports(spark, run.output, SIGHTING_TABLE_SCHEMA, status="quarantine")
    assert quarantined.filter(F.col("reason").isNull()).count() == 0
    assert stored.count() + quarantined.count() == sightings.count()


def test_stream_receiver_identify(spark, small_dir, scratch):
    log = spark.read.parquet(os.path.join(small_dir, "receiver_log.parquet"))
    registry = spark.read.parquet(os.path.join(small_dir, "registry.parquet"))
    src = os.path.join(scratch, "heard")
    run = ST.StreamRun(os.path.join(scratch, "ck"), os.path.join(scratch, "identified"))
    days = [r.d for r in log.select(F.to_date("seen_at").alias("d")).distinct().orderBy("d").collect()]
    for chunk in (days[:3], days[3:]):
        for day in chunk:
            log.filter(F.to_date("seen_at") == day).write.mode("append").parquet(src)
        ST.run_to_end(ST.stream_receiver_identify(ST.file_stream(spark, src, log.schema), registry, run))
    got = ST.read_batches(spark, run.output, ST.IDENTIFIED_STREAM_SCHEMA)
    assert _bag(got) == _bag(V.identify_addresses(log, registry, "hexid"))


def test_replayed_batch_rewrites_its_own_output(spark, scratch):
    # Made-up keys: a hot key in every batch, and NULL as a value.
    schema = ST.EXTRACT_STREAM_SCHEMA
    run = ST.StreamRun(os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    arrivals = os.path.join(scratch, "arrivals")

    def keep_all():
        ST.run_to_end(ST.keep_new_keys(ST.file_stream(spark, arrivals, schema), run, schema.names, schema))
        return [_bag(spark.read.schema(schema).parquet(f"{run.output}/batch={i}")) for i in range(3)]

    for rows in (
        [("HOT", "T", None)] * 50 + [("A1", "T", "OP")],
        [("HOT", "T", None)] * 50 + [("A2", None, None), ("A1", "T", "OP")],
        [("HOT", "T", None), ("A3", "", None), ("A2", None, None)],
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(arrivals)
        ST.run_to_end(ST.keep_new_keys(ST.file_stream(spark, arrivals, schema), run, schema.names, schema))
    want = [[("A1", "T", "OP"), ("HOT", "T", None)], [("A2", None, None)], [("A3", "", None)]]
    assert keep_all() == want
    # As if the job had stopped after writing the last batch, before recording it.
    for name in ("2", ".2.crc"):
        os.remove(os.path.join(run.checkpoint, "commits", name))
    assert keep_all() == want


def test_batches_do_not_read_earlier_output(spark, scratch):
    run = ST.StreamRun(os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    schema = ST.SEEN_STREAM_SCHEMA
    arrivals = os.path.join(scratch, "arrivals")
    for icao, stored in (("A1", 1), ("A2", 1), ("A1", 0)):
        spark.createDataFrame([(icao,)], schema).coalesce(1).write.mode("append").parquet(arrivals)
        ST.run_to_end(ST.keep_new_keys(ST.file_stream(spark, arrivals, schema), run, ["icao"], schema))
        assert ST.read_batches(spark, run.output, schema).count() == stored
        os.rename(run.output, f"{run.output}-taken-{len(os.listdir(scratch))}")
