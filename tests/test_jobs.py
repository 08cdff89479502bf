"""Stored jobs, reruns and restarts, estimates, identity groups and plan shape."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetgap.operators.identity import connected_numbers
from fleetgap.plans import feed, ingest, unseen
from fleetgap.schemas import SIGHTING_TABLE_SCHEMA

SIG = "icao string, bad boolean, date string"


def test_last_seen_merge_is_rerunnable(spark, scratch):
    # Made-up reports over three days, with repeats, flags and a lower-case address.
    reports = spark.createDataFrame(
        [
            ("A1", False, "2017-01-09"), ("A1", False, "2017-01-09"), ("A2", False, "2017-01-09"),
            ("A1", False, "2017-01-10"), ("A3", True, "2017-01-10"), ("a1", False, "2017-01-10"),
            (None, False, "2017-01-11"), ("A2", None, "2017-01-11"), ("A2", False, "2017-01-11"),
        ],
        SIG,
    )
    state = os.path.join(scratch, "last_seen")
    ingest.merge_last_seen_day(spark, reports, "2017-01-09", state)
    ingest.merge_last_seen_day(spark, reports, "2017-01-10", state)
    ingest.merge_last_seen_day(spark, reports, "2017-01-09", state)  # already merged: no-op
    ingest.merge_last_seen_day(spark, reports, "2017-01-11", state)
    ingest.merge_last_seen_day(spark, reports, "2017-01-11", state)
    rows = {r.icao: tuple(r)[1:] for r in ingest.last_seen_table(spark, state).collect()}
    assert rows == {
        "A1": ("2017-01-09", "2017-01-10", 2, 3),
        "A2": ("2017-01-09", "2017-01-11", 2, 2),
        "a1": ("2017-01-10", "2017-01-10", 1, 1),
    }


def test_daily_ingest_replaces_one_day(spark, small_dir, scratch):
    sightings = spark.read.parquet(os.path.join(small_dir, "sightings.parquet"))
    dst = os.path.join(scratch, "daily")
    days = [r.date for r in sightings.select("date").distinct().orderBy("date").collect()]
    for day in days:
        ingest.ingest_sighting_day(sightings, day, dst)
    ingest.ingest_sighting_day(sightings, days[0], dst)  # rerun of one day
    valid = ingest.stored_valid_sightings(spark, dst)
    quarantine = ingest.stored_quarantine(spark, dst)
    assert valid.count() + quarantine.count() == sightings.count()
    assert valid.filter(~F.col("icao").rlike("^[0-9A-Fa-f]{6}$")).count() == 0
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
    assert valid.columns == [f.name for f in SIGHTING_TABLE_SCHEMA.fields]


def _brute_force_groups(pairs: list[tuple[str, str | None]], numbers: set[str]) -> dict[str, str]:
    parent = {n: n for n in numbers}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_address: dict[str, list[str]] = {}
    for number, address in pairs:
        if address is not None:
            by_address.setdefault(address, []).append(number)
    for members in by_address.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in numbers}


def test_identity_groups_match_union_find(spark):
    # A long chain (each number shares an address with the next), a star
    # around one address, and loners.
    chain = [(f"{i:03d}", f"C{i}") for i in range(30)] + [(f"{i + 1:03d}", f"C{i}") for i in range(30)]
    star = [(f"S{i}", "HOT") for i in range(20)]
    loners = [("L1", None), ("L2", "ONLY")]
    pairs = chain + star + loners
    numbers = {n for n, _ in pairs}
    nums = spark.createDataFrame([(n,) for n in sorted(numbers)], "number string")
    edges = spark.createDataFrame([p for p in pairs if p[1] is not None], "number string, address string").distinct()
    got = {r.n_number: r.group_id for r in connected_numbers(nums, edges).collect()}
    assert got == _brute_force_groups(pairs, numbers)


def test_identity_groups_on_tables(spark, small_dir):
    reg = spark.read.parquet(os.path.join(small_dir, "registry.parquet"))
    dereg = spark.read.parquet(os.path.join(small_dir, "deregistered.parquet"))
    pairs = [
        (r.n.strip(), r.a.strip() if r.a is not None else None)
        for t in (reg, dereg)
        for r in t.select(F.col("n_number").alias("n"), F.col("mode_s_code_hex").alias("a")).collect()
    ]
    expected = _brute_force_groups(pairs, {n for n, _ in pairs})
    got = {r.n_number: r.group_id for r in feed.airframe_identity_groups(spark, small_dir).collect()}
    assert got == expected


def test_estimates_are_close(spark, mid_dir):
    sightings = spark.read.parquet(os.path.join(mid_dir, "sightings.parquet")).filter(F.col("bad") == F.lit(False))
    exact = {r.date: r.n for r in sightings.groupBy("date").agg(F.countDistinct("icao").alias("n")).collect()}
    approx = {r.date: r.approx_addresses for r in feed.approx_distinct_addresses_per_day(spark, mid_dir).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    per_op = {
        r.op_icao: r.n
        for r in sightings.filter(F.col("op_icao").isNotNull()).groupBy("op_icao").agg(F.countDistinct("icao").alias("n")).collect()
    }
    est = {r.op_icao: r.approx_aircraft for r in feed.approx_airframes_per_operator(spark, mid_dir).collect()}
    assert est.keys() == per_op.keys()
    assert all(abs(est[k] - per_op[k]) <= 0.05 * per_op[k] for k in per_op)


def test_sampled_match_rate_is_close(spark, mid_dir):
    reg = spark.read.parquet(os.path.join(mid_dir, "registry.parquet"))
    known = {r.a.strip() for r in reg.select(F.col("mode_s_code_hex").alias("a")).collect() if r.a is not None}
    sightings = spark.read.parquet(os.path.join(mid_dir, "sightings.parquet")).filter(F.col("bad") == F.lit(False))
    population = {r.icao for r in sightings.select("icao").distinct().collect() if r.icao is not None}
    exact = sum(a in known for a in population) / len(population)
    row = feed.approx_match_rate(spark, mid_dir).first()
    # fewer than 10,000 addresses exist here, so all of them are sampled
    assert row.sampled == len(population)
    assert abs(row.share - exact) <= 0.1 * exact


def test_unseen_fleet_plan_is_native(spark, small_dir):
    plan = unseen.unseen_airline_fleet(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan


def test_reports_are_computed_once_and_read_back(spark, small_dir, scratch):
    summary = {r.report: (r.rows, r.total) for r in ingest.unseen_fleet_reports(spark, small_dir, os.path.join(scratch, "r")).collect()}
    by_model = unseen.count_by_model(spark, small_dir).collect()
    assert summary["by_model"] == (len(by_model), sum(r.cnt for r in by_model))
    assert summary["by_type"][1] == unseen.unseen_with_operator(spark, small_dir).count()


def test_flight_dates_are_dates(spark, small_dir):
    row = unseen.latest_operator(spark, small_dir).first()
    assert isinstance(row.date, dt.date)
