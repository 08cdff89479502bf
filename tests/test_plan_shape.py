"""Physical plans: native expressions only, pruned scans, pushed filters."""

from __future__ import annotations

import re

import pytest

from test_queries_match_sql import JOBS

SLOW_OR_QUADRATIC = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_pairwise_operators(spark, small_dir, name):
    plan = _plan(JOBS[name](spark, small_dir))
    for op in SLOW_OR_QUADRATIC:
        assert op not in plan, f"{name} plans {op}"


def test_feed_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _plan(JOBS["count_by_model"](spark, small_dir))
    feed_scans = [line for line in plan.splitlines() if "sightings.parquet" in line]
    assert feed_scans
    for line in feed_scans:
        schema = re.search(r"ReadSchema: struct<([^>]*)>", line).group(1)
        assert set(f.split(":")[0] for f in schema.split(",")) == {"icao", "bad"}
        assert "EqualTo(bad,true)" in line or "EqualTo(bad,false)" in line


def test_flight_history_is_reduced_before_ranking(spark, small_dir):
    plan = _plan(JOBS["latest_operator"](spark, small_dir))
    assert "partial_max(flightdate" in plan
    assert "WindowGroupLimit" in plan


def test_registry_rows_without_address_bypass_the_join(spark, small_dir):
    plan = _plan(JOBS["unseen_aircraft"](spark, small_dir))
    assert "LeftAnti" in plan and "Union" in plan


@pytest.mark.parametrize("name", sorted(JOBS))
def test_feed_and_flights_are_scanned_once(spark, small_dir, name):
    df = JOBS[name](spark, small_dir)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    for table in ("sightings.parquet", "flights.parquet"):
        scans = [line for line in final.splitlines() if "FileScan" in line and table in line]
        assert len(scans) <= 1, f"{name} scans {table} {len(scans)} times"
