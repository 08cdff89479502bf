"""Values that are easily changed or lost on the way, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from fleetgap.operators import evidence, history, quality
from fleetgap.operators.catalog import catalog_by_prefix
from fleetgap.operators.snapshots import is_json_object
from fleetgap.plans import ingest, releases
from fleetgap.schemas import CARRIER_SCHEMA, REGISTRY_SCHEMA, SIGHTING_TABLE_SCHEMA
from fleetgap.sources import csv as CSV
from fleetgap.sources import json as J
from fleetgap.sources.tables import FleetTables, Source


def _rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def _reports(spark, rows: list[dict]):
    return spark.createDataFrame([{"date": "2017-01-09", "bad": False} | r for r in rows], SIGHTING_TABLE_SCHEMA)


def test_csv_keeps_line_breaks_backslashes_and_empty_texts(spark, scratch):
    odd = ["a\nb", "\r\n", "\\N", "\\", "\\l", "\\\n", "", None, ' "q", ', "\\\\bl"]
    rows = [(x, str(i), y) for i, (x, y) in enumerate(zip(odd, reversed(odd), strict=True))]
    df = spark.createDataFrame(rows, "icao string, type string, op_icao string")
    CSV.write_extract_csv(df, f"{scratch}/extract")
    assert _rows(CSV.read_sighting_extract(spark, f"{scratch}/extract")) == set(rows)
    CSV.write_report_csv(df, f"{scratch}/report")
    assert _rows(CSV.read_report_back(spark, f"{scratch}/report", df.schema)) == set(rows)


def test_quoted_empty_carrier_values_are_not_null(spark, scratch):
    os.makedirs(f"{scratch}/carriers")
    with open(f"{scratch}/carriers/c.csv", "w") as file:
        file.write(",".join(CARRIER_SCHEMA.names) + '\n1,"",' + "," * 10 + "\n")
    row = CSV.read_carriers(spark, f"{scratch}/carriers").first()
    assert (row[0], row[1], row[2]) == ("1", "", None)


def test_only_whole_json_objects_pass(spark):
    good = ['{"Icao":"A1"}', " {} ", '{"a":{"b":[1,null]},"a":2}']
    bad = ['{"Icao":"A1"}xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "{'a':1}", '{"a":1', "[]", "null", "", "1", '{"a":1}]', None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r.ok for r in df.select(is_json_object(F.col("t")).alias("ok")).collect()] == [True] * 3 + [False] * len(bad)


def test_short_prefixes_match_longer_codes(spark):
    catalog = spark.createDataFrame([("1234567", "M", "X"), ("1299999", "M", "Y"), (None, "M", "Z")], "code string, mfr string, model string")
    top = spark.createDataFrame([("123",), ("12345",)], "short_code string")
    assert _rows(catalog_by_prefix(catalog, top)) == {("1234567", "M", "X", "12345")}
    assert catalog_by_prefix(catalog, top.limit(0)).count() == 0


def test_rerun_of_a_day_leaves_nothing_old_behind(spark, scratch):
    dst = f"{scratch}/daily"
    ingest.ingest_sighting_day(_reports(spark, [{"icao": "A00001"}, {"icao": "?"}]), "2017-01-09", dst)
    ingest.ingest_sighting_day(_reports(spark, [{"icao": "B00001", "date": "2017-01-10"}]), "2017-01-10", dst)
    assert ingest.stored_quarantine(spark, dst).count() == 1
    ingest.ingest_sighting_day(_reports(spark, [{"icao": "A00001"}]), "2017-01-09", dst)
    assert ingest.stored_quarantine(spark, dst).count() == 0
    ingest.ingest_sighting_day(_reports(spark, [{"icao": "?"}]), "2017-01-09", dst)
    assert _rows(ingest.stored_valid_sightings(spark, dst).select("date", "icao")) == {("2017-01-10", "B00001")}
    assert ingest.stored_valid_sightings(spark, f"{scratch}/nothing").count() == 0


def test_repeats_keep_null_apart_and_microseconds(spark):
    time = dt.datetime(2017, 1, 9, 1, 2, 3, 456000)
    rows = [{"icao": "A00001", "type": None}, {"icao": "A00001", "type": ""}, {"icao": "A00001", "type": ""}]
    rows += [{"icao": "A00001", "pos_time": time}, {"icao": "A00001", "pos_time": time.replace(microsecond=456001)}]
    assert quality.feed_quality_by_day(_reports(spark, rows)).first().repeats == 1


def test_one_day_folder_keeps_its_date_and_other_days_are_not_read(spark, scratch):
    for day, icao in (("2017-01-09", "A1"), ("2017-01-10", "A2")):
        os.makedirs(f"{scratch}/json/date={day}")
        with open(f"{scratch}/json/date={day}/r.json", "w") as file:
            file.write(f'{{"Icao":"{icao}"}}\n')
    both = [f"{scratch}/json/date=2017-01-09", f"{scratch}/json/date=2017-01-10"]
    assert _rows(J.read_sightings(spark, both[1]).select("date", "icao")) == {("2017-01-10", "A2")}
    assert J.read_sightings(spark, both).select("date").distinct().count() == 2

    J.read_sightings(spark, f"{scratch}/json").write.partitionBy("date").parquet(f"{scratch}/t/sightings.parquet")
    chosen = FleetTables(spark, Source(f"{scratch}/t", days=("2017-01-10",))).sightings
    assert _rows(chosen.select("icao")) == {("A2",)}
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*date", plan)


def test_hours_without_reports_have_rows(spark):
    late = {"icao": "A1", "pos_time": dt.datetime(2017, 1, 8, 23, 59)}
    flagged = {"icao": "A1", "date": "2017-01-10", "bad": None, "pos_time": dt.datetime(2017, 1, 10, 5)}
    got = evidence.reports_per_hour(_reports(spark, [late, late, flagged])).collect()
    assert len(got) == 49
    assert [tuple(r)[1:] for r in got if r.reports] == [(dt.date(2017, 1, 8), 23, 2, 1)]


def test_most_frequent_value_wins_and_ties_go_to_the_first(spark):
    rows = [{"icao": "A1", "type": t, "op_icao": o} for t, o in (("B", None), ("A", None), (None, "X"), (None, None), (None, None))]
    assert _rows(evidence.consolidate_airframes(_reports(spark, rows))) == {("A1", "A", "X", None, 5, 4)}


def test_periods_end_when_only_others_fly(spark):
    days = [dt.date(2016, 1, d) for d in range(1, 6)]
    flown = [("N1", "AA", days[0]), ("N1", "AA", days[2]), ("N1", "BB", days[2]), ("N1", "BB", days[3]), ("N1", "AA", days[4])]
    flights = spark.createDataFrame([*flown, flown[0], (None, "AA", days[0])], "tailnum string, uniquecarrier string, flightdate date")
    assert _rows(history.operator_periods(flights)) == {
        ("N1", "AA", days[0], days[2], 2, 3), ("N1", "BB", days[2], days[3], 2, 2), ("N1", "AA", days[4], days[4], 1, 1)
    }


def test_flights_count_under_the_registration_in_force(spark):
    flights = spark.createDataFrame(
        [("N1", dt.date(2016, 1, d)) for d in (1, 2, 3, 4, 5)] + [("", dt.date(2016, 1, 1))], "tailnum string, flightdate date"
    )
    registry = spark.createDataFrame([("1  ", "20160105"), ("1", "2016010x")], "n_number string, cert_issue_date string")
    held = [("1", "20160102", "20160104"), ("1", "20160102", "20160104"), ("1", "20160104", "20160101"), ("1", None, "20170101")]
    gone = spark.createDataFrame(held, "n_number string, cert_issue_date string, cancel_date string")
    assert _rows(history.match_flights_to_registrations(flights, registry, gone)) == {("N1", 5, 1, 2, 2), ("", 1, 0, 0, 1)}


def test_registry_history_keeps_versions_and_takes_a_release_twice(spark, scratch):
    def release(*rows: tuple[str, str | None]):
        return spark.createDataFrame([{"n_number": n, "name": name} for n, name in rows], REGISTRY_SCHEMA)

    first, second = release(("1", "A"), ("2", None), ("3", "C")), release(("1", "B"), ("2", None))
    releases.apply_registry_release(spark, first, "2017-01-01", scratch)
    for _ in range(2):
        releases.apply_registry_release(spark, second, "2017-02-01", scratch)
    a, b = dt.date(2017, 1, 1), dt.date(2017, 2, 1)
    got = releases.registry_history(spark, scratch)
    assert _rows(got.select("n_number", "name", "valid_from", "valid_to")) == {
        ("1", "A", a, b), ("1", "B", b, None), ("2", None, a, None), ("3", "C", a, b)
    }
    with pytest.raises(ValueError):
        releases.apply_registry_release(spark, first, "2017-01-15", scratch)
