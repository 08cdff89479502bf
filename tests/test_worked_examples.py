"""Single steps and whole jobs with values worked out by hand, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from fleetgap.operators import catalog as C
from fleetgap.operators import columns, coverage, fleet, reports
from fleetgap.operators import sightings as S
from fleetgap.plans import ingest, releases
from fleetgap.schemas import CATALOG_SCHEMA, DEREGISTERED_SCHEMA, FLIGHT_SCHEMA, REGISTRY_SCHEMA, SIGHTING_TABLE_SCHEMA
from fleetgap.sources import csv as CSV
from fleetgap.sources.storage import store_parquet
from fleetgap.sources.tables import read_flights

D = dt.date


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def _release_file(folder: str, schema, *rows: dict[str, str]) -> None:
    """A release CSV: byte-order mark, header, quoted values, CRLF."""
    os.makedirs(folder)
    lines = [",".join(name.upper() for name in schema.names)]
    lines += [",".join(f"'{row[name]}'" if name in row else "" for name in schema.names) for row in rows]
    with open(f"{folder}/part.csv", "w", encoding="utf-8-sig", newline="") as file:
        file.write("\r\n".join(lines) + "\r\n")


@pytest.mark.parametrize(
    ("read", "schema"), [(CSV.read_registry, REGISTRY_SCHEMA), (CSV.read_deregistered, DEREGISTERED_SCHEMA)]
)
def test_release_values_stay_as_written(spark, scratch, read, schema):
    name = "\\'T HOEN, JÜRGEN & CO  "
    _release_file(f"{scratch}/r", schema, {"n_number": "1A   ", "name": name, "mode_s_code_hex": "A00001    "}, {"n_number": "0012 "})
    got = read(spark, f"{scratch}/r")
    assert got.schema == schema
    assert _rows(got.select("n_number", "name", "mode_s_code_hex", "status_code")) == Counter(
        [("1A   ", name.replace("\\", ""), "A00001    ", None), ("0012 ", None, None, None)]
    )


def test_a_release_lands_as_three_tables(spark, scratch):
    _release_file(f"{scratch}/in/registry", REGISTRY_SCHEMA, {"n_number": "1"}, {"n_number": "2"})
    _release_file(f"{scratch}/in/deregistered", DEREGISTERED_SCHEMA, {"n_number": "3"}, {"n_number": "3"}, {"n_number": "3"})
    _release_file(f"{scratch}/in/aircraft_catalog", CATALOG_SCHEMA)
    counts = ingest.ingest_registry_release(spark, f"{scratch}/in", f"{scratch}/out")
    assert _rows(counts) == Counter([("registry", 2), ("deregistered", 3), ("aircraft_catalog", 0)])
    assert _rows(spark.read.parquet(f"{scratch}/out/registry.parquet").select("n_number")) == Counter([("1",), ("2",)])


def test_an_empty_release_ends_all_versions(spark, scratch):
    full = spark.createDataFrame([{"n_number": "1"}, {"n_number": "2"}], REGISTRY_SCHEMA)
    for day, release in (("2017-01-01", full), ("2017-02-01", full.limit(0)), ("2017-03-01", full.limit(1))):
        releases.apply_registry_release(spark, release, day, scratch)
    got = _rows(releases.registry_history(spark, scratch).select("n_number", "valid_from", "valid_to"))
    ended = [(n, D(2017, 1, 1), D(2017, 2, 1)) for n in "12"]
    assert got == Counter([*ended, ("1", D(2017, 3, 1), None)])


def test_stored_flights_and_stages_read_back(spark, scratch):
    rows = [(D(2016, 1, 1), "AA", "N1", 7, "JFK", "LAX"), (D(2016, 1, 1), None, None, 7, "JFK", "LAX")] * 2
    stored = store_parquet(spark.createDataFrame(rows, FLIGHT_SCHEMA), f"{scratch}/flights")
    assert _rows(stored) == _rows(read_flights(spark, f"{scratch}/flights")) == Counter(rows)
    assert "Scan parquet" in stored._jdf.queryExecution().executedPlan().toString()  # not the rows it came from


@pytest.fixture(scope="module")
def feed(spark):
    rows = [("A1", "B738", "DAL", False), ("A1", "B738", "DAL", False), ("A1", "B738", None, False), ("A2", "A320", "UAL", True)]
    rows += [("A3", "B738", "DAL", False), ("A4", None, "DAL", None)]
    made = [dict(zip(("icao", "type", "op_icao", "bad"), r, strict=True)) | {"date": "2017-01-09"} for r in rows]
    return spark.createDataFrame(made, SIGHTING_TABLE_SCHEMA)


def test_reports_become_airframes(feed, spark, scratch):
    fields = S.sighting_fields(feed)
    assert len(fields.columns) == 17 and not {"pos_time", "date"} & set(fields.columns) and fields.count() == 6
    airframes = S.distinct_airframes(S.good_sightings(feed))
    assert _rows(airframes) == Counter([("A1", "B738", "DAL"), ("A1", "B738", None), ("A3", "B738", "DAL")])
    assert [tuple(r) for r in S.count_by_type_operator(airframes).collect()] == [("B738", "DAL", 2), ("B738", None, 1)]
    feed.write.parquet(f"{scratch}/sightings.parquet")
    assert _rows(ingest.build_sighting_extract(spark, scratch, f"{scratch}/extract")) == _rows(airframes)
    lines = [line for f in os.listdir(f"{scratch}/extract") if f.endswith(".csv") for line in open(f"{scratch}/extract/{f}")]
    assert sorted(lines) == ["A1,B738,DAL\n", "A1,B738,\\N\n", "A3,B738,DAL\n"]


def test_every_airline_aircraft_is_covered_once_a_carrier(feed, spark):
    registry = [("1  ", "A1   "), ("2", "A2"), ("3", "A3"), ("4", None), ("5", "A1")]
    registry = spark.createDataFrame([{"n_number": n, "mode_s_code_hex": a} for n, a in registry], REGISTRY_SCHEMA)
    flown = [("N1", "AA"), ("N1", "BB"), ("N2", "AA"), ("N3", None), ("N4", "CC")]
    flights = spark.createDataFrame([(D(2016, 1, 1), c, t, 1, "A", "B") for t, c in flown], FLIGHT_SCHEMA)
    covered = fleet.airline_fleet_coverage(registry, S.good_sightings(feed), flights)
    assert _rows(covered.select("n_number", "icao", "uniquecarrier")) == Counter(
        [("1  ", "A1", "AA"), ("1  ", "A1", "BB"), ("2", None, "AA"), ("4", None, "CC")]
    )
    assert _rows(coverage.filter_matched(covered, "icao", True).select("uniquecarrier")) == Counter([("AA",), ("BB",)])
    assert _rows(coverage.filter_matched(covered, "icao", False).select("n_number")) == Counter([("2",), ("4",)])


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [("1380001", "BOEING", "737-800", "5"), ("1380002", "Boeing", "737-700", "5"), ("1380003", "BOEING", "757-200", "5")]
    rows += [("1380004", "BOEING", "107-II", "6"), ("2090001", "CESSNA", "172N", "4"), ("9990001", "CESSNA", "150", "4")]
    return spark.createDataFrame([dict(zip(("code", "mfr", "model", "type_acft"), r, strict=True)) for r in rows], CATALOG_SCHEMA)


def test_catalog_rows_under_prefixes(catalog, spark):
    top = spark.createDataFrame([("13800", 5), ("20900", 2)], "short_code string, cnt long")
    assert _rows(C.catalog_in_prefixes(catalog, top).select("code")) == Counter(
        [("1380001",), ("1380002",), ("1380003",), ("1380004",), ("2090001",)]
    )
    merged = C.merge_prefixes(catalog.filter("type_acft = '4'"), top)
    assert _rows(merged.select("code", "short_code", "cnt")) == Counter([("2090001", "20900", 2)])
    report = C.catalog_group_report(catalog, top, k=2)
    assert _rows(report) == Counter([("737", "BOEING", 2), ("172", "CESSNA", 1)])


def test_rows_of_the_largest_groups(spark):
    made = [("737", "BOEING")] * 3 + [("172", "CESSNA"), ("172", "TEXTRON"), ("A320", "AIRBUS"), (None, "PIPER")] + [(None, "PIPER")] * 5
    rows = spark.createDataFrame(made, "model_group string, mfr string")
    assert _rows(C.rows_in_top_groups(rows, 2).select("model_group")) == Counter({("737",): 3, ("172",): 2})
    assert _rows(C.count_by_group_manufacturer(rows, 2)) == Counter([("737", "BOEING", 3), ("172", "CESSNA", 1), ("172", "TEXTRON", 1)])


def test_prefix_counts_fall(spark):
    codes = spark.createDataFrame([("1380001",), ("1380002",), ("2090001",), ("1000001",), (None,)], "mfr_mdl_code string")
    got = [tuple(r) for r in reports.count_by_code_prefix(codes).collect()]
    assert got == [("13800", 2), ("10000", 1), ("20900", 1), (None, 1)]


def test_airlines_in_order_of_their_totals(spark):
    counts = [("737", "Delta", 3), ("757", "Delta", 1), ("737", "Alaska", 4), ("737", "United", 9), ("737", None, 20), (None, "Delta", 20)]
    counts = spark.createDataFrame(counts, "model string, unique_carrier_name string, cnt long")
    totals = reports.airline_totals(counts)
    assert _rows(totals) == Counter([("Delta", 4), ("Alaska", 4), ("United", 9)])
    positions = reports.airline_positions(totals)
    want = {"United": 1, "Alaska": 2, "Delta": 3}
    assert {r.unique_carrier_name: r.position for r in positions.collect()} == want
    breakdown = [tuple(r) for r in reports.airline_model_breakdown(counts.filter("model is not null"), positions).collect()]
    assert breakdown == [
        (1, "United", "737", 9), (2, "Alaska", "737", 4), (3, "Delta", "757", 1), (3, "Delta", "737", 3), (None, None, "737", 20)
    ]


def test_families_get_readable_labels(catalog, spark):
    counts = spark.createDataFrame([("737", 5), ("172N", 1), ("XX", 1)], "model string, cnt long")
    labelled = columns.with_plane_label(counts, catalog)
    assert {r.model: r.plane for r in labelled.collect()} == {"737": "Boeing 737", "172N": "Cessna 172N", "XX": None}


def test_snapshots_are_found_by_name(spark, small_dir):
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in ingest.snapshot_source_tables(spark, small_dir).collect()}
        assert counts == {name: spark.table(name).count() for name in ("registry_copy", "catalog_copy", "carriers_copy", "extract_copy")}
    assert spark.catalog.getTable("fleetgap_snapshots.registry_copy").tableType == "MANAGED"
