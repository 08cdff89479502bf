"""File round trips and hand-written files in each source dialect."""

from __future__ import annotations

import json
import os
import time
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F

from fleetgap.operators.snapshots import flatten_snapshots, quarantined_entries, snapshot_consistency, sorted_entries
from fleetgap.schemas import CATALOG_COLUMNS, SIGHTING_TABLE_SCHEMA
from fleetgap.sources import csv as CSV
from fleetgap.sources import json as J
from fleetgap.sources.catalog_tables import external_table, query_views, snapshot_database, snapshot_table
from fleetgap.sources.storage import store_in_folders


def _write(path: str, name: str, text: str, encoding: str = "utf-8") -> str:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding=encoding, newline="") as fh:
        fh.write(text)
    return path


def test_release_csv_dialect(spark, scratch):
    # Made-up catalog rows: a byte-order mark before the header, CRLF line
    # ends, padding, an apostrophe inside a value, a quoted comma, a quoted
    # leading apostrophe and an empty field.
    header = ",".join(c.upper() for c in CATALOG_COLUMNS)
    rows = [
        "0100101,O'HARE AIRCRAFT,737-3H4 ,5,1,1,,2,150,CLASS 3,0",
        "'0100102','A,B','\\'TIS FUN',4,1,1,,1,4,CLASS 1,0",
        "0100103,  PADDED  ,,H,,,,,,,",
    ]
    path = _write(os.path.join(scratch, "catalog"), "part-0.csv", "\ufeff" + header + "\r\n" + "\r\n".join(rows) + "\r\n")
    got = CSV.read_aircraft_catalog(spark, path).orderBy("code").collect()
    assert [r.code for r in got] == ["0100101", "0100102", "0100103"]
    assert got[0].mfr == "O'HARE AIRCRAFT" and got[0].model == "737-3H4 "
    assert got[0].speed == "0"
    assert got[1].mfr == "A,B" and got[1].model == "'TIS FUN"
    assert got[2].mfr == "  PADDED  " and got[2].model is None and got[2].speed is None


def test_release_csv_trailing_commas_and_unquoted_apostrophes(spark, scratch):
    # Made-up catalog rows: trailing commas after the last field, and an
    # unquoted value that starts with an apostrophe.
    header = ",".join(c.upper() for c in CATALOG_COLUMNS)
    rows = [
        "0100101,BOEING,737-3H4,5,1,1,,2,150,CLASS 3,0,",
        "0100102,'TIS FUN AIR,EMB-145LR,5,1,1,,2,50,CLASS 2,0,",
    ]
    path = _write(os.path.join(scratch, "catalog2"), "p.csv", header + "\r\n" + "\r\n".join(rows) + "\r\n")
    padded = {r.code: r for r in CSV.read_aircraft_catalog(spark, path).collect()}
    assert padded["0100101"].speed == "0" and padded["0100101"].model == "737-3H4"
    # with the ' quote the unclosed apostrophe swallows the rest of the line
    assert padded["0100102"].model != "EMB-145LR"
    plain = {r.code: r for r in CSV.read_aircraft_catalog(spark, path, quote="").collect()}
    assert plain["0100102"].mfr == "'TIS FUN AIR" and plain["0100102"].model == "EMB-145LR"
    assert plain["0100102"].speed == "0"


def test_carrier_csv_keeps_commas(spark, scratch):
    # Made-up carrier rows with a quoted name holding a comma and trailing spaces.
    text = (
        "AIRLINE_ID,CARRIER,CARRIER_ENTITY,CARRIER_NAME,UNIQUE_CARRIER,UNIQUE_CARRIER_ENTITY,"
        "UNIQUE_CARRIER_NAME,WAC,CARRIER_GROUP,CARRIER_GROUP_NEW,REGION,START_DATE_SOURCE,THRU_DATE_SOURC\n"
        '1,AA,1,"Acme Air, Inc.",AA,1,"Acme Air, Inc.  ",1,1,1,D,2000-01-01,\n'
    )
    path = _write(os.path.join(scratch, "carriers"), "c.csv", text)
    row = CSV.read_carriers(spark, path).first()
    assert row.carrier_name == "Acme Air, Inc."
    assert row.unique_carrier_name == "Acme Air, Inc.  "
    assert row.thru_date_sourc is None


def test_extract_round_trip_keeps_every_value(spark, scratch):
    rows = [
        ("A00001", "B737", None),
        ("A00002", "", "OP,1"),
        ("a00003 ", ' "q" ', "  "),
        (None, None, ""),
        ("", "T", "O'P"),
    ]
    df = spark.createDataFrame(rows, "icao string, type string, op_icao string")
    path = os.path.join(scratch, "extract")
    CSV.write_extract_csv(df, path)
    back = CSV.read_sighting_extract(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_report_round_trip_with_header(spark, scratch):
    df = spark.createDataFrame([("737", "Sea, Inc. ", 3), (None, "", 1)], "model string, name string, cnt bigint")
    path = os.path.join(scratch, "report")
    CSV.write_report_csv(df, path)
    back = CSV.read_report_back(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_header_csv_is_tidied(spark, scratch):
    # Made-up hand-off report: spaces after commas, a quoted name, an empty airline.
    text = 'PLANE, AIRLINE, COUNT\n737, "Sea, Inc.", 12\nDC-9, , 3\n757, Bee Air, x\n'
    path = _write(os.path.join(scratch, "handoff"), "r.csv", text)
    df = CSV.read_header_csv(spark, path, types={"count": "int"})
    assert df.columns == ["plane", "airline", "count"]
    rows = sorted(map(tuple, df.collect()), key=str)
    assert rows == sorted([("737", "Sea, Inc.", 12), ("DC-9", None, 3), ("757", "Bee Air", None)], key=str)


def test_sightings_json_reads_source_spellings(spark, scratch):
    # Made-up reports: one complete, one with fields missing, one whose key is
    # spelled in the wrong case (which the explicit schema does not pick up).
    day = os.path.join(scratch, "feed", "date=2017-01-09")
    lines = [
        {"Id": 10485761, "Icao": "A00001", "Bad": False, "Type": "B737", "OpIcao": "AAL", "PosTime": 1483920000123},
        {"Icao": "A00002", "PosTime": 1483919999000},
        {"icao": "A00003", "Bad": True, "PosTime": 0},
    ]
    _write(day, "part-0.json", "\n".join(json.dumps(x) for x in lines) + "\n")
    df = J.read_sightings(spark, os.path.join(scratch, "feed"))
    assert df.columns == [f.name for f in SIGHTING_TABLE_SCHEMA.fields]
    rows = sorted(df.collect(), key=lambda r: str(r.icao))
    assert rows[0].icao == "A00001" and rows[0].op_icao == "AAL" and rows[0].date == "2017-01-09"
    assert str(rows[0].pos_time) == "2017-01-09 00:00:00.123000"
    assert rows[1].bad is None and str(rows[1].pos_time) == "2017-01-08 23:59:59"
    assert rows[2].icao is None and rows[2].bad is True


def test_feed_snapshots_flatten_and_quarantine(spark, scratch):
    # Made-up feed responses: two entries, an empty list, a NULL list and a
    # truncated entry.
    good = [json.dumps({"Icao": "A00001", "Bad": False, "PosTime": 1483920000000}), json.dumps({"Icao": "A00002"})]
    envelopes = {
        "date=2017-01-09": [
            {"stm": 1, "totalAc": 2, "acList": good},
            {"stm": 2, "totalAc": 0, "acList": []},
            {"stm": 3, "totalAc": 5},
        ],
        "date=2017-01-10": [{"stm": 4, "totalAc": 1, "acList": ['{"Icao": "A0', "[1, 2]"]}],
    }
    for folder, rows in envelopes.items():
        _write(os.path.join(scratch, "snap", folder), "p.json", "\n".join(json.dumps(r) for r in rows) + "\n")
    snaps = J.read_feed_snapshots(spark, os.path.join(scratch, "snap"))
    flat = flatten_snapshots(snaps).collect()
    assert sorted(r.icao for r in flat) == ["A00001", "A00002"]
    assert {str(r.pos_time) for r in flat} == {"2017-01-09 00:00:00", "None"}
    bad = quarantined_entries(snaps).collect()
    assert sorted(r.raw for r in bad) == sorted(['{"Icao": "A0', "[1, 2]"])
    checks = {r.date: tuple(r)[1:] for r in snapshot_consistency(snaps).collect()}
    assert checks["2017-01-09"] == (3, 1, 1, 0, 2, 0)
    assert checks["2017-01-10"] == (1, 0, 0, 1, 2, 2)
    only = J.read_feed_snapshots(spark, os.path.join(scratch, "snap"), ["2017-01-10"])
    assert only.count() == 1
    marked = {r.status: 0 for r in sorted_entries(snaps).collect()}
    assert set(marked) == {"report", "quarantine"}


def test_external_table_discovers_partitions(spark, small_dir, scratch):
    sightings = spark.read.parquet(os.path.join(small_dir, "sightings.parquet"))
    path = os.path.join(scratch, "by_day")
    sightings.write.partitionBy("date").parquet(path)
    table = external_table(spark, "feed_by_day_test", path, SIGHTING_TABLE_SCHEMA, partition_by=["date"])
    assert table.count() == sightings.count()
    assert table.schema["date"].dataType.simpleString() == "string"
    per_day = query_views(spark, "SELECT date, count(*) AS n FROM v GROUP BY date", v=table)
    assert per_day.agg(F.sum("n")).first()[0] == sightings.count()
    again = external_table(spark, "feed_by_day_test", path, SIGHTING_TABLE_SCHEMA, partition_by=["date"])
    assert again.count() == sightings.count()
    db = snapshot_database(spark, "fleetgap_external_guard_db")
    snapshot_table(spark.createDataFrame([(1,)], "x int"), "kept", database=db)
    import pytest

    with pytest.raises(ValueError):
        external_table(spark, f"{db}.kept", path, SIGHTING_TABLE_SCHEMA, partition_by=["date"])
    assert spark.table(f"{db}.kept").count() == 1


def test_snapshot_table_replaces_on_rerun(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    db = snapshot_database(spark, "fleetgap_rerun_test_db")
    snapshot_table(df, "numbers", database=db)
    again = snapshot_table(df, "numbers", database=db)
    assert again.count() == 2
    assert spark.catalog.getTable(f"{db}.numbers").tableType == "MANAGED"


def test_declared_schemas_match_the_stored_tables(spark, small_dir, odd_dir):
    from fleetgap.schemas import TABLE_SCHEMAS

    for folder in (small_dir, odd_dir):
        for name, schema in TABLE_SCHEMAS.items():
            stored = spark.read.parquet(os.path.join(folder, f"{name}.parquet")).schema
            assert [(f.name, f.dataType) for f in stored.fields] == [(f.name, f.dataType) for f in schema.fields], name


def test_folders_fill_while_rows_arrive(spark, scratch):
    """A task that first sorted its rows by folder would open no file before the last row came."""
    path = f"{scratch}/by-day"

    def rows(batches):
        for _ in batches:
            yield pd.DataFrame({"n": range(100_000), "day": ["b", "a"] * 50_000})
            until = time.time() + 20
            while not (opened := any(Path(path).rglob("*.parquet"))) and time.time() < until:
                time.sleep(0.1)
            yield pd.DataFrame({"n": [-1 if opened else -2], "day": ["c"]})

    store_in_folders(spark.range(1, numPartitions=1).mapInPandas(rows, "n long, day string"), path, ["day"])
    stored = spark.read.parquet(path)
    assert {(r.day, r.rows, r.n) for r in stored.groupBy("day").agg(F.count("*").alias("rows"), F.min("n").alias("n")).collect()} == {
        ("a", 50_000, 1),
        ("b", 50_000, 0),
        ("c", 1, -1),
    }
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
