"""Flights, silences, names in force and owners against plain restatements, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest

from fleetgap.operators import evidence, owners, reports, traffic
from fleetgap.schemas import SIGHTING_TABLE_SCHEMA

D = dt.date
START = dt.datetime(2017, 1, 9, 22)


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def reports_made() -> list[dict]:
    """Reports of a busy, a rare and an odd aircraft over midnight, some repeated, flagged or late."""
    rng = random.Random(3)
    made = []
    for _ in range(1500):
        icao = rng.choice(["A1"] * 8 + ["B2", "", None])
        time = START + dt.timedelta(minutes=rng.choice([1, 30, 31]) * rng.randrange(200), microseconds=rng.randrange(2))
        row = {"icao": icao, "pos_time": time, "type": rng.choice(["B737", None]), "call": rng.choice(["X1", "X2", None])}
        made.append(row | {"bad": rng.choice([False] * 9 + [True, None]), "date": f"2017-01-{rng.choice([9, 10, 11]):02}"})
    return made + made[:100]


@pytest.fixture(scope="module")
def sightings(spark, reports_made):
    return spark.createDataFrame(reports_made, SIGHTING_TABLE_SCHEMA).repartition(5)


def _good(rows: list[dict]) -> list[dict]:
    return [r for r in rows if r["bad"] is False and r["icao"] is not None]


@pytest.mark.parametrize("minutes", [1, 30, 45])
def test_flights_are_unbroken_runs(sightings, reports_made, minutes):
    want: Counter = Counter()
    for icao, own in groupby(sorted(_good(reports_made), key=lambda r: (r["icao"], r["pos_time"])), lambda r: r["icao"]):
        runs: list[list[dict]] = []
        for row in own:
            if not runs or row["pos_time"] - runs[-1][-1]["pos_time"] > dt.timedelta(minutes=minutes):
                runs.append([])
            runs[-1].append(row)
        for run in runs:
            calls = Counter(r["call"] for r in run if r["call"])
            call = min(calls, key=lambda c: (-calls[c], c)) if calls else None
            want[icao, run[0]["pos_time"], run[-1]["pos_time"], len(run), call] += 1
    assert _rows(traffic.flights_from_reports(sightings, minutes * 60)) == want


def test_silences_do_not_depend_on_summer_time(spark):
    # Clocks in New York go forward at 2 o'clock.
    times = [dt.datetime(2017, 3, 12, 1, 50), dt.datetime(2017, 3, 12, 2, 10), dt.datetime(2017, 3, 12, 3, 5)]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        feed = spark.createDataFrame([{"icao": "A1", "bad": False, "pos_time": t} for t in times], SIGHTING_TABLE_SCHEMA)
        flights = _rows(traffic.flights_from_reports(feed))
        gaps = _rows(traffic.reporting_gaps_by_type(feed))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert flights == Counter([("A1", times[0], times[1], 2, None), ("A1", times[2], times[2], 1, None)])
    assert gaps == Counter([(None, 2, 1200.0, 3300.0)])


def test_gap_quantiles_are_within_their_error(sightings, reports_made):
    times = defaultdict(set)
    for r in _good(reports_made):
        times[r["type"], r["icao"]].add(r["pos_time"])
    gaps = defaultdict(list)
    for (kind, _), own in times.items():
        gaps[kind] += [(b - a).total_seconds() for a, b in pairwise(sorted(own))]
    got = traffic.reporting_gaps_by_type(sightings).collect()
    assert {r.type: r.gaps for r in got} == {kind: len(own) for kind, own in gaps.items()}
    for r in got:
        own = sorted(gaps[r.type])
        for found, q in ((r.median_seconds, 0.5), (r.p95_seconds, 0.95)):
            low, high = (own[min(max(int(x * len(own)), 0), len(own) - 1)] for x in (q - 0.01, q + 0.01))
            assert low <= found <= high


def test_silences_need_no_table_of_times_or_hours(sightings):
    plan = traffic.reporting_gaps_by_type(sightings)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate(keys=[type" in plan
    assert "HashAggregate(keys=[icao" not in plan


def test_every_flight_has_one_name(spark):
    flights = [(D(2015, 1, 1), "AA"), (D(2016, 1, 1), "AA"), (D(2016, 1, 1), "AA"), (D(2013, 1, 1), "AA"), (D(2016, 1, 1), "ZZ"), (D(2016, 1, 1), None)]
    names = [("AA", "2014-01-01", "Old "), ("AA", "2015-06-01", "New"), ("AA", "2015-06-01", "Other"), ("AA", "2015-06-01", "New")]
    names += [("AA", "2015-13-01", "No month"), ("AA", "15-07-01", "No year"), ("AA", None, "No date")]
    flights = spark.createDataFrame(flights, "flightdate date, uniquecarrier string")
    names = spark.createDataFrame(names, "unique_carrier string, start_date_source string, unique_carrier_name string")
    want = {(D(2015, 1, 1), "AA", "Old "): 1, (D(2016, 1, 1), "AA", "New"): 2, (D(2013, 1, 1), "AA", None): 1}
    assert _rows(traffic.flights_with_airline_name(flights, names)) == Counter(
        want | {(D(2016, 1, 1), "ZZ", None): 1, (D(2016, 1, 1), None, None): 1}
    )


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_no_similar_name_is_missed(spark):
    rng = random.Random(11)
    known = {"".join(rng.choices("ABÉ ", k=rng.randint(1, 45))).strip() or "A" for _ in range(60)}

    def edited(name: str) -> str:
        letters = list(name)
        for _ in range(rng.randint(0, len(name) // 8 + 1)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randint(0, 1)] = rng.choices("ABÉ ", k=rng.randint(0, 1))
        return "".join(letters) or "A"

    names = {edited(name) for name in known for _ in range(12)} | known
    want = {}
    for a in names:
        for b in known:
            if 10 * abs(len(a) - len(b)) <= max(len(a), len(b)) and 10 * (d := _distance(a, b)) <= max(len(a), len(b)):
                want[a, b] = d
    got = owners.similar_names(
        spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(n,) for n in known], "known string")
    )
    assert {(r.name, r.known): r.distance for r in got.collect()} == want
    assert len(want) > len(known)


def test_owners_match_whatever_their_spelling(spark):
    registry = [("1  ", "'Blue-Sky  airlines, inc.'  "), ("2", "BLUE SKY AIRLINE INC"), ("3", " -- "), ("4", None), ("5", "RED SKY AIRLINES INC")]
    carriers = [("BS", "Blue Sky Airlines Inc."), ("BS", "Blue Sky Airlines Inc"), ("XX", "?"), ("YY", None)]
    got = owners.match_owners_to_airlines(
        spark.createDataFrame(registry, "n_number string, name string"),
        spark.createDataFrame(carriers, "unique_carrier string, unique_carrier_name string"),
        spark.createDataFrame([("N1",), ("N1",), (None,)], "tailnum string"),
    )
    assert _rows(got) == Counter({("1  ", "BS", 0, True): 1, ("2", "BS", 1, False): 1})


def test_traffic_counts_each_flight_once_an_airport(spark):
    registry = spark.createDataFrame(
        [("1 ", "A1"), ("2", "A2"), ("3", None)], "n_number string, mode_s_code_hex string"
    ).selectExpr("*", "'' as mfr_mdl_code", "'' as type_aircraft")
    heard = spark.createDataFrame([{"icao": "A1", "bad": False}, {"icao": "A2", "bad": True}], SIGHTING_TABLE_SCHEMA)
    flown = [("N1", "JFK", "LAX"), ("N1", "JFK", "JFK"), ("N2", "LAX", "JFK"), ("N3", "LAX", "SFO"), (None, "SFO", "OAK"), ("n1", "SFO", "OAK")]
    flights = spark.createDataFrame([(D(2016, 5, 1), *f) for f in flown], "flightdate date, tailnum string, origin string, dest string")
    assert _rows(traffic.unseen_traffic_by_airport(flights, registry, heard)) == Counter(
        [("JFK", 2016, 3, 2, 1, 0, 1 / 3), ("LAX", 2016, 3, 1, 2, 0, 2 / 3), ("SFO", 2016, 3, 0, 1, 2, 1.0), ("OAK", 2016, 2, 0, 0, 2, None)]
    )


def test_subtotals_count_an_aircraft_once(spark):
    rows = [("1", "A1", "737", "Delta"), ("1", "A1", "737", "Northwest"), ("2", None, "737", None), ("3", None, None, "Delta")]
    covered = spark.createDataFrame(rows, "n_number string, icao string, model string, unique_carrier_name string")
    assert _rows(reports.coverage_subtotals(covered)) == Counter(
        [
            ("all", None, None, 3, 2, 2 / 3),
            ("model", "737", None, 2, 1, 0.5),
            ("model", None, None, 1, 1, 1.0),
            ("airline", None, "Delta", 2, 1, 0.5),
            ("airline", None, "Northwest", 1, 0, 0.0),
            ("airline", None, None, 1, 1, 1.0),
            ("model_airline", "737", "Delta", 1, 0, 0.0),
            ("model_airline", "737", "Northwest", 1, 0, 0.0),
            ("model_airline", "737", None, 1, 1, 1.0),
            ("model_airline", None, "Delta", 1, 1, 1.0),
        ]
    )
    assert reports.coverage_subtotals(covered.limit(0)).count() == 0


def test_matrix_rows_add_up(spark):
    rows = [("737", "Delta"), ("737", "Delta"), ("MD-80", "Delta"), ("737", None), ("A320", "Other"), (None, "Delta")]
    fleet = spark.createDataFrame(rows, "model string, unique_carrier_name string")
    matrix = reports.airline_model_matrix(fleet, ["737", "MD-80"])
    assert matrix.columns == ["unique_carrier_name", "737", "MD-80", "total"]
    assert _rows(matrix) == Counter([("Delta", 2, 1, 3), (None, 1, 0, 1)])
    assert reports.airline_model_matrix(fleet, []).count() == 0


def test_an_address_is_heard_by_any_source(spark):
    time = dt.datetime(2017, 1, 9, 1)
    feed = [{"icao": " a1b2c3 ", "bad": False, "pos_time": time}, {"icao": "A1B2C3", "bad": None, "pos_time": START}]
    entries = ['{"Icao":"A1B2C3","Bad":false,"PosTime":1484006400000}', '{"Icao":"A1B2C4"}', '{"Icao":"A1B2C3","Bad":false', None]
    got = evidence.merge_transponder_sources(
        spark.createDataFrame(feed, SIGHTING_TABLE_SCHEMA),
        spark.createDataFrame([("2017-01-10", 1, entries), ("2017-01-10", 2, None)], "date string, stm long, ac_list array<string>"),
        spark.createDataFrame([("a1b2c5", time), ("A1B2", time)], "hexid string, seen_at timestamp_ntz"),
        spark.createDataFrame([("A1B2C3    ",), ("A1B2C3",), ("A1B2C6",), (None,)], "mode_s_code_hex string"),
    )
    assert _rows(got) == Counter(
        [
            ("A1B2C3", 1, 1, 0, time, dt.datetime(2017, 1, 10), 2),
            ("A1B2C5", 0, 0, 1, time, time, 0),
            ("A1B2C6", 0, 0, 0, None, None, 1),
        ]
    )
