"""Latest operator and registry coverage against brute force on generated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetgap.operators import coverage as V
from fleetgap.operators import fleet as FL
from fleetgap.operators.sightings import good_sightings

TAILS = st.sampled_from([None, "", "N1", "N2", "N3", "n1", "N1 "])
CARRIERS = st.sampled_from([None, "AA", "BB", "CC"])
DATES = st.sampled_from([None, dt.date(2016, 1, 1), dt.date(2016, 2, 1), dt.date(2016, 3, 1)])

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def latest_by_brute_force(rows):
    last = {}
    for date, carrier, tail in rows:
        if tail is None or date is None:
            continue
        last[tail] = max(last.get(tail, date), date)
    return {(tail, carrier, date) for date, carrier, tail in rows if tail is not None and date is not None and last[tail] == date}


@SETTINGS
@given(rows=st.lists(st.tuples(DATES, CARRIERS, TAILS), min_size=1, max_size=60))
def test_latest_operator_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "flightdate date, uniquecarrier string, tailnum string")
    got = {tuple(r) for r in FL.latest_operator(df).collect()}
    assert got == latest_by_brute_force(rows)
    assert FL.latest_operator(df).count() == len(got)


ADDRESSES = st.sampled_from([None, "A00001", "A00002", "a00001", "A00001 ", " A00002", "", "   "])
FLAGS = st.sampled_from([True, False, None])


@SETTINGS
@given(
    registry=st.lists(ADDRESSES, min_size=1, max_size=20),
    reports=st.lists(st.tuples(ADDRESSES, FLAGS), max_size=40),
)
def test_unseen_and_seen_match_brute_force(spark, registry, reports):
    reg = spark.createDataFrame(
        [(str(i), "0000000", a, "5") for i, a in enumerate(registry)],
        "n_number string, mfr_mdl_code string, mode_s_code_hex string, type_aircraft string",
    )
    sig = spark.createDataFrame(reports, "icao string, bad boolean")
    good = {icao for icao, bad in reports if bad is False and icao is not None}
    seen_numbers = {str(i) for i, a in enumerate(registry) if a is not None and a.strip(" ") in good}
    unseen = {r.n_number for r in V.unseen_aircraft(reg, good_sightings(sig)).collect()}
    seen = {r.n_number for r in V.seen_aircraft(reg, good_sightings(sig)).collect()}
    assert seen == seen_numbers
    assert unseen == {str(i) for i in range(len(registry))} - seen_numbers
    covered = V.registry_coverage(reg, good_sightings(sig)).collect()
    assert len(covered) == len(registry)
    assert {r.n_number for r in covered if r.icao is not None} == seen_numbers
