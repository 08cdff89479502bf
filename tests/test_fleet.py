"""Latest operators, the unseen fleet and its reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetgap.operators import catalog as C
from fleetgap.operators import fleet as FL
from fleetgap.operators import reports as R
from fleetgap.plans import unseen

FLIGHTS = "flightdate date, uniquecarrier string, tailnum string"
D = dt.date


def _flights(spark):
    # Made-up flights covering ties, repeats, NULL carriers and tails.
    return spark.createDataFrame(
        [
            (D(2016, 1, 5), "X", "N1"),
            (D(2016, 3, 5), "Y", "N1"),  # later carrier wins
            (D(2016, 3, 5), "Y", "N1"),  # repeated row
            (D(2016, 2, 1), "X", "N2"),
            (D(2016, 2, 1), "Y", "N2"),  # tie on the last day: both kept
            (D(2016, 1, 1), "X", "N3"),
            (D(2016, 3, 1), None, "N3"),  # NULL carrier on the last day
            (D(2016, 4, 1), "Z", None),  # no tail
            (D(2016, 1, 1), "X", ""),  # empty tail is a tail of its own
        ],
        FLIGHTS,
    )


def test_latest_operator(spark):
    rows = sorted(
        ((r.tailnum, r.uniquecarrier, r.date) for r in FL.latest_operator(_flights(spark)).collect()),
        key=str,
    )
    assert rows == sorted(
        [
            ("N1", "Y", D(2016, 3, 5)),
            ("N2", "X", D(2016, 2, 1)),
            ("N2", "Y", D(2016, 2, 1)),
            ("N3", None, D(2016, 3, 1)),
            ("", "X", D(2016, 1, 1)),
        ],
        key=str,
    )


def test_last_flight_by_tail_and_carrier(spark):
    by_tail = {r.tailnum: (r.date, r.matched) for r in FL.last_flight_by_tail(_flights(spark)).collect()}
    assert by_tail["N3"] == (D(2016, 3, 1), 1)
    assert by_tail[None] == (D(2016, 4, 1), 1)
    by_carrier = FL.last_flight_by_carrier(_flights(spark))
    assert by_carrier.filter((F.col("tailnum") == "N1") & (F.col("uniquecarrier") == "X")).first().date == D(2016, 1, 5)


def test_attach_operator_drops_null_last_carrier(spark):
    aircraft = spark.createDataFrame(
        [("1   ",), ("2",), ("3",), ("9",), (None,)], "n_number string"
    )
    rows = sorted((r.n_number, r.uniquecarrier) for r in FL.attach_operator(aircraft, FL.latest_operator(_flights(spark))).collect())
    assert rows == [("1   ", "Y"), ("2", "X"), ("2", "Y")]


def test_carrier_names_fan_out(spark):
    # Made-up carrier names: a repeat, a code with two names, a comma.
    carriers = spark.createDataFrame(
        [("AA", "American"), ("AA", "American"), ("BB", "Bee Air"), ("BB", "Bee Air (old)"), ("CC", "Sea, Inc. ")],
        "unique_carrier string, unique_carrier_name string",
    )
    fleet = spark.createDataFrame([("AA",), ("BB",), ("ZZ",)], "uniquecarrier string")
    named = FL.attach_carrier_name(fleet, FL.carrier_names(carriers))
    rows = sorted((r.uniquecarrier, r.unique_carrier_name) for r in named.collect())
    assert rows == [("AA", "American"), ("BB", "Bee Air"), ("BB", "Bee Air (old)"), ("ZZ", None)]
    conflicts = {r.unique_carrier: r.names for r in FL.carrier_name_conflicts(carriers).collect()}
    assert conflicts == {"BB": 2}


def test_attach_model_drops_unknown_codes(spark):
    fleet = spark.createDataFrame([("0100101",), ("9999999",), (None,)], "mfr_mdl_code string")
    catalog = spark.createDataFrame([("0100101", "CL-600-2B19")], "code string, model string")
    rows = [tuple(r) for r in FL.attach_model(fleet, catalog).collect()]
    assert rows == [("0100101", "CL-600")]


def test_top_model_groups_breaks_ties_by_name(spark):
    rows = [(g,) for g in ["G", "F", "E", "D", "C", "B", "A"] for _ in range(2)] + [(None,)] * 5
    df = spark.createDataFrame(rows, "model_group string")
    top = [r.model_group for r in C.top_model_groups(C.count_by_model_group(df)).collect()]
    assert top == ["A", "B", "C", "D", "E", "F"]


def test_two_families_are_both_top_tier(spark):
    counts = spark.createDataFrame([("737", 5), ("757", 9), (None, 20)], "model string, cnt bigint")
    rows = {r.model: (r.position, r.tier) for r in R.tier_models(counts).collect()}
    assert rows == {"757": (1, "Top 3 planes"), "737": (2, "Top 3 planes")}


def test_airline_reports_add_up(spark, mid_dir):
    fleet = unseen.unseen_airline_fleet(spark, mid_dir).cache()
    by_model = {r.model: r.cnt for r in R.count_by_model(fleet).collect()}
    assert sum(by_model.values()) == fleet.count()
    chosen = R.top_models(R.count_rows_by(fleet, ["model"]))
    breakdown = R.count_by_model_airline(fleet, chosen).collect()
    for model in {r.model for r in breakdown}:
        assert sum(r.cnt for r in breakdown if r.model == model) == by_model[model]
    fleet.unpersist()


def test_report_order_is_deterministic(spark, mid_dir):
    rows = unseen.count_by_model(spark, mid_dir).collect()
    keys = [(-r.cnt, r.model is None, r.model or "") for r in rows]
    assert keys == sorted(keys)


def test_repeated_flights_change_no_report(spark, small_dir):
    import os

    t = {n: spark.read.parquet(os.path.join(small_dir, f"{n}.parquet"))
         for n in ("registry", "sightings", "flights", "carriers", "aircraft_catalog")}
    from fleetgap.operators.sightings import good_sightings

    good = good_sightings(t["sightings"])
    once = FL.unseen_airline_fleet(t["registry"], good, t["flights"], t["carriers"], t["aircraft_catalog"])
    twice = FL.unseen_airline_fleet(
        t["registry"], good.unionByName(good), t["flights"].unionByName(t["flights"]), t["carriers"], t["aircraft_catalog"]
    )
    assert sorted(map(tuple, R.count_by_model(once).collect()), key=str) == sorted(
        map(tuple, R.count_by_model(twice).collect()), key=str
    )
