"""Registry against feed: matching rules, invariants and edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetgap.operators import coverage as V
from fleetgap.operators.sightings import good_sightings

REG = "n_number string, mfr_mdl_code string, mode_s_code_hex string, type_aircraft string, name string"
SIG = "icao string, bad boolean, type string, op_icao string"


def _registry(spark):
    # Made-up registrations: padded addresses, a shared one, one missing.
    return spark.createDataFrame(
        [
            ("1    ", "0100101", "A00001    ", "5", "OWNER ONE"),
            ("2    ", "0100101", "A00002    ", "5", "OWNER TWO"),
            ("3    ", "0100102", None, "4", "NO ADDRESS"),
            ("4    ", "0100102", "A00004    ", "H", "SHARED A"),
            ("5    ", "0100103", "A00004    ", "5", "SHARED B"),
            ("6    ", "0100103", "A00006    ", "6", "ONLY BAD"),
            ("7    ", "0100103", "A00007    ", "6", "NULL FLAG"),
        ],
        REG,
    )


def _sightings(spark):
    # Made-up reports: repeats, lower-case and padded addresses, unreliable flags.
    return spark.createDataFrame(
        [
            ("A00001", False, "B737", "OP1"),
            ("A00001", False, "B737", "OP1"),
            ("a00002", False, "B737", "OP1"),
            ("A00002 ", False, "B737", "OP1"),
            ("A00004", False, "E145", None),
            ("A00004", False, "E145", None),
            ("A00004", False, "E145", None),
            ("A00006", True, "C172", None),
            ("A00007", None, "C172", None),
            (None, False, "C172", None),
            ("", False, None, None),
        ],
        SIG,
    )


def test_unseen_and_seen_split_the_registry(spark):
    reg, sig = _registry(spark), good_sightings(_sightings(spark))
    unseen = {r.n_number.strip() for r in V.unseen_aircraft(reg, sig).collect()}
    seen = {r.n_number.strip() for r in V.seen_aircraft(reg, sig).collect()}
    # padded registry address matches; lower case and padded feed addresses do not;
    # only-bad and NULL-flag reports do not count; a NULL address is unseen
    assert seen == {"1", "4", "5"}
    assert unseen == {"2", "3", "6", "7"}
    assert not seen & unseen
    assert len(seen | unseen) == reg.count()


def test_repeated_reports_change_nothing(spark):
    reg, sig = _registry(spark), good_sightings(_sightings(spark))
    doubled = sig.unionByName(sig)
    assert sorted(V.unseen_aircraft(reg, sig).collect()) == sorted(V.unseen_aircraft(reg, doubled).collect())
    assert V.registry_coverage(reg, doubled).count() == reg.count()


def test_coverage_keeps_one_row_per_registry_row(spark):
    reg, sig = _registry(spark), good_sightings(_sightings(spark))
    rows = {r.n_number.strip(): r.icao for r in V.registry_coverage(reg, sig).collect()}
    assert rows == {"1": "A00001", "2": None, "3": None, "4": "A00004", "5": "A00004", "6": None, "7": None}


def test_identify_addresses_one_row_per_registration(spark):
    reg, sig = _registry(spark), _sightings(spark)
    rows = V.identify_addresses(sig, reg).collect()
    shared = [r for r in rows if r.icao == "A00004"]
    assert sorted(r.n_number for r in shared) == ["4    ", "5    "]
    assert [r.n_number for r in rows if r.icao is None] == [None]
    assert [r.n_number for r in rows if r.icao == "a00002"] == [None]
    registered = V.registered_addresses(V.identify_addresses(sig, reg))
    assert registered.filter(F.col("n_number").isNull()).count() == 0


def test_key_cardinality_counts_null_once(spark):
    df = spark.createDataFrame([("A",), ("A",), (None,), (None,)], "k string")
    assert V.key_cardinality(df, "k").collect()[0][0] == 2


def test_match_rates_on_empty_input(spark):
    reg = spark.createDataFrame([], REG)
    sig = spark.createDataFrame([], SIG)
    rows = {r.direction: (r.total, r.matched, r.share) for r in V.match_rates(reg, sig).collect()}
    assert rows == {"feed_to_registry": (0, 0, None), "registry_to_feed": (0, 0, None)}


def test_match_rates_directions(spark):
    reg, sig = _registry(spark), _sightings(spark)
    rows = {r.direction: (r.total, r.matched) for r in V.match_rates(reg, sig).collect()}
    # distinct non-NULL icao: A00001 a00002 'A00002 ' A00004 A00006 A00007 '' -> 7, of which 4 known
    assert rows["feed_to_registry"] == (7, 4)
    # registry rows whose address was reported, flags ignored: 1, 4, 5, 6, 7
    assert rows["registry_to_feed"] == (7, 5)


def test_registration_mismatches(spark):
    # Made-up registrations and reports: one address reported with the right
    # registration, one with another aircraft's, one shared by two holders.
    reg = spark.createDataFrame(
        [
            ("100  ", "A00001    "),
            ("200  ", "A00002    "),
            ("301  ", "A00003    "),
            ("302  ", "A00003    "),
        ],
        "n_number string, mode_s_code_hex string",
    )
    reports = spark.createDataFrame(
        [
            ("A00001", "N100"), ("A00001", "N100"),
            ("A00002", "N999"), ("A00002", "N999"), ("A00002", None),
            ("A00003", "N302"), ("A00003", "N303"),
            ("B00000", "N1"),
        ],
        "icao string, reg string",
    )
    rows = sorted(map(tuple, V.registration_mismatches(reports, reg).collect()))
    assert rows == [("A00002", "N999", 2, 1), ("A00003", "N303", 1, 2)]
