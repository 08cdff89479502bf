"""Jobs that profile the transponder feed and its match with the registries.

Each function takes a session and the folder holding the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgap.functions.keys import clean_address
from fleetgap.operators import approx as AP
from fleetgap.operators import coverage as V
from fleetgap.operators import fleet as FL
from fleetgap.operators import quality as Q
from fleetgap.operators import sightings as S
from fleetgap.operators.identity import airframe_identity_groups as _identity_groups
from fleetgap.operators.snapshots import snapshot_consistency as _snapshot_consistency
from fleetgap.sources.storage import fresh_dir
from fleetgap.sources.tables import FleetTables


def distinct_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct address in reliable reports (exact text)."""
    t = FleetTables(spark, folder)
    return S.distinct_addresses(S.good_sightings(t.sightings))


def key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct address values of registry and feed, NULL as a value."""
    t = FleetTables(spark, folder)
    reg = V.key_cardinality(t.registry, "mode_s_code_hex").select(
        F.lit("registry").alias("dataset"), "distinct_values"
    )
    feed = V.key_cardinality(t.sightings, "icao").select(
        F.lit("sightings").alias("dataset"), "distinct_values"
    )
    return reg.unionByName(feed)


def identify_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Each sighted address with the registrations that hold it, or NULLs."""
    t = FleetTables(spark, folder)
    return V.identify_addresses(t.sightings, t.registry, "icao")


def registered_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Sighted addresses that belong to a registration."""
    return V.registered_addresses(identify_addresses(spark, folder))


def count_by_type_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reliable airframes per type designator and operator."""
    t = FleetTables(spark, folder)
    return S.count_by_type_operator(S.distinct_airframes(S.good_sightings(t.sightings)))


def identify_receiver_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses heard by the private receiver, identified against the registry."""
    t = FleetTables(spark, folder)
    return V.identify_addresses(t.receiver_log, t.registry, "hexid")


def receiver_match_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the receiver's distinct addresses found in the registry."""
    t = FleetTables(spark, folder)
    return V.receiver_match_rates(t.receiver_log, t.registry)


def feed_match_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, matches and shares between feed and registry, both directions."""
    t = FleetTables(spark, folder)
    return V.match_rates(t.registry, t.sightings)


def feed_quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed day: volume, flags, unusable addresses, late and repeated rows."""
    return Q.feed_quality_by_day(FleetTables(spark, folder).sightings)


def snapshot_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed day checks of the raw feed responses."""
    return _snapshot_consistency(FleetTables(spark, folder).feed_snapshots)


def daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed day: distinct reliable addresses and registry rows they cover.

    One distinct pass over (day, address) pairs of reliable reports; a day
    whose reliable reports carry no address keeps its row with zeros.
    """
    t = FleetTables(spark, folder)
    pairs = S.good_sightings(t.sightings).select("date", "icao").distinct()
    holders = (
        t.registry.select(clean_address("mode_s_code_hex").alias("address"))
        .filter(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.count(F.lit(1)).alias("_held"))
    )
    return (
        pairs.join(holders, pairs["icao"] == holders["address"], "left")
        .groupBy("date")
        .agg(
            F.count("icao").alias("addresses"),
            F.coalesce(F.sum("_held"), F.lit(0)).cast("bigint").alias("registry_rows_seen"),
        )
    )


def carrier_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier codes listed under more than one name."""
    return FL.carrier_name_conflicts(FleetTables(spark, folder).carriers)


def shared_registry_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses held by more than one current registration."""
    return V.shared_registry_addresses(FleetTables(spark, folder).registry)


def unregistered_tails(spark: SparkSession, folder: str) -> DataFrame:
    """Flight tail numbers matching no current registration."""
    t = FleetTables(spark, folder)
    return FL.unregistered_tails(t.flights, t.registry)


def deregistered_addresses_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Reliably sighted addresses known only from cancelled registrations."""
    t = FleetTables(spark, folder)
    return V.deregistered_addresses_seen(S.good_sightings(t.sightings), t.registry, t.deregistered)


def registry_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Registry defects that hide aircraft or drop them from reports."""
    t = FleetTables(spark, folder)
    return Q.registry_quality_profile(t.registry, t.aircraft_catalog)


def flight_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: tail and carrier defects and repeated rows of flight history."""
    t = FleetTables(spark, folder)
    return Q.flight_quality_profile(t.flights, t.carriers)


def approx_distinct_addresses_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reliable addresses per feed day."""
    good = S.good_sightings(FleetTables(spark, folder).sightings)
    return AP.approx_distinct_per(good, "date", "icao", "approx_addresses")


def addresses_over_day_ranges(spark: SparkSession, folder: str, summaries: str | None = None) -> DataFrame:
    """Estimated distinct reliable addresses over every range of feed days, from stored day summaries.

    Summaries are kept in the given folder, or in a new one.
    """
    summaries = summaries or fresh_dir(spark, "day-summaries")
    AP.summarize_days(FleetTables(spark, folder).sightings, summaries)
    return AP.addresses_over_day_ranges(spark, summaries)


def approx_airframes_per_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct addresses flown per operator code."""
    good = S.good_sightings(FleetTables(spark, folder).sightings)
    return AP.approx_distinct_per(
        good.filter(F.col("op_icao").isNotNull()), "op_icao", "icao", "approx_aircraft"
    )


def approx_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled estimate of the share of sighted addresses in the registry."""
    t = FleetTables(spark, folder)
    return AP.approx_match_rate(S.good_sightings(t.sightings), t.registry)


def feed_quality_by_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Per operator code: reports, unreliable reports and share, distinct addresses."""
    return S.feed_quality_by_operator(FleetTables(spark, folder).sightings)


def coverage_by_registrant_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per registrant state: registrations, reliably sighted ones and the seen share."""
    t = FleetTables(spark, folder)
    return V.coverage_by_registry_column(t.registry, S.good_sightings(t.sightings), "state")


def receiver_coverage_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses the private receiver heard that no reliable report carries."""
    t = FleetTables(spark, folder)
    return V.receiver_coverage_gap(t.receiver_log, S.good_sightings(t.sightings))


def registration_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Registered addresses reliably reported with another aircraft's registration."""
    t = FleetTables(spark, folder)
    return V.registration_mismatches(S.good_sightings(t.sightings), t.registry)


def airframe_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Registration numbers grouped by shared transponder addresses."""
    t = FleetTables(spark, folder)
    return _identity_groups(t.registry, t.deregistered)
