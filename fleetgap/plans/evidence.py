"""Jobs that look behind the reports: traces of unseen aircraft, operators over time, hourly volume.

Each function takes a session and the folder (or other source) of the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgap.operators import evidence as E
from fleetgap.operators import history as H
from fleetgap.operators import owners as O
from fleetgap.operators import traffic as TR
from fleetgap.operators.catalog import catalog_by_prefix
from fleetgap.sources.catalog_tables import snapshot_table
from fleetgap.sources.tables import FleetTables, Source


def reports_per_hour_profile(spark: SparkSession, folder: str | Source) -> DataFrame:
    """Reliable reports and addresses per feed day and hour, quiet hours included."""
    return E.reports_per_hour(FleetTables(spark, folder).sightings)


def consolidate_airframes(spark: SparkSession, folder: str | Source) -> DataFrame:
    """One record per reliably reported address, conflicting fields settled."""
    return E.consolidate_airframes(FleetTables(spark, folder).sightings)


def check_operator_codes(spark: SparkSession, folder: str | Source) -> DataFrame:
    """Reported operator codes of airline aircraft against their carrier's designators."""
    t = FleetTables(spark, folder)
    return E.check_operator_codes(t.registry, t.sightings, t.flights, t.carrier_designators)


def explain_unseen_aircraft(spark: SparkSession, folder: str | Source) -> DataFrame:
    """What traces of a transponder never-sighted aircraft left."""
    t = FleetTables(spark, folder)
    return E.explain_unseen_aircraft(t.registry, t.sightings, t.flights, t.receiver_log)


def operator_periods(spark: SparkSession, folder: str | Source) -> DataFrame:
    """Which carrier flew which aircraft from when to when."""
    return H.operator_periods(FleetTables(spark, folder).flights)


def match_flights_to_registrations(spark: SparkSession, folder: str | Source) -> DataFrame:
    """Flights per tail number under current, cancelled and no registrations."""
    t = FleetTables(spark, folder)
    return H.match_flights_to_registrations(t.flights, t.registry, t.deregistered)


def merge_transponder_sources(spark: SparkSession, folder: str | Source) -> DataFrame:
    """What the feed, its raw responses and the private receiver heard of each address."""
    t = FleetTables(spark, folder)
    return E.merge_transponder_sources(t.sightings, t.feed_snapshots, t.receiver_log, t.registry)


def match_owners_to_airlines(spark: SparkSession, folder: str | Source) -> DataFrame:
    """Registrations whose owner's name resembles an airline's."""
    t = FleetTables(spark, folder)
    return O.match_owners_to_airlines(t.registry, t.carriers, t.flights)


def flights_with_airline_name(spark: SparkSession, folder: str | Source) -> DataFrame:
    """Every flight with the airline name in force on its date."""
    t = FleetTables(spark, folder)
    return TR.flights_with_airline_name(t.flights, t.carriers)


def flights_from_reports(spark: SparkSession, folder: str | Source) -> DataFrame:
    """Flights rebuilt from reliable reports: runs without half an hour of silence."""
    return TR.flights_from_reports(FleetTables(spark, folder).sightings, gap_seconds=1800)


def reporting_gaps_by_type(spark: SparkSession, folder: str | Source) -> DataFrame:
    """How long aircraft of each type stay silent between reliable reports."""
    return TR.reporting_gaps_by_type(FleetTables(spark, folder).sightings)


def unseen_traffic_by_airport(spark: SparkSession, folder: str | Source) -> DataFrame:
    """Flights per airport and year by aircraft seen, unseen and unregistered."""
    t = FleetTables(spark, folder)
    return TR.unseen_traffic_by_airport(t.flights, t.registry, t.sightings)


def feed_day_fleet_report(
    spark: SparkSession, folder: str | Source, days: list[str], families: list[str], prefixes: list[str], variants: str
) -> DataFrame:
    """Unseen airline aircraft of the chosen families on each chosen feed day, by family and airline.

    The catalog's variants under the chosen code prefixes are kept beside it, in the
    managed table ``variants``, which a rerun replaces.
    """
    t = FleetTables(spark, folder)
    snapshot_table(catalog_by_prefix(t.aircraft_catalog, prefixes).select("code", "mfr", "model"), variants)
    return E.unseen_fleet_by_day(
        t.registry, t.sightings, t.flights, t.carriers, t.aircraft_catalog, days, families
    )
