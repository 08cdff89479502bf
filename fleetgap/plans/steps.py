"""Single analysis steps applied to the stored tables.

Each function runs one building block of the analysis over whole tables, so
a step can be inspected, tested or reused on its own: the filters,
projections, joins and column rules that the larger jobs compose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgap.operators import catalog as C
from fleetgap.operators import columns as K
from fleetgap.operators import coverage as V
from fleetgap.operators import fleet as FL
from fleetgap.operators import reports as R
from fleetgap.operators import sightings as S
from fleetgap.plans import unseen
from fleetgap.sources.catalog_tables import query_views as _query_views
from fleetgap.sources.tables import FleetTables, read_flights as _read_flights, table_path

# The flagship report stated in SQL over named intermediate frames.
MODEL_REPORT_SQL = """
SELECT model, count(*) AS cnt
FROM fleet
GROUP BY model
ORDER BY cnt DESC, model ASC NULLS LAST
"""


def read_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flight history as stored."""
    return _read_flights(spark, table_path(folder, "flights"))


def good_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Reports the feed did not flag as unreliable."""
    return S.good_sightings(FleetTables(spark, folder).sightings)


def sighting_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The seventeen feed fields of every report."""
    return S.sighting_fields(FleetTables(spark, folder).sightings)


def distinct_airframes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (address, type, operator) of reliable reports."""
    return S.distinct_airframes(S.good_sightings(FleetTables(spark, folder).sightings))


def registry_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Number, model code, trimmed address and type of every registration."""
    return V.registry_keys(FleetTables(spark, folder).registry)


def filter_matched(spark: SparkSession, folder: str) -> DataFrame:
    """The matched side of registry coverage: registrations reliably sighted."""
    return V.filter_matched(unseen.registry_coverage(spark, folder), "icao", matched=True)


def match_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, matches and shares between feed and registry, both directions."""
    t = FleetTables(spark, folder)
    return V.match_rates(t.registry, t.sightings)


def attach_carrier_name(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 3 rows with the airline name of their carrier code."""
    t = FleetTables(spark, folder)
    return FL.attach_carrier_name(unseen.unseen_with_operator(spark, folder), FL.carrier_names(t.carriers))


def attach_model(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 3 rows with their model family; unknown model codes drop."""
    t = FleetTables(spark, folder)
    return FL.attach_model(unseen.unseen_with_operator(spark, folder), t.aircraft_catalog)


def filter_models(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """Unseen airline fleet rows of the largest model families."""
    fleet = unseen.unseen_airline_fleet(spark, folder)
    return R.filter_models(fleet, R.top_models(R.count_rows_by(fleet, ["model"]), top))


def fixed_wing(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog variants of fixed-wing types."""
    return C.fixed_wing(FleetTables(spark, folder).aircraft_catalog)


def _top_prefixes(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return R.top_prefixes(unseen.count_by_code_prefix(spark, folder), k)


def catalog_in_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows under the most common unseen-airline code prefixes."""
    return C.catalog_in_prefixes(FleetTables(spark, folder).aircraft_catalog, _top_prefixes(spark, folder))


def merge_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows joined to the prefix counts, keeping both sides' columns."""
    return C.merge_prefixes(FleetTables(spark, folder).aircraft_catalog, _top_prefixes(spark, folder))


def rows_in_top_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Kept catalog rows whose model group is among the six most frequent."""
    return C.rows_in_top_groups(unseen.catalog_group_rows(spark, folder))


def count_by_group_manufacturer(spark: SparkSession, folder: str) -> DataFrame:
    """Variants per (model group, manufacturer) within the six largest groups."""
    return C.count_by_group_manufacturer(unseen.catalog_group_rows(spark, folder))


def with_clean_address(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations with the address stripped of its padding."""
    return K.with_clean_address(FleetTables(spark, folder).registry)


def with_tail_number(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations with their flight-history tail number."""
    return K.with_tail_number(FleetTables(spark, folder).registry)


def with_code_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations with the five-character prefix of their model code."""
    return K.with_code_prefix(FleetTables(spark, folder).registry)


def with_aircraft_type_label(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations with the readable label of their type code."""
    return K.with_aircraft_type_label(FleetTables(spark, folder).registry)


def with_plane_label(spark: SparkSession, folder: str) -> DataFrame:
    """The model report with each family's manufacturer and plane label."""
    t = FleetTables(spark, folder)
    return K.with_plane_label(unseen.count_by_model(spark, folder), t.aircraft_catalog)


def query_views(spark: SparkSession, folder: str) -> DataFrame:
    """The model report computed by SQL over the named stage-4 frame."""
    return _query_views(spark, MODEL_REPORT_SQL, fleet=unseen.unseen_airline_fleet(spark, folder))

