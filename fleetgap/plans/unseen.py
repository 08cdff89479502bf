"""Jobs of the unseen-airline analysis, each reading the stored tables.

Every function takes a session and the folder that holds the tables and
returns a lazy DataFrame. The analysis runs in four stages:

1. registry rows whose address never appears in a reliable report;
2. the carrier or carriers on each tail's last flight day;
3. stage 1 aircraft that an airline flew last, with that carrier;
4. stage 3 rows with airline names and model families.

Reports count stage 3 or stage 4 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgap.operators import catalog as C
from fleetgap.operators import coverage as V
from fleetgap.operators import fleet as FL
from fleetgap.operators import reports as R
from fleetgap.operators.sightings import good_sightings
from fleetgap.sources.storage import fresh_dir, store_parquet
from fleetgap.sources.tables import FleetTables


def _good(t: FleetTables) -> DataFrame:
    return good_sightings(t.sightings)


def unseen_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Registered aircraft never seen in a reliable report (stage 1)."""
    t = FleetTables(spark, folder)
    return V.unseen_aircraft(t.registry, _good(t))


def seen_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Registered aircraft seen in at least one reliable report."""
    t = FleetTables(spark, folder)
    return V.seen_aircraft(t.registry, _good(t))


def registry_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Every registry row with its reliably sighted address or NULL."""
    t = FleetTables(spark, folder)
    return V.registry_coverage(t.registry, _good(t))


def last_flight_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Latest flight date of each tail with each carrier."""
    return FL.last_flight_by_carrier(FleetTables(spark, folder).flights)


def last_flight_by_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Latest flight date of each tail over all carriers."""
    return FL.last_flight_by_tail(FleetTables(spark, folder).flights)


def latest_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Carriers on each tail's last flight date (stage 2)."""
    return FL.latest_operator(FleetTables(spark, folder).flights)


def carrier_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct carrier code and name pairs."""
    return FL.carrier_names(FleetTables(spark, folder).carriers)


def unseen_with_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Unseen aircraft an airline flew last, with that carrier (stage 3)."""
    t = FleetTables(spark, folder)
    return FL.unseen_with_operator(t.registry, _good(t), t.flights)


def unseen_airline_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Unseen airline aircraft with carrier, airline name and family (stage 4)."""
    t = FleetTables(spark, folder)
    return FL.unseen_airline_fleet(t.registry, _good(t), t.flights, t.carriers, t.aircraft_catalog)


def count_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Unseen airline aircraft rows per model family, largest first."""
    return R.count_by_model(unseen_airline_fleet(spark, folder))


def count_by_model_airline(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """The largest unseen families broken down by airline name."""
    return R.count_by_top_model_airline(unseen_airline_fleet(spark, folder), top)


def count_by_aircraft_type(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 3 rows per registry aircraft type."""
    return R.count_by_aircraft_type(unseen_with_operator(spark, folder))


def count_by_code_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 3 rows per five-character model-code prefix."""
    return R.count_by_code_prefix(unseen_with_operator(spark, folder))


def _top_prefixes(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return R.top_prefixes(count_by_code_prefix(spark, folder), k)


def catalog_by_prefix(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Catalog variants under the most common unseen-airline prefixes."""
    t = FleetTables(spark, folder)
    return C.catalog_by_prefix(t.aircraft_catalog, _top_prefixes(spark, folder, k))


def airline_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Model-by-airline counts summed per airline."""
    return R.airline_totals(count_by_model_airline(spark, folder))


def airline_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Airlines positioned by their total, largest first."""
    return R.airline_positions(airline_totals(spark, folder))


def airline_model_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Model-by-airline counts in airline position order."""
    return R.airline_model_breakdown(count_by_model_airline(spark, folder))


def tier_models(spark: SparkSession, folder: str) -> DataFrame:
    """The three largest unseen families as the top tier, the rest after."""
    return R.tier_models(R.count_rows_by(unseen_airline_fleet(spark, folder), ["model"]))


def model_report_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Model report with each family's manufacturer and plane label."""
    t = FleetTables(spark, folder)
    counts = R.count_rows_by(unseen_airline_fleet(spark, folder), ["model"])
    return R.model_report_labels(counts, t.aircraft_catalog)


def unseen_by_manufacturer(spark: SparkSession, folder: str) -> DataFrame:
    """Unseen airline aircraft per normalized manufacturer."""
    t = FleetTables(spark, folder)
    return R.unseen_by_manufacturer(unseen_airline_fleet(spark, folder), t.aircraft_catalog)


def unseen_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Unseen airline aircraft per airline name."""
    return R.unseen_by_airline(unseen_airline_fleet(spark, folder))


def airline_fleet_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Every airline aircraft with its latest carrier and sighted address."""
    t = FleetTables(spark, folder)
    return FL.airline_fleet_coverage(t.registry, _good(t), t.flights)


def coverage_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Per airline name: fleet size, reliably seen aircraft and seen share."""
    t = FleetTables(spark, folder)
    covered = airline_fleet_coverage(spark, folder)
    named = FL.attach_carrier_name(covered, FL.carrier_names(t.carriers))
    return R.coverage_by(named, "unique_carrier_name")


def fleet_coverage_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Airline aircraft and unseen ones by model family and airline, with all subtotals."""
    t = FleetTables(spark, folder)
    covered = FL.attach_model(airline_fleet_coverage(spark, folder), t.aircraft_catalog)
    return R.coverage_subtotals(FL.attach_carrier_name(covered, FL.carrier_names(t.carriers)))


def airline_model_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Unseen aircraft per airline, with a column for each of the three largest families."""
    fleet = unseen_airline_fleet(spark, folder).select("model", "unique_carrier_name")
    fleet = store_parquet(fleet, fresh_dir(spark, "unseen-fleet"))
    largest = R.top_models(R.count_by_model(fleet), 3).collect()
    return R.airline_model_matrix(fleet, [row.model for row in largest])


def coverage_by_model_family(spark: SparkSession, folder: str) -> DataFrame:
    """Per model family: fleet size, reliably seen aircraft and seen share."""
    t = FleetTables(spark, folder)
    covered = FL.attach_model(airline_fleet_coverage(spark, folder), t.aircraft_catalog)
    return R.coverage_by(covered, "model")


def coverage_by_aircraft_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per registry aircraft type: airline aircraft, reliably seen ones and the seen share."""
    return R.coverage_by(airline_fleet_coverage(spark, folder), "type_aircraft")


def unseen_since_last_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Unseen airline aircraft with their last flight and days before the first feed day."""
    t = FleetTables(spark, folder)
    return FL.unseen_since_last_flight(t.registry, _good(t), t.flights, t.sightings.select("date"))


def daily_unseen_airline_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed day: airline aircraft, those reliably seen that day and those not."""
    t = FleetTables(spark, folder)
    return FL.daily_fleet_sightings(t.registry, _good(t), t.flights)


def feed_gap_days(spark: SparkSession, folder: str) -> DataFrame:
    """Airline aircraft seen at least once, with the feed days they went missing."""
    t = FleetTables(spark, folder)
    return FL.feed_gap_days(t.registry, t.sightings, t.flights)


def catalog_group_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-wing variants of the top unseen prefixes, with manufacturer and group."""
    t = FleetTables(spark, folder)
    return C.group_report_rows(t.aircraft_catalog, _top_prefixes(spark, folder))


def count_by_model_group(spark: SparkSession, folder: str) -> DataFrame:
    """Variants per model group among the top-prefix fixed-wing variants."""
    return C.count_by_model_group(catalog_group_rows(spark, folder))


def top_model_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The six most frequent model groups."""
    return C.top_model_groups(count_by_model_group(spark, folder))


def catalog_group_report(spark: SparkSession, folder: str) -> DataFrame:
    """Variants per (model group, manufacturer) within the six largest groups."""
    t = FleetTables(spark, folder)
    return C.catalog_group_report(t.aircraft_catalog, _top_prefixes(spark, folder))
