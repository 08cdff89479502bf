"""Flight history, latest operators and the unseen airline fleet.

Flights are reduced to one row per (tail, carrier) by a partial and final
aggregate before any ranking, so a busy or blank tail number is collapsed on
the map side. The latest carrier is then a rank over that small result: ties
are kept (two carriers on the last day give two rows), and a NULL carrier on
the last day ranks like a code and only drops out later, so an aircraft never
falls back to an earlier carrier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgap.functions.keys import is_good_report, tail_number
from fleetgap.functions.normalize import model_family
from fleetgap.operators.coverage import REGISTRY_KEY_COLUMNS, registry_coverage, registry_keys, unseen_aircraft
from fleetgap.sources.storage import fresh_dir, store_parquet


def last_flight_by_carrier(flights: DataFrame) -> DataFrame:
    """Latest flight date per (tail, carrier); NULLs form groups of their own."""
    return flights.groupBy("tailnum", "uniquecarrier").agg(F.max("flightdate").alias("date"))


def last_flight_by_tail(flights: DataFrame) -> DataFrame:
    """Latest flight date per tail over all carriers, flagged matched = 1."""
    per_carrier = last_flight_by_carrier(flights)
    return per_carrier.groupBy("tailnum").agg(
        F.max("date").alias("date"), F.lit(1).alias("matched")
    )


def latest_operator(flights: DataFrame) -> DataFrame:
    """Carrier or carriers that flew each tail on its last flight date.

    Rows without a tail or a date take no part.
    """
    per_carrier = last_flight_by_carrier(
        flights.filter(F.col("tailnum").isNotNull() & F.col("flightdate").isNotNull())
    )
    by_tail = Window.partitionBy("tailnum").orderBy(F.col("date").desc())
    return (
        per_carrier.withColumn("_rank", F.rank().over(by_tail))
        .filter(F.col("_rank") == 1)
        .select("tailnum", "uniquecarrier", "date")
    )


def attach_operator(aircraft: DataFrame, latest: DataFrame) -> DataFrame:
    """Add the latest carrier by tail number; aircraft without one are dropped.

    A tail whose last-day carrier is NULL is dropped as well.
    """
    operated = latest.filter(F.col("uniquecarrier").isNotNull()).select("tailnum", "uniquecarrier")
    keyed = aircraft.withColumn("_tail", tail_number("n_number"))
    return keyed.join(operated, keyed["_tail"] == operated["tailnum"], "inner").drop("_tail")


def carrier_names(carriers: DataFrame) -> DataFrame:
    """Distinct (code, name) pairs; a code with two names keeps both."""
    return carriers.select("unique_carrier", "unique_carrier_name").distinct()


def attach_carrier_name(fleet: DataFrame, names: DataFrame) -> DataFrame:
    """Add the airline name of each carrier code; unknown codes get NULL.

    The name table is a small dimension; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    return fleet.join(names, fleet["uniquecarrier"] == names["unique_carrier"], "left").drop(
        "unique_carrier"
    )


def attach_model(fleet: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the model family by model code; unknown codes are dropped.

    The family is computed on the catalog before the join, once per variant.
    """
    families = catalog.select(F.col("code"), model_family("model").alias("model"))
    return fleet.join(families, fleet["mfr_mdl_code"] == families["code"], "inner").drop("code")


UNSEEN_FLEET_COLUMNS = [
    "unique_carrier_name",
    "uniquecarrier",
    "mfr_mdl_code",
    "mode_s_code_hex",
    "type_aircraft",
    "tailnum",
    "model",
]


def unseen_with_operator(
    registry: DataFrame, good_reports: DataFrame, flights: DataFrame
) -> DataFrame:
    """Never-sighted registered aircraft that an airline flew last (stage 3)."""
    return attach_operator(unseen_aircraft(registry, good_reports), latest_operator(flights)).select(
        *REGISTRY_KEY_COLUMNS, "uniquecarrier", "tailnum"
    )


def unseen_airline_fleet_from_stage3(
    stage3: DataFrame, carriers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Stage 4: stage 3 rows with airline names and model families."""
    named = attach_carrier_name(stage3, carrier_names(carriers))
    return attach_model(named, catalog).select(*UNSEEN_FLEET_COLUMNS)


def unseen_airline_fleet(
    registry: DataFrame,
    good_reports: DataFrame,
    flights: DataFrame,
    carriers: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Airline aircraft never sighted, with carrier, airline name and family.

    ``good_reports`` are sightings already reduced to reliable reports.
    """
    stage3 = unseen_with_operator(registry, good_reports, flights)
    return unseen_airline_fleet_from_stage3(stage3, carriers, catalog)


def airline_fleet_coverage(
    registry: DataFrame, good_reports: DataFrame, flights: DataFrame
) -> DataFrame:
    """Every airline aircraft with its latest carrier and sighted address."""
    covered = registry_coverage(registry, good_reports)
    return attach_operator(covered, latest_operator(flights)).select(
        *REGISTRY_KEY_COLUMNS, "icao", "uniquecarrier", "tailnum"
    )


def carrier_name_conflicts(carriers: DataFrame) -> DataFrame:
    """Carrier codes listed under two or more distinct names."""
    return (
        carriers.select("unique_carrier", "unique_carrier_name")
        .filter(F.col("unique_carrier_name").isNotNull())
        .distinct()
        .groupBy("unique_carrier")
        .agg(F.count(F.lit(1)).alias("names"))
        .filter(F.col("names") >= 2)
    )


def unregistered_tails(flights: DataFrame, registry: DataFrame) -> DataFrame:
    """Tail numbers matching no current registration, with their flight counts."""
    counts = (
        flights.filter(F.col("tailnum").isNotNull())
        .groupBy("tailnum")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    tails = registry.select(tail_number("n_number").alias("_tail"))
    return counts.join(tails, counts["tailnum"] == tails["_tail"], "left_anti")


def unseen_since_last_flight(
    registry: DataFrame, good_reports: DataFrame, flights: DataFrame, feed_days: DataFrame
) -> DataFrame:
    """Stage 3 aircraft with their last flight date and its distance to the feed.

    ``first_feed_day`` is the earliest feed day (a scalar over the feed's
    day column); ``days_before_feed`` is how long before it the aircraft
    last flew, which separates long-retired aircraft from active ones.
    """
    latest = latest_operator(flights).filter(F.col("uniquecarrier").isNotNull())
    unseen = unseen_aircraft(registry, good_reports).withColumn("_tail", tail_number("n_number"))
    joined = unseen.join(latest, unseen["_tail"] == latest["tailnum"], "inner")
    first_day = feed_days.agg(F.min(F.to_date("date")).alias("d")).scalar()
    return joined.select(
        "n_number",
        "tailnum",
        "uniquecarrier",
        F.col("date").alias("last_flight"),
        first_day.alias("first_feed_day"),
        F.datediff(first_day, F.col("date")).alias("days_before_feed"),
    )


def daily_fleet_sightings(registry: DataFrame, good_reports: DataFrame, flights: DataFrame) -> DataFrame:
    """Per feed day: airline aircraft rows, how many that day saw, how many it missed.

    The fleet is every registration an airline flew last (as in
    ``airline_fleet_coverage``); it is stored once, so the flight history
    is scanned once for both the fleet size and the address counts. Each
    day's distinct reliable addresses are joined to those counts, so no
    day-by-aircraft listing is built; the fleet size enters as a scalar.
    """
    spark = registry.sparkSession
    fleet = store_parquet(
        attach_operator(registry_keys(registry), latest_operator(flights)).select("mode_s_code_hex"),
        fresh_dir(spark, "airline-fleet"),
    )
    holders = (
        fleet.filter(F.col("mode_s_code_hex").isNotNull())
        .groupBy(F.col("mode_s_code_hex").alias("_address"))
        .agg(F.count(F.lit(1)).alias("_held"))
    )
    total = fleet.agg(F.count(F.lit(1))).scalar()
    pairs = good_reports.select("date", "icao").distinct()
    per_day = (
        pairs.join(holders, pairs["icao"] == holders["_address"], "left")
        .groupBy("date")
        .agg(F.coalesce(F.sum("_held"), F.lit(0)).cast("bigint").alias("seen"))
    )
    return per_day.select(
        "date",
        total.alias("fleet"),
        "seen",
        (total - F.col("seen")).alias("unseen"),
    )


def feed_gap_days(registry: DataFrame, sightings: DataFrame, flights: DataFrame) -> DataFrame:
    """Airline aircraft seen at least once, with the feed days they went missing.

    Per fleet row (registration and latest carrier) whose address some
    reliable report carries: first and last day seen, days seen, and
    ``missed_days``, the feed days between first and last on which no
    reliable report carried it, be it that all reports of the day are flagged.
    Distinct (day, address) pairs are stored once; feed days get ordinals from a window over the day list (one row
    per feed day), so counting days in a range needs only equi-joins.
    """
    spark = registry.sparkSession
    reliable = F.when(is_good_report("bad"), F.col("icao")).alias("icao")
    pairs = store_parquet(sightings.select("date", reliable).distinct(), fresh_dir(spark, "day-address-pairs"))
    days = pairs.select("date").distinct()
    ordinals = days.withColumn("_ord", F.row_number().over(Window.orderBy("date")))
    per_address = (
        pairs.filter(F.col("icao").isNotNull())
        .groupBy("icao")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.count(F.lit(1)).alias("days_seen"),
        )
    )
    first = ordinals.select(F.col("date").alias("_first"), F.col("_ord").alias("_first_ord"))
    last = ordinals.select(F.col("date").alias("_last"), F.col("_ord").alias("_last_ord"))
    spans = (
        per_address.join(first, per_address["first_day"] == first["_first"])
        .join(last, per_address["last_day"] == last["_last"])
        .withColumn(
            "missed_days",
            (F.col("_last_ord") - F.col("_first_ord") + 1 - F.col("days_seen")).cast("bigint"),
        )
    )
    fleet = attach_operator(registry_keys(registry), latest_operator(flights))
    return fleet.join(spans, fleet["mode_s_code_hex"] == spans["icao"], "inner").select(
        "n_number", "uniquecarrier", "tailnum", "icao", "first_day", "last_day", "days_seen", "missed_days"
    )
