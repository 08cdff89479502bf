"""Flights and reports in the order of time: names in force, flights rebuilt, silences.

A busy aircraft may hold a large share of all reports. Its reports are first brought
together by short stretches of time, and only the stretches are put in order per aircraft.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgap.functions.keys import tail_number
from fleetgap.operators.coverage import registry_coverage
from fleetgap.operators.sightings import good_sightings


def _micros(time: Column | str) -> Column:
    """Microseconds of a wall-clock time since 1970, whatever the session's time zone and its summer time."""
    time = F.col(time) if isinstance(time, str) else time
    minutes = (F.unix_date(time.cast("date")).cast("long") * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long")


def _stretch(time: str, seconds: int) -> Column:
    """The number of the stretch of so many seconds that a wall-clock time lies in."""
    return F.floor(_micros(time) / F.lit(seconds * 1_000_000))


def name_periods(carriers: DataFrame) -> DataFrame:
    """(code, name, since, until) for each name of a carrier; ``until`` is the next one's start.

    Rows without a calendar date as YYYY-MM-DD are left out. Of names that start on one day,
    the first in character order counts.
    """
    text = F.col("start_date_source")
    since = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
    names = (
        carriers.select(F.col("unique_carrier").alias("code"), since.alias("since"), "unique_carrier_name")
        .filter("code is not null and since is not null")
        .groupBy("code", "since")
        .agg(F.min("unique_carrier_name").alias("unique_carrier_name"))
    )
    return names.withColumn("until", F.lead("since").over(Window.partitionBy("code").orderBy("since")))


def flights_with_airline_name(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Every flight once, with the airline name in force on its date.

    A name stays in force until the carrier's next one starts; before the first there is none.
    """
    on_date = (F.col("flightdate") >= F.col("since")) & (F.col("until").isNull() | (F.col("flightdate") < F.col("until")))
    named = flights.join(name_periods(carriers), (F.col("uniquecarrier") == F.col("code")) & on_date, "left")
    return named.select(*(flights[c] for c in flights.columns), "unique_carrier_name")


def flights_from_reports(sightings: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per aircraft and run of reliable reports without a longer silence than the gap.

    Reports are in order of position time, whenever they arrived. ``call`` is the call sign
    on most of them; of equally frequent ones, the first in character order.

    Reports within a stretch as long as the gap belong together anyway, so each aircraft has
    no more rows to put in order than there are stretches and call signs.
    """
    pieces = (
        good_sightings(sightings)
        .filter("icao is not null")
        .groupBy("icao", _stretch("pos_time", gap_seconds).alias("stretch"), "call")
        .agg(F.min("pos_time").alias("started_at"), F.max("pos_time").alias("ended_at"), F.count("*").alias("reports"))
    )
    in_order = Window.partitionBy("icao").orderBy("started_at")
    before = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn("silence", _micros("started_at") - _micros(before))
    starts = F.col("silence").isNull() | (F.col("silence") > gap_seconds * 1_000_000)
    flight = F.count(F.when(starts, 1)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    by_call = (
        pieces.withColumn("flight", flight)
        .groupBy("icao", "flight", "call")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("reports").alias("reports"))
    )
    most = F.min(F.when(F.col("call").isNotNull(), F.struct(-F.col("reports"), F.col("call"))))["call"]
    return (
        by_call.groupBy("icao", "flight")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("reports").alias("reports"),
            most.alias("call"),
        )
        .drop("flight")
    )


def reporting_gaps_by_type(sightings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How long aircraft of each type stay silent between reliable reports: number, median, 95th percentile.

    A gap lies between neighbouring distinct position times of one address and type. The
    quantiles are sketches, off by one rank in ``accuracy`` at most. Times are put in order
    hour by hour; the gaps between an aircraft's hours come from their first and last times.
    Equal times are neighbours in that order, without a gap, so no task has to hold the distinct ones.
    Sorting takes less memory than grouping here, since many aircraft have few reports an hour.
    """
    hours = ["icao", "type", "hour"]
    times = (
        good_sightings(sightings)
        .filter("icao is not null")
        .select("icao", "type", _stretch("pos_time", 3600).alias("hour"), _micros("pos_time").alias("time"))
        .repartition(*hours)  # serves the order of the times and the hours' ends
    )
    in_order = Window.partitionBy(*hours).orderBy("time")
    within = times.select("type", (F.col("time") - F.lag("time").over(in_order)).alias("gap"))
    ends = times.select(
        *hours,
        F.first("time").over(in_order).alias("first"),
        F.col("time").alias("last"),
        F.lead("time").over(in_order).alias("next"),
    ).filter("next is null")
    before = F.lag("last").over(Window.partitionBy("icao", "type").orderBy("hour"))
    between = ends.select("type", (F.col("first") - before).alias("gap"))
    seconds = F.col("gap") / 1e6
    return (
        within.unionByName(between)
        .filter("gap > 0")
        .groupBy("type")
        .agg(F.count("*").alias("gaps"), F.percentile_approx(seconds, [0.5, 0.95], accuracy).alias("q"))
        .select("type", "gaps", F.col("q")[0].alias("median_seconds"), F.col("q")[1].alias("p95_seconds"))
    )


def unseen_traffic_by_airport(flights: DataFrame, registry: DataFrame, sightings: DataFrame) -> DataFrame:
    """Per airport and year: flights by aircraft that reliable reports carry, never carry, or that have no registration.

    A flight counts at both its airports, once if they are the same. Flights are counted by
    tail number and route before they meet the registry, so a blank tail number is no hot key.
    """
    tails = (
        registry_coverage(registry, good_sightings(sightings))
        .groupBy(tail_number("n_number").alias("tail"))
        .agg(F.max(F.col("icao").isNotNull()).alias("heard"))
    )
    routes = flights.groupBy("tailnum", F.year("flightdate").alias("year"), "origin", "dest").agg(F.count("*").alias("n"))
    known = routes.join(tails, F.col("tailnum") == F.col("tail"), "left")

    def flown(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    heard = F.col("heard")
    return (
        known.withColumn("airport", F.explode(F.array_distinct(F.array("origin", "dest"))))
        .groupBy("airport", "year")
        .agg(
            F.sum("n").alias("flights"),
            flown(heard).alias("seen"),
            flown(~heard).alias("unseen"),
            flown(heard.isNull()).alias("unregistered"),
        )
        .withColumn("unseen_share", F.try_divide(F.col("unseen").cast("double"), F.col("seen") + F.col("unseen")))
    )
