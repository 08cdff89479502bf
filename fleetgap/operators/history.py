"""Who flew and who held which aircraft when.

Flights are first reduced to one row per tail number and day, so that a blank or
placeholder tail with many flights has no more rows than there are days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgap.functions.keys import tail_number


def operator_periods(flights: DataFrame) -> DataFrame:
    """Unbroken runs of a tail's flight days on which one carrier flew it.

    Days without flights of the tail break no run; a day that only other carriers
    flew it does. Flights without a tail number or carrier take no part.
    """
    days = (
        flights.filter(F.col("tailnum").isNotNull() & F.col("uniquecarrier").isNotNull())
        .groupBy("tailnum", "uniquecarrier", "flightdate")
        .agg(F.count("*").alias("flights"))
    )
    of_tail = Window.partitionBy("tailnum").orderBy("flightdate")
    of_carrier = Window.partitionBy("tailnum", "uniquecarrier").orderBy("flightdate")
    # Within a run, both numbers go up by one from day to day.
    run = F.dense_rank().over(of_tail) - F.row_number().over(of_carrier)
    return (
        days.withColumn("run", run)
        .groupBy("tailnum", "uniquecarrier", "run")
        .agg(
            F.min("flightdate").alias("first_date"),
            F.max("flightdate").alias("last_date"),
            F.count("*").alias("flight_days"),
            F.sum("flights").alias("flights"),
        )
        .drop("run")
    )


def _calendar_date(text: str) -> Column:
    """A date written YYYYMMDD; NULL for anything else."""
    parts = F.regexp_replace(text, r"^([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
    return F.when(F.col(text).rlike(r"^[0-9]{8}\z"), parts.try_cast("date"))


def match_flights_to_registrations(flights: DataFrame, registry: DataFrame, deregistered: DataFrame) -> DataFrame:
    """Per tail number: its flights under a current, a cancelled and no registration.

    Registrations count from their issue date to the day before they were cancelled.
    Their beginnings and ends are put in order with the flights of the tail, and a
    running sum tells how many are in force on a day: no flight is paired with
    every registration of its number.
    """
    issued, cancelled = _calendar_date("cert_issue_date"), _calendar_date("cancel_date")
    tail = tail_number("n_number").alias("tailnum")

    def events(day: Column, **counts: int | Column) -> list[Column]:
        names = ("flights", "current", "cancelled")
        return [day.alias("day"), *(F.lit(counts.get(name, 0)).cast("long").alias(name) for name in names)]

    held = deregistered.select(tail, issued.alias("issued"), cancelled.alias("ended")).filter("issued < ended").distinct()
    parts = [
        flights.filter("tailnum is not null")
        .groupBy("tailnum", "flightdate")
        .agg(F.count("*").alias("n"))
        .select("tailnum", *events(F.col("flightdate"), flights=F.col("n"))),
        registry.select(tail, issued.alias("issued"))
        .filter("issued is not null")
        .distinct()
        .select("tailnum", *events(F.col("issued"), current=1)),
        held.select("tailnum", *events(F.col("issued"), cancelled=1)),
        held.select("tailnum", *events(F.col("ended"), cancelled=-1)),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    by_day = together.groupBy("tailnum", "day").agg(*(F.sum(c).alias(c) for c in ("flights", "current", "cancelled")))
    so_far = Window.partitionBy("tailnum").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    state = (
        F.when(F.sum("current").over(so_far) > 0, "current")
        .when(F.sum("cancelled").over(so_far) > 0, "cancelled")
        .otherwise("unmatched")
    )
    return (
        by_day.select("tailnum", "flights", state.alias("state"))
        .groupBy("tailnum")
        .agg(
            F.sum("flights").alias("flights"),
            *(
                F.sum(F.when(F.col("state") == s, F.col("flights")).otherwise(0)).alias(s)
                for s in ("current", "cancelled", "unmatched")
            ),
        )
        .filter("flights > 0")
    )
