"""What the feed's own fields say about an aircraft, and how far to trust a missing one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgap.functions.keys import REGISTRY_ADDRESS_PATTERN, is_good_report, tail_number
from fleetgap.operators.coverage import registry_keys, unseen_aircraft
from fleetgap.operators.fleet import attach_carrier_name, attach_model, attach_operator, carrier_names, latest_operator
from fleetgap.operators.sightings import good_sightings
from fleetgap.operators.snapshots import flatten_snapshots
from fleetgap.sources.storage import fresh_dir, store_parquet


def reports_per_hour(sightings: DataFrame) -> DataFrame:
    """Reliable reports and distinct addresses per feed day and hour of position time.

    Late reports stay under the day they arrived on. Each hour of every feed day has
    a row, with zeros where the feed was quiet.
    """
    good = is_good_report("bad")
    counts = sightings.groupBy(
        "date", F.to_date("pos_time").alias("event_day"), F.hour("pos_time").alias("hour")
    ).agg(
        F.count(F.when(good, 1)).alias("reports"),
        F.count_distinct(F.when(good, F.col("icao"))).alias("addresses"),
    )
    own_day, zero = F.col("date").try_cast("date"), F.lit(0).cast("long")

    def row(*values: Column) -> Column:
        names = ("event_day", "hour", "reports", "addresses")
        return F.struct(*(v.alias(n) for v, n in zip(values, names, strict=True)))

    quiet = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda hour: row(own_day, hour, zero, zero))
    counted = F.array(row(*map(F.col, ("event_day", "hour", "reports", "addresses"))))
    return (
        counts.select("date", F.explode(F.concat(counted, quiet)).alias("row"))
        .select("date", "row.*")
        .groupBy("date", "event_day", "hour")
        .agg(F.sum("reports").alias("reports"), F.sum("addresses").alias("addresses"))
        .filter((F.col("reports") > 0) | (F.col("event_day") == own_day))
    )


def consolidate_airframes(sightings: DataFrame) -> DataFrame:
    """One record per address: the type, operator and registration most reports give.

    Each is chosen by itself; equal counts go to the first in character order.
    ``variants`` is how many pairs of type and operator the address came with.
    """
    fields = ("type", "op_icao", "reg")
    reports = (
        good_sightings(sightings).filter("icao is not null").groupBy("icao", *fields).agg(F.count("*").alias("n"))
    )
    nothing = F.lit(None).cast("string")
    kinds = [(name, F.col(name), nothing) for name in fields] + [("pair", F.col("type"), F.col("op_icao"))]
    values = F.array(*(F.struct(F.lit(k).alias("kind"), a.alias("a"), b.alias("b")) for k, a, b in kinds))
    counts = (
        reports.select("icao", "n", F.explode(values).alias("value"))
        .groupBy("icao", "value.kind", "value.a", "value.b")
        .agg(F.sum("n").alias("n"))
    )
    is_pair = F.col("kind") == "pair"

    def most_frequent(name: str) -> Column:
        given = (F.col("kind") == name) & F.col("a").isNotNull()
        return F.min(F.when(given, F.struct(-F.col("n"), F.col("a"))))["a"].alias(name)

    return counts.groupBy("icao").agg(
        *map(most_frequent, fields),
        F.sum(F.when(is_pair, F.col("n"))).alias("reports"),
        F.count(F.when(is_pair, 1)).alias("variants"),
    )


def _folded(text: str | Column) -> Column:
    """Upper case without surrounding spaces; NULL if nothing is left."""
    return F.nullif(F.upper(F.trim(text)), F.lit(""))


def check_operator_codes(
    registry: DataFrame, sightings: DataFrame, flights: DataFrame, designators: DataFrame
) -> DataFrame:
    """The operator codes reported for each airline aircraft, against those of its latest carrier.

    ``agrees`` is NULL where the carrier has no designator.
    """
    reported = (
        good_sightings(sightings)
        .groupBy("icao", _folded("op_icao").alias("op_icao"))
        .agg(F.count("*").alias("reports"))
        .filter("op_icao is not null")
    )
    known = (
        designators.select(F.col("unique_carrier").alias("carrier"), _folded("op_icao").alias("code"))
        .filter("code is not null")
        .groupBy("carrier")
        .agg(F.collect_set("code").alias("codes"))  # a carrier has a few designators
    )
    fleet = attach_operator(registry_keys(registry), latest_operator(flights))
    return (
        fleet.join(reported, fleet["mode_s_code_hex"] == reported["icao"])
        .join(known, F.col("uniquecarrier") == F.col("carrier"), "left")
        .select(
            "n_number",
            "uniquecarrier",
            "tailnum",
            "op_icao",
            "reports",
            F.array_contains("codes", F.col("op_icao")).alias("agrees"),
        )
    )


def explain_unseen_aircraft(
    registry: DataFrame, sightings: DataFrame, flights: DataFrame, receiver_log: DataFrame
) -> DataFrame:
    """Traces of the registered aircraft that no reliable report carries.

    Counts the flagged reports of their address, reliable ones that spell it
    otherwise, reliable ones with their tail number, and what the private receiver
    heard; ``silent`` aircraft have none. The feed is reduced to its distinct
    addresses, registrations and flags once, and all counts start from there.
    """
    reports = (
        sightings.groupBy("icao", "reg", F.coalesce(is_good_report("bad"), F.lit(False)).alias("good"))
        .agg(F.count("*").alias("n"))
    )
    reports = store_parquet(reports, fresh_dir(sightings.sparkSession, "feed-identities"))
    good, n = F.col("good"), F.col("n")
    by_address = reports.groupBy(_folded("icao").alias("address")).agg(
        F.sum(F.when(~good, n)).alias("flagged_reports"), F.sum(F.when(good, n)).alias("spelling_reports")
    )
    by_tail = reports.filter(good).groupBy(_folded("reg").alias("tail")).agg(F.sum("n").alias("tail_reports"))
    heard = receiver_log.groupBy(_folded("hexid").alias("address")).agg(F.count("*").alias("receiver_rows"))
    flown = flights.groupBy(_folded("tailnum").alias("tail")).agg(F.max("flightdate").alias("last_flight"))
    unseen = unseen_aircraft(registry, reports.filter(good)).select(
        "n_number",
        "mode_s_code_hex",
        _folded("mode_s_code_hex").alias("address"),
        _folded(tail_number("n_number")).alias("tail"),
    )
    found = unseen
    for traces, key in ((by_address, "address"), (heard, "address"), (by_tail, "tail"), (flown, "tail")):
        found = found.join(traces.filter(F.col(key).isNotNull()), key, "left")
    counts = ["flagged_reports", "spelling_reports", "tail_reports", "receiver_rows"]
    found = found.fillna(0, counts)
    return found.select(
        "n_number", "mode_s_code_hex", *counts, (sum(map(F.col, counts)) == 0).alias("silent"), "last_flight"
    )


def unseen_fleet_by_day(
    registry: DataFrame,
    sightings: DataFrame,
    flights: DataFrame,
    carriers: DataFrame,
    catalog: DataFrame,
    days: list[str],
    families: list[str],
) -> DataFrame:
    """Airline aircraft of the chosen families that each chosen feed day missed, by family and airline.

    Every day is judged by its own reports. One without reliable reports misses all.
    """
    fleet = attach_operator(registry_keys(registry), latest_operator(flights))
    fleet = attach_model(fleet, catalog).filter(F.col("model").isin(families))
    fleet = attach_carrier_name(fleet, carrier_names(carriers))
    each_day = fleet.withColumn("date", F.explode(F.array(*map(F.lit, dict.fromkeys(days)))))
    seen = good_sightings(sightings.filter(F.col("date").isin(days))).select("date", F.col("icao").alias("mode_s_code_hex"))
    return (
        each_day.join(seen.distinct(), ["date", "mode_s_code_hex"], "left_anti")
        .groupBy("date", "model", "unique_carrier_name")
        .agg(F.count("*").alias("cnt"))
    )


def merge_transponder_sources(
    sightings: DataFrame, snapshots: DataFrame, receiver_log: DataFrame, registry: DataFrame
) -> DataFrame:
    """One record per address that any source heard or the registry holds.

    Reliable reports, reliable entries of the raw responses and the receiver's messages are
    counted and their times compared. Addresses are folded to upper case without surrounding
    spaces; anything but six hexadecimal digits is left out.
    """
    sources = {
        "feed_reports": good_sightings(sightings).select(F.col("icao").alias("address"), F.col("pos_time").alias("time")),
        "snapshot_entries": good_sightings(flatten_snapshots(snapshots)).select("icao", "pos_time"),
        "receiver_rows": receiver_log.select("hexid", "seen_at"),
        "registrations": registry.select("mode_s_code_hex", F.lit(None).cast("timestamp_ntz")),
    }
    together = None
    for name, rows in sources.items():
        rows = rows.withColumn("source", F.lit(name))
        together = rows if together is None else together.union(rows)
    counts = {name: F.count(F.when(F.col("source") == name, 1)).alias(name) for name in sources}
    registrations = counts.pop("registrations")
    return (
        together.withColumn("address", _folded("address"))
        .filter(F.col("address").rlike(REGISTRY_ADDRESS_PATTERN))
        .groupBy("address")
        .agg(*counts.values(), F.min("time").alias("first_seen"), F.max("time").alias("last_seen"), registrations)
    )
