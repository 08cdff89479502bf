"""Registry against feed: who was seen, who was not, and how well they match.

The feed side is always reduced to distinct addresses before it meets the
registry: that keeps the join input at about one row per aircraft however
many reports arrive, and makes repeated reports irrelevant. The unseen set is
written as an anti join, which Catalyst does not derive from an outer join
followed by an is-NULL filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgap.functions.keys import clean_address, right_trimmed_address
from fleetgap.operators.sightings import distinct_addresses

REGISTRY_KEY_COLUMNS = ["n_number", "mfr_mdl_code", "mode_s_code_hex", "type_aircraft"]


def registry_keys(registry: DataFrame) -> DataFrame:
    """Number, model code, trimmed address and aircraft type of each row."""
    return registry.select(
        "n_number",
        "mfr_mdl_code",
        clean_address("mode_s_code_hex").alias("mode_s_code_hex"),
        "type_aircraft",
    )


def _sighted(sightings: DataFrame) -> DataFrame:
    return distinct_addresses(sightings, "icao").filter(F.col("icao").isNotNull())


def _split_on_address(keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with an address, and rows without one.

    Rows without an address can never match, so they bypass the join: a
    NULL key would otherwise send every such row to one shuffle partition.
    """
    has = F.col("mode_s_code_hex").isNotNull()
    return keys.filter(has), keys.filter(~has)


def unseen_aircraft(registry: DataFrame, sightings: DataFrame) -> DataFrame:
    """Registry rows whose trimmed address equals no report's icao.

    Rows without an address are unseen too: a NULL key never matches.
    """
    with_address, without = _split_on_address(registry_keys(registry))
    seen = _sighted(sightings)
    never = with_address.join(seen, with_address["mode_s_code_hex"] == seen["icao"], "left_anti")
    return never.unionByName(without)


def seen_aircraft(registry: DataFrame, sightings: DataFrame) -> DataFrame:
    """Registry rows whose trimmed address equals some report's icao."""
    keys = registry_keys(registry)
    seen = _sighted(sightings)
    return keys.join(seen, keys["mode_s_code_hex"] == seen["icao"], "left_semi")


def registry_coverage(registry: DataFrame, sightings: DataFrame) -> DataFrame:
    """Every registry row once, with its sighted address or NULL."""
    with_address, without = _split_on_address(registry_keys(registry))
    seen = _sighted(sightings)
    matched = with_address.join(seen, with_address["mode_s_code_hex"] == seen["icao"], "left").select(
        *[with_address[c] for c in REGISTRY_KEY_COLUMNS], seen["icao"]
    )
    return matched.unionByName(without.withColumn("icao", F.lit(None).cast("string")))


def filter_matched(df: DataFrame, key: str, matched: bool) -> DataFrame:
    """Keep the matched (key not NULL) or unmatched side of an outer join."""
    return df.filter(F.col(key).isNotNull() if matched else F.col(key).isNull())


def identify_addresses(
    sightings: DataFrame, registry: DataFrame, key: str = "icao"
) -> DataFrame:
    """Distinct (address, type, owner, number) per sighted address.

    The registry address loses only its trailing spaces here; unknown
    addresses keep one row with NULL registry columns.
    """
    addresses = distinct_addresses(sightings, key)
    reg = registry.select(
        right_trimmed_address("mode_s_code_hex").alias("_address"),
        "type_aircraft",
        "name",
        "n_number",
    ).filter(F.col("_address").isNotNull())
    return (
        addresses.join(reg, addresses[key] == reg["_address"], "left")
        .select(addresses[key], "type_aircraft", "name", "n_number")
        .distinct()
    )


def registered_addresses(identified: DataFrame) -> DataFrame:
    """Identified addresses that belong to a registration."""
    return identified.filter(F.col("n_number").isNotNull()).distinct()


def key_cardinality(df: DataFrame, key: str) -> DataFrame:
    """Exact number of distinct values of a column, NULL counted as one."""
    return df.select(key).distinct().agg(F.count(F.lit(1)).alias("distinct_values"))


def _share(matched: str, total: str):
    return F.try_divide(F.col(matched).cast("double"), F.col(total).cast("double"))


def match_rates(registry: DataFrame, sightings: DataFrame) -> DataFrame:
    """Totals, matches and match shares in both directions.

    Feed to registry counts distinct non-NULL icao values found among the
    trimmed registry addresses; registry to feed counts registry rows whose
    address is some icao. Every report counts, whatever its flag.
    """
    addresses = _sighted(sightings)
    reg_addresses = (
        registry.select(clean_address("mode_s_code_hex").alias("address"))
        .filter(F.col("address").isNotNull())
        .distinct()
    )
    feed_side = (
        addresses.join(reg_addresses, addresses["icao"] == reg_addresses["address"], "left")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count("address").alias("matched"),
        )
        .select(F.lit("feed_to_registry").alias("direction"), "total", "matched")
    )
    covered = registry_coverage(registry, sightings)
    registry_side = covered.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("icao").alias("matched"),
    ).select(F.lit("registry_to_feed").alias("direction"), "total", "matched")
    return feed_side.unionByName(registry_side).withColumn("share", _share("matched", "total"))


def receiver_match_rates(receiver_log: DataFrame, registry: DataFrame) -> DataFrame:
    """Share of a receiver's distinct addresses found in the registry.

    The registry address loses only trailing spaces; case is not folded.
    """
    heard = receiver_log.select("hexid").filter(F.col("hexid").isNotNull()).distinct()
    reg_addresses = (
        registry.select(right_trimmed_address("mode_s_code_hex").alias("address"))
        .filter(F.col("address").isNotNull())
        .distinct()
    )
    return (
        heard.join(reg_addresses, heard["hexid"] == reg_addresses["address"], "left")
        .agg(F.count(F.lit(1)).alias("total"), F.count("address").alias("matched"))
        .withColumn("share", _share("matched", "total"))
    )


def shared_registry_addresses(registry: DataFrame) -> DataFrame:
    """Trimmed addresses held by more than one registration."""
    return (
        registry.select(clean_address("mode_s_code_hex").alias("address"))
        .filter(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.count(F.lit(1)).alias("registrations"))
        .filter(F.col("registrations") >= 2)
    )


def deregistered_addresses_seen(
    sightings: DataFrame, registry: DataFrame, deregistered: DataFrame
) -> DataFrame:
    """Sighted addresses unknown to the registry but held by cancelled rows.

    Reports and cancellations are counted per address before the joins, so
    each side enters them as one row per address.
    """
    reports = (
        sightings.filter(F.col("icao").isNotNull())
        .groupBy("icao")
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    current = registry.select(clean_address("mode_s_code_hex").alias("address")).filter(
        F.col("address").isNotNull()
    )
    cancelled = (
        deregistered.select(clean_address("mode_s_code_hex").alias("address"))
        .filter(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.count(F.lit(1)).alias("cancellations"))
    )
    unknown = reports.join(current, reports["icao"] == current["address"], "left_anti")
    return unknown.join(cancelled, unknown["icao"] == cancelled["address"], "inner").select(
        "icao", "cancellations", "reports"
    )


def registration_mismatches(sightings: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered addresses whose reports carry a registration of another aircraft.

    A report's ``reg`` should equal 'N' + the number of a registration
    holding its address. Pairs (address, reg) that match none of the
    holders point at stale registry addresses, which make aircraft look
    unseen. Reports are counted per pair before the joins; ``holders`` is
    the number of registry rows holding the address.
    """
    pairs = (
        sightings.filter(F.col("icao").isNotNull() & F.col("reg").isNotNull())
        .groupBy("icao", "reg")
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    held = registry.select(
        clean_address("mode_s_code_hex").alias("address"),
        F.concat(F.lit("N"), F.trim("n_number")).alias("tail"),
    ).filter(F.col("address").isNotNull())
    holders = held.groupBy(F.col("address").alias("_held_address")).agg(
        F.count(F.lit(1)).alias("holders")
    )
    registered = pairs.join(holders, pairs["icao"] == holders["_held_address"], "inner")
    return registered.join(
        held,
        (registered["icao"] == held["address"]) & (registered["reg"] == held["tail"]),
        "left_anti",
    ).select("icao", "reg", "reports", "holders")


def coverage_by_registry_column(registry: DataFrame, sightings: DataFrame, column: str) -> DataFrame:
    """Per value of a registry column: registrations, sighted ones and the seen share.

    A registration is sighted when its trimmed address equals a report's
    icao exactly; NULL values of ``column`` form a group of their own.
    """
    keys = registry.select(F.col(column), clean_address("mode_s_code_hex").alias("_address"))
    with_address = keys.filter(F.col("_address").isNotNull())
    without = keys.filter(F.col("_address").isNull()).select(column, F.lit(None).cast("string").alias("icao"))
    seen = _sighted(sightings)
    matched = with_address.join(seen, with_address["_address"] == seen["icao"], "left").select(column, "icao")
    return (
        matched.unionByName(without)
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("registrations"), F.count("icao").alias("seen"))
        .withColumn("seen_share", F.col("seen").cast("double") / F.col("registrations").cast("double"))
    )


def receiver_coverage_gap(receiver_log: DataFrame, sightings: DataFrame) -> DataFrame:
    """Addresses a private receiver heard that no reliable report carries.

    Both sides are compared as upper-case text without surrounding spaces,
    since the receiver writes addresses in either case. Receiver rows and
    messages are summed per address before the anti join.
    """
    heard = (
        receiver_log.select(F.upper(F.trim("hexid")).alias("address"), "messages")
        .filter(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.count(F.lit(1)).alias("receiver_rows"), F.sum("messages").cast("bigint").alias("messages"))
    )
    reported = (
        sightings.select(F.upper(F.trim("icao")).alias("_reported"))
        .filter(F.col("_reported").isNotNull())
        .distinct()
    )
    return heard.join(reported, heard["address"] == reported["_reported"], "left_anti")
