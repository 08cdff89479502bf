"""Ranked reports over the unseen fleet.

Reports count rows, not distinct aircraft: a carrier code listed under two
names, or a tail with two carriers on its last day, counts twice, exactly as
the rows of the fleet table. Sorts break count ties by the group keys,
ascending with NULLs last, so output order is deterministic.

Windows without a partition (positions and tiers) run only after the
aggregation has reduced the input to one row per airline or family.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgap.functions.keys import code_prefix
from fleetgap.functions.normalize import manufacturer, model_family, title_words


def order_by_count(df: DataFrame, keys: list[str], limit: int | None = None) -> DataFrame:
    """Sort by cnt descending, then by the keys ascending with NULLs last."""
    ordered = df.orderBy(F.desc("cnt"), *[F.asc_nulls_last(k) for k in keys])
    return ordered if limit is None else ordered.limit(limit)


def count_rows_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per distinct key tuple; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def count_by_model(fleet: DataFrame) -> DataFrame:
    """Fleet rows per model family, largest first."""
    return order_by_count(count_rows_by(fleet, ["model"]), ["model"])


def top_non_null(counts: DataFrame, key: str, k: int) -> DataFrame:
    """The k rows with a non-NULL key and the largest cnt, ties by key.

    NULL keys sort after every other key and are dropped after the limit:
    the same answer as filtering first, but no filter reaches the plan
    below the limit, so a plan shared with other branches of a query stays
    identical and Spark computes it once.
    """
    ordered = counts.orderBy(F.col(key).isNull(), F.desc("cnt"), F.asc(key)).limit(k)
    return ordered.filter(F.col(key).isNotNull())


def semi_join_on(df: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is among the chosen keys.

    The null-safe comparison keeps Spark from inferring a NOT NULL filter
    on ``df``, which would make its plan differ from other uses of it.
    """
    picked = chosen.select(F.col(key).alias("_chosen"))
    return df.join(picked, df[key].eqNullSafe(picked["_chosen"]), "left_semi")


def top_models(model_counts: DataFrame, k: int = 3) -> DataFrame:
    """The k non-NULL families with the most rows, ties by name."""
    return top_non_null(model_counts, "model", k)


def filter_models(fleet: DataFrame, models: list[str] | DataFrame) -> DataFrame:
    """Keep the named model families (a list, or a frame with a model column)."""
    if isinstance(models, DataFrame):
        return semi_join_on(fleet, models.filter(F.col("model").isNotNull()), "model")
    return fleet.filter(F.col("model").isin(list(models)))


def count_by_model_airline(fleet: DataFrame, models: list[str] | DataFrame) -> DataFrame:
    """Rows per (family, airline name) for the chosen families."""
    chosen = filter_models(fleet, models)
    counts = count_rows_by(chosen, ["model", "unique_carrier_name"])
    return order_by_count(counts, ["model", "unique_carrier_name"])


def count_by_top_model_airline(fleet: DataFrame, top: int = 3) -> DataFrame:
    """Rows per (family, airline name) for the ``top`` largest families.

    The fleet is aggregated once, to one row per (family, airline); family
    totals and the choice of the largest families come from those pair
    counts, so the fleet plan is not evaluated a second time.
    """
    pairs = count_rows_by(fleet, ["model", "unique_carrier_name"])
    totals = pairs.groupBy("model").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    kept = semi_join_on(pairs, top_models(totals, top), "model")
    return order_by_count(kept, ["model", "unique_carrier_name"])


def count_by_aircraft_type(stage3: DataFrame) -> DataFrame:
    """Stage 3 rows per registry aircraft type code."""
    return order_by_count(count_rows_by(stage3, ["type_aircraft"]), ["type_aircraft"])


def with_code_prefix(df: DataFrame, column: str = "mfr_mdl_code", length: int = 5) -> DataFrame:
    """Add the first characters of a model code as short_code."""
    return df.withColumn("short_code", code_prefix(column, length))


def count_by_code_prefix(stage3: DataFrame) -> DataFrame:
    """Stage 3 rows per five-character model-code prefix, largest first."""
    prefixed = with_code_prefix(stage3).select("short_code")
    return order_by_count(count_rows_by(prefixed, ["short_code"]), ["short_code"])


def top_prefixes(prefix_counts: DataFrame, k: int = 5) -> DataFrame:
    """The k non-NULL prefixes with the most rows, ties by prefix."""
    return top_non_null(prefix_counts, "short_code", k)


def airline_totals(model_airline: DataFrame) -> DataFrame:
    """Sum of model counts per airline; rows with a NULL name or model drop."""
    return (
        model_airline.dropna(subset=["unique_carrier_name", "model"])
        .groupBy("unique_carrier_name")
        .agg(F.sum("cnt").cast("bigint").alias("total"))
    )


def airline_positions(totals: DataFrame) -> DataFrame:
    """Display position by total, largest first, equal totals by name."""
    order = Window.orderBy(F.desc("total"), F.asc("unique_carrier_name"))
    return totals.withColumn("position", F.row_number().over(order))


def airline_model_breakdown(model_airline: DataFrame, positions: DataFrame | None = None) -> DataFrame:
    """Model counts in airline position order, smallest count first within one.

    Without ``positions``, each airline's total and position are computed
    with windows over the breakdown rows themselves (a few families times
    the airlines), so the breakdown plan runs once.
    """
    if positions is not None:
        pos = positions.select("unique_carrier_name", "position")
        joined = model_airline.join(pos, "unique_carrier_name", "left")
    else:
        named = F.col("unique_carrier_name").isNotNull() & F.col("model").isNotNull()
        per_airline = Window.partitionBy("unique_carrier_name")
        total = F.sum(F.when(named, F.col("cnt"))).over(per_airline)
        ranked = model_airline.withColumn("_total", F.when(F.col("unique_carrier_name").isNotNull(), total))
        order = Window.orderBy(F.desc_nulls_last("_total"), F.asc_nulls_last("unique_carrier_name"))
        joined = ranked.withColumn(
            "position",
            F.when(F.col("_total").isNotNull(), F.dense_rank().over(order)),
        )
    return joined.select("position", "unique_carrier_name", "model", "cnt").orderBy(
        F.asc_nulls_last("position"), F.asc("cnt"), F.asc_nulls_last("model")
    )


def tier_models(model_counts: DataFrame, top: int = 3) -> DataFrame:
    """Position families by count; the first ``top`` are the top tier."""
    order = Window.orderBy(F.desc("cnt"), F.asc("model"))
    return (
        model_counts.filter(F.col("model").isNotNull())
        .withColumn("position", F.row_number().over(order))
        .withColumn(
            "tier",
            F.when(F.col("position") <= top, F.lit(f"Top {top} planes")).otherwise(F.lit("Rest")),
        )
    )


def family_manufacturers(catalog: DataFrame) -> DataFrame:
    """Most frequent normalized manufacturer per model family.

    Ties go to the alphabetically first name. The catalog is counted per
    (family, manufacturer) first, so the ranking sees one row per pair.
    """
    pairs = (
        catalog.select(model_family("model").alias("family"), manufacturer("mfr").alias("mfr_norm"))
        .filter(F.col("family").isNotNull())
        .groupBy("family", "mfr_norm")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    order = Window.partitionBy("family").orderBy(F.desc("_n"), F.asc_nulls_last("mfr_norm"))
    return (
        pairs.withColumn("_rn", F.row_number().over(order))
        .filter(F.col("_rn") == 1)
        .select("family", F.col("mfr_norm").alias("manufacturer"))
    )


def plane_label(maker: Column, model: Column) -> Column:
    """Readable label such as 'Boeing 737'; NULL when the maker is NULL."""
    return F.concat(title_words(maker), F.lit(" "), model)


def model_report_labels(model_counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the family's manufacturer and a readable plane label."""
    makers = family_manufacturers(catalog)
    counted = model_counts.filter(F.col("model").isNotNull())
    return (
        counted.join(makers, counted["model"] == makers["family"], "left")
        .select("model", "cnt", "manufacturer")
        .withColumn("plane", plane_label(F.col("manufacturer"), F.col("model")))
    )


def unseen_by_manufacturer(fleet: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fleet rows and distinct tails per normalized manufacturer."""
    makers = catalog.select("code", manufacturer("mfr").alias("mfr_norm"))
    joined = fleet.join(makers, fleet["mfr_mdl_code"] == makers["code"], "left")
    return joined.groupBy("mfr_norm").agg(
        F.count(F.lit(1)).alias("cnt"), F.countDistinct("tailnum").alias("aircraft")
    )


def unseen_by_airline(fleet: DataFrame) -> DataFrame:
    """Fleet rows and distinct tails per airline name."""
    return fleet.groupBy("unique_carrier_name").agg(
        F.count(F.lit(1)).alias("cnt"), F.countDistinct("tailnum").alias("aircraft")
    )


def coverage_by(covered: DataFrame, key: str) -> DataFrame:
    """Fleet size, seen aircraft and seen share per key."""
    return (
        covered.groupBy(key)
        .agg(F.count(F.lit(1)).alias("fleet"), F.count("icao").alias("seen"))
        .withColumn("seen_share", F.col("seen").cast("double") / F.col("fleet").cast("double"))
    )


def coverage_subtotals(covered: DataFrame) -> DataFrame:
    """Aircraft and unseen ones by family and airline, by either alone, and of all.

    ``level`` tells a subtotal from a family or airline whose name is NULL. An aircraft counts
    once in each row, however many carriers or names it has: its rows are first made one per
    level, so no task gathers the aircraft of a level.
    """
    by = ["model", "unique_carrier_name"]
    sets = [[*by, "n_number"], ["model", "n_number"], ["unique_carrier_name", "n_number"], ["n_number"]]
    level = (
        F.when(F.grouping("unique_carrier_name") == 0, F.when(F.grouping("model") == 0, "model_airline").otherwise("airline"))
        .when(F.grouping("model") == 0, "model")
        .otherwise("all")
    )
    aircraft = covered.groupingSets(sets, *by, "n_number").agg(
        level.alias("level"), F.max(F.col("icao").isNull()).alias("unseen")
    )
    return (
        aircraft.groupBy("level", *by)
        .agg(F.count("n_number").alias("aircraft"), F.count(F.when(F.col("unseen"), F.col("n_number"))).alias("unseen"))
        .withColumn("unseen_share", F.try_divide(F.col("unseen").cast("double"), F.col("aircraft")))
    )


def airline_model_matrix(fleet: DataFrame, families: list[str]) -> DataFrame:
    """Fleet rows per airline, with a column for each chosen family and their ``total``.

    Airlines without any of these families have no row.
    """
    chosen = fleet.filter(F.col("model").isin(families))
    wide = chosen.groupBy("unique_carrier_name").pivot("model", families).agg(F.count(F.lit(1)))
    counts = {family: F.coalesce(F.col(f"`{family}`"), F.lit(0)) for family in families}
    return wide.select(
        "unique_carrier_name",
        *(count.alias(family) for family, count in counts.items()),
        sum(counts.values(), F.lit(0).cast("long")).alias("total"),
    )
