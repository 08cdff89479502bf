"""Catalog lookups and the catalog chart data.

The chart data counts catalog *variants* (rows of the model catalog), not
aircraft. Letter type codes are compared as text, so they never raise a cast
error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgap.functions.keys import code_prefix
from fleetgap.functions.normalize import FIXED_WING_TYPES, manufacturer, model_family, model_group
from fleetgap.operators.reports import order_by_count, semi_join_on, top_non_null


def catalog_families(catalog: DataFrame) -> DataFrame:
    """Code, model as stored and its model family."""
    return catalog.select("code", "model", model_family("model").alias("family"))


def catalog_manufacturers(catalog: DataFrame) -> DataFrame:
    """Code, manufacturer as stored and its canonical name."""
    return catalog.select("code", "mfr", manufacturer("mfr").alias("mfr_norm"))


def with_model_group(catalog: DataFrame) -> DataFrame:
    """Normalize the manufacturer and add the model group it implies."""
    return catalog.withColumn("mfr", manufacturer("mfr")).withColumn(
        "model_group", model_group("model", "mfr")
    )


def catalog_model_groups(catalog: DataFrame) -> DataFrame:
    """Code, normalized manufacturer, model and model group."""
    return with_model_group(catalog).select("code", "mfr", "model", "model_group")


def fixed_wing(catalog: DataFrame) -> DataFrame:
    """Variants of fixed-wing types (single and multi engine)."""
    return catalog.filter(F.col("type_acft").isin(FIXED_WING_TYPES))


def catalog_by_prefix(catalog: DataFrame, prefixes: list[str] | DataFrame | None) -> DataFrame:
    """Code, manufacturer, model and short_code of variants under given prefixes.

    A list of prefixes becomes an OR of starts-with tests, which the Parquet
    scan can use to skip data. A frame of prefixes (a top-k list, so of a known
    size) is gathered into one array; its prefixes may be shorter than five
    characters. ``None`` lists the whole catalog.
    """
    listed = catalog.select("code", "mfr", "model", code_prefix("code").alias("short_code"))
    if prefixes is None:
        return listed
    if isinstance(prefixes, DataFrame):
        top = prefixes.agg(F.collect_list("short_code")).scalar()
        beginnings = F.array(*(F.substring("code", 1, n) for n in range(6)))
        return listed.filter(F.arrays_overlap(beginnings, top))
    cond = F.lit(False)
    for p in prefixes:
        if len(p) != 5:
            raise ValueError(f"code prefixes have five characters, got {p!r}")
        cond = cond | F.col("code").startswith(p)
    return listed.filter(cond)


def catalog_in_prefixes(catalog: DataFrame, top: DataFrame) -> DataFrame:
    """Catalog rows whose prefix is in another (bounded) prefix table."""
    prefixed = catalog.withColumn("short_code", code_prefix("code"))
    chosen = top.select(F.col("short_code").alias("_top"))
    return prefixed.join(chosen, prefixed["short_code"] == chosen["_top"], "left_semi")


def merge_prefixes(models: DataFrame, top: DataFrame) -> DataFrame:
    """Join catalog rows to the prefix table, keeping both sides' columns."""
    prefixed = models.withColumn("short_code", code_prefix("code"))
    return prefixed.join(top, "short_code", "inner")


def group_report_rows(catalog: DataFrame, top: DataFrame) -> DataFrame:
    """Fixed-wing variants of the top prefixes with manufacturer and group."""
    return with_model_group(catalog_in_prefixes(fixed_wing(catalog), top))


def count_by_model_group(rows: DataFrame) -> DataFrame:
    """Variants per non-NULL model group."""
    return (
        rows.filter(F.col("model_group").isNotNull())
        .groupBy("model_group")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def top_model_groups(group_counts: DataFrame, k: int = 6) -> DataFrame:
    """The k most frequent model groups, equal counts by name."""
    return order_by_count(group_counts, ["model_group"], limit=k)


def rows_in_top_groups(rows: DataFrame, k: int = 6) -> DataFrame:
    """Rows whose model group is among the k most frequent."""
    counts = rows.groupBy("model_group").agg(F.count(F.lit(1)).alias("cnt"))
    return semi_join_on(rows, top_non_null(counts, "model_group", k), "model_group")


def count_by_group_manufacturer(rows: DataFrame, k: int = 6) -> DataFrame:
    """Variants per (model group, manufacturer) within the top groups."""
    kept = rows_in_top_groups(rows, k)
    return kept.groupBy("model_group", "mfr").agg(F.count(F.lit(1)).alias("cnt"))


def catalog_group_report(catalog: DataFrame, top_prefixes: DataFrame, k: int = 6) -> DataFrame:
    """Fixed-wing variants of the given prefixes, counted per (model group,
    manufacturer) within the ``k`` largest model groups."""
    return count_by_group_manufacturer(group_report_rows(catalog, top_prefixes), k)
