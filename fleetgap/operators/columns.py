"""Column-deriving steps: each adds or rewrites columns with native expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgap.functions.keys import clean_address, code_prefix, right_trimmed_address, tail_number
from fleetgap.functions.normalize import aircraft_type_label, manufacturer, model_family
from fleetgap.operators.reports import family_manufacturers, plane_label


def with_clean_address(registry: DataFrame, side: str = "both", column: str = "mode_s_code_hex") -> DataFrame:
    """Strip space padding from the address: both sides, or the right only."""
    if side not in ("both", "right"):
        raise ValueError("side is 'both' or 'right'")
    cleaned = clean_address(column) if side == "both" else right_trimmed_address(column)
    return registry.withColumn(column, cleaned)


def with_tail_number(registry: DataFrame, column: str = "n_number") -> DataFrame:
    """Add the flight-history tail number ('N' + trimmed number) as tailnum."""
    return registry.withColumn("tailnum", tail_number(column))


def with_code_prefix(df: DataFrame, column: str = "mfr_mdl_code", length: int = 5) -> DataFrame:
    """Add the first characters of a model code as short_code."""
    return df.withColumn("short_code", code_prefix(column, length))


def normalize_models(catalog: DataFrame) -> DataFrame:
    """Catalog rows with the model text collapsed to its family."""
    return catalog.withColumn("model", model_family("model"))


def normalize_manufacturers(catalog: DataFrame) -> DataFrame:
    """Catalog rows with the manufacturer mapped to its canonical name."""
    return catalog.withColumn("mfr", manufacturer("mfr"))


def with_aircraft_type_label(df: DataFrame, column: str = "type_aircraft") -> DataFrame:
    """Add the readable label of a type code as type_label; others give NULL."""
    return df.withColumn("type_label", aircraft_type_label(column))


def with_plane_label(report: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each family's most frequent manufacturer and a label like 'Boeing 737'."""
    makers = family_manufacturers(catalog)
    joined = report.join(makers, report["model"] == makers["family"], "left").drop("family")
    return joined.withColumn("plane", plane_label(F.col("manufacturer"), F.col("model")))
