"""Jobs that apply the text rules to the catalog and registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgap.functions.normalize import aircraft_type_label
from fleetgap.operators import catalog as C
from fleetgap.sources.tables import FleetTables


def normalize_models(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog variants with their model family."""
    return C.catalog_families(FleetTables(spark, folder).aircraft_catalog)


def normalize_manufacturers(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog manufacturer spellings with their canonical name."""
    return C.catalog_manufacturers(FleetTables(spark, folder).aircraft_catalog)


def model_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog variants with manufacturer and manufacturer-dependent model group."""
    return C.catalog_model_groups(FleetTables(spark, folder).aircraft_catalog)


def aircraft_type_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Registry type codes decoded into labels."""
    registry = FleetTables(spark, folder).registry
    return registry.select(
        "n_number", "type_aircraft", aircraft_type_label("type_aircraft").alias("type_label")
    )
