"""CSV dialects, readers and writers.

Registry release files (current and cancelled registrations, model catalog)
use a comma separator, the single quote as quote character and a backslash
escape; they start with a header line (often after a byte-order mark) and
may end lines with CRLF. Every reader takes an explicit all-text schema, so
codes keep their leading zeros and no inference pass runs over the data.

Files this library writes for hand-off use one round-trip dialect: RFC 4180
double quotes (doubled inside values), ``\\N`` for NULL, and no trimming. Inside
values, backslash, line feed and carriage return are written as ``\\b``, ``\\l`` and
``\\r``: every row stays on one line, so files can be split, and a value read back
equals the value written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgap.schemas import (
    CARRIER_SCHEMA,
    CATALOG_SCHEMA,
    DEREGISTERED_SCHEMA,
    EXTRACT_SCHEMA,
    REGISTRY_SCHEMA,
)

# A code point that is no character and so in no file. As the text for NULL, it leaves
# NULL to unquoted empty fields, while quoted ones are empty texts.
_NO_TEXT = "\ufffe"

# Registry release text: header line, ' quote, \ escape, values kept as is.
RELEASE_DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": "'",
    "escape": "\\",
    "nullValue": _NO_TEXT,
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Carrier decode text: header line, " quote, \ escape.
CARRIER_DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "nullValue": _NO_TEXT,
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Round-trip dialect for files this library writes and reads back.
ROUND_TRIP_DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# What stands for characters that would break a row or look like NULL, in order of writing.
_ESCAPES = (("\\", "\\b"), ("\n", "\\l"), ("\r", "\\r"))


def _replaced(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Text columns with each first text of ``pairs`` replaced by its second, in turn."""

    def value(field: T.StructField) -> Column:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            for old, new in pairs:
                column = F.replace(column, F.lit(old), F.lit(new))
        return column.alias(field.name)

    return df.select(*map(value, df.schema.fields))


def _write_round_trip(df: DataFrame, path: str, mode: str, header: str) -> None:
    _replaced(df, list(_ESCAPES)).write.mode(mode).options(**ROUND_TRIP_DIALECT, header=header).csv(path)


def _read_round_trip(spark: SparkSession, path, schema: T.StructType, header: str) -> DataFrame:
    stored = read_csv(spark, path, schema, {**ROUND_TRIP_DIALECT, "header": header})
    return _replaced(stored, [(new, old) for old, new in reversed(_ESCAPES)])


def read_csv(spark: SparkSession, path, schema: T.StructType, dialect: dict) -> DataFrame:
    """Read CSV files with a fixed schema in the given dialect."""
    return spark.read.schema(schema).options(**dialect).csv(path)


def read_registry(spark: SparkSession, path, **dialect: str) -> DataFrame:
    """Current registrations: 34 text columns, header skipped.

    Keyword arguments override the release dialect, e.g. ``quote=""`` for
    files whose values are never quoted but may start with an apostrophe.
    """
    return read_csv(spark, path, REGISTRY_SCHEMA, {**RELEASE_DIALECT, **dialect})


def read_deregistered(spark: SparkSession, path, **dialect: str) -> DataFrame:
    """Cancelled registrations: 38 text columns, header skipped."""
    return read_csv(spark, path, DEREGISTERED_SCHEMA, {**RELEASE_DIALECT, **dialect})


def read_aircraft_catalog(spark: SparkSession, path, **dialect: str) -> DataFrame:
    """Aircraft model catalog: 11 text columns, header skipped."""
    return read_csv(spark, path, CATALOG_SCHEMA, {**RELEASE_DIALECT, **dialect})


def read_carriers(spark: SparkSession, path, header: bool = True) -> DataFrame:
    """Carrier decode: 13 text columns; quoted names keep their commas."""
    return read_csv(spark, path, CARRIER_SCHEMA, {**CARRIER_DIALECT, "header": str(header).lower()})


def read_sighting_extract(spark: SparkSession, path) -> DataFrame:
    """The headerless distinct-airframe extract (icao, type, op_icao)."""
    return _read_round_trip(spark, path, EXTRACT_SCHEMA, header="false")


def write_extract_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the extract as headerless CSV in the round-trip dialect."""
    _write_round_trip(df, path, mode, header="false")


def write_report_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a report as CSV with a header line in the round-trip dialect."""
    _write_round_trip(df, path, mode, header="true")


def read_report_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by ``write_report_csv`` with its schema."""
    return _read_round_trip(spark, path, schema, header="true")


def tidy_name(name: str) -> str:
    """Column name without surrounding spaces or byte-order mark, lower case."""
    return name.replace("\ufeff", "").strip().lower().replace(" ", "_").replace(".", "_")


def read_header_csv(
    spark: SparkSession, path, schema: T.StructType | None = None, types: dict | None = None
) -> DataFrame:
    """Read a hand-off CSV by its header and tidy it.

    Column names lose stray spaces and become lower case; leading spaces
    before values (as after ``", "`` separators) are skipped; empty values
    become NULL. ``types`` casts named columns, returning NULL for text that
    does not convert instead of failing the job.
    """
    reader = spark.read.options(
        header="true", ignoreLeadingWhiteSpace="true", quote='"', escape='"', encoding="UTF-8"
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    df = df.toDF(*[tidy_name(c) for c in df.columns])
    for name, typ in (types or {}).items():
        df = df.withColumn(name, F.expr(f"try_cast(`{name}` AS {typ})"))
    return df
