"""Raw feed responses: one envelope per poll holding a list of aircraft.

Each aircraft entry is JSON text. Flattening explodes the list (one output
row per entry, never one group per snapshot) and parses each entry with a
fixed schema; entries that are not a JSON object are kept apart with their
raw text instead of being silently dropped or turned into empty rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgap.schemas import AIRCRAFT_ENTRY_FIELDS, AIRCRAFT_ENTRY_SCHEMA


def epoch_millis_to_wall_clock(c: Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock timestamp, independent of session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", c, epoch)


def is_json_object(c: Column) -> Column:
    """True when the whole text is one JSON object.

    It is parsed as the first of two list elements: parsers stop at the end of a
    value, so by itself an object followed by other text would pass.
    """
    listed = F.concat(F.lit("["), c, F.lit(",{}]"))
    parsed = F.from_json(listed, "array<map<string,string>>", {"allowSingleQuotes": "false"})
    both = F.array(F.lit(True), F.lit(True))
    return F.coalesce(F.transform(parsed, lambda e: e.isNotNull()) == both, F.lit(False))


def _entries(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(
        "date", "stm", F.explode("ac_list").alias("raw")
    ).withColumn("_valid", is_json_object(F.col("raw")))


def _parsed_fields() -> list[Column]:
    fields = []
    for src, name, _ in AIRCRAFT_ENTRY_FIELDS:
        value = F.col("_e").getField(src)
        if name == "pos_time":
            value = epoch_millis_to_wall_clock(value)
        fields.append(value.alias(name))
    return fields


def flatten_snapshots(snapshots: DataFrame) -> DataFrame:
    """One report per parsable aircraft entry, with the snapshot's date and stm."""
    parsed = (
        _entries(snapshots)
        .filter(F.col("_valid"))
        .withColumn("_e", F.from_json("raw", AIRCRAFT_ENTRY_SCHEMA))
    )
    return parsed.select("date", "stm", *_parsed_fields())


def sorted_entries(snapshots: DataFrame) -> DataFrame:
    """Every aircraft entry once, parsed or quarantined, in one pass.

    ``status`` is 'report' for a JSON object (parsed fields filled, raw text
    NULL) or 'quarantine' (raw text and reason kept, parsed fields NULL).
    """
    entries = _entries(snapshots).withColumn(
        "_e", F.when(F.col("_valid"), F.from_json("raw", AIRCRAFT_ENTRY_SCHEMA))
    )
    return entries.select(
        "date",
        "stm",
        *_parsed_fields(),
        F.when(~F.col("_valid"), F.col("raw")).alias("raw"),
        F.when(~F.col("_valid"), F.lit("not a JSON object")).alias("reason"),
        F.when(F.col("_valid"), F.lit("report")).otherwise(F.lit("quarantine")).alias("status"),
    )


def quarantined_entries(snapshots: DataFrame) -> DataFrame:
    """Aircraft entries that are not valid JSON objects, with raw text."""
    return (
        _entries(snapshots)
        .filter(~F.col("_valid"))
        .select("date", "stm", "raw", F.lit("not a JSON object").alias("reason"))
    )


def snapshot_consistency(snapshots: DataFrame) -> DataFrame:
    """Per feed day: missing or empty lists, disagreeing counts, unparsable entries."""
    n = F.size("ac_list")
    has_list = F.col("ac_list").isNotNull()
    unparsable = F.size(F.filter("ac_list", lambda e: ~is_json_object(e)))
    one = F.lit(1)
    return snapshots.groupBy("date").agg(
        F.count(one).cast("bigint").alias("snapshots"),
        F.sum(F.when(~has_list, 1).otherwise(0)).cast("bigint").alias("null_lists"),
        F.sum(F.when(has_list & (n == 0), 1).otherwise(0)).cast("bigint").alias("empty_lists"),
        F.sum(F.when(has_list & (F.col("total_ac") != n), 1).otherwise(0))
        .cast("bigint")
        .alias("mismatched"),
        F.sum(F.when(has_list, n).otherwise(0)).cast("bigint").alias("entries"),
        F.sum(F.when(has_list, unparsable).otherwise(0)).cast("bigint").alias("unparsable"),
    )
