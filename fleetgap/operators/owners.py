"""Registered owners whose names resemble an airline's.

Names match if few single-character edits turn one into the other: at most a tenth of the
longer one's length. So if an airline's name is cut into one piece more than there may be
edits, a matching name has at least one piece unchanged, and not far from its old place.
Pieces are joined on; only names that share one are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgap.functions.keys import tail_number


def plain_name(name: str | Column) -> Column:
    """Upper case, with single spaces for all that is neither letter nor digit; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.upper(name), r"[^\p{L}\p{Nd}]+", " ")), F.lit(""))


def _whole(value: Column) -> Column:
    return F.floor(value).cast("int")


def _piece(name: str, length: Column, number: Column, shift: Column | int = 0) -> tuple[Column, Column]:
    """(start, text) in ``name`` of a numbered piece of a name with ``length`` characters, moved by ``shift``."""
    pieces = _whole(length / 9) + 1
    start, end = _whole(number * length / pieces), _whole((number + 1) * length / pieces)
    return start + shift, F.substring(name, start + shift + 1, end - start)


def similar_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """(name, known, distance) of all pairs that match; both tables have distinct plain names in one column.

    ``known`` is the smaller table: the names in ``names`` are taken apart for every length and
    place that a matching one can have.
    """
    length = F.length("known")
    pieces = known.select("known", length.alias("length"), F.explode(F.sequence(F.lit(0), _whole(length / 9))).alias("number"))
    pieces = pieces.withColumn("piece", _piece("known", F.col("length"), F.col("number"))[1])
    own = F.length("name")
    longer = F.col("length") - own
    edits = _whole(F.greatest("length", own) / 10)
    start, piece = _piece("name", F.col("length"), F.col("number"), F.col("shift"))
    tried = (
        names.withColumn("length", F.explode(F.sequence(own - _whole(own / 10), own + _whole(own / 9))))
        .withColumn("number", F.explode(F.sequence(F.lit(0), _whole(F.col("length") / 9))))
        # The edits before the piece move it, those behind it make up for the lengths.
        .withColumn("shift", F.explode(F.sequence(-_whole((longer + edits) / 2), _whole((edits - longer) / 2))))
        .filter(start >= 0)
        .select("name", "length", "number", piece.alias("piece"))
    )
    pairs = tried.join(pieces, ["length", "number", "piece"]).select("name", "known").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("name", "known"))
    return pairs.filter(F.col("distance") <= _whole(F.greatest(F.length("name"), F.length("known")) / 10))


def match_owners_to_airlines(registry: DataFrame, carriers: DataFrame, flights: DataFrame) -> DataFrame:
    """Registrations and the carriers whose name their owner's resembles, with the least distance.

    ``flown`` tells whether the flight history has the registration at all. Owners and
    airlines without a letter or digit in their name match nothing.
    """
    owned = registry.select("n_number", plain_name("name").alias("name")).filter("name is not null")
    airlines = carriers.select("unique_carrier", plain_name("unique_carrier_name").alias("known"))
    airlines = airlines.filter("known is not null").distinct()
    similar = similar_names(owned.select("name").distinct(), airlines.select("known").distinct())
    matches = similar.join(airlines, "known").groupBy("name", "unique_carrier").agg(F.min("distance").alias("distance"))
    found = owned.join(matches, "name")
    tails = flights.select("tailnum").distinct()
    return found.join(tails, tail_number("n_number") == F.col("tailnum"), "left").select(
        "n_number", "unique_carrier", "distance", F.col("tailnum").isNotNull().alias("flown")
    )
