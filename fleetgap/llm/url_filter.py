"""Filtering URLs by host rules and, where none fits, by two character models.

URLs that a rule allows or blocks train a Markov model each. The models predict a
character from up to ``ORDER - 1`` characters before it, and mix the shorter contexts
in as far as the longer ones are rare. A URL without a rule is judged by the
difference of its log-likelihoods, divided by its length, against a threshold set
on URLs that the models have not seen. Only built-in functions are used.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgap.sources.storage import fresh_dir, store_parquet

# Characters that the models look at together.
ORDER = 4
# Weight of the next shorter context against what was counted.
SMOOTHING = 4.0
# Character sequences up to which the model is broadcast; a larger one is joined by shuffle.
BROADCAST_ROWS = 500_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BEFORE, _AFTER = "\u0002" * (ORDER - 1), "\u0003"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host and its subdomains below a path."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question or number sign, in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question or number sign."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def with_rules(addresses: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Adds the ``rule`` (host and path) and ``verdict`` of the longest rule that fits; else NULL.

    ``addresses`` has distinct hosts and paths. Rules have few different numbers of host labels and
    lengths of path; an address is cut to each of these, and its cuts are joined to the rules.
    Of rules equally long, that with the longer host counts; of equal ones, the last.
    """
    table = {(rule.host, rule.path): rule.verdict for rule in rules}
    shapes = sorted({(host.count(".") + 1, len(path)) for host, path in table}) or [(1, 0)]
    labels, lengths = ([shape[i] for shape in shapes] for i in (0, 1))
    cuts = F.zip_with(
        F.lit(labels),
        F.lit(lengths),
        lambda n, size: F.struct(
            F.call_function("substring_index", "host", F.lit("."), -n).alias("cut_host"), F.left("path", size).alias("cut_path")
        ),
    )
    # One text holds all rules, however many: a list of literals would slow the planning down.
    text = json.dumps([(host, path, verdict) for (host, path), verdict in table.items()])
    listed = addresses.sparkSession.range(1).select(F.explode(F.from_json(F.lit(text), "array<array<string>>")).alias("r"))
    listed = listed.select(*(F.col("r")[i].alias(name) for i, name in enumerate(("cut_host", "cut_path", "verdict"))))
    size = F.length("cut_host") + F.length("cut_path")
    longest = F.max(F.struct(size, F.length("cut_host"), F.concat("cut_host", "cut_path").alias("rule"), "verdict"))
    found = (
        addresses.select("host", "path", F.inline(cuts))
        .join(listed, ["cut_host", "cut_path"])
        .groupBy("host", "path")
        .agg(longest.alias("longest"))
    )
    return addresses.join(found, ["host", "path"], "left").select(
        *addresses.columns, F.col("longest.rule").alias("rule"), F.col("longest.verdict").alias("verdict")
    )


def _sequences(addresses: DataFrame) -> DataFrame:
    """One row per character of each address, with the characters before it, and one for its end."""
    padded = F.concat(F.lit(_BEFORE), "address", F.lit(_AFTER))
    each = F.transform(
        F.sequence(F.lit(1), F.length("address") + 1), lambda i: F.substring(padded, i, F.lit(ORDER))
    )
    return addresses.withColumn("characters", F.explode(each))


def character_model(ruled: DataFrame) -> DataFrame:
    """(characters, difference): the log-likelihood difference of each sequence's last character.

    ``ruled`` has the columns address and verdict; addresses with a NULL verdict
    add their sequences, but no counts.
    """
    spark = ruled.sparkSession
    sides = ("allow", "block")
    counts = (
        _sequences(ruled)
        .groupBy("characters")
        .agg(*(F.count(F.when(F.col("verdict") == side, 1)).alias(side) for side in sides))
    )
    counts = store_parquet(counts, fresh_dir(spark, "url-sequences"))
    model = None
    for length in range(1, ORDER + 1):
        sums = [F.sum(side).alias(side) for side in sides]
        own = counts.groupBy(F.right("characters", F.lit(length)).alias("characters")).agg(*sums)
        own = own.withColumn("context", F.substring("characters", 1, length - 1))
        context = own.groupBy("context").agg(*(F.sum(side).alias(f"{side}_all") for side in sides))
        joined = own.join(context, "context")
        if model is None:
            shorter = [F.lit(1 / 256)] * 2
        else:
            joined = joined.withColumn("shorter", F.right("characters", F.lit(length - 1))).join(model, "shorter")
            shorter = [F.col(f"{side}_share") for side in sides]
        shares = [
            ((F.col(side) + SMOOTHING * less) / (F.col(f"{side}_all") + SMOOTHING)).alias(f"{side}_share")
            for side, less in zip(sides, shorter, strict=True)
        ]
        model = joined.select(F.col("characters").alias("shorter"), *shares)
    difference = F.log("allow_share") - F.log("block_share")
    return model.select(F.col("shorter").alias("characters"), difference.alias("difference"))


def _threshold(scores: DataFrame) -> float:
    """The score that best tells allowed from blocked addresses, both sides weighing the same."""
    step = 0.01
    bins = (
        scores.filter("verdict is not null")
        .groupBy(F.round(F.greatest(F.least("score", F.lit(9)), F.lit(-9)) / step).cast("int").alias("bin"))
        .agg(*(F.count(F.when(F.col("verdict") == side, 1)).alias(side) for side in ("allow", "block")))
        .orderBy("bin")
        .collect()
    )  # 1801 rows at most
    allowed, blocked = sum(b.allow for b in bins), sum(b.block for b in bins)
    if not allowed or not blocked:
        return 0.0
    best, at, right, below = -1.0, 0.0, 1.0, bins[0].bin - 1
    for b in bins:  # halfway to the next lower bin with addresses: blocked ones below are right
        if right > best:
            best, at = right, (b.bin + below) / 2 * step
        right += b.block / blocked - b.allow / allowed
        below = b.bin
    return at


def filter_urls(pages: DataFrame, rules: Iterable[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict, score) of each row.

    ``verdict`` is "allow" or "block": that of the longest rule that fits, given in
    ``rule``, or else that of the character models. ``score`` is the models'
    difference less the threshold, so they allow at 0 or more. URLs that are NULL or
    have no ``://`` have an empty host and path, and so all the same verdict. With
    rules that allow or block nothing in the table, the models know one side only.
    Repeated rows each give a row; other columns are left out.
    """
    spark = pages.sparkSession
    judged = pages.select(pages[key].alias("key"), host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path"))
    addresses = with_rules(judged.select("host", "path").distinct(), rules)
    addresses = addresses.select(F.concat("host", "path").alias("address"), "rule", "verdict")
    addresses = store_parquet(addresses, fresh_dir(spark, "ruled-urls"))
    held_out = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    training = addresses.select("address", F.when(~held_out, F.col("verdict")).alias("verdict"))
    model = store_parquet(character_model(training), fresh_dir(spark, "url-model"))
    if model.count() <= BROADCAST_ROWS:
        model = F.broadcast(model)
    scores = (
        _sequences(addresses)
        .join(model, "characters")
        .groupBy("address", "rule", "verdict")
        .agg(F.avg("difference").alias("score"))
    )
    scores = store_parquet(scores, fresh_dir(spark, "url-scores"))
    threshold = _threshold(scores.filter(held_out))
    return judged.join(scores, F.concat("host", "path") == F.col("address")).select(
        F.col("key").alias(key),
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"),
        (F.col("score") - threshold).alias("score"),
    )
