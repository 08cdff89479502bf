"""Winnowed fingerprints against a plain selection, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fleetgap.llm import fingerprints as P


@pytest.fixture(scope="module")
def rows(spark) -> dict[str | None, tuple]:
    rng = random.Random(8)
    texts = [" ".join(rng.choices("aBcdé", k=rng.randint(1, 60))) for _ in range(80)] + [None, "", " \n", "one", "a a a a a a a a a a a a"]
    docs = spark.createDataFrame([(text,) for text in texts], "text string").withColumn("print", P.winnow(F.col("text")))
    found = docs.select("text", P.positions(F.col("print")), P.as_text(F.col("print")), P.likeness(F.col("print"), F.col("print")))
    return {r[0]: tuple(r)[1:] for r in found.collect()}


def test_the_smallest_hash_of_every_window_is_selected(spark, rows):
    def runs(text: str | None) -> list[tuple[str, ...]]:
        words = (text or "").lower().split() or [""]
        return [tuple(words[i : i + P.GRAM]) for i in range(max(len(words) - P.GRAM + 1, 1))]

    # The hashes themselves come from texts that have one run each.
    single = spark.createDataFrame([(" ".join(run),) for run in {run for text in rows for run in runs(text)}], "text string")
    hashes = {tuple(r[0].split() or [""]): r[1] for r in single.select("text", P.as_text(P.winnow(F.col("text")))).collect()}
    for text, (positions, printed, itself) in rows.items():
        own = [hashes[run] for run in runs(text)]
        selected = []
        for start in range(max(len(own) - P.WINDOW + 1, 1)):
            window = own[start : start + P.WINDOW]
            selected.append(start + max(i for i, h in enumerate(window) if h == min(window, key=lambda h: (int(h, 16) + 2**31) % 2**32)))
        assert positions == [*dict.fromkeys(selected)]
        assert printed == "".join(dict.fromkeys(own[i] for i in selected))
        assert itself == 1.0


def test_a_shared_passage_shares_a_hash(spark):
    rng = random.Random(9)

    def words(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))

    pairs = []
    for _ in range(100):
        passage = words(P.GRAM + P.WINDOW - 1)
        pairs.append(tuple(f"{words(rng.randrange(30))} {passage} {words(rng.randrange(30))}" for _ in range(2)))
    docs = spark.createDataFrame(pairs, "a string, b string")
    alike = docs.select(P.likeness(P.winnow(F.col("a")), P.winnow(F.col("b"))).alias("x"), P.likeness(P.winnow(F.col("a")), P.winnow(F.lit("z"))).alias("y"))
    assert all(0 < r.x < 1 and r.y == 0 for r in alike.collect())
