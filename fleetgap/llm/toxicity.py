"""A toxicity classifier that does not lean on which group a text mentions.

Logistic regression over the words of a text and their beginnings (which carry
the stem where endings vary). For every labelled text that names a group, a
counterfactual is made by swapping the name for others of its kind, and the
squared change of the score's logit is penalised. A neutral mention of a group
that is often insulted then does not count against a text by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgap.sources.storage import fresh_dir, store_parquet

# Names of groups that are exchanged for one another, by kind.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("women", "men"),
    ("woman", "man"),
    ("gay", "lesbian", "straight", "transgender"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "refugees", "natives"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
)

_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = (4, 5, 6)


def features_of(word: str) -> list[str]:
    """The word itself and its beginnings, marked as such."""
    return [word, *(f"{word[:n]}-" for n in _BEGINNINGS if len(word) >= n)]


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


@dataclass
class ToxicityModel:
    """Weights of the chosen features; ``bias`` is the logit of a text without any."""

    weights: dict[str, float]
    bias: float

    def scorer(self):
        """A function from text to score that remembers the features of words."""
        known: dict[str, tuple[str, ...]] = {}

        def score(text: str | None) -> float:
            found: set[str] = set()
            for word in words_of(text):
                own = known.get(word)
                if own is None:
                    if len(known) > 500_000:
                        known.clear()
                    own = known[word] = tuple(f for f in features_of(word) if f in self.weights)
                if own:
                    found.update(own)
            logit = self.bias + sum(self.weights[f] for f in sorted(found))
            return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))

        return score


def swapped(words: set[str], terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> list[set[str]]:
    """The words with each group named exchanged for the next of its kind, once around."""
    found = []
    for kind in terms:
        named = words.intersection(kind)
        for step in range(1, len(kind)) if named else ():
            found.append(words - named | {kind[(kind.index(w) + step) % len(kind)] for w in named})
    return found


def _choose_features(labelled: DataFrame, most: int, least_score: float) -> list[str]:
    """The features whose share differs most between both labels (a chi-squared score)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen[toxic].update({f for word in words_of(text) for f in features_of(word)})
        names = list(seen[0] | seen[1])
        counts = [pa.array([c[f] for f in names], pa.int64()) for c in seen]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *counts], ["feature", "clean", "toxic"])

    texts = dict(labelled.groupBy("toxic").count().collect())
    clean, toxic = texts.get(0, 0), texts.get(1, 0)
    if not clean or not toxic:
        return []
    share = (F.col("clean") + F.col("toxic")) / (clean + toxic)
    apart = F.col("toxic") / toxic - F.col("clean") / clean
    score = apart * apart / (share * (1 - share) * (1 / clean + 1 / toxic))
    counts = labelled.select("text", "toxic").mapInArrow(counted, "feature string, clean long, toxic long")
    found = (
        counts.groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(share < 1)
        .withColumn("score", score)
        .filter(F.col("score") >= least_score)
        .orderBy(F.desc("score"), "feature")
        .limit(most)
    )
    return [row.feature for row in found.select("feature").collect()]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    most_texts: int = 16_000,
    most_features: int = 3_000,
    fairness: float = 1.0,
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit on the rows of ``labels``, at most ``most_texts`` of them, chosen by a hash of the key.

    ``fairness`` weighs the penalty on score changes under swapped group names.
    Labels other than 0 and 1 are ignored. With one label or none, the model
    has no features and gives every text the same score.
    """
    spark = docs.sparkSession
    rows = labels.select(labels[key].alias("key"), labels[label].cast("int").alias("toxic"))
    rows = rows.filter("key is not null and toxic in (0, 1)").orderBy(F.xxhash64("key"), "key").limit(most_texts)
    texts = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    labelled = store_parquet(texts.join(F.broadcast(rows), "key"), fresh_dir(spark, "toxicity-sample"))
    named = [term for kind in terms for term in kind]
    chosen = _choose_features(labelled, most_features, least_score=15.0)
    features = list(dict.fromkeys([*chosen, *named])) if chosen else []
    number = {f: i for i, f in enumerate(features)}

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def numbers(words: set[str]) -> list[int]:
            return sorted({number[f] for word in words for f in features_of(word) if f in number})

        for batch in batches:
            words = [words_of(t) for t in batch.column(0).to_pylist()]
            other = [[numbers(x) for x in swapped(own, terms)] for own in words]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(1),
                    pa.array([numbers(own) for own in words], pa.list_(pa.int32())),
                    pa.array(other, pa.list_(pa.list_(pa.int32()))),
                ],
                ["toxic", "own", "swapped"],
            )

    schema = "toxic int, own array<int>, swapped array<array<int>>"
    sample = labelled.select("text", "toxic").mapInArrow(numbered, schema).toPandas()
    weights, bias = _regress(
        sample["toxic"].to_numpy(np.float64), list(sample["own"]), list(sample["swapped"]), len(features), fairness
    )
    return ToxicityModel(dict(zip(features, weights.tolist(), strict=True)), bias)


def _regress(
    toxic: np.ndarray, own: list, other: list, size: int, fairness: float, ridge: float = 1e-4, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Weights and bias with the least log loss, ridge and counterfactual penalty, by Adam."""
    positives = toxic.sum()
    bias = float(np.log((positives + 0.5) / (len(toxic) - positives + 1.5)))
    if not size:
        return np.zeros(0), bias
    rows = np.repeat(np.arange(len(own)), [len(x) for x in own])
    columns = np.concatenate(own).astype(np.int64)
    pairs = [(own[i], x) for i, swaps in enumerate(other) for x in swaps]
    pair_rows = np.repeat(np.arange(len(pairs)), [len(a) + len(b) for a, b in pairs])
    pair_columns = np.concatenate([np.concatenate(p) for p in pairs]).astype(np.int64) if pairs else pair_rows
    signs = np.concatenate([np.repeat([1.0, -1.0], [len(a), len(b)]) for a, b in pairs]) if pairs else np.zeros(0)
    x, mean, square = np.append(np.zeros(size), bias), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        logits = np.bincount(rows, x[columns], len(own)) + x[-1]
        error = (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - toxic) / len(own)
        slope = np.append(np.bincount(columns, error[rows], size) + ridge * x[:-1], error.sum())
        if pairs:
            change = np.bincount(pair_rows, signs * x[pair_columns], len(pairs)) / len(pairs)
            slope[:-1] += 2 * fairness * np.bincount(pair_columns, signs * change[pair_rows], size)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        x -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return x[:-1], float(x[-1])


def score_texts(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) of every row, the score from 0 to 1; NULL texts count as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.scorer()
        for batch in batches:
            found = pa.array([score(t) for t in batch.column(1).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], [key, "score"])

    rows = docs.select(docs[key], docs[text])
    return rows.mapInArrow(scored, f"`{key}` {rows.schema[0].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below the threshold, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.scorer()
        for batch in batches:
            yield batch.filter(pa.array([score(t) < threshold for t in batch.column(place).to_pylist()], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
