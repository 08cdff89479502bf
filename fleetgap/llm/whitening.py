"""Whitening of embeddings: centred, turned to their principal components, scaled to variance 1.

Spark sums the vectors and their centred products; a matrix of dimensions by dimensions
reaches the driver, which finds the leading components. The projection is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgap.llm.eigen import leading_components

# A component is a rounding error if its variance is less than this share of the largest,
# or its deviation less than this share of the mean.
_NO_VARIANCE, _NO_DEVIATION = 1e-11, 1e-12


class Whitening(NamedTuple):
    """A fitted whitening: ``components`` are rows of unit length, by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is there, of finite numbers alone, and as long as most are.

    Of lengths equally frequent, the longest counts.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.filter(F.col(column).isNotNull() & F.coalesce(finite, F.lit(False)))
    lengths = whole.groupBy(F.size(column).alias("length")).count()
    length = lengths.agg(F.max(F.struct("count", "length"))["length"]).first()[0]
    return whole.filter(F.size(column) == (0 if length is None else length))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and their sum; exact for whole numbers."""
    kind = vectors.schema[0].dataType.elementType.typeName()
    total = "double" if kind in ("float", "double") else "bigint"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, None
        for batch in batches:
            if batch.num_rows:
                own = _matrix(batch.column(0)).sum(axis=0, dtype=np.float64 if total == "double" else np.int64)
                n, sums = n + batch.num_rows, own if sums is None else sums + own
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "sums": [sums]})

    parts = vectors.mapInArrow(add, f"n bigint, sums array<{total}>")
    n = parts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    by_place = parts.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    return n, np.array([row[1] for row in by_place], np.float64 if total == "double" else np.int64)


def centred_covariance(vectors: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """The covariance (divisor ``n``) of a column of vectors, centred before they are multiplied.

    Each task sends one row per dimension; these are added up by dimension.
    """
    size = len(mean)
    centre = vectors.sparkSession.sparkContext.broadcast(mean)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, off_centre, rows = np.zeros((size, size)), np.zeros(size), 0
        for batch in batches:
            own = _matrix(batch.column(0)) - centre.value if batch.num_rows else np.zeros((0, size))
            products += own.T @ own
            off_centre += own.sum(axis=0)
            rows += len(own)
        if rows:
            columns = [*products, off_centre]
            yield pa.RecordBatch.from_pydict({"place": np.arange(size + 1), "sums": columns})

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.table({"place": [key[0].as_py()], "sums": [_matrix(rows["sums"].combine_chunks()).sum(axis=0)]})

    schema = "place bigint, sums array<double>"
    added = vectors.mapInArrow(multiply, schema).groupBy("place").applyInArrow(add, schema).orderBy("place").collect()
    if not added:
        return np.zeros((size, size))
    *products, off_centre = (np.array(row.sums) for row in added)
    rest = off_centre / n  # what rounding left of the mean
    return np.array(products).reshape(size, size) / n - np.outer(rest, rest)


def fit(rows: DataFrame, column: str, components: int) -> Whitening:
    """The whitening of all vectors in a column, for as many leading components as asked.

    All vectors have one length and finite numbers, as ``usable_vectors`` gives them.
    There are fewer components where the vectors have fewer dimensions, or vary in
    fewer directions; without rows there are none.
    """
    vectors = rows.select(column)
    n, sums = _sums(vectors)
    if not sums.size:
        return Whitening(n, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    covariance = centred_covariance(vectors, n, sums / n)
    variances, found = leading_components(covariance, components)
    varied = variances > max(_NO_VARIANCE * variances[0], (_NO_DEVIATION * np.abs(sums / n).max()) ** 2)
    return Whitening(n, sums, found[varied], variances[varied], float(np.trace(covariance)))


def whiten(rows: DataFrame, column: str, model: Whitening, into: str = "whitened") -> DataFrame:
    """All rows and columns, with the whitened vector as array of doubles in ``into`` (added or replaced).

    The vectors are as in ``fit``. Equal vectors have equal results.
    """
    kept = [name for name in rows.columns if name != into]
    rows = rows.select(*kept)
    place = kept.index(column)
    projection = (model.components / np.sqrt(model.variances)[:, None]).T
    shared = rows.sparkSession.sparkContext.broadcast((model.mean, projection))
    schema = rows.withColumn(into, F.array().cast("array<double>")).schema

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, turned = shared.value
        for batch in batches:
            values = np.zeros((batch.num_rows, turned.shape[1]))
            if values.size:
                values = (_matrix(batch.column(place)) - mean) @ turned
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * turned.shape[1]
            whitened = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, whitened], [*kept, into])

    return rows.mapInArrow(project, schema)


def identity_error(rows: DataFrame, model: Whitening, column: str = "whitened") -> float:
    """How far the covariance of whitened vectors is from the identity, at its worst entry."""
    size = len(model.components)
    if not size:
        return 0.0
    vectors = rows.select(column)
    n, sums = _sums(vectors)
    return float(np.abs(centred_covariance(vectors, n, sums / n) - np.eye(size)).max())
