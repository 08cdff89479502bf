"""Leading eigenvectors of a symmetric matrix that fits in memory.

Householder reflections bring the matrix to tridiagonal form. Sturm counts tell how
many of its eigenvalues lie below a number, so bisection finds the largest ones; inverse
iteration finds their vectors. All eigenvalues are worked on side by side.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues this close, as a share of the largest, have their vectors made orthogonal.
_CLUSTER = 1e-3

_ITERATIONS = 4


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, q) such that q @ tridiagonal @ q.T is the matrix."""
    a = np.array(matrix, np.float64)
    q = np.eye(len(a))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v /= size
        a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return a.diagonal().copy(), a.diagonal(-1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are less than each number."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    squares = np.concatenate([[0.0], off**2])
    pivot, count = np.ones(len(at)), np.zeros(len(at), int)
    for d, square in zip(diagonal, squares, strict=True):
        pivot = d - at - square / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of the tridiagonal matrix, falling, by bisection."""
    n = len(diagonal)
    radius = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low = np.full(k, (diagonal - radius).min())
    high = np.full(k, (diagonal + radius).max())
    high += np.abs(high) * 1e-15 + np.finfo(float).tiny
    rank = np.arange(1, k + 1)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = n - count_below(diagonal, off, middle) >= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve (tridiagonal - shift) x = right for each shift and its column of ``right``."""
    n, k = right.shape
    least = np.finfo(float).eps * (max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0)) or 1.0)
    bands, values = np.zeros((n, 3, k)), np.zeros((n, k))
    row, value = [diagonal[0] - shifts, np.full(k, off[0] if n > 1 else 0.0)], right[0]
    for i in range(n - 1):
        after = [np.full(k, off[i]), diagonal[i + 1] - shifts, np.full(k, off[i + 1] if i + 2 < n else 0.0)]
        swap = np.abs(after[0]) > np.abs(row[0])  # the larger pivot keeps errors small
        own = [*row, np.zeros(k)]
        pivot = [np.where(swap, a, b) for a, b in zip(after, own, strict=True)]
        other = [np.where(swap, b, a) for a, b in zip(after, own, strict=True)]
        pivot[0] = np.where(np.abs(pivot[0]) < least, least, pivot[0])
        values[i], rest = np.where(swap, right[i + 1], value), np.where(swap, value, right[i + 1])
        bands[i] = pivot
        factor = other[0] / pivot[0]
        row = [other[1] - factor * pivot[1], other[2] - factor * pivot[2]]
        value = rest - factor * values[i]
    bands[n - 1, 0] = np.where(np.abs(row[0]) < least, least, row[0])
    values[n - 1] = value
    x = np.zeros((n + 2, k))
    for i in range(n - 1, -1, -1):
        x[i] = (values[i] - bands[i, 1] * x[i + 1] - bands[i, 2] * x[i + 2]) / bands[i, 0]
    return x[:n]


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as rows) of the ``k`` largest eigenvalues, falling."""
    n = len(matrix)
    k = min(k, n)
    if k == 0:
        return np.zeros(0), np.zeros((0, n))
    diagonal, off, q = tridiagonalise(matrix)
    values = largest_eigenvalues(diagonal, off, k)
    gaps = -np.diff(values) > _CLUSTER * max(abs(values[0]), abs(values[-1]))
    clusters = np.split(np.arange(k), np.flatnonzero(gaps) + 1)
    vectors = np.random.default_rng(0).standard_normal((n, k))
    for _ in range(_ITERATIONS):
        vectors = _solve(diagonal, off, values, vectors / np.linalg.norm(vectors, axis=0))
        for own in clusters:
            vectors[:, own] = np.linalg.qr(vectors[:, own])[0]
    return values, (q @ vectors).T
