"""Whitening of whole-number vectors: uncorrelated components of variance 1.

Sums and covariances are added up over the cluster in whole numbers, centred on the
rounded mean, and corrected for the rounding at the end.  So they are exact, whatever the
vectors' offset and however rows are spread over tasks.  Only sums of the size of the
covariance matrix reach the driver.  The leading eigenvectors are found there: Householder
reflections make the matrix tridiagonal, bisection on Sturm counts finds the eigenvalues,
and inverse iteration the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busflow.llm.stored import stored
from busflow.session import ship_package

CLUSTER_GAP = 1e-3
INVERSE_STEPS = 4
WHITENED = "struct<deviation:decimal(38,0),whitened:array<double>>"


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, Q) with ``Q.T @ matrix @ Q`` tridiagonal, by Householder reflections."""
    a, q = matrix.astype(float), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def sturm_count(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each of the numbers ``at``."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    squares = np.concatenate([[0.0], off * off])
    count, pivot = np.zeros(len(at), int), np.ones(len(at))
    for d, square in zip(diagonal, squares):
        pivot = d - at - square / pivot
        pivot[np.abs(pivot) < tiny] = -tiny
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    reach = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - 1 - np.arange(count)  # how many eigenvalues are smaller
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return high
        above = sturm_count(diagonal, off, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solve_tridiagonal(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a symmetric tridiagonal system, exchanging rows for the larger pivot; smaller pivots than ``tiny`` become it."""
    n, x = len(diagonal), right.tolist()
    usable = lambda pivot: pivot if abs(pivot) > tiny else tiny
    rows = []  # of the triangular factor: pivot and the two entries to its right
    main, upper = float(diagonal[0]), float(off[0]) if n > 1 else 0.0
    for i in range(n - 1):
        below, next_main, next_upper = float(off[i]), float(diagonal[i + 1]), float(off[i + 1]) if i + 2 < n else 0.0
        if abs(below) > abs(main):
            rows.append((below, next_main, next_upper))
            factor = main / below
            main, upper = upper - factor * next_main, -factor * next_upper
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            main = usable(main)
            rows.append((main, upper, 0.0))
            factor = below / main
            main, upper = next_main - factor * upper, next_upper
            x[i + 1] -= factor * x[i]
    rows.append((usable(main), 0.0, 0.0))
    x += [0.0, 0.0]
    for i in range(n - 1, -1, -1):
        pivot, first, second = rows[i]
        x[i] = (x[i] - first * x[i + 1] - second * x[i + 2]) / pivot
    return np.array(x[:n])


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    Vectors of eigenvalues that lie close together are kept at right angles in every step.
    """
    size = np.abs(matrix).max(initial=0.0)
    if not size or not count:
        return np.zeros(count), np.eye(len(matrix), count)
    diagonal, off, q = tridiagonal(matrix / size)
    values = leading_eigenvalues(diagonal, off, count)
    vectors, random, first = np.zeros((len(matrix), count)), np.random.default_rng(0), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER_GAP * max(np.abs(values).max(), 1.0):
            first = k
        x = random.standard_normal(len(matrix))
        for _ in range(INVERSE_STEPS):
            x = solve_tridiagonal(diagonal - value, off, x / np.linalg.norm(x), np.finfo(float).eps)
            x /= np.linalg.norm(x)
            for _ in range(2):  # once more, for what rounding leaves
                x -= vectors[:, first:k] @ (vectors[:, first:k].T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    return values * size, q @ vectors


def _whole(most: int) -> type:
    """A type that holds whole numbers up to ``most`` exactly: the fastest one for matrix products."""
    return np.float64 if most < 1 << 53 else np.int64 if most < 1 << 63 else object


def _largest(numbers: np.ndarray) -> int:
    return max(int(numbers.max(initial=0)), -int(numbers.min(initial=0)))


def _rows(lists: pa.Array) -> np.ndarray:
    width = len(lists[0]) if len(lists) else 0
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def _added_up(vectors: DataFrame, products: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[tuple[int, int], int | float]:
    """Sums over all vectors of the matrix that ``products`` makes of a batch, by row and column."""
    number = pa.decimal128(38, 0) if kind == "decimal(38,0)" else pa.float64()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = products(_rows(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            i, j = np.indices(total.shape).reshape(2, -1)
            values = total.ravel().tolist()
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), _numbers(values, number)], ["i", "j", "v"])

    sums = vectors.mapInArrow(add, f"i int, j int, v {kind}").groupBy("i", "j").agg(F.sum("v").alias("v"))
    plain = int if kind == "decimal(38,0)" else float
    return {(i, j): plain(v) for i, j, v in sums.collect()}


def _numbers(values: list, number: pa.DataType) -> pa.Array:
    if pa.types.is_decimal(number):
        from decimal import Decimal

        return pa.array([Decimal(int(v)) for v in values], number)
    return pa.array(values, number)


@dataclass
class Whitening:
    """``count`` vectors were learnt from, with ``sums`` by dimension.

    ``variances`` are the components' eigenvalues, ``explained`` their shares of the whole
    variance, and ``projection`` turns centred vectors into components of variance 1.
    ``identity_error`` is the largest entry of the whitened vectors' covariance less the
    identity.
    """

    count: int
    sums: list[int]
    variances: np.ndarray
    explained: np.ndarray
    projection: np.ndarray
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Vectors less the rounded mean, and what ``count`` times the rounding leaves."""
        middle = [(2 * s + self.count) // (2 * self.count) for s in self.sums]
        return vectors - np.array(middle, np.int64), [s - self.count * m for s, m in zip(self.sums, middle)]

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        near, rest = self.centred(vectors)
        return (near - np.array(rest, float) / self.count) @ self.projection

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """The exact sum over dimensions of ``(count * x - sum) ** 2``."""
        near, rest = self.centred(vectors)
        most = (self.count * _largest(near) + max(map(abs, rest), default=0)) ** 2 * len(rest)
        scaled = near.astype(np.int64 if most < 1 << 63 else object) * self.count - np.array(rest, object if most >= 1 << 63 else np.int64)
        return (scaled * scaled).sum(axis=1)


def fit_whitening(vectors: DataFrame, components: int, vector: str = "vector") -> Whitening:
    """Learn at most ``components`` components from the distinct vectors of ``vectors``.

    ``vector`` names an array of long without nulls, of one length in all rows.  Components
    without variance can't be whitened and are left out, so equal vectors, or no rows at
    all, give none.
    """
    ship_package(vectors.sparkSession)
    fit = stored(vectors.select(vector).distinct(), "whitening")
    sums = _added_up(fit, lambda x: np.vstack([np.full(x.shape[1], len(x)), x.astype(_whole(_largest(x) * len(x))).sum(axis=0)]).astype(object), "decimal(38,0)")
    width = len(sums) // 2
    model = Whitening(sums.get((0, 0), 0), [sums[1, j] for j in range(width)], np.zeros(0), np.zeros(0), np.zeros((width, 0)))
    if not width:
        return model

    def scatter(x: np.ndarray) -> np.ndarray:
        near, _ = model.centred(x)
        ones = np.hstack([near, np.ones((len(near), 1), np.int64)])  # the last row sums the vectors
        ones = ones.astype(_whole(_largest(ones) ** 2 * len(ones)))
        return (ones.T @ ones).astype(object)

    found = _added_up(fit, scatter, "decimal(38,0)")
    n = model.count
    covariance = np.array([[(n * found[i, j] - found[i, width] * found[j, width]) / n**2 for j in range(width)] for i in range(width)])
    values, axes = leading_eigenvectors(covariance, min(components, width))
    some = values > width * np.finfo(float).eps * max(values.max(initial=0.0), 0.0)
    model.variances, model.explained = values[some], values[some] / max(np.trace(covariance), np.finfo(float).tiny)
    model.projection = axes[:, some] / np.sqrt(values[some])
    if some.any():
        def squares(x: np.ndarray) -> np.ndarray:
            white = model.whiten(x)
            return white.T @ white

        spread = _added_up(fit, squares, "double")
        model.identity_error = max(abs(v / n - (i == j)) for (i, j), v in spread.items())
    return model


def whitened(vectors: DataFrame, model: Whitening, vector: str = "vector") -> Column:
    """``deviation`` and the ``whitened`` components of each vector of ``vectors``, as a struct column."""
    ship_package(vectors.sparkSession)

    @F.arrow_udf(WHITENED)
    def project(lists: pa.Array) -> pa.Array:
        rows = _rows(lists)
        white = model.whiten(rows)
        bounds = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1])
        deviation = _numbers(model.deviations(rows).tolist(), pa.decimal128(38, 0))
        return pa.StructArray.from_arrays([deviation, pa.ListArray.from_arrays(bounds, pa.array(white.ravel()))], ["deviation", "whitened"])

    return project(vectors[vector])
