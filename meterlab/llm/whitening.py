"""Whiten embeddings: project them on the main components of their covariance, each scaled to variance 1.

Mean and covariance are summed on the executors in two passes, the second over centred vectors. The
covariance has the size of one vector squared, however many rows there are, so its eigenvectors are
found on the driver, by contour integration (FEAST):

- Inertia counts (signs of the pivots of a shifted matrix) tell how many eigenvalues lie above a
  value. Bisection with them cuts the spectrum into intervals that hold the wanted ones.
- The integral of the resolvent around an interval projects a few random vectors on its
  eigenvectors. It is a sum of solves with complex shifts.
- Rayleigh-Ritz extracts the eigenvectors from the projected space. This is repeated until they are
  exact and as many as the inertia counts say, so that none is missed.

A vector that is null or empty, or that holds null, NaN or infinity, is left out, as is one whose
length is not the usual one. Repeated rows all count. Directions without variance have no component.
An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NODES = 8
#: Eigenvalues below this share of the largest are noise of the arithmetic.
NOISE = 1e-12
EXACT = 1e-13


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a, off = matrix.copy(), np.zeros(max(len(matrix) - 1, 0))
    for k in range(len(off)):
        x = a[k + 1 :, k].copy()
        length = np.linalg.norm(x)
        off[k] = length**2
        if length and k < len(off) - 1:
            x[0] += np.copysign(length, x[0])
            x /= np.linalg.norm(x)
            rest = a[k + 1 :, k + 1 :]
            w = rest @ x
            w -= (x @ w) * x
            rest -= 2 * (np.outer(x, w) + np.outer(w, x))
    return a.diagonal().copy(), off


def count_above(diagonal: np.ndarray, off: np.ndarray, value: float) -> int:
    """Number of eigenvalues of a ``tridiagonal`` matrix above ``value``: its positive pivots after that shift."""
    above, pivot = 0, 1.0
    for d, o in zip(diagonal.tolist(), [0.0, *off.tolist()], strict=True):
        pivot = d - value - o / pivot or 1e-300
        above += pivot > 0
    return above


def _intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals from the top of the spectrum down that hold the ``wanted`` largest eigenvalues, or a few
    more where some are nearly equal, and how many each holds. Each spans a factor of two at most."""
    inertia = partial(count_above, *tridiagonal(matrix))
    top = float(np.abs(matrix).sum(axis=1).max())
    floor = NOISE * top
    wanted = min(wanted, inertia(floor))

    def edge(count: int, low: float, high: float) -> float:
        """A value below the largest ``count`` eigenvalues, and close to the last of them."""
        while high - low > 1e-3 * high:
            middle = (low + high) / 2
            low, high = (middle, high) if inertia(middle) >= count else (low, middle)
        return low

    found, high, done = [], top * (1 + 1e-9), 0
    while done < wanted:
        high = min(high, edge(done + 1, floor, high) * 1.002)
        low = max(high / 2, edge(wanted, floor, high))
        held = inertia(low) - done
        found.append((low, high, held))
        done, high = done + held, low
    return found


def _projected(matrix: np.ndarray, low: float, high: float, block: np.ndarray) -> np.ndarray:
    """``block`` projected on the eigenvectors of the interval, by Gauss quadrature on a half circle."""
    centre, radius = (high + low) / 2, (high - low) / 2
    out = np.zeros_like(block)
    for x, weight in zip(*np.polynomial.legendre.leggauss(NODES), strict=True):
        turn = radius * np.exp(0.5j * np.pi * (1 + x))
        out += weight / 2 * (turn * np.linalg.solve((centre + turn) * np.eye(len(matrix)) - matrix, block)).real
    return out


def _feast(matrix: np.ndarray, low: float, high: float, count: int, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high`` and their vectors. ``above`` holds the vectors
    found before, for larger eigenvalues."""
    n, width = len(matrix), min(len(matrix), 2 * count + 4)
    rng = np.random.default_rng(1)
    block = rng.normal(size=(n, width))
    scale = np.abs(matrix).sum(axis=1).max()
    step = 0
    while True:
        block = _projected(matrix, low, high, block)
        block -= above @ (above.T @ block)
        basis = np.linalg.qr(block)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ turned
        inside = np.flatnonzero((values > low) & (values <= high))
        error = np.linalg.norm(matrix @ block[:, inside] - block[:, inside] * values[inside], axis=0)
        if len(inside) == count and error.max(initial=0) <= EXACT * n * scale:
            return values[inside], block[:, inside]
        step += 1
        if step % 8 == 0 and width < n:  # many others lie close to the interval
            width = min(n, 2 * width)
            block = np.concatenate([block, rng.normal(size=(n, width - block.shape[1]))], axis=1)
        if step == 200:
            raise ArithmeticError(f"no convergence between {low} and {high}")


def principal(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance, falling, and their unit vectors as columns.

    There are fewer if the matrix has no more above zero. The largest entry of a vector is positive.
    """
    values, vectors = np.zeros(0), np.zeros((len(matrix), 0))
    for low, high, count in _intervals(matrix, wanted) if len(matrix) and matrix.any() else []:
        more, their = _feast(matrix, low, high, count, vectors)
        values, vectors = np.append(values, more), np.concatenate([vectors, their], axis=1)
    order = np.argsort(-values, kind="stable")[:wanted]
    values, vectors = values[order], vectors[:, order]
    most = np.abs(vectors).argmax(axis=0) if len(vectors) else np.zeros(0, int)
    return values, vectors * np.sign(vectors[most, np.arange(len(values))])


@dataclass(frozen=True)
class Whitening:
    """A fitted transform. ``sums`` holds the sum of each dimension over the ``n`` vectors; it is exact for integers."""

    n: int
    sums: list
    covariance: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    @property
    def matrix(self) -> np.ndarray:
        return self.vectors / np.sqrt(self.values)

    def explained(self) -> np.ndarray:
        """Share of the total variance, by component."""
        return self.values / np.trace(self.covariance)

    def identity_error(self) -> float:
        """Largest difference between the covariance of the whitened vectors and the identity."""
        return float(np.abs(self.matrix.T @ self.covariance @ self.matrix - np.eye(len(self.values))).max(initial=0))


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has entries, all of them finite numbers, and the most common length."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf")))
    rows = rows.filter(F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    length = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size(vector) == (length["length"] if length else 0))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fitted(rows: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening:
    """The whitening of the ``usable`` rows."""
    vectors = rows.select(F.col(vector).alias("v"))
    whole = isinstance(vectors.schema["v"].dataType.elementType, T.IntegralType)
    kind = "long" if whole else "double"
    vectors = vectors.select(F.col("v").cast(f"array<{kind}>"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in filter(len, batches):
            n, sums = n + len(batch), sums + _matrix(batch.column(0)).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(np.full(len(sums), n)), pa.array(sums)], ["i", "n", "s"])

    totals = vectors.mapInArrow(add_up, f"i long, n long, s {kind}").groupBy("i").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).orderBy("i").collect()
    n, sums = totals[0]["n"] if totals else 0, [r["s"] for r in totals]
    mean = np.array([s / n for s in sums])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in filter(len, batches):
            centred = _matrix(batch.column(0)) - mean
            total += centred.T @ centred
        if total.any():
            i, j = np.triu_indices(len(mean))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "s"])

    covariance = np.zeros((len(mean), len(mean)))
    for i, j, s in vectors.mapInArrow(products, "i long, j long, s double").groupBy("i", "j").agg(F.sum("s")).collect():
        covariance[i, j] = covariance[j, i] = s / n
    return Whitening(n, sums, covariance, *principal(covariance, components))


def whitened(rows: DataFrame, fit: Whitening, vector: str = "embedding", into: str = "whitened") -> DataFrame:
    """``rows`` with a column ``into``: the coordinates of the vector on the components, from the first on.

    ``rows`` must be ``usable``. A column of that name is replaced.
    """
    kept = [c for c in rows.columns if c.lower() != into.lower()]
    schema = T.StructType([*[rows.schema[c] for c in kept], T.StructField(into, T.ArrayType(T.DoubleType()))])
    mean, matrix = fit.mean, fit.matrix
    columns = [*[rows[c] for c in kept], rows[vector].cast("array<double>").alias("_vector")]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = (_matrix(batch.column(len(kept))) - mean) @ matrix
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))], [*kept, into])

    return rows.select(*columns).mapInArrow(project, schema)
