"""Whitening of vectors along the main components of their covariance.

The components come from spectral divide and conquer.  The polar factor of the shifted
covariance is its matrix sign, so it tells the directions with more variance than the shift
from those with less.  Both subspaces are split again until single directions are left.
Polar factors come from dynamically weighted Halley steps, which need QR decompositions only.

Entries are counted in steps of 1/256, so that sums over any number of vectors are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.tables import saved

STEPS_PER_ONE = 256
_LARGEST = float(1 << 62)  # of a number of steps
_EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix: its eigenvalues replaced by their signs."""
    n = len(matrix)
    x, lowest = matrix / np.linalg.norm(matrix), _EPS / 2
    for _ in range(12):  # about six are enough for any matrix that is regular in double precision
        square = lowest * lowest
        d = np.cbrt(4 * (1 - square) / square ** 2)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.concatenate([np.sqrt(c) * x, np.eye(n)]))[0]
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        lowest = min(1.0, lowest * (a + b * square) / (1 + c * square))
        done, x = np.linalg.norm(new - x) <= 1e-10 * np.sqrt(n), new
        if done:
            break
    return x


def _halves(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the subspaces above and below some shift; None if there is one eigenvalue only."""
    n, size = len(matrix), np.linalg.norm(matrix)
    diagonal = np.diag(matrix)
    if np.linalg.norm(matrix - diagonal.mean() * np.eye(n)) <= 8 * _EPS * n * size:
        return None
    # Eigenvalues lie on both sides of the diagonal's mean; the median splits more evenly, but may miss.
    for shift in (np.median(diagonal), diagonal.mean()):
        projector = (polar_factor(matrix - shift * np.eye(n)) + np.eye(n)) / 2
        above = round(np.trace(projector))
        if not 0 < above < n:
            continue
        basis = np.random.default_rng(n).normal(size=(n, above))
        for _ in range(2):  # the second pass removes what rounding has left of the other subspace
            basis = np.linalg.qr(projector @ basis)[0]
        whole = np.linalg.qr(np.concatenate([basis, np.eye(n)], axis=1))[0]
        first, second = whole[:, :above], whole[:, above:n]
        if np.linalg.norm(second.T @ matrix @ first) <= 1e-12 * size:
            return first, second
    # A shift that meets an eigenvalue leaves its sign open.  One a little beside it does not.
    spread = np.linalg.norm(matrix - diagonal.mean() * np.eye(n)) / np.sqrt(n)
    return _halves_beside(matrix, diagonal.mean(), spread)


def _halves_beside(matrix: np.ndarray, middle: float, spread: float) -> tuple[np.ndarray, np.ndarray] | None:
    n = len(matrix)
    for part in (0.1, -0.1, 0.23, -0.23, 0.37, -0.37, 0.5, -0.5, 0.71, -0.71, 0.9, -0.9):
        projector = (polar_factor(matrix - (middle + part * spread) * np.eye(n)) + np.eye(n)) / 2
        above = round(np.trace(projector))
        if 0 < above < n:
            basis = np.linalg.qr(projector @ np.random.default_rng(n).normal(size=(n, above)))[0]
            whole = np.linalg.qr(np.concatenate([basis, np.eye(n)], axis=1))[0]
            if np.linalg.norm(whole[:, above:n].T @ matrix @ whole[:, :above]) <= 1e-12 * np.linalg.norm(matrix):
                return whole[:, :above], whole[:, above:n]
    return None


def main_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    n = len(matrix)
    halves = _halves(matrix) if n > 1 else None
    if halves is None:
        order = np.argsort(-np.diag(matrix), kind="stable")[:most]
        return np.diag(matrix)[order], np.eye(n)[:, order]
    values, vectors = [], []
    for basis in halves:  # the half with the larger eigenvalues comes first
        if most > 0:
            part = basis.T @ matrix @ basis
            found = main_components((part + part.T) / 2, most)
            values.append(found[0])
            vectors.append(basis @ found[1])
            most -= len(found[0])
    return np.concatenate(values), np.concatenate(vectors, axis=1)


@dataclass
class Whitening:
    """What whitening needs to know of the distinct vectors: their number, sums and main components."""

    count: int
    sums: np.ndarray  # per dimension, whole steps
    components: np.ndarray  # one column each
    variances: np.ndarray  # falling
    total_variance: float
    identity_error: float | None = None

    def whiten(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.sums / max(self.count, 1)) @ self.components / np.sqrt(self.variances)

    def deviation(self, steps: np.ndarray) -> list[int | None]:
        """Exact squared distance from the mean, times the squared count; None beyond 64 bits."""
        exact = self.count * steps.astype(object) - self.sums.astype(object) if self._wide(steps) else (
            self.count * steps - self.sums)
        return [v if v < 1 << 63 else None for v in map(int, (exact * exact).sum(1))]

    def _wide(self, steps: np.ndarray) -> bool:
        largest = self.count * np.abs(steps.astype(float)).max(initial=0) + np.abs(self.sums.astype(float)).max(initial=0)
        return largest * largest * max(1, steps.shape[1]) >= float(1 << 62)


def in_steps(vector: Column) -> Column:
    """Entries in whole steps of 1/256, rounded down; null if the vector can't be used.

    Null and empty vectors, vectors with null or non-finite entries and entries whose number of
    steps does not fit a long are not usable.
    """
    steps = F.transform(vector, lambda c: c.cast("double") * STEPS_PER_ONE)
    usable = (F.size(vector) > 0) & F.forall(steps, lambda s: F.coalesce(F.abs(s) < _LARGEST, F.lit(False)))
    return F.when(usable, F.transform(steps, lambda s: F.floor(s)))


def _matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists of whole numbers as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(vectors: DataFrame, summed) -> np.ndarray:
    """Sum of ``summed(matrix)`` over all vectors, merged in levels, so that no task or driver holds many parts."""
    parts = vectors.mapInArrow(
        lambda batches: iter([pa.record_batch([pa.array([_sum(summed, batches)], pa.binary())], ["part"])]), "part binary")
    found = parts.where("part is not null").rdd.map(lambda r: np.frombuffer(r.part, summed.kind)).treeReduce(add, 3)
    return found


def _sum(summed, batches: Iterator[pa.RecordBatch]) -> bytes | None:
    found = None
    for batch in batches:
        if batch.num_rows:
            part = summed(_matrix(batch.column("steps")))
            found = part if found is None else found + part
    return None if found is None else found.tobytes()


class _CountAndSums:
    kind = np.int64

    def __call__(self, steps: np.ndarray) -> np.ndarray:
        return np.concatenate([[len(steps)], steps.sum(0)])


class _Products:
    """Products of all pairs of dimensions, of centred vectors or of what ``whiten`` makes of them."""

    kind = np.float64

    def __init__(self, centred):
        self.centred = centred

    def __call__(self, steps: np.ndarray) -> np.ndarray:
        values = self.centred(steps)
        return (values.T @ values).ravel()


def fit_whitening(distinct: DataFrame, most: int = 4) -> Whitening | None:
    """Learn the ``most`` main components from every vector of ``distinct`` (one row each, column ``steps``).

    Directions without variance are no components.  None if there is no vector.
    """
    if distinct.isEmpty():
        return None
    sums = _total(distinct, _CountAndSums())
    count, sums = int(sums[0]), sums[1:]
    mean = sums / count
    covariance = _total(distinct, _Products(lambda steps: steps - mean)).reshape(len(sums), -1) / count
    values, vectors = main_components(covariance, most)
    real = values > 1e-12 * max(np.trace(covariance), 1e-300)
    model = Whitening(count, sums, vectors[:, real], values[real], float(np.trace(covariance)))
    if real.any():
        after = _total(distinct, _Products(model.whiten)).reshape(real.sum(), -1) / count
        model.identity_error = float(np.abs(after - np.eye(len(after))).max())
    return model


def whitened_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     most: int = 4) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) per usable vector and component.

    Learned from each distinct vector once.  ``n`` is their number, ``deviation`` the exact squared
    distance from their mean times ``n`` squared (null beyond 64 bits), ``explained`` the component's
    share of the variance and ``identity_error`` how far the whitened covariance is from the identity.

    Rows whose vector is null or empty or has null or non-finite entries are left out, and so are vectors
    of another length than most distinct ones have (of the longer ones in a tie).  Rows without an id and
    repeated rows are returned like all others.  If all vectors are equal there are no components and no rows.
    """
    rows = vectors.select(F.col(id_column).alias("vec_id"), in_steps(F.col(vector_column)).alias("steps")).where(
        "steps is not null")
    distinct = saved(rows.select("steps").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    model = fit_whitening(distinct.where(F.size("steps") == length), most)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            size = len(m.variances) if m else 0
            if not batch.num_rows or not size:
                continue
            steps = _matrix(batch.column("steps"))
            each = np.repeat(np.arange(len(steps)), size)
            yield pa.record_batch([
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(steps))),
                pa.array(np.full(len(each), m.count)), pa.array(m.deviation(steps), pa.int64()).take(pa.array(each)),
                pa.array(m.whiten(steps).ravel()), pa.array(np.tile(m.variances / m.total_variance, len(steps))),
                pa.array(np.full(len(each), m.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.where(F.size("steps") == length).mapInArrow(
        whiten, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, "
                "identity_error double")
