"""Whiten vectors: rotate them onto their principal components and scale each to variance one.

Entries become whole steps first, so that their sums and every vector's
distance from the mean are exact. The scatter of the centred vectors is added
up where they lie; only its one number for each pair of dimensions reaches the
driver. There a pivoted Cholesky factorisation turns it into a triangular
factor, and one-sided Jacobi rotations make the factor's columns orthogonal.
Their norms are then the roots of the eigenvalues, and their directions the
components. Squaring never happens twice, which keeps small eigenvalues exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.work import written

#: Relative size below which a rest or an angle is rounding error.
TINY = 1e-15


def pivoted_cholesky(v: np.ndarray) -> np.ndarray:
    """A factor with ``factor @ factor.T == v``, one column for each rank; triangular in the order of its pivots."""
    factor, left = np.zeros_like(v), v.diagonal().copy()
    least = TINY * len(v) * left.max(initial=0)
    done = []
    while len(done) < len(v) and left.max() > least:
        k, pivot = len(done), int(left.argmax())
        column = (v[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[done] = 0
        factor[:, k] = column
        left -= column**2
        done.append(pivot)
        left[done] = 0
    return factor[:, :len(done)]


def jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``factor @ factor.T``, falling, and their unit eigenvectors as columns.

    A sweep rotates every pair of columns until they are orthogonal; pairs
    without a common column turn at once.
    """
    columns = factor.T.copy()
    n = len(columns)
    ring = np.arange(n + n % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(ring) - 1):
            pairs = np.sort([ring[:len(ring) // 2], ring[len(ring) // 2:][::-1]], axis=0)
            ring[1:] = np.roll(ring[1:], 1)
            p, q = pairs[:, pairs[1] < n]
            a, b = columns[p], columns[q]
            aa, bb, ab = (a * a).sum(axis=1), (b * b).sum(axis=1), (a * b).sum(axis=1)
            angle = np.abs(ab) / np.sqrt(aa * bb)
            turn = angle > TINY
            worst = max(worst, angle.max(initial=0))
            if turn.any():
                p, q, a, b = p[turn], q[turn], a[turn], b[turn]
                zeta = (bb - aa)[turn] / (2 * ab[turn])
                t = np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta))
                c = (1 / np.hypot(1, t))[:, None]
                s = c * t[:, None]
                columns[p], columns[q] = c * a - s * b, s * a + c * b
        if worst <= 10 * TINY:
            break
    norms = np.sqrt((columns**2).sum(axis=1))
    order = np.argsort(-norms, kind="stable")
    units = columns[order] / norms[order, None]
    units *= np.sign(units[np.arange(n), np.abs(units).argmax(axis=1)])[:, None]
    return norms[order]**2, units.T


@dataclass
class Whitening:
    """What was fitted: the number of vectors, the sums of their steps, and components with eigenvalues."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean; the difference is exact before it is divided."""
        base = self.sums // self.n
        return (x - base) - (self.sums - self.n * base) / self.n

    def whitened(self, x: np.ndarray, components: int) -> np.ndarray:
        return self.centred(x) @ (self.components[:, :components] / np.sqrt(self.values[:components]))


def _steps(batch: pa.RecordBatch, steps: int, shift: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, their entries in whole steps) for each length of vector in column 1 without null or non-finite entries."""
    lists = batch.column(1)
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
    starts = np.cumsum(lengths) - lengths
    wrong = np.concatenate(([0], np.cumsum(~np.isfinite(values))))
    usable = (wrong[starts + lengths] == wrong[starts]) & (lengths > 0)
    for length in np.unique(lengths[usable]).tolist():
        rows = np.flatnonzero(usable & (lengths == length))
        scaled = np.floor(steps * values[starts[rows, None] + np.arange(length)])
        if np.abs(scaled).max() >= 2**52:
            raise ValueError("an entry is too large to be counted in whole steps")
        yield rows, scaled.astype(np.int64) + shift


def _scatter(vectors: DataFrame, steps: int, shift: int, width: int, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over all vectors of length ``width`` of the outer product of ``centred``, which has ``size`` entries, with itself."""
    upper = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for _, x in _steps(batch, steps, shift):
                if x.shape[1] == width:
                    own = centred(x)
                    total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), pa.array(total[upper])], ["i", "j", "value"])

    sums = vectors.mapInArrow(run, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros((size, size))
    i, j, value = (sums[c].to_numpy() for c in ("i", "j", "value"))
    out[i, j] = out[j, i] = value
    return out


def fit(vectors: DataFrame, steps: int, shift: int = 0) -> Whitening | None:
    """Fit on an id and an array column; None without a usable vector. The most common length counts, of equals the longest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for rows, x in _steps(batch, steps, shift):
                own = sums.setdefault(x.shape[1], [0, 0])
                own[0], own[1] = own[0] + len(rows), own[1] + x.sum(axis=0)
        for length, (n, total) in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(length, length)), pa.array(np.arange(length)), pa.array(np.full(length, n)), pa.array(total)],
                ["length", "i", "n", "total"])

    counted = written(vectors.mapInArrow(run, "length long, i long, n long, total long").groupBy("length", "i").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")), "vector_sums")
    common = counted.where("i = 0").orderBy(F.desc("n"), F.desc("length")).first()
    if common is None:
        return None
    width, n = common.length, common.n
    sums = np.array([r.total for r in counted.where(F.col("length") == width).orderBy("i").collect()], np.int64)
    found = Whitening(n, sums, np.empty(0), np.empty((width, 0)), 0.0)
    covariance = _scatter(vectors, steps, shift, width, found.centred, width) / n
    found.values, found.components = jacobi(pivoted_cholesky(covariance))
    found.total = float(covariance.trace())
    return found


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", steps: int = 64, shift: int = 0,
           components: int = 32) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) for every vector and its leading components.

    An entry c counts as ``floor(steps * c) + shift``. ``deviation`` is the
    exact sum over dimensions of (n * entry - sum of all entries) squared,
    ``explained`` the component's share of the variance. ``identity_error``
    measures the result: the largest difference between the covariance of
    ``whitened`` over all vectors and the identity. Vectors that are null,
    empty, hold a null or non-finite entry, or differ in length from most
    take no part. Repeated rows count as often as they come. Dimensions
    without variance of their own give no component, so equal vectors, a
    single one, or an empty table give no rows.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    schema = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    fitted = fit(rows, steps, shift)
    k = min(components, len(fitted.values)) if fitted else 0
    if not k:
        return vectors.sparkSession.createDataFrame([], schema)
    width = len(fitted.sums)
    covariance = _scatter(rows, steps, shift, width, lambda x: fitted.whitened(x, k), k) / fitted.n
    error = float(np.abs(covariance - np.eye(k)).max())
    explained = fitted.values[:k] / fitted.total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, x in _steps(batch, steps, shift):
                if x.shape[1] != width:
                    continue
                # Python's integers don't overflow, however many vectors there are.
                deviation = ((x.astype(object) * fitted.n - fitted.sums.astype(object)) ** 2).sum(axis=1)
                each = pa.array(np.repeat(np.arange(len(own)), k))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(own)).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(own))),
                    pa.array(np.full(len(each), fitted.n)), pa.array(map(Decimal, deviation), pa.decimal128(38, 0)).take(each),
                    pa.array(fitted.whitened(x, k).ravel()), pa.array(np.tile(explained, len(own))),
                    pa.array(np.full(len(each), error))], [f.split()[0] for f in schema.split(", ")])

    return rows.mapInArrow(run, schema)
