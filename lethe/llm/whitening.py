"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are first put on a grid of 1/64, so that counts, sums and products are
whole numbers: partial sums of all partitions add up exactly, in any order.  The
scatter of the centred vectors, one small matrix, is factored on the driver by
Cholesky with pivoting, and one-sided Jacobi rotations make the columns of the
triangular factor orthogonal.  Their squared lengths are the eigenvalues of the
scatter and their directions its eigenvectors, so no product of the factor with
itself, which would double the loss of digits, is ever formed.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID = 64
LARGEST = float(2 ** 40)  # entries from here on count as not finite
COMPONENTS = 32
_EPS = np.finfo(float).eps


class Whitening(NamedTuple):
    rows: int                # vectors that it was fitted on
    sums: list[int]          # per dimension, of their grid values
    variances: np.ndarray    # of the components, falling
    axes: np.ndarray         # one column per component, of unit length
    trace: float             # variance over all dimensions


def usable_vectors(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """(id, v) of vectors without null or non-finite entries, ``v`` in doubles."""
    v = F.col(column).cast("array<double>")
    finite = F.forall(v, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return (vectors.filter(v.isNotNull() & (F.size(v) > 0) & finite)
            .select(F.col(id_column).alias("id"), v.alias("v")))


def _grid(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("v").flatten().to_numpy(zero_copy_only=False)
    return np.floor(values * GRID).astype(np.int64).reshape(batch.num_rows, -1)


def _sum_arrays(vectors: DataFrame, size: int, partial) -> np.ndarray:
    """The sum of ``partial(grid values)``, an array of ``size`` doubles, over all
    vectors: one partial sum leaves each partition."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += partial(_grid(batch))
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["total"])

    sums = (vectors.mapInArrow(add, "total array<double>").select(F.posexplode("total"))
            .groupBy("pos").agg(F.sum("col").alias("total")))
    out = np.zeros(size)
    for row in sums.collect():  # as many rows as the array has places
        out[row["pos"]] = row["total"]
    return out


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with L @ L.T equal to ``matrix`` and one column per rank."""
    rest = matrix.astype(float).copy()
    size = len(rest)
    factor = np.zeros((size, size))
    limit = size * _EPS * max(rest.diagonal().max(initial=0), 0)
    for k in range(size):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= limit:
            return factor[:, :k]
        factor[:, k] = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(factor[:, k], factor[:, k])
        rest[pivot, :] = rest[:, pivot] = 0
    return factor


def _pairings(size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of columns once, in rounds whose pairs have no column in common."""
    ring = np.arange(size + size % 2)
    for _ in range(len(ring) - 1):
        a, b = ring[:len(ring) // 2], ring[::-1][:len(ring) // 2]
        real = (a < size) & (b < size)
        yield a[real], b[real]
        ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])


def one_sided_jacobi(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation, with orthogonal columns, the longest first."""
    cols = factor.T.copy()
    for _ in range(sweeps):
        turned = False
        for a, b in _pairings(len(cols)):
            x, y = cols[a], cols[b]
            xx, yy, xy = ((p * q).sum(axis=1) for p, q in ((x, x), (y, y), (x, y)))
            skew = np.abs(xy) > 4 * _EPS * np.sqrt(xx * yy)
            if not skew.any():
                continue
            turned = True
            a, b, x, y, xx, yy, xy = (v[skew] for v in (a, b, x, y, xx, yy, xy))
            slope = (yy - xx) / (2 * xy)
            tan = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
            cos = (1 / np.hypot(1, tan))[:, None]
            sin = cos * tan[:, None]
            cols[a], cols[b] = cos * x - sin * y, sin * x + cos * y
        if not turned:
            break
    return cols[np.argsort(-(cols ** 2).sum(axis=1), kind="stable")].T


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """The whitening of vectors (id, v), and the vectors that it covers.

    Where lengths differ, vectors of the most frequent length count (of several,
    the longest); without any vector there is no whitening.  Dimensions that do
    not vary give no component, so there may be fewer than asked for.
    """
    length = (vectors.groupBy(F.size("v").alias("size")).count()
              .orderBy(F.desc("count"), F.desc("size")).first())
    if length is None:
        return vectors, None
    size, rows = length["size"], length["count"]
    covered = vectors.filter(F.size("v") == size)
    sums = [int(s) for s in _sum_arrays(covered, size, lambda x: x.sum(axis=0))]
    centre = np.array([(2 * s + rows) // (2 * rows) for s in sums])
    rest = np.array([s - rows * int(c) for s, c in zip(sums, centre)]) / rows
    upper = np.triu_indices(size)

    def products(x: np.ndarray) -> np.ndarray:
        near = (x - centre).astype(float)
        return (near.T @ near)[upper]

    scatter = np.zeros((size, size))
    scatter[upper] = _sum_arrays(covered, len(upper[0]), products)
    scatter += np.triu(scatter, 1).T
    covariance = scatter / rows - np.outer(rest, rest)
    columns = one_sided_jacobi(pivoted_cholesky(covariance))[:, :components]
    variances = (columns ** 2).sum(axis=0)
    columns, variances = (v[..., variances > 0] for v in (columns, variances))
    axes = columns / np.sqrt(variances)
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    return covered, Whitening(rows, sums, variances, axes, float(covariance.trace()))


def _project(x: np.ndarray, fit: Whitening) -> np.ndarray:
    whole = [s // fit.rows for s in fit.sums]
    part = np.array([s % fit.rows for s in fit.sums]) / fit.rows
    return ((x - np.array(whole)) - part) @ (fit.axes / np.sqrt(fit.variances))


def _deviations(x: np.ndarray, fit: Whitening) -> pa.Array:
    """Per vector, the exact sum of (rows * x - sums) ** 2; null beyond 38 digits."""
    sums = np.array(fit.sums, object)
    reach = fit.rows * int(np.abs(x).max(initial=0)) + max(abs(s) for s in fit.sums)
    if reach ** 2 * x.shape[1] < 2 ** 63:
        exact = ((fit.rows * x - sums.astype(np.int64)) ** 2).sum(axis=1)
        return pa.array(exact).cast(pa.decimal128(38, 0))
    exact = ((x.astype(object) * fit.rows - sums) ** 2).sum(axis=1)
    return pa.array([v if v < 10 ** 38 else None for v in exact.tolist()], pa.decimal128(38, 0))


def identity_error(covered: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity."""
    count = len(fit.variances)

    def moments(x: np.ndarray) -> np.ndarray:
        white = _project(x, fit)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    total = _sum_arrays(covered, count + count * count, moments) / fit.rows
    mean, square = total[:count], total[count:].reshape(count, count)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(count)).max(initial=0))


def whiten(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, the strongest component first.

    Vectors that are null or empty or hold null, non-finite or absurdly large
    entries (2**40 and more) are left out.  Repeated and null ids keep a row
    each.  An empty table, and one whose vectors are all alike, gives no rows.

    Columns: the id; component, from 1; n, vectors fitted on; deviation, the exact
    sum over dimensions of (n * x - sum of x) ** 2 in grid steps; whitened, the
    vector's value on the component; explained, the component's share of all
    variance; identity_error, of the whitened covariance.
    """
    covered, fit = fit_whitening(usable_vectors(vectors, id_column, column), components)
    id_type = vectors.schema[id_column].dataType
    if fit is None or not len(fit.variances):
        return covered.sparkSession.createDataFrame([], (
            f"{id_column} {id_type.simpleString()}, component int, n long, deviation decimal(38,0), "
            "whitened double, explained double, identity_error double"))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _grid(batch)
                white = _project(x, fit)
                places = pa.array(np.arange(0, white.size + 1, white.shape[1], dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), _deviations(x, fit), pa.ListArray.from_arrays(places, white.ravel())],
                    ["id", "deviation", "white"])

    rows = covered.mapInArrow(
        project, f"id {id_type.simpleString()}, deviation decimal(38,0), white array<double>")
    explained = F.array(*[F.lit(float(v / fit.trace)) for v in fit.variances])
    return (rows.select("id", "deviation", F.posexplode("white").alias("place", "whitened"))
            .select(F.col("id").alias(id_column), (F.col("place") + 1).alias("component"),
                    F.lit(fit.rows).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(explained, F.col("place") + 1).alias("explained"),
                    F.lit(identity_error(covered, fit)).alias("identity_error")))
