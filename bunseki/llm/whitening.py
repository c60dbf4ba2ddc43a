"""Whitening of embeddings: pivoted Cholesky of their scatter, then Jacobi rotations of the triangular factor."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunseki.functions.columns import c
from bunseki.plans.common import table

STEP, SHIFT = 1024, 100_000
LARGEST = float(1 << 42)


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor with ``factor @ factor.T == scatter``, one column for each dimension that the earlier ones don't explain."""
    rest, columns = scatter.astype(float), []
    least = len(scatter) * np.finfo(float).eps * max(scatter.diagonal().max(initial=0.0), 0.0)
    for _ in range(len(scatter)):
        pivot = int(np.argmax(rest.diagonal()))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest = rest - np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0.0
        columns.append(column)
    return np.array(columns).reshape(-1, len(scatter)).T


def _rounds(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of ``n`` columns (``n`` even) in n - 1 rounds of disjoint pairs."""
    seats = np.arange(n)
    for _ in range(n - 1):
        yield seats[:n // 2], seats[:n // 2 - 1:-1]
        seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])


def eigen(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues, falling, and unit eigenvectors as columns, the largest entry of each being positive.

    Columns of the Cholesky factor are rotated in pairs until all are orthogonal.
    Their squared norms are then the eigenvalues and their directions the eigenvectors.
    """
    factor = pivoted_cholesky(scatter)
    rank = factor.shape[1]
    if rank % 2:
        factor = np.hstack([factor, np.zeros((len(factor), 1))])
    turned = rank > 1
    while turned:
        turned = False
        for left, right in _rounds(factor.shape[1]):
            a, b = factor[:, left], factor[:, right]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            skewed = np.abs(ab) > 1e-15 * len(factor) * np.sqrt(aa * bb)
            if skewed.any():
                turned = True
                slope = (bb - aa) / np.where(skewed, 2 * ab, 1.0)
                tangent = np.where(skewed, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
                cosine = 1 / np.hypot(1.0, tangent)
                factor[:, left], factor[:, right] = cosine * (a - tangent * b), cosine * (b + tangent * a)
    norms = np.sqrt((factor * factor).sum(axis=0))
    order = np.argsort(-norms, kind="stable")[:rank]
    vectors = factor[:, order] / norms[order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(rank)]) if rank else 1.0
    return norms[order] ** 2, vectors * signs


def _steps(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    """The vectors of a batch in whole steps."""
    return np.floor(STEP * batch.column("vector").flatten().to_numpy().reshape(-1, dims)).astype(np.int64) + SHIFT


def _offsets(steps: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Exactly n times each entry's distance from the mean, as Python integers where 64 bits could be too few."""
    if len(steps) and int(np.abs(steps).max()) * n >= 1 << 62:
        steps = steps.astype(object)
    return steps * n - sums


def _squares(offsets: np.ndarray) -> np.ndarray:
    """Exact sums of squares by row."""
    if len(offsets) and int(np.abs(offsets).max()) ** 2 * offsets.shape[1] >= 1 << 63:
        offsets = offsets.astype(object)
    return (offsets * offsets).sum(axis=1)


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's uncorrelated coordinates of unit variance, along the directions of largest variance.

    Entries are first put on a grid of whole steps, floor(1024 * entry) + 100000, so that
    counts and sums are exact. Returns one row per vector: (id_col, n, deviation,
    whitened, explained, identity_error). ``n`` is the number of vectors, ``deviation``
    the exact sum over dimensions of (n * step - sum of steps)^2 (null beyond 38 digits),
    ``whitened`` the coordinates, ``explained`` each direction's share of the total
    variance, and ``identity_error`` the largest absolute entry of the coordinates'
    covariance minus the identity.

    Vectors that are null, empty, or hold null, non-finite or enormous entries (2^32 or
    more) take no part, nor do vectors of another length than most. Repeated rows count as
    often as they occur. Constant data have no direction and get empty arrays; fewer
    directions than ``components`` give shorter arrays. An empty table gives an empty result.

    The vectors are read four times: for the sums, the scatter, the check and the
    result. Only sums over all rows, of the size of the scatter matrix, reach the driver.
    """
    rows = vectors.select(c(id_col).alias("id"), c(vector_col).cast("array<double>").alias("vector"))
    rows = rows.filter((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST / STEP)))
    sizes = rows.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "dims").first()
    dims, n = sizes or (1, 0)
    rows = rows.filter(F.size("vector") == dims)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dims, object)
        for batch in batches:
            total += _steps(batch, dims).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array(total.tolist(), pa.int64())], ["i", "total"])

    sums = np.zeros(dims, np.int64)
    for r in rows.mapInArrow(summed, "i int, total long").groupBy("i").agg(F.sum("total").alias("total")).collect():
        sums[r.i] = r.total

    def scattered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            centred = _offsets(_steps(batch, dims), n, sums).astype(float) / n
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["i", "part"])

    scatter = np.zeros((dims, dims))
    parts = rows.mapInArrow(scattered, "i int, part array<double>")
    for r in parts.groupBy("i").agg(F.array(*[F.sum(F.col("part")[j]) for j in range(dims)]).alias("total")).collect():
        scatter[r.i] = r.total
    values, directions = eigen(scatter / max(n, 1))
    explained = [float(v) for v in values[:components] / values.sum()]
    scaled = directions[:, :components] / np.sqrt(values[:components])

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = _offsets(_steps(batch, dims), n, sums)
            squares = _squares(offsets)
            exact = pa.array(squares, pa.int64()) if squares.dtype != object else pa.array([str(s) for s in squares])
            coordinates = offsets.astype(float) / n @ scaled
            yield pa.RecordBatch.from_arrays([batch.column("id"), exact.cast(pa.string()),
                                              pa.array(coordinates.tolist(), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    kind = rows.schema["id"].dataType.simpleString()
    result = rows.mapInArrow(projected, f"id {kind}, deviation string, whitened array<double>")
    error, found = 0.0, len(explained)
    if found:
        w = F.col("whitened")
        pairs = [(i, j) for i in range(found) for j in range(i, found)]
        covariances = result.agg(*[F.covar_pop(w[i], w[j]) for i, j in pairs]).first()
        error = max(abs(v - (i == j)) for v, (i, j) in zip(covariances, pairs))
    return result.select(F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"),
                         F.expr("try_cast(deviation AS decimal(38,0))").alias("deviation"), "whitened",
                         F.lit(explained).cast("array<double>").alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per embedding and direction; ``deviation`` is null where it needs more than 64 bits, ``deviation_exact`` is not."""
    rows = whiten(table(spark, data_dir, "embeddings"))
    return rows.select("*", F.posexplode("whitened").alias("i", "w")).select(
        "vec_id", (F.col("i") + 1).alias("component"), "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        F.col("w").alias("whitened"), F.col("explained")[F.col("i")].alias("explained"), "identity_error",
        F.col("deviation").alias("deviation_exact"))
