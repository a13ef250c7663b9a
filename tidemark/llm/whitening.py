"""Whiten vectors: turn them onto the main axes of their covariance and scale those to variance one.

Spark sums up the covariance of the distinct vectors.  Its eigenvectors come from a fast solver in
single precision and are then corrected by a few matrix products in higher precision, each of which
squares the error (Ogita and Aishima).  Where eigenvalues lie too close together for the correction
to tell their vectors apart, a small problem of that group alone turns them first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.rows import small_batches, stage
from tidemark.sources.files import read_table

COMPONENTS = 16
#: Steps per unit and origin of the grid that embeddings are put on.
STEPS, ORIGIN = 64, 1_000_000
#: Entries from here on have no place on the grid.
TOO_LARGE = 2.0**54
#: Corrections at most; two or three do unless eigenvalues lie close together.
CORRECTIONS = 12


@dataclass
class Whitening:
    """The fit: how many distinct vectors, their sums, and axes (columns) with eigenvalues, largest first."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    values: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors of whole numbers, one per row, centred and on the axes."""
        return centred(vectors, self.sums, self.n) @ (self.axes / np.sqrt(self.values))


def on_grid(vector: Column) -> Column:
    """floor(STEPS * entry) + ORIGIN for every entry; null if there is none, or a null, non-finite or too large one."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < TOO_LARGE, F.lit(False))) & (F.size(vector) > 0)
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN))


def centred(vectors: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """vectors - sums / n, with all large numbers taken off as whole ones."""
    whole = sums // n
    return (vectors - whole) - (sums - whole * n) / n


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in small_batches(batches):
        yield batch, batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of what `measure` makes of every matrix of vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((measure(matrix) for _, matrix in _matrices(batches)), np.zeros(shape, np.int64))
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()], "kind": [total.dtype.str]})

    parts = vectors.mapInArrow(run, "total binary, kind string").rdd
    return parts.map(lambda part: np.frombuffer(part["total"], part["kind"]).reshape(shape)).treeReduce(np.add)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, to the precision of a double."""
    exact = matrix.astype(np.longdouble)
    size = np.sqrt((exact**2).sum())
    axes = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(CORRECTIONS):
        gram, turned = np.eye(len(exact)) - axes.T @ axes, axes.T @ exact @ axes
        values = turned.diagonal() / (1 - gram.diagonal())
        order = np.argsort(-values)
        axes, values, gram, turned = axes[:, order], values[order], gram[order][:, order], turned[order][:, order]
        blur = 2 * (np.sqrt(((turned - np.diag(values))**2).sum()) + size * np.sqrt((gram**2).sum()))
        groups = np.cumsum(np.append(0, values[:-1] - values[1:] > blur))
        close = groups[:, None] == groups
        gaps = np.where(close, 1, values - values[:, None])
        change = np.where(close, gram / 2, (turned + values * gram) / gaps)
        axes = axes + axes @ change
        for group in np.flatnonzero(np.bincount(groups) > 1):
            own = axes[:, groups == group]
            inner = own.T @ exact @ own - values[groups == group].mean() * np.eye(own.shape[1])
            axes[:, groups == group] = own @ np.linalg.eigh(inner.astype(float))[1][:, ::-1]
        if np.abs(change).max() < 1e-15:
            break
    axes = axes + axes @ (np.eye(len(exact)) - axes.T @ axes) / 2  # rounding tilts axes of close eigenvalues a little
    return ((exact @ axes) * axes).sum(0).astype(float), axes.astype(float)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct `vector` (whole numbers, array<bigint>) once; None if they don't vary.

    There are as many axes as `components`, or as directions in which the vectors vary if those are fewer.
    """
    distinct = stage(vectors.select("vector").distinct())
    width = len((distinct.first() or [[]])[0])
    if not width:
        return None
    counted = _total(distinct, lambda m: np.append(m.sum(0), len(m)), (width + 1,))
    sums, n = counted[:-1], int(counted[-1])
    spread = _total(distinct, lambda m: centred(m, sums, n).T @ centred(m, sums, n), (width, width))
    values, axes = eigenvectors(spread / n)
    total = float(spread.trace() / n)
    kept = np.flatnonzero(values > total * width * np.finfo(float).eps)[:components]
    if not len(kept):
        return None
    fit = Whitening(n, sums, axes[:, kept], values[kept], total)
    white = _total(distinct, lambda m: fit.apply(m).T @ fit.apply(m), (len(kept), len(kept)))
    fit.identity_error = float(np.abs(white / n - np.eye(len(kept))).max())
    return fit


def whiten(rows: DataFrame, fit: Whitening) -> DataFrame:
    """`rows` with `whitened` (array<double>): what `fit` makes of their `vector`."""
    old = [field for field in rows.schema.fields if field.name != "whitened"]
    schema = StructType(old + StructType.fromDDL("whitened array<double>").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _matrices(batches):
            white = fit.apply(matrix)
            borders = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in old), pa.ListArray.from_arrays(borders, white.ravel())],
                                             names=schema.names)

    return rows.mapInArrow(run, schema)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """`vec_id` and `vector`, the embedding on the grid, without rows that have no place there.

    Vectors of another length than most (ties: the longer ones) can't be compared and are left out too.
    """
    rows = embeddings.select("vec_id", on_grid(F.col("embedding")).alias("vector")).where("vector IS NOT NULL")
    usual = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size("vector") == (usual["width"] if usual else 0))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding and component: the whitened value, beside measures of the fit.

    `deviation` is the squared distance from the mean, times n squared; null if beyond a long.  Without
    vectors that vary there are no components, so no rows.
    """
    rows = usable_vectors(read_table(spark, data_dir, "embeddings"))
    fit = fit_whitening(rows) or Whitening(0, np.zeros(0, int), np.zeros((0, 0)), np.zeros(0), 1.0)
    apart = F.zip_with("vector", F.lit(fit.sums.tolist()).cast("array<bigint>"), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(fit.n).cast("bigint")), s))
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.lit((fit.values / fit.total_variance).tolist()).cast("array<double>")
    white = whiten(rows.where(F.lit(fit.n > 0)), fit).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return white.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("bigint").alias("n"), "deviation", "whitened",
                        explained[F.col("at")].alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
