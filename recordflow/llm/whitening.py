"""Whitening of embeddings to their principal components.

The covariance of all different vectors is summed up by Spark; only this small
matrix reaches the driver. Its eigenvectors are first found in single precision
and then corrected in double precision by matrix products alone: each step
measures how far the vectors are from being orthonormal and from diagonalising
the matrix, and removes the error to first order, which doubles the correct
digits (Ogita and Aishima's iteration). Eigenvalues too close for that are
told apart by solving the small problem that their vectors span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.text import saved

#: Components with less than this share of the variance are noise of the arithmetic.
LEAST_SHARE = 1e-13
#: Corrections after which the eigenvectors are as exact as they get.
CORRECTIONS = 12

USABLE = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"


@dataclass
class Whitening:
    """Principal components of a set of different vectors."""

    #: Number of different vectors, and the sum of each dimension over them.
    count: int
    sums: np.ndarray
    #: One column per component, by falling variance.
    axes: np.ndarray
    variances: np.ndarray
    #: Variance of all dimensions together.
    total: float

    def whitened(self, rows: np.ndarray, components: int) -> np.ndarray:
        """Coordinates with mean 0, variance 1 and no correlation."""
        return (rows - self.sums / self.count) @ (self.axes[:, :components] / np.sqrt(self.variances[:components]))


def _rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def _total(df: DataFrame, measure: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The sum over all batches of vectors of what ``measure`` gives for each."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(batch["embedding"]).ravel() for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])

    parts = df.select("embedding").mapInArrow(partial, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    return parts.orderBy("place").toArrow()["total"].to_numpy()


def _subsolve(matrix: np.ndarray, axes: np.ndarray, values: np.ndarray, reach: float) -> np.ndarray:
    """Turn the vectors of eigenvalues closer than ``reach`` to those of their own small problem."""
    order = np.argsort(values)
    for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > reach) + 1):
        if len(cluster) > 1:
            span = np.linalg.qr(axes[:, cluster])[0]
            centre = values[cluster].mean()  # taken off, so that their small differences keep their digits
            axes[:, cluster] = span @ np.linalg.eigh(span.T @ (matrix @ span - centre * span))[1]
    return axes


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix."""
    scale = np.abs(matrix).max() or 1.0
    matrix = matrix / scale
    axes = np.linalg.eigh(matrix.astype(np.float32))[1].astype(float)
    size, last = np.linalg.norm(matrix, 2), np.inf
    for step in range(CORRECTIONS):
        skew = np.eye(len(matrix)) - axes.T @ axes
        turned = axes.T @ matrix @ axes
        values = np.diag(turned) / (1 - np.diag(skew))
        error = 2 * (np.linalg.norm(turned - np.diag(values), 2) + size * np.linalg.norm(skew, 2))
        if error >= last / 2:
            break
        gaps = values - values[:, None]
        apart = np.abs(gaps) > error
        turn = np.where(apart, (turned + values * skew) / np.where(apart, gaps, 1) - skew / 2, 0)
        axes = axes + axes @ ((skew + turn - turn.T) / 2)  # rounding in `turn` can't spoil right angles
        if step < 2 and not (apart | np.eye(len(matrix), dtype=bool)).all():
            axes = _subsolve(matrix, axes, values, error)
        else:
            last = error
    order = np.argsort(-values)
    axes = axes[:, order]
    return values[order] * scale, axes / np.linalg.norm(axes, axis=0)


def usable(embeddings: DataFrame) -> DataFrame:
    """Rows whose vector isn't null and has finite numbers only."""
    return embeddings.where(USABLE)


def fit(embeddings: DataFrame) -> tuple[Whitening, DataFrame] | None:
    """The whitening of the different vectors of a table, and a table of these vectors.

    Repeated vectors count once, so that copies don't pull the axes towards them.
    Null vectors and those with null or non-finite numbers are left out; shorter
    vectors count as if they ended in zeros. None if no vector is left.
    """
    different = saved(usable(embeddings).select("embedding").distinct(), "different-vectors")
    width = different.agg(F.max(F.size("embedding"))).first()[0]
    if width is None:
        return None
    first = _total(different, lambda vectors: np.append(_rows(vectors, width).sum(axis=0), len(vectors)))
    sums, count = first[:-1], int(first[-1])

    def products(vectors: pa.Array) -> np.ndarray:
        centred = _rows(vectors, width) - sums / count
        return centred.T @ centred

    covariance = _total(different, products).reshape(width, width) / count
    values, axes = eigenvectors((covariance + covariance.T) / 2) if width else (np.zeros(0), np.zeros((0, 0)))
    total = float(np.trace(covariance))
    kept = values > LEAST_SHARE * total
    return Whitening(count, sums, axes[:, kept], values[kept], total), different


def identity_error(different: DataFrame, model: Whitening, components: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    components = min(components, len(model.variances))
    if not components:
        return 0.0

    def products(vectors: pa.Array) -> np.ndarray:
        found = model.whitened(_rows(vectors, len(model.sums)), components)
        return found.T @ found

    covariance = _total(different, products).reshape(components, components) / model.count
    return float(np.abs(covariance - np.eye(components)).max())


def whiten(embeddings: DataFrame, model: Whitening, components: int = 16) -> DataFrame:
    """Usable rows of ``embeddings`` with their coordinates on the first components, ``whitened``.

    There are fewer coordinates if the vectors vary in fewer directions, and
    none if they are all equal. Repeated rows each count; an empty table gives
    no rows. A column named ``whitened`` is replaced, others stay as they are.
    """

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        found = model.whitened(_rows(vectors, len(model.sums)), components)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))

    return usable(embeddings).withColumn("whitened", project("embedding"))
