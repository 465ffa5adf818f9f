"""Whiten embeddings: project them on their main directions, each scaled to variance 1.

Means come from exact sums of whole numbers. The centred distinct vectors are reduced to one small triangular matrix by QR
decompositions, within tasks first and then between them, which keeps the full precision that a covariance
matrix would lose. Its singular values and vectors (``singular``) are the variances and directions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.llm.groups import merge_tasks
from linecast.llm.singular import right_singular_vectors
from linecast.llm.vectors import as_steps, equally_long, is_finite_vector, matrix
from linecast.session import checkpoint_dir
from linecast.sources.tables import read_table

COMPONENTS = 4
BLOCK_VECTORS = 4_096


@dataclass
class Whitening:
    """Directions of the largest variances of ``n`` distinct vectors with the component sums ``sums``."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Centred, projected and scaled; a direction without variance gives NaN."""
        known = self.variances > 1e-20 * self.total_variance
        scale = np.where(known, np.sqrt(np.where(known, self.variances, 1)), np.nan)
        return (vectors - self.sums / self.n) @ self.directions / scale


def _matrices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for first in range(0, batch.num_rows, BLOCK_VECTORS):
        yield matrix(batch.column("vector").slice(first, BLOCK_VECTORS))


def _triangle(blocks: list[np.ndarray]) -> np.ndarray:
    return np.linalg.qr(np.concatenate(blocks), mode="r")


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to the rows of ``distinct`` (a ``vector array<long>``, all of one length); None without rows."""

    def add_sums(total: np.ndarray | None, batch: pa.RecordBatch) -> np.ndarray:
        values = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
        found = np.append(values.sum(0), batch.num_rows)
        return found if total is None else total + found

    sums = merge_tasks(distinct, lambda: None, add_sums, lambda found: np.sum(found, axis=0))
    if sums is None:
        return None
    n, sums = int(sums[-1]), sums[:-1]

    def add_rows(total: np.ndarray | None, batch: pa.RecordBatch) -> np.ndarray:
        for rows in _matrices(batch):
            total = _triangle([rows - sums / n] if total is None else [total, rows - sums / n])
        return total

    triangle = merge_tasks(distinct, lambda: None, add_rows, _triangle)
    square = np.zeros((len(sums), len(sums)))
    square[:len(triangle)] = triangle
    squares, directions = right_singular_vectors(square, components)
    return Whitening(n, sums, directions, squares[:components] / n, float(squares.sum() / n))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the whitened rows' covariance is from the identity, at its worst entry; directions without variance don't count."""

    def add(total: np.ndarray | None, batch: pa.RecordBatch) -> np.ndarray:
        for rows in _matrices(batch):
            white = model.apply(rows)
            total = white.T @ white + (0 if total is None else total)
        return total

    covariance = merge_tasks(distinct, lambda: None, add, lambda found: np.sum(found, axis=0)) / model.n
    off = np.abs(covariance - np.eye(len(covariance)))
    return float(np.nanmax(off)) if np.isfinite(off).any() else 0.0


def _deviations(vectors: np.ndarray, model: Whitening) -> list[int | None]:
    """Exact sums of squares of ``n * x - S``; None where that is no 64-bit number."""
    exact = vectors.astype(np.int64)
    reach = model.n * np.abs(vectors).max(initial=0) + np.abs(model.sums).max()
    if reach ** 2 * vectors.shape[1] < 2 ** 62:
        return ((model.n * exact - model.sums) ** 2).sum(1).tolist()
    found = ((exact.astype(object) * model.n - model.sums.astype(object)) ** 2).sum(1)
    return [int(x) if x < 2 ** 63 else None for x in found]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Add ``n, deviation, whitened array<double>, explained array<double>, identity_error`` to rows with a ``vector array<long>``.

    Each different vector counts once in the fit. ``n`` is their number, ``deviation`` the squared distance from their mean times
    n squared (NULL beyond 64 bits), ``whitened`` the coordinates on the main directions, with NULL where all vectors agree, and ``explained``
    these directions' shares of the variance. Other columns stay, but those of these names are replaced. Vectors must not hold NULLs;
    components that a shorter one lacks count as 0. An empty table gives an empty one.
    """
    checkpoint_dir(vectors.sparkSession)
    added = ["n", "deviation", "whitened", "explained", "identity_error"]
    vectors = equally_long(vectors.drop(*added))
    distinct = vectors.select("vector").distinct().checkpoint()
    model = fit_whitening(distinct, components)
    types = ["long", "long", "array<double>", "array<double>", "double"]
    schema = vectors.select("*", *[F.lit(None).cast(t).alias(name) for name, t in zip(added, types)]).schema
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error, names = identity_error(distinct, model), [*vectors.columns, *added]
    explained = (model.variances / (model.total_variance or 1)).tolist()

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(first, BLOCK_VECTORS)
                values = part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)
                white = model.apply(values.astype(np.float64))
                ends = pa.array(np.arange(part.num_rows + 1) * white.shape[1], pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(white.ravel(), from_pandas=True))
                size = part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([model.n] * size, pa.int64()), pa.array(_deviations(values, model), pa.int64()), lists,
                     pa.array([explained] * size, pa.list_(pa.float64())), pa.array([error] * size, pa.float64())], names)

    return vectors.mapInArrow(project, schema)


def whitened_vectors_query(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened coordinates of all embeddings, one row each, on components in steps of 1/256."""
    rows = read_table(spark, root, "embeddings").where(is_finite_vector(F.col("embedding")))
    white = whiten(rows.select(F.col("vec_id").cast("long"), as_steps(F.col("embedding"), 256).alias("vector")))
    each = white.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "c"))
    return each.select("vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", "deviation",
                       "c.whitened", "c.explained", "identity_error")
