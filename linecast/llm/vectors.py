"""Column expressions and Arrow helpers for embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """True for a vector with at least one component, all of them finite numbers; never NULL."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def as_steps(vector: Column, steps: int) -> Column:
    """Components in whole steps of ``1 / steps``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def equally_long(vectors: DataFrame, multiple: int = 1) -> DataFrame:
    """Fill up each ``vector array<long>`` with zeros to the longest one's length, or the next multiple of ``multiple``."""
    longest = max(1, vectors.agg(F.max(F.size("vector"))).first()[0] or 0)
    length = F.lit(-(-longest // multiple) * multiple)
    full = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), length - F.size("vector")))
    return vectors.withColumn("vector", full)
