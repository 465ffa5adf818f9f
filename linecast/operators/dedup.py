"""First-arrival deduplication.

Feeds redeliver records: exact copies and later corrections. Every table keeps
the first delivery of a key, which is the row with the lowest ``arrival_seq``
(rows sharing an ``arrival_seq`` are identical copies).

The top-1 window plans as a partial ``WindowGroupLimit`` before the shuffle and
a final one after it, so a key with many deliveries sends at most one row per
map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the first by ``order``. NULL keys form their own group."""
    rank_col = "__first_rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)


def first_arrival(df: DataFrame, keys: Sequence[str], seq: str = "arrival_seq") -> DataFrame:
    """Keep the lowest-``seq`` row per key."""
    return keep_first(df, keys, [F.col(seq).asc()])
