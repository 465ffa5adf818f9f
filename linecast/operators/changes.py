"""Differences between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``change`` ('added' or 'removed'), ``copies`` and the columns of every row that one version holds more often.

    Repeated rows count: added less removed copies is exactly the change in the number of rows. One aggregation compares both
    versions, so no key is needed and copies are summed before the shuffle. NULLs are equal.
    """
    signed = after.withColumn("_copies", F.lit(1)).unionByName(before.withColumn("_copies", F.lit(-1)))
    changed = signed.groupBy(*after.columns).agg(F.sum("_copies").alias("_copies")).where("_copies <> 0")
    return changed.select(F.when(F.col("_copies") > 0, "added").otherwise("removed").alias("change"),
                          F.abs("_copies").alias("copies"), *after.columns)
