"""Connected components of an edge table, by alternating star operations.

Each round hangs every node's neighbours below their smallest member. A round is
made of aggregations and joins only: no neighbourhood is ever gathered in one row or
task, so a node with a third of all edges is no obstacle. The number of rounds grows
with the logarithm of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecast.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    lowest = lowest.select("a", F.least("a", "low").alias("low"))
    return (both.where("b > a").join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.withColumnRenamed("low", "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a long, b long)``.

    ``component`` is the smallest node that can be reached. Edges with a NULL end and
    edges from a node to itself are ignored, and an edge may be listed more than once.
    """
    checkpoint_dir(edges.sparkSession)
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        digest = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == state or digest[0] == 0:
            break
        state = digest
        edges = _small_star(_large_star(edges)).checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
