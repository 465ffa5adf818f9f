"""Near-duplicate embeddings by spherical-cap filters.

Filter directions are drawn at random on the sphere, and a vector belongs to every filter whose direction it
exceeds a threshold with. Similar vectors share filters; unlike ones seldom do. The directions form product
codes: each half of the (rotated) space has a short list of random vectors, and every pair of them is a
direction, so a vector's filters are decoded from two sorted-out lists without trying all directions.
Threshold and number of filters follow from the number of vectors: filters hold a few vectors each at every
size, and a pair at the least similarity shares ``SHARED_FILTERS`` filters on average.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.llm.components import connected_components
from linecast.llm.vectors import is_finite_vector, matrix
from linecast.session import checkpoint_dir
from linecast.sources.tables import read_table

SHARED_FILTERS = 20
VECTORS_PER_FILTER = 6
CODE_BOOKS = 8
# Vectors of one filter that a comparison block holds; larger filters are compared block by block.
BLOCK_VECTORS = 1_000


def plan_filters(vectors: int, similarity: float) -> tuple[float, int]:
    """``(threshold, code length)`` for the number of vectors that are compared with each other."""
    normal = NormalDist()
    threshold = normal.inv_cdf(1 - min(0.1, VECTORS_PER_FILTER / max(vectors, 1)))
    steps = np.linspace(threshold, threshold + 6, 2_000)
    rest = math.sqrt(1 - similarity ** 2)
    both = sum(normal.pdf(x) * (1 - normal.cdf((threshold - similarity * x) / rest)) for x in steps) * (steps[1] - steps[0])
    return threshold, math.ceil(math.sqrt(SHARED_FILTERS / both / CODE_BOOKS))


@lru_cache(maxsize=8)
def _codes(dimensions: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation, and per code book and half of the space ``length`` random vectors."""
    rng = np.random.default_rng(dimensions)
    rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
    return rotation, rng.normal(size=(CODE_BOOKS, length, dimensions))


def decode_filters(vectors: np.ndarray, threshold: float, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, filter)`` for every filter that a unit vector exceeds the threshold with."""
    rotation, codes = _codes(vectors.shape[1], length)
    turned, half = vectors @ rotation, vectors.shape[1] // 2
    rows, filters = [], []
    for book in range(CODE_BOOKS):
        left = turned[:, :half] @ codes[book, :, :half].T
        right = turned[:, half:] @ codes[book, :, half:].T
        row, i = np.nonzero(left >= threshold - right.max(1, keepdims=True))
        for at in range(0, len(row), 50_000):
            r, a = row[at:at + 50_000], i[at:at + 50_000]
            hit, b = np.nonzero(right[r] >= threshold - left[r, a][:, None])
            rows.append(r[hit])
            filters.append((book * length + a[hit]) * length + b)
    return np.concatenate(rows), np.concatenate(filters).astype(np.int64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Scaled to length 1; the largest component is taken out first, so that no square overflows or vanishes."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _filter_rows(distinct: DataFrame, threshold: float, length: int) -> DataFrame:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                some = batch.take(pa.array(np.flatnonzero(sizes == size)))
                for first in range(0, some.num_rows, 2_000):
                    part = some.slice(first, 2_000)
                    rows, filters = decode_filters(_unit(matrix(part.column("vector"))), threshold, length)
                    yield pa.record_batch({"node": part.column("node").take(pa.array(rows)),
                                           "space": part.column("space").take(pa.array(rows)), "filter": filters})

    return distinct.select("node", "space", "vector").mapInArrow(assign, "node long, space long, filter long")


def _similar_pairs(node: np.ndarray, group: np.ndarray, vectors: np.ndarray, similarity: float) -> pa.RecordBatch:
    """Similar pairs within groups of adjacent rows."""
    found, rows, step = [], np.arange(len(node)), 0
    while len(rows):
        step += 1
        rows = rows[rows + step < len(node)]
        rows = rows[group[rows] == group[rows + step]]
        for at in range(0, len(rows), 100_000):
            some = rows[at:at + 100_000]
            near = some[np.einsum("ij,ij->i", vectors[some], vectors[some + step]) >= similarity]
            found.append(np.stack([node[near], node[near + step]], 1))
    pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
    pairs = np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], 1), axis=0)
    return pa.record_batch({"a": pairs[:, 1], "b": pairs[:, 0]})


def _verified_pairs(filters: DataFrame, distinct: DataFrame, similarity: float) -> DataFrame:
    """Compare the vectors of each filter exactly; a large filter is compared block by block."""
    blocks = (filters.groupBy("space", "filter").agg(F.count("*").alias("n")).where("n > 1")
              .select("space", "filter", F.ceil(F.col("n") / BLOCK_VECTORS).cast("int").alias("blocks")))
    placed = filters.join(blocks, ["space", "filter"]).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = F.xxhash64("space", "filter", F.least("own", "other"), F.greatest("own", "other"))
    rows = placed.select("node", group.alias("group")).join(distinct.select("node", "vector"), "node")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for first in range(0, batch.num_rows, 5_000):
                held.append(batch.slice(first, 5_000))
                table = pa.Table.from_batches(held).combine_chunks()
                group = table.column("group").to_numpy()
                done = int(np.searchsorted(group, group[-1])) if len(group) else 0
                if done:
                    yield _compare_rows(table.slice(0, done), similarity)
                held = table.slice(done).combine_chunks().to_batches()
        if held:
            yield _compare_rows(pa.Table.from_batches(held), similarity)

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long").distinct()


def _compare_rows(table: pa.Table, similarity: float) -> pa.RecordBatch:
    table = table.combine_chunks()
    vectors = _unit(matrix(table.column("vector").chunk(0)))
    return _similar_pairs(table.column("node").to_numpy(), table.column("group").to_numpy(), vectors, similarity)


def near_duplicate_vectors(embeddings: DataFrame, similarity: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``similarity``.

    Needs ``vec_id``, ``embedding`` and ``label``. Returns one row per input row: ``vec_id, n_links`` (other rows linked
    directly), ``component_id`` (the smallest id that links lead to) and ``kept``. Rows without a label, and vectors that are
    NULL, empty, zero or hold a NULL or non-finite component, have no links. Vectors of different lengths are never linked.
    Links found are exact; of pairs just at the limit about one in a hundred is missed.
    """
    checkpoint_dir(embeddings.sparkSession)
    vector = F.col("embedding")
    usable = F.coalesce(F.col("label").isNotNull() & is_finite_vector(vector) & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = embeddings.select(F.col("vec_id").cast("long"), F.when(usable, vector).alias("vector"),
                             F.xxhash64(F.col("label"), F.size(vector)).alias("space"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("space", "vector"))).checkpoint()
    distinct = (rows.where("node is not null").groupBy("node", "space")
                .agg(F.any_value("vector").alias("vector"), F.count("*").alias("n"), F.min("vec_id").alias("first_id")).checkpoint())
    largest = distinct.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    filters = _filter_rows(distinct, *plan_filters(largest, similarity))
    links = _verified_pairs(filters, distinct, similarity).checkpoint()
    sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degrees = (sides.join(distinct.select(F.col("node").alias("b"), "n"), "b")
               .groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others")))
    named = distinct.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    roots = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = (named.join(roots, "component").join(degrees, "node", "left")
             .select("node", "component_id", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links")))
    return (rows.select("vec_id", "node").join(named, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def near_duplicate_vectors_query(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings grouped by near-identical direction."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
