"""Compress vectors to a few bytes: one byte for each part, the number of the nearest codebook entry.

Codebooks come from Lloyd's method: assign every part to its nearest entry, move entries to the mean, repeat.
The vectors are packed into blocks with a cover tree for each part. The trees are built once and then assign whole subtrees in every
round, so that only points near the border between two entries are compared one by one. Tasks give out sums,
and only codebooks travel between rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.llm.cover_tree import CoverTree
from linecast.llm.groups import join_groups, merge_tasks
from linecast.llm.vectors import as_steps, equally_long, is_finite_vector, matrix
from linecast.session import checkpoint_dir
from linecast.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
BLOCK_VECTORS = 1_024


def vector_blocks(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """Pack rows with a ``vector array<long>`` into blocks: ``rows`` (all other columns), ``points``, and a tree for each part."""
    others = [c for c in vectors.columns if c != "vector"]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(first, BLOCK_VECTORS)
                points = matrix(part.column("vector"))
                trees = [CoverTree.build(p).to_bytes() for p in np.split(points, parts, axis=1)]
                rows = pa.StructArray.from_arrays([part.column(c) for c in others], others)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), pa.array([points.tobytes()], pa.binary()),
                     pa.array([trees], pa.list_(pa.binary()))], ["rows", "points", "trees"])

    schema = vectors.select(F.array(F.struct(*others)).alias("rows"), F.lit(b"").alias("points"), F.array(F.lit(b"")).alias("trees")).schema
    return vectors.select(*others, "vector").mapInArrow(pack, schema).checkpoint()


def _trees(points: bytes, trees: list[bytes], size: int) -> list[tuple[np.ndarray, CoverTree]]:
    parts = np.split(np.frombuffer(points, np.float64).reshape(size, -1), len(trees), axis=1)
    return [(p, CoverTree.from_bytes(p, t)) for p, t in zip(parts, trees)]


def _sizes(batch: pa.RecordBatch) -> list[int]:
    return batch.column("rows").value_lengths().to_pylist()


def improve_codebooks(blocks: DataFrame, codebooks: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) after ``rounds`` rounds; a mean is rounded down, and an unused entry stays."""

    def add(total: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        columns = zip(batch.column("points").to_pylist(), batch.column("trees").to_pylist(), _sizes(batch))
        for points, trees, size in columns:
            total = total + np.stack([t.sums(c) for (_, t), c in zip(_trees(points, trees, size), codebooks)]).astype(np.int64)
        return total

    for _ in range(rounds):
        empty = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        total = merge_tasks(blocks, lambda: empty, add, lambda found: np.sum(found, axis=0))
        total = empty if total is None else total
        counts = total[:, :, -1:]
        codebooks = np.where(counts > 0, total[:, :, :-1] // np.maximum(counts, 1), codebooks).astype(np.float64)
    return codebooks


def encode_vectors(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The packed rows with ``codes array<int>``, the nearest entry of each part, and ``error``, the summed squared distance."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, size in enumerate(_sizes(batch)):
                parts = _trees(batch.column("points")[i].as_py(), batch.column("trees")[i].as_py(), size)
                codes = np.stack([tree.nearest(book) for (_, tree), book in zip(parts, codebooks)], 1)
                error = sum(((p - book[codes[:, k]]) ** 2).sum(1) for k, ((p, _), book) in enumerate(zip(parts, codebooks)))
                rows = batch.column("rows").slice(i, 1).flatten()
                ends = np.arange(size + 1, dtype=np.int32) * len(parts)
                yield pa.RecordBatch.from_arrays(
                    [*rows.flatten(), pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.ravel(), pa.int32())),
                     pa.array(error.astype(np.int64))], [*(f.name for f in rows.type), "codes", "error"])

    schema = blocks.select(F.explode("rows").alias("r")).select("r.*", F.array(F.lit(0)).alias("codes"), F.lit(0).cast("long").alias("error")).schema
    return blocks.mapInArrow(encode, schema)


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``(coded, codebooks)`` for rows with ``vec_id`` and ``vector array<long>``.

    ``coded`` has all columns but ``vector``, and ``codes`` and ``error`` from ``encode_vectors``, which replace columns of these names. Codebooks start from the vectors with the
    smallest ids (equal ids by vector); with fewer than ``ENTRIES`` vectors they have fewer entries. Equal distances go to the
    lower entry. Components that a shorter vector lacks count as 0. An empty table gives an empty one. Rows need a
    vector without NULLs; results are exact for components below a million or so.
    """
    checkpoint_dir(vectors.sparkSession)
    vectors = equally_long(vectors.drop("codes", "error"), PARTS)
    start = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()
    first = matrix(start.column("vector").combine_chunks())
    blocks = vector_blocks(vectors)
    codebooks = improve_codebooks(blocks, np.stack(np.split(first, PARTS, axis=1)))
    return encode_vectors(blocks, codebooks), codebooks


def compressed_vectors_query(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings in steps of 1/1024, with errors by vector and label and a digest of the codebooks."""
    rows = read_table(spark, root, "embeddings").where(is_finite_vector(F.col("embedding")))
    coded, codebooks = compress_vectors(rows.select(
        F.col("vec_id").cast("long"), F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("")).alias("label"),
        as_steps(F.col("embedding"), 1024).alias("vector")))
    coded = coded.checkpoint()
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    digest = hashlib.sha256(",".join(str(int(x)) for x in codebooks.ravel()).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return join_groups(coded, labels, "label", "n", "vec_id").select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
