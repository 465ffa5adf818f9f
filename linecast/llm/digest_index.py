"""Exact copies of texts, found with a lasting index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest, with the id of the document that stays. New
documents are first reduced to one row per digest. These are dealt to the index's buckets, so that a sort-merge anti-join finds
the digests that the index lacks without moving the index, and these are appended. Every document then reads from the
index which document of its text stays. Texts themselves are neither shuffled nor stored.

A batch that is added again, for instance after a failure, gives the same result and changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.llm.groups import join_groups
from linecast.session import checkpoint_dir, fresh_output_dir
from linecast.sources.tables import read_table

# Digests of a bucket that one task sorts and merges; about 100 MB.
BUCKET_DIGESTS = 2_000_000
MIN_BUCKETS = 8


def text_digest(text: Column) -> Column:
    """The 32 bytes of the SHA-256 of a text in UTF-8; a NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256))


class DigestIndex:
    """The digests of all texts added so far, under ``folder``.

    A new index gets as many buckets as ``expected_texts`` different texts need; an existing one keeps its own number.
    One job at a time may add to an index.
    """

    def __init__(self, spark: SparkSession, folder: str, expected_texts: int = 1_000_000_000):
        self._spark = spark
        self.buckets = self._stored_buckets(folder, max(MIN_BUCKETS, -(-expected_texts // BUCKET_DIGESTS)))
        self._table = f"digests_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
        place = f"{folder}/digests".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{place}'")
        spark.catalog.refreshTable(self._table)

    def _stored_buckets(self, folder: str, wanted: int) -> int:
        """The number of buckets noted beside the digests; noted now if there is none."""
        path = f"{folder}/layout"
        try:
            return self._spark.read.schema("buckets int").parquet(path).first().buckets
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        self._spark.range(1).select(F.lit(wanted).alias("buckets")).coalesce(1).write.parquet(path)
        return wanted

    def digests(self) -> DataFrame:
        """``digest, keep_id``: every known text once, with the document that stays."""
        return self._spark.table(self._table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Add the texts of ``docs`` and tell for each row whether it stays.

        Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id, digest, keep_id``
        (the document that stays), ``group_size`` (rows of ``docs`` with this text) and ``kept``. A text that the index knew
        before keeps its old document; of new copies the one with the largest id stays. A NULL text counts as empty, a NULL id as smaller
        than all others, and of rows that repeat the staying id and text one is kept. An empty table adds nothing.
        """
        checkpoint_dir(self._spark)
        rows = docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("digest"),
                           F.monotonically_increasing_id().alias("row")).checkpoint()
        groups = (rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"))
                  .repartition(self.buckets, "digest").checkpoint())
        unknown = (groups.select("digest", F.col("last.doc_id").alias("keep_id"))
                   .join(self.digests().hint("merge"), "digest", "left_anti"))
        unknown.write.insertInto(self._table)
        named = groups.join(self.digests().hint("merge"), "digest").select(
            "digest", "keep_id", "group_size", F.col("last.row").alias("last_row"),
            F.col("last.doc_id").eqNullSafe(F.col("keep_id")).alias("here")).checkpoint()
        return join_groups(rows, named, "digest", "group_size", "row").select(
            "doc_id", "digest", "keep_id", "group_size", (F.col("here") & (F.col("row") == F.col("last_row"))).alias("kept"))


def drop_copies(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``marked`` (from ``DigestIndex.add``) keeps: one for each text, all columns unchanged."""
    own = docs.select(F.struct("*").alias("row"), F.struct(
        F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("digest")).alias("mark"))
    kept = marked.where("kept").select(F.struct("doc_id", "digest").alias("mark"))
    return own.join(kept, "mark", "left_semi").dropDuplicates(["mark"]).select("row.*")


def exact_copies_query(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the document of the same text that stays, from a new index."""
    docs = read_table(spark, root, "documents")
    marked = DigestIndex(spark, fresh_output_dir(spark, "digest-index"), docs.count()).add(docs)
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
