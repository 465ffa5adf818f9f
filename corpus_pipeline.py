"""Prepare the ``documents`` table for training, in five stages.

Low-quality texts go, one document of each group of near copies stays, personal data is replaced, sources are mixed to
their weights, and the texts are encoded. Each stage reads all that the one before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.llm import minhash, mixing, personal_data, pieces, quality
from linecast.session import fresh_output_dir
from linecast.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.learn_quality(docs, read_table(spark, sf_dir, "labels"))
    scored = quality.score_quality(docs, model)
    accepted = scored.where(F.col("quality_score") >= quality.ACCEPT) if model else scored
    return accepted.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return minhash.keep_first_of_groups(docs, minhash.near_duplicates(docs))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact_personal_data(docs, personal_data.train_tagger(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.apply_mix(docs, mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the piece ids of their text."""
    return pieces.encode_texts(docs, pieces.default_model())


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("mix", mix_to_weights),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_output_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
