"""Text quality by positive-unlabelled learning.

The classifier learns from texts that people marked as good and from unlabelled web text, which is good in
part. With the share of good texts (the class prior) known, the risk on bad texts follows from the unlabelled ones
minus the good ones' part. That difference is never negative in truth, so where a fitted model drives it below zero, the
step goes the other way (non-negative unbiased risk). The model is a small neural network in numpy over measures
of the whole text: shares of character classes and of frequent characters, word lengths, and repeated words and lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.llm.words import TextBlock, block_words, text_blocks
from linecast.sources.tables import read_table

ACCEPT = 0.7
# Texts of either kind that the classifier is fitted on at most, spread evenly over all by a hash.
LEARNING_DOCS = 10_000
HIDDEN = 16
# Pull of both layers' weights towards zero; with a few hundred labels a weaker one lets bad texts pass.
DECAY = 0.01

_KIND = np.zeros(256, np.int64)  # 0: control and white space; 1 to 4: lower, upper, digit, beyond ASCII; then each sign
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 1, 2, 3, 4
_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
_KIND[_SIGNS] = 5 + np.arange(len(_SIGNS))
_KINDS = 5 + len(_SIGNS)
N_MEASURES = _KINDS + 6


def _distinct(text: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Distinct values per text."""
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.append(True, (text[1:] != text[:-1]) | (values[1:] != values[:-1]))[:len(text)]
    return np.bincount(text[new], minlength=size)


def measure_texts(block: TextBlock) -> np.ndarray:
    """One row of measures per text; all zero for an empty text."""
    n, size = block.size, np.diff(block.bounds)
    text = np.repeat(np.arange(n), size)
    full = np.maximum(size, 1)
    kinds = np.bincount(text * _KINDS + _KIND[block.data], minlength=n * _KINDS).reshape(n, _KINDS)
    words = block_words(block)
    count = np.diff(words.first)
    owner = np.repeat(np.arange(n), count)
    length = words.ends - words.starts
    many = np.maximum(count, 1)
    mean = np.bincount(owner, length, n) / many
    spread = np.sqrt(np.maximum(np.bincount(owner, length.astype(float) ** 2, n) / many - mean ** 2, 0))
    capitals = np.bincount(owner, (_KIND[block.data[words.starts]] == 2) if len(length) else None, n) / many
    lines = np.bincount(text, block.data == 10, n)
    return np.column_stack([
        np.sqrt(kinds / full[:, None]), np.log1p(count) / 10, mean / 10, spread / 10, capitals,
        _distinct(owner, words.hashes, n) / many, lines / many])


def _measured(docs: DataFrame) -> DataFrame:
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                rows = measure_texts(block).astype(np.float32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("good").slice(block.first_row, block.size),
                    pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), N_MEASURES).cast(pa.list_(pa.float32()))],
                    ["good", "measures"])

    return docs.select("good", "text").mapInArrow(measure, "good boolean, measures array<float>")


class QualityModel:
    """A network with one hidden layer that gives the chance of a good text."""

    def __init__(self, weights: list[np.ndarray], centre: np.ndarray, scale: np.ndarray):
        self.weights, self.centre, self.scale = weights, centre, scale

    def margins(self, measures: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = np.clip((measures - self.centre) / self.scale, -8, 8)
        hidden = np.tanh(rows @ self.weights[0] + self.weights[1])
        return rows, hidden, hidden @ self.weights[2] + self.weights[3]

    def scores(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margins(measures)[2]))

    @classmethod
    def fit(cls, good: np.ndarray, web: np.ndarray, prior: float, steps: int = 1_500, batch: int = 512,
            rate: float = 0.003, seed: int = 3) -> QualityModel:
        """Minimise the non-negative risk with the logistic loss and Adam steps."""
        rng = np.random.default_rng(seed)
        scale = web.std(0)
        model = cls([rng.normal(0, 0.2, (web.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.2, HIDDEN), np.zeros(1)],
                    web.mean(0), np.where(scale > 1e-6, scale, 1))
        first = [np.zeros_like(w) for w in model.weights]
        second = [np.zeros_like(w) for w in model.weights]
        for step in range(1, steps + 1):
            rows = np.concatenate([good[rng.integers(0, len(good), batch)], web[rng.integers(0, len(web), batch)]])
            rows, hidden, margin = model.margins(rows)
            chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
            as_bad = np.log1p(np.exp(np.clip(margin, -30, 30)))
            bad_risk = as_bad[batch:].mean() - prior * as_bad[:batch].mean()
            pull_good = np.concatenate([prior * (chance[:batch] - 1), np.zeros(batch)]) / batch
            pull_bad = np.concatenate([-prior * chance[:batch], chance[batch:]]) / batch
            slope = pull_good + pull_bad if bad_risk >= 0 else -pull_bad
            inner = np.outer(slope, model.weights[2]) * (1 - hidden ** 2)
            slopes = [rows.T @ inner + DECAY * model.weights[0], inner.sum(0),
                      hidden.T @ slope + DECAY * model.weights[2], slope.sum(keepdims=True)]
            for weight, slope, one, two in zip(model.weights, slopes, first, second):
                one += 0.1 * (slope - one)
                two += 0.001 * (slope ** 2 - two)
                weight -= rate * one / (1 - 0.9 ** step) / (np.sqrt(two / (1 - 0.999 ** step)) + 1e-8)
        return model


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on good texts and on all texts as the unlabelled kind; None without any good text.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). The class prior is the share of good texts among the labelled.
    """
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    marked, right = marks.agg(F.count("*"), F.coalesce(F.sum((F.col("quality") == 1).cast("int")), F.lit(0))).first()
    if not right:
        return None
    docs = docs.select("doc_id", "text")
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    good = docs.join(marks.where("quality = 1").where(lot * right < LEARNING_DOCS).select("doc_id"), "doc_id", "left_semi")
    web = docs.where(lot * docs.count() < LEARNING_DOCS)
    rows = _measured(good.withColumn("good", F.lit(True)).unionByName(web.withColumn("good", F.lit(False)))).toArrow()
    measures = rows.column("measures").combine_chunks().flatten().to_numpy().reshape(-1, N_MEASURES).astype(float)
    is_good = rows.column("good").to_numpy()
    order = np.lexsort(measures.T)  # rows arrive in any order; the fit must not depend on it
    measures, is_good = measures[order], is_good[order]
    if not is_good.any() or is_good.all():
        return None
    return QualityModel.fit(measures[is_good], measures[~is_good], min(right / marked, 0.99))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) to every row, from its whole ``text`` alone.

    A NULL text counts as empty. Without a model every score is 0.5. An existing ``quality_score`` is replaced.
    """
    docs = docs.drop("quality_score")
    names = [*docs.columns, "quality_score"]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                scores = model.scores(measure_texts(block)) if model else np.full(block.size, 0.5)
                part = batch.slice(block.first_row, block.size)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], names)

    return docs.mapInArrow(score, docs.withColumn("quality_score", F.lit(0.0).cast("double")).schema)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    scored = score_quality(docs.select("doc_id", F.col("text").cast("string")), learn_quality(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= ACCEPT).cast("int").alias("predicted"))
