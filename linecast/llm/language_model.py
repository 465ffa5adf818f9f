"""Score texts with a log-bilinear neural language model trained by noise-contrastive estimation.

A token's probability is that of its class after the classes of the two tokens before it, times that of the
token within its class. The most frequent words are classes of their own; the others share a class by
their last two bytes. The number of classes grows with the cube root of the training tokens, so triples of classes
stay as well covered on large inputs as on small ones.

The log-bilinear model predicts a class: the vectors of the two preceding classes, each through its own matrix, add up to
a vector that is compared with every class. It is trained in numpy on every training token, telling true next classes
from noise. Texts are dealt to shards by a hash; tasks train on one shard each, from the same start, and the
mean of their parameters is the model. Scores are normalised over all classes by matrix products, once per distinct context.

Word counts cover every training document. Tasks get the counts of the ``HEAD_WORDS`` most frequent words;
the occurrences of all other words are joined with their counts by Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.llm.words import TextBlock, block_words, mix, text_blocks
from linecast.session import checkpoint_dir
from linecast.sources.tables import read_table

HEAD_WORDS = 100_000
# Classes of the smallest inputs; there are more of both kinds once the tokens allow it.
WORD_CLASSES = 48
ENDING_CLASSES = 46
# Training tokens of one shard on average.
SHARD_TOKENS = 5_000_000
# Numbers that a matrix of scores holds at most, so that it stays in a core's cache.
SCORE_CELLS = 1 << 17


def _endings(block: TextBlock, ends: np.ndarray) -> np.ndarray:
    """The last two bytes of each word (a space and the byte for one-byte words), lower-cased."""
    data = block.data.astype(np.int64)
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    before = np.where(ends > 1, data[np.maximum(ends - 2, 0)], 32)
    return before * 256 + data[ends - 1]


def count_words(docs: DataFrame) -> DataFrame:
    """``word, ending, n`` over all texts, ``word`` being its 63-bit hash."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, endings = [], []
            for block in text_blocks(batch.column("text")):
                words = block_words(block)
                hashes.append(_word_ids(words.hashes))
                endings.append(_endings(block, words.ends) if len(words.ends) else words.ends)
            if hashes:
                word, first, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
                yield pa.record_batch({"word": word, "ending": np.concatenate(endings)[first].astype(np.int32), "n": n})

    return (docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, ending int, n long")
            .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


def _word_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(1)).view(np.int64)


@dataclass
class Vocabulary:
    """The frequent words by hash with their counts, endings and classes, and the classes of word endings.

    Classes are numbered: single words, endings, the rest (``end - 1``), and the end of a text (``end``).
    """

    words: np.ndarray
    counts: np.ndarray
    endings: np.ndarray
    word_class: np.ndarray
    ending_class: np.ndarray
    single: int
    end: int

    @classmethod
    def build(cls, counts: DataFrame, tokens: int) -> Vocabulary:
        """Classes for a corpus of so many ``tokens``."""
        single = min(HEAD_WORDS, max(WORD_CLASSES, round(tokens ** (1 / 3))))
        n_endings = max(ENDING_CLASSES, single // 4)
        rest = single + n_endings
        head = counts.orderBy(F.col("n").desc(), "word").limit(HEAD_WORDS).toArrow()
        words, endings, n = (head.column(c).to_numpy() for c in ("word", "ending", "n"))
        own = counts.join(counts.sparkSession.createDataFrame(
            [(int(w),) for w in words[:single]], "word long"), "word", "left_anti")
        top = own.groupBy("ending").agg(F.sum("n").alias("n")).orderBy(F.col("n").desc(), "ending").limit(n_endings)
        ending_class = np.full(1 << 16, rest, np.int64)
        for i, row in enumerate(top.collect()):
            ending_class[row.ending] = single + i
        word_class = ending_class[endings]
        word_class[:single] = np.arange(min(single, len(words)))
        order = np.argsort(words)
        return cls(words[order], n[order], endings[order], word_class[order], ending_class, single, rest + 1)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(place, known)`` of words among the frequent ones."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return place, self.words[place] == hashes

    def classes(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of a block with their classes: ``(classes, bounds, hashes, place, known)``.

        Text i has tokens ``bounds[i]:bounds[i + 1]`` of ``classes``, its end included; the other arrays list words only.
        """
        words = block_words(block)
        hashes = _word_ids(words.hashes)
        place, known = self.find(hashes)
        kinds = self.ending_class[_endings(block, words.ends)] if len(hashes) else hashes
        kinds[known] = self.word_class[place[known]]
        bounds = words.first + np.arange(len(words.first))
        return np.insert(kinds, words.first[1:], self.end), bounds, hashes, place, known


def _contexts(classes: np.ndarray, bounds: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """The classes two tokens and one token before each token; ``start`` stands for those missing before a text."""
    one, two = np.roll(classes, 1), np.roll(classes, 2)
    first, full = bounds[:-1], np.diff(bounds) > 1
    one[first] = two[first] = start
    two[first[full] + 1] = start
    return two, one


def _sums(places: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum of the ``rows`` of each of ``n`` places."""
    size = rows.shape[1]
    cells = (places[:, None] * size + np.arange(size)).ravel()
    return np.bincount(cells, rows.ravel(), n * size).reshape(n, size)


@dataclass
class LogBilinear:
    """Class vectors before (already through their position's matrix) and after a gap, and a bias per class."""

    inputs: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, share: np.ndarray, size: int = 32, seed: int = 5) -> LogBilinear:
        """An untrained model that predicts each class by its ``share`` of tokens."""
        rng = np.random.default_rng(seed)
        n = len(share)
        return cls(rng.normal(0, 0.1, (2, n + 1, size)), rng.normal(0, 0.1, (n, size)), np.log(share / share.sum()))

    def pack(self) -> bytes:
        return np.concatenate([a.ravel() for a in (self.inputs, self.outputs, self.bias)]).astype(np.float32).tobytes()

    def unpack(self, values: np.ndarray) -> LogBilinear:
        """A model of the same shape with these parameters."""
        inputs, outputs, bias = np.split(values, np.cumsum([self.inputs.size, self.outputs.size]))
        return LogBilinear(inputs.reshape(self.inputs.shape), outputs.reshape(self.outputs.shape), bias)

    def train(self, left: np.ndarray, right: np.ndarray, truth: np.ndarray, share: np.ndarray, steps: int = 1_500,
              batch: int = 2_048, noise: int = 64, rate: float = 0.05, seed: int = 5) -> LogBilinear:
        """Learn which class follows two others from every token once, and again until ``steps`` are done.

        Each step takes tokens in random order and shares ``noise`` classes drawn by their ``share``; the model
        learns to tell the true class from those. Step sizes follow the Adagrad rule.
        """
        rng = np.random.default_rng(seed)
        inputs, outputs, bias = (a.astype(np.float32) for a in (self.inputs, self.outputs, self.bias))
        n = len(share)
        chances = share / share.sum()
        offset = (np.log(chances) + np.log(noise)).astype(np.float32)
        speed = [np.full_like(a, 1e-3) for a in (inputs, outputs, bias)]
        order = rng.permutation(len(truth))
        at = 0
        for _ in range(max(steps, -(-len(truth) // batch)) if len(truth) else 0):
            if at >= len(order):
                order, at = rng.permutation(len(truth)), 0
            rows = order[at:at + batch]
            at += batch
            drawn = rng.choice(n, noise, p=chances)
            two, one, true = left[rows], right[rows], truth[rows]
            guess = inputs[0, two] + inputs[1, one]
            good = np.einsum("ij,ij->i", guess, outputs[true]) + bias[true] - offset[true]
            bad = guess @ outputs[drawn].T + bias[drawn] - offset[drawn]
            good, bad = 1 / (1 + np.exp(good)), -1 / (1 + np.exp(-bad))
            to_guess = good[:, None] * outputs[true] + bad @ outputs[drawn]
            step_in = np.stack([_sums(two, to_guess, n + 1), _sums(one, to_guess, n + 1)])
            step_out = _sums(true, good[:, None] * guess, n) + _sums(drawn, bad.T @ guess, n)
            step_bias = np.bincount(true, good, n) + np.bincount(drawn, bad.sum(0), n)
            for value, step, past in zip((inputs, outputs, bias), (step_in, step_out, step_bias), speed):
                step /= len(rows)
                past += step * step
                value += rate * step / np.sqrt(past)
        return LogBilinear(*(a.astype(np.float64) for a in (inputs, outputs, bias)))

    def log_scores(self, left: np.ndarray, right: np.ndarray, truth: np.ndarray) -> np.ndarray:
        """Log10 probability of each ``truth`` after its two preceding classes, normalised over all classes."""
        n, size = self.outputs.shape
        pairs, place = np.unique(left * (n + 1) + right, return_inverse=True)
        total = np.empty(len(pairs), self.bias.dtype)
        rows = max(1, SCORE_CELLS // n)
        for first in range(0, len(pairs), rows):
            two, one = np.divmod(pairs[first:first + rows], n + 1)
            scores = (self.inputs[0, two] + self.inputs[1, one]) @ self.outputs.T
            scores += self.bias
            most = scores.max(1)
            scores -= most[:, None]
            total[first:first + rows] = np.log(np.exp(scores, out=scores).sum(1)) + most
        found = np.empty(len(truth), self.bias.dtype)
        rows = SCORE_CELLS // size
        for first in range(0, len(truth), rows):
            part = slice(first, first + rows)
            found[part] = np.einsum("ij,ij->i", self.inputs[0, left[part]] + self.inputs[1, right[part]],
                                    self.outputs[truth[part]]) + self.bias[truth[part]]
        return (found - total[place]) / np.log(10)


def _row_ids(ids: pa.Array, hashes: np.ndarray, bounds: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """A hash of each row's id and words."""
    size = len(bounds) - 1
    place_in_text = np.arange(len(hashes)) - (bounds[:-1] - np.arange(size))[texts]
    digest = np.zeros(size, np.uint64)
    np.add.at(digest, texts, mix(hashes.view(np.uint64) + place_in_text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    return mix(digest ^ mix(ids.fill_null(-1).to_numpy().view(np.uint64))).view(np.int64)


def class_shards(docs: DataFrame, vocabulary: Vocabulary, n_shards: int) -> DataFrame:
    """``shard, row, classes``: the classes of each text's tokens, two bytes each, dealt by a hash of the row."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                classes, bounds, hashes, *_ = vocabulary.classes(block)
                texts = np.repeat(np.arange(block.size), np.diff(bounds) - 1)
                row = _row_ids(batch.column("doc_id").slice(block.first_row, block.size), hashes, bounds, texts)
                data = classes.astype(np.uint16)
                yield pa.record_batch({"shard": (row % n_shards).astype(np.int32), "row": row, "classes": pa.array(
                    [data[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())})

    return (docs.select("doc_id", "text").mapInArrow(deal, "shard int, row long, classes binary")
            .repartition(n_shards, "shard"))


def train_on_shards(shards: DataFrame, model: LogBilinear, share: np.ndarray) -> LogBilinear:
    """The mean of the models that start from ``model`` and learn from one shard each."""

    def train(table: pa.Table) -> pa.Table:
        parts = table.sort_by("row").column("classes").to_pylist()
        classes = np.frombuffer(b"".join(parts), np.uint16).astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum([len(p) // 2 for p in parts])])
        learnt = model.train(*_contexts(classes, bounds, len(share)), classes, share)
        return pa.table({"model": pa.array([learnt.pack()], pa.binary())})

    total, n = 0.0, 0
    for row in shards.groupBy("shard").applyInArrow(train, "model binary").checkpoint().toLocalIterator():
        total, n = total + np.frombuffer(row.model, np.float32).astype(np.float64), n + 1
    return model.unpack(total / n) if n else model


def _class_sizes(counts: DataFrame, vocabulary: Vocabulary, ends: int) -> np.ndarray:
    """Per class: occurrences, distinct words and one unseen word."""
    sizes = np.zeros(vocabulary.end + 1)
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        sizes[vocabulary.ending_class[row.ending]] += row.n + row.v
    own = np.flatnonzero(vocabulary.word_class < vocabulary.single)
    sizes[vocabulary.word_class[own]] = vocabulary.counts[own] + 1
    np.subtract.at(sizes, vocabulary.ending_class[vocabulary.endings[own]], vocabulary.counts[own] + 1)
    sizes[vocabulary.end] = ends + 1
    return sizes + 1


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Log10 probability of every whole text, learning from the rows where ``train`` is true.

    Needs ``doc_id`` and ``text``; a NULL text counts as empty and has its end as only token. Returns one row per input row:
    ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. ``base_score`` is the text's log10
    probability under single-word counts with one added to each; ``n_known`` counts the tokens seen in training.
    Without any training text all words are unknown.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(train, F.lit(False)).alias("train"))
    learn = docs.where("train")
    counts = count_words(learn).checkpoint()
    n_words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = learn.count()
    vocabulary = Vocabulary.build(counts, n_words + ends)
    sizes = _class_sizes(counts, vocabulary, ends)
    n_shards = -(-(n_words + ends) // SHARD_TOKENS) or 1
    shards = class_shards(learn, vocabulary, n_shards).checkpoint()
    model = train_on_shards(shards.where("shard = 0"), LogBilinear.start(sizes), sizes)
    if n_shards > 1:
        model = train_on_shards(shards, model, sizes)
    parts = docs.select("doc_id", "text").mapInArrow(
        _scorer(vocabulary, model.unpack(np.frombuffer(model.pack(), np.float32)), np.log10(sizes), ends),
        "doc_id long, row long, n_tokens long, n_known long, logs double, score double, word long, n long").checkpoint()
    rare = parts.where("word is not null").join(counts.select("word", F.col("n").alias("count")), "word")
    rare = rare.groupBy("row").agg(F.sum("n").alias("more_known"), F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("more"))
    whole = parts.where("word is null")
    copies = whole.groupBy("row").agg(F.count("*").alias("copies"))
    total = n_words + ends
    scale = float(np.log10(total + distinct + (ends > 0) + 1))
    more = F.coalesce(F.col("more") / F.col("copies"), F.lit(0.0))
    known = F.coalesce(F.col("more_known") / F.col("copies"), F.lit(0)).cast("long")
    return whole.join(rare.join(copies, "row"), "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + known).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * scale).alias("base_score"), (F.col("score") + F.col("logs") + more).alias("score"))


def _scorer(vocabulary: Vocabulary, model: LogBilinear, log_sizes: np.ndarray, ends: int) -> Callable:
    """Per text one row of sums over its frequent words, and one row per text and rarer word.

    ``row`` identifies a text and its id, so that repeated rows can be told from one.
    """
    head_logs = np.log10(vocabulary.counts + 1.0)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                classes, bounds, hashes, place, known = vocabulary.classes(block)
                ids = batch.column("doc_id").slice(block.first_row, block.size)
                texts = np.repeat(np.arange(block.size), np.diff(bounds) - 1)
                value = model.log_scores(*_contexts(classes, bounds, len(log_sizes)), classes) - log_sizes[classes]
                sums = np.add.reduceat(value, bounds[:-1])
                logs = np.bincount(texts[known], head_logs[place[known]], block.size) + np.log10(ends + 1.0)
                row = _row_ids(ids, hashes, bounds, texts)
                none = pa.nulls(block.size, pa.int64())
                yield pa.record_batch({
                    "doc_id": ids, "row": row, "n_tokens": np.diff(bounds),
                    "n_known": np.bincount(texts[known], minlength=block.size) + int(ends > 0),
                    "logs": logs, "score": sums, "word": none, "n": none})
                pairs = np.stack([texts[~known], hashes[~known]])
                pairs = pairs[:, np.lexsort(pairs[::-1])]
                starts = np.flatnonzero(np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(0))[:pairs.shape[1]])
                pairs, n = pairs[:, starts], np.diff(np.append(starts, pairs.shape[1]))
                none, zero = pa.nulls(len(n), pa.int64()), pa.nulls(len(n), pa.float64())
                yield pa.record_batch({"doc_id": none, "row": row[pairs[0]], "n_tokens": none, "n_known": none,
                                       "logs": zero, "score": zero, "word": pairs[1], "n": n})

    return score


def score_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents, learning from six sevenths of them."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs, ~held_out).withColumn("held_out", held_out)
