"""Identify languages by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams in order. A document's own most frequent
n-grams are compared with each profile: every n-gram adds the distance between its two ranks, or the profile's
length if the profile lacks it. The language with the smallest total wins.

N-grams are one to three bytes of UTF-8 text; letters count in lower case, and everything that is no letter counts as one space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.llm.words import TextBlock, text_blocks
from linecast.sources.tables import read_table

PROFILE_SIZE = 300
# Documents of each language that profiles are learned from at most, spread evenly over all by a hash.
LEARNING_DOCS = 4_000
UNKNOWN = "und"

_LETTER = np.full(256, 32, np.int64)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def ranked_ngrams(block: TextBlock, size: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, ngram, count)``, the ``size`` most frequent (or all) of each text in falling order, ties by n-gram."""
    if not len(block.data):
        none = np.zeros(0, np.int64)
        return none, none, none
    letters = _LETTER[block.data]
    text = np.repeat(np.arange(block.size), np.diff(block.bounds))
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != 32) | (letters[:-1] != 32) | (text[1:] != text[:-1])
    letters, text = letters[keep], text[keep]
    keys = []
    value = np.zeros(len(letters), np.int64)
    for n in range(3):
        value = value[:len(letters) - n] * 256 + letters[n:]
        inside = text[n:] == text[:len(letters) - n]
        keys.append(((text[n:] << 24) | value)[inside & ((letters[n:] != 32) | (n > 0))])
    keys = np.sort(np.concatenate(keys))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    count = np.diff(np.append(starts, len(keys)))
    keys = keys[starts]
    # One number sorts by text and falling count, with ties in the order of n-grams; no text has 2**40 of one.
    order = np.argsort(((keys >> 24) << 40) | ((1 << 40) - 1 - count), kind="stable")
    keys, count = keys[order], count[order]
    text = keys >> 24
    if size is not None:
        chosen = np.arange(len(text)) - np.searchsorted(text, text) < size
        keys, count, text = keys[chosen], count[chosen], text[chosen]
    return text, keys & 0xFFFFFF, count


def learn_profiles(docs: DataFrame) -> DataFrame:
    """``lang, ngram, rank`` (from 0) from labelled texts; rows without ``text`` or ``lang`` teach nothing."""
    docs = docs.where("text is not null and lang is not null")
    sizes = docs.groupBy("lang").agg(F.count("*").alias("n"))
    lot = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    chosen = docs.join(F.broadcast(sizes), "lang").where(lot * F.col("n") < LEARNING_DOCS).select("lang", "text")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                langs = batch.column("lang").slice(block.first_row, block.size).dictionary_encode()
                text, ngram, n = ranked_ngrams(block, None)
                key = (langs.indices.to_numpy()[text].astype(np.int64) << 24) | ngram
                key, back = np.unique(key, return_inverse=True)
                yield pa.record_batch({"lang": langs.dictionary.take(pa.array(key >> 24)), "ngram": key & 0xFFFFFF,
                                       "n": np.bincount(back, n, len(key)).astype(np.int64)})

    ranked = chosen.mapInArrow(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    best = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "ngram")))
    profiles = ranked.groupBy("lang").agg(F.slice(best, 1, PROFILE_SIZE).alias("best"))
    return profiles.select("lang", F.posexplode("best").alias("rank", "b")).select("lang", "b.ngram", "rank")


@dataclass
class Profiles:
    """Ranks of all profiled n-grams, one column per language in alphabetical order."""

    langs: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Profiles:
        langs = sorted(set(rows.column("lang").to_pylist()))
        ngrams, back = np.unique(rows.column("ngram").to_numpy(), return_inverse=True)
        ranks = np.full((len(ngrams) + 1, len(langs)), -1, np.int64)
        column = np.array([langs.index(x) for x in rows.column("lang").to_pylist()], np.int64)
        ranks[back, column] = rows.column("rank").to_numpy()
        return cls(langs, ngrams, ranks)

    def distances(self, block: TextBlock) -> np.ndarray:
        """Mean rank distance of each text's n-grams to each language, as a share of the profile's length."""
        text, ngram, _ = ranked_ngrams(block, PROFILE_SIZE)
        place = np.minimum(np.searchsorted(self.ngrams, ngram), len(self.ngrams) - 1)
        ranks = self.ranks[np.where(self.ngrams[place] == ngram, place, len(self.ngrams))]
        own = np.arange(len(text)) - np.searchsorted(text, text)
        off = np.where(ranks < 0, PROFILE_SIZE, np.abs(ranks - own[:, None]))
        number = np.maximum(np.bincount(text, minlength=block.size), 1)
        return np.stack([np.bincount(text, off[:, i], block.size) for i in range(len(self.langs))], 1) / number[:, None] / PROFILE_SIZE


def identify_languages(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, from its whole ``text`` alone.

    A text that is NULL or has no letters is ``und`` with score 0, as is every text if no profile was learned. ``score`` is
    one minus the distance to the chosen profile, from 0 to 1. Of equally near languages the first by name is chosen.
    """
    known = Profiles.of(profiles.toArrow())

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for block in text_blocks(texts):
                letters = np.append((_LETTER[block.data] != 32) & (block.data < 128), False)
                any_letter = np.add.reduceat(letters, block.bounds[:-1]) * (np.diff(block.bounds) > 0) > 0
                for i in np.flatnonzero(~any_letter & (np.diff(block.bounds) > 0)):
                    any_letter[i] = any(c.isalpha() for c in texts[block.first_row + int(i)].as_py())
                if known.langs:
                    far = known.distances(block)
                    best = far.argmin(1)
                    score = np.where(any_letter, np.clip(1 - far[np.arange(block.size), best], 0, 1), 0.0)
                    langs = [known.langs[b] if a else UNKNOWN for a, b in zip(any_letter, best)]
                else:
                    langs, score = [UNKNOWN] * block.size, np.zeros(block.size)
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(block.first_row, block.size),
                                       "lang_pred": pa.array(langs, pa.string()), "score": score})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        identify, "doc_id long, lang_pred string, score double")


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def identify_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by profiles from two thirds of them."""
    docs = read_table(spark, root, "documents")
    profiles = learn_profiles(docs.where(~_held_out(F.col("doc_id"))))
    return identify_languages(docs, profiles).withColumn("held_out", _held_out(F.col("doc_id")))
