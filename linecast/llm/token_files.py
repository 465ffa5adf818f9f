"""Token ids of documents in compressed binary files, readable one document at a time.

One file holds a run of documents in ascending ``doc_id`` order::

    magic (8 bytes) | SHA-256 of the dictionary (32) | bytes per id (8)
    one zstandard frame per document
    index: doc_id int64[n] | frame offset int64[n + 1] | number of ids int64[n]
    index offset (8) | n (8) | magic (8)

All numbers are little-endian. Frames are compressed with one shared dictionary, trained on serialized id
arrays, so that short documents compress well on their own; it lies beside the files under the name of its
hash. Files are written and read inside Spark tasks through ``pyarrow.fs``, on any shared store it knows.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from linecast.llm.segments import SegmentEncoder
from linecast.llm.words import text_blocks
from linecast.session import checkpoint_dir, fresh_output_dir
from linecast.sources.tables import read_table

MAGIC = b"TOKFILE1"
HEAD = struct.Struct("<8s32sq")
TAIL = struct.Struct("<qq8s")
END_ID = 0
# Bounds of the dictionary's training sample: documents, and ids of one document.
SAMPLE_DOCS = 2_000
SAMPLE_IDS = 20_000
DICTIONARY_BYTES = 64 << 10
# Byte-level pretokenizers always split where white space follows a visible character.
CUTS = b" \t\n\v\f\r"


@lru_cache(maxsize=1)
def _encoder(path: str) -> tuple[SegmentEncoder, np.dtype]:
    """One encoder for a worker process, and the smallest type that holds the vocabulary's ids."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)

    def encode(segments: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(segments, add_special_tokens=False)]

    return SegmentEncoder(encode, CUTS), np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


def _id_arrays(batch: pa.RecordBatch, tokenizer_path: str) -> Iterator[np.ndarray]:
    """Serializable ids of each text of a batch, with the end id."""
    encoder, kind = _encoder(tokenizer_path)
    for block in text_blocks(batch.column("text")):
        ids, bounds = encoder.encode_block(block)
        ids = np.insert(ids, bounds[1:], END_ID).astype(kind)
        bounds = bounds + np.arange(len(bounds))
        yield from (ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()))


def train_dictionary(docs: DataFrame, tokenizer_path: str) -> bytes:
    """A dictionary from the ids of about ``SAMPLE_DOCS`` documents, spread over all by a hash of the id."""
    step = max(1, docs.count() // SAMPLE_DOCS)

    def serialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"ids": pa.array(
                [a[:SAMPLE_IDS].tobytes() for a in _id_arrays(batch, tokenizer_path)], pa.binary())})

    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0).select("text").limit(2 * SAMPLE_DOCS)
    samples = [bytes(r.ids) for r in chosen.mapInArrow(serialize, "ids binary").toLocalIterator()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: use them as they are
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _frames(docs: DataFrame, tokenizer_path: str, dictionary: bytes) -> DataFrame:
    """``doc_id, n_tokens, frame`` per document."""

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            counts, frames = [], []
            for ids in _id_arrays(batch, tokenizer_path):
                counts.append(len(ids))
                frames.append(compressor.compress(ids.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(frames, pa.binary())],
                ["doc_id", "n_tokens", "frame"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        compress, "doc_id long, n_tokens long, frame binary")


class _FileWriter:
    """Writes one file as its frames arrive, and keeps only the index until the end.

    A retried task writes a new file, and only the manifest says which counts.
    """

    def __init__(self, place: int, folder: str, head: bytes):
        self.place, self._name = place, f"ids-{uuid.uuid4().hex}.tok"
        store, base = fs.FileSystem.from_uri(folder)
        self._out = store.open_output_stream(f"{base}/{self._name}")
        self._out.write(head)
        self._ids, self._counts, self._sizes = [], [], [np.array([len(head)])]

    def add(self, rows: pa.RecordBatch) -> None:
        for frame in rows.column("frame"):
            self._out.write(frame.as_buffer())
        self._ids.append(rows.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy())
        self._counts.append(rows.column("n_tokens").to_numpy())
        self._sizes.append(pc.binary_length(rows.column("frame")).to_numpy())

    def close(self) -> pa.RecordBatch:
        """Write the index; returns the file's row of the manifest."""
        ids, counts, offsets = np.concatenate(self._ids), np.concatenate(self._counts), np.cumsum(np.concatenate(self._sizes), dtype=np.int64)
        for part in (ids, offsets, counts):
            self._out.write(part.astype("<i8").tobytes())
        self._out.write(TAIL.pack(int(offsets[-1]), len(ids), MAGIC))
        self._out.close()
        return pa.RecordBatch.from_pylist([{"place": self.place, "file": self._name, "n_docs": len(ids), "n_tokens": int(counts.sum())}])


def shared_uri(spark: SparkSession, folder: str) -> str:
    """``folder`` as Spark understands it, with the file system named, so that other readers look in the same place."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub("^file:/+", "file:///", store.makeQualified(path).toString())


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, docs_per_file: int = 20_000) -> DataFrame:
    """Encode whole texts and write their ids under ``folder``; returns the manifest.

    Needs ``doc_id`` and ``text``. A NULL text counts as empty, and every document ends with id 0. Rows are
    ordered by ``doc_id``, NULL ids first; rows with equal ids follow in the order of their content. Special tokens that stand in a text get their own
    ids, as the tokenizer does by default. The manifest has ``place`` (the file's place in that order), ``file``, ``n_docs``,
    ``n_tokens``, and ``start``: the ids in all files before it.
    """
    checkpoint_dir(docs.sparkSession)
    folder = shared_uri(docs.sparkSession, folder)
    dictionary = train_dictionary(docs, tokenizer_path)
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    digest = hashlib.sha256(dictionary).digest()
    with store.open_output_stream(f"{base}/{digest.hex()}.dict") as out:
        out.write(dictionary)
    head = HEAD.pack(MAGIC, digest, _encoder(tokenizer_path)[1].itemsize)
    files = max(1, math.ceil(docs.count() / docs_per_file))
    cuts = docs.select(F.col("doc_id").cast("double").alias("id")).approxQuantile(
        "id", [i / files for i in range(1, files)], 0.1 / files) if files > 1 else []
    place = F.lit(0)
    if cuts:
        bounds = F.lit(sorted(set(cuts)))
        place = F.coalesce(F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))), F.lit(0))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = None
        for batch in batches:
            places = batch.column("place").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(places)]
            for first, end in zip(edges[:-1], edges[1:]):
                if end > first and (file is None or places[first] != file.place):
                    if file:
                        yield file.close()
                    file = _FileWriter(int(places[first]), folder, head)
                if end > first:
                    file.add(batch.slice(first, end - first))
        if file:
            yield file.close()

    manifest = (_frames(docs, tokenizer_path, dictionary).withColumn("place", place.cast("long"))
                .repartition(files, "place").sortWithinPartitions("place", "doc_id", "n_tokens", "frame")
                .mapInArrow(write, "place long, file string, n_docs long, n_tokens long").checkpoint())
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


class TokenFile:
    """Reads one file: the index at once, each document on demand."""

    def __init__(self, folder: str, name: str):
        store, base = fs.FileSystem.from_uri(folder)
        self._file = store.open_input_file(f"{base}/{name}")
        magic, digest, width = HEAD.unpack(self._file.read_at(HEAD.size, 0))
        at, n, tail = TAIL.unpack(self._file.read_at(TAIL.size, self._file.size() - TAIL.size))
        if magic != MAGIC or tail != MAGIC:
            raise ValueError(f"{name} is not a complete token file")
        index = np.frombuffer(self._file.read_at((3 * n + 1) * 8, at), "<i8")
        self.doc_ids, self._offsets, self.counts = index[:n], index[n:2 * n + 1], index[2 * n + 1:]
        self._kind = np.dtype(f"<u{width}")
        with store.open_input_file(f"{base}/{digest.hex()}.dict") as file:
            dictionary = file.read()
        if hashlib.sha256(dictionary).digest() != digest:
            raise ValueError(f"the dictionary of {name} has changed")
        self._zstd = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def ids(self, i: int) -> np.ndarray:
        """The ids of the file's i-th document, the end id included."""
        start, end = int(self._offsets[i]), int(self._offsets[i + 1])
        return np.frombuffer(self._zstd.decompress(self._file.read_at(end - start, start)), self._kind)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` per document, from the files.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is the CRC-32 of the ids as little-endian 32-bit integers.
    """

    folder = shared_uri(manifest.sparkSession, folder)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["file"])
                sums = [zlib.crc32(file.ids(i).astype("<u4").tobytes()) for i in range(len(file.counts))]
                missing = file.doc_ids == np.iinfo(np.int64).min
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids, pa.int64(), mask=missing),
                     pa.array(row["start"] + np.cumsum(file.counts) - file.counts, pa.int64()),
                     pa.array(file.counts, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    # The rows are few but each stands for a whole file; a fixed number of partitions keeps them apart.
    tasks = manifest.select("place", "file", "start").repartition(max(1, manifest.count()), "place")
    return tasks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_query(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to token files and list what the files hold."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = fresh_output_dir(spark, "token-files")
    return read_token_files(write_token_files(read_table(spark, root, "documents"), tokenizer, folder), folder)
