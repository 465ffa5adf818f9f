"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The model's pieces compile into arcs that read characters and write an id; a character that
no piece holds gets arcs for its bytes. The states remember the last piece written. An arc to the next piece
costs nothing if the merge rules would leave the two pieces side by side, and is infinitely expensive
otherwise. Composed with an input, the transducer becomes a graph over the input's positions, and the
shortest path in the tropical semiring (costs add up, the least one counts) is the model's own encoding.

Texts are normalised by the model's rules: a space is put before the text and spaces become ``▁``. As no piece
goes on after a visible character into white space, each distinct segment is composed once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from linecast.llm.segments import SegmentEncoder, spread
from linecast.llm.words import TextBlock, text_blocks
from linecast.sources.tables import read_table

SPACE = "▁"
CUTS = b" \n\t"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
# Pairs of pieces whose cost a process remembers before it starts afresh.
REMEMBERED_PAIRS = 200_000


class PieceTransducer:
    """The compiled transducer of one model file (merge model with byte fallback)."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError(f"{path}: only models that keep characters and put a space first are supported")
        self.pieces = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        if any(c in p.lstrip(SPACE)[1:] for p in self.pieces for c in SPACE + CUTS.decode()):
            raise ValueError(f"{path}: pieces that span white space are not supported")
        self._order = {p: -model.pieces[i].score for p, i in self.pieces.items()}
        self._names = [p.piece for p in model.pieces]
        self._bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        # Arcs by the characters they read; prefixes that only lead to longer pieces have id -1.
        self._arcs = {p[:n]: -1 for p in self.pieces for n in range(1, len(p))}
        self._arcs |= {p: i for p, i in self.pieces.items() if self._merged(p) == [p]}
        self._free: dict[int, bool] = {}
        written = [b"" if p.type in (UNKNOWN, CONTROL) else
                   bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else
                   p.piece.replace(SPACE, " ").encode() for p in model.pieces]
        self._written = np.frombuffer(b"".join(written), np.uint8)
        self._written_count = np.array([len(w) for w in written])
        self._written_first = np.cumsum(self._written_count) - self._written_count

    def _merged(self, text: str) -> list[str]:
        """The parts that the merge rules leave of a short text: best piece first, leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: self._order.get(parts[i] + parts[i + 1], np.inf))
            joined = parts[best] + parts[best + 1]
            if joined not in self._order:
                break
            parts[best:best + 2] = [joined]
        return parts

    def _costs_nothing(self, left: int, right: int) -> bool:
        """Whether the merge rules leave these two pieces side by side."""
        if len(self._free) >= REMEMBERED_PAIRS:
            self._free.clear()
        parts = [self._names[left], self._names[right]]
        free = self._free[left * len(self._names) + right] = self._merged("".join(parts)) == parts
        return free

    def shortest_path(self, text: str) -> list[int]:
        """Ids on the shortest path through the transducer composed with ``text`` (already normalised).

        ``last[n]`` is the piece that ends the one free path to position n; -1 stands for bytes, next to which every piece is free.
        """
        arcs, free, n, size = self._arcs, self._free, len(text), len(self._names)
        last: list[int | None] = [None] * (n + 1)
        begin = [0] * (n + 1)
        last[0] = -1
        for start in range(n):
            before = last[start]
            for end in range(start + 1, n + 1):
                arc = arcs.get(text[start:end])
                if arc is None:
                    break
                if arc < 0 or last[end] is not None:
                    continue
                if before >= 0:
                    open_pair = free.get(before * size + arc)
                    if open_pair is None:
                        open_pair = self._costs_nothing(before, arc)
                    if not open_pair:
                        continue
                last[end], begin[end] = arc, start
            if last[start + 1] is None:
                last[start + 1], begin[start + 1] = -1, start
        ids: list[int] = []
        while n:
            if last[n] >= 0:
                ids.append(last[n])
            else:
                ids.extend(self._bytes[b] for b in reversed(text[n - 1].encode("utf-8", "replace")))
            n = begin[n]
        return ids[::-1]

    def encode_segments(self, segments: list[str]) -> list[list[int]]:
        return [self.shortest_path(s.replace(" ", SPACE)) for s in segments]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes written for ids: ``(data, bounds)``, with each text's leading space still in front."""
        counts = self._written_count[ids]
        sums = np.concatenate([[0], np.cumsum(counts)])
        return self._written[spread(self._written_first[ids], counts)], sums[bounds]


@lru_cache(maxsize=1)
def _encoder(path: str) -> tuple[PieceTransducer, SegmentEncoder]:
    """One transducer for a worker process, which then serves all its tasks."""
    transducer = PieceTransducer(path)
    return transducer, SegmentEncoder(transducer.encode_segments, CUTS)


def _with_space(block: TextBlock) -> TextBlock:
    """The block with a space put before every text that isn't empty."""
    filled = np.diff(block.bounds) > 0
    data = np.insert(block.data, block.bounds[:-1][filled], ord(" "))
    return TextBlock(block.first_row, data, block.bounds + np.concatenate([[0], np.cumsum(filled)]))


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``piece_ids array<int>``: the ids of each whole ``text``; none for a NULL or empty text.

    Columns of ``docs`` stay as they are, but an existing ``piece_ids`` is replaced.
    """
    docs = docs.drop("piece_ids")
    columns = docs.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_path)[1]
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                ids, bounds = encoder.encode_block(_with_space(block))
                part = batch.slice(block.first_row, block.size)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*columns, "piece_ids"])

    schema = docs.withColumn("piece_ids", F.array(F.lit(0))).schema
    return docs.mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``: the text that each row's ``piece_ids`` stand for; empty for no ids.

    Other columns stay as they are, but an existing ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")
    names = [*encoded.columns, "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _encoder(model_path)[0]
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                lists = part.column("piece_ids")
                bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
                data, ends = transducer.decode(lists.flatten().to_numpy(), bounds)
                raw = data.tobytes()
                texts = [raw[a + 1:b].decode("utf-8", "replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names)

    return encoded.mapInArrow(decode, encoded.withColumn("decoded", F.lit("").cast("string")).schema)


def default_model() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every whole document, and the text they decode to: ``doc_id, piece_ids, n_pieces, decoded``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, default_model()).select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"))
    return decode_texts(encoded, default_model())
