"""Word, byte and shingle arithmetic over Arrow text columns.

Texts are handled as the UTF-8 bytes that Arrow already holds. A batch is cut into
blocks of whole texts of about one megabyte, so the working memory of a task depends
on the block (or on a single longer text) and not on the number of rows in a batch.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, and A to Z are lower-cased. Each word gets a 64-bit polynomial hash of its bytes; a shingle's hash mixes
the hashes of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass
class TextBlock:
    """Whole texts laid end to end: ``data`` bytes, with text i at ``bounds[i]:bounds[i + 1]``."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def size(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts; a NULL counts as an empty text."""
    for first, chunk in _chunks(column):
        if not len(chunk):
            continue
        chunk = chunk.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        buffer = chunk.buffers()[2]
        data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
        start = 0
        while start < len(chunk):
            end = int(np.searchsorted(offsets, offsets[start] + block_bytes, side="right")) - 1
            end = min(max(end, start + 1), len(chunk))
            yield TextBlock(first + start, data[offsets[start]:offsets[end]],
                            offsets[start:end + 1] - offsets[start])
            start = end


def _chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, pa.Array]]:
    first = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        yield first, chunk
        first += len(chunk)


@lru_cache(maxsize=1)
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers for blocks of the usual size; a single longer text gets its own, which aren't kept."""
    return _powers(BLOCK_BYTES)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(n, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes ``data[starts[i]:ends[i]]`` for every i, wherever they lie."""
    powers, inverses = _block_powers() if len(data) <= BLOCK_BYTES else _powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


@dataclass
class Words:
    """Words of a block in reading order; text i has words ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def block_words(block: TextBlock) -> Words:
    """Find and hash every word of a block."""
    data = block.data
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(block.size + 1, np.int64))
    word = ~IS_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = block.bounds[:-1]
    inner = inner[inner < len(data)]
    begins[inner] = word[inner]
    stops = word.copy()
    stops[:-1] &= ~word[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(starts, ends, hash_spans(_LOWER[data], starts, ends), np.searchsorted(starts, block.bounds))


def block_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes (63 bits) per text, sorted by text and hash: ``(hashes, first)``.

    A text with fewer than ``width`` words but at least one has its whole word sequence
    as its only shingle; a text without words has none.
    """
    counts = np.diff(words.first)
    shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), shingles)
    first = np.concatenate([[0], np.cumsum(shingles)])
    at = words.first[:-1][text] + np.arange(len(text)) - first[:-1][text]
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    value = np.zeros(len(text), dtype=np.uint64)
    for i in range(width):
        there = i < counts[text]
        value = value * np.uint64(0xD6E8FEB86659FD93) + np.where(there, padded[at + i], np.uint64(i + 1))
    value = (mix(value) >> np.uint64(1)).view(np.int64)
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    value, text = value[new], text[new]
    return value, np.searchsorted(text, np.arange(len(counts) + 1))
