"""Encode whole texts through their distinct segments.

Tokenizers treat the stretch from one white-space character to the next on its own, so a
text's ids are the ids of its segments in order. Segments repeat a lot; each is encoded
once and then looked up by a 64-bit hash. A segment starts at the start of a text, and at any of the given
ASCII white-space characters that follows a visible character.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from linecast.llm.words import TextBlock, hash_spans

# Bytes of segments' ids that a process remembers before it starts afresh; this bounds memory and changes no result.
REMEMBERED_BYTES = 24 << 20


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices ``starts[i], starts[i] + 1, ...`` (``counts[i]`` of them) for all i, in order."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def segment_starts(block: TextBlock, cuts: bytes) -> np.ndarray:
    """Positions where a segment starts, each at a byte of ``cuts`` or at the start of a text.

    The byte before must end a visible character: an ASCII graphic character, or a two-byte character from
    U+00C0 on, none of which is white space. Rarer characters simply keep a segment going.
    """
    data = block.data
    cut = np.zeros(len(data), dtype=bool)
    before = data[:-1]
    visible = (before > 0x20) & (before < 0x7F)
    lead = np.zeros(len(before), dtype=np.uint8)
    lead[1:] = before[:-1]
    visible |= (before >= 0x80) & (lead >= 0xC3) & (lead < 0xE0)
    opens = np.zeros(256, dtype=bool)
    opens[list(cuts)] = True
    cut[1:] = opens[data[1:]] & visible
    first = block.bounds[:-1][np.diff(block.bounds) > 0]
    cut[first] = True
    return np.flatnonzero(cut)


class SegmentEncoder:
    """Applies ``encode`` (a list of strings to a list of id lists) to each distinct segment once."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], cuts: bytes):
        self._encode = encode
        self._cuts = cuts
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._first = np.zeros(0, np.int64)
        self._count = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        found = self._encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())])
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for one in found for i in one), np.int32, int(counts.sum()))
        first = len(self._ids) + np.cumsum(counts) - counts
        merged = np.concatenate([self._hashes, hashes])
        order = np.argsort(merged, kind="stable")
        self._hashes = merged[order]
        self._first = np.concatenate([self._first, first])[order]
        self._count = np.concatenate([self._count, counts])[order]
        self._ids = np.concatenate([self._ids, ids])

    def encode_block(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: text i of the block has ``ids[bounds[i]:bounds[i + 1]]``."""
        if not len(block.data):
            return np.zeros(0, np.int32), np.zeros(block.size + 1, np.int64)
        starts = segment_starts(block, self._cuts)
        ends = np.append(starts[1:], len(block.data))
        hashes = hash_spans(block.data, starts, ends)
        distinct, sample, back = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self._hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = place < len(self._hashes)
        known[inside] = self._hashes[place[inside]] == distinct[inside]
        if not known.all():
            if sum(a.nbytes for a in (self._hashes, self._first, self._count, self._ids)) > REMEMBERED_BYTES:
                self._forget()
                known[:] = False
            new = sample[~known]
            self._learn(block.data, distinct[~known], starts[new], ends[new])
            place = np.searchsorted(self._hashes, distinct)
        at = place[back]
        counts = self._count[at]
        ids = self._ids[spread(self._first[at], counts)]
        sums = np.concatenate([[0], np.cumsum(counts)])
        return ids, sums[np.searchsorted(starts, block.bounds)]
