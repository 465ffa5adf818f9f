"""Find personal data: patterns for the usual forms, and a trained tagger for others.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers in their strict forms. A
character-level network (``tagger``) adds forms that the patterns miss, such as phone numbers without a country
code. It reads overlapping windows; where windows overlap, each character takes its tag from the window in
which it stands farthest from an edge, and spans are formed on the whole text. Every kind holds a digit or an at sign, so
windows without either can't hold a span and are not read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.llm.tagger import TAGS, WINDOW, Tagger, char_classes, labelled_windows
from linecast.llm.words import TextBlock, text_blocks
from linecast.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Words of the corpus that stand around the training patterns at most.
CONTEXT_TEXTS = 500
STRIDE = WINDOW // 2

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[int, int, int]  # start, kind's place in KINDS, end


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each at sign with the characters that may stand before it and a domain after it."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            end = domain.end()
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Spans in strict form, by start and kind."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m.group())]
    spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(m.group())]
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
    return sorted(spans)


def _plausible(kind: int, text: str) -> bool:
    """Whether a tagged stretch can be of its kind at all."""
    if kind == 0:
        return "@" in text[1:-1] and "." in text.partition("@")[2]
    if kind == 1:
        return text.count(".") == 3 and text.replace(".", "").isdecimal() and _is_ip(text)
    if kind == 2:
        return _is_card(text)
    return 10 <= len(_digits(text)) <= 15 and not any(c.isalpha() for c in text) and len(re.findall(r"[0-9]+", text)) >= 3


def tagged_spans(text: str, tagger: Tagger) -> list[Span]:
    """Spans that the tagger finds in a whole text."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    signal = np.concatenate([[0], np.cumsum(((points >= 48) & (points <= 57)) | (points == 64))])
    starts = np.arange(-STRIDE // 2, len(points), STRIDE)
    lows, highs = np.maximum(starts, 0), np.minimum(starts + WINDOW, len(points))
    starts = starts[signal[highs] > signal[lows]]
    classes = np.concatenate([np.zeros(STRIDE, np.int64), char_classes(points), np.zeros(WINDOW, np.int64)])
    tags = np.zeros(len(points) + 2 * WINDOW, np.int64)
    for first in range(0, len(starts), 512):
        some = starts[first:first + 512]
        path = tagger.decode(classes[some[:, None] + STRIDE + np.arange(WINDOW)])
        middle = np.arange(WINDOW // 4, WINDOW - WINDOW // 4)
        tags[some[:, None] + STRIDE + middle] = path[:, middle]
    tags = tags[STRIDE:STRIDE + len(points)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], tags, [0]])))
    spans = []
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if tags[start]:
            part = text[start:end]
            kept = part.strip(" .,;:\n\"")
            start += part.find(kept)
            kind = KINDS.index(TAGS[tags[min(start, len(tags) - 1)]]) if kept and tags[start] else -1
            if kind >= 0 and _plausible(kind, kept):
                spans.append((start, kind, start + len(kept)))
    return spans


def find_spans(text: str, tagger: Tagger) -> tuple[list[Span], list[Span]]:
    """``(strict, all)`` spans; the tagger's are added where they overlap no other."""
    strict = pattern_spans(text)
    taken = np.zeros(len(text), bool)
    for start, _, end in strict:
        taken[start:end] = True
    return strict, sorted(strict + [s for s in tagged_spans(text, tagger) if not taken[s[0]:s[2]].any()])


def train_tagger(docs: DataFrame) -> Tagger:
    """Train on labelled patterns between words of a few corpus texts."""
    rows = docs.where("text is not null").select(F.substring("text", 1, 500).alias("t"), F.xxhash64("text").alias("h"))
    words = [w for r in rows.orderBy("h").limit(CONTEXT_TEXTS).collect() for w in r.t.split()]
    return Tagger().fit(*labelled_windows(words))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def _with_signal(block: TextBlock) -> list[int]:
    """Places of the texts that hold a digit or an at sign."""
    signal = np.append(((block.data >= 48) & (block.data <= 57)) | (block.data == 64), False)
    filled = np.diff(block.bounds) > 0
    return np.flatnonzero((np.add.reduceat(signal, block.bounds[:-1]) > 0) & filled).tolist()


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, spans of each strict form, and all spans.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the strict forms, and ``base_sha256`` is the SHA-256 of their
    list. ``spans`` lists all spans, the tagger's included, as ``kind:start:end`` in characters, end exclusive. A NULL text counts as empty.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros((4, batch.num_rows), np.int64)
            digests, spans = [hashlib.sha256(b"").hexdigest()] * batch.num_rows, [""] * batch.num_rows
            for i in (b.first_row + place for b in text_blocks(batch.column("text")) for place in _with_signal(b)):
                strict, found = find_spans(batch.column("text")[i].as_py(), tagger)
                for _, kind, _ in strict:
                    counts[kind, i] += 1
                digests[i], spans[i] = hashlib.sha256(_joined(strict).encode()).hexdigest(), _joined(found)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **{f"n_{k}": counts[i] for i, k in enumerate(KINDS)},
                                   "base_sha256": pa.array(digests, pa.string()), "spans": pa.array(spans, pa.string())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def _redacted(text: str, spans: list[Span]) -> str:
    parts, end = [], 0
    for a, kind, b in spans:
        if a >= end:
            parts += [text[end:a], f"[{KINDS[kind]}]"]
        end = max(end, b)
    return "".join([*parts, text[end:]])


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """The rows of ``docs`` with every span in ``text`` replaced by its kind in brackets, e.g. ``[email]``."""
    names = docs.columns

    def redact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                part = batch.slice(block.first_row, block.size)
                texts = part.column("text").to_pylist()
                for i in _with_signal(block):
                    texts[i] = _redacted(texts[i], find_spans(texts[i], tagger)[1])
                columns = [pa.array(texts, pa.string()) if c == "text" else part.column(c) for c in names]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(redact, docs.schema)


def find_in_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents."""
    docs = read_table(spark, root, "documents")
    return find_personal_data(docs, train_tagger(docs))
