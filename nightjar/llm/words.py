"""Words of many texts at once, as numpy arrays over an Arrow column.

A word is a run of bytes other than blank and the control characters tab to
carriage return.  Hashing works on the UTF-8 bytes of a whole block of texts,
so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 4 << 20
TEXT_ROWS = 1000
BATCH_BYTES = 4 << 20
_PIECE_WORDS = 250_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that end a word where only letters count; all beyond ASCII count as letters.
NO_LETTER = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 64, 256, np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Texts ``first`` to ``last`` of a column: their bytes and offsets there,
    and per word its text (counted from ``first``), byte span and 64-bit hash."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def bounds(self) -> np.ndarray:
        """Index of the first word of every text, and the number of words."""
        return np.searchsorted(self.text, np.arange(self.last - self.first + 1))

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word in code points of its text."""
        points = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])
        before = points[self.offsets[self.text]]
        return points[self.start] - before, points[self.end] - before


def small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with the session set to hand texts to Python ``TEXT_ROWS`` rows or
    ``BATCH_BYTES`` at a time: a worker holds a batch several times over."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_ROWS)
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of every text; null is empty."""
    column = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES, breaks: np.ndarray = _SPACE) -> Iterator[Words]:
    """All words of a text column, in blocks of whole texts of about
    ``block_bytes``; a longer text is a block of its own.  ``breaks`` marks the
    bytes between words."""
    if not len(texts):
        return
    data, offsets = utf8(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        block = data[offsets[first]:offsets[last]]
        yield _words(first, last, _LOWER[block] if lower else block, offsets[first:last + 1] - offsets[first], breaks)
        first = last


def _words(first: int, last: int, data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(start), np.uint64)
    for at in range(0, len(start), _PIECE_WORDS):
        s, n = start[at:at + _PIECE_WORDS], (end - start)[at:at + _PIECE_WORDS]
        heads = np.cumsum(n) - n
        place = np.arange(int(n.sum())) - np.repeat(heads, n)
        codes = _CODES[data[place + np.repeat(s, n)]] * powers(_BASE, int(n.max()))[place]
        hashes[at:at + _PIECE_WORDS] = mix(np.add.reduceat(codes, heads) + n.astype(np.uint64))
    return Words(first, last, data, offsets, np.searchsorted(offsets, start, "right") - 1, start, end, hashes)
