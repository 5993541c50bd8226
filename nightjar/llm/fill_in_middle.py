"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two places into prefix, middle and suffix, and written with the
middle last.  Cuts fall between units: a run of ASCII letters, or any other
single character.

Finding the n-th unit means counting all before it, and much of a corpus is the
same text again.  So texts are cut into chunks where a rolling hash of the last
bytes says so; equal passages give equal chunks wherever they stand (Muthitacharoen
and others, "A Low-bandwidth Network File System", 2001).  What is known of a chunk
is kept under its bytes: its units and characters, and whether it begins and ends
in a letter, as a run that goes on across two chunks is one unit.  Adding these up
gives the units of a text and the chunk in which a cut falls; only that chunk is
read.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.words import small_batches, utf8
from nightjar.sources.tables import read_table

MARKS = ("<P>", "<S>", "<M>")  # before prefix, suffix and middle
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SEED = 1

HASHED_BYTES = 32
CHUNK_BITS = 8        # a chunk ends at one byte in 2 ** CHUNK_BITS
MAX_CHUNK = 16 << 10  # where the hash finds no end, as in a long run of one character
CACHE_BYTES = 64 << 20
_BLOCK_BYTES = 4 << 20

NEW = "n long, form string, prefix_chars long, middle_chars long, output string"

_GEAR = np.random.Generator(np.random.PCG64(5)).integers(0, 1 << 32, 256, np.uint32)
_LETTER = bytes(ord("a") if chr(i).isalpha() and i < 128 else ord(".") for i in range(256))
_INNER = bytes(range(0x80, 0xC0))  # bytes within a character
_UNIT = re.compile(rb"a+|\.")


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of a text's bytes end; always between characters."""
    ends = []
    for at in range(0, len(data), _BLOCK_BYTES):
        block = data[max(0, at - HASHED_BYTES + 1):at + _BLOCK_BYTES]
        rolling, width = _GEAR[block], 1
        while width < HASHED_BYTES:
            older = rolling[:-width] << np.uint32(width)
            rolling = rolling.copy()
            rolling[width:] += older
            width *= 2
        found = np.flatnonzero(rolling[HASHED_BYTES - 1:] >> np.uint32(32 - CHUNK_BITS) == 0) + HASHED_BYTES
        ends.append(found + max(0, at - HASHED_BYTES + 1))
    found = np.concatenate([[0], *ends, [len(data)]]).astype(np.int64)
    if len(wide := np.flatnonzero(np.diff(found) > MAX_CHUNK)):
        found = np.concatenate([found, *(np.arange(found[w], found[w + 1], MAX_CHUNK) for w in wide)])
    for _ in range(3):  # a character has up to three inner bytes
        inner = found < len(data)
        inner[inner] = (data[found[inner]] & 0xC0) == 0x80
        found = found + inner
    return np.unique(found)[1:].tolist()


class Chunks:
    """What is known of chunks by their bytes: units, characters, and whether the
    first and the last character is a letter.  Emptied when it holds
    ``max_bytes``, which costs time and changes nothing."""

    def __init__(self, max_bytes: int = CACHE_BYTES):
        self.known: dict[bytes, tuple[int, int, bool, bool]] = {}
        self.size, self.max_bytes = 0, max_bytes

    def summary(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        found = self.known.get(chunk)
        if found is None:
            kinds = chunk.translate(_LETTER, _INNER)
            first = kinds.startswith(b"a")
            found = kinds.count(b".") + kinds.count(b".a") + first, len(kinds), first, kinds.endswith(b"a")
            if self.size > self.max_bytes:
                self.known.clear()
                self.size = 0
            self.known[chunk] = found
            self.size += len(chunk) + 200
        return found


class Units:
    """The units of one text, counted by chunks."""

    def __init__(self, data: np.ndarray, chunks: Chunks):
        raw, self.chunks, self.goes_on = data.tobytes(), [], []
        units, points, letter = [], [0], False
        begin = 0
        for end in chunk_ends(data):
            chunk = raw[begin:end]
            n, length, first, last = chunks.summary(chunk)
            self.chunks.append(chunk)
            self.goes_on.append(letter and first)
            units.append(n - self.goes_on[-1])
            points.append(length)
            letter, begin = last, end
        self.units, self.points = list(accumulate(units)), list(accumulate(points))

    def __len__(self) -> int:
        return self.units[-1] if self.units else 0

    def end_of(self, n: int) -> int:
        """Where the n-th unit ends, in characters."""
        if n >= len(self):
            return self.points[-1]
        k = bisect_left(self.units, n + 1)  # the next unit begins in this chunk
        skip = n - (self.units[k - 1] if k else 0) + self.goes_on[k]
        return self.points[k] + next(islice(_UNIT.finditer(self.chunks[k].translate(_LETTER, _INNER)), skip, None)).start()


def rearrange(text: str, units: Units, digest: str, plain_percent: int, suffix_first_percent: int) -> tuple:
    """n, form, characters of prefix and middle, and the output for one text;
    the hex ``digest`` decides on cuts and form."""
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or draws[2] % 100 >= 100 - plain_percent or any(m in text for m in MARKS):
        return n, "plain", None, None, text
    a, b = (units.end_of(k) for k in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    prefix, middle, suffix = MARKS[0] + text[:a], MARKS[2] + text[a:b], MARKS[1] + text[b:]
    if draws[3] % 100 < suffix_first_percent:
        return n, "spm", a, b - a, suffix + prefix + middle
    return n, "psm", a, b - a, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, keep: list[str], seed: int = SEED, plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """The columns ``keep`` of every document (doc_id, text) with ``n`` units, the
    ``form`` (plain, psm, spm), the characters of prefix and middle, null if
    plain, and the ``output``.

    Cuts and form depend on ``seed`` and doc_id alone; a null doc_id counts as an
    empty one.  Null texts are empty.  Empty texts and texts that hold one of
    ``MARKS`` stay plain.  Repeated rows stay.  New columns take the place of kept
    ones of the same name.
    """
    new = [f.split()[0] for f in NEW.split(", ")]
    keep = [c for c in keep if c.lower() not in new]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = small_batches(docs).select(F.coalesce("text", F.lit("")).alias("_text"), digest.alias("_digest"), *keep)
    kept = rows.drop("_text", "_digest").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = Chunks()
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            found = [rearrange(text.as_py(), Units(data[a:b], chunks), digest, plain_percent, suffix_first_percent)
                     for text, digest, a, b in zip(batch.column(0), batch.column(1).to_pylist(), offsets, offsets[1:])]
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], *(pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 5, types))],
                                             names=[*keep, *new])

    return rows.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), NEW]))


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that was rearranged: of a text that is not plain, every mark
    stands once in the output and ends the part before it."""
    parts = F.split(output, "|".join(MARKS))  # nothing, then the parts in their order
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output)))


def rearranged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How every text of ``documents`` is rearranged, with checksums of the output
    and of the text restored from it."""
    found = fill_in_middle(read_table(spark, tables, "documents"), ["doc_id"])
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(), 256).alias("restored_sha256"))
