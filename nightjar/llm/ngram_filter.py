"""Scoring texts with an n-gram model kept in a Bloom filter.

Counts are quantised by their logarithm, four levels to a doubling and counts below
8 exactly.  An n-gram of level q is entered q times, once for each level up to its own
(Talbot and Osborne, "Smoothed Bloom filter language models", 2007).  Probing level
after level until one is missing gives the count back; a chance hit can only make it
one level too high, as a rule.

The filter is split into slices by the n-grams' leading bits.  All words and word
pairs are entered, and every slice is as large as its entries need for the error
rate ``FALSE_HITS``.  The number of slices grows with the texts, not their size, and
no worker needs more than one at a time: the n-grams of the texts, each once per
block of texts, go to their slices and the levels found there go back.

A word's chance mixes that after the word before with that of the word alone.  The
share of pairs seen once estimates how often a new text brings an unseen pair (Good
and Turing); so much weight goes to the single word.  A pair counts with the least and
the word before it with the most that their levels stand for, so apart from chance hits
the chances after a word never sum to more than 1.  They sum to 1 where counts are
below 8, and a token's chance is at most 1.25 x 1.25 times too small elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.words import Words, mix, words_of
from nightjar.session import new_run_dir
from nightjar.sources.tables import read_table

PROBES = 3
FALSE_HITS = 0.01
MAX_LEVEL = 160
FREQUENT_WORDS = 1_000_000
PART_WORDS = 1 << 22
_BLOCK_BYTES = 8 << 20
_FLUSH_WORDS = 3_000_000
END = np.uint64(0x0E5D0F7E87A11E2D)
_PAIR, _LEVEL, _PROBE = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB), np.uint64(0x8EBC6AF09C88C6E3)


def tokens(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end behind each text, and the offset of every
    text."""
    bounds = part.bounds()
    return np.insert(part.hash, bounds[1:], END), bounds + np.arange(len(bounds))


def pairs(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of every token with the one before it; texts begin behind an end."""
    before = np.roll(words, 1)
    before[offsets[:-1]] = END
    return mix(before * _PAIR + words)


def _counted(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate(found), return_counts=True)


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers: all their first bytes, then all their second bytes, ..."""
    planes = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(raw: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(raw[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(raw[8:], n * width, "zstd", asbytes=True), np.uint8)
    return planes.reshape(width, n).T.copy().view(kind).ravel()


class Filter:
    """One bit array of ``parts`` equal slices; an n-gram's slice is its remainder."""

    def __init__(self, bits: np.ndarray, parts: int = 1):
        self.bits, self.parts = bits, parts

    @staticmethod
    def level(counts: np.ndarray) -> np.ndarray:
        """The level of every count, 1 for 1."""
        shift = np.maximum(np.log2(counts).astype(np.int64) - 2, 0)
        return 4 * shift + (counts.astype(np.int64) >> shift)

    @staticmethod
    def least(level: np.ndarray) -> np.ndarray:
        """The smallest count of every level, 0 for level 0."""
        shift = np.maximum(level // 4 - 1, 0)
        return (level - 4 * shift) << shift

    @staticmethod
    def most(level: np.ndarray) -> np.ndarray:
        """The greatest count of every level, 0 for level 0."""
        return Filter.least(level + 1) - 1

    @staticmethod
    def size_for(counts: np.ndarray) -> int:
        """Bytes that keep chance hits at ``FALSE_HITS`` for n-grams with these counts."""
        entries = int(Filter.level(counts).sum())
        return 8 + int(entries * PROBES / -np.log(1 - FALSE_HITS ** (1 / PROBES)) / 8)

    @staticmethod
    def places(grams: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
        """Places in a slice of ``bits`` bits, one for each probe."""
        seed = mix(grams + np.array([level], np.uint64) * _LEVEL)
        for _ in range(PROBES):
            seed = mix(seed + _PROBE)
            yield (seed % np.uint64(bits)).astype(np.int64)

    @classmethod
    def slice_of(cls, grams: np.ndarray, counts: np.ndarray, size: int) -> bytes:
        """The slice of ``size`` bytes for n-grams with these counts."""
        flags = np.zeros(size * 8, np.uint8)
        levels = cls.level(counts)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for place in cls.places(grams[levels >= level], level, size * 8):
                flags[place] = 1
        return np.packbits(flags, bitorder="little").tobytes()

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """Estimated counts: the least of the highest level held, 0 for none."""
        return self.least(self.levels(grams))

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The highest level held of every n-gram, 0 for none."""
        size = len(self.bits) * 8 // self.parts
        base = (grams % np.uint64(self.parts)).astype(np.int64) * size
        held, level = np.arange(len(grams)), np.zeros(len(grams), np.int64)
        for step in range(1, MAX_LEVEL):
            hit = np.ones(len(held), bool)
            for place in self.places(grams[held], step, size):
                at = base[held] + place
                hit &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            held = held[hit]
            if not len(held):
                break
            level[held] = step
        return level


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``n`` of all tokens of the column text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for part in words_of(batch.column(0), lower=True):
                held.append(tokens(part)[0])
                if sum(map(len, held)) > _FLUSH_WORDS:
                    yield _table(*_counted(held))
                    held = []
        if held:
            yield _table(*_counted(held))

    def _table(words: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _grams(kinds: bytes, place: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different words and pairs of a block in order, and the place there of
    every token's word, then of every token's pair."""
    words = _unpacked(kinds, np.uint64)[_unpacked(place, np.uint32)]
    return np.unique(np.concatenate([words, pairs(words, np.concatenate([[0], np.cumsum(sizes)]))]), return_inverse=True)


def filter_levels(blocks: DataFrame, parts: int) -> DataFrame:
    """``levels`` of the n-grams of every block in the slice ``part`` of the filter,
    and in one row of each slice how many n-grams were ``once`` in training.

    ``blocks`` has the columns block, kinds, place, sizes (tokens per text) and
    learnt (whether a text is for training); ``parts`` is a power of two.
    """
    edges = np.arange(1, parts, dtype=np.uint64) << np.uint64(65 - parts.bit_length())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, kinds, place, sizes, learnt in zip(*(c.to_pylist() for c in batch.columns)):
                grams, at = _grams(kinds, place, sizes)
                n = np.bincount(at, np.tile(np.repeat(learnt, sizes), 2), len(grams)).astype(np.uint32)
                ends = [0, *np.searchsorted(grams, edges), len(grams)]
                held = [k for k in range(parts) if ends[k] < ends[k + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(held), pa.int64()), pa.array(held, pa.int64()),
                     pa.array([_packed(np.diff(grams[ends[k]:ends[k + 1]], prepend=np.uint64(0))) for k in held], pa.binary()),
                     pa.array([_packed(n[ends[k]:ends[k + 1]]) for k in held], pa.binary())],
                    names=["block", "part", "grams", "counts"])

    def answer(rows: pa.Table) -> pa.Table:
        asked = [np.cumsum(_unpacked(x, np.uint64)) for x in rows.column("grams").to_pylist()]
        grams, at = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.bincount(at, np.concatenate([_unpacked(x, np.uint32) for x in rows.column("counts").to_pylist()]), len(grams))
        seen = counts > 0
        bits = Filter.slice_of(grams[seen], counts[seen], Filter.size_for(counts[seen]))
        levels = Filter(np.frombuffer(bits, np.uint8)).levels(grams).astype(np.uint8)[at]
        ends = np.cumsum([0, *map(len, asked)])
        once = np.zeros(len(asked), np.int64)
        once[0] = (counts == 1).sum()
        return pa.table({"block": rows.column("block"), "part": rows.column("part"), "once": once,
                         "levels": pa.array([_packed(levels[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())})

    return (blocks.select("block", "kinds", "place", "sizes", "learnt").mapInArrow(ask, "block long, part long, grams binary, counts binary")
            .groupBy("part").applyInArrow(answer, "block long, part long, once long, levels binary"))


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words and their counts, at most ``FREQUENT_WORDS``: all
    whose count reaches a power of two that few enough reach."""
    sizes = {r.level: r.n for r in counts.groupBy(F.floor(F.log2("n")).alias("level")).agg(F.count("*").alias("n")).collect()}
    level = max(sizes, default=0) + 1
    room = FREQUENT_WORDS
    while level > 0 and (room := room - sizes.get(level - 1, 0)) >= 0:
        level -= 1
    rows = counts.filter(F.col("n") >= 2 ** level).toArrow()
    words = rows.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], rows.column("n").to_numpy()[order]


def score_documents(docs: DataFrame, training: Column, keep: list[str]) -> DataFrame:
    """Scores every text by what those with ``training`` true hold.

    Returns the columns ``keep``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by single words with one
    added to every count) and ``score`` (by word pairs and words in the filter).
    Null texts hold their end only; without training texts every word is unknown.
    """
    counts = word_counts(docs.filter(training)).checkpoint()
    total, different, once = (x or 0 for x in counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).first())
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(counts))
    mass = total + different + 1

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n = frequent.value
        logs = np.log10(np.append(n, 0) + 1.0)
        for batch in batches:
            for part in words_of(batch.column(0), lower=True, block_bytes=_BLOCK_BYTES):
                own, offsets = tokens(part)
                kinds, place, times = np.unique(own, return_inverse=True, return_counts=True)
                order = np.argsort(-times)  # small numbers for frequent words
                at = np.minimum(np.searchsorted(words, kinds), max(len(words) - 1, 0))
                at = np.where(words[at] == kinds, at, -1) if len(words) else np.full(len(kinds), -1)
                known = (at >= 0)[place]
                sums = [np.add.reduceat(x.astype(float), offsets[:-1]) for x in (known, logs[at][place] * known)]
                rare = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(~known)])[offsets].astype(np.int32), own[~known].view(np.int64))
                texts = batch.slice(part.first, part.last - part.first)
                rows = pa.StructArray.from_arrays([*texts.columns[2:], *map(pa.array, sums), rare], names=[*keep, "_known", "_base", "_rare"])
                columns = [pa.array(np.diff(offsets)), texts.column(1), rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_packed(kinds[order])], pa.binary()), pa.array([_packed(np.argsort(order).astype(np.uint32)[place])], pa.binary()),
                     *(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), c) for c in columns)],
                    names=["kinds", "place", "sizes", "learnt", "rows"])

    rows = docs.select(F.col("text").alias("_text"), F.coalesce(training, F.lit(False)).alias("_learnt"), *keep)
    kept = [f"`{f.name}`: {f.dataType.simpleString()}" for f in rows.schema[2:]]
    held = ", ".join([*kept, "_known: double, _base: double, _rare: array<bigint>"])
    folder = new_run_dir(docs.sparkSession, "ngrams")
    (rows.mapInArrow(index, f"kinds binary, place binary, sizes array<bigint>, learnt array<boolean>, rows array<struct<{held}>>")
     .withColumn("block", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder))
    blocks = docs.sparkSession.read.parquet(folder)
    n_tokens = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    levels = filter_levels(blocks, 1 << max(4, (n_tokens // PART_WORDS).bit_length())).checkpoint()
    seen_once = levels.agg(F.sum("once")).first()[0] or 0
    weight = 1 - (seen_once - once + 1) / (total + 2)

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        sizes = np.array(block.column("sizes")[0].as_py())
        grams, at = _grams(block.column("kinds")[0].as_py(), block.column("place")[0].as_py(), sizes)
        level = np.concatenate([_unpacked(x, np.uint8) for x in found.sort_by("part").column("levels").to_pylist()])
        single, double = np.split(level.astype(np.int64)[at], 2)
        starts = np.cumsum(sizes) - sizes
        before = np.roll(single, 1)
        before[starts] = single[-1]
        alone = (Filter.least(single) + 1) / mass
        double = np.minimum(double, np.minimum(single, before))  # a pair is no more frequent than its words
        chance = np.where(before > 0, weight * Filter.least(double) / np.maximum(Filter.most(before), 1) + (1 - weight) * alone, alone)
        columns = block.column("rows").combine_chunks().flatten().flatten()
        return pa.table([*columns, pa.array(sizes.astype(float)), pa.array(np.add.reduceat(np.log10(chance), starts))],
                        names=[*keep, "_known", "_base", "_rare", "_n", "score"])

    scored = (blocks.select("block", "kinds", "place", "sizes", "rows").groupBy("block").cogroup(levels.select("block", "part", "levels").groupBy("block"))
              .applyInArrow(score, f"{held}, _n: double, score: double").withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    rare = (scored.select("_row", F.explode("_rare").alias("word")).join(counts, "word")
            .groupBy("_row").agg(F.sum(F.log10(F.col("n") + 1)).alias("_more"), F.count("*").alias("_found")))
    return scored.drop("_rare").join(rare, "_row", "left").select(
        *keep, F.col("_n").cast("long").alias("n_tokens"), (F.col("_known") + F.coalesce("_found", F.lit(0))).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("_base") + F.coalesce("_more", F.lit(0.0)) - F.col("_n") * F.log10(F.lit(float(mass)))).alias("base_score"), "score")


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every text of ``documents`` is; a seventh of them, marked
    ``held_out``, is not learnt from."""
    docs = read_table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_documents(docs, ~held_out, ["doc_id"]).withColumn("held_out", held_out)
