"""Passages that repeat across documents, removed word for word.

Seed and extend.  Of all runs of ``SEED_WORDS`` words in a window of
``window`` words, the one with the smallest hash is its anchor (winnowing,
Schleimer and others, 2003), so equal windows have equal anchors, wherever they
stand.  The consecutive windows with one anchor form a stretch of text around it.

Documents meet at equal anchors, in two steps.  First the anchor is extended both
ways over the whole stretch: where a smaller document has the same stretch, all its
windows are repeats.  This settles whole copies, and one document is left to speak
for each different stretch.  Only where different stretches share an anchor are
their windows compared one by one.  Both steps ask for the smallest doc_id per key,
so a passage in a third of all documents is one number, not a list of pairs.

Hashes have 64 bits, and two of them make a key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.words import Words, mix, powers, words_of
from nightjar.session import new_run_dir
from nightjar.sources.tables import read_table

WINDOW_WORDS = 50
SEED_WORDS = 12
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` as a table below the shared folder: it is read more than once, and
    Parquet takes half the room of a checkpoint."""
    path = new_run_dir(df.sparkSession, "passages")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


class Runs:
    """Hashes of runs of words by running sums: any run in constant time."""

    def __init__(self, words: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(_BASE, len(words)), dtype=np.uint64)])
        self.back = powers(_INVERSE, len(words) + 1)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def stretches(part: Words, runs: Runs, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Of every text with a window: text, anchor hash, place of the anchor, and
    the first and last window (starts) that it stands for."""
    bounds = part.bounds()
    n = len(part.hash) - window + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    starts = np.arange(n)
    inside = bounds[part.text[:n] + 1] - starts >= window
    seeds = np.arange(len(part.hash) - seed + 1)
    hashes = runs.hash(seeds, seeds + seed)
    best, place = hashes[:n].copy(), starts.copy()
    for step in range(1, window - seed + 1):
        other = hashes[step:step + n]
        less = other < best
        best[less], place[less] = other[less], starts[less] + step
    new = inside.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
    first = starts[new]
    ends = inside.copy()
    ends[:-1] &= (place[1:] != place[:-1]) | ~inside[1:]
    return part.text[first], best[first], place[first], first, starts[ends]


def repeated_runs(rows: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """``row`` and ``runs`` (first window and number of windows) of everything in
    rows (row, doc_id, text) that also starts in a smaller document."""
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words_of(batch.column(0)):
                runs, bounds = Runs(part.hash), part.bounds()
                text, anchor, place, first, last = stretches(part, runs, window, seed)
                whole = mix(runs.hash(first, last + window) + (place - first).astype(np.uint64))
                own = pa.array(part.first + text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(own), batch.column(2).take(own), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)),
                     pa.array((first - bounds[text]).astype(np.int32)), pa.array((last - first + 1).astype(np.int32))],
                    names=["row", "doc_id", "anchor", "whole", "first", "n"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words_of(batch.column(0)):
                runs, bounds = Runs(part.hash), part.bounds()
                found = [(part.first + i, bounds[i] + s["first"], s["n"], s["anchor"])
                         for i, own in enumerate(batch.column(3)[part.first:part.last].to_pylist()) for s in own]
                text, first, n, anchor = np.array(found, np.int64).reshape(-1, 4).T
                start = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                text = np.repeat(text, n)
                own = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(own), batch.column(2).take(own), pa.array(np.repeat(anchor, n)),
                     pa.array(runs.hash(start, start + window).view(np.int64)), pa.array((start - bounds[text - part.first]).astype(np.int32))],
                    names=["row", "doc_id", "anchor", "hash", "first"])

    found = _stored(rows.select("text", "row", "doc_id").filter("doc_id is not null").mapInArrow(
        seeds, "row long, doc_id long, anchor long, whole long, first int, n int"))
    kinds = found.groupBy("anchor", "whole").agg(F.min("doc_id").alias("smallest"))
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("anchor", F.lit(True).alias("mixed"))
    known = found.join(kinds.join(mixed, "anchor", "left"), ["anchor", "whole"])
    marked = _stored(known.filter("doc_id > smallest or mixed").select("row", "anchor", "first", "n", (F.col("doc_id") > F.col("smallest")).alias("settled")))

    unclear = marked.filter("not settled").groupBy("row").agg(F.collect_list(F.struct("anchor", "first", "n")).alias("at"))
    windows = _stored(rows.join(unclear, "row").select("text", "row", "doc_id", "at")
                      .mapInArrow(extend, "row long, doc_id long, anchor long, hash long, first int"))
    smallest = (windows.groupBy("anchor", "hash").agg(F.min("doc_id").alias("smallest"), F.max("doc_id").alias("greatest"))
                .filter("smallest < greatest").drop("greatest"))
    single = windows.join(smallest, ["anchor", "hash"]).filter("doc_id > smallest").select("row", "first", F.lit(1).alias("n"))
    return (marked.filter("settled").select("row", "first", "n").union(single)
            .groupBy("row").agg(F.collect_set(F.struct("first", "n")).alias("runs")))


def drop_repeated_passages(docs: DataFrame, keep: list[str], window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """Documents (doc_id, text) without the words of passages that a document
    with a smaller doc_id has as well.

    A passage is ``window`` or more consecutive words, compared as they are.  What
    repeats is judged on the whole input, not on what is left of it.  Returns the
    columns ``keep``, ``n_words``, ``n_removed`` and ``kept``, the words left joined
    by one blank.  Null texts have no words; documents without an id stay whole and
    take nothing from others; rows with one doc_id take nothing from each other.
    """
    # rows equal in id and text are one text; other columns may differ
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    texts = rows.select(F.col("_row").alias("row"), "doc_id", "text").filter("text is not null")
    runs = repeated_runs(texts, window, seed).withColumnsRenamed({"row": "_row", "runs": "_runs"})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for text, own in zip(batch.column(0), batch.column(1)):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                edges = np.zeros(len(words) + 1, np.int64)
                for run in own.as_py() or ():
                    edges[run["first"]] += 1
                    edges[run["first"] + run["n"] + window - 1] -= 1
                free = np.cumsum(edges[:-1]) == 0
                kept.append(b" ".join(compress(words, free.tolist())).decode("utf-8", "surrogatepass"))
                sizes.append(len(words))
                removed.append(len(words) - int(free.sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             names=[*keep, "n_words", "n_removed", "kept"])

    joined = rows.select(F.col("text").alias("_text"), "_row", *keep).join(runs, "_row", "left").select("_text", "_runs", *keep)
    out = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema[2:]), "n_words long, n_removed long, kept string"])
    return joined.mapInArrow(cut, out)


def deduplicated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words each text of ``documents`` has and loses, and a checksum of
    those it keeps."""
    found = drop_repeated_passages(read_table(spark, tables, "documents"), ["doc_id"])
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
