"""Mixing sources to target weights.

Every source is to give a share of the mix, but no more than ``max_repeats`` times
what it has; what it cannot give, the others give by their weights.  The mix is
dealt out in blocks of ``BLOCK_WORDS`` words: one after another goes to the source
with the highest quotient of its target and the odd number that follows twice the
blocks it has (Sainte-Lague), so the integer quotas stay as close to the targets as
whole blocks allow.  In the same way a source's blocks are dealt to its shards.

A shard's documents follow one another in an order drawn by ``seed``.  Its quota is
that many blocks in a row, from a block that is also drawn; behind the last document
the first comes again.

Shards come from hashes of the documents, so a source with most of the corpus is
spread over many tasks.  A source of n words has about the square root of
n / ``SHARD_WORDS`` shards: with a corpus both their number, which the Spark driver
sees, and the documents in one of them grow slowly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from heapq import heapify, heapreplace
from itertools import cycle, islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.sources.tables import read_table

BLOCK_WORDS = 32
SHARD_WORDS = 1 << 16
MIX_SHARE = 1.5
MAX_REPEATS = 2
SEED = 1
BROADCAST_ROWS = 200_000
CYCLE = (5, 2, 1)

WORD = r"[^\x20\x09-\x0D]+"

Weights = Callable[[list[str | None]], Sequence[float]]


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: int = MAX_REPEATS) -> np.ndarray:
    """Shares of ``total`` by weight, none above ``max_repeats`` times its size;
    the excess goes to the others by weight, until none is above."""
    most, weights = np.array(sizes, float) * max_repeats, np.array(weights, float)
    out, free = np.zeros(len(most)), np.ones(len(most), bool)
    while free.any() and weights[free].sum() > 0:
        out[free] = weights[free] * max(0.0, total - most[~free].sum()) / weights[free].sum()
        above = free & (out > most)
        if not above.any():
            break
        out[above] = most[above]
        free &= ~above
    return out


def apportion(votes: Sequence[float], seats: int, most: Sequence[int]) -> np.ndarray:
    """Seats by the highest quotients votes / (2 * seats + 1), equal ones to the
    first; none gets more than ``most``, so some seats can stay empty."""
    votes, most = np.array(votes, float), np.where(np.array(votes) > 0, most, 0).astype(np.int64)
    seats = min(int(seats), int(most.sum()))
    if seats <= 0:
        return np.zeros(len(votes), np.int64)
    # Rounding by one divisor gives the highest quotients of some number of seats;
    # the few that are missing or too many are then given or taken one by one.
    given = np.minimum(np.floor(votes * seats / votes.sum() + 0.5).astype(np.int64), most)
    missing = seats - int(given.sum())
    step = 1 if missing > 0 else -1

    def rank(i: int) -> tuple[float, int]:
        """Of the next seat to give, or of the last one given."""
        if not (given[i] < most[i] if step > 0 else given[i] > 0):
            return np.inf, i
        return -step * votes[i] / (2 * int(given[i]) + step), step * i

    queue = [(*rank(i), i) for i in range(len(votes))]
    heapify(queue)
    for _ in range(abs(missing)):
        i = queue[0][2]
        given[i] += step
        heapreplace(queue, (*rank(i), i))
    return given


def _small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Rows of the Spark driver as a table, broadcast if they are few enough."""
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= BROADCAST_ROWS else table


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: Weights, share: float = MIX_SHARE, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """What a mix of ``share`` times all words takes of every document (doc_id,
    source, ``size`` in words, any others): ``taken`` words, repeats counted, and
    the ``spans`` of words it takes, as start and end; with ``source_size`` and the
    source's ``target``.

    weights: gives the weight of every source, for a list by code point with null
    last.  Null and empty sources are sources like any other, documents without
    words are in no span, repeated rows are documents of their own, and the same
    rows always give the same mix.  New columns take the place of those of the same
    name.  ``docs`` is read three times.
    """
    new = ["source_size", "target", "taken", "spans"]
    keep = [c for c in docs.columns if c.lower() not in new]
    docs = docs.select(*keep)
    sizes = docs.groupBy("source").agg(F.sum("size").alias("n")).orderBy(F.col("source").asc_nulls_last()).collect()
    if not sizes:
        return docs.withColumns({"source_size": F.lit(0).cast("long"), "target": F.lit(0.0), "taken": F.lit(0).cast("long"),
                                 "spans": F.lit(None).cast("array<struct<start:bigint,end:bigint>>")})
    names, n = [r.source for r in sizes], [r.n for r in sizes]
    wanted = targets(n, weights(names), share * sum(n), max_repeats)
    blocks = apportion(wanted, round(wanted.sum() / BLOCK_WORDS), [max_repeats * x // BLOCK_WORDS for x in n])

    shards = [int(np.ceil(np.sqrt(x / SHARD_WORDS))) or 1 for x in n]
    sources = _small_table(docs.sparkSession, [(name, x, float(t), k) for name, x, t, k in zip(names, n, wanted, shards)],
                           "_source string, source_size long, target double, _shards int")
    order = F.xxhash64(F.lit(seed), "doc_id")
    spread = (docs.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_order", order)
              .withColumn("_shard", F.pmod(F.xxhash64("_order"), "_shards").cast("int")))
    held: dict[str | None, list] = {name: [] for name in names}
    for r in spread.groupBy("_source", "_shard").agg(F.sum("size").alias("n")).orderBy("_source", "_shard").collect():
        held[r._source].append((r._shard, r.n))
    rng = np.random.Generator(np.random.PCG64(seed))
    quotas = []
    for name, seats in zip(names, blocks):
        own = [x for _, x in held[name]]
        for (shard, x), q in zip(held[name], apportion(own, seats, [max_repeats * x // BLOCK_WORDS for x in own])):
            first = int(rng.integers(0, max(1, x // BLOCK_WORDS))) * BLOCK_WORDS
            quotas.append((name, shard, x, first, first + int(q) * BLOCK_WORDS))
    quota = _small_table(docs.sparkSession, quotas, "_s string, _k int, _words long, _from long, _to long")

    line = Window.partitionBy("_source", "_shard").orderBy("_order", "doc_id", "size", *(c for c in ("text",) if c in keep))
    placed = (spread.withColumn("_end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .join(quota, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_shard") == F.col("_k"))))
    begin = F.col("_end") - F.col("size")

    def span(turn) -> Column:
        """Of the document's words, those taken where it comes for the turn-th time."""
        at = begin + turn * F.col("_words")
        return F.struct(F.greatest(F.col("_from") - at, F.lit(0)).alias("start"), F.least(F.col("_to") - at, F.col("size")).alias("end"))

    spans = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats)), span), lambda s: s.start < s.end)
    return (placed.withColumn("spans", spans)
            .withColumn("taken", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start))
            .select(*keep, *new))


def taken_texts(mixed: DataFrame) -> DataFrame:
    """The texts of the mix: a row for every span, its text with the white space
    before every word.  ``mixed``: what ``mix_sources`` returned, with ``text``."""
    words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), 0)
    return (mixed.withColumn("_span", F.explode("spans")).withColumn("text", F.array_join(
        F.slice(words, (F.col("_span.start") + 1).cast("int"), (F.col("_span.end") - F.col("_span.start")).cast("int")), "")).drop("_span", "spans"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What a mix takes of every document of ``documents``; the weights of the
    sources repeat ``CYCLE``.  Texts are read once, for their number of words."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", word_count().alias("size")).checkpoint()
    mixed = mix_sources(docs, lambda sources: list(islice(cycle(CYCLE), len(sources))))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
