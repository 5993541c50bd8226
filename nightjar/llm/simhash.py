"""Near-duplicate documents by SimHash and a self-join of binary tries.

A fingerprint has 64 bits, each the majority vote of that bit over the XXH64
hashes of the text's word shingles.  Equal fingerprints are one entry, so
copies cost nothing.  Two entries within ``max_bits`` differing bits share at
least one of ``max_bits + 1`` equal parts of the bits; so the entries are put
into that many tries, each beginning with another part, and only pairs below
the same node at the end of that part need a look.

A pair of trie nodes is one group of rows.  Where it holds more than
``node_rows`` entries it is split into the pairs of its children four bits
further down, and pairs whose paths already differ in too many bits are
dropped.  The rest is walked inside a task: all node pairs of a level at once,
adding up differing bits and pruning beyond the budget.

At most 128 different 64-bit values lie pairwise within three bits, and a task
returns a spanning forest instead of all links, so a large group of near copies
doesn't grow with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.words import small_batches
from nightjar.operators.graph import connected_components
from nightjar.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
NODE_ROWS = 20_000
SPLIT_BITS = 4
_NODE = ["trie", "depth", "low", "mask"]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: A-Z lower-cased, words split at blanks, shingles
    joined by one blank and hashed by XXH64 with seed 42.  A text with fewer
    words is one shingle; one without words (or null) has fingerprint 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:i + n] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), ">u8", n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        votes += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, np.uint32)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def with_fingerprint(docs: DataFrame, keep: list[str], shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` of every document and its ``simhash`` as a long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(0)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(bits.view(np.int64))], names=[*keep, "simhash"])

    rows = small_batches(docs).select(F.col("text").alias("_text"), *keep)
    return rows.mapInArrow(run, rows.drop("_text").withColumn("simhash", F.lit(0).cast("long")).schema)


def _top(key: Column, bits: int | Column) -> Column:
    """The leading bits of a 64-bit key."""
    return F.call_function("shiftrightunsigned", key, (F.lit(64) - bits).cast("int"))


def _split(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Rows of node pairs, dealt to the pairs of their children."""
    masks = F.array(*(F.lit(m).cast("long") for m in range(1 << SPLIT_BITS) if m.bit_count() <= max_bits))
    own = _top(F.col("key"), F.col("depth"))
    return (nodes.withColumn("_m", F.explode(masks))
            .withColumn("mask", F.shiftleft("mask", SPLIT_BITS).bitwiseOR(F.col("_m")))
            .filter(F.bit_count("mask") <= max_bits)
            .withColumn("depth", F.col("depth") + SPLIT_BITS)
            .withColumn("low", F.least(own, own.bitwiseXOR(F.col("mask"))))
            .select(*_NODE, "key"))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links (a, b) that connect all different values of ``prints.simhash``
    within ``max_bits`` differing bits: a spanning forest of every task's part."""
    part = 64 // (max_bits + 1)
    tries = F.explode(F.array(*(F.struct(
        F.lit(i).alias("trie"),
        F.shiftleft("simhash", i * part).bitwiseOR(F.shiftrightunsigned("simhash", 64 - i * part) if i else F.lit(0).cast("long")).alias("key"))
        for i in range(max_bits + 1))))
    nodes = (prints.select(tries.alias("_t")).select("_t.*").withColumn("depth", F.lit(part))
             .withColumn("mask", F.lit(0).cast("long")).withColumn("low", _top(F.col("key"), part))
             .select(*_NODE, "key"))
    done = []
    while True:
        sizes = nodes.groupBy(*_NODE).agg(F.count("*").alias("_n")).filter("_n > 1")
        large = sizes.filter((F.col("_n") > node_rows) & (F.col("depth") + SPLIT_BITS < 64)).drop("_n").checkpoint()
        if large.isEmpty():
            break
        done.append(nodes.join(large, _NODE, "left_anti"))
        nodes = _split(nodes.join(large, _NODE), max_bits).checkpoint()
    for other in done:
        nodes = nodes.union(other)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 5), np.int64)
        for batch in batches:
            rows = np.column_stack([np.asarray(c).astype(np.int64) for c in batch.columns])
            held = np.concatenate([held, rows])
            last = np.flatnonzero((held[:, :4] != held[-1, :4]).any(1)) if len(held) else []
            cut = int(last[-1]) + 1 if len(last) else 0
            yield _links(held[:cut], part, max_bits)
            held = held[cut:]
        yield _links(held, part, max_bits)

    return (nodes.repartition(*_NODE).sortWithinPartitions(*_NODE)
            .mapInArrow(run, "a long, b long"))


def _links(rows: np.ndarray, part: int, max_bits: int) -> pa.RecordBatch:
    """Spanning forest over the entries of complete node pairs (trie, depth,
    low, mask, key), as the unrotated values."""
    keys, depth = rows[:, 4].view(np.uint64) if len(rows) else np.zeros(0, np.uint64), rows[:, 1]
    upper = (keys >> (64 - depth).astype(np.uint64)).astype(np.int64) != rows[:, 2]
    group = np.concatenate([[0], np.cumsum((rows[1:, :4] != rows[:-1, :4]).any(1))]).astype(np.int64)[:len(rows)]
    order = np.lexsort((keys, upper, group))
    keys, upper, group = keys[order], upper[order], group[order]
    side = 2 * group + upper
    begin = np.flatnonzero(np.diff(side, prepend=-1))
    end, first = np.append(begin[1:], len(keys)), rows[order][begin]
    mirrored = first[:, 3] != 0
    lower = np.flatnonzero(~mirrored)
    pairs = np.flatnonzero(mirrored[:-1] & (group[begin[:-1]] == group[begin[1:]])) if len(begin) > 1 else lower[:0]
    left, right = np.concatenate([lower, pairs]), np.concatenate([lower, pairs + 1])
    a, b = _walk(keys, (begin[left], end[left], begin[right], end[right]), first[left, 1], max_bits)
    root = np.arange(len(keys))
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for x in (a, b, root[a], root[b]):
            np.minimum.at(new, x, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    hung = np.flatnonzero(root != np.arange(len(keys)))
    turn = (rows[order][:, 0] * part).astype(np.uint64)
    plain = (keys >> turn) | np.where(turn > 0, keys << (np.uint64(64) - np.maximum(turn, 1)), 0)
    return pa.RecordBatch.from_arrays([pa.array(plain[hung].view(np.int64)), pa.array(plain[root[hung]].view(np.int64))], names=["a", "b"])


def _walk(keys: np.ndarray, pairs: tuple[np.ndarray, ...], depth: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in ``keys`` (sorted within every node) within the bit
    budget.  A node is a range of positions; all pairs of nodes go down
    together, one bit a step, with the bits in which their paths differ."""
    a0, a1, b0, b1 = pairs
    apart = np.bitwise_count((keys[a0] ^ keys[b0]) >> (64 - depth).astype(np.uint64)).astype(np.int64) if len(a0) else depth
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(a0):
        same = a0 == b0
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        hit = single & ~same
        hit[hit] = np.bitwise_count(keys[a0[hit]] ^ keys[b0[hit]]) <= max_bits
        found.append((a0[hit], b0[hit]))
        a0, a1, b0, b1, depth, apart, same = (x[~single] for x in (a0, a1, b0, b1, depth, apart, same))
        am, bm = _middle(keys, a0, a1, depth), _middle(keys, b0, b1, depth)
        steps = [(a0, am, b0, bm, apart, am > a0), (am, a1, bm, b1, apart, am < a1),
                 (a0, am, bm, b1, apart + 1, am > a0), (am, a1, b0, bm, apart + 1, ~same)]
        kept = [(x[0], x[1], x[2], x[3], depth + 1, x[4], x[5] & (x[0] < x[1]) & (x[2] < x[3]) & (x[4] <= max_bits)) for x in steps]
        a0, a1, b0, b1, depth, apart = (np.concatenate([x[i][x[6]] for x in kept]) for i in range(6))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def _middle(keys: np.ndarray, low: np.ndarray, high: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """First position of every range whose key has the bit at ``depth`` set."""
    shift = (63 - depth).astype(np.uint64)
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        mid = (low + high) // 2
        one = ((keys[np.minimum(mid, len(keys) - 1)] >> shift) & np.uint64(1)).astype(bool)
        high = np.where(open_ & one, mid, high)
        low = np.where(open_ & ~one, mid + 1, low)
    return low


def near_duplicate_groups(docs: DataFrame, keep: list[str], shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """The columns ``keep`` of every document, its ``simhash`` and ``group``,
    the smallest fingerprint it is linked to directly or through others.

    Every row of ``docs`` (doc_id, text, any others) gives one row.  Null texts
    and texts without words have fingerprint 0 and link like any other.
    """
    prints = with_fingerprint(docs, keep, shingle_words).checkpoint()
    groups = connected_components(near_links(prints.select("simhash").distinct(), max_bits))
    return (prints.join(groups.select(F.col("id").alias("simhash"), F.col("component").alias("group")), "simhash", "left")
            .select(*keep, "simhash", F.coalesce("group", "simhash").alias("group")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest
    doc_id (one without an id only if none has one); of repeated rows, one.  All
    columns stay as they are."""
    names = docs.columns
    docs = docs.toDF(*(c if c in ("doc_id", "text") else f"_{i}" for i, c in enumerate(names)))
    # two hashes, so that no two of all rows share them
    marked = docs.withColumn("_row", F.struct(F.xxhash64(*docs.columns).alias("a"), F.xxhash64(F.lit(1), *docs.columns).alias("b")))
    groups = near_duplicate_groups(marked, ["doc_id", "_row"], shingle_words, max_bits)
    kept = (groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("_k"))
            .select("_k._row"))
    return marked.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row").toDF(*names)


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and component of every document of ``documents``; the
    component's id is its smallest doc_id."""
    groups = near_duplicate_groups(read_table(spark, tables, "documents"), ["doc_id"])
    # stored first, so that Spark can split the join below where a group is large
    smallest = groups.groupBy("group").agg(F.min("doc_id").alias("component_id")).checkpoint()
    return (groups.join(smallest, "group")
            .select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"))
