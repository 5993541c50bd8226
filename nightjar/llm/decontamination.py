"""Finding test items of a benchmark in training documents.

The items are indexed by word: a posting list holds, in order of items, how much
the word adds to an item's BM25 score, cut into blocks with each block's
greatest addition.  Every passage of every document is a query.  Block-max WAND
(Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011)
finds all items that reach a share ``threshold`` of their score against
themselves: a passage whose words' greatest additions together stay below is
left at once, and so is every block that cannot reach it.

A candidate counts if the document holds enough of the item's question and of
its answer, measured in runs of consecutive words around the passage.  An item
without a marked answer (its last line) is halved.  An item too short for such runs
must stand there whole, word by word; one word alone has no answer and is no item.

Passages are as long as the items asked for: items of up to ``PASSAGE_WORDS`` words
have an index of their own, those of up to twice as many the next, and so on.

The index holds the benchmark only, not the corpus; ``MAX_INDEX_WORDS`` words go
into one index, and more items are searched in further passes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.words import small_batches, words_of
from nightjar.sources.tables import read_table

K1, B = 1.2, 0.75
PASSAGE_WORDS = 64
THRESHOLD = 0.6
OVERLAP = 0.6
RUN_WORDS = 5
BLOCK_ITEMS = 16
WIDE_BLOCKS = 64
MAX_INDEX_WORDS = 5_000_000

FOUND = "item_id long, passage int, bm25 double, question_overlap double, answer_overlap double"


class Postings:
    """Items of one word in order, their additions, and by block the last item
    and the greatest addition."""

    __slots__ = ("items", "adds", "last", "most", "top")

    def __init__(self, items: list[int], adds: list[float], block: int):
        self.items, self.adds = items, adds
        self.last = [items[min(i + block, len(items)) - 1] for i in range(0, len(items), block)]
        self.most = [max(adds[i:i + block]) for i in range(0, len(items), block)]
        self.top = max(self.most)


def _length_class(words: int) -> int:
    """How often ``PASSAGE_WORDS`` must be doubled to hold so many words."""
    return max(0, (words - 1) // PASSAGE_WORDS).bit_length()


class Index:
    """Inverted index of the items (id, text); additions are shares of the
    item's own score, so one threshold holds for items of any length."""

    def __init__(self, items: list[tuple[int, str]], block: int = BLOCK_ITEMS):
        self.ids, texts = [i for i, _ in items], [t for _, t in items]
        self.words: list[np.ndarray] = []
        self.breaks: list[int] = []
        for part in words_of(pa.array(texts, pa.string()), lower=True):
            bounds = part.bounds()
            lines = np.flatnonzero(part.data == 10)
            for a, b in zip(bounds, bounds[1:]):
                self.words.append(part.hash[a:b])
                line = lines[(lines > part.start[a]) & (lines < part.start[b - 1])] if b > a else lines[:0]
                at = int(np.searchsorted(part.start[a:b], line[-1])) if len(line) else 0
                self.breaks.append(at if min(at, b - a - at) >= RUN_WORDS else (b - a) // 2)
        self.strip = PASSAGE_WORDS << _length_class(max(map(len, self.words), default=0))
        counts = [Counter(w.tolist()) for w in self.words]
        held = Counter(w for c in counts for w in c)
        mean = sum(map(len, self.words)) / max(len(items), 1)
        lists: dict[int, tuple[list[int], list[float]]] = defaultdict(lambda: ([], []))
        for i, c in enumerate(counts):
            norm = K1 * (1 - B + B * len(self.words[i]) / max(mean, 1))
            adds = {w: np.log(1 + (len(items) - held[w] + 0.5) / (held[w] + 0.5)) * n * (K1 + 1) / (n + norm) for w, n in c.items()}
            own = sum(adds.values())
            for w, add in adds.items():
                lists[w][0].append(i)
                lists[w][1].append(float(add / own))
        self.lists = {w: Postings(*x, block) for w, x in lists.items()}
        self.vocabulary = np.array(sorted(self.lists), np.uint64)
        # the greatest addition of every word in each of a few large blocks of items
        wide = -(-len(items) // WIDE_BLOCKS) or 1
        self.tops = np.zeros((len(self.vocabulary), -(-len(items) // wide)), np.float32)
        for row, w in enumerate(self.vocabulary.tolist()):
            np.maximum.at(self.tops[row], np.array(lists[w][0]) // wide, lists[w][1])

    def search(self, words: list[int], threshold: float) -> list[tuple[int, float]]:
        """All items with at least ``threshold``, by block-max WAND."""
        cursors = [[0, self.lists[w]] for w in words]
        found = []
        while True:
            cursors = [c for c in cursors if c[0] < len(c[1].items)]
            cursors.sort(key=lambda c: c[1].items[c[0]])
            bound, pivot = 0.0, -1
            for k, (_, p) in enumerate(cursors):
                bound += p.top
                if bound >= threshold:
                    pivot = k
                    break
            if pivot < 0:
                return found
            item = cursors[pivot][1].items[cursors[pivot][0]]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][1].items[cursors[pivot + 1][0]] == item:
                pivot += 1
            blocks = [(p, bisect_left(p.last, item)) for _, p in cursors[:pivot + 1]]
            if sum(p.most[b] for p, b in blocks if b < len(p.last)) < threshold:
                # none of these blocks can reach it: go on behind the first that ends
                after = min([p.last[b] + 1 for p, b in blocks if b < len(p.last)]
                            + [p.items[at] for at, p in cursors[pivot + 1:pivot + 2]])
                item = max(after, item + 1)
            else:
                score = 0.0
                for c in cursors[:pivot + 1]:
                    at = bisect_left(c[1].items, item, c[0])
                    if at < len(c[1].items) and c[1].items[at] == item:
                        score += c[1].adds[at]
                if score >= threshold:
                    found.append((item, score))
                item += 1
            for c in cursors[:pivot + 1]:
                c[0] = bisect_left(c[1].items, item, c[0])


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words."""
    size = max(1, min(size, len(words)))
    out = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - size + 1 + i]
    return out


def _share(part: np.ndarray, text: np.ndarray) -> float:
    """Share of the runs of an item's part that the text holds."""
    runs = _runs(part, RUN_WORDS)
    return float(np.isin(runs, _runs(text, min(RUN_WORDS, len(part)))).mean()) if len(runs) else 0.0


def _shares(words: np.ndarray, answer: int, passage: np.ndarray) -> tuple[float, float]:
    """Shares of question and answer in a passage; all or nothing for an item of
    fewer than two runs."""
    if len(words) >= 2 * RUN_WORDS:
        return _share(words[:answer], passage), _share(words[answer:], passage)
    whole = float(len(words) > 1 and np.isin(_runs(words, len(words)), _runs(passage, len(words))).all())
    return whole, whole


@lru_cache(2)
def _indexes(items: tuple[tuple[int, str], ...]) -> list[Index]:
    """An index for every length class of the items."""
    classes: dict[int, list[tuple[int, str]]] = defaultdict(list)
    for item in items:
        classes[_length_class(len(item[1].split()))].append(item)
    return [Index(own) for _, own in sorted(classes.items())]


def find_items(index: Index, texts: pa.Array, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> list[dict[int, tuple]]:
    """Per text the items it holds: number of the item -> (passage, BM25 share,
    share of the question, share of the answer), of the best passage.

    Texts are cut into strips; a passage is two neighbouring strips, so an item
    no longer than a strip lies whole in one passage.
    """
    found: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
    if not len(index.vocabulary):
        return found
    strip = index.strip
    for part in words_of(texts, lower=True):
        bounds = part.bounds()
        strips = -(-np.diff(bounds) // strip)
        base = np.concatenate([[0], np.cumsum(strips)])
        place = np.minimum(np.searchsorted(index.vocabulary, part.hash), len(index.vocabulary) - 1)
        known = np.flatnonzero(index.vocabulary[place] == part.hash)
        owner = part.text[known]
        key = np.unique((base[owner] + (known - bounds[owner]) // strip) * len(index.vocabulary) + place[known])
        number, word = np.divmod(key, len(index.vocabulary))
        begin = np.searchsorted(number, np.arange(base[-1] + 2))
        sums = np.zeros((len(begin) - 1, index.tops.shape[1]), np.float32)
        filled = np.flatnonzero(np.diff(begin))
        for at in range(0, len(filled), 4096):
            own = filled[at:at + 4096]
            low = begin[own[0]]
            sums[own] = np.add.reduceat(index.tops[word[low:begin[own[-1] + 1]]], begin[own] - low, 0)
        text = np.repeat(np.arange(len(strips)), strips)
        alone = base[text + 1] - 1 == np.arange(base[-1])
        most = (sums[:-1] + np.where(alone[:, None], 0, sums[1:])).max(1)
        for p in np.flatnonzero(most >= threshold - 1e-4):
            t, first = text[p], p - base[text[p]]
            own = word[begin[p]:begin[p + 1 + (not alone[p])]]
            hits = index.search(index.vocabulary[np.unique(own)].tolist(), threshold)
            passage = part.hash[bounds[t] + first * strip:min(bounds[t] + (first + 2) * strip, bounds[t + 1])] if hits else None
            for item, score in hits:
                words, at = index.words[item], index.breaks[item]
                question, answer = _shares(words, at, passage)
                held = found[part.first + t]
                if min(question, answer) >= overlap and (item not in held or score > held[item][1]):
                    held[item] = (int(first), score, question, answer)
    return found


def _item_parts(items: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """The items (item_id, text) of two words or more, in parts of bounded size."""
    rows = items.select("item_id", "text", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("_n")).filter("_n > 1")
    total = rows.agg(F.sum("_n")).first()[0] or 0
    parts = 1 + total // MAX_INDEX_WORDS
    for k in range(parts):
        yield tuple((r.item_id, r.text) for r in rows.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).collect())


def leaked_items(docs: DataFrame, items: DataFrame, keep: list[str], threshold: float = THRESHOLD,
                 overlap: float = OVERLAP) -> DataFrame:
    """A row for every document and item it holds: the columns ``keep`` and
    ``FOUND``, which take the place of kept ones of the same name.  Null and empty
    texts hold nothing; every repeated row counts."""
    keep = [c for c in keep if c.lower() not in {x.split()[0] for x in FOUND.split(", ")}]
    rows = small_batches(docs).select(F.col("text").alias("_text"), *keep)
    out = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("_text").schema), FOUND])
    names = [*keep, *(x.split()[0] for x in FOUND.split(", "))]
    result = None
    for part in _item_parts(items):
        known = docs.sparkSession.sparkContext.broadcast(part)

        def run(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(i, index.ids[item], *x) for index in _indexes(known.value)
                        for i, held in enumerate(find_items(index, batch.column(0), threshold, overlap)) for item, x in held.items()]
                row, item, *rest = zip(*hits) if hits else [()] * 6
                types = [pa.int64(), pa.int32(), pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row, pa.int64())) for c in batch.columns[1:]),
                                                  *(pa.array(x, t) for x, t in zip((item, *rest), types))], names=names)

        found = rows.mapInArrow(run, out)
        result = found if result is None else result.union(found)
    return result


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> DataFrame:
    """The documents that hold none of the items, unchanged."""
    at = docs.columns.index("text")
    for part in _item_parts(items):
        known = docs.sparkSession.sparkContext.broadcast(part)

        def run(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in _indexes(known.value):
                    batch = batch.filter(pa.array([not held for held in find_items(index, batch.column(at), threshold, overlap)], pa.bool_()))
                yield batch

        docs = small_batches(docs).mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents of ``documents`` that hold items of ``benchmark``."""
    return leaked_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), ["doc_id"])
