"""Language of a text by cross-parsing (Ziv and Merhav, 1993).

A text is cut, from left to right, into the longest phrases that occur in a
language's sample.  The fewer phrases it takes, the closer the text is to the
language: phrases times the logarithm of the sample's length, over the text's
length, estimates the cross entropy.  A suffix automaton of every sample
follows a phrase letter by letter.

The samples are bounded: ``SAMPLE_TEXTS`` different labelled texts a language,
the first ``SAMPLE_CHARS`` characters of each.  What is predicted is always the
whole text; a text of more than ``SEGMENT`` letters is parsed in segments, so a
phrase ends there.  Texts of one block are parsed side by side with numpy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.llm.words import small_batches
from nightjar.sources.tables import read_table

SAMPLE_TEXTS = 64
SAMPLE_CHARS = 512
UNKNOWN = "und"
SEGMENT = 4096
_BLOCK_CHARS = 4 << 20
_ALPHABET = 96
_BLANK, _OTHER = 0, 1


def suffix_automaton(codes: list[int], width: int) -> np.ndarray:
    """Transitions (state, code) of the suffix automaton of ``codes``; state 0
    is the root and 0 as a target means that there is none."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            to = moves[at][c]
            if length[to] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = copy
                while at >= 0 and moves[at].get(c) == to:
                    moves[at][c] = copy
                    at = link[at]
                to = copy
            link[new] = to
        last = new
    table = np.zeros((len(moves), width), np.int32)
    for state, row in enumerate(moves):
        for c, to in row.items():
            table[state, c] = to
    return table


class Languages:
    """Suffix automata of samples, one language after another."""

    def __init__(self, samples: dict[str, list[str]]):
        self.names = sorted(samples)
        counts = Counter(c for texts in samples.values() for t in texts for c in t.lower() if c.isalpha())
        self.codes = np.full(0x110000, _BLANK, np.uint8)
        self.codes[np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)] = _OTHER
        frequent = {c: i + 2 for i, (c, _) in enumerate(counts.most_common(_ALPHABET - 2))}
        for c, code in frequent.items():
            self.codes[[ord(c), *([ord(c.upper())] if len(c.upper()) == 1 else [])]] = code
        tables, bits, base = [], [], 0
        for name in self.names:
            codes = np.concatenate([self.encode(samples[name][i:i + 1])[0] for i in range(len(samples[name]))])
            table = suffix_automaton(codes.tolist(), len(frequent) + 2)
            table[:, _OTHER] = 0
            tables.append(np.where(table > 0, table + base, 0))
            base += len(table)
            bits.append(np.log2(len(codes) + 2))
        self.width, self.bits = len(frequent) + 2, np.array(bits)
        roots = np.cumsum([0, *(len(t) for t in tables)])[:-1]
        # states are kept as row offsets, so that a step is one addition and one look-up
        self.moves = np.concatenate(tables).astype(np.int32).ravel() * self.width if tables else np.zeros(0, np.int32)
        self.roots = (roots * self.width).astype(np.int32)[:, None]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the letters of all texts, with one blank before each word,
        and the offset of every text."""
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        offsets = np.cumsum([0, *map(len, texts)])
        codes = self.codes[points]
        keep = codes != _BLANK
        keep[:-1] |= keep[1:]
        keep[offsets[1:][offsets[1:] > 0] - 1] = codes[offsets[1:][offsets[1:] > 0] - 1] != _BLANK
        return codes[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]

    def phrases(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases (language, text) that the texts take in every language."""
        sizes = np.diff(offsets)
        parts = -(-sizes // SEGMENT)
        text = np.repeat(np.arange(len(sizes)), parts)
        part = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = offsets[text] + part * SEGMENT
        length = np.minimum(SEGMENT, offsets[text + 1] - begin)
        order = np.argsort(-length, kind="stable")
        begin, length, text = begin[order], length[order], text[order]
        running = np.searchsorted(-length, -np.arange(int(length.max(initial=0))), "left")
        state = np.repeat(self.roots, len(text), 1)
        count = np.ones(state.shape, np.int32)
        for step, n in enumerate(running):
            c = codes[begin[:n] + step]
            to = self.moves[state[:, :n] + c]
            ended = to == 0
            count[:, :n] += ended & (state[:, :n] != self.roots)
            again = self.moves[self.roots + c]
            unseen = again == 0
            count[:, :n] += ended & unseen
            state[:, :n] = np.where(ended, np.where(unseen, self.roots, again), to)
        count -= state == self.roots
        return np.stack([np.bincount(text, row, len(sizes)) for row in count]) if len(count) else np.zeros((0, len(sizes)))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Per text its language, the lead over the next one (0 to 1) and the
        estimated cross entropy in bits a letter."""
        codes, offsets = self.encode(texts)
        lettered, sizes = np.diff(np.concatenate([[0], np.cumsum(codes != _BLANK)])[offsets]) > 0, np.diff(offsets)
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        entropy = self.phrases(codes, offsets) * self.bits[:, None] / np.maximum(sizes, 1)
        best = entropy.argmin(0)
        lowest = entropy.min(0)
        second = np.partition(entropy, 1, 0)[1] if len(self.names) > 1 else np.full(len(texts), np.inf)
        score = np.where(lettered, 1 - lowest / np.maximum(second, 1e-9), 0.0)
        return [self.names[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], score, np.where(lettered, lowest, 0.0)


@lru_cache(1)
def _languages(samples: tuple[tuple[str, tuple[str, ...]], ...]) -> Languages:
    return Languages({name: list(texts) for name, texts in samples})


def sample_texts(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, list[str]]:
    """Up to ``texts`` different texts of every language (text, lang), those
    with the smallest hashes, cut to ``chars`` characters."""
    rows = labelled.select("lang", "text", F.xxhash64("text").alias("_h")).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    first = Window.partitionBy("lang").orderBy("_h")
    chosen = (rows.select("lang", "_h").distinct().withColumn("_n", F.row_number().over(first))
              .filter(F.col("_n") <= texts).drop("_n"))
    found: dict[str, list[str]] = {}
    picked = (rows.join(F.broadcast(chosen), ["lang", "_h"]).withColumn("text", F.substring("text", 1, chars))
              .groupBy("lang", "_h").agg(F.min("text").alias("text")))
    for row in picked.orderBy("lang", "_h").collect():
        found.setdefault(row.lang, []).append(row.text)
    return found


def with_language(docs: DataFrame, samples: dict[str, list[str]], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document with ``lang_pred``, ``score`` (0
    to 1) and ``entropy`` (bits a letter in the predicted language).

    Only the text is looked at.  Null texts and texts without a letter are
    ``und``, as is every text if there are no samples; equal entropies go to the
    first language by name, with score 0.  These columns take the place of kept ones
    of the same name.
    """
    new = ["lang_pred", "score", "entropy"]
    keep = [c for c in keep if c.lower() not in new]
    known = docs.sparkSession.sparkContext.broadcast(tuple((k, tuple(v)) for k, v in sorted(samples.items())))
    rows = small_batches(docs).select(F.col("text").alias("_text"), *keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = _languages(known.value)
        for batch in batches:
            found: list[tuple] = []
            block: list[str] = []
            size = 0
            for i, text in enumerate(batch.column(0), 1):
                block.append(text.as_py() or "")
                size += len(block[-1])
                if i == len(batch) or size > _BLOCK_CHARS:
                    found.append(languages.predict(block))
                    block, size = [], 0
            names, scores, entropies = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([n for x in names for n in x], pa.string()),
                 pa.array(np.concatenate([np.zeros(0), *scores])), pa.array(np.concatenate([np.zeros(0), *entropies]))],
                names=[*keep, *new])

    schema = rows.drop("_text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "entropy": F.lit(0.0)}).schema
    return rows.mapInArrow(run, schema)


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every text of ``documents``, learnt from the labels of
    three quarters of them; ``held_out`` marks the others."""
    docs = read_table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    samples = sample_texts(docs.filter(~held_out))
    return with_language(docs, samples, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "entropy")
