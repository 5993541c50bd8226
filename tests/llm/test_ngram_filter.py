"""Language-model scores: exact single-word scores, counts read back from the
filter, and held-out texts more likely than by single words."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from nightjar.llm import ngram_filter as g
from nightjar.sources.tables import read_table


def test_counts_come_back_from_the_filter():
    rng = np.random.default_rng(1)
    grams = rng.integers(0, 1 << 63, 40_000).astype(np.uint64)
    counts = rng.integers(2, 5000, 40_000)
    parts = 16
    size = max(g.Filter.size_for(counts[grams % 16 == p]) for p in range(parts))
    slices = [g.Filter.slice_of(grams[grams % 16 == p], counts[grams % 16 == p], size) for p in range(parts)]
    found = g.Filter(np.frombuffer(b"".join(slices), np.uint8), parts).counts(grams)
    assert (found > counts / 1.25).all() and (found >= counts)[counts < 8].all() and np.mean(found > counts) < 0.03
    unseen = g.Filter(np.frombuffer(b"".join(slices), np.uint8), parts).counts(rng.integers(0, 1 << 63, 40_000).astype(np.uint64))
    assert np.mean(unseen > 0) < 0.05


@pytest.mark.parametrize("frequent", [1_000_000, 500])
def test_scores_of_a_table(spark, sf_mid, monkeypatch, frequent):
    monkeypatch.setattr(g, "FREQUENT_WORDS", frequent)
    texts = {r.doc_id: r.text for r in read_table(spark, sf_mid, "documents").select("doc_id", "text").collect()}
    words = {i: [*re.findall("[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")), None] for i, t in texts.items()}
    learnt = Counter(w for i, own in words.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in own)
    n, v = sum(learnt.values()), len(learnt)
    found = g.scored_documents(spark, sf_mid).collect()
    assert len(found) == len(texts)
    for r in found:
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in learnt for w in own), n)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2)
        assert math.isclose(r.base_score, sum(math.log10((learnt[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (1, "", "x"), (None, "A a a", "y")], "doc_id long, text string, word string")
    found = g.score_documents(docs, g.F.lit(True), ["doc_id", "word"]).collect()
    assert sorted(r.n_tokens for r in found) == [1, 1, 1, 4] and all(r.n_known == r.n_tokens and r.train_tokens == 7 for r in found)
    assert [r.n_known for r in g.score_documents(docs, g.F.lit(False), ["doc_id"]).collect()] == [0] * 4
    assert g.score_documents(docs.limit(0), g.F.lit(True), ["doc_id"]).count() == 0


@pytest.mark.parametrize("n", [1_000, 300_000])
def test_error_rate_stays_with_more_ngrams(n):
    rng = np.random.default_rng(2)
    grams, unseen = rng.integers(0, 1 << 63, (2, n)).astype(np.uint64)
    counts = np.where(np.arange(n) % 4 > 0, 1, 6)
    held = g.Filter(np.frombuffer(g.Filter.slice_of(grams, counts, g.Filter.size_for(counts)), np.uint8))
    assert (held.counts(grams) >= np.where(counts == 1, 1, 6)).all() and np.mean(held.counts(grams) > counts) < 0.03
    assert np.mean(held.counts(unseen) > 0) < 0.03


def test_pairs_seen_once_count(spark):
    docs = spark.createDataFrame([(0, "a b c d e f"), (1, "a b"), (2, "a c")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in g.score_documents(docs, g.F.col("doc_id") == 0, ["doc_id"]).collect()}
    assert score[1] > score[2] + 0.1


def test_levels_are_read_back_as_their_bounds():
    counts = np.arange(1, 5000)
    level = g.Filter.level(counts)
    assert (np.diff(level) >= 0).all() and (g.Filter.least(level) <= counts).all() and (counts <= g.Filter.most(level)).all()
    assert (g.Filter.most(level) < 1.25 * g.Filter.least(level)).all() and (level[:8] == counts[:8]).all()
    assert g.Filter.level(np.array([2 ** 40]))[0] < g.MAX_LEVEL and g.Filter.least(np.array([0]))[0] == g.Filter.most(np.array([0]))[0] == 0


@pytest.mark.parametrize("times", [1, 40])
def test_scores_are_those_of_an_exact_model(spark, times):
    learnt = ["x a", "x b", "x c x a", "x b x c", "y", "y y x"] * times
    asked = ["x a", "x x", "unseen x b", "y unseen", "", "a a a"]
    words = Counter(w for t in learnt for w in [*t.split(), None])
    both = Counter(p for t in learnt for p in zip([None, *t.split()], [*t.split(), None]))
    n, v = sum(words.values()), len(words)
    weight = 1 - (sum(c == 1 for c in both.values()) + 1) / (n + 2)

    def chance(before, word):
        alone = (words[word] + 1) / (n + v + 1)
        return weight * both[before, word] / words[before] + (1 - weight) * alone if before in words else alone

    assert all(math.isclose(sum(chance(h, w) for w in [*words, "unseen"]), 1) for h in [*words, "unseen"])
    docs = spark.createDataFrame([(i, t, i < len(learnt)) for i, t in enumerate(learnt + asked)], "doc_id long, text string, learnt boolean")
    score = {r.doc_id: r.score for r in g.score_documents(docs, g.F.col("learnt"), ["doc_id"]).collect()}
    for i, t in enumerate(asked, len(learnt)):
        exact = sum(math.log10(chance(h, w)) for h, w in zip([None, *t.split()], [*t.split(), None]))
        below = exact - score[i]
        assert -1e-9 <= below <= (len(t.split()) + 1) * 2 * math.log10(1.25)
        assert times > 1 or below < 1e-9  # all counts are below 8
