"""Repeated passages against a search of every window, on invented texts."""

from __future__ import annotations

import random
import re

import pytest

from nightjar.llm import substring_dedup as d


def plain(rows, window):
    starts = {}
    words = [re.findall("[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    for (doc, _), own in zip(rows, words):
        for i in range(len(own) - window + 1):
            if doc is not None:
                key = tuple(own[i:i + window])
                starts[key] = min(starts.get(key, doc), doc)
    out = []
    for (doc, _), own in zip(rows, words):
        gone = {i + k for i in range(len(own) - window + 1) if doc is not None and starts[tuple(own[i:i + window])] < doc for k in range(window)}
        out.append((doc, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return sorted(map(str, out))


@pytest.mark.parametrize("window, seed, words", [(6, 3, 3), (50, 12, 400)])
def test_removed_words_equal_a_search_of_every_window(spark, window, seed, words):
    rng = random.Random(10)

    def text(n):
        return " ".join(rng.choice("abcdefghé") * (1 + rng.randrange(words) // 8) for _ in range(n))

    passages = [text(rng.randrange(window - 2, 3 * window)) for _ in range(12)]
    rows = [(i, " ".join(x for _ in range(rng.randrange(4)) for x in (text(rng.randrange(2 * window)), rng.choice(passages)))) for i in range(80)]
    rows += [(100 + i, rows[i % 7][1]) for i in range(20)]  # copies
    rows += [(3, passages[0]), (3, passages[0]), (None, passages[1]), (-5, f"\n{passages[2]}\t\x1c {passages[2]} "), (200, None), (201, ""), (202, "a " * 3000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, first string")
    found = d.drop_repeated_passages(docs.repartition(4), ["doc_id", "first"], window, seed)
    assert sorted(str((r.doc_id, r.n_words, r.n_removed, r.kept)) for r in found.collect()) == plain(rows, window)


def test_empty_table(spark):
    assert d.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).count() == 0
