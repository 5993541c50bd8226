"""Cross-parsing against a plain search for the longest phrases, and the
accuracy on held-out labels."""

from __future__ import annotations

import random

import numpy as np

from nightjar.llm import language_id
from nightjar.sources.tables import read_table


def plain_phrases(codes, sample):
    at = n = 0
    while at < len(codes):
        size = 1
        while at + size < len(codes) and codes[at:at + size + 1] in sample:
            size += 1
        at, n = at + size, n + 1
    return n


def test_phrases_equal_a_plain_search():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abc ", k=rng.randrange(1, 200))) for _ in range(30)]
    languages = language_id.Languages({"x": texts[:2], "y": texts[2:3]})
    codes, offsets = languages.encode([*texts, "", "123", "zz ab", "A, b--c"])
    found = languages.phrases(codes, offsets)
    for k, own in enumerate((texts[:2], texts[2:3])):
        sample = b"".join(languages.encode([t])[0].tobytes() for t in own)
        for i in range(len(offsets) - 1):
            assert found[k, i] == plain_phrases(codes[offsets[i]:offsets[i + 1]].tobytes(), sample)


def test_odd_texts_have_a_defined_language(spark):
    samples = {"en": ["the cat and the dog sat on the mat"], "de": ["der hund und die katze auf der matte"]}
    rows = [(1, None, 0.5), (1, "", 0.5), (2, "123 %%%", None), (None, "the dog", 1.0), (5, "die katze " * 20_000, 1.0), (6, "DER HUND", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score0 double").withColumnRenamed("score0", "source")
    found = language_id.with_language(docs, samples, ["doc_id", "source"]).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "en", "de", "de"]
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in language_id.with_language(docs, {}, ["doc_id"]).collect()} == {"und"}
    assert language_id.with_language(docs.limit(0), samples, ["doc_id"]).count() == 0
    only = language_id.with_language(docs, {"en": samples["en"]}, ["doc_id"]).collect()
    assert {r.lang_pred for r in only} == {"und", "en"}


def test_held_out_accuracy(spark, sf_mid):
    labels = read_table(spark, sf_mid, "documents").select("doc_id", "lang")
    rows = language_id.predicted_languages(spark, sf_mid).filter("held_out").join(labels, "doc_id").filter("lang_pred <> 'und'").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
