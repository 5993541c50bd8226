"""Block-max WAND against scoring every item, and whole items found in texts.
All items and documents are invented."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from nightjar.llm import decontamination as d


def sentence(rng, n, words=400):
    return " ".join(f"w{int(rng.paretovariate(0.6)) % words}" for _ in range(n))


@pytest.mark.parametrize("threshold", [0.1, 0.3, 0.7])
def test_search_equals_scoring_every_item(threshold):
    rng = random.Random(1)
    index = d.Index([(i, sentence(rng, rng.randrange(5, 60))) for i in range(300)], block=4)
    for _ in range(60):
        words = rng.sample(index.vocabulary.tolist(), rng.randrange(1, 60))
        scores = {}
        for w in words:
            for item, add in zip(index.lists[w].items, index.lists[w].adds):
                scores[item] = scores.get(item, 0) + add
        found = dict(index.search(words, threshold))
        assert {i for i, s in scores.items() if s > threshold + 1e-9} <= found.keys() <= {i for i, s in scores.items() if s > threshold - 1e-9}
        assert all(abs(scores[i] - s) < 1e-9 for i, s in found.items())


def test_whole_items_are_found_and_other_texts_left_alone(spark):
    rng = random.Random(2)
    items = [(i, sentence(rng, rng.randrange(12, 90), 5000)) for i in range(50)] + [(90, None), (91, ""), (92, "too short")]
    long = sentence(rng, 20_000, 5000)
    rows = []
    for i, (item, text) in enumerate(items[:50]):
        before = sentence(rng, rng.randrange(300), 5000)
        rows.append((i, f"{before} {text.upper() if i % 2 else text}\n{sentence(rng, 20, 5000)}", item))
    rows += [(100, None, -1), (101, "", -1), (102, "too short", 92), (103, long, -1), (103, long, -1),
             (104, " ".join(items[0][1].split()[:len(items[0][1].split()) // 2]), -1), (None, f"{long} {items[7][1]} {long}", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id long").withColumnRenamed("item_id", "bm25x")
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = d.leaked_items(docs, tests, ["doc_id", "bm25x"]).collect()
    assert sorted((r.doc_id or -9, r.item_id) for r in found) == sorted((r[0] if r[0] is not None and r[0] else -9 if r[0] is None else -9, r[2]) for r in rows if r[2] >= 0)
    kept = d.drop_contaminated(docs, tests)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [100, 101, 103, 103, 104]
    assert d.leaked_items(docs, tests.limit(0), ["doc_id"]).count() == 0
    assert d.drop_contaminated(docs.limit(0), tests).count() == 0


def test_an_answer_alone_is_no_leak():
    question, answer = " ".join(f"q{i}" for i in range(12)), " ".join(f"a{i}" for i in range(12))
    index = d.Index([(1, f"{question}\n{answer}"), (2, " ".join(f"z{i}" for i in range(30)))])
    texts = pa.array([f"x {question} y {answer}", f"x {answer}", question])
    assert [set(x) for x in d.find_items(index, texts)] == [{0}, set(), set()]


def test_short_and_long_items_leave_each_other_alone(spark):
    rng = random.Random(21)
    other = [f"w{i}" for i in range(3000)]
    short, long_ = "who wrote the blue letter\nnobody", " ".join(rng.choices(other, k=400))
    texts = [f"{' '.join(rng.choices(other, k=300))} who wrote the blue letter nobody {' '.join(rng.choices(other, k=90))}",
             "nobody who wrote the letter knew blue", f"before {long_} after", "yes", "yes no " * 50, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("passage", d.F.lit("x"))
    found = []
    for items in ([short, "yes", " "], [short, long_, "yes", None]):
        table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
        found.append({(r.doc_id, r.item_id): r.passage for r in d.leaked_items(docs, table, ["doc_id", "passage"]).collect()})
        assert {r.doc_id for r in d.drop_contaminated(docs, table).collect()} == set(range(6)) - {doc for doc, _ in found[-1]}
    assert found[0].keys() == {(0, 0)} and found[1].keys() == {(0, 0), (2, 1)} and found[0][0, 0] == found[1][0, 0]
