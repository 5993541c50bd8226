"""Mixes of sources: quotas against a plain search, and what documents give."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from nightjar.llm import mixing


def test_seats_go_to_the_highest_quotients():
    rng = random.Random(1)
    for _ in range(400):
        votes = [rng.choice([0, 1, 1, 3, 10, 1000, 50_000]) * rng.choice([1, 1, 1.7]) for _ in range(rng.randrange(1, 30))]
        most = [rng.choice([0, 2, 10, 10_000]) for _ in votes]
        seats, given = rng.randrange(300), [0] * len(votes)
        for _ in range(seats):
            open_ = [i for i, v in enumerate(votes) if v > 0 and given[i] < most[i]]
            if open_:
                given[max(open_, key=lambda i: (votes[i] / (2 * given[i] + 1), -i))] += 1
        assert mixing.apportion(votes, seats, most).tolist() == given


def test_no_target_is_above_its_limit():
    assert mixing.targets([100, 100, 100], [5, 2, 1], 450).tolist() == [200, 500 / 3, 250 / 3]
    assert mixing.targets([10, 10, 1000], [5, 2, 1], 1530).tolist() == [20, 20, 1490]
    assert mixing.targets([0, 0], [1, 1], 0).tolist() == [0, 0]


def test_a_mix_keeps_to_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([*["hot"] * 6, "b", "c", "", None]), rng.choice(["", None, " ", "w x\ty ", "word " * rng.randrange(900)])) for i in range(3000)]
    rows += [(7, "c", "word " * 50)] * 3 + [(None, "b", "without id " * 9), (3001, "long", "w " * 200_000), (3002, "none", " ")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("taken", mixing.F.lit("x")).withColumn("size", mixing.word_count())
    asked = []

    def weights(sources):
        asked.append(sources)
        return [5, 2, 1, 5, 2, 1, 5][:len(sources)]

    mixed = mixing.mix_sources(docs, weights)
    found = mixed.collect()
    assert asked == [["", "b", "c", "hot", "long", "none", None]] and len(found) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and r.taken <= 2 * r.size
        assert all(0 <= s.start < s.end <= r.size for s in r.spans) and r.taken == sum(s.end - s.start for s in r.spans)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1
    assert all(abs(taken[s] - target[s]) <= 0.005 * target[s] + mixing.BLOCK_WORDS and target[s] <= 2 * sizes[s] for s in sizes)
    again = mixing.mix_sources(docs.repartition(7), weights).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))
    assert sum(len(r.text.split()) for r in mixing.taken_texts(mixed).collect()) == sum(taken.values())


def test_tables_without_words(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, None, 0)], "doc_id long, source string, size long")
    assert [(r.taken, r.target, r.spans) for r in mixing.mix_sources(docs, lambda s: [1] * len(s)).collect()] == [(0, 0.0, [])] * 2
    empty = mixing.mix_sources(docs.limit(0), lambda s: [])
    assert empty.count() == 0 and empty.columns == mixing.mix_sources(docs, lambda s: [1] * len(s)).columns
