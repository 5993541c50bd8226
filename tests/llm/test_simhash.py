"""SimHash groups against a comparison of all pairs, on invented texts."""

from __future__ import annotations

import random
from collections import Counter

import xxhash

from nightjar.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    ones = Counter(bit for s in shingles for bit in range(64) if xxhash.xxh64_intdigest(s, 42) >> bit & 1)
    return sum(1 << bit for bit, n in ones.items() if 2 * n > len(shingles))


def components(values, max_bits=3):
    groups = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= max_bits and groups[b] < groups[a]:
                    groups[a], changed = groups[b], True
    return groups


def test_fingerprint_counts_every_shingle():
    texts = ["", None, " \n", "One", "one two", "a b c d e a b c", "Ünder É " * 40, "x " * 70_000]
    for text in texts:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(150)]
    for v in values[:60]:  # near values, some of them in chains
        for _ in range(3):
            v ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4])))
            values.append(v)
    values = sorted({*values, 0, 1, 1 << 63, (1 << 64) - 1})
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    prints = spark.createDataFrame([(v,) for v in signed], "simhash long")
    wanted = {}
    for v, low in components(values).items():
        wanted.setdefault(low, set()).add(v)
    for node_rows in (20_000, 2):
        links = simhash.near_links(prints, node_rows=node_rows)
        found = {v: {v} for v in values}
        for a, b in links.collect():
            a, b = signed[a], signed[b]
            if found[a] is not found[b]:
                found[a] |= found[b]
                for x in found[a]:
                    found[x] = found[a]
        assert {frozenset(x) for x in found.values()} == {frozenset(x) for x in wanted.values()}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(2000))
    near = text.replace("word7 ", "")
    assert 0 < (simhash.fingerprint(text) ^ simhash.fingerprint(near)).bit_count() <= 3
    rows = [(4, text, "x"), (2, near, "x"), (2, near, "x"), (None, text, "x"), (9, "something else", None),
            (None, "no id at all", None), (7, None, None), (8, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, simhash string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame(
        [rows[1], rows[4], rows[5], rows[6]], docs.schema).collect()))
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_table(spark, tmp_path):
    rows = [(3, "a b c d"), (1, "A b c d"), (5, None), (4, "  ")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_components(spark, str(tmp_path)).collect()}
    assert found == {3: (f"{plain_fingerprint('a b c d'):016x}", 1), 1: (f"{plain_fingerprint('a b c d'):016x}", 1),
                     5: ("0" * 16, 4), 4: ("0" * 16, 4)}
