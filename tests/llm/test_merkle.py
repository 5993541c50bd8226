"""Merkle fingerprints against the same tree built in plain Python."""

from __future__ import annotations

import re
from hashlib import md5

from pyspark.sql import functions as F

from nightjar.llm import merkle


def plain(text):
    leaves = [md5(p.encode()).hexdigest()[:8] for p in re.split(r"(?<=[.\n])(?!\Z)", text or "")]
    sections, open_ = [], []
    for i, leaf in enumerate(leaves):
        open_.append(leaf)
        if leaf[-1] == "0" or i == len(leaves) - 1:
            sections.append(f"{md5(','.join(open_).encode()).hexdigest()[:16]}:{len(open_)}")
            open_ = []
    return f"{md5(','.join(sections).encode()).hexdigest()}|{','.join(sections)}|{','.join(leaves)}"


def test_fingerprints_and_edits(spark):
    text = "".join(f"Sentence {i} of é text." + "\n" * (i % 3 == 0) for i in range(300))
    edited = text.replace("Sentence 17 ", "Phrase 17 ").replace("Sentence 202 of", "Sentence 202 was")
    rows = [(text, edited), (text, text), (None, ""), ("", "a"), ("a.b", "a\nb"), (text, "other"), ("x " * 200_000, "x"), ("a.a.a.", "a.")]
    df = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", merkle.fingerprint(F.col("a")).alias("x"), merkle.fingerprint(F.col("b")).alias("y"))
    found = df.select("*", merkle.likeness(F.col("x"), F.col("y")).alias("near"),
                      merkle.changed_paragraphs(F.col("x"), F.col("y")).alias("changed")).collect()
    assert [(r.x, r.y) for r in found] == [(plain(a), plain(b)) for a, b in rows]
    assert 0.97 < found[0].near < 1 and [r.near for r in found[1:6]] == [1, 1, 0, 1 / 3, 0]
    pieces = re.split(r"(?<=[.\n])(?!\Z)", text)
    assert found[0].changed == [i for i, p in enumerate(pieces) if "Sentence 17 " in p or "Sentence 202 " in p]
    assert found[1].changed == [] and found[7].near == 1  # the same paragraphs, more often
