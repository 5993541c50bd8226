"""Texts with their middle last: cut where a plain count cuts them, and restored."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from nightjar.llm import fill_in_middle as fim

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)
PARTS = ["word", "A", " ", "\n", "é", "文", "😀", "0", ".", "\x00", "long" * 30, "a passage that comes again and again, word by word; "]


def plainly(doc_id, text: str) -> tuple:
    """The same by counting through the whole text."""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_every_cut_is_where_a_plain_count_finds_it():
    rng = random.Random(3)
    chunks = fim.Chunks(20_000)
    for size in (0, 1, 5, 60, 700, 5000):
        text = "".join(rng.choices(PARTS, k=size))
        data = np.frombuffer(text.encode(), np.uint8)
        units, ends = fim.Units(data, chunks), [0]
        for unit in UNIT.findall(text):
            ends.append(ends[-1] + len(unit))
        assert len(units) == len(ends) - 1
        some = range(len(ends)) if size < 1000 else rng.sample(range(len(ends)), 500)
        assert [units.end_of(k) for k in some] == [ends[k] for k in some]


def test_equal_passages_share_their_chunks():
    rng = random.Random(4)
    shared = bytes(rng.choices(range(32, 127), k=20_000))
    found = []
    for before in (b"", b"another beginning, ", bytes(rng.choices(range(32, 127), k=5000))):
        data, at = before + shared, 0
        ends = fim.chunk_ends(np.frombuffer(data, np.uint8))
        found.append({data[a:b] for a, b in zip([0, *ends], ends)})
    assert len(found[0] & found[1] & found[2]) >= len(found[0]) - 2 > 30


def test_odd_documents(spark):
    rng = random.Random(6)
    texts = [None, "", "<P>", "a <S> b", "<", "<P", "x" * 300_000, " " * 300_000, "文" * 50_000, *("".join(rng.choices(PARTS, k=rng.randrange(200))) for _ in range(150))]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id at all"), (9, texts[9]), (9, "same id, other text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("form", F.lit(7)).withColumn("_text", F.lit("kept"))
    found = fim.fill_in_middle(docs, ["doc_id", "form"]).withColumn("restored", fim.restored()).collect()
    assert sorted((repr(r.doc_id), r.restored) for r in found) == sorted((repr(i), t or "") for i, t in rows)
    assert (sorted((repr(r.doc_id), repr((r.n, r.form, r.prefix_chars, r.middle_chars, r.output))) for r in found)
            == sorted((repr(i), repr(plainly(i, t or ""))) for i, t in rows))
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0), ["doc_id"]).count() == 0
