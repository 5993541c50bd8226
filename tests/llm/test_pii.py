"""Personal data: the patterns against a literal reading of them, disclosing
terms, and redacted texts.  All names, addresses and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re

from nightjar.llm import pii


def plain_spans(text):
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, ok) in checks.items() for m in re.finditer(pattern, text) if ok(m)]


def test_patterns_equal_their_literal_reading():
    rng = random.Random(6)
    parts = ["a@b.co", "x.y%z@mail-1.example.com", "@", ".", "..", "+", "-", " ", "  ", "_", "(", ")", "1", "25", "256", "0001", "10.0.0.1", "é",
             "4111 1111 1111 1111", "4111111111111111", "+1 (555) 010-0199", "+44", "word", "\n", "5555-5555-5555-4444", "00000000000000", "@c", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert pii.pattern_spans(text) == plain_spans(text), text
    assert pii.pattern_spans("0" * 5000 + ".1.1.1")[0] == ("ip", 0, 5006) and not pii.pattern_spans("1" * 5000 + ".1.1.1")
    for text in ("1" * 50_000, "1.1.1" * 20_000, "a" * 100_000 + "@", "a@" * 50_000, "+1" * 50_000, "a.b@c" * 20_000):
        assert pii.pattern_spans(text) is not None


def test_terms_that_give_an_entity_away(spark):
    rng = random.Random(7)
    common = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]

    def words(n):
        return " ".join(rng.choices(common, k=n))

    rows = [(i, f"{words(300)} Zorblax zorblax@mail.example {words(20)}") for i in range(5)]
    rows += [(i, f"{words(200)} user{i}@mail.example {words(100)}") for i in range(5, 60)]
    rows += [(60 + i, f"{words(50)} so says zorblax, here é.") for i in range(2)]
    rows += [(70, "once nobody somebody@mail.example again")] * 9  # copies are one witness
    rows += [(80, None), (None, ""), (81, "plain")]
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, spans0 string").withColumnRenamed("spans0", "kind")
    found = {r.doc_id: r.spans for r in pii.with_spans(docs, ["doc_id", "kind"]).collect()}
    assert [s.kind for s in found[0]] == ["email", "term"] and [s.kind for s in found[7]] == ["email"]
    text = dict(rows)[61]
    assert [text[s.start:s.end] for s in found[61]] == ["zorblax"]
    assert [s.kind for s in found[70]] == ["email"] and found[80] == found[None] == found[81] == []
    clean = pii.sanitise(docs)
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert clean.schema == docs.schema and clean.count() == len(rows)
    assert texts[61].endswith("so says [TERM], here é.") and texts[70] == "once nobody [EMAIL] again" and texts[80] is None
    assert pii.sanitise(docs.limit(0)).count() == 0


def test_counts_and_listed_spans_of_a_table(spark, tmp_path):
    texts = {1: "mail a@b.co or c@d.co from 10.0.0.1", 2: "4111 1111 1111 1111, call +1 (555) 010-0199", 3: None, 4: ""}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in pii.personal_data(spark, str(tmp_path)).collect()}
    assert [tuple(rows[i][f"n_{k}"] for k in pii.KINDS) for i in sorted(texts)] == [(2, 1, 0, 0), (0, 0, 1, 1), (0, 0, 0, 0), (0, 0, 0, 0)]
    for i, text in texts.items():
        listed = ",".join(f"{kind}:{a}:{b}" for kind, a, b in plain_spans(text or ""))
        assert rows[i].spans == listed and rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_a_name_in_its_address_needs_one_document(spark):
    rng = random.Random(8)
    common = ["info", "contact", "office", *(f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst")]
    rows = [(i, " ".join(rng.choices(common, k=300))) for i in range(40)]
    rows += [(50, "ask Quendolin Varga, quendolin.varga@mail.example, or the contact office contact@office.example"), (51, "Mrs Varga will answer"), (52, "write to Telmo at info@mail.example")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in pii.sanitise(docs).collect()}
    assert texts[50] == "ask [TERM] [TERM], [EMAIL], or the contact office [EMAIL]"
    assert texts[51] == "Mrs [TERM] will answer" and texts[52] == "write to Telmo at [EMAIL]"
    assert all(texts[i] == text for i, text in rows[:40])
