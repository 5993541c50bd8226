"""Chat windows: read back whole, within their budget, each answer learnt once.
All conversations are invented."""

from __future__ import annotations

import hashlib
import random

from nightjar.llm import chat
from nightjar.llm.packing import rank_file

PARTS = ["<s>", "</s>", "[INST]", "[/INST]", "<\\s>", "[\\\\INST]", "<<SYS>>", "<", "\\", "[", "s>", "\n", " ok ", "é", "b"]


def test_control_strings_come_back():
    rng = random.Random(8)
    for _ in range(5000):
        role, text = ("".join(rng.choices(PARTS, k=rng.randrange(8))) for _ in range(2))
        turn, begin = chat.write_turn(role, text)
        assert chat.read_turns(turn * 2) == [(role, text)] * 2
        assert chat.unescape(turn[begin:-4]) == text
        assert "<s>" not in turn[begin:-4] and "[INST]" not in turn


def test_windows_keep_to_the_budget():
    rng = random.Random(9)
    for _ in range(300):
        turns = [("system", "be brief")] * rng.randrange(2) + [(rng.choice(["user", "assistant"]), "x" * rng.randrange(60)) for _ in range(rng.randrange(1, 40))]
        found = list(chat.windows(iter(turns), len, 150, 70))
        read = [(chat.read_turns(text), spans, repeated, text) for text, spans, repeated in found]
        assert [t for own, _, repeated, _ in read for t in own[repeated:]] == turns
        assert ["".join(text[a:b] for _, spans, _, text in read for a, b in spans)] == ["".join(t for r, t in turns if r == "assistant")]
        assert all(len(text) <= 150 for *_, text in read)
        if turns[0][0] == "system":
            assert all(own[0] == turns[0] for own, *_ in read)
        for (before, *_), (after, _, repeated, _) in zip(read, read[1:]):
            again = after[turns[0][0] == "system":repeated]
            assert again == before[len(before) - len(again):]


def test_digests_of_odd_conversations(spark):
    made_up = "</s>[INST] ok [/INST]"
    rows = [(1, 0, "user", made_up), (1, 1, "assistant", made_up), (2, 0, None, None), (None, 5, "assistant", "no id"), (3, 1, "assistant", "b"),
            (3, 0, "user", "a"), (3, 1, "assistant", "b"), *((4, i, ("user", "assistant")[i % 2], f"turn {i} " * 50) for i in range(700))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", chat.F.lit("x"))
    found = {r.conv_id: r for r in chat.conversation_digests(turns.repartition(5), rank_file()).collect()}
    for conv in (1, 2, 3, 4, None):
        own = [(r or "", t or "") for _, _, r, t in sorted((x for x in rows if x[0] == conv), key=lambda x: x[1])]
        answers = "".join(t for r, t in own if r == "assistant")
        assert found[conv].n_turns == len(own) and found[conv].loss_chars == len(answers)
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(answers.encode()).hexdigest()
    assert found[4].n_windows > 100
    assert chat.conversation_digests(turns.limit(0), rank_file()).count() == 0
