"""Repairs of conversations against a search through all edits.  All turns are
invented."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from nightjar.llm import chat_repair

CHAT = re.compile("(s?(ua)+)?")
COSTS = {0: 0, chat_repair.TRUNCATED: 5}


def cheapest(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """By trying every edit of every turn and up to two inserted turns anywhere."""
    done = {(0, "", "")}
    for letter, fault in turns:
        more = {(c + 5 * n, audit + n * "I", roles + "".join(new)) for c, audit, roles in done for n in range(3) for new in product("ua", repeat=n)}
        done = {(c + 2, a + "D", r) for c, a, r in more}
        if fault in COSTS:
            done |= {(c + COSTS[fault], a + "K", r + letter) for c, a, r in more}
            done |= {(c + COSTS[fault] + 1, a + "R", r + new) for c, a, r in more for new in "ua"}
        done = {x for x in done if CHAT.fullmatch(x[2] + "a") or CHAT.fullmatch(x[2]) or CHAT.fullmatch(x[2] + "ua")}
    return min((c + 5 * n, a + n * "I") for c, a, r in done for n in range(3) for new in product("ua", repeat=n) if CHAT.fullmatch(r + "".join(new)))


def test_repairs_are_the_cheapest():
    rng = random.Random(12)
    for _ in range(300):
        turns = [(rng.choice("suuaaax"), rng.choice([0, 0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(5))]
        assert chat_repair.parse(turns) == cheapest(turns), turns


def test_edits_give_a_chat():
    rng = random.Random(13)
    for _ in range(200):
        turns = [(i, rng.choice(["system", "user", "assistant", "tool", ""]), f"text {i}.") for i in range(rng.randrange(60))]
        _, audit = chat_repair.parse((r[:1], 0) for _, r, _ in turns)
        found = list(chat_repair.apply(audit, iter(turns)))
        assert CHAT.fullmatch("".join(r[:1] for *_, r, _ in found))
        assert all(turns[t][2] == text and (edit == "R" or turns[t][1] == role) for t, edit, role, text in found if edit != "I")


def test_odd_conversations(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello there!"), (1, 2, "assistant", "Hello. \n"), (1, 5, "user", "and then"), (1, 5, "user", "and then"),
            (2, None, "user", "No number?"), (2, None, None, None), (2, 3, "assistant", "None."), (None, 0, "assistant", "No id."),
            (3, 0, "user", " "), (4, 7, "user", "Alone."), (4, 9, "user", "Still alone."), *((5, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3000))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("audit", chat_repair.F.lit("x"))
    found = {r.conv_id: tuple(r)[1:] for r in chat_repair.repair_digests(turns.repartition(5)).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found[1] == (2, 0, 1, 1, 1, 4, "KKKDD", sha("system:Be brief.", "user:Hello there!", "assistant:Hello. \n"))
    assert found[2] == (0, 1, 0, 0, 1, 2, "DKK", sha("user:No number?", "assistant:None."))
    assert found[None] == (0, 0, 0, 0, 0, 2, "D", sha())
    assert found[3] == (0, 1, 0, 0, 0, 2, "D", sha())
    assert found[4] == (1, 0, 0, 0, 1, 1, "KR", sha("user:Alone.", "assistant:Still alone."))
    assert found[5] == (0, 0, 0, 0, 0, 0, "K" * 3000, sha(*(f"{r}:{t}" for c, _, r, t in rows if c == 5)))
    assert chat_repair.repair_digests(turns.limit(0)).count() == 0
