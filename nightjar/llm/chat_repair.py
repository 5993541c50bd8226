"""Conversations repaired so that their turns follow one another as in a chat.

A repaired conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn.  Broken ones are parsed all the same (generalised LR
parsing with a graph-structured stack; Tomita, "Efficient Parsing for Natural
Language", 1985): every turn can be kept, given another role or deleted, and turns
without text can be inserted before it, each at a cost.  All parses go on side by
side.  Where two have the same top of the stack, what can follow is the same, so only
the one with the smaller cost, or else the smaller list of edits, lives on.

Of a conversation, the parse holds six bytes a turn and at most six stacks.  Texts
are not needed for it; they pass by once more, one at a time, when the edits are
carried out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The LR table of  chat: nothing | pairs | s pairs   and   pairs: u a | pairs u a.
# A turn is its role's first letter.  By state and letter, the state that follows:
SHIFT = {(0, "s"): 2, (0, "u"): 3, (2, "u"): 3, (3, "a"): 6, (1, "u"): 4, (5, "u"): 4, (4, "a"): 7}
# States in which a rule is complete, with the length of its right side; by the state
# below it, the state that follows.  In the states of ACCEPT the conversation may end.
REDUCE = {6: 2, 7: 3}
GOTO = {0: 1, 2: 5}
ACCEPT = (0, 1, 5)

ROLES = {"u": "user", "a": "assistant"}
RETAG, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
BLANKS = " \t\n\x0b\f\r"

Stack = tuple[int, ...]

# What happens at a turn: up to two inserted before it, then keep, rerole or delete.
STEPS = [n * "I" + edit for n in range(3) for edit in "DKR"]
_TOPS = 6


@cache
def advance(stack: Stack, letter: str) -> Stack | None:
    """The stack behind a turn, None if the grammar has no such turn here."""
    if (state := SHIFT.get((stack[-1], letter))) is None:
        return None
    stack = *stack, state
    while stack[-1] in REDUCE:
        stack = stack[:-REDUCE[stack[-1]]]
        stack = *stack, GOTO[stack[-1]]
    return stack


@cache
def insertable(stack: Stack) -> str:
    """The role that can be inserted here; there is always one."""
    return next(r for r in ROLES if advance(stack, r))


@cache
def moves(stack: Stack, letter: str, fault: int) -> list[tuple[int, str, Stack]]:
    """All that can be done at a turn: cost, step and stack, the best for every top."""
    best: dict[int, tuple[int, str, Stack]] = {}
    for n in range(3):
        found = [(DELETE, "D", stack)]
        if fault not in (BLANK, DUPLICATE):
            left = CUT_OFF if fault == TRUNCATED else 0
            found += [(left, "K", advance(stack, letter)), (left + RETAG, "R", advance(stack, insertable(stack)))]
        for cost, edit, after in found:
            if after:
                move = n * INSERT + cost, n * "I" + edit, after
                best[after[-1]] = min(best.get(after[-1], move), move)
        stack = advance(stack, insertable(stack))
    return list(best.values())


def parse(turns: Iterable[tuple[str, int]]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation, given as the first
    letter of every role and the turn's fault (0 for none); of equal ones the edits
    that come first in ASCII.

    No list of edits is the beginning of another one at the same turn, as both have
    a letter other than I for every turn.  So the order of two lists never changes
    again, and the stacks are held in that order in place of the lists.
    """
    stacks: list[tuple[int, Stack]] = [(0, (0,))]
    links = bytearray()
    for letter, fault in turns:
        best: dict[int, tuple[int, int, str, Stack]] = {}
        for order, (cost, stack) in enumerate(stacks):
            for more, step, after in moves(stack, letter, fault):
                found = cost + more, order, step, after
                if after[-1] not in best or found < best[after[-1]]:
                    best[after[-1]] = found
        kept = sorted(best.values(), key=lambda x: x[1:3])
        stacks = [(cost, after) for cost, _, _, after in kept]
        links += bytes(order * 16 + STEPS.index(step) for _, order, step, _ in kept).ljust(_TOPS, b"\0")
    ends = []
    for order, (cost, stack) in enumerate(stacks):
        n = 0
        while stack[-1] not in ACCEPT:
            stack, n = advance(stack, insertable(stack)), n + 1
        ends.append((cost + n * INSERT, order, n))
    cost, order, n = min(ends)
    steps = [n * "I"]
    for at in range(len(links) - _TOPS, -1, -_TOPS):
        order, step = divmod(links[at + order], 16)
        steps.append(STEPS[step])
    return cost, "".join(reversed(steps))


def apply(edits: str, turns: Iterator[tuple]) -> Iterator[tuple]:
    """(turn, edit, role, text) of a repaired conversation; inserted turns have no
    number and no text."""
    stack: Stack = (0,)
    for edit in edits:
        turn, role, text = (None, "", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit in "IR":
            role = ROLES[insertable(stack)]
        stack = advance(stack, role[:1])
        yield turn, edit, role, text


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    while found := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)


def _turns(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                        F.md5(text).alias("_text"))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Every conversation in one task, its turns by number, null first."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "role", "_text")


def find_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation (conv_id, turn, role, text): ``gaps`` in the numbers of its
    turns, how many are ``blank``, ``duplicate`` or ``truncated``, counting the first
    that fits, how many neighbours have roles that cannot follow each other
    (``illegal``), and the ``cost`` and ``audit`` of its cheapest repair.

    Blank turns and those whose role and text came before must go; truncated ones,
    which do not end in ``.``, ``!`` or ``?``, cost ``CUT_OFF`` where they stay.  Null
    roles and texts are empty.  Equal turn numbers are ordered by role and text.  Rows
    without conv_id are one conversation.  Other columns are not looked at.
    """
    end = F.rtrim("text", F.lit(BLANKS))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "_text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = (F.when(F.col("_blank"), BLANK).when(again, DUPLICATE).when(F.col("_cut"), TRUNCATED).otherwise(0))
    rows = (_turns(turns).withColumn("_blank", end == "").withColumn("_cut", ~F.right(end, F.lit(1)).isin(".", "!", "?")).drop("text")
            .withColumn("fault", fault))
    fields = "gaps", "blank", "duplicate", "truncated", "illegal", "cost"
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in fields), ("audit", pa.string())])

    def repair(conv: int | None, rows: Iterator[tuple]) -> tuple:
        counts, illegal, distinct, lowest, last, before = [0] * 4, 0, 0, None, None, None

        def read() -> Iterator[tuple[str, int]]:
            nonlocal illegal, distinct, lowest, last, before
            for _, turn, letter, fault in rows:
                counts[fault] += 1
                illegal += before is not None and before + letter not in ("su", "ua", "au")
                distinct += turn is not None and turn != last
                lowest, last, before = turn if lowest is None else lowest, turn, letter
                yield letter, fault

        cost, audit = parse(read())
        return conv, last - lowest + 1 - distinct if distinct else 0, *counts[1:], illegal, cost, audit

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((repair(conv, rows) for conv, rows in groupby(_rows(batches), lambda r: r[0])), schema)

    return (_in_order(rows).select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), "fault")
            .mapInArrow(run, f"conv_id long, {', '.join(f'{c} long' for c in fields)}, audit string"))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits of ``repairs``, as
    ``find_repairs`` gives them: conv_id, ``place`` from 0, the former ``turn``, the
    ``edit`` (K, R or I), role and text.  A conversation's rows follow one another."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    audits = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit("").alias("_text"))
    both = audits.withColumn("_n", F.lit(0)).unionByName(_turns(turns).withColumn("_n", F.lit(1)))

    def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, own in groupby(rows, lambda r: r[0]):
            edits = next(own)[3]
            for place, row in enumerate(apply(edits, (r[1:] for r in own))):
                yield conv, place, *row

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(edited(_rows(batches)), schema)

    return (_in_order(both, "_n").select("conv_id", "turn", "role", "text")
            .mapInArrow(run, "conv_id long, place long, turn long, edit string, role string, text string"))


def repair_digests(turns: DataFrame) -> DataFrame:
    """``find_repairs`` with ``repaired_sha256``, a checksum of the repaired turns as
    lines of role, colon and text."""
    schema = pa.schema([("_conv", pa.int64()), ("_sha256", pa.string())])

    def digest(rows: Iterator[tuple]) -> str:
        said = hashlib.sha256()
        for _, place, role, text in rows:
            said.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        return said.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((conv, digest(rows)) for conv, rows in groupby(_rows(batches), lambda r: r[0])), schema)

    repairs = find_repairs(turns).checkpoint()
    digests = repaired_turns(turns, repairs).select("conv_id", "place", "role", "text").mapInArrow(run, "_conv long, _sha256 string")
    return (repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
            .select(*repairs.columns, F.coalesce("_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
