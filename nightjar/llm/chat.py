"""Conversations as training windows of a bounded number of tokens.

Turns are taken in order.  The running sum of their tokens tells where a window
is full; windows end between turns.  Every later window repeats the system turn
and the last turns that fit ``history`` tokens, without loss, so each assistant
text is a target once.  A turn longer than the budget has a window of its own
with what is repeated.

The template writes a turn as ``<s>role``, line break, text, ``</s>``.  Control
strings inside a text get a backslash behind their first character, and lose it
again when the window is read.

A conversation passes through one task, turn by turn; only the turns of the
current window are held, so its length doesn't matter.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.llm.packing import load_encoder, vocabulary

BUDGET = 1024
HISTORY = 256

_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|</?SYS>>)")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\]|</?SYS>>)")
_TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted window."""
    return [(unescape(m[1]).replace("\\n", "\n").replace("\\b", "\\"), unescape(m[2])) for m in _TURN.finditer(formatted)]


def write_turn(role: str, text: str) -> tuple[str, int]:
    """A formatted turn and where its text begins."""
    head = f"<s>{escape(role.replace('\\', '\\b').replace('\n', '\\n'))}\n"
    return f"{head}{escape(text)}</s>", len(head)


def windows(turns: Iterator[tuple[str, str]], tokens: Callable[[str], int], budget: int = BUDGET,
            history: int = HISTORY) -> Iterator[tuple[str, list[tuple[int, int]], int]]:
    """Of one conversation, per window: its text, the spans with loss in code
    points, and how many turns at its start are repeated."""
    system, held = (0, ""), []  # (tokens, formatted turn)
    spans, repeated, used, length, parts = [], 0, 0, 0, []
    for number, (role, text) in enumerate(turns):
        turn, begin = write_turn(role, text)
        size = tokens(turn)
        if len(parts) > repeated and used + size > budget:
            yield "".join(parts), spans, repeated
            sums = list(accumulate((n for n, _ in held), initial=0))
            room = max(0, min(history, budget - size - system[0]))
            first = bisect_left(sums, sums[-1] - room)
            held = held[first:]
            parts = [t for _, t in [system, *held] if t]
            spans, repeated, used, length = [], len(parts), system[0] + sums[-1] - sums[first], sum(map(len, parts))
        if role == "assistant":
            spans.append((length + begin, length + len(turn) - len("</s>")))
        parts.append(turn)
        used, length = used + size, length + len(turn)
        if number == 0 and role == "system":
            system = (size, turn)
        else:
            held.append((size, turn))
    if parts:
        yield "".join(parts), spans, repeated


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    while found := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)


def chat_windows(turns: DataFrame, ranks_path: str, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Training windows of all conversations (conv_id, turn, role, text):
    conv_id, ``window``, its ``text``, the ``loss`` spans and ``repeated`` turns.

    Null roles and texts are empty.  Rows without conv_id are one conversation.
    Equal turn numbers are ordered by role and text, and every row is a turn.
    """
    files = vocabulary(turns.sparkSession, ranks_path)
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
                        ("loss", pa.list_(pa.list_(pa.int64()))), ("repeated", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(*files.value)
        found = ((conv, k, *w) for conv, rows in groupby(_rows(batches), lambda r: r[0])
                 for k, w in enumerate(windows(((role, text) for _, role, text in rows), lambda t: len(encoder.encode(t)) // 4, budget, history)))
        yield from _batches(found, schema)

    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInArrow(run, "conv_id long, window long, text string, loss array<array<bigint>>, repeated long"))


def conversation_digests(turns: DataFrame, ranks_path: str) -> DataFrame:
    """What the windows of each conversation hold, read back from their text:
    the turns, and all that bears loss."""
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_windows", pa.int64())])

    def read(conv: int | None, rows: Iterator[tuple]) -> tuple:
        said, learnt = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = n_windows = 0
        for _, text, loss, repeated in rows:
            for role, words in read_turns(text)[repeated:]:
                said.update(f"{role}\n{words}\n".encode())
                n_turns += 1
            for start, end in loss:
                target = unescape(text[start:end])
                learnt.update(target.encode())
                loss_chars += len(target)
            chars, n_windows = chars + len(text), n_windows + 1
        return conv, n_turns, said.hexdigest(), loss_chars, learnt.hexdigest(), chars, n_windows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((read(conv, rows) for conv, rows in groupby(_rows(batches), lambda r: r[0])), schema)

    return (chat_windows(turns, ranks_path).repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .select("conv_id", "text", "loss", "repeated")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long"))
