"""Packing tokenised documents into training sequences of one length.

Documents are placed as they come (sum-of-squares packing, Csirik and others,
"On the Sum-of-Squares Algorithm for Bin Packing", 2006).  A level array holds
how many open windows are filled up to every length; a document goes where the
sum of the squares of these counts stays smallest, which keeps windows of many
different levels open, so that later documents find one they complete.  Of a
document longer than a window, whole windows are cut off first.

Every task packs its own documents, so nothing is shuffled.  Open windows are
closed when the task ends or ``max_open`` is reached: the emptiest are cut up to
complete the fullest, and what is left at last becomes sequences whose lengths
are powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.words import small_batches
from nightjar.sources.tables import read_table

WINDOW = 2048
END_ID = 1
MAX_OPEN = 4096
_ROWS_OUT = 2000

# The split pattern that belongs to the vocabulary's rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The mark between texts; it is one id where a text quotes it, too.
SPECIAL = {"<|endoftext|>": 50256}

PIECES = ("start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


class Encoder:
    """Byte-pair ids of texts as little-endian 32-bit integers.

    The split pattern runs out of stack on some 700,000 blanks or line breaks in a
    row; the slower tokenizer that the vocabulary's JSON ``model`` describes then
    gives the same ids.
    """

    def __init__(self, ranks: bytes, model: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens=SPECIAL)
        self._model = model

    def encode(self, text: str) -> bytes:
        try:
            ids = self._bpe.encode(text, allowed_special="all")
        except ValueError:
            ids = self._without_pattern.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    @cached_property
    def _without_pattern(self):
        from tokenizers import Tokenizer  # rarely needed, and large

        return Tokenizer.from_str(self._model.decode())


@lru_cache(1)
def load_encoder(ranks: bytes, model: bytes) -> Encoder:
    return Encoder(ranks, model)


def read_vocabulary(ranks_path: str) -> tuple[bytes, bytes]:
    """What ``load_encoder`` takes: the rank file and the JSON file beside it."""
    files = []
    for path in (ranks_path, f"{os.path.splitext(ranks_path)[0]}.json"):
        with open(path, "rb") as f:
            files.append(f.read())
    return tuple(files)


def vocabulary(spark: SparkSession, ranks_path: str) -> Broadcast:
    """``read_vocabulary`` for the tasks of a job."""
    return spark.sparkContext.broadcast(read_vocabulary(ranks_path))


class Piece:
    """Consecutive ids of one document: its row, their place in it, the ids."""

    __slots__ = ("row", "start", "ids")

    def __init__(self, row: tuple, start: int, ids: bytes):
        self.row, self.start, self.ids = row, start, ids

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return Piece(self.row, self.start, self.ids[:4 * n]), Piece(self.row, self.start + n, self.ids[4 * n:])


class Packer:
    """Places pieces into windows; hands out each window when it is complete."""

    def __init__(self, size: int = WINDOW, max_open: int = MAX_OPEN):
        self.size, self.max_open = size, max_open
        self.levels = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def level_for(self, n: int) -> int:
        """The fill level at which a piece of ``n`` ids changes the sum of
        squares least, 0 for a new window; the fullest of equals."""
        left, after = self.levels[:self.size - n + 1], self.levels[n:]
        change = 2 * (after - left) + 2
        change[0] -= 1
        change[-1] -= 1 + 2 * after[-1]
        change[1:][left[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(change[::-1].argmin())

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece) >= self.size:
            whole, piece = piece.cut(self.size)
            yield [whole]
        if not len(piece):
            return
        level = self.level_for(len(piece))
        window = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        window.append(piece)
        level += len(piece)
        if level == self.size:
            yield window
            return
        self.open[level].append(window)
        self.levels[level] += 1
        if self.levels.sum() > self.max_open:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """All open windows, completed with pieces of the emptiest ones."""
        windows = deque((level, w) for level in sorted(self.open) for w in self.open[level])
        self.levels[:] = 0
        self.open.clear()
        spare = deque()
        while windows:
            level, window = windows.pop()
            while level < self.size and (spare or windows):
                if not spare:
                    spare.extend(windows.popleft()[1])
                    continue
                piece = spare.popleft()
                if len(piece) > self.size - level:
                    piece, rest = piece.cut(self.size - level)
                    spare.appendleft(rest)
                window.append(piece)
                level += len(piece)
            if level < self.size:
                spare = deque(window)
            else:
                yield window
        left = sum(map(len, spare))
        while left:
            take = min(self.size, 1 << (left.bit_length() - 1))
            left -= take
            window = []
            while take:
                piece = spare.popleft()
                if len(piece) > take:
                    piece, rest = piece.cut(take)
                    spare.appendleft(rest)
                window.append(piece)
                take -= len(piece)
            yield window


def pack_documents(docs: DataFrame, ranks_path: str, keep: list[str], window: int = WINDOW, end_id: int = END_ID,
                   max_open: int = MAX_OPEN) -> DataFrame:
    """Pieces of documents in sequences of at most ``window`` ids.

    docs: text and the columns ``keep``, which every piece carries.  Each text's
    ids (null: none) are followed by ``end_id``.  Returns per piece: ``start``
    and ``length`` in its document of ``doc_tokens`` ids, ``sequence_id`` and
    ``offset`` there, and the ``ids`` as little-endian unsigned 32-bit integers.
    Repeated rows are packed as often as they come.

    ranks_path: the vocabulary's rank file, read where the job is started.
    """
    files = vocabulary(docs.sparkSession, ranks_path)
    rows = small_batches(docs).select(F.col("text").alias("_text"), *keep)
    schema = rows.drop("_text").schema
    names = [*keep, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = load_encoder(*files.value), Packer(window, max_open)
        end, sequence = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId() << 40
        types = None

        def windows() -> Iterator[list[Piece]]:
            nonlocal types
            for batch in batches:
                types = [c.type for c in batch.columns[1:]]
                others = [c.to_pylist() for c in batch.columns[1:]]
                for i, text in enumerate(batch.column(0)):
                    ids = encoder.encode(text.as_py() or "") + end
                    yield from packer.add(Piece((len(ids) // 4, *(c[i] for c in others)), 0, ids))
            yield from packer.close()

        def table() -> pa.RecordBatch:
            columns = list(zip(*found))
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(columns[6:], types)), *(pa.array(c, pa.int64()) for c in columns[:5]),
                 pa.array(columns[5], pa.binary())], names=names)

        found: list[tuple] = []
        for pieces in windows():
            offset = 0
            for p in pieces:
                found.append((p.start, len(p), p.row[0], sequence, offset, p.ids, *p.row[1:]))
                offset += len(p)
            sequence += 1
            if len(found) >= _ROWS_OUT:
                yield table()
                found.clear()
        if found:
            yield table()

    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), PIECES])
    return rows.mapInArrow(run, fields)


def rank_file(folder: str | None = None) -> str:
    """The rank file of the 50k byte vocabulary in a folder of tokenizers."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every id of ``documents`` lies in the packed sequences, with a
    checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, tables, "documents"), rank_file(), ["doc_id"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
