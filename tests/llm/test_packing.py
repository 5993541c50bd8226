"""Packing: ids equal those of the reference tokenizer, every id lies in one
piece, and no sequence needs padding.  All texts are invented."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from nightjar.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


TEXTS = ["", " ", "a", " a b ", "two  blanks", "line \n next\n\n x\t y ", "it's we'll 12 345,6 !? <|endoftext|> é ü 漢字   x　 y",
         "word " * 5000, "x" * 9000, "\na\nb a", "a\n", "\t", "a\r\nb", "a \u00a0b", "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>\n", "x\x1fy z", "Été. Ça va ? " * 700]


def test_ids_equal_the_tokenizers(tokenizer):
    encoder = packing.load_encoder(*packing.read_vocabulary(packing.rank_file()))
    for text in [*TEXTS, "x" + " " * 1_000_000 + "y", "\n" * 1_000_000]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("max_open", [4096, 3])
def test_every_id_lies_in_one_piece_without_padding(spark, tokenizer, max_open):
    rng = random.Random(2)
    rows = [(i, t, "x") for i, t in enumerate([None, *TEXTS, *(" ".join(rng.choices(["red", "blue", "Straße"], k=rng.randrange(3000))) for _ in range(60))])]
    docs = spark.createDataFrame([*rows, (None, "no id", None)], "doc_id long, text string, length string")
    found = packing.pack_documents(docs.repartition(3), packing.rank_file(), ["doc_id"], max_open=max_open).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text, _ in [*rows, (None, "no id", None)]:
        pieces = sorted(by_doc.pop(i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    assert not by_doc
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        length = sum(r.length for r in pieces)
        assert length <= 2048 and length & (length - 1) == 0
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
    assert packing.pack_documents(docs.limit(0), packing.rank_file(), ["doc_id"]).count() == 0


def test_level_has_the_least_sum_of_squares():
    rng, packer = random.Random(3), packing.Packer(size=16)
    for _ in range(500):
        n = rng.randrange(1, 16)
        before = packer.levels.copy()

        def squares(level):
            after = before.copy()
            after[level] -= level > 0
            after[level + n] += level + n < 16
            return int((after ** 2).sum())

        fitting = [h for h in range(17 - n) if h == 0 or before[h]]
        assert squares(packer.level_for(n)) == min(map(squares, fitting))
        for _ in packer.add(packing.Piece((), 0, bytes(4 * n))):
            pass
