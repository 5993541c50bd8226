"""The stages together, on a small invented corpus and on odd rows."""

from __future__ import annotations

import os

import corpus_pipeline
import numpy as np
import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    text = {k: " ".join(f"{k}{i}" for i in range(300)) for k in ("north", "south", "east")}
    item = "which river runs through the old town of the valley\nthe long grey river does so"
    rows = [(1, text["north"], "en"), (2, text["north"], "en"), (2, text["north"], "en"), (3, f"{text['south']} {item}", "en"),
            (4, f"{text['east']} write to someone@mail.example", None), (5, None, "en"), (6, "123 456", "en"), (None, "a text without id", "en")]
    spark.createDataFrame([(i, t, g, "s", 0) for i, t, g in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect(spark, tables):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {}
    for r in sorted(corpus_pipeline.run(spark, tables).collect(), key=lambda r: r.start):
        texts[r.doc_id] = texts.get(r.doc_id, b"") + r.ids
    texts = {k: tokenizer.decode(np.frombuffer(v, "<u4")[:-1].tolist()) for k, v in texts.items()}
    assert texts.keys() == {1, 4, None} and texts[None] == "a text without id"
    assert texts[4].endswith("write to [EMAIL]")


def test_stages_keep_the_columns_and_take_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        empty = stage(spark, docs.limit(0), tables)
        assert empty.columns == docs.columns and empty.count() == 0


def test_stages_leave_other_columns_alone(spark, tables):
    names = ["score", "entropy", "lang_pred", "_row", "_0", "_lang", "simhash", "group", "spans", "passage", "host"]
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for k, name in enumerate(names):
        docs = docs.withColumn(name, corpus_pipeline.F.concat_ws(":", corpus_pipeline.F.lit(k), "doc_id"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, tables).select(docs.columns).collect()
        assert rows and all(r[name] == (f"{k}:{r.doc_id}" if r.doc_id is not None else f"{k}") for r in rows for k, name in enumerate(names))
