"""A document corpus made ready for training a language model, stage by stage.

Every stage reads what the one before it has written.  ``run`` applies them to
``documents``; the last stage returns the packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm import decontamination, language_id, packing, pii, simhash
from nightjar.session import new_run_dir
from nightjar.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language; ``lang`` becomes the predicted one.  Texts
    that are null or have no letter are rejected."""
    plain = docs.select("text", *(F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(docs.columns) if c != "lang"))
    marked = language_id.with_language(plain, language_id.sample_texts(docs), plain.columns[1:])
    return (marked.filter(F.col("lang_pred") != language_id.UNKNOWN)
            .select(*(F.col("lang_pred" if c == "lang" else f"_{i}").alias(c) for i, c in enumerate(docs.columns))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the terms that give it away
    replaced; ``n_chars`` follows the new text."""
    return pii.sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of tokenised documents in training sequences, with their ids."""
    return packing.pack_documents(docs, packing.rank_file(), ["doc_id"])


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("PII", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` of ``sf_dir``, each written below the
    shared folder and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
