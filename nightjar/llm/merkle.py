"""Fingerprints of documents that show where two versions differ.

A text is a tree: paragraphs are its leaves, runs of paragraphs are sections, and
the root covers all.  A paragraph ends behind a line break or full stop.  Where a
section ends depends on the last paragraph's hash alone, so an insertion changes
its own section and leaves the others as they are.

A fingerprint is written as ``root|sections|paragraphs``: the root's hash, each
section's hash and number of paragraphs, and the paragraphs' hashes.  Equal roots
mean equal texts; otherwise only sections without an equal one need a look.

Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAF = 8


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null counts as empty, which is one empty
    paragraph."""
    pieces = F.split(F.coalesce(text, F.lit("")), r"(?<=[.\n])(?!\z)", -1)
    leaves = F.array_join(F.transform(pieces, lambda p: F.substring(F.md5(p), 1, LEAF)), ",")
    # one paragraph in sixteen has a hash that ends in 0 and closes its section
    sections = F.transform(F.split(leaves, "(?<=0),"), lambda s: F.concat(
        F.substring(F.md5(s), 1, 2 * LEAF), F.lit(":"), ((F.length(s) + 1) / (LEAF + 1)).cast("int").cast("string")))
    sections = F.array_join(sections, ",")
    return F.concat_ws("|", F.md5(sections), sections, leaves)


def _part(print_: Column, k: int) -> Column:
    return F.split(F.split_part(print_, F.lit("|"), F.lit(k)), ",")


def likeness(a: Column, b: Column) -> Column:
    """Share of the different paragraphs of two fingerprinted texts that both
    have, however often: 1 for equal texts, 0 if they have none in common."""
    x, y = _part(a, 3), _part(b, 3)
    return F.when(F.split_part(a, F.lit("|"), F.lit(1)) == F.split_part(b, F.lit("|"), F.lit(1)), F.lit(1.0)).otherwise(
        F.size(F.array_intersect(x, y)) / F.size(F.array_union(x, y)))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Numbers (from 0) of the paragraphs of ``a`` that lie in a section ``b``
    doesn't have and are themselves not in ``b``."""
    sections, known, leaves = _part(a, 2), _part(b, 2), _part(a, 3)
    # a section's place: how many paragraphs stand before it
    spans = F.aggregate(sections, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("open")), lambda acc, s: F.struct(
        (acc.at + F.split_part(s, F.lit(":"), F.lit(2)).cast("int")).alias("at"),
        F.when(F.array_contains(known, s), acc.open).otherwise(F.concat(acc.open, F.sequence(
            acc.at, acc.at + F.split_part(s, F.lit(":"), F.lit(2)).cast("int") - 1))).alias("open")), lambda acc: acc.open)
    return F.filter(spans, lambda i: ~F.array_contains(_part(b, 3), F.get(leaves, i)))


def compare_versions(docs: DataFrame) -> DataFrame:
    """Adds to every row (text, edited, next_text) the fingerprints of the text
    and its edited version, and how like the text's is to the edited and to the
    next text's."""
    return (docs.withColumn("fingerprint", fingerprint(F.col("text")))
            .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
            .withColumn("_next", fingerprint(F.col("next_text")))
            .withColumn("near_edited", likeness(F.col("fingerprint"), F.col("edited_fingerprint")))
            .withColumn("near_next", likeness(F.col("fingerprint"), F.col("_next"))).drop("_next"))
