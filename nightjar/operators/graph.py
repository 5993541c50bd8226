"""Connected components of a graph given by its edges.

The edges are rewritten round by round until every node points at the
smallest node of its component.  A round first hangs all larger neighbours of
a node on its smallest neighbour, then does the same with the smaller ones, so
a chain folds together and the rounds grow with the logarithm of its length,
not with the length itself (the alternating star contraction of Kiveris and
others, "Connected Components in MapReduce and Beyond", 2014).  The smallest
neighbour is a partial (map-side) aggregate.  Edges are checkpointed every
round, which cuts the lineage and lets a lost executor redo one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (columns a, b) that has a
    smaller node in its component; the smallest node itself has no row.

    Loops, repeated edges and either direction are allowed; edges with a null
    end are ignored.
    """
    pairs = (edges.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component"))
             .filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("id") != F.col("component")))
             .distinct().checkpoint())
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(id, component))")).first()
        if state == before or state[0] == 0:
            return pairs
        before = state
        both = pairs.union(pairs.select("component", "id")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.min("other").alias("_m"))
        hung = (both.join(smallest, "node").filter(F.col("other") > F.col("node"))
                .select(F.col("other").alias("id"), F.least("_m", "node").alias("component")).distinct())
        smallest = hung.groupBy("id").agg(F.min("component").alias("_m"))
        pairs = (hung.join(smallest, "id").select(F.col("component").alias("id"), F.col("_m").alias("component"))
                 .filter(F.col("id") != F.col("component"))
                 .union(smallest).distinct().checkpoint())


def min_label_components(links: DataFrame, records: DataFrame) -> DataFrame:
    """(id, component) for every record: the smallest id reachable through
    shared keys.  ``links`` has columns (id, key); ``records`` has id."""
    links = links.select("id", "key").filter(F.col("key").isNotNull()).distinct()
    first = links.groupBy("key").agg(F.min("id").alias("_first"))
    edges = links.join(first, "key").select(F.col("id").alias("a"), F.col("_first").alias("b"))
    return (records.select("id").distinct().join(connected_components(edges), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
