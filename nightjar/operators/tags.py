"""Orders with labels: tags normalised, collapsed per order (wide form) or one
row per order and tag (long form)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions.text import norm_tag


def normalised_tags(tags: DataFrame) -> DataFrame:
    """(order_id, tag, tagged_at) with tags normalised; empty and null dropped."""
    return (tags.select("order_id", norm_tag("tag").alias("tag"), "tagged_at")
            .filter(F.col("tag").isNotNull()))


def first_tagged(orders: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per order of ``orders`` and normalised tag with the earliest tagging
    time.  Tags of other orders are left out before anything is shuffled.

    A hash aggregate with map-side combine: repeated rows and spelling
    variants collapse before the shuffle.
    """
    own = tags.join(orders.select("order_id"), "order_id", "left_semi")
    return (normalised_tags(own).groupBy("order_id", "tag")
            .agg(F.min("tagged_at").alias("first_tagged_at")))


def tags_long(orders: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per order of ``orders`` and distinct normalised tag; an order
    without a tag gives one row with null tag."""
    return (orders.select("order_id")
            .join(first_tagged(orders, tags), "order_id", "left")
            .select("order_id", "tag", "first_tagged_at"))


def tags_wide(orders: DataFrame, tags: DataFrame) -> DataFrame:
    """``orders`` with ``tags`` (sorted distinct normalised tags, null when
    none), ``tags_text`` (joined with ', ') and ``n_tags`` (0 when none).

    The per-order tag list is built after the (order_id, tag) pairs are
    already distinct, so each collected group is one order's tags.
    """
    per_order = (first_tagged(orders, tags).groupBy("order_id")
                 .agg(F.array_sort(F.collect_list("tag")).alias("tags")))
    return (orders.join(per_order, "order_id", "left")
            .withColumn("tags_text", F.array_join("tags", ", "))
            .withColumn("n_tags", F.when(F.col("tags").isNull(), F.lit(0))
                        .otherwise(F.size("tags")).cast("bigint")))
