"""Approximate and sampled reports for dashboards and previews.

All are single aggregations with fixed-size per-group state (HyperLogLog++
registers, quantile summaries, counters) or a per-row hash test, so they cost
one pass and one small shuffle whatever the group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.functions.dates import month_start
from nightjar.operators.sales import SALES_COLUMNS, revenue
from nightjar.plans.reports import _fact
from nightjar.sources.tables import Tables, read_table
from nightjar.operators.sales import sales_rows


def approx_distinct_buyers_per_month(spark: SparkSession, tables_dir: str,
                                     rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per month (HyperLogLog++, relative standard
    deviation ``rsd``); live orders with a time and a buyer."""
    orders = (read_table(spark, tables_dir, "sale_orders")
              .filter(F.col("deleted_at").isNull() & F.col("order_ts").isNotNull()
                      & F.col("buyer_id").isNotNull()))
    return (orders.groupBy(month_start("order_ts").alias("month"))
            .agg(F.approx_count_distinct("buyer_id", rsd).alias("n_buyers")))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month.

    ``percentile_approx`` returns values of the data whose rank error is at
    most n / ``accuracy``.
    """
    values = (_fact(spark, tables_dir).groupBy("month", "order_id")
              .agg(revenue().alias("value")))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (values.groupBy("month").agg(q.alias("_q"))
            .select("month", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_top_products(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all order lines (repeats count).

    Counts per product are combined map-side, so the shuffle carries one
    row per product and task; the total is the sum of the same counts (the
    shared sub-plan is computed once).  Shares are exact, which is within any
    error bound.
    """
    lines = read_table(spark, tables_dir, "order_lines")
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return (counts.filter(F.col("product_id").isNotNull())
            .withColumn("share", F.col("n") / total)
            .filter(F.col("share") >= min_share)
            .select("product_id", "share"))


def sample_sales_rows(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                      seed: int = 42) -> DataFrame:
    """A ``fraction`` sample of the sales rows, each month sampled alike.

    Each row is kept when a hash of its key and the seed falls below the
    fraction: an independent draw per row, the same for the same seed
    whatever the partitioning, and no row twice.
    """
    t = Tables(spark, tables_dir)
    rows = sales_rows(t.sale_orders, t.order_lines, t.buyers, t.shops, t.products)
    scale = 1_000_000
    draw = F.pmod(F.xxhash64("order_id", "line_no", F.lit(seed)), F.lit(scale))
    return rows.filter(draw < F.lit(int(round(fraction * scale)))).select(*SALES_COLUMNS)
