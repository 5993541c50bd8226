"""How shops and buyers develop: revenue against earlier months, and buyers who stay away."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.functions.dates import as_date, month_start, ts_literal
from nightjar.operators.sales import revenue, sales_fact
from nightjar.plans.common import with_sales
from nightjar.session import new_run_dir
from nightjar.sources.tables import Tables, read_table

AWAY_MONTHS = 3


def shop_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of every shop in every month with sales in any shop, beside the month
    before and the same month a year earlier, and both changes in percent.

    A month without sales counts 0; months before the first one are null, and so is a
    change from nothing.
    """
    t = Tables(spark, tables_dir)
    sold = (sales_fact(t.sale_orders, t.order_lines).filter("shop_id is not null").groupBy("shop_id", "month")
            .agg(F.round(revenue(), 2).alias("revenue")).checkpoint())
    first, last = sold.agg(F.min("month"), F.max("month")).first()
    shops = sold.select("shop_id").union(t.shops.select("shop_id")).distinct().join(t.shops.select("shop_id", "shop_name"), "shop_id", "left")
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    by_month = Window.partitionBy("shop_id").orderBy("month")

    def change(before: str):
        return F.when(F.col(before) > 0, 100 * (F.col("revenue") - F.col(before)) / F.col(before))

    return (shops.withColumn("month", F.explode(months)).join(sold, ["shop_id", "month"], "left")
            .select("month", "shop_id", "shop_name", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
            .withColumns({"prev_revenue": F.lag("revenue").over(by_month), "year_ago_revenue": F.lag("revenue", 12).over(by_month)})
            .withColumns({"change_pct": change("prev_revenue"), "year_change_pct": change("year_ago_revenue")}))


SHOP_MONTH_OVER_MONTH_SQL = with_sales(""", sold AS (SELECT month, shop_id, round(coalesce(sum(amount), 0), 2) AS revenue FROM sales WHERE shop_id IS NOT NULL GROUP BY 1, 2),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM sold),
grid AS (SELECT m.month, i.shop_id, coalesce(s.revenue, 0) AS revenue
         FROM months m CROSS JOIN (SELECT shop_id FROM shops UNION SELECT shop_id FROM sold) i LEFT JOIN sold s USING (month, shop_id))
SELECT g.month, g.shop_id, n.shop_name, g.revenue, p.revenue AS prev_revenue, y.revenue AS year_ago_revenue,
       CASE WHEN p.revenue > 0 THEN 100 * (g.revenue - p.revenue) / p.revenue END AS change_pct,
       CASE WHEN y.revenue > 0 THEN 100 * (g.revenue - y.revenue) / y.revenue END AS year_change_pct
FROM grid g LEFT JOIN shops n USING (shop_id)
LEFT JOIN grid p ON p.shop_id = g.shop_id AND p.month = g.month - INTERVAL 1 MONTH
LEFT JOIN grid y ON y.shop_id = g.shop_id AND y.month = g.month - INTERVAL 12 MONTH
""")


def active_buyers(orders: DataFrame, buyers: DataFrame, as_of: dt.date) -> DataFrame:
    """Every month and buyer with an order before ``as_of``, the buyer's segment, and
    whether the buyer ``churned``: had no order in the ``AWAY_MONTHS`` months after.
    Only months for which these are over."""
    end = dt.datetime.combine(as_date(as_of), dt.time())
    active = (orders.filter(F.col("deleted_at").isNull() & F.col("buyer_id").isNotNull() & (F.col("order_ts") < ts_literal(end)))
              .select("buyer_id", month_start("order_ts").alias("month")).distinct())
    back = F.lead("month").over(Window.partitionBy("buyer_id").orderBy("month"))
    return (active.withColumn("churned", F.coalesce(back > F.add_months("month", AWAY_MONTHS), F.lit(True)))
            .filter(F.add_months("month", AWAY_MONTHS + 1) <= F.lit(as_date(as_of)))
            .join(buyers.select("buyer_id", "segment"), "buyer_id", "left"))


def buyer_churn(spark: SparkSession, tables_dir: str, as_of=dt.date(2020, 12, 1), out_root: str | None = None) -> DataFrame:
    """Active and churned buyers per month and segment.  The buyers themselves are
    written to ``out_root/buyers``, parted by ``churned``, for the sales team to call."""
    path = f"{out_root or new_run_dir(spark, 'buyer_churn')}/buyers"
    found = active_buyers(read_table(spark, tables_dir, "sale_orders"), read_table(spark, tables_dir, "buyers"), as_of)
    found.write.partitionBy("churned").mode("errorifexists").parquet(path)
    written = spark.read.schema(found.schema).parquet(path)
    return (written.groupBy("month", "segment").agg(F.count("*").alias("n_buyers"), F.count_if("churned").alias("n_churned"))
            .withColumn("churn_rate", F.col("n_churned") / F.col("n_buyers")))


BUYER_CHURN_SQL = """
WITH active AS (SELECT DISTINCT buyer_id, CAST(date_trunc('month', order_ts) AS DATE) AS month FROM sale_orders
                WHERE deleted_at IS NULL AND buyer_id IS NOT NULL AND order_ts < TIMESTAMP '2020-12-01 00:00:00'),
judged AS (SELECT a.*, NOT EXISTS (SELECT 1 FROM active b WHERE b.buyer_id = a.buyer_id AND b.month > a.month
                                   AND b.month <= a.month + INTERVAL 3 MONTH) AS churned
           FROM active a WHERE a.month <= DATE '2020-08-01')
SELECT month, b.segment, count(*) AS n_buyers, count(*) FILTER (WHERE churned) AS n_churned,
       count(*) FILTER (WHERE churned) / count(*) AS churn_rate
FROM judged LEFT JOIN buyers b USING (buyer_id) GROUP BY month, b.segment
"""
