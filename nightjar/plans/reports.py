"""BI reports over the sales rows and the order table.

"Sales rows" are the nightly extract's rows without a window: current lines
(latest load per order line) of live orders with an order time, unknown
orders excluded.  Every report aggregates them with partial (map-side)
aggregation first and joins reference names onto the aggregated result, which
is far smaller than the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.functions.dates import month_start
from nightjar.functions.text import norm_code
from nightjar.operators.sales import revenue, sales_fact
from nightjar.operators.tags import normalised_tags
from nightjar.plans.common import with_sales
from nightjar.sources.tables import Tables, read_table

# The delivery service product: present on a large share of lines.
DELIVERY_PRODUCT_ID = 100000


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sales_fact(t.sale_orders, t.order_lines)


def _live_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders not deleted and with an order time, with their month."""
    return (read_table(spark, tables_dir, "sale_orders")
            .filter(F.col("deleted_at").isNull() & F.col("order_ts").isNotNull())
            .withColumn("month", month_start("order_ts")))


# --- monthly sales by shop ------------------------------------------------------------

def monthly_sales_by_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue, orders and lines per shop (null shop its own group)."""
    agg = (_fact(spark, tables_dir).groupBy("month", "shop_id")
           .agg(F.countDistinct("order_id").alias("n_orders"),
                F.count(F.lit(1)).alias("n_lines"),
                F.sum("qty").alias("qty_sum"),
                revenue().alias("revenue")))
    shops = read_table(spark, tables_dir, "shops").select("shop_id", "shop_name", "region_name")
    return (agg.join(shops, "shop_id", "left")
            .select("month", "shop_id", "shop_name", "region_name", "n_orders", "n_lines",
                    "qty_sum", "revenue"))


MONTHLY_SALES_BY_SHOP_SQL = with_sales("""
SELECT s.month, s.shop_id, sh.shop_name, sh.region_name, count(DISTINCT s.order_id) AS n_orders,
       count(*) AS n_lines, sum(s.qty) AS qty_sum, coalesce(sum(s.amount), 0) AS revenue
FROM sales s LEFT JOIN shops sh ON sh.shop_id = s.shop_id
GROUP BY s.month, s.shop_id, sh.shop_name, sh.region_name
""")


# --- monthly sales by category --------------------------------------------------------

def monthly_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and quantity per product category (unknown: null)."""
    products = read_table(spark, tables_dir, "products").select("product_id", "category")
    return (_fact(spark, tables_dir).join(products, "product_id", "left")
            .groupBy("month", "category")
            .agg(F.countDistinct("order_id").alias("n_orders"),
                 F.sum("qty").alias("qty_sum"),
                 revenue().alias("revenue")))


MONTHLY_SALES_BY_CATEGORY_SQL = with_sales("""
SELECT s.month, p.category, count(DISTINCT s.order_id) AS n_orders, sum(s.qty) AS qty_sum,
       coalesce(sum(s.amount), 0) AS revenue
FROM sales s LEFT JOIN products p ON p.product_id = s.product_id
GROUP BY s.month, p.category
""")


# --- buyer monthly revenue ------------------------------------------------------------------

def buyer_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and order count per buyer, with name and segment."""
    agg = (_fact(spark, tables_dir).groupBy("month", "buyer_id")
           .agg(F.countDistinct("order_id").alias("n_orders"), revenue().alias("revenue")))
    buyers = read_table(spark, tables_dir, "buyers").select("buyer_id", "buyer_name", "segment")
    return (agg.join(buyers, "buyer_id", "left")
            .select("month", "buyer_id", "buyer_name", "segment", "n_orders", "revenue"))


BUYER_MONTHLY_REVENUE_SQL = with_sales("""
SELECT s.month, s.buyer_id, b.buyer_name, b.segment, count(DISTINCT s.order_id) AS n_orders,
       coalesce(sum(s.amount), 0) AS revenue
FROM sales s LEFT JOIN buyers b ON b.buyer_id = s.buyer_id
GROUP BY s.month, s.buyer_id, b.buyer_name, b.segment
""")


# --- top products per month ---------------------------------------------------------------

def top_products_per_month(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue in each month.

    Ranking runs on the per-(month, product) aggregate; ``row_number() <= k``
    lets Spark cut each month to ``k`` rows per task before the window's
    shuffle, so a month with many products never gathers in one task whole.
    """
    per_product = (_fact(spark, tables_dir).filter(F.col("product_id").isNotNull())
                   .groupBy("month", "product_id").agg(revenue().alias("revenue")))
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    top = (per_product.withColumn("rank", F.row_number().over(w))
           .filter(F.col("rank") <= k))
    products = read_table(spark, tables_dir, "products").select("product_id", "product_name")
    return (top.join(products, "product_id", "left")
            .select("month", F.col("rank").cast("int"), "product_id", "product_name", "revenue"))


TOP_PRODUCTS_PER_MONTH_SQL = with_sales("""
SELECT t.month, CAST(t.rank AS INTEGER) AS rank, t.product_id, p.product_name, t.revenue FROM (
  SELECT month, product_id, revenue,
         row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_id ASC) AS rank
  FROM (SELECT month, product_id, coalesce(sum(amount), 0) AS revenue FROM sales
        WHERE product_id IS NOT NULL GROUP BY month, product_id)) t
LEFT JOIN products p ON p.product_id = t.product_id
WHERE t.rank <= 10
""")


# --- ABC classes of products ------------------------------------------------------------------

# Cumulative revenue shares closing class A and class B.
ABC_LIMITS = (0.80, 0.95)


def product_abc_classes(spark: SparkSession, tables_dir: str, limits=ABC_LIMITS) -> DataFrame:
    """ABC classes of the products sold in each month.

    Products with positive revenue in a month are ranked by revenue (ties by
    product id).  A product is in class A while the share of the month's
    revenue taken by the products ranked above it is below 80%, in B while
    it is below 95%, else in C; so the product crossing a limit still joins
    the higher class.  ``cum_share`` is the share up to and including the
    product.  The ranking runs on the per-(month, product) aggregate, so a
    month's task holds at most one row per catalogue product.
    """
    a_limit, b_limit = limits
    per_product = (_fact(spark, tables_dir).filter(F.col("product_id").isNotNull())
                   .groupBy("month", "product_id").agg(revenue().alias("revenue"))
                   .filter(F.col("revenue") > 0))
    order = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (per_product
              .withColumn("rank", F.row_number().over(order).cast("int"))
              .withColumn("_upto", F.sum("revenue").over(running))
              .withColumn("_total", F.sum("revenue").over(Window.partitionBy("month"))))
    before = (F.col("_upto") - F.col("revenue")) / F.col("_total")
    abc = F.when(before < a_limit, "A").when(before < b_limit, "B").otherwise("C")
    return ranked.select("month", "product_id", "revenue", "rank",
                         (F.col("_upto") / F.col("_total")).alias("cum_share"),
                         abc.alias("abc_class"))


PRODUCT_ABC_CLASSES_SQL = with_sales("""
SELECT month, product_id, revenue, CAST(rank AS INTEGER) AS rank, upto / total AS cum_share,
       CASE WHEN (upto - revenue) / total < 0.80 THEN 'A'
            WHEN (upto - revenue) / total < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT month, product_id, revenue,
             row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_id ASC) AS rank,
             sum(revenue) OVER (PARTITION BY month ORDER BY revenue DESC, product_id ASC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
             sum(revenue) OVER (PARTITION BY month) AS total
      FROM (SELECT month, product_id, coalesce(sum(amount), 0) AS revenue FROM sales
            WHERE product_id IS NOT NULL GROUP BY month, product_id)
      WHERE revenue > 0)
""")


# --- delivery share -----------------------------------------------------------------------

def delivery_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of orders per month carrying a delivery service line.

    Two aggregation levels: per order (has a delivery line, delivery
    revenue), then per month; the order level is on the join's partitioning.
    """
    is_delivery = F.col("product_id") == DELIVERY_PRODUCT_ID
    per_order = (_fact(spark, tables_dir).groupBy("month", "order_id")
                 .agg(F.max(F.when(is_delivery, 1).otherwise(0)).alias("has_delivery"),
                      F.sum(F.when(is_delivery, F.col("amount"))).alias("delivery_amount")))
    return (per_order.groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("has_delivery").cast("bigint").alias("n_delivery"),
                 F.coalesce(F.sum("delivery_amount"), F.lit(0.0)).alias("delivery_revenue"))
            .withColumn("share", F.col("n_delivery") / F.col("n_orders"))
            .select("month", "n_orders", "n_delivery", "share", "delivery_revenue"))


DELIVERY_SHARE_SQL = with_sales("""
SELECT month, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT order_id) FILTER (WHERE product_id = 100000) AS n_delivery,
       count(DISTINCT order_id) FILTER (WHERE product_id = 100000) / count(DISTINCT order_id) AS share,
       coalesce(sum(amount) FILTER (WHERE product_id = 100000), 0) AS delivery_revenue
FROM sales GROUP BY month
""")


# --- returns report -------------------------------------------------------------------------

def returns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned goods per month and product (return lines have qty < 0)."""
    agg = (_fact(spark, tables_dir).filter(F.col("qty") < 0)
           .groupBy("month", "product_id")
           .agg(F.count(F.lit(1)).alias("n_return_lines"),
                F.sum(-F.col("qty")).alias("returned_qty"),
                F.coalesce(F.sum(-F.col("amount")), F.lit(0.0)).alias("returned_amount")))
    products = read_table(spark, tables_dir, "products").select("product_id", "product_name")
    return (agg.join(products, "product_id", "left")
            .select("month", "product_id", "product_name", "n_return_lines", "returned_qty",
                    "returned_amount"))


RETURNS_REPORT_SQL = with_sales("""
SELECT s.month, s.product_id, p.product_name, count(*) AS n_return_lines,
       sum(-s.qty) AS returned_qty, coalesce(sum(-s.amount), 0) AS returned_amount
FROM sales s LEFT JOIN products p ON p.product_id = s.product_id
WHERE s.qty < 0
GROUP BY s.month, s.product_id, p.product_name
""")


# --- month close summary ----------------------------------------------------------------------

def month_close_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end figures: orders, buyers, lines, revenue, average order value.
    Lines are added up per order first, where they lie together already."""
    orders = (_fact(spark, tables_dir).groupBy("order_id", "month", "buyer_id")
              .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("amount").alias("amount")))
    return (orders.groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.countDistinct("buyer_id").alias("n_buyers"),
                 F.sum("n_lines").alias("n_lines"),
                 revenue().alias("revenue"))
            .withColumn("avg_order_value", F.col("revenue") / F.col("n_orders")))


MONTH_CLOSE_SUMMARY_SQL = with_sales("""
SELECT month, count(DISTINCT order_id) AS n_orders, count(DISTINCT buyer_id) AS n_buyers,
       count(*) AS n_lines, coalesce(sum(amount), 0) AS revenue,
       coalesce(sum(amount), 0) / count(DISTINCT order_id) AS avg_order_value
FROM sales GROUP BY month
""")


# --- tag counts per month -----------------------------------------------------------------

def tag_counts_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live orders of each month carrying each normalised tag."""
    tags = normalised_tags(read_table(spark, tables_dir, "order_tags")).select("order_id", "tag").distinct()
    orders = _live_orders(spark, tables_dir).select("order_id", "month")
    return (tags.join(orders, "order_id").groupBy("month", "tag")
            .agg(F.count(F.lit(1)).alias("n_orders")))


TAG_COUNTS_PER_MONTH_SQL = """
WITH t AS (SELECT DISTINCT order_id,
             nullif(lower(trim(regexp_replace(replace(tag, chr(160), ' '), '\\s+', ' ', 'g'))), '') AS tag
           FROM order_tags)
SELECT CAST(date_trunc('month', o.order_ts) AS DATE) AS month, t.tag, count(DISTINCT o.order_id) AS n_orders
FROM t JOIN sale_orders o ON o.order_id = t.order_id
WHERE o.deleted_at IS NULL AND o.order_ts IS NOT NULL AND t.tag IS NOT NULL
GROUP BY 1, 2
"""


# --- status by month ------------------------------------------------------------------------

def status_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per month and normalised status, with stored totals."""
    return (_live_orders(spark, tables_dir)
            .groupBy("month", norm_code("status").alias("status"))
            .agg(F.count(F.lit(1)).alias("n_orders"), revenue("total_amount").alias("total_sum")))


STATUS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, lower(trim(status)) AS status,
       count(*) AS n_orders, coalesce(sum(total_amount), 0) AS total_sum
FROM sale_orders WHERE deleted_at IS NULL AND order_ts IS NOT NULL GROUP BY 1, 2
"""


# --- currency mix -------------------------------------------------------------------------------

def currency_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and stored totals per month and currency, without conversion."""
    return (_live_orders(spark, tables_dir)
            .groupBy("month", F.upper(F.trim("currency")).alias("currency"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 revenue("total_amount").alias("total_sum"),
                 F.count_if(F.col("total_amount").isNull()).alias("n_missing_total")))


CURRENCY_MIX_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, upper(trim(currency)) AS currency,
       count(*) AS n_orders, coalesce(sum(total_amount), 0) AS total_sum,
       count(*) FILTER (WHERE total_amount IS NULL) AS n_missing_total
FROM sale_orders WHERE deleted_at IS NULL AND order_ts IS NOT NULL GROUP BY 1, 2
"""


# --- new vs repeat buyers, cohorts ----------------------------------------------------------

def _buyer_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (buyer_id, month) of live orders with a buyer, plus the
    buyer's first month.  The distinct step bounds every buyer (the walk-in
    buyer included) to one row per month before the per-buyer window."""
    bm = (_live_orders(spark, tables_dir).filter(F.col("buyer_id").isNotNull())
          .select("buyer_id", "month").distinct())
    return bm.withColumn("first_month", F.min("month").over(Window.partitionBy("buyer_id")))


def new_vs_repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, buyers ordering for the first time and buyers coming back."""
    return (_buyer_months(spark, tables_dir).groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_buyers"),
                 F.count_if(F.col("month") == F.col("first_month")).alias("n_new"))
            .withColumn("n_repeat", F.col("n_buyers") - F.col("n_new")))


NEW_VS_REPEAT_BUYERS_SQL = """
WITH bm AS (SELECT DISTINCT buyer_id, CAST(date_trunc('month', order_ts) AS DATE) AS month
            FROM sale_orders WHERE deleted_at IS NULL AND order_ts IS NOT NULL AND buyer_id IS NOT NULL),
f AS (SELECT buyer_id, min(month) AS first_month FROM bm GROUP BY buyer_id)
SELECT bm.month, count(*) AS n_buyers, count(*) FILTER (WHERE bm.month = f.first_month) AS n_new,
       count(*) - count(*) FILTER (WHERE bm.month = f.first_month) AS n_repeat
FROM bm JOIN f USING (buyer_id) GROUP BY bm.month
"""


def buyer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers of each first-order-month cohort active in each later month."""
    bm = (_buyer_months(spark, tables_dir)
          .withColumn("month_offset", F.months_between("month", "first_month").cast("int")))
    active = (bm.groupBy(F.col("first_month").alias("cohort"), "month_offset")
              .agg(F.count(F.lit(1)).alias("n_active")))
    sizes = (bm.filter(F.col("month_offset") == 0).groupBy(F.col("first_month").alias("cohort"))
             .agg(F.count(F.lit(1)).alias("cohort_size")))
    return (active.join(sizes, "cohort")
            .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
            .select("cohort", "month_offset", "n_active", "cohort_size", "retention"))


BUYER_COHORT_RETENTION_SQL = """
WITH bm AS (SELECT DISTINCT buyer_id, CAST(date_trunc('month', order_ts) AS DATE) AS month
            FROM sale_orders WHERE deleted_at IS NULL AND order_ts IS NOT NULL AND buyer_id IS NOT NULL),
f AS (SELECT buyer_id, min(month) AS cohort FROM bm GROUP BY buyer_id),
sz AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT f.cohort, CAST(date_diff('month', f.cohort, bm.month) AS INTEGER) AS month_offset,
       count(*) AS n_active, sz.cohort_size, count(*) / sz.cohort_size AS retention
FROM bm JOIN f USING (buyer_id) JOIN sz USING (cohort)
GROUP BY f.cohort, 2, sz.cohort_size
"""


# --- late lines ---------------------------------------------------------------------------------

def late_lines_per_month(spark: SparkSession, tables_dir: str, grace_days: int = 3) -> DataFrame:
    """Lines loaded after their month's extract was closed (month end plus
    ``grace_days``), per order month."""
    fact = _fact(spark, tables_dir)
    closed = F.date_add(F.last_day("month"), grace_days + 1).cast("timestamp_ntz")
    return (fact.groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("loaded_at") >= closed).alias("n_late"))
            .withColumn("late_share", F.col("n_late") / F.col("n_lines")))


LATE_LINES_PER_MONTH_SQL = with_sales("""
SELECT month, count(*) AS n_lines,
       count(*) FILTER (WHERE loaded_at >= CAST(last_day(month) + INTERVAL 4 DAY AS TIMESTAMP)) AS n_late,
       count(*) FILTER (WHERE loaded_at >= CAST(last_day(month) + INTERVAL 4 DAY AS TIMESTAMP)) / count(*) AS late_share
FROM sales GROUP BY month
""")


# --- buyer RFM ----------------------------------------------------------------------------------

def buyer_rfm(spark: SparkSession, tables_dir: str, as_of=dt.date(2020, 12, 1)) -> DataFrame:
    """Recency, frequency and monetary value of every buyer as of a date."""
    as_of_lit = F.lit(as_of)
    return (_fact(spark, tables_dir)
            .filter(F.col("buyer_id").isNotNull() & (F.col("order_date") < as_of_lit))
            .groupBy("buyer_id")
            .agg(F.max("order_date").alias("last_order_date"),
                 F.countDistinct("order_id").alias("frequency"),
                 revenue().alias("monetary"))
            .withColumn("recency_days", F.datediff(as_of_lit, "last_order_date").cast("int"))
            .select("buyer_id", "last_order_date", "recency_days", "frequency", "monetary"))


BUYER_RFM_SQL = with_sales("""
SELECT buyer_id, max(order_date) AS last_order_date,
       CAST(date_diff('day', max(order_date), DATE '2020-12-01') AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS frequency, coalesce(sum(amount), 0) AS monetary
FROM sales WHERE buyer_id IS NOT NULL AND order_date < DATE '2020-12-01'
GROUP BY buyer_id
""")


# --- daily revenue anomalies ----------------------------------------------------------------

def daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue of every calendar date from the first to the last order date,
    0 for dates without rows.  One row per date: the calendar is generated
    from the min/max and joined to the per-day aggregate."""
    per_day = fact.groupBy(F.col("order_date").alias("day")).agg(revenue().alias("revenue"))
    calendar = (per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
                .select(F.explode(F.sequence("lo", "hi")).alias("day")))
    return (calendar.join(per_day, "day", "left")
            .select("day", F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def daily_revenue_anomalies(spark: SparkSession, tables_dir: str, days: int = 28,
                            n_sd: float = 3.0) -> DataFrame:
    """Days whose revenue is more than ``n_sd`` population standard deviations
    from the mean of the ``days`` preceding dates.  The window runs over the
    daily series (one row per calendar date), not over sales rows."""
    series = daily_revenue(_fact(spark, tables_dir))
    w = Window.orderBy("day").rowsBetween(-days, -1)
    scored = (series.withColumn("n_prev", F.count(F.lit(1)).over(w))
              .withColumn("mean_28", F.avg("revenue").over(w))
              .withColumn("sd_28", F.stddev_pop("revenue").over(w)))
    return (scored.filter((F.col("n_prev") == days) & (F.col("sd_28") > 0)
                          & (F.abs(F.col("revenue") - F.col("mean_28")) > n_sd * F.col("sd_28")))
            .select("day", "revenue", "mean_28", "sd_28"))


DAILY_REVENUE_ANOMALIES_SQL = with_sales("""
, d AS (SELECT order_date AS day, coalesce(sum(amount), 0) AS revenue FROM sales GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
series AS (SELECT cal.day, coalesce(d.revenue, 0) AS revenue FROM cal LEFT JOIN d USING (day)),
w AS (SELECT day, revenue,
        count(*) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS n_prev,
        avg(revenue) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean_28,
        stddev_pop(revenue) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS sd_28
      FROM series)
SELECT day, revenue, mean_28, sd_28 FROM w
WHERE n_prev = 28 AND sd_28 > 0 AND abs(revenue - mean_28) > 3 * sd_28
""")


# --- rollup by region and shop ---------------------------------------------------------------

def sales_rollup_region_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per shop, per region and overall in one result.

    ``rollup`` expands each order to its three grouping levels inside one
    aggregate; the grouping id tells a rolled-up null from a real null key.  An
    order has one month and shop, so its lines are added up before.
    """
    shops = read_table(spark, tables_dir, "shops").select("shop_id", "region_name")
    orders = _fact(spark, tables_dir).groupBy("order_id", "month", "shop_id").agg(F.sum("amount").alias("amount"))
    agg = (orders.join(shops, "shop_id", "left").rollup("month", "region_name", "shop_id")
           .agg(F.count(F.lit(1)).alias("n_orders"), revenue().alias("revenue"),
                F.grouping_id("month", "region_name", "shop_id").alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "shop").when(F.col("_gid") == 1, "region")
             .when(F.col("_gid") == 3, "total"))
    return (agg.withColumn("level", level).filter(F.col("level").isNotNull())
            .select("month", "level", "region_name", "shop_id", "n_orders", "revenue"))


SALES_ROLLUP_REGION_SHOP_SQL = with_sales("""
SELECT month, CASE GROUPING(month, region_name, shop_id) WHEN 0 THEN 'shop' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       region_name, shop_id, count(DISTINCT order_id) AS n_orders, coalesce(sum(amount), 0) AS revenue
FROM (SELECT s.*, sh.region_name FROM sales s LEFT JOIN shops sh ON sh.shop_id = s.shop_id)
GROUP BY ROLLUP (month, region_name, shop_id)
HAVING GROUPING(month) = 0
""")


# --- VAT ---------------------------------------------------------------------------------------

def vat_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax contained in sales per month and rate (amounts include tax)."""
    vat = F.col("amount") * F.col("vat_rate") / (F.lit(100) + F.col("vat_rate"))
    return (_fact(spark, tables_dir).groupBy("month", "vat_rate")
            .agg(revenue().alias("gross"), F.coalesce(F.sum(vat), F.lit(0.0)).alias("vat"))
            .withColumn("net", F.col("gross") - F.col("vat"))
            .select("month", "vat_rate", "gross", "vat", "net"))


VAT_BY_MONTH_SQL = with_sales("""
SELECT month, vat_rate, coalesce(sum(amount), 0) AS gross,
       coalesce(sum(amount * vat_rate / (100 + vat_rate)), 0) AS vat,
       coalesce(sum(amount), 0) - coalesce(sum(amount * vat_rate / (100 + vat_rate)), 0) AS net
FROM sales GROUP BY month, vat_rate
""")


# --- manager performance -------------------------------------------------------------------

def manager_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly orders and revenue per manager code (case and blanks ignored)."""
    return (_fact(spark, tables_dir)
            .groupBy("month", norm_code("manager_code").alias("manager"))
            .agg(F.countDistinct("order_id").alias("n_orders"), revenue().alias("revenue"))
            .withColumn("avg_order_value", F.col("revenue") / F.col("n_orders")))


MANAGER_PERFORMANCE_SQL = with_sales("""
SELECT month, lower(trim(manager_code)) AS manager, count(DISTINCT order_id) AS n_orders,
       coalesce(sum(amount), 0) AS revenue, coalesce(sum(amount), 0) / count(DISTINCT order_id) AS avg_order_value
FROM sales GROUP BY 1, 2
""")


# --- shop rolling 7-day revenue -------------------------------------------------------------

def shop_rolling_7day_revenue(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Daily revenue per shop, every date from its first to last sale, with the
    trailing ``days``-day sum.  The window is per shop over at most one row
    per calendar date."""
    per_day = (_fact(spark, tables_dir).filter(F.col("shop_id").isNotNull())
               .groupBy("shop_id", F.col("order_date").alias("day"))
               .agg(revenue().alias("revenue")))
    calendar = (per_day.groupBy("shop_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
                .select("shop_id", F.explode(F.sequence("lo", "hi")).alias("day")))
    dense = (calendar.join(per_day, ["shop_id", "day"], "left")
             .withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
             .withColumn("_d", F.unix_date("day")))
    w = Window.partitionBy("shop_id").orderBy("_d").rangeBetween(-(days - 1), 0)
    return dense.withColumn("revenue_7d", F.sum("revenue").over(w)).select(
        "shop_id", "day", "revenue", "revenue_7d")


SHOP_ROLLING_7DAY_REVENUE_SQL = with_sales("""
, d AS (SELECT shop_id, order_date AS day, coalesce(sum(amount), 0) AS revenue
        FROM sales WHERE shop_id IS NOT NULL GROUP BY 1, 2),
cal AS (SELECT shop_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
        FROM d GROUP BY shop_id),
dense AS (SELECT cal.shop_id, cal.day, coalesce(d.revenue, 0) AS revenue
          FROM cal LEFT JOIN d ON d.shop_id = cal.shop_id AND d.day = cal.day)
SELECT shop_id, day, revenue,
       sum(revenue) OVER (PARTITION BY shop_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS revenue_7d
FROM dense
""")


# --- price deviation -----------------------------------------------------------------------

def price_deviation(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Products sold at prices far from their catalogue price."""
    products = read_table(spark, tables_dir, "products").select("product_id", "list_price")
    fact = _fact(spark, tables_dir).join(products, "product_id")
    ratio = F.col("price") / F.col("list_price")
    deviates = (F.col("price").isNotNull() & F.col("list_price").isNotNull()
                & (F.col("list_price") > 0)
                & (F.abs(F.col("price") - F.col("list_price")) / F.col("list_price") > threshold))
    return (fact.groupBy("product_id")
            .agg(F.count("price").alias("n_lines"),
                 F.count_if(deviates).alias("n_deviating"),
                 F.max(F.when(deviates, ratio)).alias("max_ratio"))
            .filter(F.col("n_deviating") > 0))


PRICE_DEVIATION_SQL = with_sales("""
SELECT s.product_id, count(s.price) AS n_lines,
       count(*) FILTER (WHERE s.price IS NOT NULL AND p.list_price > 0 AND abs(s.price - p.list_price) / p.list_price > 0.5) AS n_deviating,
       max(s.price / p.list_price) FILTER (WHERE s.price IS NOT NULL AND p.list_price > 0 AND abs(s.price - p.list_price) / p.list_price > 0.5) AS max_ratio
FROM sales s JOIN products p ON p.product_id = s.product_id
GROUP BY s.product_id
HAVING count(*) FILTER (WHERE s.price IS NOT NULL AND p.list_price > 0 AND abs(s.price - p.list_price) / p.list_price > 0.5) > 0
""")


# --- products not sold ------------------------------------------------------------------------

def products_not_sold(spark: SparkSession, tables_dir: str, as_of=dt.date(2020, 12, 1),
                      days: int = 90) -> DataFrame:
    """Active products without a sale in the ``days`` days before ``as_of``,
    with their last sale date before ``as_of`` (null if never sold)."""
    as_of_lit = F.lit(as_of)
    recent_from = F.date_sub(as_of_lit, days)
    sold = (_fact(spark, tables_dir).filter(F.col("product_id").isNotNull()
                                            & (F.col("order_date") < as_of_lit))
            .groupBy("product_id")
            .agg(F.max("order_date").alias("last_sold")))
    products = (read_table(spark, tables_dir, "products").filter(F.col("is_active"))
                .select("product_id", "sku", "product_name"))
    return (products.join(sold, "product_id", "left")
            .filter(F.col("last_sold").isNull() | (F.col("last_sold") < recent_from))
            .select("product_id", "sku", "product_name", "last_sold"))


PRODUCTS_NOT_SOLD_SQL = with_sales("""
SELECT p.product_id, p.sku, p.product_name, l.last_sold
FROM products p
LEFT JOIN (SELECT product_id, max(order_date) AS last_sold FROM sales
           WHERE order_date < DATE '2020-12-01' GROUP BY product_id) l ON l.product_id = p.product_id
WHERE p.is_active AND (l.last_sold IS NULL OR l.last_sold < DATE '2020-12-01' - INTERVAL 90 DAY)
""")


# --- basket pairs -----------------------------------------------------------------------------

def basket_pairs(spark: SparkSession, tables_dir: str, min_orders: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders.

    A-priori pruning: a pair can only reach the support when both products
    do, so baskets are first reduced to (order, product) of products with
    enough orders; pairs are then formed within each order by a self-join on
    ``order_id`` (co-partitioned, one shuffle) and counted with a partial
    aggregate.
    """
    basket = (_fact(spark, tables_dir).filter(F.col("product_id").isNotNull())
              .select("order_id", "product_id").distinct())
    frequent = (basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") >= min_orders).select("product_id"))
    items = basket.join(frequent, "product_id", "left_semi")
    a = items.select("order_id", F.col("product_id").alias("product_a"))
    b = items.select("order_id", F.col("product_id").alias("product_b"))
    return (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
            .filter(F.col("n_orders") >= min_orders))


BASKET_PAIRS_SQL = with_sales("""
, b AS (SELECT DISTINCT order_id, product_id FROM sales WHERE product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 5
""")
