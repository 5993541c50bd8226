"""The extract jobs: date-windowed order and sales extracts, orders with
labels, month windows, table shapes and incremental change extracts.

Each public function takes ``(spark, tables_dir, ...)`` and returns a lazy
DataFrame; parameters default to the values the nightly jobs use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.functions.dates import as_datetime, check_window, in_window
from nightjar.functions.text import norm_code
from nightjar.operators import sales as S
from nightjar.operators.tags import tags_long, tags_wide
from nightjar.operators.windows import count_per_month, extract_window as cut_window
from nightjar.operators.windows import month_windows as month_windows_of
from nightjar.plans.common import DEFAULT_SINCE, DEFAULT_WINDOW, with_sales
from nightjar.sources.tables import SOURCE_TABLES, Tables, read_table

ORDER_COLUMNS = ("order_id", "order_no", "buyer_id", "shop_id", "manager_code", "order_ts",
                 "status", "currency", "total_amount", "comment", "delivery_xml",
                 "updated_at", "deleted_at")


# --- windowed order extract ----------------------------------------------------

def extract_window(spark: SparkSession, tables_dir: str, date_start=DEFAULT_WINDOW[0],
                   date_end=DEFAULT_WINDOW[1]) -> DataFrame:
    """Orders whose order time falls on a day of the inclusive window, unchanged
    (deleted orders kept, nothing deduplicated)."""
    return cut_window(read_table(spark, tables_dir, "sale_orders"), "order_ts", date_start, date_end)


EXTRACT_WINDOW_SQL = """
SELECT * FROM sale_orders
WHERE order_ts >= TIMESTAMP '2020-10-01 00:00:00' AND order_ts < TIMESTAMP '2020-11-01 00:00:00'
"""


# --- the nightly sales extract ---------------------------------------------------

def sales_source_extract(spark: SparkSession, tables_dir: str, date_start=DEFAULT_WINDOW[0],
                         date_end=DEFAULT_WINDOW[1]) -> DataFrame:
    """Each current line of live orders dated within the window, flattened with
    order, buyer, shop and product attributes."""
    check_window(date_start, date_end)
    t = Tables(spark, tables_dir)
    return S.sales_rows(t.sale_orders, t.order_lines, t.buyers, t.shops, t.products,
                        date_start, date_end)


SALES_SOURCE_EXTRACT_SQL = with_sales("""
SELECT s.order_id, s.line_no, s.order_no, s.order_date, s.status, s.buyer_id, b.buyer_name,
       s.shop_id, sh.shop_name, s.product_id, p.product_name, p.category,
       s.qty, s.price, s.discount_pct, s.amount
FROM sales s
LEFT JOIN buyers b ON b.buyer_id = s.buyer_id
LEFT JOIN shops sh ON sh.shop_id = s.shop_id
LEFT JOIN products p ON p.product_id = s.product_id
WHERE s.order_ts >= TIMESTAMP '2020-10-01 00:00:00' AND s.order_ts < TIMESTAMP '2020-11-01 00:00:00'
""")


# --- month windows -------------------------------------------------------------------

def month_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole calendar-month windows covering every order date."""
    return month_windows_of(read_table(spark, tables_dir, "sale_orders"), "order_ts")


MONTH_WINDOWS_SQL = """
SELECT CAST(m AS DATE) AS date_start, last_day(CAST(m AS DATE)) AS date_end
FROM (SELECT unnest(generate_series(date_trunc('month', min(order_ts)),
                                    date_trunc('month', max(order_ts)), INTERVAL 1 MONTH)) AS m
      FROM sale_orders)
"""


def orders_per_window(spark: SparkSession, tables_dir: str, month_from=dt.date(2018, 12, 1),
                      month_to=dt.date(2020, 12, 1)) -> DataFrame:
    """Orders per calendar-month window of a range in one pass; empty months 0."""
    orders = read_table(spark, tables_dir, "sale_orders")
    return count_per_month(spark, orders, "order_ts", month_from, month_to, "n_orders")


ORDERS_PER_WINDOW_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(DATE '2018-12-01', DATE '2020-12-01', INTERVAL 1 MONTH)) AS DATE) AS date_start)
SELECT m.date_start, last_day(m.date_start) AS date_end, count(o.order_id) AS n_orders
FROM m LEFT JOIN sale_orders o ON CAST(date_trunc('month', o.order_ts) AS DATE) = m.date_start
GROUP BY m.date_start
"""


# --- orders with labels --------------------------------------------------------------

def _window_orders(spark, tables_dir, date_start, date_end) -> DataFrame:
    orders = read_table(spark, tables_dir, "sale_orders")
    return orders.filter(F.col("deleted_at").isNull() & in_window("order_ts", date_start, date_end))


def orders_with_tags(spark: SparkSession, tables_dir: str, date_start=DEFAULT_WINDOW[0],
                     date_end=DEFAULT_WINDOW[1]) -> DataFrame:
    """Each live order of the window once, with its distinct normalised tags as
    a sorted list; untagged orders kept."""
    orders = _window_orders(spark, tables_dir, date_start, date_end).select(
        "order_id", "order_no", F.to_date("order_ts").alias("order_date"),
        norm_code("status").alias("status"))
    tags = read_table(spark, tables_dir, "order_tags")
    return tags_wide(orders, tags).select("order_id", "order_no", "order_date", "status",
                                          "tags", "tags_text", "n_tags")


_TAGS_SQL = """
SELECT DISTINCT order_id,
       nullif(lower(trim(regexp_replace(replace(tag, chr(160), ' '), '\\s+', ' ', 'g'))), '') AS tag,
       tagged_at
FROM order_tags
"""

ORDERS_WITH_TAGS_SQL = f"""
WITH o AS (SELECT * FROM sale_orders WHERE deleted_at IS NULL
           AND order_ts >= TIMESTAMP '2020-10-01' AND order_ts < TIMESTAMP '2020-11-01'),
t AS (SELECT order_id, list_sort(list(DISTINCT tag)) AS tags
      FROM ({_TAGS_SQL}) WHERE tag IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.order_no, CAST(o.order_ts AS DATE) AS order_date, lower(trim(o.status)) AS status,
       t.tags, array_to_string(t.tags, ', ') AS tags_text, coalesce(len(t.tags), 0) AS n_tags
FROM o LEFT JOIN t USING (order_id)
"""


def orders_tags_long(spark: SparkSession, tables_dir: str, date_start=DEFAULT_WINDOW[0],
                     date_end=DEFAULT_WINDOW[1]) -> DataFrame:
    """One row per live order of the window and distinct normalised tag, with
    when it was first put; untagged orders give one row with null tag."""
    orders = _window_orders(spark, tables_dir, date_start, date_end)
    return tags_long(orders, read_table(spark, tables_dir, "order_tags"))


ORDERS_TAGS_LONG_SQL = f"""
WITH o AS (SELECT order_id FROM sale_orders WHERE deleted_at IS NULL
           AND order_ts >= TIMESTAMP '2020-10-01' AND order_ts < TIMESTAMP '2020-11-01'),
t AS (SELECT order_id, tag, min(tagged_at) AS first_tagged_at
      FROM ({_TAGS_SQL}) WHERE tag IS NOT NULL GROUP BY order_id, tag)
SELECT o.order_id, t.tag, t.first_tagged_at FROM o LEFT JOIN t USING (order_id)
"""


# --- table shapes ------------------------------------------------------------------

def shapes(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """(table_name, n_rows, n_cols) per named DataFrame.

    Each count is a separate partial aggregate over a scan that reads no
    column (Parquet footers suffice); the union of one-row results is tiny.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
               .select(F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint"),
                       F.lit(len(df.columns)).cast("int").alias("n_cols"))
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of each source table, as the jobs print before exporting."""
    return shapes(spark, {n: read_table(spark, tables_dir, n) for n in SOURCE_TABLES})


TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS n_rows, "
    f"(SELECT count(*) FROM (DESCRIBE {n})) AS n_cols" for n in SOURCE_TABLES)


# --- incremental change extract ----------------------------------------------------------

def changed_since(orders: DataFrame, since) -> DataFrame:
    """Orders deleted (``change='deleted'``) or else updated (``'updated'``)
    after ``since``; both tests are plain column predicates, pushed to the scan."""
    t = F.lit(as_datetime(since)).cast("timestamp_ntz")
    deleted = F.col("deleted_at") > t
    updated = F.col("updated_at") > t
    return (orders.filter(deleted | updated)
            .withColumn("change", F.when(deleted, "deleted").otherwise("updated")))


def orders_changed_since(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Incremental extract: orders changed or deleted at the source after the
    previous run's watermark."""
    return changed_since(read_table(spark, tables_dir, "sale_orders"), since)


ORDERS_CHANGED_SINCE_SQL = """
SELECT *, CASE WHEN deleted_at > TIMESTAMP '2020-11-01 00:00:00' THEN 'deleted' ELSE 'updated' END AS change
FROM sale_orders
WHERE deleted_at > TIMESTAMP '2020-11-01 00:00:00' OR updated_at > TIMESTAMP '2020-11-01 00:00:00'
"""
