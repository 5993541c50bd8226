"""The product catalogue over time, from its nightly copies: every product's versions,
and sales with the products as they were when sold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.functions.dates import check_window
from nightjar.operators.sales import sales_lines
from nightjar.plans.common import SALES_ROWS_SQL
from nightjar.session import new_run_dir
from nightjar.sinks.versioned import NULL_PARTITION, Version, VersionedTable
from nightjar.sources.tables import Tables, read_table

ATTRIBUTES = ("sku", "product_name", "category", "list_price", "is_active")
HISTORY_COLUMNS = ("product_id", "valid_from", "valid_to", *ATTRIBUTES)


def product_versions(copies: DataFrame) -> DataFrame:
    """The versions of every product in nightly ``copies``: unbroken series of nights
    with equal attributes (null equals null).  ``valid_to`` is the first night after a
    version, null for those of the latest night."""
    nights = copies.select("copied_on").distinct()  # as many rows as nights, however large the catalogue
    nights = nights.withColumn("_next", F.lead("copied_on").over(Window.orderBy("copied_on")))
    by_night, own = Window.partitionBy("product_id").orderBy("copied_on"), F.struct(*ATTRIBUTES)
    goes_on = F.lag("_next").over(by_night).eqNullSafe(F.col("copied_on")) & F.lag(own).over(by_night).eqNullSafe(own)
    numbered = (copies.dropDuplicates(["product_id", "copied_on"]).join(nights, "copied_on")
                .withColumn("_begins", (~goes_on).cast("int")).withColumn("_version", F.sum("_begins").over(by_night)))
    return (numbered.groupBy("product_id", "_version")
            .agg(F.min(F.struct("copied_on", own.alias("own"))).alias("_first"), F.max(F.struct("copied_on", "_next")).alias("_last"))
            .select("product_id", F.col("_first.copied_on").alias("valid_from"), F.col("_last._next").alias("valid_to"), "_first.own.*"))


def next_versions(history: DataFrame, copy: DataFrame, night: dt.date) -> DataFrame:
    """``history`` after one more night, later than all it has: versions that ``copy``
    doesn't repeat end there, and what is new or different begins."""
    own = F.struct(*ATTRIBUTES)
    old = history.filter("valid_to is null").select("product_id", "valid_from", own.alias("_old"))
    new = copy.dropDuplicates(["product_id"]).select("product_id", own.alias("_new"))
    same, at = F.col("_old").eqNullSafe(F.col("_new")), F.lit(night)

    def version(start, end, values):
        return F.struct(start.alias("valid_from"), end.cast("date").alias("valid_to"), values.alias("own"))

    kept = F.when(F.col("_old").isNotNull(), version(F.col("valid_from"), F.when(~same, at), F.col("_old")))
    begun = F.when(F.col("_new").isNotNull() & ~same, version(at, F.lit(None), F.col("_new")))
    changed = (old.join(new, "product_id", "full").withColumn("_v", F.explode(F.array_compact(F.array(kept, begun))))
               .select("product_id", "_v.valid_from", "_v.valid_to", "_v.own.*"))
    return history.filter("valid_to is not null").select(*HISTORY_COLUMNS).unionByName(changed)


class ProductHistory:
    """A stored history, parted by the month in which versions ended.  One more night
    rewrites the current versions and those that ended in its month, nothing else."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root, "ended_in")

    def _commit(self, rows: DataFrame, parts: list[str], night: dt.date, base: Version) -> None:
        self.table.commit(rows.withColumn("ended_in", F.trunc("valid_to", "MM")), parts, {"night": night.isoformat()}, base)

    def add(self, copies: DataFrame) -> None:
        """Add the nights of ``copies`` that are later than the stored ones; others
        change nothing.  Several nights of a new history are added at once."""
        base = self.table.current()
        if "night" in base.props:
            copies = copies.filter(F.col("copied_on") > F.lit(dt.date.fromisoformat(base.props["night"])))
        nights = sorted(r[0] for r in copies.select("copied_on").distinct().collect())
        if nights and not base.number:
            self._commit(product_versions(copies), [], nights[-1], base)
            return
        for night in nights:
            base = self.table.current()
            parts = [NULL_PARTITION, night.replace(day=1).isoformat()]
            stored = self.table.read(base, parts)
            copy = copies.filter(F.col("copied_on") == F.lit(night))
            self._commit(product_versions(copy) if stored is None else next_versions(stored, copy, night), parts, night, base)

    def read(self) -> DataFrame | None:
        """All versions, None before the first night."""
        found = self.table.read()
        return None if found is None else found.select(*HISTORY_COLUMNS)


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every product: stored up to the last but one night in one go, with
    the last night added as the nightly job does it."""
    copies = read_table(spark, tables_dir, "product_copies")
    last = copies.agg(F.max("copied_on")).first()[0]
    if last is None:
        return product_versions(copies)
    history = ProductHistory(spark, new_run_dir(spark, "product_history"))
    history.add(copies.filter(F.col("copied_on") < F.lit(last)))
    history.add(copies)
    return history.read()


PRODUCT_HISTORY_SQL = r"""
WITH nights AS (SELECT copied_on, row_number() OVER (ORDER BY copied_on) AS n, lead(copied_on) OVER (ORDER BY copied_on) AS next_night
                FROM (SELECT DISTINCT copied_on FROM product_copies)),
c AS (SELECT DISTINCT * FROM product_copies JOIN nights USING (copied_on)),
islands AS (SELECT *, n - row_number() OVER (PARTITION BY product_id, sku, product_name, category, list_price, is_active ORDER BY n) AS island FROM c)
SELECT product_id, min(copied_on) AS valid_from, CASE WHEN max(n) < (SELECT max(n) FROM nights) THEN max(next_night) END AS valid_to,
       sku, product_name, category, list_price, is_active
FROM islands GROUP BY product_id, sku, product_name, category, list_price, is_active, island
"""


def sales_as_sold(spark: SparkSession, tables_dir: str, date_start=dt.date(2020, 10, 1), date_end=dt.date(2020, 11, 30)) -> DataFrame:
    """Sales rows of the window with name, category and list price from the product's
    latest copy up to the order day, all null if there is none.

    The copies become one row for each product and day of the window, so sales find
    theirs by equal keys, and a product on a third of all rows is spread over its days.
    """
    start, end = check_window(date_start, date_end)
    t = Tables(spark, tables_dir)
    named = ("product_name", "category", "list_price")
    # Of the copies before the window only the latest matters: they all fall on its first day.
    copies = (t.product_copies.filter(F.col("copied_on") <= F.lit(end))
              .groupBy("product_id", F.greatest("copied_on", F.lit(start)).alias("_from")).agg(F.max(F.struct("copied_on", *named)).alias("_copy")))
    until = F.coalesce(F.date_sub(F.lead("_from").over(Window.partitionBy("product_id").orderBy("_from")), 1), F.lit(end))
    days = (copies.withColumn("_until", until).withColumn("order_date", F.explode(F.sequence("_from", "_until")))
            .select("product_id", "order_date", "_copy.*"))
    sold = sales_lines(t.sale_orders, t.order_lines, start, end).withColumn("order_date", F.to_date("order_ts"))
    return (sold.join(days, ["product_id", "order_date"], "left")
            .select("order_id", "line_no", "order_date", "product_id", "copied_on", *named, "qty", "price", "amount"))


SALES_AS_SOLD_SQL = f"""
WITH sales AS ({SALES_ROWS_SQL} AND o.order_ts >= TIMESTAMP '2020-10-01 00:00:00' AND o.order_ts < TIMESTAMP '2020-12-01 00:00:00'),
latest AS (SELECT s.order_id, s.line_no, max(c.copied_on) AS copied_on FROM sales s
           JOIN (SELECT DISTINCT product_id, copied_on FROM product_copies) c ON c.product_id = s.product_id AND c.copied_on <= s.order_date GROUP BY 1, 2)
SELECT s.order_id, s.line_no, s.order_date, s.product_id, l.copied_on, c.product_name, c.category, c.list_price, s.qty, s.price, s.amount
FROM sales s LEFT JOIN latest l USING (order_id, line_no)
LEFT JOIN (SELECT DISTINCT * FROM product_copies) c ON c.product_id = s.product_id AND c.copied_on = l.copied_on
"""
