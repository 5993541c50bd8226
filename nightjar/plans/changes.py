"""Why published figures moved: what changed in closed months between two extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.functions.dates import as_date, as_datetime, ts_literal
from nightjar.plans.jobs import extract_at_sql
from nightjar.sources.tables import read_table

COMPARED = ("product_id", "qty", "price", "discount_pct", "amount")


def closed_month_changes(spark: SparkSession, tables_dir: str, old_at=dt.datetime(2020, 11, 1), new_at=dt.datetime(2020, 11, 30, 23, 59, 59),
                         closed_before=dt.date(2020, 11, 1)) -> DataFrame:
    """Sales lines dated before ``closed_before`` that the extract at ``new_at`` has
    and the one at ``old_at`` has not (``added``), the other way round (``removed``),
    or with other values (``changed``; null equals null), with both amounts.

    Both states of a line come from one pass over its loads: of those up to a time
    the latest is the line as it stood then.
    """
    times = {"old": ts_literal(as_datetime(old_at)), "new": ts_literal(as_datetime(new_at))}
    end = dt.datetime.combine(as_date(closed_before), dt.time())
    orders = (read_table(spark, tables_dir, "sale_orders").filter(F.col("order_ts") < ts_literal(end))
              .select("order_id", F.to_date("order_ts").alias("order_date"),
                      *((F.col("deleted_at").isNull() | (F.col("deleted_at") > t)).alias(f"_live_{name}") for name, t in times.items())))
    loads = read_table(spark, tables_dir, "order_lines").select("order_id", "line_no", "loaded_at", *COMPARED)
    load = F.struct("loaded_at", F.struct(*COMPARED).alias("values"))
    states = (loads.filter(F.col("loaded_at") <= F.greatest(*times.values())).join(orders, "order_id")
              .groupBy("order_id", "line_no")
              .agg(F.first("order_date").alias("order_date"),
                   *(F.max(F.when(F.col(f"_live_{name}") & (F.col("loaded_at") <= t), load))["values"].alias(name) for name, t in times.items())))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed"))
    return (states.filter(~F.col("old").eqNullSafe(F.col("new")))
            .select("order_id", "line_no", "order_date", change.alias("change"), F.col("old.amount").alias("old_amount"), F.col("new.amount").alias("new_amount")))


CLOSED_MONTH_CHANGES_SQL = f"""
WITH old AS (SELECT * FROM ({extract_at_sql('2020-11-01 00:00:00')}) WHERE order_date < DATE '2020-11-01'),
new AS (SELECT * FROM ({extract_at_sql('2020-11-30 23:59:59')}) WHERE order_date < DATE '2020-11-01')
SELECT order_id, line_no, coalesce(o.order_date, n.order_date) AS order_date,
       CASE WHEN o.order_no IS NULL THEN 'added' WHEN n.order_no IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.amount AS old_amount, n.amount AS new_amount
FROM old o FULL JOIN new n USING (order_id, line_no)
WHERE o.order_no IS NULL OR n.order_no IS NULL
""" + "".join(f"   OR o.{c} IS DISTINCT FROM n.{c}\n" for c in COMPARED)
