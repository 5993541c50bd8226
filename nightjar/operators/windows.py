"""Date-window operators: cut a fact to an inclusive window, and generate the
calendar-month windows of a range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.functions.dates import as_date, check_window, in_window, month_start


def extract_window(df: DataFrame, ts_col: str, date_start, date_end) -> DataFrame:
    """Rows whose ``ts_col`` falls on a day of ``[date_start, date_end]``.

    The comparison is on the raw column, so Catalyst pushes it to the scan
    (Parquet row-group statistics, JDBC WHERE clause).  Null times never match.
    """
    return df.filter(in_window(ts_col, date_start, date_end))


def month_windows_between(spark: SparkSession, first_month, last_month) -> DataFrame:
    """One row per calendar month from ``first_month``'s to ``last_month``'s month.

    Columns ``date_start`` (first day) and ``date_end`` (last day).  The row
    count is the number of months in the range, independent of any table.
    """
    first = as_date(first_month).replace(day=1)
    last = as_date(last_month).replace(day=1)
    if first > last:
        raise ValueError(f"month range starts {first} after it ends {last}")
    return (spark.range(1)
            .select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month")))
                    .alias("date_start"))
            .withColumn("date_end", F.last_day("date_start")))


def month_windows(df: DataFrame, ts_col: str) -> DataFrame:
    """Whole calendar-month windows from the month of the earliest to the month
    of the latest non-null ``ts_col``; empty months inside the span included.

    The span comes from one global min/max aggregate (partial per task), and
    the months are generated from it without a driver round trip.
    """
    span = df.agg(month_start(F.min(ts_col)).alias("lo"), month_start(F.max(ts_col)).alias("hi"))
    return (span.filter(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("date_start"))
            .withColumn("date_end", F.last_day("date_start")))


def count_per_month(spark: SparkSession, df: DataFrame, ts_col: str, month_from, month_to,
                    count_name: str = "n") -> DataFrame:
    """Rows of ``df`` per calendar month of ``[month_from, month_to]`` in one pass;
    months without rows get 0.

    The fact is cut to the whole range with literal bounds (pushed to the
    scan), counted per month with a partial aggregate, and joined to the
    generated month list (one row per month).
    """
    windows = month_windows_between(spark, month_from, month_to)
    first = as_date(month_from).replace(day=1)
    lo = first
    hi_month = as_date(month_to).replace(day=1)
    hi = (hi_month + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    counts = (extract_window(df.select(ts_col), ts_col, lo, hi)
              .groupBy(month_start(ts_col).alias("date_start"))
              .agg(F.count(F.lit(1)).alias(count_name)))
    return (windows.join(counts, "date_start", "left")
            .select("date_start", "date_end",
                    F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)))


def window_pairs(date_start, date_end) -> tuple[dt.date, dt.date]:
    """Validated (start, end) dates of an inclusive window."""
    return check_window(date_start, date_end)
