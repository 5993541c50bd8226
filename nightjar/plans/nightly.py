"""The whole night as one job: every scheduled extract for a run date, each counted,
checked and published on its own."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nightjar.functions.dates import month_bounds, trailing_months
from nightjar.plans import extracts
from nightjar.plans.common import DEFAULT_WINDOW
from nightjar.session import new_run_dir
from nightjar.sinks.publish import PublishError, latest_published_path, publish, write_table
from nightjar.sources.tables import DICTIONARY_TABLES, read_table

REPORT = "job string, table_name string, date_start date, date_end date, n_rows bigint, n_cols int, status string"

# A job's window for a run date, and its tables: name, how to extract it, sheet order.
Window = tuple[dt.date, dt.date] | tuple[None, None]
Extract = Callable[[SparkSession, str, Window], DataFrame]
_SALES: Extract = lambda spark, tables, window: extracts.sales_source_extract(spark, tables, *window)
_LINE_ORDER = ["order_date", "order_id", "line_no"]


def _copy_of(name: str) -> Extract:
    return lambda spark, tables, window: read_table(spark, tables, name)


JOBS: dict[str, tuple[Callable[[dt.date], Window], list[tuple[str, Extract, list[str]]]]] = {
    "sales": (month_bounds, [("sales", _SALES, _LINE_ORDER)]),
    "sales_last2month": (trailing_months, [("sales_last2month", _SALES, _LINE_ORDER)]),
    "dictionaries": (lambda run_date: (None, None), [(name, _copy_of(name), [f"{name[:-1]}_id"]) for name in DICTIONARY_TABLES]),
    "orders_with_tags": (month_bounds, [("orders_with_tags", lambda spark, tables, window: extracts.orders_with_tags(spark, tables, *window), ["order_date", "order_id"])]),
}


def run_job(spark: SparkSession, tables_dir: str, out_root: str, job: str, run_date: dt.date) -> list[tuple]:
    """Extract, write, check and publish the tables of one job below
    ``out_root/<job>``; they become visible together.  Returns a row of ``REPORT``
    for each.  A failed job is recorded, and its previous publish stays the newest."""
    window_of, tables = JOBS[job]
    window, counts = window_of(run_date), {}

    def write(path: str) -> int:
        for name, extract, order in tables:
            df = extract(spark, tables_dir, window)
            counts[name] = write_table(df, f"{path}/{name}/parquet", f"{path}/{name}/sheets", order), len(df.columns)
        return sum(n for n, _ in counts.values())

    try:
        publish(spark, f"{out_root}/{job}", f"{job}_{run_date}_{dt.datetime.now():%Y%m%d%H%M%S%f}", write)
    except PublishError:
        return [(job, name, *window, None, None, "failed") for name, _, _ in tables]
    return [(job, name, *window, *counts[name], "published") for name, _, _ in tables]


def run_night(spark: SparkSession, tables_dir: str, out_root: str, run_date: dt.date | None = None) -> DataFrame:
    """All jobs of the night of ``run_date`` (today), one after another; one that fails
    stops no other.  Returns a row for every job and table."""
    run_date = run_date or dt.date.today()
    return spark.createDataFrame([row for job in JOBS for row in run_job(spark, tables_dir, out_root, job, run_date)], REPORT)


def read_job_table(spark: SparkSession, out_root: str, job: str, name: str) -> DataFrame | None:
    """A table of the job's newest publish, None before the first."""
    path = latest_published_path(spark, f"{out_root}/{job}")
    return None if path is None else spark.read.parquet(f"{path}/{name}/parquet")


def nightly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The night at the end of ``DEFAULT_WINDOW``, published below a new folder."""
    return run_night(spark, tables_dir, new_run_dir(spark, "night"), DEFAULT_WINDOW[1])


NIGHTLY_RUN_SQL = f"""
WITH two_months AS ({extracts.SALES_SOURCE_EXTRACT_SQL.replace("TIMESTAMP '2020-10-01 00:00:00'", "TIMESTAMP '2020-09-01 00:00:00'")})
SELECT 'sales' AS job, 'sales' AS table_name, DATE '2020-10-01' AS date_start, DATE '2020-10-31' AS date_end,
       (SELECT count(*) FROM two_months WHERE order_date >= DATE '2020-10-01') AS n_rows, 16 AS n_cols, 'published' AS status
UNION ALL SELECT 'sales_last2month', 'sales_last2month', DATE '2020-09-01', DATE '2020-10-31', (SELECT count(*) FROM two_months), 16, 'published'
UNION ALL SELECT 'orders_with_tags', 'orders_with_tags', DATE '2020-10-01', DATE '2020-10-31', (SELECT count(*) FROM ({extracts.ORDERS_WITH_TAGS_SQL})), 7, 'published'
""" + "".join(
    f"UNION ALL SELECT 'dictionaries', '{n}', NULL, NULL, (SELECT count(*) FROM {n}), (SELECT count(*) FROM (DESCRIBE {n})), 'published'\n" for n in DICTIONARY_TABLES)
