"""Making up for nights that went wrong: extracts that are still owed, and several
refreshes of one stored extract at the same time."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.functions.dates import as_datetime, check_window
from nightjar.operators.sales import SALES_COLUMNS
from nightjar.plans.audit import AUDIT_FROM, AUDIT_TO
from nightjar.plans.common import SALES_ROWS_SQL
from nightjar.plans.fires import FIRE_OUTCOMES_SQL, fire_outcomes
from nightjar.plans.jobs import extract_at, extract_at_sql, refresh_window
from nightjar.plans.nightly import JOBS, run_job
from nightjar.session import new_run_dir
from nightjar.sinks.versioned import VersionedTable
from nightjar.sources.tables import DICTIONARY_TABLES, Tables

# The script that the schedules run for each nightly job.
SCRIPTS = {"sales": "sales_source.py", "sales_last2month": "sales_source-last2month.py",
           "dictionaries": "dictionaries.py", "orders_with_tags": "orders_with_tags.py"}


def owed_extracts(fires: DataFrame, date_start: dt.date, date_end: dt.date) -> DataFrame:
    """Every host, job and window with a fire in ``fires`` (``fire_outcomes``), the latest
    fire, and whether the extract is ``owed``: that fire didn't end well.  Earlier
    successes don't help, as they lack the last days."""
    start, end = check_window(date_start, date_end)
    days = [start + dt.timedelta(days=n) for n in range((end - start).days + 1)]
    windows = fires.sparkSession.createDataFrame([(job, day, *JOBS[job][0](day)) for job in JOBS for day in days],
                                                 "job string, _day date, date_start date, date_end date")
    job = F.coalesce(*(F.when(F.col("command").contains(script), name) for name, script in SCRIPTS.items()))
    last = F.max(F.struct("fire_ts", (F.col("outcome") == "ok").alias("ok")))
    return (fires.withColumns({"job": job, "_day": F.to_date("fire_ts")}).join(windows, ["job", "_day"])
            .groupBy("host", "job", "date_start", "date_end").agg(last.alias("_last"))
            .select("host", "job", "date_start", "date_end", F.col("_last.fire_ts").alias("last_fire_ts"), (~F.col("_last.ok")).alias("owed")))


def run_catch_up(spark: SparkSession, tables_dir: str, out_root: str, date_start=AUDIT_FROM, date_end=AUDIT_TO) -> DataFrame:
    """Find the extracts that the schedules of the period still owe, and write, check and
    publish each job and window once below ``out_root``, however many hosts owe it.

    Returns ``owed_extracts`` with the rows published; null where nothing was owed or the
    extract failed, which stops no other.  Later windows are published last, so they are
    what readers see.
    """
    found = owed_extracts(fire_outcomes(spark, tables_dir, date_start, date_end), date_start, date_end).checkpoint()
    owed = found.filter("owed").groupBy("job", "date_start", "date_end").agg(F.to_date(F.max("last_fire_ts")).alias("day")).collect()
    rows = []
    for r in sorted(owed, key=lambda r: (r.job, r.day)):
        tables = run_job(spark, tables_dir, out_root, r.job, r.day)
        n_rows = None if any(t[-1] == "failed" for t in tables) else sum(t[4] for t in tables)
        rows.append((r.job, r.date_start, r.date_end, n_rows))
    done = spark.createDataFrame(rows, "_job string, _start date, _end date, n_rows bigint")
    same = (F.col("job") == F.col("_job")) & F.col("date_start").eqNullSafe(F.col("_start")) & F.col("date_end").eqNullSafe(F.col("_end"))
    return found.join(done, same & F.col("owed"), "left").drop("_job", "_start", "_end")


def catch_up_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up on the audited period, published below a new folder."""
    return run_catch_up(spark, tables_dir, new_run_dir(spark, "catch_up"))


CATCH_UP_RUN_SQL = f"""
WITH fires AS ({FIRE_OUTCOMES_SQL}),
named AS (SELECT *, CASE {" ".join(f"WHEN contains(command, '{script}') THEN '{job}'" for job, script in SCRIPTS.items())} END AS job,
                 CAST(date_trunc('month', fire_ts) AS DATE) AS month FROM fires),
windows AS (SELECT host, job, fire_ts, outcome,
                   CASE WHEN job = 'sales_last2month' THEN CAST(month - INTERVAL 1 MONTH AS DATE) WHEN job <> 'dictionaries' THEN month END AS date_start,
                   CASE WHEN job <> 'dictionaries' THEN last_day(month) END AS date_end FROM named WHERE job IS NOT NULL),
latest AS (SELECT host, job, date_start, date_end, max(fire_ts) AS last_fire_ts FROM windows GROUP BY ALL),
judged AS (SELECT l.*, NOT EXISTS (SELECT 1 FROM windows w WHERE w.host = l.host AND w.job = l.job AND w.fire_ts = l.last_fire_ts
                                   AND w.date_start IS NOT DISTINCT FROM l.date_start AND w.outcome = 'ok') AS owed FROM latest l),
sales AS ({SALES_ROWS_SQL})
SELECT *, CASE WHEN NOT owed THEN NULL WHEN job = 'dictionaries' THEN {" + ".join(f"(SELECT count(*) FROM {name})" for name in DICTIONARY_TABLES)}
               WHEN job = 'orders_with_tags' THEN (SELECT count(*) FROM sale_orders o WHERE o.deleted_at IS NULL AND CAST(o.order_ts AS DATE) BETWEEN date_start AND date_end)
               ELSE (SELECT count(*) FROM sales s WHERE s.order_date BETWEEN date_start AND date_end) END AS n_rows
FROM judged
"""

STORED_AT, AS_OF = dt.datetime(2020, 11, 1), dt.datetime(2020, 11, 30, 23, 59, 59)
REFRESHED = ((dt.date(2020, 6, 1), dt.date(2020, 7, 31)), (dt.date(2020, 8, 1), dt.date(2020, 9, 30)), (dt.date(2020, 10, 1), dt.date(2020, 11, 30)))


def run_refreshes(spark: SparkSession, tables_dir: str, root: str, windows, as_of: dt.datetime) -> list[tuple[dt.date, dt.date, int, int]]:
    """Refresh several windows of the extract stored under ``root`` at once, all from its
    present version.  Returns window, version and number of rows of every commit, in the
    order of the versions."""
    t, table = Tables(spark, tables_dir), VersionedTable(spark, root, "month")
    base = table.current()

    def refresh(window):
        version = refresh_window(table, extract_at(t, as_datetime(as_of), *window), *window, base)
        months = [m for m in version.parts if window[0].isoformat() <= m <= window[1].isoformat()]
        rows = table.read(version, months)
        return *window, version.number, 0 if rows is None else rows.count()

    with ThreadPoolExecutor(len(windows)) as pool:
        return sorted(pool.map(refresh, windows), key=lambda commit: commit[2])


def concurrent_refreshes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract as of ``STORED_AT`` after refreshes of all windows of ``REFRESHED`` that
    started at the same time."""
    root = new_run_dir(spark, "refreshes")
    table = VersionedTable(spark, root, "month")
    table.commit(extract_at(Tables(spark, tables_dir), STORED_AT), [], {"stored_at": str(STORED_AT)})
    for start, end, version, n_rows in run_refreshes(spark, tables_dir, root, REFRESHED, AS_OF):
        print(f"{start} || {end}: version {version}, {n_rows} rows")
    return table.read().select(*SALES_COLUMNS)


CONCURRENT_REFRESHES_SQL = f"""
SELECT * FROM ({extract_at_sql(str(STORED_AT))}) WHERE order_date NOT BETWEEN DATE '2020-06-01' AND DATE '2020-11-30'
UNION ALL SELECT * FROM ({extract_at_sql(str(AS_OF))}) WHERE order_date BETWEEN DATE '2020-06-01' AND DATE '2020-11-30'
"""
