"""The nightly jobs end to end: extract, write sheets and snapshots, publish,
refresh trailing months, backfill months, merge incremental changes, and
keep line state current.

Every job writes below a folder it is given (``out_root``); the registered
query functions take a fresh folder under the session's shared folder.
Each job prints the console marks the audit reads back: the window line
``YYYY-MM-DD || YYYY-MM-DD``, then one ``✔ <step>`` line per finished step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.functions import logs as L
from nightjar.functions.dates import (as_date, as_datetime, check_window, month_bounds,
                                      trailing_months)
from nightjar.operators import cron as C
from nightjar.operators.sales import LINE_COLUMNS, SALES_COLUMNS, sales_lines, sales_rows
from nightjar.plans import audit, extracts, quality
from nightjar.plans.common import DEFAULT_SINCE, DEFAULT_WINDOW
from nightjar.session import new_run_dir
from nightjar.sinks.merge import merge_line_loads, range_bucket
from nightjar.sinks.publish import PublishError, publish, read_published, write_table
from nightjar.sinks.sheets import read_sheets, write_sheets
from nightjar.sinks.text import append_lines
from nightjar.sinks.versioned import Version, VersionedTable
from nightjar.sources.tables import DICTIONARY_TABLES, Tables, read_table

Echo = Callable[[str], None]


def _say(echo: Echo | None, text: str) -> None:
    if echo is not None:
        echo(text)


def run_window(date_start, date_end, run_date: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """The window of a run: both dates as given, or without them the calendar
    month of ``run_date`` (today).  One date alone is an error."""
    if (date_start is None) != (date_end is None):
        raise ValueError("give both dates of a window or none")
    return month_bounds(run_date or dt.date.today()) if date_start is None else check_window(date_start, date_end)


# --- nightly sales extract: sheets + snapshot + publish ------------------------------

def run_sales_extract(spark: SparkSession, tables_dir: str, out_root: str, date_start=None, date_end=None, run_id: str | None = None,
                      upload: Callable[[str], None] | None = None, echo: Echo | None = print, run_date: dt.date | None = None) -> DataFrame:
    """Extract the window, write it as a Parquet snapshot and as CSV sheets
    into a new run folder, and publish the run.  Returns the published rows.

    Without a window it is the calendar month of ``run_date`` (today), so a run
    restarted after midnight names the date it stands for.

    The extract is computed once: the sheets are written from the snapshot.
    A failed publish prints the error line, leaves the previous publish
    visible, records the run as failed and raises ``PublishError``.
    """
    start, end = run_window(date_start, date_end, run_date)
    _say(echo, f"{start.isoformat()} || {end.isoformat()}")
    rows = extracts.sales_source_extract(spark, tables_dir, start, end)
    run_id = run_id or f"sales_{start}_{end}_{dt.datetime.now():%Y%m%d%H%M%S%f}"

    def write(path: str) -> int:
        return write_table(rows, f"{path}/parquet", f"{path}/sheets", ["order_date", "order_id", "line_no"], lambda step: _say(echo, f"✔ {step}"))

    try:
        result = publish(spark, out_root, run_id, write, upload)
    except PublishError as exc:
        _say(echo, f"PublishError: {exc}")
        raise
    _say(echo, f"✔ {L.UPLOAD_MARK}")
    _say(echo, f" {result.path}")
    return spark.read.parquet(f"{result.path}/parquet")


def sales_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly sales extract job for ``DEFAULT_WINDOW``, published under
    a new folder of the shared folder; returns the published rows."""
    return run_sales_extract(spark, tables_dir, new_run_dir(spark, "sales_source"), *DEFAULT_WINDOW)


# --- orders with tags: sheets + snapshot + publish --------------------------------------

def run_orders_with_tags(spark: SparkSession, tables_dir: str, out_root: str, date_start=None, date_end=None, echo: Echo | None = print,
                         run_date: dt.date | None = None) -> DataFrame:
    """Orders-with-labels extract written as Parquet (tags as a list) and CSV
    sheets (tags as joined text), published as one run.  Without a window it is
    the calendar month of ``run_date`` (today)."""
    start, end = run_window(date_start, date_end, run_date)
    _say(echo, f"{start.isoformat()} || {end.isoformat()}")
    rows = extracts.orders_with_tags(spark, tables_dir, start, end)

    def write(path: str) -> int:
        return write_table(rows, f"{path}/parquet", f"{path}/sheets", ["order_date", "order_id"], lambda step: _say(echo, f"✔ {step}"))

    result = publish(spark, out_root, f"orders_with_tags_{start}_{end}_{dt.datetime.now():%Y%m%d%H%M%S%f}", write)
    _say(echo, f"✔ {L.UPLOAD_MARK}")
    return spark.read.parquet(f"{result.path}/parquet")


def orders_with_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders-with-labels job for the default window; returns the published rows."""
    return run_orders_with_tags(spark, tables_dir, new_run_dir(spark, "orders_with_tags"), *DEFAULT_WINDOW, echo=None)


# --- dictionaries snapshot ------------------------------------------------------------------

def run_dictionaries_snapshot(spark: SparkSession, tables_dir: str, out_root: str,
                              echo: Echo | None = print) -> DataFrame:
    """Copy the reference tables whole as Parquet and CSV sheets, with a
    manifest of what was copied, published together as one run.  Returns the
    manifest (table_name, n_rows, n_cols) as published."""
    def write(path: str) -> int:
        copies = {}
        for name in DICTIONARY_TABLES:
            df = read_table(spark, tables_dir, name)
            write_table(df, f"{path}/parquet/{name}", f"{path}/sheets/{name}", df.columns[:1])
            copies[name] = spark.read.parquet(f"{path}/parquet/{name}")
            _say(echo, f"✔ {name}")
        extracts.shapes(spark, copies).coalesce(1).write.parquet(f"{path}/manifest")
        return len(copies)

    result = publish(spark, out_root, f"dictionaries_{dt.datetime.now():%Y%m%d%H%M%S%f}", write)
    _say(echo, f"✔ {L.UPLOAD_MARK}")
    return spark.read.parquet(f"{result.path}/manifest")


def dictionaries_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy products, buyers and shops whole; report what was copied."""
    return run_dictionaries_snapshot(spark, tables_dir, new_run_dir(spark, "dictionaries"), echo=None)


DICTIONARIES_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS n_rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {n})) AS INTEGER) AS n_cols" for n in DICTIONARY_TABLES)


# --- publishing ------------------------------------------------------------------------------

def publish_run(spark: SparkSession, tables_dir: str, date_start=DEFAULT_WINDOW[0],
                date_end=DEFAULT_WINDOW[1]) -> DataFrame:
    """Publish the window's current order lines and read them back the way a
    reader does: through the newest published manifest row."""
    t = Tables(spark, tables_dir)
    rows = sales_lines(t.sale_orders, t.order_lines, date_start, date_end).select(
        "order_id", "line_no", "order_no", F.to_date("order_ts").alias("order_date"),
        "product_id", "qty", "price", "discount_pct", "amount", "loaded_at")
    root = new_run_dir(spark, "publish")

    def write(path: str) -> int:
        rows.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path).count()

    publish(spark, root, f"lines_{date_start}_{date_end}", write)
    return read_published(spark, root)


# --- sheets and snapshot round trips --------------------------------------------------------

def orders_sheet_roundtrip(spark: SparkSession, tables_dir: str,
                           max_rows: int = 1_048_575) -> DataFrame:
    """Export the orders table as spreadsheet-sized CSV files and read them
    back with the table's schema."""
    orders = read_table(spark, tables_dir, "sale_orders")
    path = new_run_dir(spark, "orders_sheets")
    write_sheets(orders, path, [F.col("order_ts").asc_nulls_first(), F.col("order_id").asc_nulls_first()],
                 max_rows)
    return read_sheets(spark, path, orders.schema)


ORDERS_SHEET_ROUNDTRIP_SQL = "SELECT * FROM sale_orders"


def lines_snapshot_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the loaded lines as a Parquet snapshot with one folder per load
    month and read it back with the input's columns only."""
    lines = read_table(spark, tables_dir, "order_lines")
    path = new_run_dir(spark, "lines_snapshot")
    (lines.withColumn("load_month", F.trunc(F.to_date("loaded_at"), "MM"))
     .write.partitionBy("load_month").mode("errorifexists").parquet(path))
    return read_load_months(spark, path).select(*lines.columns)


def read_load_months(spark: SparkSession, path: str, month=None) -> DataFrame:
    """Read a lines snapshot, optionally one load month (partition pruning)."""
    df = spark.read.parquet(path)
    if month is not None:
        df = df.filter(F.col("load_month") == F.lit(as_date(month)))
    return df


LINES_SNAPSHOT_ROUNDTRIP_SQL = "SELECT * FROM order_lines"


# --- run stamps ------------------------------------------------------------------------------

def run_stamps(spark: SparkSession, tables_dir: str, heartbeat_dir: str | None = None) -> DataFrame:
    """Heartbeat line of every started run (host and start stamp), appended to
    a heartbeat text folder partitioned by host."""
    stamps = audit.run_stamps_frame(spark, tables_dir)
    append_lines(stamps, heartbeat_dir or new_run_dir(spark, "heartbeat"), "value", "host")
    return stamps


# --- quarantines -------------------------------------------------------------------------------

def lines_quarantine_job(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Split loaded lines into clean rows and quarantined rows (with the
    failed check), written to separate folders; returns the quarantine."""
    out_root = out_root or new_run_dir(spark, "lines_check")
    checked = quality.line_check(spark, tables_dir)
    checked.write.partitionBy("reason").mode("errorifexists").parquet(f"{out_root}/checked")
    base = spark.read.parquet(f"{out_root}/checked")
    # clean rows sit in the null-reason folder, quarantined ones in one folder per reason
    return base.filter(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def schedule_parse_job(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Valid schedule entries; rejected candidates are written to a quarantine folder."""
    out_root = out_root or new_run_dir(spark, "schedule")
    lines = read_table(spark, tables_dir, "schedule_lines")
    C.schedule_rejects(lines).write.mode("errorifexists").parquet(f"{out_root}/rejected")
    return C.schedule_entries(lines)


def heartbeat_parse_job(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Valid heartbeat times per host; malformed lines (host, value) are
    written to a quarantine folder."""
    out_root = out_root or new_run_dir(spark, "heartbeat_check")
    lines = read_table(spark, tables_dir, "heartbeat_lines")
    C.heartbeat_invalid(lines).write.mode("errorifexists").parquet(f"{out_root}/invalid")
    return audit.heartbeat_parse(spark, tables_dir)


# --- trailing two-month refresh -------------------------------------------------------------

def extract_at(t: Tables, at: dt.datetime, date_start=None, date_end=None) -> DataFrame:
    return (sales_rows(t.sale_orders, t.order_lines, t.buyers, t.shops, t.products, date_start, date_end, as_of=at)
            .withColumn("month", F.trunc("order_date", "MM")))


def refresh_window(table: VersionedTable, fresh: DataFrame, date_start, date_end, base: Version | None = None) -> Version:
    """Replace the whole months of ``[date_start, date_end]`` in ``table`` with
    ``fresh`` restricted to the window, in one commit.  Months outside the
    window keep their folders; an empty ``fresh`` empties the window.  Refreshes of
    other windows may run at the same time, also from one version ``base`` (default
    newest): one that was not the first to commit begins again from the new version."""
    start, end = check_window(date_start, date_end)
    if start.day != 1 or month_bounds(end)[1] != end:
        raise ValueError("a refresh window must consist of whole months")
    months = []
    m = start
    while m <= end:
        months.append(m.isoformat())
        m = month_bounds(m)[1] + dt.timedelta(days=1)
    inside = fresh.filter(F.col("order_date").between(F.lit(start), F.lit(end)))
    return table.commit(inside, months, {"refreshed": f"{start}..{end}"}, base, again=True)


def run_last2month_refresh(spark: SparkSession, tables_dir: str, root: str,
                           as_of=dt.datetime(2020, 11, 30, 23, 59, 59), months: int = 2) -> DataFrame:
    """Refresh the stored extract under ``root``: its trailing ``months``
    calendar months (ending with ``as_of``'s month) are replaced by the
    extract as the source stands at ``as_of``."""
    t = Tables(spark, tables_dir)
    table = VersionedTable(spark, root, "month")
    start, end = trailing_months(as_of, months)
    refresh_window(table, extract_at(t, as_datetime(as_of), start, end), start, end)
    return table.read().select(*SALES_COLUMNS)


def sales_last2month_refresh(spark: SparkSession, tables_dir: str,
                             stored_at=dt.datetime(2020, 11, 1), as_of=dt.datetime(2020, 11, 30, 23, 59, 59)) -> DataFrame:
    """Store the extract as of ``stored_at``, then refresh its trailing two
    months as of ``as_of``; returns the stored rows after the refresh."""
    t = Tables(spark, tables_dir)
    root = new_run_dir(spark, "sales_last2month")
    VersionedTable(spark, root, "month").commit(extract_at(t, as_datetime(stored_at)), [],
                                                {"stored_at": str(stored_at)})
    return run_last2month_refresh(spark, tables_dir, root, as_of)


def extract_at_sql(at: str) -> str:
    return f"""
SELECT c.order_id, c.line_no, o.order_no, CAST(o.order_ts AS DATE) AS order_date, lower(trim(o.status)) AS status,
       o.buyer_id, b.buyer_name, o.shop_id, sh.shop_name, c.product_id, p.product_name, p.category,
       c.qty, c.price, c.discount_pct, c.amount
FROM (SELECT * FROM (SELECT l.*, row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) AS rn
                     FROM order_lines l WHERE loaded_at <= TIMESTAMP '{at}') WHERE rn = 1) c
JOIN sale_orders o ON o.order_id = c.order_id
LEFT JOIN buyers b ON b.buyer_id = o.buyer_id
LEFT JOIN shops sh ON sh.shop_id = o.shop_id
LEFT JOIN products p ON p.product_id = c.product_id
WHERE (o.deleted_at IS NULL OR o.deleted_at > TIMESTAMP '{at}') AND o.order_ts IS NOT NULL
"""


SALES_LAST2MONTH_REFRESH_SQL = f"""
SELECT * FROM ({extract_at_sql('2020-11-01 00:00:00')})
WHERE order_date < DATE '2020-10-01' OR order_date > DATE '2020-11-30'
UNION ALL
SELECT * FROM ({extract_at_sql('2020-11-30 23:59:59')})
WHERE order_date BETWEEN DATE '2020-10-01' AND DATE '2020-11-30'
"""


# --- resumable monthly backfill -------------------------------------------------------------

def run_sales_backfill(spark: SparkSession, tables_dir: str, root: str, month_from=None, month_to=None,
                       months_per_job: int = 6, echo: Echo | None = None,
                       stop_after_jobs: int | None = None) -> DataFrame:
    """Write the sales extract of every month of the range into the
    month-partitioned table under ``root``, resumably.

    Pending months are written in groups of ``months_per_job``: each group is
    one Spark job over the fact (cut to the group's span at the scan) and one
    commit that records its months as done.  A stopped run leaves at most an
    unreferenced half-written folder; the next run skips recorded months and
    redoes the rest.  ``stop_after_jobs`` stops early (for restart drills).
    Returns one row per month of the range with the written figures.
    """
    t = Tables(spark, tables_dir)
    if month_from is None or month_to is None:
        live = t.sale_orders.filter(F.col("deleted_at").isNull() & F.col("order_ts").isNotNull())
        lo, hi = live.agg(F.min("order_ts"), F.max("order_ts")).first()
        month_from = month_from or lo
        month_to = month_to or hi
    first, last = as_date(month_from).replace(day=1), as_date(month_to).replace(day=1)
    months = []
    m = first
    while m <= last:
        months.append(m)
        m = month_bounds(m)[1] + dt.timedelta(days=1)
    table = VersionedTable(spark, root, "month")
    version = table.current()
    done = set(filter(None, version.props.get("done_months", "").split(",")))
    pending = [m for m in months if m.isoformat() not in done]
    jobs = 0
    for i in range(0, len(pending), months_per_job):
        if stop_after_jobs is not None and jobs >= stop_after_jobs:
            break
        group = pending[i:i + months_per_job]
        wanted = [g.isoformat() for g in group]
        rows = (sales_rows(t.sale_orders, t.order_lines, t.buyers, t.shops, t.products,
                           group[0], month_bounds(group[-1])[1])
                .withColumn("month", F.trunc("order_date", "MM"))
                .filter(F.col("month").isin([F.lit(g) for g in group])))
        done |= set(wanted)
        version = table.commit(rows, wanted, {"done_months": ",".join(sorted(done))}, base=version)
        jobs += 1
        _say(echo, f"✔ {wanted[0]}..{wanted[-1]}")
    written = table.read(version)
    calendar = spark.createDataFrame([(m,) for m in months], "month_start date")
    if written is None:
        figures = spark.createDataFrame([], "month_start date, n_rows bigint, n_orders bigint, amount_sum double")
    else:
        figures = (written.groupBy(F.col("month").alias("month_start"))
                   .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("order_id").alias("n_orders"),
                        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_sum")))
    return (calendar.join(figures, "month_start", "left")
            .select("month_start", F.last_day("month_start").alias("month_end"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
                    F.coalesce("amount_sum", F.lit(0.0)).alias("amount_sum")))


def sales_backfill_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill every month from the first to the last live order."""
    return run_sales_backfill(spark, tables_dir, new_run_dir(spark, "sales_backfill"))


SALES_BACKFILL_BY_MONTH_SQL = """
WITH s AS (""" + extract_at_sql("9999-12-31 00:00:00").replace(
    "(o.deleted_at IS NULL OR o.deleted_at > TIMESTAMP '9999-12-31 00:00:00')", "o.deleted_at IS NULL") + """),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(order_ts)), date_trunc('month', max(order_ts)), INTERVAL 1 MONTH)) AS DATE) AS month_start
      FROM sale_orders WHERE deleted_at IS NULL AND order_ts IS NOT NULL)
SELECT m.month_start, last_day(m.month_start) AS month_end, count(s.order_id) AS n_rows,
       count(DISTINCT s.order_id) AS n_orders, coalesce(sum(s.amount), 0) AS amount_sum
FROM m LEFT JOIN s ON CAST(date_trunc('month', s.order_date) AS DATE) = m.month_start
GROUP BY m.month_start
"""


# --- incremental merge of changed orders ----------------------------------------------------

# Order ids in one partition of the stored copy.
IDS_PER_PART = 1_000_000


def _id_range():
    return range_bucket("order_id", IDS_PER_PART)


def merge_order_changes(table: VersionedTable, changes: DataFrame) -> None:
    """Merge change rows into the stored order copy in one commit.

    Rows with ``deleted_at`` set are removed, other rows inserted or
    replaced by ``order_id``.  The copy is partitioned by ranges of ids, so only the
    ranges of changed orders are read and rewritten.  The new watermark (the
    latest change time seen) is stored in the same commit, so it is recorded
    only if the data is.  Merging the same changes again gives the same copy.
    """
    version = table.current()
    touched = [str(r[0]) for r in changes.select(_id_range()).distinct().collect()]
    rows = changes.filter(F.col("deleted_at").isNull()).drop("change").withColumn("id_range", _id_range())
    stored = table.read(version, touched)
    if stored is not None:
        rows = stored.join(changes.select("order_id"), "order_id", "left_anti").unionByName(rows)
    stamp = changes.agg(F.max(F.greatest("updated_at", F.coalesce("deleted_at", "updated_at")))).first()[0]
    props = {"watermark": str(stamp if stamp is not None else version.props.get("watermark", ""))}
    table.commit(rows, touched, props, base=version)


def run_orders_incremental_merge(spark: SparkSession, tables_dir: str, root: str,
                                 since=DEFAULT_SINCE) -> DataFrame:
    """Seed the stored copy as of ``since`` when the table is new, then merge
    the orders changed after its watermark."""
    orders = read_table(spark, tables_dir, "sale_orders")
    table = VersionedTable(spark, root, "id_range")
    version = table.current()
    if version.number == 0:
        t = F.lit(as_datetime(since)).cast("timestamp_ntz")
        seed = orders.filter((F.col("updated_at") <= t)
                             & (F.col("deleted_at").isNull() | (F.col("deleted_at") > t)))
        version = table.commit(seed.withColumn("id_range", _id_range()), [], {"watermark": str(as_datetime(since))})
    watermark = version.props.get("watermark") or str(as_datetime(since))
    merge_order_changes(table, extracts.changed_since(orders, watermark))
    return table.read().select(*extracts.ORDER_COLUMNS)


def orders_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a stored copy of the orders current by merging changed rows."""
    return run_orders_incremental_merge(spark, tables_dir, new_run_dir(spark, "orders_copy"))


ORDERS_INCREMENTAL_MERGE_SQL = "SELECT * FROM sale_orders WHERE deleted_at IS NULL"


# --- current state of order lines ------------------------------------------------------------

def lines_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every order line after merging the loads in two
    batches (before and from 2020) and re-applying the second batch."""
    lines = read_table(spark, tables_dir, "order_lines")
    table = VersionedTable(spark, new_run_dir(spark, "lines_state"), "bucket")
    cut = F.lit(dt.datetime(2020, 1, 1)).cast("timestamp_ntz")
    first = lines.filter(F.col("loaded_at") < cut)
    second = lines.filter(F.col("loaded_at") >= cut)
    merge_line_loads(table, first)
    merge_line_loads(table, second)
    merge_line_loads(table, second)
    return table.read().select(*LINE_COLUMNS)


LINES_CURRENT_STATE_SQL = """
SELECT order_id, line_no, product_id, qty, price, discount_pct, amount, vat_rate, loaded_at FROM (
  SELECT l.*, row_number() OVER (PARTITION BY order_id, line_no ORDER BY loaded_at DESC) AS rn FROM order_lines l)
WHERE rn = 1
"""
