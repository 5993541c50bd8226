"""Numbered lines, nearest events, and audits that follow a run from its schedule to
its file, on made-up logs and against plain searches."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from nightjar.operators.runlog import distinct_lines
from nightjar.plans import changes, recovery
from nightjar.sinks.publish import manifest

AT = dt.datetime(2020, 10, 14, 3, 0)
MINUTE, HOUR = dt.timedelta(minutes=1), dt.timedelta(hours=1)
JOB = "/opt/jobs/load.sh"

SCHEMAS = {
    "job_console": "log_file string, line_no int, line string",
    "console_times": "log_file string, line_no int, written_at timestamp_ntz",
    "cloud_files": "host string, path string, size_bytes long, modified_at timestamp_ntz",
    "cron_syslog": "received_at timestamp_ntz, host string, line string",
    "heartbeat_lines": "host string, value string",
    "schedule_lines": "host string, line_no int, line string",
    "sale_orders": "order_id long, order_ts timestamp_ntz, deleted_at timestamp_ntz",
    "order_lines": "order_id long, line_no int, loaded_at timestamp_ntz, product_id long, qty double, price double, discount_pct double, amount double",
}


def tables(spark, folder, **rows) -> str:
    for name, own in rows.items():
        spark.createDataFrame(own, SCHEMAS[name]).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def console(started: dt.datetime, *runs: list[str], host: str = "a") -> list[tuple]:
    """The transcript of a console file; every run begins with its prompt."""
    lines = [line for run in runs for line in ("***", f"[etl@{host} ~]$ {JOB}", *run)]
    return [(f"/logs/{host}/load/{started:%Y%m%d_%H%M%S}.log", n, line) for n, line in enumerate(lines, 1)]


WRITTEN, LOCKED = "✔ выгружено в облако", "HTTPResponseError: HTTP error: 423"


def cron(at: dt.datetime, text: str, host: str = "a") -> tuple:
    return at, host, f"{at:%b %d %H:%M:%S} {host} CRON[7]: {text}"


@pytest.fixture(scope="module")
def uploaded(spark, tmp_path_factory):
    """Uploads of one job: written, locked three times, written by a second try."""
    starts = [AT + i * 24 * HOUR for i in range(7)]
    window = "2020-10-01 || 2020-10-31"
    runs = [[[window, WRITTEN, "  /cloud/1.xlsx\r"]], [[window, LOCKED]], [[window, LOCKED], ["ValueError: x"]], [[LOCKED], [window, WRITTEN, "/cloud/5.xlsx"]],
            [["2020-09-30 || 2020-11-29", WRITTEN, "/cloud/2.xlsx"]], [[WRITTEN, "/cloud/3.xlsx", WRITTEN, "/cloud/not-this.xlsx"]], [[WRITTEN, "not a path"], [LOCKED]]]
    lines = [line for at, own in zip(starts, runs) for line in console(at, *own)]
    listed = [("a", "/cloud/1.xlsx", 9, starts[0] + HOUR), ("a", "/cloud/2.xlsx", 0, starts[4] + HOUR), ("a", "/cloud/3.xlsx", 5, starts[5] - HOUR), ("a", "/cloud/4.xlsx", 5, AT)]
    orders = [(1, dt.datetime(2020, 8, 5), None), (2, dt.datetime(2020, 11, 5), None)]
    return tables(spark, tmp_path_factory.mktemp("uploads"), job_console=lines * 2, cloud_files=listed * 2, sale_orders=orders)


def test_swapped_times_swap_the_changes(spark, tmp_path):
    old, new = dt.datetime(2020, 11, 1), dt.datetime(2020, 11, 30)
    day, late = dt.datetime(2020, 10, 3), dt.datetime(2020, 11, 9)
    rows = [(1, 1, day, 7, 1.0, 5.0, 0.0, 5.0), (1, 1, late, 7, 2.0, 5.0, 0.0, 10.0),   # corrected
            (1, 2, day, 8, 1.0, None, 0.0, None), (1, 2, late, 8, 1.0, None, 0.0, None),  # loaded again, equal
            (1, 3, late, 9, 1.0, 3.0, 0.0, 3.0),                                        # late
            (2, 1, day, 7, 1.0, 4.0, 0.0, 4.0), (3, 1, day, 7, 1.0, 4.0, 0.0, 4.0)]     # deleted, of an open month
    folder = tables(spark, tmp_path, order_lines=rows, sale_orders=[(1, day, None), (2, day, late), (3, late, None)])
    found = {tuple(r)[:2]: tuple(r)[3:] for r in changes.closed_month_changes(spark, folder, old, new).collect()}
    assert found == {(1, 1): ("changed", 5.0, 10.0), (1, 3): ("added", None, 3.0), (2, 1): ("removed", 4.0, None)}
    other = {"added": "removed", "removed": "added", "changed": "changed"}
    back = {tuple(r)[:2]: tuple(r)[3:] for r in changes.closed_month_changes(spark, folder, new, old).collect()}
    assert back == {k: (other[c], b, a) for k, (c, a, b) in found.items()}


def test_an_extract_is_owed_until_its_latest_fire_ends_well(spark):
    sales, last2, other = ("python 'sales_source.py'", "python 'sales_source-last2month.py'", "python 'stock.py'")
    rows = [("a", sales, AT - 3 * 24 * HOUR, "ok"), ("a", sales, AT, "failed"), ("a", sales, AT + 20 * 24 * HOUR, "ok"), ("a", "dictionaries.py", AT, "missed"),
            ("a", last2, AT, "missed"), ("a", last2, AT, "ok"), ("b", sales, AT, "ok"), ("b", other, AT, "missed")]
    found = recovery.owed_extracts(spark.createDataFrame(rows, "host string, command string, fire_ts timestamp_ntz, outcome string"), AT.date() - dt.timedelta(9), dt.date(2020, 11, 30))
    october, november = (dt.date(2020, 10, 1), dt.date(2020, 10, 31)), (dt.date(2020, 11, 1), dt.date(2020, 11, 30))
    assert {tuple(r) for r in found.collect()} == {
        ("a", "sales", *october, AT, True), ("a", "sales", *november, AT + 20 * 24 * HOUR, False), ("a", "dictionaries", None, None, AT, True),
        ("a", "sales_last2month", dt.date(2020, 9, 1), october[1], AT, False), ("b", "sales", *october, AT, False)}


def test_console_lines_are_dealt_out_before_they_are_grouped(spark):
    rows = [("/var/log/bi/a/load/20201014_030000.log", n % 500, f"line {n % 500}") for n in range(1000)]
    lines = distinct_lines(spark.createDataFrame(rows, SCHEMAS["job_console"]).coalesce(1))
    assert sorted((r.line_no, r.line, r._copies) for r in lines.collect()) == [(n, f"line {n}", 2) for n in range(500)]
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")  # the plan's first step stands last
