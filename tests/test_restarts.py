"""Jobs stopped midway and started again end like unbroken ones.  Hosts, commands and
log lines are made up for the test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from nightjar.plans import jobs
from nightjar.streaming import streams

AT = dt.datetime(2020, 10, 14, 3, 0)
HOUR = dt.timedelta(hours=1)
LINES = "order_id long, line_no int, product_id long, qty double, price double, discount_pct double, amount double, vat_rate int, loaded_at timestamp_ntz"


def console_files():
    runs = [[f"/logs/a/load/{AT + i * 24 * HOUR:%Y%m%d_%H%M%S}.log", n, line] for i in range(2)
            for n, line in enumerate(["***", "[etl@a ~]$ /opt/load.sh", "✔ .read", "ValueError: x" if i else "✔ .write"], 1)]
    return [runs[::3], runs[1::3], runs[2::3]]


def line_loads():
    def load(order, line, amount, hours):
        return order, line, 7, 1.0, amount, 0.0, amount, 20, AT + hours * HOUR

    return [[load(1, 1, 5.0, 0), load(2, 1, 4.0, 0)], [load(1, 1, 6.0, 1), load(1, 2, 1.0, 1)], [load(2, 1, 3.0, 2), load(1, 1, 6.0, 1)]]


def cron(at, pid):
    return "a", at, f"{at:%b %d %H:%M:%S} a CRON[{pid}]: (etl) CMD (/opt/load.sh)"


def start_alerts(source, state, checkpoint):
    expected = source.sparkSession.createDataFrame([("a", 1, "/opt/load.sh", AT + i * HOUR) for i in range(8)], "host string, line_no int, command string, fire_ts timestamp_ntz")
    return streams.start_missed_run_alerts(source, expected, state, checkpoint)


def start_revenue(source, state, checkpoint):
    orders = source.sparkSession.createDataFrame([(1, AT, None), (2, AT, None)], "order_id long, order_ts timestamp_ntz, deleted_at timestamp_ntz")
    return streams.start_line_upserts(source, state, checkpoint, orders)


STREAMS = {
    "console": ("log_file string, line_no int, line string", console_files(), streams.start_console_outcomes, streams.console_outcomes_result),
    "lines": (LINES, line_loads(), streams.start_line_upserts, streams.line_state_result),
    "revenue": (LINES, line_loads(), start_revenue, streams.monthly_revenue_result),
    "heartbeats": ("host string, value string", [[("a", "2020-10-14-03-00-00"), ("a", "broken")], [("a", "2020-10-14-03-00-00"), ("b", "2020-10-15-03-00-00")],
                                                 [("a", "broken"), ("a", "2020-10-16-03-00-00"), ("b", "x")]], streams.start_heartbeat_status, streams.heartbeat_status_result),
    "alerts": ("host string, received_at timestamp_ntz, line string", [[cron(AT, 1), cron(AT + HOUR, 2)], [cron(AT + 5 * HOUR, 3)], [cron(AT + 9 * HOUR, 4)]],
               start_alerts, streams.missed_run_alerts_result),
}


@pytest.mark.parametrize("name", STREAMS)
def test_a_stream_goes_on_where_it_stopped(spark, tmp_path, name):
    schema, files, start, result = STREAMS[name]

    def run(folder):
        start(streams.file_stream(spark, f"{tmp_path}/in/*", schema, 1), f"{tmp_path}/{folder}/state", f"{tmp_path}/{folder}/checkpoint").awaitTermination()

    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        if i == 1:
            run("stopped")
            # as if the stream had ended between its last write and the note that it was made
            last = max(Path(f"{tmp_path}/stopped/checkpoint/commits").glob("[0-9]*"), key=lambda p: int(p.name))
            last.unlink()
            last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    run("stopped")
    run("unbroken")
    stopped, unbroken = (sorted(map(repr, result(spark, f"{tmp_path}/{folder}/state").collect())) for folder in ("stopped", "unbroken"))
    assert stopped == unbroken and stopped


def test_a_backfill_goes_on_where_it_stopped(spark, sf_small, tmp_path):
    span = dt.date(2020, 1, 1), dt.date(2020, 6, 1)
    jobs.run_sales_backfill(spark, sf_small, f"{tmp_path}/stopped", *span, months_per_job=2, stop_after_jobs=1)
    said = []
    stopped = jobs.run_sales_backfill(spark, sf_small, f"{tmp_path}/stopped", *span, months_per_job=2, echo=said.append)
    assert said == ["✔ 2020-03-01..2020-04-01", "✔ 2020-05-01..2020-06-01"]
    unbroken = jobs.run_sales_backfill(spark, sf_small, f"{tmp_path}/unbroken", *span)
    assert sorted(map(tuple, stopped.collect())) == sorted(map(tuple, unbroken.collect()))


def test_heartbeats_are_appended(spark, sf_small, tmp_path):
    lines = [jobs.run_stamps(spark, sf_small, f"{tmp_path}/beats").count() for _ in range(2)]
    assert spark.read.text(f"{tmp_path}/beats").count() == sum(lines) > 0
