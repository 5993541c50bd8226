"""Streams stopped and started again, and the tables that hold their results.
Hosts, commands and log lines are made up for the test."""

from __future__ import annotations

import datetime as dt
from nightjar.streaming import streams

SYSLOG = "host string, received_at timestamp_ntz, line string"


def launch(host: str, fired: dt.datetime, received: dt.datetime, pid: int) -> tuple:
    return host, received, f"{fired:%b %d %H:%M:%S} {host} CRON[{pid}]: (etl) CMD (/opt/load.sh)"


def test_a_fast_clock_makes_no_other_launch_late_and_a_restart_goes_on(spark, tmp_path):
    at = dt.datetime(2020, 10, 14, 9, 5)
    minute, hour = dt.timedelta(minutes=1), dt.timedelta(hours=1)
    files = [
        [launch("ahead", at + 24 * hour, at, 1), launch("even", at, at + minute, 2)],
        [launch("even", at + hour, at + hour + minute, 3), launch("even", at, at + minute, 2)],
        [launch("even", at + 20 * minute, at + 2 * hour, 4), launch("even", at, at + 3 * hour, 5)],
    ]

    def run():
        source = streams.file_stream(spark, f"{tmp_path}/in/*", SYSLOG, 1)
        for query in streams.start_fires_per_hour(source, f"{tmp_path}/state", f"{tmp_path}/checkpoint"):
            query.awaitTermination()

    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SYSLOG).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        if i:
            run()
    found = {(r.host, r.hour): r.n_launches for r in streams.fires_per_hour_result(spark, f"{tmp_path}/state").collect()}
    top = at.replace(minute=0)
    assert found == {("ahead", top + 24 * hour): 1, ("even", top): 2, ("even", top + hour): 1}
    assert [r.pid for r in spark.read.parquet(f"{tmp_path}/state/late").collect()] == [5]


def test_alerts_start_with_an_empty_file(spark, tmp_path):
    at = dt.datetime(2020, 10, 14, 9, 0)
    expected = spark.createDataFrame([("even", 1, "/opt/load.sh", at), ("even", 1, "/opt/load.sh", at + dt.timedelta(hours=1))],
                                     "host string, line_no int, command string, fire_ts timestamp_ntz")
    files = [[], [launch("even", at, at, 1)], [launch("even", at + dt.timedelta(hours=9), at + dt.timedelta(hours=9), 2)]]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SYSLOG).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        source = streams.file_stream(spark, f"{tmp_path}/in/*", SYSLOG, 1)
        streams.start_missed_run_alerts(source, expected, f"{tmp_path}/state", f"{tmp_path}/checkpoint").awaitTermination()
    assert [r.fire_ts for r in streams.missed_run_alerts_result(spark, f"{tmp_path}/state").collect()] == [at + dt.timedelta(hours=1)]
