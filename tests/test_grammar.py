"""Line grammars on small hand-made inputs, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nightjar.functions.dates import parse_stamp
from nightjar.functions.logs import CONSOLE_FILE, console_file_start
from nightjar.operators import cron as C
from nightjar.operators import runlog as R

# Made up for the test: a stock count that loses its database, then a second try
# that stops at an upload the cloud refuses.
TRANSCRIPT = [
    "(bi) [stock@depot /srv/count]# python -m stock.count --all",
    "2021-03-01 || 2021-03-07",
    "✔ shelves listed",
    "warning: 3 shelves without a label",
    "Exception: no connection to depot-db",
    "[stock@depot /srv/count]$ python -m stock.count --resume",
    "✔ shelves listed",
    "✔ counts compared",
    "stock.cloud.UploadError: HTTP error: 507",
]


def _console(spark, lines, name="/var/log/bi/host-1/sales/20201001_000107.log"):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(lines)],
                                 "log_file string, line_no int, line string")


def test_transcript_kinds_and_outcome(spark):
    typed = R.parse_console(_console(spark, TRANSCRIPT)).orderBy("line_no").collect()
    assert [r.kind for r in typed] == ["prompt", "window", "step", "other", "error", "prompt", "step", "step", "error"]
    assert [r.run_no for r in typed] == [1] * 5 + [2] * 4
    assert (typed[1].date_start, typed[1].date_end) == (dt.date(2021, 3, 1), dt.date(2021, 3, 7))
    assert [(r.error_class, r.message, r.code) for r in typed if r.kind == "error"] == [
        ("Exception", "no connection to depot-db", None), ("stock.cloud.UploadError", "HTTP error: 507", 507)]
    first, second = sorted(R.run_outcomes(R.typed_lines(_console(spark, TRANSCRIPT))).collect(), key=lambda r: r.run_no)
    assert (first.command, first.n_steps, first.status) == ("python -m stock.count --all", 1, "failed")
    assert (second.n_steps, second.last_step, second.uploaded, second.code) == (2, "counts compared", False, 507)


@pytest.mark.parametrize("line", ["Exception: x", "Error: x", "Exception", "Interrupt"])
def test_bare_error_names_fail_a_run(spark, line):
    made_up = _console(spark, ["[a@b ~]$ run", line])
    assert [r.kind for r in R.parse_console(made_up).orderBy("line_no").collect()] == ["prompt", "error"]
    assert [r.status for r in R.run_outcomes(R.typed_lines(made_up)).collect()] == ["failed"]


def test_rerun_in_same_file_and_copies(spark):
    # a made-up failed run followed by a successful manual re-run, with a repeated line and a CR
    lines = ["***", "[etl@h ~]$ run job\r", "✔ .a", "KeyboardInterrupt", "***",
             "***", "(base) [etl@h ~]# run job", "✔ .a", "✔ выгружено в облако", " /cloud/x.xlsx", "***"]
    df = _console(spark, lines)
    df = df.unionByName(df.filter(F.col("line_no") == 3))
    parsed = R.parse_console(df)
    assert parsed.count() == len(lines) + 1
    out = {r.run_no: r for r in R.run_outcomes(R.typed_lines(df)).collect()}
    assert out[1].command == "run job" and out[1].status == "failed" and out[1].error_class == "KeyboardInterrupt"
    assert out[1].n_steps == 1 and out[1].code is None
    assert out[2].status == "ok" and out[2].uploaded and out[2].n_steps == 1


def test_running_count_over_many_blocks(spark):
    from nightjar.operators.sequences import running_count
    rows = [("f", i, i % 7 == 0) for i in range(1, 400)] + [("g", i, True) for i in range(1, 20)]
    df = spark.createDataFrame(rows, "k string, n int, flag boolean")
    got = {(r.k, r.n): r.c for r in running_count(df, ["k"], "n", "flag", "c", block_size=16).collect()}
    for k in ("f", "g"):
        total = 0
        for key, n, flag in sorted(r for r in rows if r[0] == k):
            total += int(flag)
            assert got[(k, n)] == total


def test_schedule_parse_and_expand(spark):
    # made-up schedule file lines
    lines = ["SHELL=/bin/bash", "", "# comment", "1 0 * * * cmd a", "0 2 * * * cmd b",
             "0 3 * * * cmd c", "0\t3  * * *   cmd  d  ", "* * * * * cmd e", "*/5 * * * * cmd f",
             "0 1,2 * * * cmd g", "ls -la /tmp", "#0 1 * * * off", "0 25 * * * bad hour",
             "0 0 13 * 5 friday or the 13th",
             "99999999999 0 * * * number too large"]
    df = spark.createDataFrame([("h", i + 1, t) for i, t in enumerate(lines)], "host string, line_no int, line string")
    entries = {r.line_no: r for r in C.schedule_entries(df).collect()}
    assert sorted(entries) == [4, 5, 6, 7, 8, 14]
    assert entries[7].command == "cmd  d"
    rejects = sorted(r.line_no for r in C.schedule_rejects(df).collect())
    assert rejects == [9, 10, 13, 15]
    fires = C.expected_fires(C.schedule_entries(df), dt.date(2020, 11, 1), dt.date(2020, 11, 30))
    per_line = {r.line_no: r["count"] for r in fires.groupBy("line_no").count().collect()}
    assert per_line[4] == 30 and per_line[8] == 30 * 1440
    # 2020-11-13 is a Friday; Fridays 6, 13, 20, 27 -> four days
    assert per_line[14] == 4


def test_cron_lines_and_year_rollover(spark):
    # made-up cron log lines
    rows = [
        (dt.datetime(2021, 1, 1, 0, 0, 5), "h", "Dec 31 23:59:00 h CRON[12]: (etl) CMD (cd /x && run (a))"),
        (dt.datetime(2020, 10, 1, 0, 1, 1), "h", "Oct  1 00:01:00 h CRON[13]: (etl) CMD (job)"),
        (dt.datetime(2020, 10, 1, 0, 1, 1), "h", "Oct  1 00:01:00 h CRON[13]: (etl) CMD (job)"),
        (dt.datetime(2020, 10, 1, 3, 0, 0), "h", "Oct  1 03:00:00 h CRON[14]: (CRON) info (No MTA installed)"),
        (dt.datetime(2020, 10, 1, 3, 0, 0), "h", "Foo  1 03:00:00 h CRON[15]: (etl) CMD (x)"),
    ]
    df = spark.createDataFrame(rows, "received_at timestamp_ntz, host string, line string")
    got = sorted(C.cron_launches(df).collect(), key=lambda r: r.pid)
    assert len(got) == 2
    assert got[0].fired_at == dt.datetime(2020, 12, 31, 23, 59) and got[0].command == "cd /x && run (a)"
    assert got[1].fired_at == dt.datetime(2020, 10, 1, 0, 1) and got[1].user == "etl"


def test_cron_commands_keep_special_characters(spark):
    # made-up cron log lines whose commands hold replacement and regex syntax
    commands = [r"echo $1 \\$2 && sed 's/a\\(b\\)/\\1/' f", "run (x) | tee >(cat)", "a\tb  c "]
    rows = [(dt.datetime(2020, 10, 2, 5, 0, 1), "h", f"Oct  2 05:00:00 h CRON[{20 + i}]: (etl) CMD ({c})")
            for i, c in enumerate(commands)]
    rows.append((dt.datetime(2020, 10, 2, 5, 0, 1), "h", "Oct  2 05:00:61 h CRON[30]: (etl) CMD (late)"))
    df = spark.createDataFrame(rows, "received_at timestamp_ntz, host string, line string")
    got = sorted(C.cron_launches(df).collect(), key=lambda r: r.pid)
    assert [r.command for r in got] == commands
    assert {r.fired_at for r in got} == {dt.datetime(2020, 10, 2, 5, 0)}


@pytest.mark.parametrize("text,ok", [
    ("2024-01-01-00-00-07", True), (" 2024-01-01-00-00-07 ", True), ("2024-02-30-00-00-00", False),
    ("2024-01-01-24-00-00", False), ("2024-01-01-00-00-60", False), ("2024-01-01-00", False),
    ("2024-1-01-00-00-07", False), ("2020-02-29-12-00-00", True), ("2021-02-29-12-00-00", False),
])
def test_stamp_validation(spark, text, ok):
    value = spark.createDataFrame([(text,)], "v string").select(parse_stamp(F.col("v"))).first()[0]
    assert (value is not None) == ok


def test_a_console_file_name_is_matched_once(spark):
    start = dt.datetime(2020, 10, 14, 3, 0, 59)
    names = {"/var/log/bi/a/load/20201014_030059.log": start, "x/a/load/20201014_030059.log": start, "/load/20201014_030059.log": None,
             "/var/log/bi/a/load/20201014_030060.log": None, "/var/log/bi/a/load/20201314_030059.log": None,
             "/var/log/bi/a/load/20201014_030059.log.1": None, "/var/log/bi/a/load/120201014_030059.log": None, None: None}
    found = spark.createDataFrame([(n,) for n in names], "name string").select("name", console_file_start("name").alias("at"))
    assert {r.name: r["at"] for r in found.collect()} == names
    assert found._jdf.queryExecution().optimizedPlan().toString().count(CONSOLE_FILE) == 1
