"""Run audit: did the scheduled jobs fire, start, finish and upload?

Sources are the job machines' text: schedule files, the cron system log,
job console transcripts and heartbeat files, all as tables of lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.functions import logs as L
from nightjar.functions.dates import stamp_text
from nightjar.operators import cron as C
from nightjar.operators import runlog as R
from nightjar.operators.ranges import range_join
from nightjar.sources.tables import read_table

# The audited period of the logs and the matching tolerances.
AUDIT_FROM = dt.date(2020, 10, 1)
AUDIT_TO = dt.date(2020, 11, 30)
LAUNCH_GRACE = dt.timedelta(minutes=10)
START_WITHIN = dt.timedelta(minutes=5)
MAX_HEARTBEAT_GAP = dt.timedelta(hours=26)


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.typed_lines(read_table(spark, tables_dir, "job_console"))


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.run_outcomes(_typed(spark, tables_dir))


# --- console transcripts ---------------------------------------------------------------

def run_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job console lines as typed rows: kind, run number, command, window
    dates, step, error class, message and HTTP code."""
    return R.parse_console(read_table(spark, tables_dir, "job_console"))


_KIND_SQL = r"""
CASE WHEN txt = '***' THEN 'fence'
     WHEN regexp_matches(txt, '^(?:\(\w+\) )?\[[^\]\s@]+@[^\]\s]+ [^\]]*\][$#] (.+)$') THEN 'prompt'
     WHEN regexp_matches(txt, '^(\d{4}-\d{2}-\d{2}) \|\| (\d{4}-\d{2}-\d{2})$') THEN 'window'
     WHEN starts_with(txt, '✔ ') THEN 'step'
     WHEN regexp_matches(txt, '^((?:[A-Za-z_][\w.]*)?(?:Error|Exception|Interrupt))(?:$|: (.*)$)') THEN 'error'
     ELSE 'other' END
"""

# Typed distinct console lines, with the number of copies of each line.
CONSOLE_TYPED_SQL = r"""
d AS (SELECT log_file, line_no, any_value(line) AS line, count(*) AS copies
      FROM job_console GROUP BY log_file, line_no),
t AS (SELECT log_file, line_no, copies, regexp_replace(line, '\r$', '') AS txt FROM d),
k AS (SELECT *, """ + _KIND_SQL + r""" AS kind FROM t),
typed AS (
SELECT log_file, line_no, copies, kind,
  CAST(sum(CASE WHEN kind = 'prompt' THEN 1 ELSE 0 END) OVER (PARTITION BY log_file ORDER BY line_no
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS run_no,
  CASE WHEN kind = 'prompt' THEN regexp_extract(txt, '^(?:\(\w+\) )?\[[^\]\s@]+@[^\]\s]+ [^\]]*\][$#] (.+)$', 1) END AS command,
  CASE WHEN kind = 'window' THEN TRY_CAST(regexp_extract(txt, '^(\d{4}-\d{2}-\d{2})', 1) AS DATE) END AS date_start,
  CASE WHEN kind = 'window' THEN TRY_CAST(regexp_extract(txt, '(\d{4}-\d{2}-\d{2})$', 1) AS DATE) END AS date_end,
  CASE WHEN kind = 'step' THEN substr(txt, 3) END AS step,
  CASE WHEN kind = 'error' THEN regexp_extract(txt, '^((?:[A-Za-z_][\w.]*)?(?:Error|Exception|Interrupt))', 1) END AS error_class,
  CASE WHEN kind = 'error' AND regexp_matches(txt, '^(?:[A-Za-z_][\w.]*)?(?:Error|Exception|Interrupt): ')
       THEN regexp_extract(txt, '^(?:[A-Za-z_][\w.]*)?(?:Error|Exception|Interrupt): (.*)$', 1) END AS message,
  CASE WHEN kind = 'error' AND regexp_matches(txt, 'HTTP error: \d{3}')
       THEN CAST(regexp_extract(txt, 'HTTP error: (\d{3})', 1) AS INTEGER) END AS code
FROM k)
"""

RUN_LOG_PARSE_SQL = "WITH " + CONSOLE_TYPED_SQL + r"""
SELECT log_file, line_no, run_no, kind, command, date_start, date_end, step, error_class, message, code
FROM typed, range(copies)
"""

# One row per run, as run_outcome states it.
RUNS_SQL = CONSOLE_TYPED_SQL + r""",
r AS (SELECT * FROM typed WHERE run_no >= 1),
fe AS (SELECT log_file, run_no, min(line_no) AS first_err FROM r WHERE kind = 'error' GROUP BY 1, 2),
rr AS (SELECT r.*, fe.first_err,
         (kind = 'step' AND starts_with(step, 'выгружено в облако')) AS is_upload,
         (kind = 'step' AND NOT starts_with(step, 'выгружено в облако')
          AND (fe.first_err IS NULL OR r.line_no < fe.first_err)) AS counted
       FROM r LEFT JOIN fe USING (log_file, run_no)),
runs AS (
SELECT log_file, run_no,
  arg_min(command, line_no) FILTER (WHERE kind = 'prompt') AS command,
  arg_min(date_start, line_no) FILTER (WHERE kind = 'window') AS date_start,
  arg_min(date_end, line_no) FILTER (WHERE kind = 'window') AS date_end,
  count(*) FILTER (WHERE counted) AS n_steps,
  arg_max(step, line_no) FILTER (WHERE counted) AS last_step,
  coalesce(bool_or(is_upload), false) AS uploaded,
  arg_min(error_class, line_no) FILTER (WHERE kind = 'error') AS error_class,
  arg_min(code, line_no) FILTER (WHERE kind = 'error') AS code,
  CASE WHEN count(*) FILTER (WHERE kind = 'error') = 0 THEN 'ok'
       WHEN arg_min(code, line_no) FILTER (WHERE kind = 'error') = 423 THEN 'locked'
       ELSE 'failed' END AS status
FROM rr GROUP BY log_file, run_no)
"""


def run_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job run: finished steps, last step, upload, error class, code, status."""
    return _outcomes(spark, tables_dir)


RUN_OUTCOME_SQL = "WITH " + RUNS_SQL + "SELECT * FROM runs"


def upload_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs per upload outcome class; all four classes always present."""
    counts = (R.upload_class(_outcomes(spark, tables_dir)).groupBy("outcome")
              .agg(F.count(F.lit(1)).alias("n_runs")))
    classes = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in R.UPLOAD_CLASSES])).alias("outcome"))
    return (F.broadcast(classes).join(counts, "outcome", "left")
            .select("outcome", F.coalesce("n_runs", F.lit(0)).cast("bigint").alias("n_runs")))


UPLOAD_OUTCOME_SQL = "WITH " + RUNS_SQL + r""",
c AS (SELECT CASE WHEN uploaded THEN 'written' WHEN code = 423 THEN 'locked'
                  WHEN code IS NOT NULL THEN 'http_error' ELSE 'no_answer' END AS outcome FROM runs)
SELECT k.outcome, count(c.outcome) AS n_runs
FROM (VALUES ('written'), ('locked'), ('http_error'), ('no_answer')) k(outcome)
LEFT JOIN c USING (outcome) GROUP BY k.outcome
"""


def run_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per console file: attempts, failures, first and final status, recovery."""
    agg = (_outcomes(spark, tables_dir).groupBy("log_file")
           .agg(F.count(F.lit(1)).cast("int").alias("n_runs"),
                F.count_if(F.col("status") != "ok").cast("int").alias("n_failed"),
                F.min(F.struct("run_no", "status")).alias("_first"),
                F.max(F.struct("run_no", "status")).alias("_final")))
    return agg.select("log_file", "n_runs", "n_failed",
                      F.col("_first.status").alias("first_status"),
                      F.col("_final.status").alias("final_status"),
                      ((F.col("_first.status") != "ok") & (F.col("_final.status") == "ok")).alias("recovered"))


RUN_RETRIES_SQL = "WITH " + RUNS_SQL + r"""
SELECT log_file, CAST(count(*) AS INTEGER) AS n_runs,
       CAST(count(*) FILTER (WHERE status <> 'ok') AS INTEGER) AS n_failed,
       arg_min(status, run_no) AS first_status, arg_max(status, run_no) AS final_status,
       arg_min(status, run_no) <> 'ok' AND arg_max(status, run_no) = 'ok' AS recovered
FROM runs GROUP BY log_file
"""


def lock_failures_by_command(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each job command ends with a locked upload."""
    return (_outcomes(spark, tables_dir).filter(F.col("command").isNotNull())
            .groupBy("command")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.count_if(F.col("status") == "locked").alias("n_locked"),
                 F.count_if(F.col("status") == "failed").alias("n_failed"))
            .withColumn("locked_share", F.col("n_locked") / F.col("n_runs")))


LOCK_FAILURES_BY_COMMAND_SQL = "WITH " + RUNS_SQL + r"""
SELECT command, count(*) AS n_runs, count(*) FILTER (WHERE status = 'locked') AS n_locked,
       count(*) FILTER (WHERE status = 'failed') AS n_failed,
       count(*) FILTER (WHERE status = 'locked') / count(*) AS locked_share
FROM runs WHERE command IS NOT NULL GROUP BY command
"""


# Which window each job script should print, by the script name in its command:
# the run date's month, the trailing two months, or the previous month.
WINDOW_RULES = (
    ("sales_source-last2month.py", "last2month"),
    ("sales_source.py", "month"),
    ("orders_with_tags.py", "month"),
    ("stock_balance.py", "month"),
    ("returns_report.py", "month"),
    ("month_close.py", "previous_month"),
)


def run_window_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose printed date window is missing or not the window their job
    should use on the run date (the date in the console file's name)."""
    out = _outcomes(spark, tables_dir)
    run_date = F.to_date(L.console_file_start("log_file"))
    rule = F.lit(None).cast("string")
    for script, kind in reversed(WINDOW_RULES):
        rule = F.when(F.col("command").contains(script), F.lit(kind)).otherwise(rule)
    month0 = F.trunc(run_date, "MM")
    exp_start = (F.when(F.col("_rule") == "month", month0)
                 .when(F.col("_rule") == "last2month", F.add_months(month0, -1))
                 .when(F.col("_rule") == "previous_month", F.add_months(month0, -1)))
    exp_end = (F.when(F.col("_rule") == "previous_month", F.date_sub(month0, 1))
               .otherwise(F.last_day(run_date)))
    checked = (out.withColumn("_rule", rule).filter(F.col("_rule").isNotNull())
               .withColumn("expected_start", exp_start).withColumn("expected_end", exp_end))
    wrong = (F.col("date_start").isNull() | F.col("date_end").isNull()
             | (F.col("date_start") != F.col("expected_start"))
             | (F.col("date_end") != F.col("expected_end")))
    return checked.filter(wrong).select("log_file", "run_no", "date_start", "date_end",
                                        "expected_start", "expected_end")


RUN_WINDOW_CHECK_SQL = "WITH " + RUNS_SQL + r""",
x AS (SELECT *, CAST(strptime(regexp_extract(log_file, '(\d{8})_\d{6}\.log$', 1), '%Y%m%d') AS DATE) AS run_date,
        CASE WHEN contains(command, 'sales_source-last2month.py') THEN 'last2month'
             WHEN contains(command, 'sales_source.py') OR contains(command, 'orders_with_tags.py')
               OR contains(command, 'stock_balance.py') OR contains(command, 'returns_report.py') THEN 'month'
             WHEN contains(command, 'month_close.py') THEN 'previous_month' END AS rule
      FROM runs),
y AS (SELECT *,
        CASE rule WHEN 'month' THEN CAST(date_trunc('month', run_date) AS DATE)
                  ELSE CAST(date_trunc('month', run_date) - INTERVAL 1 MONTH AS DATE) END AS expected_start,
        CASE rule WHEN 'previous_month' THEN CAST(date_trunc('month', run_date) - INTERVAL 1 DAY AS DATE)
                  ELSE last_day(run_date) END AS expected_end
      FROM x WHERE rule IS NOT NULL)
SELECT log_file, run_no, date_start, date_end, expected_start, expected_end FROM y
WHERE date_start IS NULL OR date_end IS NULL OR date_start <> expected_start OR date_end <> expected_end
"""


def run_stamps_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heartbeat line every started run should append: host and start stamp."""
    files = read_table(spark, tables_dir, "job_console").select("log_file").distinct()
    return files.select("log_file", L.console_file_host("log_file").alias("host"),
                        stamp_text(L.console_file_start("log_file")).alias("value"))


RUN_STAMPS_SQL = r"""
SELECT DISTINCT log_file, regexp_extract(log_file, '/([^/]+)/[^/]+/\d{8}_\d{6}\.log$', 1) AS host,
       strftime(strptime(regexp_extract(log_file, '(\d{8}_\d{6})\.log$', 1), '%Y%m%d_%H%M%S'), '%Y-%m-%d-%H-%M-%S') AS value
FROM job_console
"""


# --- cron system log -------------------------------------------------------------------------

def cron_fires(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Command launches of the cron log with full timestamps, user, pid, command."""
    return C.cron_launches(read_table(spark, tables_dir, "cron_syslog"))


_CRON_RE = (r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ( \d|\d{2}) (\d{2}):(\d{2}):(\d{2}) "
            r"(\S+) CRON\[(\d+)\]: \(([^)]*)\) CMD \((.*)\)$")

LAUNCHES_SQL = r"""
cl AS (SELECT received_at, regexp_extract(line, '""" + _CRON_RE + r"""', ['mon','dd','hh','mi','ss','host','pid','usr','cmd']) AS p
       FROM cron_syslog WHERE regexp_matches(line, '""" + _CRON_RE + r"""')),
cm AS (SELECT *, list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], p.mon) AS mo FROM cl),
launches AS (SELECT DISTINCT p.host AS host,
        TRY_CAST(printf('%04d-%02d-%02d %s:%s:%s', year(received_at) - CASE WHEN mo > month(received_at) THEN 1 ELSE 0 END,
                        mo, CAST(trim(p.dd) AS INTEGER), p.hh, p.mi, p.ss) AS TIMESTAMP) AS fired_at,
        CAST(p.pid AS INTEGER) AS pid, p.usr AS "user", p.cmd AS command
      FROM cm)
"""

CRON_FIRES_SQL = "WITH " + LAUNCHES_SQL + "SELECT * FROM launches WHERE fired_at IS NOT NULL"


def log_tail(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The newest ``n`` cron log lines of each host, newest first."""
    return C.tail_per_host(read_table(spark, tables_dir, "cron_syslog"), n)


LOG_TAIL_SQL = r"""
SELECT host, CAST(rank AS INTEGER) AS rank, received_at, line FROM (
  SELECT host, received_at, line,
         row_number() OVER (PARTITION BY host ORDER BY received_at DESC, line DESC) AS rank
  FROM cron_syslog) WHERE rank <= 10
"""


# --- schedule files ---------------------------------------------------------------------

def schedule_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid schedule entries: five time fields and a command per line."""
    return C.schedule_entries(read_table(spark, tables_dir, "schedule_lines"))


SCHEDULE_SQL = r"""
sl AS (SELECT host, line_no, line, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS tr FROM schedule_lines),
tk AS (SELECT *, CASE WHEN tr = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(tr, '[ \t]+') END AS tok FROM sl),
cand AS (SELECT host, line_no, line, tr, tok[1] AS "minute", tok[2] AS "hour", tok[3] AS day_of_month,
                tok[4] AS "month", tok[5] AS day_of_week,
                regexp_extract(tr, '^[^ \t]+[ \t]+[^ \t]+[ \t]+[^ \t]+[ \t]+[^ \t]+[ \t]+[^ \t]+[ \t]+(.*)$', 1) AS command
         FROM tk WHERE len(tok) >= 6 AND regexp_matches(tok[1], '^[0-9*,/\-]+$')),
checked AS (SELECT *,
  ("minute" = '*' OR (regexp_matches("minute", '^\d+$') AND TRY_CAST("minute" AS INTEGER) BETWEEN 0 AND 59))
  AND ("hour" = '*' OR (regexp_matches("hour", '^\d+$') AND TRY_CAST("hour" AS INTEGER) BETWEEN 0 AND 23))
  AND (day_of_month = '*' OR (regexp_matches(day_of_month, '^\d+$') AND TRY_CAST(day_of_month AS INTEGER) BETWEEN 1 AND 31))
  AND ("month" = '*' OR (regexp_matches("month", '^\d+$') AND TRY_CAST("month" AS INTEGER) BETWEEN 1 AND 12))
  AND (day_of_week = '*' OR (regexp_matches(day_of_week, '^\d+$') AND TRY_CAST(day_of_week AS INTEGER) BETWEEN 0 AND 6))
  AS valid FROM cand),
entries AS (SELECT host, line_no, "minute", "hour", day_of_month, "month", day_of_week, command FROM checked WHERE valid)
"""

SCHEDULE_PARSE_SQL = "WITH " + SCHEDULE_SQL + "SELECT * FROM entries"


def schedule_expand(spark: SparkSession, tables_dir: str, from_date=AUDIT_FROM,
                    to_date=AUDIT_TO) -> DataFrame:
    """Expected fire times of every valid schedule entry over a date range."""
    return C.expected_fires(schedule_parse(spark, tables_dir), from_date, to_date)


EXPECTED_SQL = SCHEDULE_SQL + r""",
dd AS (SELECT e.*, CAST(unnest(generate_series(DATE '2020-10-01', DATE '2020-11-30', INTERVAL 1 DAY)) AS DATE) AS day FROM entries e),
dm AS (SELECT * FROM dd WHERE ("month" = '*' OR month(day) = TRY_CAST("month" AS INTEGER)) AND
       CASE WHEN day_of_month <> '*' AND day_of_week <> '*'
            THEN dayofmonth(day) = TRY_CAST(day_of_month AS INTEGER) OR dayofweek(day) = TRY_CAST(day_of_week AS INTEGER)
            ELSE (day_of_month = '*' OR dayofmonth(day) = TRY_CAST(day_of_month AS INTEGER))
             AND (day_of_week = '*' OR dayofweek(day) = TRY_CAST(day_of_week AS INTEGER)) END),
hh AS (SELECT dm.*, unnest(CASE WHEN "hour" = '*' THEN range(0, 24) ELSE [TRY_CAST("hour" AS BIGINT)] END) AS h FROM dm),
mm AS (SELECT hh.*, unnest(CASE WHEN "minute" = '*' THEN range(0, 60) ELSE [TRY_CAST("minute" AS BIGINT)] END) AS m FROM hh),
expected AS (SELECT host, line_no, command, CAST(day AS TIMESTAMP) + to_minutes(h * 60 + m) AS fire_ts FROM mm)
"""

SCHEDULE_EXPAND_SQL = "WITH " + EXPECTED_SQL + "SELECT * FROM expected"


def schedule_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slots where several different commands start on one host at one time."""
    entries = schedule_parse(spark, tables_dir)
    keys = ["host", *L.SCHEDULE_FIELDS]
    return (entries.groupBy(*keys)
            .agg(F.count_distinct("command").alias("n_commands"),
                 F.array_sort(F.collect_set("command")).alias("commands"),
                 F.array_sort(F.collect_list("line_no")).alias("line_nos"))
            .filter(F.col("n_commands") >= 2))


SCHEDULE_COLLISIONS_SQL = "WITH " + SCHEDULE_SQL + r"""
SELECT host, "minute", "hour", day_of_month, "month", day_of_week, count(DISTINCT command) AS n_commands,
       list_sort(list(DISTINCT command)) AS commands, list_sort(list(line_no)) AS line_nos
FROM entries GROUP BY ALL HAVING count(DISTINCT command) >= 2
"""


# --- fires against launches against runs ----------------------------------------------------

def missed_runs(spark: SparkSession, tables_dir: str, grace=LAUNCH_GRACE) -> DataFrame:
    """Expected fires with no launch of the same command on the same host
    within the grace period."""
    expected = schedule_expand(spark, tables_dir)
    launches = cron_fires(spark, tables_dir)
    return range_join(expected, launches, ["host", "command"], "fire_ts", "fired_at",
                      int(grace.total_seconds()), "left_anti")


MISSED_RUNS_SQL = "WITH " + EXPECTED_SQL + ",\n" + LAUNCHES_SQL + r"""
SELECT e.host, e.line_no, e.command, e.fire_ts FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM launches l WHERE l.host = e.host AND l.command = e.command
                  AND l.fired_at >= e.fire_ts AND l.fired_at < e.fire_ts + INTERVAL 10 MINUTE)
"""


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = R.console_files(_typed(spark, tables_dir))
    return files.withColumn("command", L.console_text(F.col("command")))


def fired_not_executed(spark: SparkSession, tables_dir: str, within=START_WITHIN) -> DataFrame:
    """Launches of a job command with no console file of that host and command
    starting within ``within`` of the launch."""
    launches = cron_fires(spark, tables_dir)
    files = _files(spark, tables_dir).filter(F.col("command").isNotNull())
    in_scope = launches.join(files.select("host", "command").distinct(), ["host", "command"], "left_semi")
    return (range_join(in_scope, files, ["host", "command"], "fired_at", "started_at",
                       int(within.total_seconds()), "left_anti")
            .select("host", "fired_at", "pid", "command"))


FILES_SQL = r"""
files AS (SELECT log_file,
        regexp_extract(log_file, '/([^/]+)/[^/]+/\d{8}_\d{6}\.log$', 1) AS host,
        TRY_STRPTIME(regexp_extract(log_file, '(\d{8}_\d{6})\.log$', 1), '%Y%m%d_%H%M%S') AS started_at,
        arg_min(command, line_no) FILTER (WHERE kind = 'prompt') AS command
      FROM typed GROUP BY log_file)
"""

FIRED_NOT_EXECUTED_SQL = "WITH " + CONSOLE_TYPED_SQL + ",\n" + FILES_SQL + ",\n" + LAUNCHES_SQL + r"""
SELECT l.host, l.fired_at, l.pid, l.command FROM launches l
WHERE l.fired_at IS NOT NULL
  AND EXISTS (SELECT 1 FROM files f WHERE f.host = l.host AND f.command = l.command)
  AND NOT EXISTS (SELECT 1 FROM files f WHERE f.host = l.host AND f.command = l.command
                  AND f.started_at >= l.fired_at AND f.started_at < l.fired_at + INTERVAL 5 MINUTE)
"""


def job_daily_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, command and day: expected fires, launches, started runs and
    successful runs side by side.

    The three sources are aggregated separately and combined with a union and
    a second aggregate, which avoids a chain of full outer joins.
    """
    zero = F.lit(0).cast("bigint")
    expected = (schedule_expand(spark, tables_dir)
                .groupBy("host", "command", F.to_date("fire_ts").alias("day"))
                .agg(F.count_distinct("fire_ts").alias("n_expected"))
                .select("host", "command", "day", "n_expected",
                        zero.alias("n_fired"), zero.alias("n_runs"), zero.alias("n_ok")))
    fired = (cron_fires(spark, tables_dir)
             .groupBy("host", "command", F.to_date("fired_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_fired"))
             .select("host", "command", "day", zero.alias("n_expected"), "n_fired",
                     zero.alias("n_runs"), zero.alias("n_ok")))
    typed = _typed(spark, tables_dir)
    files = R.console_files(typed).withColumn("command", L.console_text(F.col("command")))
    outcomes = R.run_outcomes(typed)
    per_file = (outcomes.groupBy("log_file")
                .agg(F.count(F.lit(1)).alias("n_runs"),
                     F.count_if(F.col("status") == "ok").alias("n_ok")))
    runs = (files.join(per_file, "log_file", "left")
            .groupBy("host", "command", F.to_date("started_at").alias("day"))
            .agg(F.coalesce(F.sum("n_runs"), F.lit(0)).cast("bigint").alias("n_runs"),
                 F.coalesce(F.sum("n_ok"), F.lit(0)).cast("bigint").alias("n_ok"))
            .select("host", "command", "day", zero.alias("n_expected"), zero.alias("n_fired"),
                    "n_runs", "n_ok"))
    return (expected.unionByName(fired).unionByName(runs)
            .groupBy("host", "command", "day")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("n_expected", "n_fired", "n_runs", "n_ok")]))


JOB_DAILY_STATUS_SQL = ("WITH " + EXPECTED_SQL + ",\n" + LAUNCHES_SQL + ",\n"
                        + RUNS_SQL
                        + ",\n" + FILES_SQL + r""",
pf AS (SELECT log_file, count(*) AS n_runs, count(*) FILTER (WHERE status = 'ok') AS n_ok FROM runs GROUP BY 1),
u AS (
  SELECT host, command, CAST(fire_ts AS DATE) AS day, count(DISTINCT fire_ts) AS n_expected, 0 AS n_fired, 0 AS n_runs, 0 AS n_ok
  FROM expected GROUP BY 1, 2, 3
  UNION ALL
  SELECT host, command, CAST(fired_at AS DATE), 0, count(*), 0, 0 FROM launches WHERE fired_at IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL
  SELECT f.host, f.command, CAST(f.started_at AS DATE), 0, 0, coalesce(sum(pf.n_runs), 0), coalesce(sum(pf.n_ok), 0)
  FROM files f LEFT JOIN pf USING (log_file) GROUP BY 1, 2, 3)
SELECT host, command, day, CAST(sum(n_expected) AS BIGINT) AS n_expected, CAST(sum(n_fired) AS BIGINT) AS n_fired,
       CAST(sum(n_runs) AS BIGINT) AS n_runs, CAST(sum(n_ok) AS BIGINT) AS n_ok
FROM u GROUP BY 1, 2, 3
""")


# --- heartbeat files ---------------------------------------------------------------------

def heartbeat_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid heartbeat times per host, with the number of lines giving each."""
    beats = C.heartbeat_beats(read_table(spark, tables_dir, "heartbeat_lines"))
    return beats.groupBy("host", "beat_ts").agg(F.count(F.lit(1)).alias("n_lines"))


BEATS_SQL = r"""
beats AS (SELECT host, TRY_STRPTIME(trim(value), '%Y-%m-%d-%H-%M-%S') AS beat_ts FROM heartbeat_lines
          WHERE regexp_full_match(trim(value), '\d{4}-\d{2}-\d{2}-\d{2}-\d{2}-\d{2}'))
"""

HEARTBEAT_PARSE_SQL = "WITH " + BEATS_SQL + r"""
SELECT host, beat_ts, count(*) AS n_lines FROM beats WHERE beat_ts IS NOT NULL GROUP BY 1, 2
"""


def heartbeat_gaps(spark: SparkSession, tables_dir: str, max_gap=MAX_HEARTBEAT_GAP) -> DataFrame:
    """Periods longer than ``max_gap`` in which a host wrote no heartbeat."""
    beats = C.heartbeat_beats(read_table(spark, tables_dir, "heartbeat_lines"))
    return C.beat_gaps(beats, max_gap)


HEARTBEAT_GAPS_SQL = "WITH " + BEATS_SQL + r""",
b AS (SELECT DISTINCT host, beat_ts FROM beats WHERE beat_ts IS NOT NULL),
p AS (SELECT host, lag(beat_ts) OVER (PARTITION BY host ORDER BY beat_ts) AS gap_start, beat_ts AS gap_end FROM b)
SELECT host, gap_start, gap_end, CAST(floor(epoch_us(gap_end - gap_start) / 60000000) AS BIGINT) AS gap_minutes
FROM p WHERE gap_start IS NOT NULL AND gap_end > gap_start + INTERVAL 26 HOUR
"""
