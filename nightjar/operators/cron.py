"""Schedules, cron launches and heartbeats: what should have run, what cron
started, and what the runs reported."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions import logs as L
from nightjar.functions.dates import as_date, parse_stamp
from nightjar.operators.sequences import previous_value

LAUNCH_COLUMNS = ("host", "fired_at", "pid", "user", "command")
ENTRY_COLUMNS = ("host", "line_no", *L.SCHEDULE_FIELDS, "command")


# --- cron system log -------------------------------------------------------------

def cron_launches_stream(syslog: DataFrame) -> DataFrame:
    """Launch fields of every 'CMD' line with its ``received_at``; other lines
    dropped, repeats kept (usable on a streaming DataFrame)."""
    matched = (syslog.select("received_at", "line", L.cron_launch_match(F.col("line")).alias("_m"))
               # exploding a one-element array keeps the filter below from being
               # pushed into this projection, which would repeat the regex pass
               # once for every field the filter reads
               .withColumn("_m", F.explode(F.array("_m"))))
    parts = matched.select("received_at", L.cron_launch_parts(F.col("line"), F.col("_m")).alias("_p"))
    f = L.cron_launch_fields(F.col("_p"), F.col("received_at"))
    return (parts.select(*[f[c].alias(c) for c in LAUNCH_COLUMNS], "received_at")
            .filter(F.col("fired_at").isNotNull()))


def cron_launches(syslog: DataFrame) -> DataFrame:
    """Command launches of the cron log, one row per distinct launch.

    Only 'CMD' lines count; repeated rows collapse in a partial aggregate.
    """
    return cron_launches_stream(syslog).select(*LAUNCH_COLUMNS).distinct()


def signs_of_life(syslog: DataFrame, heartbeat_lines: DataFrame) -> DataFrame:
    """(host, at): every time at which a host wrote a cron line, of any kind, or a
    valid heartbeat; one row per host and time."""
    fields = L.cron_line_fields("line", "received_at")
    cron = syslog.select(*(c.alias(name) for name, c in fields.items())).filter(F.col("at").isNotNull())
    return cron.union(heartbeat_beats(heartbeat_lines)).distinct()


def tail_per_host(syslog: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` rows of each host (received_at, then line, descending).

    ``row_number() <= n`` is planned as a group limit: every task keeps only
    its top ``n`` per host before the shuffle, so a host with most of the
    log costs no more than any other.
    """
    w = Window.partitionBy("host").orderBy(F.col("received_at").desc(), F.col("line").desc())
    return (syslog.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("host", F.col("rank").cast("int"), "received_at", "line"))


# --- schedule files ------------------------------------------------------------------

def schedule_candidates(schedule_lines: DataFrame) -> DataFrame:
    """Lines that look like schedule entries, with tokens and validity.

    A candidate has six or more tokens and a first token made only of digits
    and ``* , - /``.  It is valid when each time field is '*' or an integer in
    range; lists, ranges and steps are rejected.
    """
    toks = L.schedule_tokens(F.col("line"))
    # the one-element explode keeps the filters below from being pushed into
    # this projection, which would tokenize the line once per field they read
    c = schedule_lines.withColumn("_tok", F.explode(F.array(toks)))
    candidate = (F.size("_tok") >= 6) & F.col("_tok")[0].rlike(r"^[0-9*,/\-]+$")
    c = c.filter(candidate)
    valid = F.lit(True)
    for i, name in enumerate(L.SCHEDULE_FIELDS):
        c = c.withColumn(name, F.col("_tok")[i])
        valid = valid & L.field_ok(F.col(name), name)
    return (c.withColumn("valid", F.coalesce(valid, F.lit(False)))
            .withColumn("command", L.schedule_command(F.col("line")))
            .drop("_tok"))


def schedule_entries(schedule_lines: DataFrame) -> DataFrame:
    """Valid schedule entries: host, line_no, five time fields and command."""
    return schedule_candidates(schedule_lines).filter("valid").select(*ENTRY_COLUMNS)


def schedule_rejects(schedule_lines: DataFrame) -> DataFrame:
    """Candidates using unsupported syntax, for quarantine: host, line_no, line."""
    return schedule_candidates(schedule_lines).filter(~F.col("valid")).select("host", "line_no", "line")


def _values(field: str, lo: int, hi: int):
    return F.when(F.col(field) == "*", F.sequence(F.lit(lo), F.lit(hi))).otherwise(
        F.array(F.col(field).cast("int")))


def expected_fires(entries: DataFrame, from_date, to_date) -> DataFrame:
    """Every wall-clock minute in ``[from_date, to_date]`` matched by each entry.

    Days are generated per entry and filtered by month and by day of month /
    day of week (either may match when both are restricted); matching days
    then expand to the entry's hours and minutes.  Entries are few; the
    expansion is spread over tasks by the number of entry-days.
    """
    start, end = as_date(from_date), as_date(to_date)
    if start > end:
        raise ValueError(f"range starts {start} after it ends {end}")
    days = entries.withColumn("_day", F.explode(F.sequence(F.lit(start), F.lit(end))))
    dom_any = F.col("day_of_month") == "*"
    dow_any = F.col("day_of_week") == "*"
    dom_ok = dom_any | (F.dayofmonth("_day") == F.col("day_of_month").cast("int"))
    dow_ok = dow_any | ((F.dayofweek("_day") - 1) == F.col("day_of_week").cast("int"))
    day_ok = F.when(~dom_any & ~dow_any, dom_ok | dow_ok).otherwise(dom_ok & dow_ok)
    month_ok = (F.col("month") == "*") | (F.month("_day") == F.col("month").cast("int"))
    fires = (days.filter(month_ok & day_ok)
             .withColumn("_h", F.explode(_values("hour", 0, 23)))
             .withColumn("_m", F.explode(_values("minute", 0, 59))))
    fire_ts = F.make_timestamp_ntz(F.year("_day"), F.month("_day"), F.dayofmonth("_day"),
                                   F.col("_h"), F.col("_m"), F.lit(0))
    return fires.select("host", "line_no", "command", fire_ts.alias("fire_ts"))


# --- heartbeat files -------------------------------------------------------------------

def heartbeat_beats(heartbeat_lines: DataFrame) -> DataFrame:
    """Valid beats: host and beat_ts; invalid values give no row."""
    return (heartbeat_lines.select("host", parse_stamp(F.col("value")).alias("beat_ts"))
            .filter(F.col("beat_ts").isNotNull()))


def heartbeat_invalid(heartbeat_lines: DataFrame) -> DataFrame:
    """Malformed heartbeat rows, for quarantine: host and value."""
    return heartbeat_lines.filter(parse_stamp(F.col("value")).isNull()).select("host", "value")


def beat_gaps(beats: DataFrame, max_gap: dt.timedelta) -> DataFrame:
    """Consecutive distinct beats of a host further apart than ``max_gap``."""
    distinct = beats.select("host", "beat_ts").distinct()
    with_prev = previous_value(distinct, ["host"], "beat_ts", "gap_start")
    secs = int(max_gap.total_seconds())
    gap_us = F.expr("timestampdiff(MICROSECOND, gap_start, beat_ts)")
    return (with_prev.filter(F.col("gap_start").isNotNull()
                             & (F.col("beat_ts") > F.col("gap_start") + F.expr(f"INTERVAL {secs} SECONDS")))
            .select("host", "gap_start", F.col("beat_ts").alias("gap_end"),
                    F.floor(gap_us / F.lit(60_000_000)).cast("bigint").alias("gap_minutes")))
