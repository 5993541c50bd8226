"""Structured Streaming versions of the audit and merge jobs.

Each ``start_*`` function takes a streaming DataFrame of a source table's
rows, a state folder and a checkpoint folder, and starts the query; each
``*_result`` function reads the maintained result.  Progress lives in the
checkpoint, and every micro-batch's effect on the stored tables is a single
commit that a replay of the same batch reproduces exactly, so a query
stopped at any point and restarted from its checkpoint neither loses nor
doubles anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightjar.functions import logs as L
from nightjar.functions.dates import parse_stamp
from nightjar.operators import cron as C
from nightjar.operators import runlog as R
from nightjar.operators.ranges import range_join
from nightjar.operators.sales import LINE_COLUMNS
from nightjar.sinks.merge import merge_latest, merge_line_loads
from nightjar.sinks.versioned import VersionedTable


def _day(at) -> Column:
    """Partition of a time: its day as a number, 0 for none."""
    return F.coalesce(F.date_format(at, "yyyyMMdd").cast("int"), F.lit(0))


def file_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Rows of Parquet files arriving in ``path``, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- console files -> run outcomes --------------------------------------------------------------

def start_console_outcomes(lines: DataFrame, state_root: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep run outcomes current while console lines arrive in any order.

    Each batch merges its lines into the stored lines (partitioned by the day in the
    console file's name), then recomputes the outcomes of every file of the touched
    days from the stored lines and replaces those days' outcomes.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        stored = VersionedTable(spark, f"{state_root}/lines", "bucket")
        touched = merge_latest(stored, df.select("log_file", "line_no", "line"),
                               ["log_file", "line_no"], "line_no", [], 0, bucket=_day(L.console_file_start("log_file")))
        if not touched:
            return
        files = stored.read(parts=touched)
        outcomes = R.run_outcomes(R.typed_lines(files.drop("bucket")))
        VersionedTable(spark, f"{state_root}/outcomes", "bucket").commit(
            outcomes.withColumn("bucket", _day(L.console_file_start("log_file"))), touched)

    return _start(lines, batch, checkpoint, available_now, "console_outcomes")


def console_outcomes_result(spark: SparkSession, state_root: str) -> DataFrame | None:
    rows = VersionedTable(spark, f"{state_root}/outcomes", "bucket").read()
    return None if rows is None else rows.select(*R.OUTCOME_COLUMNS)


# --- order line loads -> current state and monthly revenue ----------------------------------------

def start_line_upserts(loads: DataFrame, state_root: str, checkpoint: str, orders: DataFrame | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Merge line loads into the stored current state, one commit per batch.

    With ``orders`` (read whole), also keep monthly sales figures: the
    per-bucket monthly partials of every touched bucket are recomputed from
    the stored state, so a correction replaces the line's earlier values.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        state = VersionedTable(spark, f"{state_root}/lines", "bucket")
        touched = merge_line_loads(state, df)
        if orders is None or not touched:
            return
        live = (orders.filter(F.col("deleted_at").isNull() & F.col("order_ts").isNotNull())
                .select("order_id", F.trunc(F.to_date("order_ts"), "MM").alias("month")))
        partials = (state.read(parts=touched).join(live, "order_id")
                    .groupBy("bucket", "month")
                    .agg(F.count(F.lit(1)).alias("n_lines"),
                         F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue")))
        VersionedTable(spark, f"{state_root}/monthly", "bucket").commit(partials, touched)

    return _start(loads, batch, checkpoint, available_now, "line_upserts")


def line_state_result(spark: SparkSession, state_root: str) -> DataFrame | None:
    rows = VersionedTable(spark, f"{state_root}/lines", "bucket").read()
    return None if rows is None else rows.select(*LINE_COLUMNS)


def monthly_revenue_result(spark: SparkSession, state_root: str) -> DataFrame | None:
    rows = VersionedTable(spark, f"{state_root}/monthly", "bucket").read()
    if rows is None:
        return None
    return (rows.groupBy("month").agg(F.sum("n_lines").cast("bigint").alias("n_lines"),
                                      F.sum("revenue").alias("revenue")))


# --- cron log -> launches per hour -------------------------------------------------------------------

def start_fires_per_hour(syslog: DataFrame, state_root: str, checkpoint_root: str,
                         max_delay: dt.timedelta = dt.timedelta(hours=2),
                         available_now: bool = True) -> list[StreamingQuery]:
    """Count launches per host and hour from the cron log stream, leaving out
    launches received more than ``max_delay`` after they fired.

    Two queries share the source.  One merges punctual launches into a table
    partitioned by fire day and recounts the days a batch touches.  Whether a
    launch is late depends on its own line alone, not on a watermark, so a
    host whose clock runs ahead does not make other hosts' launches late.
    The other reports the late lines (file sink).
    """
    f = C.cron_launches_stream(syslog)
    delay_ok = F.col("received_at") <= F.col("fired_at") + F.expr(f"INTERVAL {int(max_delay.total_seconds())} SECONDS")

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        launches = VersionedTable(spark, f"{state_root}/launches", "bucket")
        touched = merge_latest(launches, df, list(C.LAUNCH_COLUMNS), "received_at", [], 0, earliest=True,
                               bucket=_day("fired_at"))
        if not touched:
            return
        counts = (launches.read(parts=touched)
                  .groupBy("bucket", "host", F.date_trunc("hour", "fired_at").cast("timestamp_ntz").alias("hour"))
                  .agg(F.count(F.lit(1)).alias("n_launches")))
        VersionedTable(spark, f"{state_root}/counts", "bucket").commit(counts, touched)

    counts_q = (f.filter(delay_ok).writeStream.foreachBatch(batch)
                .option("checkpointLocation", f"{checkpoint_root}/counts").queryName("fires_per_hour"))
    late_q = (f.filter(~delay_ok).writeStream.format("parquet").outputMode("append")
              .option("path", f"{state_root}/late").option("checkpointLocation", f"{checkpoint_root}/late")
              .queryName("late_launches"))
    if available_now:
        counts_q, late_q = counts_q.trigger(availableNow=True), late_q.trigger(availableNow=True)
    return [counts_q.start(), late_q.start()]


def fires_per_hour_result(spark: SparkSession, state_root: str) -> DataFrame | None:
    rows = VersionedTable(spark, f"{state_root}/counts", "bucket").read()
    return None if rows is None else rows.select("host", "hour", "n_launches")


# --- heartbeat lines -> status per host ----------------------------------------------------------------

def start_heartbeat_status(lines: DataFrame, state_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Latest beat, distinct beats and invalid lines per host.

    Each batch merges its beats into a table partitioned by day and counts the days
    it touches anew.  Invalid lines have nothing to tell them apart, so their counts
    are stored with the number of the batch; a replayed one is left out.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        parsed = df.select("host", parse_stamp(F.col("value")).alias("beat_ts"))
        beats = VersionedTable(spark, f"{state_root}/beats", "bucket")
        touched = merge_latest(beats, parsed.filter("beat_ts is not null"), ["host", "beat_ts"], "beat_ts", [], 0, bucket=_day("beat_ts"))
        if touched:
            counts = beats.read(parts=touched).groupBy("bucket", "host").agg(F.max("beat_ts").alias("last_beat"), F.count("*").alias("n_beats"))
            VersionedTable(spark, f"{state_root}/days", "bucket").commit(counts, touched)
        invalid = VersionedTable(spark, f"{state_root}/invalid", "bucket")
        version = invalid.current()
        if int(version.props.get("last_batch", "-1")) < batch_id:
            new = parsed.filter("beat_ts is null").groupBy("host").agg(F.count("*").alias("n_invalid"))
            before = invalid.read(version)
            if before is not None:
                new = new.unionByName(before.drop("bucket")).groupBy("host").agg(F.sum("n_invalid").alias("n_invalid"))
            invalid.commit(new.withColumn("bucket", F.lit(0)), ["0"], {"last_batch": str(batch_id)}, base=version)

    return _start(lines, batch, checkpoint, available_now, "heartbeat_status")


def heartbeat_status_result(spark: SparkSession, state_root: str) -> DataFrame | None:
    days = VersionedTable(spark, f"{state_root}/days", "bucket").read()
    if days is None:
        return None
    hosts = days.groupBy("host").agg(F.max("last_beat").alias("last_beat"), F.sum("n_beats").alias("n_beats"))
    invalid = VersionedTable(spark, f"{state_root}/invalid", "bucket").read()
    if invalid is None:
        return hosts.withColumn("n_invalid", F.lit(0).cast("bigint"))
    return (hosts.join(invalid, "host", "left")
            .select("host", "last_beat", "n_beats", F.coalesce("n_invalid", F.lit(0)).cast("bigint").alias("n_invalid")))


# --- cron log + schedule -> missed-run alerts ----------------------------------------------------------

def start_missed_run_alerts(syslog: DataFrame, expected: DataFrame, state_root: str, checkpoint: str,
                            grace: dt.timedelta = dt.timedelta(minutes=10),
                            lateness: dt.timedelta = dt.timedelta(hours=2),
                            available_now: bool = True) -> StreamingQuery:
    """Alert once per expected fire that passed ``fire_ts + grace + lateness``
    (on the stream's received time) without a matching launch received by then.

    Launches are kept in a table partitioned by day, of which only the days of due
    fires are read.  Each batch advances
    the stream's greatest received time, decides exactly the fires whose
    deadline falls between the previous and the new greatest time (a range
    anti-join against launches received by the deadline), and commits the
    alerts together with the new greatest time.  A replayed batch finds its
    own commit and does nothing.
    """
    g = int(grace.total_seconds())
    horizon = g + int(lateness.total_seconds())

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        alerts = VersionedTable(spark, f"{state_root}/alerts", "batch_id")
        version = alerts.current()
        if int(version.props.get("last_batch", "-1")) >= batch_id:
            return
        launches = VersionedTable(spark, f"{state_root}/launches", "bucket")
        new = C.cron_launches_stream(df).select("host", "command", "fired_at", "received_at")
        merge_latest(launches, new, ["host", "command", "fired_at"], "received_at", [], 0, earliest=True,
                     bucket=_day("fired_at"))
        top = df.agg(F.max("received_at")).first()[0]
        old_max = version.props.get("max_received")
        times = [t for t in (top, dt.datetime.fromisoformat(old_max) if old_max else None) if t]
        if not times:  # nothing has arrived yet, so no fire is due
            return
        new_max = max(times)
        deadline = F.col("fire_ts") + F.expr(f"INTERVAL {horizon} SECONDS")
        due = expected.filter(deadline <= F.lit(new_max).cast("timestamp_ntz"))
        if old_max:
            due = due.filter(deadline > F.lit(dt.datetime.fromisoformat(old_max)).cast("timestamp_ntz"))
        days = None  # all
        if old_max:
            first = dt.datetime.fromisoformat(old_max) - dt.timedelta(seconds=horizon)
            days = [f"{first + dt.timedelta(days=i):%Y%m%d}" for i in range((new_max.date() - first.date()).days + 1)]
        seen = launches.read(parts=days)
        missed = due
        if seen is not None:
            # a launch counts only if it was received by the fire's deadline
            cand = due.withColumn("_deadline", deadline)
            missed = range_join(cand, seen, ["host", "command"], "fire_ts", "fired_at", g, "left_anti",
                                right_extra=("received_at",),
                                condition=F.col("_r_received_at") <= F.col("_deadline")).drop("_deadline")
        rows = missed.select("host", "line_no", "command", "fire_ts").withColumn("batch_id", F.lit(batch_id))
        alerts.commit(rows, [str(batch_id)], {"last_batch": str(batch_id), "max_received": new_max.isoformat()},
                      base=version)

    return _start(syslog, batch, checkpoint, available_now, "missed_run_alerts")


def missed_run_alerts_result(spark: SparkSession, state_root: str) -> DataFrame | None:
    rows = VersionedTable(spark, f"{state_root}/alerts", "batch_id").read()
    return None if rows is None else rows.select("host", "line_no", "command", "fire_ts")
