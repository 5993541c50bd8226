"""Job console transcripts: typed lines, runs and run outcomes.

Input rows are ``(log_file, line_no, line)``; rows equal in
``(log_file, line_no)`` are copies of one line.  A run starts at a prompt
line; ``run_no`` numbers the prompts of a file (0 before the first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions import logs as L
from nightjar.operators.sequences import repeat_rows, running_count

PARSED_COLUMNS = ("log_file", "line_no", "run_no", "kind", "command", "date_start", "date_end",
                  "step", "error_class", "message", "code")

OUTCOME_COLUMNS = ("log_file", "run_no", "command", "date_start", "date_end", "n_steps",
                   "last_step", "uploaded", "error_class", "code", "status")


def distinct_lines(console: DataFrame) -> DataFrame:
    """One row per (log_file, line_no) with its text and number of copies.

    The lines are dealt out first: they compress so well that one file of the table,
    read by one task, holds more of them than a task can group in memory.
    """
    return (console.repartition("log_file", "line_no").groupBy("log_file", "line_no")
            .agg(F.first("line").alias("line"), F.count(F.lit(1)).alias("_copies")))


def typed_lines(console: DataFrame) -> DataFrame:
    """Distinct console lines with kind, typed fields and run number.

    Keeps ``_copies`` (input rows per line) for callers that need one row per
    input row.
    """
    lines = distinct_lines(console)
    text = L.console_text(F.col("line"))
    kinded = lines.withColumn("_text", text).withColumn("kind", L.line_kind(F.col("_text")))
    fields = L.console_fields(F.col("_text"), F.col("kind"))
    for name, expr in fields.items():
        kinded = kinded.withColumn(name, expr)
    kinded = kinded.withColumn("_prompt", F.col("kind") == "prompt")
    numbered = running_count(kinded, ["log_file"], "line_no", "_prompt", "run_no")
    return numbered.drop("_text", "_prompt", "line")


def parse_console(console: DataFrame) -> DataFrame:
    """One typed row per input row (copies repeat)."""
    return repeat_rows(typed_lines(console), "_copies").select(*PARSED_COLUMNS)


def run_outcomes(typed: DataFrame) -> DataFrame:
    """One row per run (log_file, run_no >= 1) from ``typed_lines`` output.

    ``n_steps`` counts step lines before the run's first error line (all if
    none) except the upload mark; ``uploaded`` tells whether the upload mark
    appears; error class and code come from the first error line; status is
    ok (no error), locked (code 423) or failed.  The first error line is
    found with its own aggregate and joined back on the run key, so both
    aggregates and the join share one partitioning and no window has to hold
    a whole run.
    """
    runs = typed.filter(F.col("run_no") >= 1)
    first_error = (runs.filter(F.col("kind") == "error").groupBy("log_file", "run_no")
                   .agg(F.min("line_no").alias("_first_err")))
    is_upload = (F.col("kind") == "step") & F.col("step").startswith(L.UPLOAD_MARK)
    counted = ((F.col("kind") == "step") & ~is_upload
               & (F.col("_first_err").isNull() | (F.col("line_no") < F.col("_first_err"))))

    def first_of(kind, *cols):
        return F.min(F.when(F.col("kind") == kind, F.struct("line_no", *cols)))

    agg = (runs.join(first_error, ["log_file", "run_no"], "left")
           .groupBy("log_file", "run_no")
           .agg(first_of("prompt", "command").alias("_prompt"),
                first_of("window", "date_start", "date_end").alias("_window"),
                F.count_if(counted).alias("n_steps"),
                F.max(F.when(counted, F.struct("line_no", "step"))).alias("_last"),
                F.max(is_upload).alias("uploaded"),
                first_of("error", "error_class", "code").alias("_error")))
    code = F.col("_error.code")
    status = (F.when(F.col("_error").isNull(), "ok").when(code == 423, "locked")
              .otherwise("failed"))
    return agg.select(
        "log_file", F.col("run_no").cast("int").alias("run_no"),
        F.col("_prompt.command").alias("command"),
        F.col("_window.date_start").alias("date_start"),
        F.col("_window.date_end").alias("date_end"),
        F.col("n_steps").cast("bigint").alias("n_steps"),
        F.col("_last.step").alias("last_step"),
        F.coalesce(F.col("uploaded"), F.lit(False)).alias("uploaded"),
        F.col("_error.error_class").alias("error_class"),
        code.alias("code"),
        status.alias("status"))


def console_files(typed: DataFrame) -> DataFrame:
    """One row per console file: host, job and start time from its name, and
    the command of its first prompt line (null when it has none)."""
    first_prompt = F.min(F.when(F.col("kind") == "prompt", F.struct("line_no", "command")))
    return (typed.groupBy("log_file").agg(first_prompt.alias("_p"))
            .select("log_file",
                    L.console_file_host("log_file").alias("host"),
                    L.console_file_job("log_file").alias("job"),
                    L.console_file_start("log_file").alias("started_at"),
                    F.col("_p.command").alias("command")))


# Upload outcome classes, in report order.
UPLOAD_CLASSES = ("written", "locked", "http_error", "no_answer")


def upload_class(outcomes: DataFrame) -> DataFrame:
    """Add ``outcome``: written (upload mark), else locked (423), else
    http_error (another code), else no_answer."""
    return outcomes.withColumn(
        "outcome",
        F.when(F.col("uploaded"), "written").when(F.col("code") == 423, "locked")
        .when(F.col("code").isNotNull(), "http_error").otherwise("no_answer"))
