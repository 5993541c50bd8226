"""Publishing finished extracts so readers see a whole run or the previous one.

Each publish writes into a folder of its own (``runs/<run_id>-<attempt>``),
compares the rows it finds there with those that were extracted
(``write_table``), and only then appends one row to the manifest (``_manifest``).  Readers open the folder of the newest
manifest row with status ``published``; an open reader never blocks a
publish and never sees a half-written folder.  A publish that fails (write
error, count mismatch, upload refused) appends a ``failed`` row with the
error instead, so the failure is reported and the previous version stays
visible.  Re-publishing a run id that is already published is an error.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampNTZType

from nightjar.sinks.files import file_names
from nightjar.sinks.sheets import read_sheets, write_sheets

MANIFEST_SCHEMA = StructType([
    StructField("run_id", StringType(), False),
    StructField("path", StringType(), False),
    StructField("n_rows", LongType(), True),
    StructField("status", StringType(), False),
    StructField("error", StringType(), True),
    StructField("published_at", TimestampNTZType(), False),
])


class PublishError(RuntimeError):
    """A publish did not complete; the previous version stays visible."""


@dataclass
class PublishResult:
    run_id: str
    path: str
    n_rows: int | None
    status: str
    error: str | None


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """All publish attempts under ``root`` (empty when none)."""
    path = f"{root.rstrip('/')}/_manifest"
    if not file_names(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def _append_manifest(spark: SparkSession, root: str, row: PublishResult) -> None:
    now = dt.datetime.now().replace(tzinfo=None)
    data = [(row.run_id, row.path, row.n_rows, row.status, row.error, now)]
    (spark.createDataFrame(data, MANIFEST_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{root.rstrip('/')}/_manifest"))


def publish(spark: SparkSession, root: str, run_id: str, write: Callable[[str], int],
            upload: Callable[[str], None] | None = None) -> PublishResult:
    """Publish run ``run_id`` under ``root``.

    ``write(path)`` writes the run's files into the new folder ``path`` and
    returns the number of rows it verified there; ``upload(path)`` is an
    optional hand-over to an outside store whose failure marks the run
    failed.  Returns the manifest row appended; raises ``PublishError`` after
    recording a failure.
    """
    root = root.rstrip("/")
    done = manifest(spark, root).filter((F.col("run_id") == run_id) & (F.col("status") == "published"))
    if done.limit(1).count():
        raise PublishError(f"run {run_id} is already published")
    path = f"{root}/runs/{run_id}-{uuid.uuid4().hex[:12]}"
    try:
        n_rows = write(path)
        if upload is not None:
            upload(path)
    except Exception as exc:
        result = PublishResult(run_id, path, None, "failed", f"{type(exc).__name__}: {exc}")
        _append_manifest(spark, root, result)
        raise PublishError(result.error) from exc
    result = PublishResult(run_id, path, n_rows, "published", None)
    _append_manifest(spark, root, result)
    return result


def write_table(df: DataFrame, snapshot: str, sheets: str, order: list[str], done: Callable[[str], None] | None = None) -> int:
    """Write ``df`` as a Parquet snapshot and, from there, as CSV sheets in the given
    order, without the columns that are lists.  Returns the number of rows.

    The rows are counted at the source and in both copies; a difference is an error,
    also where the source has changed in between.  ``done`` is told each step.
    """
    spark, extracted = df.sparkSession, df.count()
    df.write.mode("errorifexists").parquet(snapshot)
    if done:
        done(".to_parquet")
    copy = spark.read.parquet(snapshot)
    flat = copy.select(*(f.name for f in copy.schema if not isinstance(f.dataType, ArrayType)))
    write_sheets(flat, sheets, [F.col(c) for c in order])
    if done:
        done(".to_csv")
    counts = extracted, copy.count(), read_sheets(spark, sheets, flat.schema).count()
    if len(set(counts)) > 1:
        raise ValueError("{} rows extracted, {} in the snapshot, {} in the sheets".format(*counts))
    return counts[0]


def publish_frame(df: DataFrame, root: str, run_id: str,
                  upload: Callable[[str], None] | None = None) -> PublishResult:
    """Publish ``df`` as a Parquet folder; the manifest records the row count
    read from the written files' footers (no second pass over the extract)."""
    spark = df.sparkSession

    def write(path: str) -> int:
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path).count()

    return publish(spark, root, run_id, write, upload)


def latest_published_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published run (ties broken by run id)."""
    newest = (manifest(spark, root).filter(F.col("status") == "published")
              .agg(F.max(F.struct("published_at", "run_id", "path")).alias("m")).first()[0])
    return None if newest is None else newest["path"]


def read_published(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest published run under ``root`` as a DataFrame, or None."""
    path = latest_published_path(spark, root)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
