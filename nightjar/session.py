"""Spark session settings and the shared working folder of a job.

Every job that writes (sheets, snapshots, publishes, stream checkpoints) writes
below the folder named by ``spark.checkpoint.dir``; on a cluster that must be a
shared file system or object store.  Only a local-mode session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing, skew
# splitting of sort-merge joins, broadcast conversion from real sizes) and
# local wall-clock time semantics for timestamp_ntz columns.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "nightjar",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_SETTINGS)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime-settable job settings to an existing session."""
    for key, value in JOB_SETTINGS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings of an already running context
            pass


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            value = None
    if not value:
        getter = getattr(spark.sparkContext, "getCheckpointDir", None)
        value = getter() if getter else None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    Read from ``spark.checkpoint.dir``.  A local-mode session without the
    setting gets a new temporary folder, registered as its checkpoint folder;
    any other session without it is an error, since executors on other
    machines could not see a local folder.
    """
    value = _configured_dir(spark)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
    value = tempfile.mkdtemp(prefix="nightjar-")
    spark.sparkContext.setCheckpointDir(value)
    spark.conf.set("spark.checkpoint.dir", value)
    return value


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unused so far, under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """Plain file-system path of ``path`` when it is local, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
