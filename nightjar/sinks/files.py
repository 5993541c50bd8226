"""Small text files that appear whole and only once, on any shared file system.

A file is written under a name of its own and then takes its final name in one step
that fails if the name is taken: a hard link on a local disk, elsewhere a rename that
does not overwrite, which HDFS and file systems like it do as one operation.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

from nightjar.session import local_path


def _file_system(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` with ``text``; False if it exists already.  Of several
    callers with one path, exactly one gets True."""
    folder, name = path.rsplit("/", 1)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    system, at = _file_system(spark, path)
    if system.getScheme() == "file":
        draft, path = local_path(draft), local_path(path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(draft, "x", encoding="utf-8") as f:
            f.write(text)
        try:
            os.link(draft, path)
        except FileExistsError:
            return False
        finally:
            os.unlink(draft)
        return True
    jvm = spark._jvm
    source = jvm.org.apache.hadoop.fs.Path(draft)
    out = system.create(source, False)
    out.write(bytearray(text.encode()))
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(at.toUri(), spark._jsc.hadoopConfiguration())
    try:
        context.rename(source, at, spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
    except Exception as exc:
        if not system.exists(at):
            raise
        system.delete(source, False)
        return False
    return True


def read_file(spark: SparkSession, path: str) -> str:
    system, at = _file_system(spark, path)
    stream = system.open(at)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the finished files in a folder; none if there is no such folder."""
    system, at = _file_system(spark, folder)
    if not system.exists(at):
        return []
    return [n for n in (s.getPath().getName() for s in system.listStatus(at)) if not n.startswith(".")]
