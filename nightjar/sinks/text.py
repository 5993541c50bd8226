"""Append-only text outputs: heartbeat lines and job console marks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_lines(df: DataFrame, path: str, value_col: str = "value",
                 partition_col: str | None = None) -> None:
    """Append one text line per row to the folder ``path``.

    Each call adds new files; files of earlier calls are never rewritten, so
    concurrent readers and earlier lines are unaffected.
    """
    cols = [value_col] + ([partition_col] if partition_col else [])
    writer = df.select(*cols).write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.text(path)
