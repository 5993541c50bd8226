"""Order-dependent operators that stay parallel when one group is huge.

A plain ``Window.partitionBy(file)`` puts a whole file (or host) into one
task.  These operators split each group into fixed-size blocks of its order
column, work inside blocks, and stitch blocks together through a small
per-block aggregate, so no task ever holds more than one block of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_count(df: DataFrame, keys: list[str], order_col: str, flag: str, out_col: str,
                  block_size: int = 4096) -> DataFrame:
    """Add ``out_col``: number of rows of the same ``keys`` with ``flag`` true
    and ``order_col`` at or before this row's (``order_col`` unique per key).

    Blocked prefix sum: running count inside each block of ``block_size``
    consecutive order values, plus the total of all earlier blocks of the
    key, taken from the per-block counts (one row per block).
    """
    blk = F.floor(F.col(order_col) / F.lit(block_size))
    flagged = df.withColumn("_blk", blk).withColumn("_f", F.col(flag).cast("int"))
    inner = Window.partitionBy(*keys, "_blk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = flagged.withColumn("_local", F.sum("_f").over(inner))
    per_block = flagged.groupBy(*keys, "_blk").agg(F.sum("_f").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (local.join(offsets, [*keys, "_blk"])
            .withColumn(out_col, (F.col("_off") + F.col("_local")).cast("int"))
            .drop("_blk", "_f", "_local", "_off"))


def previous_value(df: DataFrame, keys: list[str], ts_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the greatest ``ts_col`` of the same keys strictly before
    this row's (rows must be distinct in ``keys + [ts_col]``).

    Blocks are calendar days: inside a day ``lag`` gives the predecessor; the
    first row of a day takes the last time of the previous non-empty day,
    found on the per-day aggregate (one row per key and day).
    """
    day = F.to_date(ts_col)
    d = df.withColumn("_day", day)
    inner = Window.partitionBy(*keys, "_day").orderBy(ts_col)
    d = d.withColumn("_lag", F.lag(ts_col).over(inner))
    days = d.groupBy(*keys, "_day").agg(F.min(ts_col).alias("_first"), F.max(ts_col).alias("_last"))
    by_day = Window.partitionBy(*keys).orderBy("_day")
    days = days.withColumn("_prev_last", F.lag("_last").over(by_day)).drop("_last")
    return (d.join(days, [*keys, "_day"])
            .withColumn(out_col, F.when(F.col(ts_col) == F.col("_first"), F.col("_prev_last"))
                        .otherwise(F.col("_lag")))
            .drop("_day", "_lag", "_first", "_prev_last"))


def row_numbers(df: DataFrame, keys: list[str], block: Column, order: list[str], out_col: str) -> DataFrame:
    """Add ``out_col``: the row's number among those of its keys in ``order``, from 1.

    Rows are counted inside stretches of that order (``block``); the rows of all
    earlier stretches are added from a table with one row per stretch.
    """
    df = df.withColumn("_blk", block)
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    local = F.row_number().over(Window.partitionBy(*keys, "_blk").orderBy(*order))
    return (df.withColumn("_local", local).join(offsets, [*keys, "_blk"])
            .withColumn(out_col, F.col("_local") + F.col("_off")).drop("_blk", "_local", "_off"))


def neighbours(df: DataFrame, keys: list[str], block: Column, order: list[str], value: str,
               before: str | None = None, after: str | None = None) -> DataFrame:
    """Add the nearest non-null ``value`` of an earlier (``before``) and of a later
    row (``after``) of the same keys, null when there is none.

    ``order`` ranks the rows of a key, ``block`` cuts them into stretches of that
    order (a day, a range of line numbers).  Where a stretch has no such row, the
    value comes from the nearest one that has, through a table with one row per
    stretch.
    """
    df = df.withColumn("_blk", block)
    found = F.when(F.col(value).isNotNull(), F.struct(*order, value))
    ends = df.groupBy(*keys, "_blk").agg(F.min(found).alias("_first"), F.max(found).alias("_last"))
    near, far = ", ".join(f"`{c}`" for c in order), ", ".join(f"`{k}`" for k in keys)
    wanted = [(name, side, end) for name, side, end in ((before, "lag", "_last"), (after, "lead", "_first")) if name]
    for name, side, end in wanted:
        df = df.withColumn(f"_in_{name}", F.expr(f"{side}(`{value}`) IGNORE NULLS OVER (PARTITION BY {far}, _blk ORDER BY {near})"))
        ends = ends.withColumn(f"_out_{name}", F.expr(f"{side}({end}) IGNORE NULLS OVER (PARTITION BY {far} ORDER BY _blk)")[value])
    df = df.join(ends.drop("_first", "_last"), [*keys, "_blk"], "left")
    for name, _, _ in wanted:
        df = df.withColumn(name, F.coalesce(f"_in_{name}", f"_out_{name}")).drop(f"_in_{name}", f"_out_{name}")
    return df.drop("_blk")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Each row ``count_col`` times (restores copies collapsed earlier)."""
    return (df.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), F.col(count_col).cast("int"))))
            .drop("_rep", count_col))
