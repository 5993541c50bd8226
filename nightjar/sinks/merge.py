"""Key-based merges into versioned tables.

``merge_latest`` keeps, per key, the row with the greatest ordering value;
the table is partitioned by a hash bucket of a key column so a merge
rewrites only the buckets its rows fall in, in one commit.  Because the
result is "latest per key over everything seen", applying loads in any
order, in any batches, or twice gives the same state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.operators.sales import LINE_COLUMNS, latest_per_key
from nightjar.sinks.versioned import VersionedTable


def bucket_of(cols: list[str], buckets: int) -> Column:
    """Stable hash bucket (0 .. buckets-1) of the given columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def range_bucket(col: str, span: int) -> Column:
    """Bucket of ``span`` consecutive values of an integer key.

    Keys a source issues in sequence put new rows into the newest buckets, so
    a merge of recent loads rewrites only those, and the number of buckets
    grows with the key range instead of each bucket growing with the data.
    """
    return F.floor(F.col(col) / F.lit(int(span))).cast("bigint")


def merge_latest(table: VersionedTable, rows: DataFrame, keys: list[str], order_col: str,
                 bucket_by: list[str], buckets: int, props: dict[str, str] | None = None,
                 earliest: bool = False, bucket: Column | None = None) -> list[str]:
    """Merge ``rows`` into ``table`` (partitioned by ``bucket``): per key the row
    with the greatest ``order_col`` wins (the least when ``earliest``).

    Rows go to hash bucket ``bucket_by`` modulo ``buckets`` unless a
    ``bucket`` column is given; it must give every key one bucket.
    Returns the rewritten buckets."""
    incoming = rows.withColumn("bucket", bucket if bucket is not None else bucket_of(bucket_by, buckets))
    touched = sorted(str(r[0]) for r in incoming.select("bucket").distinct().collect())
    version = table.current()
    if not touched:
        return touched
    old = table.read(version, touched) if version.parts else None
    both = incoming if old is None else old.select(*incoming.columns).unionByName(incoming)
    merged = latest_per_key(both, keys, order_col, earliest)
    table.commit(merged, touched, props, base=version)
    return touched


# Lines per partition of the stored line state, about 100 MB of compressed rows.
LINES_PER_PART = 4_000_000


def order_id_span(table: VersionedTable, loads: DataFrame, lines_per_part: int = LINES_PER_PART) -> int:
    """Order ids per partition of the stored line state.

    Fixed when the table is first written, from the id density of that load,
    so a partition holds about ``lines_per_part`` lines; later merges read it
    from the table so every line of an order keeps its partition.
    """
    stored = table.current().props.get("order_id_span")
    if stored:
        return int(stored)
    lo, hi, n = loads.agg(F.min("order_id"), F.max("order_id"), F.count(F.lit(1))).first()
    if not n:
        return lines_per_part
    return max(1, int((hi - lo + 1) * lines_per_part // n))


def merge_line_loads(table: VersionedTable, loads: DataFrame, lines_per_part: int = LINES_PER_PART) -> list[str]:
    """Merge line loads into the stored current state: per (order_id,
    line_no) the load with the greatest ``loaded_at`` wins.

    The state is partitioned by ranges of order ids.  Sources issue order
    ids in sequence and lines arrive for recent orders, so a nightly load
    rewrites only the newest ranges, in one commit, and never the whole
    history.  Re-applying a load changes nothing (copies collapse).
    Returns the rewritten partitions.
    """
    span = order_id_span(table, loads, lines_per_part)
    return merge_latest(table, loads.select(*LINE_COLUMNS), ["order_id", "line_no"], "loaded_at",
                        ["order_id"], 0, props={"order_id_span": str(span)},
                        bucket=range_bucket("order_id", span))
