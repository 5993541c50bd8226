"""Date and window expressions.

Windows are inclusive pairs of dates ``(date_start, date_end)``.  Filters on a
timestamp column compare the raw column with ``[date_start 00:00, date_end + 1
day 00:00)`` so that the predicate reaches the Parquet reader and JDBC
sources, and every time on ``date_end`` is kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> dt.date:
    """A ``datetime.date`` from a date, datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_datetime(value) -> dt.datetime:
    """A naive ``datetime.datetime`` from a datetime, date or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def check_window(date_start, date_end) -> tuple[dt.date, dt.date]:
    """Validate an inclusive window; start after end is an error."""
    start, end = as_date(date_start), as_date(date_end)
    if start > end:
        raise ValueError(f"window start {start} is after its end {end}")
    return start, end


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp_ntz literal (local wall time)."""
    return F.lit(value).cast("timestamp_ntz")


def in_window(ts_col, date_start, date_end) -> Column:
    """``ts_col`` lies on a day of the inclusive window; null never does."""
    start, end = check_window(date_start, date_end)
    lo = dt.datetime(start.year, start.month, start.day)
    hi = dt.datetime(end.year, end.month, end.day) + dt.timedelta(days=1)
    c = _col(ts_col)
    return (c >= ts_literal(lo)) & (c < ts_literal(hi))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "MM")


def month_bounds(run_date) -> tuple[dt.date, dt.date]:
    """The calendar month containing ``run_date``."""
    d = as_date(run_date)
    first = d.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


def add_months(d: dt.date, n: int) -> dt.date:
    """First day of the month ``n`` months from the month of ``d``."""
    idx = d.year * 12 + (d.month - 1) + n
    return dt.date(idx // 12, idx % 12 + 1, 1)


def trailing_months(as_of, months: int = 2) -> tuple[dt.date, dt.date]:
    """Window of the ``months`` calendar months ending with ``as_of``'s month."""
    d = as_date(as_of)
    start = add_months(d, -(months - 1))
    return start, month_bounds(d)[1]


def stamp_text(ts_col) -> Column:
    """Heartbeat stamp text ``YYYY-MM-DD-HH-MM-SS`` of a timestamp."""
    return F.date_format(_col(ts_col), "yyyy-MM-dd-HH-mm-ss")


def parse_stamp(text_col) -> Column:
    """timestamp_ntz of a stamp ``YYYY-MM-DD-HH-MM-SS`` after trimming, or null
    when the text is not exactly that shape or names no real calendar time."""
    t = F.trim(_col(text_col))
    pattern = r"^(\d{4})-(\d{2})-(\d{2})-(\d{2})-(\d{2})-(\d{2})$"
    ok = t.rlike(pattern)

    # once the shape is checked every field sits at a fixed position
    def part(pos, n):
        return F.substring(t, pos, n).try_cast("int")

    sec = part(18, 2)
    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), sec)
    return F.when(ok & (sec < 60), ts)
