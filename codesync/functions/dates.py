"""Date and time helpers: zone-less literals, month shifts and calendar days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal (the clock values are local or UTC wall times, never zoned)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def day_of(c: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def shift_months(day: Column | str, months: int) -> Column:
    """Month shift, clamped to the last day of the target month."""
    return F.add_months(F.col(day) if isinstance(day, str) else day, months)


def add_months_py(day: dt.date, months: int) -> dt.date:
    """The same month shift on a Python date (for literal bounds)."""
    m = day.month - 1 + months
    y, m = day.year + m // 12, m % 12 + 1
    last = [31, 29 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][m - 1]
    return dt.date(y, m, min(day.day, last))
