"""Calendar features of a trip's start time.

All of them read the timestamp as wall-clock time: trip times carry no zone,
so no session zone shift applies to ``TIMESTAMP_NTZ`` input.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

# Spark's day-of-week numbering, 1 = Sunday ... 7 = Saturday.
DAY_NUMBERS = {
    "Sunday": 1,
    "Monday": 2,
    "Tuesday": 3,
    "Wednesday": 4,
    "Thursday": 5,
    "Friday": 6,
    "Saturday": 7,
}
# The project counts Friday and Saturday as the weekend.
DEFAULT_WEEKEND_DAYS = ("Friday", "Saturday")

# Day periods by start hour, inclusive ranges; any other hour, and a missing
# one, is "Evening".
DAY_PERIODS = (("Night", 0, 6), ("Morning", 7, 12), ("Afternoon", 13, 18))
OTHER_PERIOD = "Evening"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_literal(value: datetime, dtype: DataType = TimestampNTZType()) -> Column:
    """A wall-clock time as a literal of ``dtype``.

    Built from its text: a Python ``datetime`` literal would be read in the
    local zone of the Python process and could shift the time.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(dtype)


def month_key(ts: str | Column) -> Column:
    """``yyyy-MM`` text of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def weekday_name(ts: str | Column) -> Column:
    """Full English day name, e.g. ``Monday``."""
    return F.date_format(_col(ts), "EEEE")


def hour_of_day(ts: str | Column) -> Column:
    """Hour 0-23."""
    return F.hour(_col(ts))


def day_period(hour: str | Column) -> Column:
    """Night, Morning, Afternoon or Evening for an hour of the day."""
    h = _col(hour)
    expr = None
    for name, lo, hi in DAY_PERIODS:
        cond = h.between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(OTHER_PERIOD)


def weekend_flag(ts: str | Column, weekend_days: Iterable[str] = DEFAULT_WEEKEND_DAYS) -> Column:
    """1 when the timestamp falls on one of ``weekend_days``, else 0; NULL stays NULL."""
    numbers = sorted({DAY_NUMBERS[d] for d in weekend_days})
    return F.dayofweek(_col(ts)).isin(numbers).cast("int")


def month_label(month: str | Column) -> Column:
    """Display label of a ``yyyy-MM`` key, e.g. ``2024-01`` -> ``Jan 2024``."""
    return F.date_format(F.to_date(_col(month), "yyyy-MM"), "MMM yyyy")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from one timestamp to another as a double; the session's time zone plays no part."""
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    span = end - start
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    return sum((F.extract(F.lit(part), span).cast("double") * seconds for part, seconds in parts.items()), F.lit(0.0))
