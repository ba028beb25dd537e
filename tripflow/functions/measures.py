"""Duration and speed features, and missing-value fills for measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes(seconds: str | Column) -> Column:
    return _col(seconds) / F.lit(60)


def hours(seconds: str | Column) -> Column:
    return _col(seconds) / F.lit(3600)


def distance_per_second(miles: str | Column, seconds: str | Column) -> Column:
    """Miles per second; NULL when seconds is zero or missing, never an error."""
    return F.try_divide(_col(miles).cast("double"), _col(seconds))


def speed_mph(miles: str | Column, seconds: str | Column) -> Column:
    """Miles per hour; 0 when the duration is zero or missing."""
    s = _col(seconds)
    return F.when(s != 0, _col(miles).cast("double") / (s / F.lit(3600))).otherwise(F.lit(0.0))


def fill_missing(c: str | Column, value, dtype: DataType) -> Column:
    """Replace NULL, and NaN for floating types, by ``value`` kept in ``dtype``."""
    col = _col(c)
    missing = col.isNull()
    if isinstance(dtype, (FloatType, DoubleType)):
        missing = missing | F.isnan(col)
    return F.when(missing, F.lit(value).cast(dtype)).otherwise(col)
