"""Point parsing and great-circle distance as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# A signed decimal number such as -87.6298, 41 or .5 (no exponent).
_NUMBER = r"([-+]?(?:\d+\.?\d*|\.\d+))"
# Well-known-text point: `POINT (x y)` with x the longitude and y the latitude.
POINT_PATTERN = r"^POINT \(" + _NUMBER + r" " + _NUMBER + r"\)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point_longitude(text: str | Column) -> Column:
    """First number of a ``POINT (x y)`` text; NULL for any other text."""
    return F.regexp_extract(_col(text), POINT_PATTERN, 1).try_cast("double")


def point_latitude(text: str | Column) -> Column:
    """Second number of a ``POINT (x y)`` text; NULL for any other text."""
    return F.regexp_extract(_col(text), POINT_PATTERN, 2).try_cast("double")


def _finite_or_null(c: Column) -> Column:
    c = c.cast("double")
    return F.when(~F.isnan(c), c)


def haversine_km(
    lat1: str | Column,
    lon1: str | Column,
    lat2: str | Column,
    lon2: str | Column,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance between two points given in degrees.

    Uses the haversine form, which stays accurate for nearby points, and clamps
    the inner term so rounding can never push ``asin`` outside its domain.
    NULL (or NaN) in any coordinate gives NULL, so the result is never NaN.
    """
    p1, l1, p2, l2 = (F.radians(_finite_or_null(_col(c))) for c in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2)
    # `least` would skip NULL and invent a distance, so clamp with `when`.
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))
