"""Column-level building blocks: every function returns a native expression."""

from tripflow.functions.calendar import (
    DEFAULT_WEEKEND_DAYS,
    day_period,
    hour_of_day,
    month_key,
    month_label,
    seconds_between,
    timestamp_literal,
    weekday_name,
    weekend_flag,
)
from tripflow.functions.geo import haversine_km, point_latitude, point_longitude
from tripflow.functions.measures import (
    distance_per_second,
    fill_missing,
    hours,
    minutes,
    speed_mph,
)

__all__ = [
    "DEFAULT_WEEKEND_DAYS",
    "day_period",
    "distance_per_second",
    "fill_missing",
    "haversine_km",
    "hour_of_day",
    "hours",
    "minutes",
    "month_key",
    "month_label",
    "point_latitude",
    "point_longitude",
    "seconds_between",
    "speed_mph",
    "timestamp_literal",
    "weekday_name",
    "weekend_flag",
]
