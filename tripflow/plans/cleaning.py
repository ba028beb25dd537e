"""Cleaning and per-trip feature jobs over a folder of trip tables.

Each function takes the session and the folder holding ``taxi_trips.parquet``
and returns a lazy DataFrame; nothing runs until the caller acts on it. All of
them are narrow (scan, project, filter) and run as one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow import functions as tf
from tripflow.operators import cleaning
from tripflow.plans.sql_fragments import (
    CLEAN_TRIPS_SQL,
    DAY_PERIOD_SQL_EXPR,
    DIRECT_DISTANCE_SQL_EXPR,
    INTERACTION_FEATURES_SQL,
    point_part,
    zero_filled,
)
from tripflow.schema import CENSUS_TRACT_COLUMNS, DROPOFF_POINT, PICKUP_POINT, POINT_TEXT_COLUMNS
from tripflow.sources.tables import taxi_trips


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips in the 25-column clean layout."""
    return cleaning.clean_trips(taxi_trips(spark, data_dir))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips without the census tract columns."""
    return taxi_trips(spark, data_dir).drop(*CENSUS_TRACT_COLUMNS)


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips starting inside the download window."""
    return cleaning.time_range_filter(taxi_trips(spark, data_dir))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with missing measures as 0 and missing areas as -1."""
    return cleaning.fill_measures(taxi_trips(spark, data_dir))


def fill_start_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with a missing start replaced by the sentinel time."""
    return cleaning.fill_start_time(taxi_trips(spark, data_dir))


def positive_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with positive duration, distance and total."""
    return cleaning.positive_trips(taxi_trips(spark, data_dir))


def exclude_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips outside the sentinel month and 2024-12."""
    return cleaning.exclude_months(clean_trips(spark, data_dir))


def known_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with a payment type other than NULL and Unknown."""
    return cleaning.known_payments(clean_trips(spark, data_dir))


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with duration, speed, hour and weekend features."""
    return cleaning.interaction_features(clean_trips(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with interaction features that carry the label and every model input."""
    return cleaning.drop_incomplete(interaction_features(spark, data_dir))


def point_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude and latitude parsed from both location texts."""
    raw = taxi_trips(spark, data_dir)
    cols = []
    for c in POINT_TEXT_COLUMNS:
        cols += [tf.point_longitude(c).alias(f"{c}_longitude"), tf.point_latitude(c).alias(f"{c}_latitude")]
    return raw.select("trip_id", *cols)


def direct_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle km between pickup and dropoff centroids (NULL for a missing point)."""
    raw = taxi_trips(spark, data_dir)
    return raw.select("trip_id", tf.haversine_km(*PICKUP_POINT, *DROPOFF_POINT).alias("direct_distance"))


def _per_trip(spark: SparkSession, data_dir: str, **columns) -> DataFrame:
    raw = taxi_trips(spark, data_dir)
    return raw.select("trip_id", *[c.alias(name) for name, c in columns.items()])


START = "trip_start_timestamp"


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_trip(spark, data_dir, month=tf.month_key(START))


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_trip(spark, data_dir, weekday=tf.weekday_name(START))


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_trip(spark, data_dir, hour_of_day=tf.hour_of_day(START))


def day_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_trip(spark, data_dir, day_period=tf.day_period(tf.hour_of_day(START)))


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_trip(spark, data_dir, is_weekend=tf.weekend_flag(START))


def duration_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_trip(spark, data_dir, minutes=tf.minutes("trip_seconds"), hours=tf.hours("trip_seconds"))


def distance_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_trip(spark, data_dir, distance_per_second=tf.distance_per_second("trip_miles", "trip_seconds"))


def speed_mph(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_trip(spark, data_dir, speed_mph=tf.speed_mph("trip_miles", "trip_seconds"))


# DuckDB statements of the results above, over the tables registered as views.
DROP_COLUMNS_SQL = "SELECT * EXCLUDE (pickup_census_tract, dropoff_census_tract) FROM taxi_trips"

TIME_RANGE_FILTER_SQL = """
SELECT * FROM taxi_trips
WHERE trip_start_timestamp BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-06-30 23:59:59'
"""

FILL_DEFAULTS_SQL = f"""
SELECT * REPLACE (
  CAST(coalesce(trip_seconds, 0) AS INTEGER) AS trip_seconds,
  {zero_filled("trip_miles")}, {zero_filled("fare")}, {zero_filled("tips")},
  {zero_filled("tolls")}, {zero_filled("extras")},
  CAST(coalesce(pickup_community_area, -1) AS INTEGER) AS pickup_community_area,
  CAST(coalesce(dropoff_community_area, -1) AS INTEGER) AS dropoff_community_area)
FROM taxi_trips
"""

FILL_START_TIME_SQL = """
SELECT * REPLACE (coalesce(trip_start_timestamp, TIMESTAMP '1990-01-01 00:00:00') AS trip_start_timestamp)
FROM taxi_trips
"""

POSITIVE_TRIPS_SQL = "SELECT * FROM taxi_trips WHERE trip_seconds > 0 AND trip_miles > 0 AND trip_total > 0"

EXCLUDE_MONTHS_SQL = f"WITH clean AS ({CLEAN_TRIPS_SQL}) SELECT * FROM clean WHERE month NOT IN ('1990-01', '2024-12')"

KNOWN_PAYMENTS_SQL = f"WITH clean AS ({CLEAN_TRIPS_SQL}) SELECT * FROM clean WHERE payment_type <> 'Unknown'"

DROP_INCOMPLETE_SQL = f"""
WITH f AS ({INTERACTION_FEATURES_SQL})
SELECT * FROM f
WHERE trip_total IS NOT NULL AND NOT isnan(trip_total)
  AND trip_seconds IS NOT NULL
  AND trip_miles IS NOT NULL AND NOT isnan(trip_miles)
  AND direct_distance IS NOT NULL AND NOT isnan(direct_distance)
  AND distance_per_second IS NOT NULL AND NOT isnan(distance_per_second)
  AND minutes IS NOT NULL AND NOT isnan(minutes)
  AND hours IS NOT NULL AND NOT isnan(hours)
  AND speed_mph IS NOT NULL AND NOT isnan(speed_mph)
  AND payment_type IS NOT NULL AND company IS NOT NULL
  AND hour_of_day IS NOT NULL AND is_weekend IS NOT NULL
"""

POINT_COORDINATES_SQL = f"""
SELECT trip_id,
       {point_part("pickup_centroid_location", 1)} AS pickup_centroid_location_longitude,
       {point_part("pickup_centroid_location", 2)} AS pickup_centroid_location_latitude,
       {point_part("dropoff_centroid_location", 1)} AS dropoff_centroid_location_longitude,
       {point_part("dropoff_centroid_location", 2)} AS dropoff_centroid_location_latitude
FROM taxi_trips
"""

DIRECT_DISTANCE_SQL = f"SELECT trip_id, {DIRECT_DISTANCE_SQL_EXPR} AS direct_distance FROM taxi_trips"

MONTH_KEY_SQL = "SELECT trip_id, strftime(trip_start_timestamp, '%Y-%m') AS month FROM taxi_trips"

WEEKDAY_NAME_SQL = "SELECT trip_id, strftime(trip_start_timestamp, '%A') AS weekday FROM taxi_trips"

HOUR_OF_DAY_SQL = "SELECT trip_id, CAST(hour(trip_start_timestamp) AS INTEGER) AS hour_of_day FROM taxi_trips"

DAY_PERIOD_SQL = f"SELECT trip_id, {DAY_PERIOD_SQL_EXPR} AS day_period FROM taxi_trips"

# DuckDB numbers Sunday 0 ... Saturday 6: Friday and Saturday are 5 and 6.
WEEKEND_FLAG_SQL = (
    "SELECT trip_id, CAST(dayofweek(trip_start_timestamp) IN (5, 6) AS INTEGER) AS is_weekend FROM taxi_trips"
)

DURATION_UNITS_SQL = "SELECT trip_id, trip_seconds / 60 AS minutes, trip_seconds / 3600 AS hours FROM taxi_trips"

DISTANCE_PER_SECOND_SQL = """
SELECT trip_id,
       CASE WHEN trip_seconds = 0 THEN NULL ELSE CAST(trip_miles AS DOUBLE) / trip_seconds END AS distance_per_second
FROM taxi_trips
"""

SPEED_MPH_SQL = """
SELECT trip_id,
       CASE WHEN trip_seconds <> 0 THEN CAST(trip_miles AS DOUBLE) / (trip_seconds / 3600) ELSE 0.0 END AS speed_mph
FROM taxi_trips
"""
