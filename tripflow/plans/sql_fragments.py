"""Shared pieces of the DuckDB statements that state what the trip jobs return.

Each job module keeps the full statements of its jobs as top-level constants;
the tests run them in DuckDB over the same Parquet tables (registered as views
under their table names) and compare with the Spark results. These fragments
are the parts several statements share: the clean layout and the report base.
"""

from __future__ import annotations

# A signed decimal number inside a `POINT (x y)` text.
POINT_SQL_PATTERN = r"^POINT \(([-+]?(?:\d+\.?\d*|\.\d+)) ([-+]?(?:\d+\.?\d*|\.\d+))\)$"
SENTINEL_SQL = "TIMESTAMP '1990-01-01 00:00:00'"


def _finite(col: str) -> str:
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE CAST({col} AS DOUBLE) END)"


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine km (radius 6371) between two points in degrees; NULL for a missing one."""
    p1, l1, p2, l2 = (f"radians({_finite(c)})" for c in (lat1, lon1, lat2, lon2))
    a = f"(pow(sin(({p2} - {p1}) / 2), 2) + cos({p1}) * cos({p2}) * pow(sin(({l2} - {l1}) / 2), 2))"
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)))"


def zero_filled(col: str, sql_type: str = "FLOAT") -> str:
    return f"CAST(CASE WHEN {col} IS NULL OR isnan({col}) THEN 0 ELSE {col} END AS {sql_type}) AS {col}"


def point_part(col: str, group: int) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '{POINT_SQL_PATTERN}', {group}), '') AS DOUBLE)"


DIRECT_DISTANCE_SQL_EXPR = haversine_sql(
    "pickup_centroid_latitude", "pickup_centroid_longitude", "dropoff_centroid_latitude", "dropoff_centroid_longitude"
)


def clean_select(source: str, extra: str = "") -> str:
    """The 25-column clean layout of a raw trip relation (``extra`` columns appended)."""
    return f"""
SELECT trip_id, taxi_id,
       coalesce(trip_start_timestamp, {SENTINEL_SQL}) AS trip_start_timestamp,
       trip_end_timestamp,
       CAST(coalesce(trip_seconds, 0) AS INTEGER) AS trip_seconds,
       {zero_filled("trip_miles")},
       CAST(coalesce(pickup_community_area, -1) AS INTEGER) AS pickup_community_area,
       CAST(coalesce(dropoff_community_area, -1) AS INTEGER) AS dropoff_community_area,
       {zero_filled("fare")}, {zero_filled("tips")}, {zero_filled("tolls")}, {zero_filled("extras")},
       trip_total, payment_type, company,
       pickup_centroid_latitude, pickup_centroid_longitude,
       dropoff_centroid_latitude, dropoff_centroid_longitude,
       {point_part("pickup_centroid_location", 1)} AS pickup_centroid_location_longitude,
       {point_part("pickup_centroid_location", 2)} AS pickup_centroid_location_latitude,
       {point_part("dropoff_centroid_location", 1)} AS dropoff_centroid_location_longitude,
       {point_part("dropoff_centroid_location", 2)} AS dropoff_centroid_location_latitude,
       coalesce({DIRECT_DISTANCE_SQL_EXPR}, 0.0) AS direct_distance,
       strftime(coalesce(trip_start_timestamp, {SENTINEL_SQL}), '%Y-%m') AS month{extra}
FROM {source}
"""


CLEAN_TRIPS_SQL = clean_select("taxi_trips")

DAY_PERIOD_SQL_EXPR = (
    "CASE WHEN hour(trip_start_timestamp) BETWEEN 0 AND 6 THEN 'Night' "
    "WHEN hour(trip_start_timestamp) BETWEEN 7 AND 12 THEN 'Morning' "
    "WHEN hour(trip_start_timestamp) BETWEEN 13 AND 18 THEN 'Afternoon' ELSE 'Evening' END"
)

REPORT_BASE_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL})
SELECT *, strftime(trip_start_timestamp, '%A') AS weekday,
       CAST(hour(trip_start_timestamp) AS INTEGER) AS hour,
       {DAY_PERIOD_SQL_EXPR} AS day_period
FROM clean WHERE month NOT IN ('1990-01', '2024-12')
"""

# Interaction features; DuckDB numbers Sunday 0 ... Saturday 6, so Friday and Saturday are 5 and 6.
INTERACTION_FEATURES_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL})
SELECT *,
       CASE WHEN trip_seconds = 0 THEN NULL ELSE CAST(trip_miles AS DOUBLE) / trip_seconds END AS distance_per_second,
       trip_seconds / 60 AS minutes,
       trip_seconds / 3600 AS hours,
       CASE WHEN trip_seconds <> 0 THEN CAST(trip_miles AS DOUBLE) / (trip_seconds / 3600) ELSE 0.0 END AS speed_mph,
       CAST(hour(trip_start_timestamp) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(trip_start_timestamp) IN (5, 6) AS INTEGER) AS is_weekend
FROM clean
"""

NET_STARTS_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL}),
events AS (
  SELECT trip_start_timestamp AS event_time, 1 AS event_count FROM clean WHERE trip_start_timestamp IS NOT NULL
  UNION ALL
  SELECT trip_end_timestamp, -1 FROM clean WHERE trip_end_timestamp IS NOT NULL
)
SELECT event_time, CAST(sum(event_count) AS BIGINT) AS net_count FROM events GROUP BY event_time
"""

MONTHLY_PEAK_NET_STARTS_SQL = f"""
WITH net AS ({NET_STARTS_SQL})
SELECT strftime(event_time, '%Y-%m') AS month, max(net_count) AS simultaneous_trips
FROM net GROUP BY 1
"""
