"""Jobs that follow single cabs, over a folder of trip tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import fleet, reports
from tripflow.plans.cleaning import clean_trips
from tripflow.plans.sql_fragments import REPORT_BASE_SQL
from tripflow.schema import DOWNLOAD_WINDOW
from tripflow.sources.storage import workspace
from tripflow.sources.tables import fleet_trips, taxi_trips


def cab_activity(spark: SparkSession, data_dir: str, share: float = fleet.PLACEHOLDER_SHARE) -> DataFrame:
    """Trips, hours driven and revenue per cab and month; ids that many cabs share are marked."""
    placeholders = fleet.placeholder_cabs(taxi_trips(spark, data_dir), share)
    return fleet.cab_activity(reports.report_base(clean_trips(spark, data_dir)), placeholders)


def cab_shifts(spark: SparkSession, data_dir: str, idle_hours: float = fleet.IDLE_HOURS) -> DataFrame:
    """Shifts of every cab of the fleet table, with the hours driven and idle in each."""
    placeholders = fleet.placeholder_cabs(taxi_trips(spark, data_dir))
    return fleet.cab_shifts(fleet_trips(spark, data_dir), placeholders, idle_hours)


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of the fleet table that a cab cannot have made as recorded."""
    return fleet.overlapping_trips(fleet_trips(spark, data_dir), fleet.placeholder_cabs(taxi_trips(spark, data_dir)))


def rolling_active_cabs(
    spark: SparkSession, data_dir: str, first: date = DOWNLOAD_WINDOW[0].date(), last: date = DOWNLOAD_WINDOW[1].date()
) -> DataFrame:
    """Different cabs of the last 7 and 30 days, day by day, from saved sketches of each day."""
    trips, path = taxi_trips(spark, data_dir), workspace(spark, "daily-cabs")
    fleet.daily_cab_sketches(trips, fleet.placeholder_cabs(trips)).write.parquet(path)
    return fleet.rolling_active_cabs(spark.read.parquet(path), first, last)


# DuckDB statements of the results above, over the tables registered as views.
PLACEHOLDERS_SQL = """
SELECT taxi_id FROM taxi_trips GROUP BY taxi_id
HAVING count(DISTINCT trip_id) > 0.05 * (SELECT count(DISTINCT trip_id) FROM taxi_trips)
"""

CAB_ACTIVITY_SQL = f"""
WITH base AS (SELECT * FROM ({REPORT_BASE_SQL}) QUALIFY row_number() OVER (PARTITION BY trip_id) = 1)
SELECT taxi_id, month, taxi_id IN ({PLACEHOLDERS_SQL}) AS shared, count(*) AS trips,
       CAST(sum(trip_seconds) AS DOUBLE) / 3600 AS hours, sum(CAST(fare AS DOUBLE)) AS total_revenue
FROM base GROUP BY taxi_id, month
"""

_FOLLOWED_SQL = f"""
SELECT *, max(trip_end_timestamp) OVER (
         PARTITION BY taxi_id ORDER BY trip_start_timestamp, trip_end_timestamp, trip_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
FROM (SELECT DISTINCT trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp FROM fleet_trips
      WHERE trip_end_timestamp >= trip_start_timestamp)
WHERE taxi_id NOT IN ({PLACEHOLDERS_SQL})
"""

OVERLAPPING_TRIPS_SQL = f"SELECT * FROM ({_FOLLOWED_SQL}) WHERE trip_start_timestamp < busy_until"

CAB_SHIFTS_SQL = f"""
WITH followed AS ({_FOLLOWED_SQL}),
numbered AS (
  SELECT *, sum(CASE WHEN busy_until IS NULL OR trip_start_timestamp > busy_until + INTERVAL 4 HOUR THEN 1 ELSE 0 END) OVER (
              PARTITION BY taxi_id ORDER BY trip_start_timestamp, trip_end_timestamp, trip_id ROWS UNBOUNDED PRECEDING) AS shift,
         greatest(0, epoch(trip_end_timestamp) - greatest(epoch(trip_start_timestamp), coalesce(epoch(busy_until), 0))) AS driven
  FROM followed
)
SELECT taxi_id, min(trip_start_timestamp) AS shift_start, max(trip_end_timestamp) AS shift_end, count(*) AS trips,
       sum(driven) / 3600 AS driven_hours,
       (epoch(max(trip_end_timestamp)) - epoch(min(trip_start_timestamp)) - sum(driven)) / 3600 AS idle_hours, false AS shared
FROM numbered GROUP BY taxi_id, shift
UNION ALL
SELECT taxi_id, min(trip_start_timestamp), max(trip_end_timestamp), count(DISTINCT trip_id), NULL, NULL, true
FROM fleet_trips WHERE trip_end_timestamp >= trip_start_timestamp AND taxi_id IN ({PLACEHOLDERS_SQL}) GROUP BY taxi_id
"""

# Exact numbers; the job's estimates stay within 5% of them.
ACTIVE_CABS_SQL = f"""
WITH cabs AS (
  SELECT DISTINCT CAST(trip_start_timestamp AS DATE) AS started, taxi_id FROM taxi_trips
  WHERE trip_start_timestamp IS NOT NULL AND taxi_id NOT IN ({PLACEHOLDERS_SQL})
),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day, count(DISTINCT taxi_id) FILTER (WHERE day - started < 7) AS active_7d, count(DISTINCT taxi_id) AS active_30d
FROM days LEFT JOIN cabs ON started BETWEEN day - 29 AND day GROUP BY day
"""
