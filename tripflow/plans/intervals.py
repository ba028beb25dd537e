"""Trip-interval jobs: events, net starts per instant and monthly peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import intervals
from tripflow.plans.cleaning import clean_trips
from tripflow.plans.reports import monthly_peak_net_starts as monthly_peak_net_starts
from tripflow.plans.sql_fragments import CLEAN_TRIPS_SQL, MONTHLY_PEAK_NET_STARTS_SQL, NET_STARTS_SQL
from tripflow.sources.tables import taxi_trips


def interval_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.interval_events(clean_trips(spark, data_dir))


def net_starts_per_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    return intervals.net_starts_per_instant(interval_events(spark, data_dir))


def monthly_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most raw trips in progress at one instant, per month."""
    return intervals.monthly_peak_concurrency(taxi_trips(spark, data_dir))


# DuckDB statements of the results above, over the tables registered as views.
INTERVAL_EVENTS_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL})
SELECT trip_start_timestamp AS event_time, 1 AS event_count FROM clean WHERE trip_start_timestamp IS NOT NULL
UNION ALL
SELECT trip_end_timestamp, -1 FROM clean WHERE trip_end_timestamp IS NOT NULL
"""

NET_STARTS_PER_INSTANT_SQL = NET_STARTS_SQL

# Brute force: the concurrency at every trip start and every month start, by a range join.
MONTHLY_PEAK_CONCURRENCY_SQL = """
WITH trips AS (
  SELECT trip_start_timestamp AS s, trip_end_timestamp AS e FROM taxi_trips
  WHERE trip_start_timestamp IS NOT NULL AND trip_end_timestamp IS NOT NULL
    AND trip_end_timestamp > trip_start_timestamp
),
bounds AS (SELECT date_trunc('month', min(s)) AS lo, max(e) AS hi FROM trips),
instants AS (
  SELECT DISTINCT s AS t FROM trips
  UNION SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) FROM bounds
),
conc AS (SELECT i.t, count(*) AS n FROM instants i JOIN trips r ON r.s <= i.t AND i.t < r.e GROUP BY i.t)
SELECT strftime(t, '%Y-%m') AS month, CAST(max(n) AS BIGINT) AS simultaneous_trips FROM conc GROUP BY 1
"""
