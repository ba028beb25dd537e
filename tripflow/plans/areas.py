"""Jobs on community areas, over a folder of trip tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import areas, fares
from tripflow.plans.sql_fragments import clean_select, haversine_sql
from tripflow.sources.storage import workspace
from tripflow.sources.tables import fleet_trips, taxi_trips


def nearest_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of the fleet's trips; missing ones come from the nearest centroid that the trip table knows."""
    return areas.fill_areas(fleet_trips(spark, data_dir), areas.known_centroids(taxi_trips(spark, data_dir)))


def save_fare_summaries(trips: DataFrame, path: str) -> None:
    """One folder per month, so that a range of months reads no others."""
    fares.fare_summaries(trips).write.partitionBy("month").parquet(path)


def fare_quantiles(spark: SparkSession, data_dir: str, first: str = "2024-01", last: str = "2024-06") -> DataFrame:
    """Typical and high fares between every two areas over a range of months, from the saved summaries."""
    path = os.path.join(workspace(spark, "fares"), "summaries")
    save_fare_summaries(taxi_trips(spark, data_dir), path)
    stored = spark.read.schema("pickup_community_area int, dropoff_community_area int, fares binary, month string").parquet(path)
    return fares.fare_quantiles(stored, first, last)


# DuckDB statements of the results above, over the tables registered as views.
_DISTANCE = haversine_sql("p.latitude", "p.longitude", "k.latitude", "k.longitude")

NEAREST_AREA_SQL = f"""
WITH known AS (
  SELECT pickup_centroid_latitude AS latitude, pickup_centroid_longitude AS longitude, pickup_community_area AS area FROM taxi_trips
  UNION SELECT dropoff_centroid_latitude, dropoff_centroid_longitude, dropoff_community_area FROM taxi_trips
),
points AS (
  SELECT pickup_centroid_latitude AS latitude, pickup_centroid_longitude AS longitude FROM fleet_trips WHERE pickup_community_area IS NULL
  UNION SELECT dropoff_centroid_latitude, dropoff_centroid_longitude FROM fleet_trips WHERE dropoff_community_area IS NULL
),
nearest AS (
  SELECT p.latitude, p.longitude, k.area FROM points p, known k
  WHERE k.area IS NOT NULL AND k.latitude IS NOT NULL AND k.longitude IS NOT NULL AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.latitude, p.longitude ORDER BY {_DISTANCE}, k.area) = 1
)
SELECT DISTINCT trip_id, CAST(coalesce(pickup_community_area, p.area, -1) AS INTEGER) AS pickup_community_area,
       CAST(coalesce(dropoff_community_area, d.area, -1) AS INTEGER) AS dropoff_community_area
FROM fleet_trips
LEFT JOIN nearest p ON p.latitude = pickup_centroid_latitude AND p.longitude = pickup_centroid_longitude
LEFT JOIN nearest d ON d.latitude = dropoff_centroid_latitude AND d.longitude = dropoff_centroid_longitude
"""

# All fares behind each estimate, to measure its error.
PAIR_FARES_SQL = f"""
SELECT pickup_community_area, dropoff_community_area, list(CAST(fare AS DOUBLE) ORDER BY fare) AS fares
FROM (SELECT DISTINCT ON (trip_id) * FROM ({clean_select("(SELECT * FROM taxi_trips WHERE fare IS NOT NULL AND NOT isnan(fare))")}))
WHERE month BETWEEN '2024-01' AND '2024-06' GROUP BY 1, 2
"""
