"""Jobs on the versions of trips, over a folder of trip tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import history
from tripflow.plans.sql_fragments import clean_select
from tripflow.sources.storage import workspace
from tripflow.sources.tables import taxi_trips, trip_corrections, trip_revisions

AS_OF = datetime(2024, 7, 3, 12)


def store_versions(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write every version of every trip with the period in which it was the newest."""
    versions = history.trip_versions(taxi_trips(spark, data_dir), trip_revisions(spark, data_dir), trip_corrections(spark, data_dir))
    versions.write.parquet(path)


def trip_as_of(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The clean trip table as it was known at ``as_of``, from the stored versions."""
    path = workspace(spark, "trip-versions")
    store_versions(spark, data_dir, path)
    return history.trips_as_of(spark.read.parquet(path), as_of)


# DuckDB statement of the result above, over the tables registered as views.
TRIP_AS_OF_SQL = f"""
WITH versions AS (
  {clean_select("taxi_trips", ", CAST(NULL AS TIMESTAMP) AS retrieved_at, 0 AS source")}
  UNION ALL {clean_select("trip_revisions", ", retrieved_at, 1 AS source")}
  UNION ALL {clean_select("trip_corrections", ", retrieved_at, 2 AS source")}
)
SELECT * EXCLUDE (source) FROM versions WHERE retrieved_at IS NULL OR retrieved_at <= TIMESTAMP '2024-07-03 12:00:00'
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY retrieved_at DESC NULLS LAST, source DESC) = 1
"""
