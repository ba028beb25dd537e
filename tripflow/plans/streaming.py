"""Streaming jobs run over a folder of trip tables until it is exhausted, results read back."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans.revisions import keyed_clean_table
from tripflow.schema import RAW_SCHEMA, REVISION_SCHEMA
from tripflow.sources import storage
from tripflow.sources.feed import FETCH_SCHEMA
from tripflow.sources.tables import table_path
from tripflow.streaming import alerts, jobs


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = storage.workspace(spark, name)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def _arriving(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """Table ``name`` as a stream, whether it is one Parquet file or a folder of them."""
    path = table_path(data_dir, name)
    # A stream takes a plain path for a folder; a pattern (here one that only this name fits) may be a file too.
    return jobs.read_landing(spark, f"{path[:-1]}[{path[-1]}]", schema)


def streaming_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recorded fetches streamed through the continuous ingest; the appended table read back."""
    target, checkpoint = _folders(spark, "stream-feed")
    fetches = _arriving(spark, data_dir, "trip_feed_pages", FETCH_SCHEMA)
    jobs.feed_ingest(fetches, target, checkpoint).awaitTermination()
    return storage.read_month_partitioned(spark, target)


def streaming_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions streamed into the clean table keyed by trip id; the merged table read back."""
    table = keyed_clean_table(spark, data_dir)
    _, checkpoint = _folders(spark, "stream-revisions")
    revisions = _arriving(spark, data_dir, "trip_revisions", REVISION_SCHEMA)
    jobs.revision_upsert(revisions, table, checkpoint).awaitTermination()
    return storage.read_month_partitioned(spark, table, versioned=True)


def streaming_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips streamed through the running revenue aggregate; the final per-month figures."""
    target, checkpoint = _folders(spark, "stream-revenue")
    trips = _arriving(spark, data_dir, "taxi_trips", RAW_SCHEMA)
    jobs.monthly_revenue(trips, target, checkpoint).awaitTermination()
    return spark.read.parquet(target).select("month", "payment_type", "total_revenue")


def stalled_slice_alerts(spark: SparkSession, data_dir: str, limit: timedelta = alerts.LIMIT) -> DataFrame:
    """The recorded fetches streamed through the alerts for pages that came late or never; all alerts read back."""
    target, checkpoint = _folders(spark, "stream-alerts")
    fetches = _arriving(spark, data_dir, "trip_feed_pages", FETCH_SCHEMA)
    alerts.write_alerts(fetches, target, checkpoint, limit).awaitTermination()
    return spark.read.schema(alerts.ALERT_SCHEMA).parquet(target)


# DuckDB statement of the alerts, over the fetch table registered as a view.
STALLED_SLICE_ALERTS_SQL = """
WITH pages AS (
  SELECT slice_id, page_offset, min(fetched_at) AS arrived, any_value(page_limit) AS page_limit,
         any_value(length(body) - length(replace(body, chr(10), '')) - 1) AS n_lines
  FROM trip_feed_pages WHERE status = 200 GROUP BY slice_id, page_offset
),
awaited AS (
  SELECT slice_id, 0 AS page_offset, min(fetched_at) AS awaited_since FROM trip_feed_pages GROUP BY slice_id
  UNION ALL
  SELECT slice_id, page_offset + page_limit, arrived FROM pages p
  WHERE page_offset < (SELECT coalesce(min(page_offset), 9223372036854775807) FROM pages s
                       WHERE s.slice_id = p.slice_id AND s.n_lines < s.page_limit)
)
SELECT a.slice_id, CAST(a.page_offset AS BIGINT) AS page_offset, a.awaited_since, a.awaited_since + INTERVAL 30 SECOND AS due
FROM awaited a LEFT JOIN pages p ON p.slice_id = a.slice_id AND p.page_offset = a.page_offset
WHERE (p.arrived IS NULL OR p.arrived > a.awaited_since + INTERVAL 30 SECOND)
  AND a.awaited_since + INTERVAL 30 SECOND < (SELECT max(fetched_at) FROM trip_feed_pages)
"""
