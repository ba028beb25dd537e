"""Shape of the physical plans: native expressions, pushed filters, pruned columns, partitioned windows."""

import re

import pytest

from tripflow.plans import cleaning, reports, revisions


def executed_plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_reaches_the_scan(spark, sf0001):
    plan = executed_plan(cleaning.time_range_filter(spark, sf0001))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "GreaterThanOrEqual(trip_start_timestamp,2024-01-01T00:00)" in pushed
    assert "LessThanOrEqual(trip_start_timestamp,2024-06-30T23:59:59)" in pushed


def test_positive_filter_reaches_the_scan(spark, sf0001):
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", executed_plan(cleaning.positive_trips(spark, sf0001))).group(1)
    for column in ("trip_seconds", "trip_miles", "trip_total"):
        assert f"GreaterThan({column},0" in pushed


def test_per_trip_features_read_only_their_columns(spark, sf0001):
    plan = executed_plan(cleaning.direct_distance(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == sorted(
        ["trip_id", "pickup_centroid_latitude", "pickup_centroid_longitude", "dropoff_centroid_latitude", "dropoff_centroid_longitude"]
    )


def test_dashboard_figures_share_one_aggregate(spark, sf0001):
    plan = executed_plan(reports.monthly_report(spark, sf0001))
    assert plan.count("Expand") == 1
    # One scan for every figure and one for the net starts behind the peak.
    assert plan.count("FileScan parquet") == 2
    assert " Sort " not in plan and "Join" not in plan
