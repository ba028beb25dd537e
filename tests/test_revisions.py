"""Newest-version selection and the month-level merge (made-up trips and revisions)."""

import os
from datetime import datetime

import pytest
from tests.fixtures import raw_row
from tripflow.operators import revisions
from tripflow.plans.revisions import revision_audit
from tripflow.schema import REVISION_SCHEMA
from tripflow.sources import storage


def revision(trip_id, retrieved, start, fare, tips=0.0):
    row = raw_row(
        trip_id=trip_id,
        taxi_id="cab",
        trip_start_timestamp=start,
        fare=fare,
        tips=tips,
        trip_total=fare + tips,
        payment_type="Cash",
    )
    return (*row, retrieved)


def read(spark, path):
    return {r.trip_id: r for r in storage.read_month_partitioned(spark, path, versioned=True).collect()}


def test_latest_revisions_keeps_newest_and_collapses_copies(spark):
    jan = datetime(2024, 1, 5, 6, 45)
    rows = [
        revision("g01", datetime(2024, 7, 1), jan, 30.0),
        revision("g01", datetime(2024, 7, 3), jan, 31.0),
        revision("g01", datetime(2024, 7, 3), jan, 31.0),
        revision("n01", datetime(2024, 7, 2), jan, 9.0),
    ]
    latest = revisions.latest_revisions(spark.createDataFrame(rows, REVISION_SCHEMA))
    got = {r.trip_id: (r.fare, r.retrieved_at) for r in latest.collect()}
    assert got == {"g01": (31.0, datetime(2024, 7, 3)), "n01": (9.0, datetime(2024, 7, 2))}
    assert latest.columns == list(REVISION_SCHEMA.fieldNames())


def test_the_audit_drops_unrevised_trips_without_sorting_them(spark, sf0001):
    plan = revision_audit(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [trip_id" in plan and "LeftSemi, BuildRight" in plan
