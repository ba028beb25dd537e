"""Any past state of the trip table against a replay of all downloads."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tripflow.operators.history import trip_versions, trips_as_of
from tripflow.sources.tables import taxi_trips, trip_corrections, trip_revisions


@pytest.fixture(scope="module")
def versions(spark, sf0001):
    """Stored versions, and the raw rows as ``(retrieved_at, source, trip_id, tips)`` for a replay."""
    revisions = trip_revisions(spark, sf0001)
    corrections = trip_corrections(spark, sf0001)
    # A correction of the same instant as a revision, made up for the test; it must win.
    clash = revisions.limit(3).withColumn("tips", F.lit(77.0).cast("float"))
    sources = [taxi_trips(spark, sf0001), revisions, corrections.unionByName(clash)]
    stored = trip_versions(*sources).checkpoint()
    rows = [
        (getattr(r, "retrieved_at", None) or datetime.min, number, r.trip_id, r.tips)
        for number, source in enumerate(sources)
        for r in source.select("trip_id", "tips", *(["retrieved_at"] if number else [])).collect()
    ]
    return stored, sorted(rows, key=lambda r: r[:3])


def test_every_time_gives_what_a_replay_gives(versions):
    stored, rows = versions
    moments = sorted({r[0] for r in rows if r[0] != datetime.min})
    chosen = [moments[0] - timedelta(seconds=1), *moments[:: max(1, len(moments) // 5)], moments[-1]]
    for moment in chosen:
        known = {trip: tips or 0.0 for at, _, trip, tips in rows if at <= moment}
        got = {r.trip_id: r.tips for r in trips_as_of(stored, moment).collect()}
        assert trips_as_of(stored, moment).count() == len(known)
        assert got == known, moment
