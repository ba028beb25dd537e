"""Jobs that follow single cabs, against plain walks over made-up trips."""

import os
import random
from datetime import date, datetime, timedelta

from tests.conftest import duckdb_views
from tripflow.operators import fleet
from tripflow.plans import fleet as jobs

DDL = "trip_id string, taxi_id string, trip_start_timestamp timestamp_ntz, trip_end_timestamp timestamp_ntz"
NOON = datetime(2024, 2, 28, 12)


def made_up_trips():
    """Trips with ties, instant trips, missing and reversed times, long overlaps and gaps of exactly four hours."""
    choose, rows = random.Random(11), []
    for cab in ("a", "b", "C", "shared"):
        for i in range(120):
            start = NOON + timedelta(minutes=15 * choose.randrange(2000))
            end = start + timedelta(minutes=15 * choose.choice([0, 1, 1, 2, 3, 40, -1]))
            rows.append((f"{cab}{i}", cab, choose.choice([start] * 9 + [None]), choose.choice([end] * 9 + [None])))
    rows += [("gap1", "d", NOON, NOON), ("gap2", "d", NOON + timedelta(hours=4), NOON + timedelta(hours=5))]
    rows += [("gap3", "d", NOON + timedelta(hours=9, minutes=1), NOON + timedelta(hours=10))]
    return rows + rows[:50]


def walk(rows, cab):
    """A cab's valid trips in order, each with the latest end of those before it."""
    latest = None
    own = {r for r in rows if r[1] == cab and r[2] is not None and r[3] is not None and r[3] >= r[2]}
    for trip in sorted(own, key=lambda r: (r[2], r[3], r[0])):
        yield trip, latest
        latest = max(latest or trip[3], trip[3])


def covered_minutes(trips):
    return {trip[2] + timedelta(minutes=m) for trip in trips for m in range(int((trip[3] - trip[2]).total_seconds() // 60))}


def test_shifts_and_overlaps_against_a_walk(spark):
    rows = made_up_trips()
    trips = spark.createDataFrame(rows, DDL)
    placeholders = spark.createDataFrame([("shared",)], "taxi_id string")
    shifts, overlaps = [], []
    for cab in ("a", "b", "C", "d"):
        for trip, latest in walk(rows, cab):
            if latest is None or trip[2] - latest > timedelta(hours=4):
                shifts.append([])
            elif trip[2] < latest:
                overlaps.append((*trip, latest))
            shifts[-1].append(trip)
    expected = []
    for shift in shifts:
        start, end = shift[0][2], max(t[3] for t in shift)
        driven = len(covered_minutes(shift)) / 60
        expected.append((shift[0][1], start, end, len(shift), round(driven, 6), round((end - start).total_seconds() / 3600 - driven, 6), False))
    unknown = [t for t, _ in walk(rows, "shared")]
    expected.append(("shared", unknown[0][2], max(t[3] for t in unknown), len(unknown), None, None, True))

    got = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in fleet.cab_shifts(trips, placeholders).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sorted(map(tuple, fleet.overlapping_trips(trips, placeholders).collect())) == sorted(overlaps)


def test_placeholders_count_each_trip_once(spark):
    rows = [(f"t{i}", f"cab{i % 30}") for i in range(95)] + [(f"s{i}", "shared") for i in range(5)] * 10 + [("x", None)]
    trips = spark.createDataFrame(rows, "trip_id string, taxi_id string")
    assert fleet.placeholder_cabs(trips).count() == 0
    assert [r.taxi_id for r in fleet.placeholder_cabs(trips, share=0.049).collect()] == ["shared"]
    assert fleet.placeholder_cabs(trips.limit(0)).count() == 0


def test_no_cab_is_followed_across_the_placeholders_trips(spark, sf0001):
    plan = jobs.cab_shifts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Window") < plan.index("LeftAnti")  # the anti join lies below the window


def test_active_cabs_stay_close_to_exact_numbers(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {r[0]: r[1:] for r in duckdb_views(folder).sql(jobs.ACTIVE_CABS_SQL).fetchall()}
    got = {r.day: (r.active_7d, r.active_30d) for r in jobs.rolling_active_cabs(spark, folder).collect()}
    assert got.keys() == exact.keys() and len(got) == 182
    for day, numbers in got.items():
        assert all(abs(n - e) <= max(1, 0.05 * e) for n, e in zip(numbers, exact[day])), day


def test_active_cabs_of_days_without_trips(spark):
    trips = spark.createDataFrame([("t", "a", NOON, None), ("u", "a", NOON, None), ("v", "b", None, NOON)], DDL)
    sketches = fleet.daily_cab_sketches(trips, spark.createDataFrame([], "taxi_id string"))
    got = fleet.rolling_active_cabs(sketches, date(2024, 2, 27), date(2024, 3, 7), windows=(2, 5)).orderBy("day").collect()
    assert [tuple(r)[1:] for r in got] == [(0, 0), (1, 1), (1, 1), (0, 1), (0, 1), (0, 1), (0, 0), (0, 0), (0, 0), (0, 0)]
