"""Peak concurrency against a brute-force count, on odd data and on random intervals."""

import os
from collections import defaultdict
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.fixtures import raw_frame, raw_row
from tripflow.operators import intervals
from tripflow.sources.tables import taxi_trips


def brute_force(pairs):
    """Per month, the most intervals [s, e) holding at one instant (trip starts and month starts)."""
    trips = [(s, e) for s, e in pairs if s is not None and e is not None and e > s]
    if not trips:
        return {}
    instants = {s for s, _ in trips}
    first, last = min(s for s, _ in trips), max(e for _, e in trips)
    m = datetime(first.year, first.month, 1)
    while m <= last:
        instants.add(m)
        m = datetime(m.year + (m.month == 12), m.month % 12 + 1, 1)
    peaks = defaultdict(int)
    for t in instants:
        n = sum(1 for s, e in trips if s <= t < e)
        if n:
            key = t.strftime("%Y-%m")
            peaks[key] = max(peaks[key], n)
    return dict(peaks)


def spark_peaks(spark, pairs, partitions=None):
    rows = [raw_row(trip_id=f"t{i}", taxi_id="x", trip_start_timestamp=s, trip_end_timestamp=e) for i, (s, e) in enumerate(pairs)]
    result = intervals.monthly_peak_concurrency(raw_frame(spark, rows, partitions))
    return {r.month: r.simultaneous_trips for r in result.collect()}


def test_odd_table_matches_brute_force(spark, odd_dir):
    raw = taxi_trips(spark, odd_dir)
    pairs = [(r.trip_start_timestamp, r.trip_end_timestamp) for r in raw.select("trip_start_timestamp", "trip_end_timestamp").collect()]
    got = {r.month: r.simultaneous_trips for r in intervals.monthly_peak_concurrency(raw).collect()}
    assert got == brute_force(pairs)
    assert os.path.isdir(odd_dir)


def test_back_to_back_trips_do_not_overlap(spark):
    t = datetime(2024, 1, 10, 8, 0)
    pairs = [(t, t + timedelta(minutes=15)), (t + timedelta(minutes=15), t + timedelta(minutes=30))]
    assert spark_peaks(spark, pairs) == {"2024-01": 1}


def test_trip_spanning_a_whole_month(spark):
    pairs = [(datetime(2024, 1, 20), datetime(2024, 3, 2))]
    assert spark_peaks(spark, pairs) == {"2024-01": 1, "2024-02": 1, "2024-03": 1}


def test_repeated_rows_count_each_time(spark):
    t = datetime(2024, 5, 31, 23, 45)
    pairs = [(t, t + timedelta(minutes=30))] * 3
    assert spark_peaks(spark, pairs) == {"2024-05": 3, "2024-06": 3}


instants = st.integers(min_value=0, max_value=24 * 90).map(lambda q: datetime(2024, 1, 25) + timedelta(minutes=15 * q))
intervals_st = st.lists(st.tuples(st.one_of(st.none(), instants), st.one_of(st.none(), instants)), max_size=30)


@settings(max_examples=25, deadline=None)
@given(intervals_st)
def test_random_intervals_match_brute_force(spark, pairs):
    assert spark_peaks(spark, pairs, partitions=3) == brute_force(pairs)


def test_hour_buckets_give_the_same_peaks(spark, odd_dir):
    raw = taxi_trips(spark, odd_dir)
    by_day = {r.month: r.simultaneous_trips for r in intervals.monthly_peak_concurrency(raw).collect()}
    by_hour = {r.month: r.simultaneous_trips for r in intervals.monthly_peak_concurrency(raw, bucket="hour").collect()}
    assert by_day == by_hour
