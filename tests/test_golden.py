"""Known answers on twelve hand-made trips."""

import math

import pytest

from tests.fixtures import golden_trips
from tripflow.operators import intervals


@pytest.fixture(scope="module")
def raw(spark):
    return golden_trips(spark).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_peak_concurrency(raw):
    got = as_dict(intervals.monthly_peak_concurrency(raw), "month", "simultaneous_trips")
    assert got == {"2024-01": 3, "2024-02": 2, "2024-12": 1}
