"""Edge cases of the column expressions (made-up values)."""

from datetime import datetime

import pytest

from tripflow import functions as tf


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_points_parse_signed_and_reject_malformed(spark):
    texts = ["POINT (151.2 -33.9)", "POINT (-87.6 41.8)", "POINT EMPTY", "POINT (1.2.3 -)", "", None, "POINT (41.8 -87.6)"]
    rows = one_column(spark, texts, "string").select(
        tf.point_longitude("x").alias("lon"), tf.point_latitude("x").alias("lat")
    ).collect()
    got = [(r.lon, r.lat) for r in rows]
    assert got == [(151.2, -33.9), (-87.6, 41.8), (None, None), (None, None), (None, None), (None, None), (41.8, -87.6)]


def test_haversine_edges(spark):
    df = spark.createDataFrame(
        [(41.875, -87.625, 41.875, -87.625), (0.0, 0.0, 0.0, 180.0), (None, 1.0, 2.0, 3.0), (10.0, 20.0, -30.0, 40.0)],
        "a double, b double, c double, d double",
    )
    rows = df.select(
        tf.haversine_km("a", "b", "c", "d").alias("ab"), tf.haversine_km("c", "d", "a", "b").alias("ba")
    ).collect()
    assert rows[0].ab == 0.0
    assert rows[1].ab == pytest.approx(20015.09, abs=0.01)
    assert rows[2].ab is None
    assert rows[3].ab == pytest.approx(rows[3].ba) and rows[3].ab > 0


def test_fill_missing_replaces_nan(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (2.5,)], "x float")
    got = [r.y for r in df.select(tf.fill_missing("x", 0.0, df.schema["x"].dataType).alias("y")).collect()]
    assert got == [0.0, 0.0, 2.5]


def test_zero_seconds(spark):
    df = spark.createDataFrame([(3.0, 0), (3.0, None), (float("nan"), 60), (1.5, 1800)], "m float, s int")
    rows = df.select(
        tf.distance_per_second("m", "s").alias("dps"), tf.speed_mph("m", "s").alias("mph")
    ).collect()
    assert rows[0].dps is None and rows[0].mph == 0.0
    assert rows[1].dps is None and rows[1].mph == 0.0
    assert rows[2].dps != rows[2].dps  # NaN miles stay NaN
    assert rows[3].dps == pytest.approx(1.5 / 1800) and rows[3].mph == pytest.approx(3.0)


def test_day_periods(spark):
    hours = [6, 7, 12, 13, 18, 19, None]
    got = [r.p for r in one_column(spark, hours, "int").select(tf.day_period("x").alias("p")).collect()]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening"]


def test_calendar(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 5, 6, 45),), (None,)], "t timestamp_ntz")
    row, empty = df.select(
        tf.month_key("t").alias("m"),
        tf.weekday_name("t").alias("w"),
        tf.hour_of_day("t").alias("h"),
        tf.weekend_flag("t").alias("fri_sat"),
        tf.weekend_flag("t", ("Saturday", "Sunday")).alias("sat_sun"),
    ).collect()
    assert (row.m, row.w, row.h, row.fri_sat, row.sat_sun) == ("2024-01", "Friday", 6, 1, 0)
    assert (empty.m, empty.w, empty.h, empty.fri_sat) == (None, None, None, None)


def test_month_label(spark):
    df = one_column(spark, ["2024-01", "2023-12"], "string")
    assert [r.l for r in df.select(tf.month_label("x").alias("l")).collect()] == ["Jan 2024", "Dec 2023"]


def test_wall_clock_is_zone_free(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 10, 2, 30),)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        row = df.select(tf.hour_of_day("t").alias("h"), tf.month_key("t").alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.h, row.m) == (2, "2024-03")
