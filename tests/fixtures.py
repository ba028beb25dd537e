"""Small hand-made trip tables with known answers (all rows are made up for the tests)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripflow.schema import RAW_COLUMNS, RAW_SCHEMA

# Two points: P (41.875, -87.625) and Q (42.0, -87.875).
POINTS = {
    "P": (41.875, -87.625, "POINT (-87.625 41.875)"),
    "Q": (42.0, -87.875, "POINT (-87.875 42.0)"),
}

# trip_id, start, end, seconds, miles, fare, total, payment_type, company, pickup, dropoff
GOLDEN = [
    ("g01", "2024-01-05 06:45:00", "2024-01-05 07:15:00", 1800, 10, 30, 35, "Cash", "A", "P", "Q"),
    ("g02", "2024-01-05 07:00:00", "2024-01-05 07:30:00", 1800, 5, 20, 20, "Credit Card", "A", "P", "Q"),
    ("g03", "2024-01-05 07:00:00", "2024-01-05 07:15:00", 900, 2.5, 10, 12, "Credit Card", "B", "P", "P"),
    ("g04", "2024-01-05 07:15:00", "2024-01-05 07:45:00", 1800, 6, 18, 18, "Cash", "A", "Q", "P"),
    ("g05", "2024-01-06 12:45:00", "2024-01-06 12:45:00", 0, 0, 3.25, 3.25, "Unknown", "B", "P", "P"),
    ("g06", "2024-01-07 13:00:00", "2024-01-07 13:30:00", 1800, 8, None, None, "Cash", "C", None, "Q"),
    ("g07", "2024-01-07 18:45:00", "2024-01-07 19:00:00", 900, 3, 12, 14, "Mobile", "C", "Q", None),
    ("g08", "2024-01-31 23:45:00", "2024-02-01 00:30:00", 2700, 15, 40, 48, "Credit Card", "A", "Q", "P"),
    ("g09", "2024-02-01 00:15:00", "2024-02-01 00:45:00", 1800, 4, 15, 15, "Cash", "B", "P", "Q"),
    ("g10", None, "2024-02-02 10:00:00", None, None, 5, 5, "Cash", "A", "P", "Q"),
    ("g11", "2024-12-01 19:00:00", "2024-12-01 19:15:00", 900, 2, 9, 9, "Mobile", "A", "P", "Q"),
    ("g12", "2024-02-03 19:00:00", None, 600, 1, 7, 7, None, "B", "P", "Q"),
]


def ts(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text)


def raw_row(**values) -> tuple:
    """A raw trip row: every column NULL except the given ones."""
    return tuple(values.get(c) for c in RAW_COLUMNS)


def raw_frame(spark: SparkSession, rows: list[tuple], partitions: int | None = None) -> DataFrame:
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    return df.repartition(partitions) if partitions else df


def golden_trips(spark: SparkSession) -> DataFrame:
    rows = []
    for tid, start, end, secs, miles, fare, total, pay, company, pick, drop in GOLDEN:
        values = dict(
            trip_id=tid,
            taxi_id="cab-" + tid,
            trip_start_timestamp=ts(start),
            trip_end_timestamp=ts(end),
            trip_seconds=secs,
            trip_miles=None if miles is None else float(miles),
            fare=None if fare is None else float(fare),
            trip_total=None if total is None else float(total),
            payment_type=pay,
            company=company,
        )
        for prefix, point in (("pickup", pick), ("dropoff", drop)):
            if point:
                lat, lon, text = POINTS[point]
                values[f"{prefix}_centroid_latitude"] = lat
                values[f"{prefix}_centroid_longitude"] = lon
                values[f"{prefix}_centroid_location"] = text
        rows.append(raw_row(**values))
    return raw_frame(spark, rows)
