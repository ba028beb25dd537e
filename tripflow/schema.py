"""Trip record layouts shared by every job.

The raw layout is the 23-column export of the city's taxi trip dataset; it is
bound by position, so the order below is part of the format. Timestamps are
wall-clock values without a zone and are read as ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import types as T

# The raw trip export, in column order.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("taxi_id", T.StringType()),
        T.StructField("trip_start_timestamp", T.TimestampNTZType()),
        T.StructField("trip_end_timestamp", T.TimestampNTZType()),
        T.StructField("trip_seconds", T.IntegerType()),
        T.StructField("trip_miles", T.FloatType()),
        T.StructField("pickup_census_tract", T.StringType()),
        T.StructField("dropoff_census_tract", T.StringType()),
        T.StructField("pickup_community_area", T.IntegerType()),
        T.StructField("dropoff_community_area", T.IntegerType()),
        T.StructField("fare", T.FloatType()),
        T.StructField("tips", T.FloatType()),
        T.StructField("tolls", T.FloatType()),
        T.StructField("extras", T.FloatType()),
        T.StructField("trip_total", T.FloatType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("pickup_centroid_latitude", T.FloatType()),
        T.StructField("pickup_centroid_longitude", T.FloatType()),
        T.StructField("pickup_centroid_location", T.StringType()),
        T.StructField("dropoff_centroid_latitude", T.FloatType()),
        T.StructField("dropoff_centroid_longitude", T.FloatType()),
        T.StructField("dropoff_centroid_location", T.StringType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# A later re-download carries the raw columns plus the time it was fetched.
REVISION_SCHEMA = T.StructType(
    RAW_SCHEMA.fields + [T.StructField("retrieved_at", T.TimestampNTZType())]
)

# Columns the cleaning step removes: tract codes are sparse, and the point
# texts are replaced by their parsed coordinates.
CENSUS_TRACT_COLUMNS = ["pickup_census_tract", "dropoff_census_tract"]
POINT_TEXT_COLUMNS = ["pickup_centroid_location", "dropoff_centroid_location"]

PICKUP_POINT = ("pickup_centroid_latitude", "pickup_centroid_longitude")
DROPOFF_POINT = ("dropoff_centroid_latitude", "dropoff_centroid_longitude")

# Measures whose missing values count as zero once cleaned.
ZERO_FILLED_MEASURES = ["fare", "tips", "tolls", "extras", "trip_seconds", "trip_miles"]
AREA_COLUMNS = ["pickup_community_area", "dropoff_community_area"]

# Stand-in start time for trips that were exported without one.
SENTINEL_START = datetime(1990, 1, 1, 0, 0, 0)
SENTINEL_MONTH = "1990-01"

# Months the dashboard hides: the sentinel month, and a month outside the
# download window that the project excludes.
DEFAULT_EXCLUDED_MONTHS = (SENTINEL_MONTH, "2024-12")

# The download window of the trip export, both ends inclusive.
DOWNLOAD_WINDOW = (datetime(2024, 1, 1, 0, 0, 0), datetime(2024, 6, 30, 23, 59, 59))

CLEAN_COLUMNS = [c for c in RAW_COLUMNS if c not in CENSUS_TRACT_COLUMNS + POINT_TEXT_COLUMNS] + [
    "pickup_centroid_location_longitude",
    "pickup_centroid_location_latitude",
    "dropoff_centroid_location_longitude",
    "dropoff_centroid_location_latitude",
    "direct_distance",
    "month",
]

_RAW_TYPES = {f.name: f.dataType for f in RAW_SCHEMA.fields}
# The clean table: kept raw columns in order, parsed coordinates, distance, month key.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(c, _RAW_TYPES.get(c, T.StringType() if c == "month" else T.DoubleType()))
        for c in CLEAN_COLUMNS
    ]
)
# The clean table of merged revisions, with the download time of each row's version.
VERSIONED_CLEAN_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("retrieved_at", T.TimestampNTZType())])

# The seven numeric model inputs, in feature-vector order.
NUMERIC_FEATURES = [
    "trip_seconds",
    "trip_miles",
    "direct_distance",
    "distance_per_second",
    "minutes",
    "hours",
    "speed_mph",
]
CATEGORY_COLUMNS = ["payment_type", "company"]
LABEL_COLUMN = "trip_total"
