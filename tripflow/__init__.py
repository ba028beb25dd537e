"""tripflow: distributed trip analytics on Spark DataFrames.

Cleaning of raw taxi trip exports into month-partitioned Parquet, dashboard
reports, trip-interval analytics, revision merges, a paged-feed ingest (batch
and streaming) and regression models of a trip's total, all as DataFrame
operators that run where the data lives.
"""

__version__ = "0.1.0"
