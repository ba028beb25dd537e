"""Fare quantiles between community areas, from sketches that merge over months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.cleaning import clean_trips
from tripflow.operators.fleet import distinct_trips
from tripflow.schema import AREA_COLUMNS

# Size of a sketch: ranks are off by less than 0.5%, merged or not; small groups are kept exactly.
SKETCH_SIZE = 800
SHARES = {"fare_p25": 0.25, "fare_p50": 0.5, "fare_p90": 0.9}


def fare_summaries(trips: DataFrame) -> DataFrame:
    """A fare sketch per month and pair of areas, of raw trips with a fare; each trip counts once."""
    priced = distinct_trips(trips.where(F.col("fare").isNotNull() & ~F.isnan("fare")))
    fares = clean_trips(priced).select("month", *AREA_COLUMNS, F.col("fare").cast("double").alias("fare"))
    return fares.groupBy("month", *AREA_COLUMNS).agg(F.kll_sketch_agg_double("fare", SKETCH_SIZE).alias("fares"))


def fare_quantiles(summaries: DataFrame, first: str, last: str, shares: dict[str, float] = SHARES) -> DataFrame:
    """Trips and fare quantiles of every pair of areas over the months from ``first`` to ``last``."""
    merged = summaries.where(F.col("month").between(first, last)).groupBy(*AREA_COLUMNS).agg(
        F.kll_merge_agg_double("fares", SKETCH_SIZE).alias("fares")
    )
    estimates = [F.kll_sketch_get_quantile_double("fares", F.lit(share)).alias(name) for name, share in shares.items()]
    return merged.select(*AREA_COLUMNS, F.kll_sketch_get_n_double("fares").alias("trips"), *estimates)
