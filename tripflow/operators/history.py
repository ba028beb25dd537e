"""The trip table as it was known at any past time.

Every version of a trip is stored with the period in which it was the newest
one. A question about a past time is then a filter on these periods: nothing is
sorted, compared or replayed.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow import functions as tf
from tripflow.operators.cleaning import clean_trips
from tripflow.operators.revisions import KEY, VERSION, with_version
from tripflow.schema import CLEAN_COLUMNS

REPLACED = "replaced_at"


def trip_versions(trips: DataFrame, *downloads: DataFrame) -> DataFrame:
    """All clean versions of all trips with ``retrieved_at`` and ``replaced_at``.

    ``trips`` are raw rows known from the start (``retrieved_at`` is NULL);
    ``downloads`` are raw rows with the time they were retrieved. A version holds
    until the next one of its trip; ``replaced_at`` is NULL for the newest. Of
    versions of the same instant the one of the later argument counts, and copies
    count once. One shuffle by trip brings the versions together.
    """
    sources = [trips.withColumn(VERSION, F.lit(None).cast("timestamp_ntz")), *downloads]
    rows = reduce(DataFrame.unionByName, [
        with_version(clean_trips(source)).withColumn("_source", F.lit(number)) for number, source in enumerate(sources)
    ])
    in_time = Window.partitionBy(KEY).orderBy(F.asc_nulls_first(VERSION), "_source")
    following = rows.withColumns({"_next": F.lead("_source").over(in_time), REPLACED: F.lead(VERSION).over(in_time)})
    at_once = F.col("_next").isNotNull() & F.col(VERSION).eqNullSafe(F.col(REPLACED))
    return following.where(~at_once).select(*CLEAN_COLUMNS, VERSION, REPLACED)


def trips_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """One row per trip known at ``as_of``: its newest version then, with its ``retrieved_at``."""
    moment = tf.timestamp_literal(as_of, versions.schema[VERSION].dataType)
    known = F.col(VERSION).isNull() | (F.col(VERSION) <= moment)
    current = F.col(REPLACED).isNull() | (F.col(REPLACED) > moment)
    return versions.where(known & current).drop(REPLACED)
