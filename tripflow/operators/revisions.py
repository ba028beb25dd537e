"""Newest-version selection and merging of re-downloaded trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.cleaning import clean_trips
from tripflow.schema import CLEAN_COLUMNS, LABEL_COLUMN, RAW_COLUMNS

KEY = "trip_id"
VERSION = "retrieved_at"


def latest_by_key(df: DataFrame, *key: str, version: str = VERSION) -> DataFrame:
    """Keep, per ``key`` (by default the trip id), the row with the greatest ``version``.

    Implemented as ``max(struct(version, ...))`` per key: an ordinary
    aggregate whose partial step runs map-side, so a key with a huge number of
    rows (exact copies, or many versions) ships one row per task instead of
    piling every row into a single window partition. Ties on ``version`` (only
    exact copies, for well-formed input) resolve on the remaining columns, so
    the choice is deterministic. NULL versions lose to any non-NULL version.
    """
    key = key or (KEY,)
    others = [c for c in df.columns if c not in (*key, version)]
    packed = F.struct(F.col(version).alias("_v"), *[F.col(c) for c in others])
    return (
        df.groupBy(*key)
        .agg(F.max(packed).alias("_row"))
        .select(*key, F.col("_row._v").alias(version), *[F.col(f"_row.{c}") for c in others])
        .select(df.columns)
    )


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Newest downloaded version of every trip in a re-download."""
    return latest_by_key(revisions)


def clean_revisions(revisions: DataFrame) -> DataFrame:
    """Newest version per trip, in the clean layout plus ``retrieved_at``."""
    return clean_trips(latest_revisions(revisions)).select(CLEAN_COLUMNS + [VERSION])


def with_version(clean: DataFrame) -> DataFrame:
    """Clean rows in the versioned layout; rows without a version get NULL."""
    if VERSION in clean.columns:
        return clean.select(CLEAN_COLUMNS + [VERSION])
    return clean.select(*CLEAN_COLUMNS, F.lit(None).cast("timestamp_ntz").alias(VERSION))


def newer_revisions(target: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``source`` that are newer than the target's, and the months of the rows they replace.

    ``source`` has one row per trip. Only ids, months and versions of the target
    are read, and only those of revised trips are kept.
    """
    old = target.select(KEY, "month", F.col(VERSION).alias("_old")).join(
        source.select(KEY, F.col(VERSION).alias("_new")), KEY
    )
    stale = old.where(F.col("_old") >= F.col("_new"))
    newer = source.join(stale.select(KEY), KEY, "left_anti")
    return newer, old.join(stale.select(KEY), KEY, "left_anti").select("month").distinct()


def merge_revisions(target: DataFrame, newer: DataFrame) -> DataFrame:
    """Replace the target's rows of revised trips as a whole, or insert them.

    Both sides are in the versioned clean layout. Rows of other trips pass
    through without being sorted or packed; exact repeats of them stay.
    """
    kept = with_version(target).join(newer.select(KEY), KEY, "left_anti")
    return kept.select(CLEAN_COLUMNS + [VERSION]).unionByName(with_version(newer))


def revision_changes(trips: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per revised trip: ``trip_id, retrieved_at, is_new, changed_columns, total_change``.

    The newest version is compared with the raw row in ``trips``, whose copies count
    once. NULL equals NULL and NaN equals NaN. ``total_change`` is NULL where a total
    is missing. Only rows of revised trips are brought together: the others are
    dropped by a table of the revised ids, without being sorted.
    """
    newest = latest_revisions(revisions)
    others = [c for c in RAW_COLUMNS if c != KEY]
    revised = revisions.select(KEY).distinct().hint("shuffle_hash")
    old = trips.join(revised, KEY, "left_semi").dropDuplicates([KEY]).select(KEY, F.struct(*others).alias("old"))
    changed = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in others])
    is_new = F.col("old").isNull()
    totals = [F.nanvl(F.col(c), F.lit(None).cast("float")).cast("double") for c in (LABEL_COLUMN, f"old.{LABEL_COLUMN}")]
    return newest.join(old, KEY, "left").select(
        KEY, VERSION, is_new.alias("is_new"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(F.array_compact(changed)).alias("changed_columns"),
        (totals[0] - totals[1]).alias("total_change"),
    )
