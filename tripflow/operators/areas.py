"""Community areas for trips that only have a point: the area of the nearest known centroid.

Points are dealt into cells of a grid in space, not on the map, so poles and
the date line need no special care. A point is compared with the centroids of
its own and the neighbouring cells. What it finds there is the nearest of all if
it lies no farther off than one cell. Other points look again in larger cells.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow import functions as tf
from tripflow.functions.geo import EARTH_RADIUS_KM
from tripflow.operators.cleaning import DEFAULT_AREA_FILL
from tripflow.operators.fleet import TRIP, distinct_trips

SIDES = ("pickup", "dropoff")
# Side of a cell as a share of the earth's radius: 2 km at first, the whole earth at last.
FIRST_CELL, GROWTH, WHOLE_EARTH = 2 / EARTH_RADIUS_KM, 8, 2.0


def _side(trips: DataFrame, side: str) -> DataFrame:
    """One side of all trips as ``trip_id, side, area, latitude, longitude``; NaN counts as missing."""
    point = [F.nanvl(f"{side}_centroid_{c}", F.lit(None).cast("float")).cast("double").alias(c) for c in ("latitude", "longitude")]
    return trips.select(TRIP, F.lit(side).alias("side"), F.col(f"{side}_community_area").alias("area"), *point)


def _has_point() -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def known_centroids(trips: DataFrame) -> DataFrame:
    """``latitude, longitude, area`` of every different point that trips have together with an area, smallest area first."""
    sides = reduce(DataFrame.unionByName, [_side(trips, side) for side in SIDES])
    return sides.where(_has_point() & F.col("area").isNotNull()).groupBy("latitude", "longitude").agg(F.min("area").alias("area"))


def _cells(cell: float) -> list[Column]:
    """Numbers of the cell in which a point of the unit sphere lies."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    place = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    return [F.floor(axis / cell).alias(name) for axis, name in zip(place, ("_x", "_y", "_z"))]


def nearest_areas(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """``latitude, longitude, area`` of different points: the area of the centroid nearest by great circle.

    At equal distance the smallest area counts. Without centroids no point has an area.
    """
    found, cell = [], FIRST_CELL
    points = points.select("latitude", "longitude").distinct().checkpoint()
    near = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    while True:
        last = cell >= WHOLE_EARTH
        known = centroids.select(*_cells(cell), F.struct("latitude", "longitude", "area").alias("centroid"))
        around = points.select("latitude", "longitude", *_cells(cell))
        for axis in ("_x", "_y", "_z"):
            around = around.withColumn("_step", F.explode(near)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
        distance = tf.haversine_km("latitude", "longitude", "centroid.latitude", "centroid.longitude")
        best = around.join(known, ["_x", "_y", "_z"]).groupBy("latitude", "longitude").agg(
            F.min(F.struct(distance.alias("km"), F.col("centroid.area").alias("area"))).alias("best")
        )
        # A straight line through the earth is shorter than the way along its surface.
        sure = best if last else best.where(F.col("best.km") < cell * EARTH_RADIUS_KM)
        sure = sure.select("latitude", "longitude", "best.area").checkpoint()
        found.append(sure)
        points = points.join(sure, ["latitude", "longitude"], "left_anti").checkpoint()
        if last or points.isEmpty():
            return reduce(DataFrame.unionByName, found)
        cell *= GROWTH


def fill_areas(trips: DataFrame, centroids: DataFrame, unknown: int = DEFAULT_AREA_FILL) -> DataFrame:
    """Each trip's id and both areas; a missing area comes from the trip's point, or is ``unknown`` without one."""
    once = distinct_trips(trips)
    missing = reduce(DataFrame.unionByName, [_side(once, side) for side in SIDES]).where(F.col("area").isNull() & _has_point())
    located = missing.drop("area").join(nearest_areas(missing, centroids), ["latitude", "longitude"])
    by_trip = located.groupBy(TRIP).agg(*[F.max(F.when(F.col("side") == side, F.col("area"))).alias(side) for side in SIDES])
    areas = [F.coalesce(f"{side}_community_area", side, F.lit(unknown)).alias(f"{side}_community_area") for side in SIDES]
    return once.join(by_trip, TRIP, "left").select(TRIP, *areas)
