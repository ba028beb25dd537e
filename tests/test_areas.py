"""Nearest areas and fare quantiles against plain searches over made-up trips."""

import math
import os
import random

from tests.conftest import duckdb_views
from tripflow.operators.areas import nearest_areas
from tripflow.plans import areas as jobs
from tripflow.sources.tables import taxi_trips

POINTS = "latitude double, longitude double"


def kilometres(a, b):
    p1, l1, p2, l2 = map(math.radians, (*a, *b[:2]))
    return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2)))


def test_nearest_area_everywhere_on_earth(spark):
    choose = random.Random(2)
    city = [(41.9 + choose.uniform(-0.2, 0.2), -87.6 + choose.uniform(-0.2, 0.2), choose.randint(1, 77)) for _ in range(300)]
    centroids = city + [(0.0, 179.99, 80), (89.9, 10.0, 81), (-33.9, 18.4, 82), (0.0, 0.1, 84), (0.0, -0.1, 83)]
    points = [(41.9 + choose.uniform(-0.3, 0.3), -87.6 + choose.uniform(-0.3, 0.3)) for _ in range(200)]
    points += [(0.0, -179.99), (89.9, -170.0), (-90.0, 0.0), (0.0, 0.0), (50.0, 10.0), centroids[0][:2], centroids[0][:2]]
    found = nearest_areas(spark.createDataFrame(points, POINTS), spark.createDataFrame(centroids, f"{POINTS}, area int"))
    got = {(r.latitude, r.longitude): r.area for r in found.collect()}
    assert got == {p: min((round(kilometres(p, c), 9), c[2]) for c in centroids)[1] for p in points}


def test_no_points_and_no_centroids(spark):
    some, none = spark.createDataFrame([(1.0, 2.0)], POINTS), spark.createDataFrame([], f"{POINTS}, area int")
    assert nearest_areas(some, none).count() == 0
    assert nearest_areas(none, none).count() == 0


def test_fare_quantiles_stay_within_their_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    fares = {r[:2]: r[2] for r in duckdb_views(folder).sql(jobs.PAIR_FARES_SQL).fetchall()}
    got = jobs.fare_quantiles(spark, folder).collect()
    assert {(r[0], r[1]): r.trips for r in got} == {pair: len(found) for pair, found in fares.items()}
    for row in got:
        found, estimates = fares[row[0], row[1]], row[3:]
        assert found[0] <= estimates[0] <= estimates[1] <= estimates[2] <= found[-1]
        for share, estimate in zip((0.25, 0.5, 0.9), estimates):
            assert sum(f < estimate for f in found) <= (share + 0.02) * len(found) + 1
            assert sum(f <= estimate for f in found) >= (share - 0.02) * len(found) - 1


def test_summaries_answer_any_months(spark, sf0001):
    trips = taxi_trips(spark, sf0001)
    one, none = (jobs.fare_quantiles(spark, sf0001, m, m) for m in ("2024-03", "2030-01"))
    priced = trips.where("fare is not null and not isnan(fare) and date_format(trip_start_timestamp, 'yyyy-MM') = '2024-03'")
    assert sum(r.trips for r in one.collect()) == priced.select("trip_id").distinct().count()
    assert none.count() == 0
