"""The training job and the reports built on its predictions, checked against plain Python over the scored rows."""

import math
import os
from collections import defaultdict

import pytest

from tests.conftest import row_bag
from tripflow.operators import models
from tripflow.plans.etl import run_etl
from tripflow.plans.models import train_and_score_table
from tripflow.sources import storage
from tripflow.sources.tables import table_path


@pytest.fixture(scope="module")
def job(spark, sf001, tmp_path_factory):
    root = tmp_path_factory.mktemp("training")
    table, export = str(root / "table"), str(root / "export")
    run_etl(spark, table_path(sf001, "taxi_trips"), table, fmt="parquet")
    scored = train_and_score_table(spark, table, export)
    return scored, export, [r.asDict() for r in scored.collect()]


def test_both_models_score_the_same_rows(job):
    _, _, rows = job
    by_model = defaultdict(list)
    for r in rows:
        by_model[r["model"]].append(r["trip_id"])
    assert set(by_model) == {models.LINEAR, models.FOREST}
    assert sorted(by_model[models.LINEAR]) == sorted(by_model[models.FOREST])
    assert all(not math.isnan(r["trip_total"]) for r in rows)


def test_export_round_trip(spark, job):
    _, export, rows = job
    back = storage.read_predictions(spark, export)
    folders = sorted(d for d in os.listdir(export) if d.startswith("model="))
    assert folders == ["model=Linear Regression", "model=Random Forest Regressor"]
    expected = [(r["model"], r["month"], r["trip_total"], r["prediction"]) for r in rows]
    assert row_bag(back.collect(), digits=12) == row_bag(expected, digits=12)


def test_monthly_sums_range_and_long_form(job):
    scored, _, rows = job
    sums = defaultdict(lambda: [0.0, 0.0])
    for r in rows:
        sums[(r["model"], r["month"])][0] += r["trip_total"]
        sums[(r["model"], r["month"])][1] += r["prediction"]
    monthly = models.monthly_actual_vs_predicted(scored)
    got = {(r.model, r.month): (r.trip_total, r.prediction) for r in monthly.collect()}
    assert got.keys() == sums.keys()
    for key, (actual, predicted) in sums.items():
        assert got[key][0] == pytest.approx(actual, rel=1e-9) and got[key][1] == pytest.approx(predicted, rel=1e-9)
    ranges = {r.model: (r.min_actual, r.max_actual) for r in models.actual_value_range(scored).collect()}
    for model in (models.LINEAR, models.FOREST):
        totals = [r["trip_total"] for r in rows if r["model"] == model]
        assert ranges[model] == (min(totals), max(totals))
    long = models.actual_vs_predicted_long(monthly).collect()
    assert len(long) == 2 * len(sums)
    assert {r.type for r in long} == {"trip_total", "prediction"}
    assert all(len(r.month) == 8 and r.month[3] == " " for r in long)


def test_model_comparison(job):
    scored, _, rows = job
    metrics = {r.model: (r.rmse, r.r2) for r in models.regression_metrics(scored).collect()}
    for model, (rmse, r2) in metrics.items():
        pairs = [(r["trip_total"], r["prediction"]) for r in rows if r["model"] == model]
        mean = sum(y for y, _ in pairs) / len(pairs)
        sse = sum((y - p) ** 2 for y, p in pairs)
        sst = sum((y - mean) ** 2 for y, _ in pairs)
        assert rmse == pytest.approx(math.sqrt(sse / len(pairs)), rel=1e-9)
        assert r2 == pytest.approx(1 - sse / sst, rel=1e-9)
    assert metrics[models.FOREST][1] > 0
