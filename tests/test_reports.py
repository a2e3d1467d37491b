"""Quality report and score checks: which suites and rows they hold, and the best model per demand class."""

import datetime as dt
import os

import pytest

from panelcast.operators.evaluate import best_model_per_class
from panelcast.plans import quality


def test_best_model_per_class(spark):
    cut = dt.date(2023, 1, 1)
    forecasts = {"a": {"Naive": (9, 11), "MA4": (12, 12)}, "b": {"Naive": (5, 5), "MA4": (10, 11)}, "c": {"Naive": (1, 1), "MA4": (2, 2)}}
    rows = [(i, cut, cut + dt.timedelta(7 * (k + 1)), m, 0.0 if i == "c" else 10.0, float(p)) for i, models in forecasts.items() for m, ps in models.items() for k, p in enumerate(ps)]
    backtest = spark.createDataFrame(rows, "unique_id string, cutoff date, ds date, model string, y double, y_pred double")
    classes = spark.createDataFrame([("a", "Smooth"), ("b", "Lumpy"), ("c", "Erratic"), ("d", "Smooth")], "unique_id string, demand_class string")
    got = {r.demand_class: (r.model, r.wmape) for r in best_model_per_class(backtest, classes).collect()}
    # errors of 9 and 11 cancel out within a fold; sales of zero rank no model
    assert got == {"Smooth": ("Naive", 0.0), "Lumpy": ("MA4", pytest.approx(0.05))}


def test_reports_are_complete(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    suites = {r.section for r in quality.prepared_quality_report(spark, root).select("section").distinct().collect()}
    assert suites >= {"target", "timeline", "panel", "calendar_join", "readiness", "flags"}
    rows = quality.score_checks(spark, root).where("key like 'best_model:%'").collect()
    assert rows and all(r.detail in ("Naive", "MA4", "SN52") and r.value >= 0 for r in rows)
