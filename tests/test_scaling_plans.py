"""Searches and plans whose cost must not outgrow the data."""

import os
import random

from panelcast.operators.segments import closest_contrast
from panelcast.plans import evaluation, features, forecasting


def test_closest_contrast_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(f"s{i}", rnd.random(), 1 + 0.32 * rnd.random(), 0.5 + rnd.random()) for i in range(3000)]
    pool = spark.createDataFrame(rows, "unique_id string, structure_score double, adi double, cv2 double")
    got = closest_contrast(pool.where("structure_score >= 0.67"), pool.where("structure_score <= 0.33")).collect()
    high, low = [r for r in rows if r[1] >= 0.67], [r for r in rows if r[1] <= 0.33]
    want = min((abs(h[2] - w[2]) + abs(h[3] - w[3]), h[0], w[0]) for h in high for w in low if h[1] - w[1] >= 0.25)
    assert [(r.high_id, r.low_id) for r in got] == [want[1:]]


def test_closest_contrast_without_a_pair(spark):
    schema = "unique_id string, structure_score double, adi double, cv2 double"
    far = spark.createDataFrame([("a", 0.9, 1.0, 0.5), ("b", 0.1, 1.3, 2.5), ("c", 0.8, 1.3, 2.5)], schema)
    assert closest_contrast(far.where("unique_id = 'a'"), far.where("unique_id = 'b'")).isEmpty()
    assert closest_contrast(far.where("unique_id = 'a'"), far.where("unique_id = 'c'")).isEmpty()
    assert closest_contrast(far.where("false"), far).isEmpty()


def test_series_evaluation_shuffles_once(spark, data_root):
    df = evaluation.evaluate_backtest(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_fitted_forecasts_come_from_batches_of_series(spark, data_root):
    plan = forecasting.forecast_models(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "FlatMapGroupsInPandas" not in plan


def test_fitted_states_come_from_batches_of_series(spark, data_root):
    plan = forecasting.fit_predict(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "FlatMapGroupsInPandas" not in plan


def test_extended_features_come_from_batches_of_series(spark, data_root):
    plan = features.extended_features(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "FlatMapGroupsInPandas" not in plan
