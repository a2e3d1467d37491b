"""Backtests: fold layout, no leakage past the cutoff, and Spark-only plans for native models."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.operators import backtest as BT
from panelcast.operators import evaluate as E
from panelcast.operators import forecast as FC

START = dt.date(2020, 1, 5)


def weekly(spark, n=120, series=("a", "b"), bump_after=None):
    rows = []
    for s in series:
        for i in range(n):
            d = START + dt.timedelta(days=7 * i)
            y = float((i * 7 + len(s)) % 11)
            if bump_after is not None and d > bump_after:
                y += 1000.0
            rows.append((s, d, y))
    return spark.createDataFrame(rows, "unique_id string, ds date, y double")


def test_fold_layout():
    last = dt.date(2023, 12, 31)
    folds = BT.backtest_folds(last)
    assert [f[0] for f in folds] == [1, 2, 3, 4]
    assert folds[-1][4] == last and folds[-1][2] == last - dt.timedelta(days=91)
    assert all((b[2] - a[2]).days == 91 for a, b in zip(folds, folds[1:]))


def test_native_backtest_has_no_leakage(spark):
    last = START + dt.timedelta(days=7 * 119)
    cuts = BT.fold_cutoffs(last)
    base = BT.native_backtest(weekly(spark), cuts).where(F.col("cutoff") == cuts[0]).select("unique_id", "ds", "model", "y_pred")
    bumped = BT.native_backtest(weekly(spark, bump_after=cuts[0]), cuts).where(F.col("cutoff") == cuts[0]) \
        .select("unique_id", "ds", "model", "y_pred")
    assert sorted(base.collect()) == sorted(bumped.collect())
    assert base.count() == 2 * 3 * 13


def test_kernel_backtest_has_no_leakage(spark):
    last = START + dt.timedelta(days=7 * 119)
    cut = BT.fold_cutoffs(last)[:1]
    models = ("CrostonOptimized", "AutoETS", "AutoTheta", "HW52")
    a = FC.kernel_backtest(weekly(spark), cut, models).select("unique_id", "ds", "model", "y_pred").collect()
    b = FC.kernel_backtest(weekly(spark, bump_after=cut[0]), cut, models).select("unique_id", "ds", "model", "y_pred").collect()
    assert sorted(a) == sorted(b)


def test_native_matches_kernel_versions(spark):
    p = weekly(spark)
    last = START + dt.timedelta(days=7 * 119)
    cuts = BT.fold_cutoffs(last)
    native = {(r.unique_id, r.cutoff, r.ds, r.model): r.y_pred for r in BT.native_backtest(p, cuts).collect()}
    kern = FC.kernel_backtest(p, cuts, ("Naive", "MA4", "SN52")).collect()
    for r in kern:
        assert native[(r.unique_id, r.cutoff, r.ds, r.model)] == pytest.approx(r.y_pred)
    fc = {(r.unique_id, r.ds): r.y_pred for r in FC.native_forecasts(p, 13, models=("CrostonClassic",)).collect()}
    kfc = FC.kernel_forecasts(p, ("CrostonClassic",)).collect()
    for r in kfc:
        assert fc[(r.unique_id, r.ds)] == pytest.approx(r.y_pred)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_native_jobs_stay_in_the_jvm(spark, data_root):
    bt = spark.read.parquet(f"{data_root}/sf0.001/backtest_forecasts.parquet")
    p = weekly(spark)
    for df in (E.evaluate_backtest(bt), E.governance_leaderboard(bt),
               BT.native_backtest(p, BT.fold_cutoffs(START + dt.timedelta(days=7 * 119))),
               FC.native_forecasts(p, 13)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "InPandas" not in plan


def test_backtest_fits_many_series_in_one_step(spark):
    """Series of three lengths, fitted together, get the forecasts of their own weeks."""
    p = weekly(spark).unionByName(weekly(spark, 130, ("long", "longer"))).unionByName(weekly(spark, 100, ("short",)))
    cuts = BT.fold_cutoffs(START + dt.timedelta(days=7 * 119))[2:]
    together = FC.kernel_backtest(p, cuts, ("AutoETS", "AutoTheta", "CrostonOptimized"))
    assert "FlatMapGroupsInPandas" not in _plan(together)
    got = {(r.unique_id, r.cutoff, r.ds, r.model): (r.y, r.y_pred) for r in together.collect()}
    assert len(got) == 5 * 2 * 3 * 13
    for name in ("short", "longer"):
        for r in FC.kernel_backtest(p.where(F.col("unique_id") == name), cuts, ("AutoETS", "AutoTheta", "CrostonOptimized")).collect():
            y, y_pred = got[r.unique_id, r.cutoff, r.ds, r.model]
            assert y == r.y and y_pred == pytest.approx(r.y_pred)
