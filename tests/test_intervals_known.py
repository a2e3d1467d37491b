"""Interval scoring on a hand-made example."""

import datetime as dt

import pytest

from panelcast.operators import intervals as V


def test_coverage_winkler_and_audit(spark):
    c = dt.date(2024, 1, 7)
    rows = []
    for i, y in enumerate([8.0, 12.0, 5.0, 13.0]):
        ds = c + dt.timedelta(days=7 * (i + 1))
        rows += [("a", c, ds, "M-lo-80", y, 8.0), ("a", c, ds, "M-hi-80", y, 12.0)]
    bt = spark.createDataFrame(rows, "unique_id string, cutoff date, ds date, model string, y double, y_pred double")
    pairs = V.stored_bounds(bt, 80)
    w = sorted(r[0] for r in pairs.select(V.winkler(pairs.y, pairs.lower, pairs.upper, 0.2)).collect())
    assert w == pytest.approx([4.0, 4.0, 14.0, 34.0])
    audit = V.interval_audit(pairs).collect()[0]
    assert audit["coverage"] == 0.5 and audit["n"] == 4
    assert audit["winkler"] == pytest.approx(14.0)
    assert audit["decision"] == "recalibrate_narrow"


def test_conformal_bounds_cover_their_quantiles(spark, data_root):
    from pyspark.sql import functions as F
    bt = spark.read.parquet(f"{data_root}/sf0.001/backtest_forecasts.parquet")
    out = V.conformal_intervals(bt, 0.8)
    cov = out.groupBy("model").agg(F.avg(F.col("within").cast("double")).alias("c")).collect()
    assert cov and all(abs(r["c"] - 0.8) < 0.1 for r in cov)
    assert out.where(F.col("safety_stock") != F.col("upper") - F.col("y_pred")).count() == 0
