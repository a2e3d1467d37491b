"""Week labels, gaps, filling and frequency on small hand-made panels."""

import datetime as dt

from pyspark.sql import functions as F

from panelcast.functions.exprs import week_end_label, week_start
from panelcast.operators import timeline as TL

D = dt.date


def test_week_labels(spark):
    df = spark.createDataFrame([(D(2024, 1, 8),), (D(2024, 1, 7),), (D(2024, 1, 13),)], "ds date")
    got = df.select(week_start("ds").alias("s"), week_end_label("ds").alias("e")).collect()
    assert [(r.s, r.e) for r in got] == [(D(2024, 1, 7), D(2024, 1, 14)), (D(2024, 1, 7), D(2024, 1, 7)),
                                         (D(2024, 1, 7), D(2024, 1, 14))]


def test_gap_fill_and_frequency(spark):
    p = spark.createDataFrame([("a", D(2024, 1, 7), 1.0), ("a", D(2024, 1, 14), 2.0), ("a", D(2024, 2, 4), 3.0)],
                              "unique_id string, ds date, y double")
    gaps = TL.gap_diagnostics(p, expected_step_days=7).collect()[0]
    assert gaps["n_gaps"] == 1 and gaps["duplicate_keys"] == 0
    filled = TL.fill_gaps(p, step_days=7)
    assert filled.count() == 5 and filled.where("is_gap = 1").count() == 2
    assert TL.infer_frequency(p).collect()[0]["step_days"] == 7
    again = TL.fill_gaps(TL.impute_zero(filled).select("unique_id", "ds", "y"), step_days=7)
    assert again.where("is_gap = 1").count() == 0


def test_resampling_conserves_volume_and_ignores_order(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/demand_daily.parquet")
    from panelcast.operators.clean import clean_daily_panel
    daily = clean_daily_panel(raw)
    a = TL.resample_weekly(daily)
    b = TL.resample_weekly(clean_daily_panel(raw.repartition(7).orderBy(F.rand(3))))
    assert a.agg(F.sum("y")).collect()[0][0] == daily.agg(F.sum("y")).collect()[0][0]
    assert sorted(a.collect()) == sorted(b.collect())


def test_infer_frequency_empty_and_single(spark):
    empty = spark.createDataFrame([], "ds date")
    one = spark.createDataFrame([(D(2024, 1, 1),)], "ds date")
    for df in (empty, one):
        r = TL.infer_frequency(df).collect()[0]
        assert r["step_days"] is None and r["label"] is None
