"""Within-group ranks, heavy-tailed items, benefit-flag errors and the all-model forecast table."""

import datetime as dt
import os
import random

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F
from panelcast.operators.quantiles import rank_within_groups
from panelcast.plans import evaluation, forecasting


def test_rank_within_groups_equals_row_number(spark):
    rnd = random.Random(3)
    rows = [("hot", rnd.randint(0, 10**6), i) for i in range(5000)]
    rows += [(g, rnd.randint(0, 100), i) for g in ("a", "b", None) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v int, i int").repartition(6)
    got = rank_within_groups(df, ["g"], [F.col("v").desc(), F.col("i").asc()]).select("g", "i", "rank")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc(), "i")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.select("g", "i", "rank").collect()), key=str)


def _backtest(spark):
    # a small made-up backtest: three items in two departments, two models, noisy errors with odd rows
    rng = np.random.default_rng(11)
    rows = []
    ids = ["FOODS_1_001_CA_1", "FOODS_1_002_CA_1", "FOODS_2_003_TX_1", "HOBBIES_1_004_WI_1", "HOBBIES_1_005_CA_1",
           "FOODS_1_001_TX_1"]
    for uid in ids:
        for c in range(3):
            cut = dt.date(2023, 1, 1) + dt.timedelta(days=91 * c)
            for h in range(1, 9):
                ds = cut + dt.timedelta(days=7 * h)
                y = float(rng.integers(0, 20))
                for m, scale in (("Naive", 3.0), ("SN52", 6.0)):
                    e = rng.standard_t(3) * scale
                    rows.append((uid, cut, ds, m, y, y + e))
    rows.append((ids[0], dt.date(2023, 1, 1), dt.date(2023, 1, 8), "Naive", None, 1.0))
    rows.append(rows[0])
    return spark.createDataFrame(rows, "unique_id string, cutoff date, ds date, model string, y double, y_pred double")


def _moments(e):
    e = np.asarray(e, float)
    n = len(e)
    d = e - e.mean()
    m2, m3, m4 = (d ** 2).mean(), (d ** 3).mean(), (d ** 4).mean()
    if n < 4 or m2 == 0:
        return None
    g2 = m4 / m2 ** 2 - 3
    return ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))


def test_forecast_models_covers_every_model(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    fm = forecasting.forecast_models(spark, root)
    counts = {(r.model): r["count"] for r in fm.groupBy("model").count().collect()}
    n_series = forecasting.panel(spark, root).select("unique_id").distinct().count()
    assert set(counts) == {"Naive", "MA4", "SN52", "CrostonClassic", "CrostonOptimized", "HW52", "AutoTheta", "AutoETS"}
    assert all(v == 13 * n_series for v in counts.values())
    naive = {(r.unique_id, r.ds): r.y_pred for r in forecasting.forecast_naive(spark, root).collect()}
    mine = {(r.unique_id, r.ds): r.y_pred for r in fm.where("model = 'Naive'").collect()}
    assert naive == mine


def test_registered_jobs_run(spark, data_root):
    root = os.path.join(data_root, "odd")
    assert evaluation.heavy_tail_items(spark, root).count() >= 0
    assert evaluation.error_by_benefit_flag(spark, root).count() > 0
