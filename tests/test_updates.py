"""Updates of the daily panel: months that stay untouched, deliveries that arrive one by one, and accuracy on them."""

import datetime as dt
import os
import random
import uuid
from collections import defaultdict

from pyspark.sql import functions as F

from panelcast.operators.evaluate import live_accuracy
from panelcast.plans import forecasting, jobs
from panelcast.sources import feed as FD
from panelcast.sources.stage import StageStore


def name():
    return f"test-parts-{uuid.uuid4().hex[:8]}"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_update_leaves_other_months_alone(spark):
    store, base, merged = StageStore(spark), name(), name()
    days = [dt.date(2023, m, d) for m in (1, 2, 3) for d in (1, 15)]
    panel = spark.createDataFrame([("a", d, 1.0) for d in days], "unique_id string, ds date, y double")
    store.write_parts(FD.with_month(FD.panel_rows(panel)), base, "month")
    t = dt.datetime(2023, 5, 1)
    # made-up feed winners: a correction without a count, a new series, and a new month
    best = [("a", days[2], (t, float("-inf"), 1, None)), ("b", days[3], (t, 4.0, 2, 4.0)), ("a", dt.date(2023, 4, 1), (t, 9.0, 3, 9.0))]
    winners = spark.createDataFrame(best, f"unique_id string, ds date, best {FD.BEST_TYPE}")
    got = FD.merged_panel(FD.merge_into_months(store, base, merged, winners))
    want = FD.upsert_panel(panel, winners.select("unique_id", "ds", F.col("best.units_num").alias("y")))
    assert rows(got) == rows(want) and got.count() == 8
    old, new = store.parts(base), store.parts(merged)
    assert {m for m in new if new[m] != old.get(m)} == {"2023-02", "2023-04"}
    assert rows(FD.merged_panel(store.read_parts(base))) == rows(FD.upsert_panel(panel, winners.limit(0).select("unique_id", "ds", F.lit(0.0).alias("y"))))


def test_live_accuracy(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    end = forecasting.last_week(spark, root)
    actual = defaultdict(float)
    for r in jobs.unite_sales_history(spark, root).where(F.col("ds") > F.lit(end)).collect():
        actual[r.unique_id, r.ds - dt.timedelta(days=(r.ds.weekday() + 1) % 7)] += r.y or 0.0
    cells = defaultdict(list)
    for job in (forecasting.forecast_naive, forecasting.forecast_window_average, forecasting.forecast_seasonal_naive, forecasting.forecast_croston):
        for r in job(spark, root).collect():
            if r.y_pred is not None and (r.unique_id, r.ds) in actual:
                cells[r.model, (r.ds - end).days // 7].append((r.y_pred, actual[r.unique_id, r.ds]))
    got = {(r.model, r.h): r for r in forecasting.live_accuracy(spark, root).collect()}
    assert got.keys() == cells.keys() and len({h for _, h in got}) > 5
    wmape = {k: sum(abs(p - y) for p, y in c) / sum(y for _, y in c) for k, c in cells.items()}
    for (model, h), c in cells.items():
        r = got[model, h]
        assert r.n_series == len(c) and abs(r.wmape - wmape[model, h]) < 1e-9 and abs(r.fva - wmape["SN52", h] + r.wmape) < 1e-9
        assert abs(r.bias - sum(p - y for p, y in c) / sum(y for _, y in c)) < 1e-9


def test_live_accuracy_without_sales_or_anchor(spark):
    end = dt.date(2023, 12, 24)
    forecasts = [("a", end + dt.timedelta(7), "Naive", 2.0), ("a", end + dt.timedelta(14), "Naive", None), ("b", end + dt.timedelta(7), "Naive", 1.0)]
    actuals = spark.createDataFrame([("a", end + dt.timedelta(7), 0.0), ("a", end + dt.timedelta(14), 1.0)], "unique_id string, ds date, y double")
    got = live_accuracy(spark.createDataFrame(forecasts, "unique_id string, ds date, model string, y_pred double"), actuals, end).collect()
    assert [tuple(r) for r in got] == [("Naive", 1, 1, None, None, None)]


def test_repeated_rows_change_no_history(spark, data_root, tmp_path):
    root, rng = os.path.join(data_root, "odd"), random.Random(1)
    for table in ("demand_daily", "pos_feed", "daily_units_wide", "calendar_days"):
        df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
        again = df.sample(0.3, seed=rng.randint(0, 99)) if table in ("demand_daily", "pos_feed") else df.limit(0)
        df.union(again).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert rows(jobs.unite_sales_history(spark, str(tmp_path))) == rows(jobs.unite_sales_history(spark, root))
