"""Stock levels, stored order and segment lookups on small tables with known answers."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from panelcast.operators import intervals as V
from panelcast.operators import joins as JN
from panelcast.plans import forecasting as FO
from panelcast.plans import quality as QU
from panelcast.sources.stage import StageStore


def test_stock_levels_follow_each_series_own_errors(spark):
    week = dt.date(2024, 1, 7)
    ahead = spark.createDataFrame([("a", week, "M", 10.0), ("b", week, "M", None), ("c", week, "M", 1.0)],
                                  "unique_id string, ds date, model string, y_pred double")
    past = spark.createDataFrame([("a", float(e), 0.0) for e in range(-5, 6)] + [("a", None, 0.0), ("b", 1.0, 0.0)],
                                 "unique_id string, y double, y_pred double")
    got = {r.unique_id: r for r in V.inventory_levels(ahead, past).collect()}
    assert (got["a"].order_point, got["a"].min_stock, got["a"].max_stock, got["a"].safety_stock) == (10.0, 6.0, 14.0, 4.0)
    assert got["b"].order_point is None and got["b"].max_stock is None
    assert got["c"].order_point == 1.0 and got["c"].min_stock is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stock_plan_uses_the_most_accurate_model(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    plan = FO.inventory_plan(spark, root).toPandas()
    past = FO.backtest_native(spark, root, mode="keep").toPandas().dropna(subset=["y", "y_pred"]).drop_duplicates()
    sums = past.groupby(["unique_id", "model", "cutoff"])[["y", "y_pred"]].sum()
    error = (sums.y_pred - sums.y).abs().groupby("model").sum() / sums.y.groupby("model").sum()
    best = error.idxmin()
    assert set(plan.model) == {best}
    assert not plan.duplicated(["unique_id", "ds"]).any() and (plan.groupby("unique_id").size() == 13).all()
    past = past[past.model == best]
    high = (past.y - past.y_pred).groupby(past.unique_id).quantile(0.9)
    stocked = plan.dropna(subset=["max_stock"])
    assert len(stocked)
    assert stocked.safety_stock.to_numpy() == pytest.approx(stocked.unique_id.map(high).to_numpy(), abs=1e-6)


def test_stored_order_follows_files(spark):
    root = f"{StageStore(spark).root}/test-order-{uuid.uuid4().hex[:8]}"
    days = spark.range(40).select(F.lit("a").alias("unique_id"), F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("ds"))
    # the first file is the smaller one, so a scan that takes large files first would turn the order round
    for name, part in (("a", days.where("ds < '2024-01-05'")), ("b", days.where("ds >= '2024-01-05'"))):
        part.coalesce(1).write.parquet(f"{root}/demand_daily.parquet/part={name}")

    def decreasing():
        return {r.key: r for r in QU.check_panel(spark, root).collect()}["decreasing_dates"]

    assert decreasing().status == "pass"
    days.limit(1).coalesce(1).write.parquet(f"{root}/demand_daily.parquet/part=c")
    assert (decreasing().status, decreasing().value) == ("warn", 1.0)


def test_segment_lookup_fails_on_a_conflict_in_any_column(spark):
    rows = spark.createDataFrame([("x",), ("y",)], "unique_id string")
    attrs = "unique_id string, cat_id string, store_id string, dept_id string"
    copies = spark.createDataFrame([("x", "c", "s", "d"), ("x", "c", "s", "d")], attrs)
    assert sorted(JN.attach_segments(rows, copies).collect(), key=str) == [("x", "c", "s"), ("y", None, None)]
    with pytest.raises(Exception, match="maps to several rows"):
        JN.attach_segments(rows, copies.union(spark.createDataFrame([("x", "c", "s", "other")], attrs))).collect()
