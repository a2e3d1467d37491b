"""Forecast and backtest jobs on the zero-filled weekly panel.

The panel P runs every series from the panel's first to its last week, with
missing weeks as 0, so all series share one timeline and fold boundaries are
plain dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import arrays as AR
from panelcast.operators import backtest as BT
from panelcast.operators import evaluate as E
from panelcast.operators import forecast as FC
from panelcast.operators import intervals as V
from panelcast.operators.timeline import resample_weekly
from panelcast.plans import prepare
from panelcast.plans.jobs import unite_sales_history
from panelcast.sources.stage import StageStore

H, FOLDS, STEP, INPUT_SIZE = 13, 4, 13, 156
STOCK_MODELS = ("Naive", "MA4", "SN52")


def panel(spark: SparkSession, root: str) -> DataFrame:
    """P as series arrays, which every forecast operator takes."""
    return prepare.filled_series(spark, root, "global")


def last_week(spark: SparkSession, root: str) -> dt.date:
    """The panel's last week label (one scalar)."""
    return prepare.weekly(spark, root).agg(F.max("ds")).collect()[0][0]


def forecast_naive(spark: SparkSession, root: str) -> DataFrame:
    """13-week forecast repeating each series' last weekly value."""
    return FC.native_forecasts(panel(spark, root), H, models=("Naive",))


def forecast_window_average(spark: SparkSession, root: str) -> DataFrame:
    """13-week forecast repeating the mean of the last four weeks."""
    return FC.native_forecasts(panel(spark, root), H, models=("MA4",))


def forecast_seasonal_naive(spark: SparkSession, root: str) -> DataFrame:
    """13-week forecast repeating the same week one year earlier."""
    return FC.native_forecasts(panel(spark, root), H, models=("SN52",))


def forecast_croston(spark: SparkSession, root: str) -> DataFrame:
    """Croston forecast with smoothing 0.1 (closed form, no Python worker)."""
    return FC.native_forecasts(panel(spark, root), H, models=("CrostonClassic",))


def frozen_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The forecasts of all native models at the end of the sales history, written once.

    They depend on `demand_daily` alone: later deliveries and corrections of it never change them.
    """
    store, name = StageStore(spark), prepare._stage_name("frozen_forecasts", root)
    if store.exists(name):
        return store.read(name)
    return store.write(FC.native_forecasts(panel(spark, root), H, models=FC.NATIVE_MODELS), name)


def live_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How well the forecasts made at the end of the history meet the sales delivered since, by week."""
    end = last_week(spark, root)
    delivered = unite_sales_history(spark, root, mode="keep").where(F.col("ds") >= F.date_add(F.lit(end), 7))
    return E.live_accuracy(frozen_forecasts(spark, root), resample_weekly(delivered.select("unique_id", "ds", "y")), end)


def _kernel(spark, root, model):
    return FC.kernel_forecasts(panel(spark, root), (model,), H).select("unique_id", "ds", "model", "y_pred", "used_fallback")


def forecast_croston_tuned(spark: SparkSession, root: str) -> DataFrame:
    """Croston with smoothing constants chosen by one-step squared error."""
    return _tuned_croston(panel(spark, root))


def _tuned_croston(p: DataFrame) -> DataFrame:
    steps = AR.tuned_croston(AR.series_arrays(p)).select("*", F.explode(F.sequence(F.lit(1), F.lit(H))).alias("h"))
    return steps.select("unique_id", F.date_add("last_ds", F.col("h") * 7).alias("ds"), F.lit("CrostonOptimized").alias("model"),
                        F.col("forecast").alias("y_pred"), F.lit(False).alias("used_fallback"))


def forecast_holt_winters(spark: SparkSession, root: str) -> DataFrame:
    """Additive Holt-Winters with season 52 (Naive fallback under two seasons)."""
    return _kernel(spark, root, "HW52")


def forecast_theta(spark: SparkSession, root: str) -> DataFrame:
    """Automatic Theta with multiplicative seasonal adjustment when the data allow."""
    return _kernel(spark, root, "AutoTheta")


def forecast_ets(spark: SparkSession, root: str) -> DataFrame:
    """Automatic damped exponential smoothing chosen by AICc."""
    return _kernel(spark, root, "AutoETS")


def forecast_models(spark: SparkSession, root: str) -> DataFrame:
    """13-week forecasts of every baseline model for every series, with the fallback flag.

    Native models are Spark expressions; fitted models run in one grouped pass
    per series and fall back to Naive when a fit fails.
    """
    p = panel(spark, root)
    native = FC.native_forecasts(p, H, models=FC.NATIVE_MODELS).withColumn("used_fallback", F.lit(False))
    fitted = FC.kernel_forecasts(p, [m for m in FC.KERNEL_MODELS if m != "CrostonOptimized"], H)
    return native.unionByName(_tuned_croston(p)).unionByName(fitted.select("unique_id", "ds", "model", "y_pred", "used_fallback"))


def fit_predict(spark: SparkSession, root: str) -> DataFrame:
    """Fitted state per series and model, and 13 forecasts computed from that state by column expressions.

    Native states (Naive, MA4, SN52 history, Croston size and interval) come
    from Spark aggregates, tuned Croston's from a grid search over each series'
    array, and the HW52 state from the kernel pass. Forecasts never refit: they read only the state table.
    """
    p = panel(spark, root)
    nat = FC.native_state(p)
    h = F.explode(F.sequence(F.lit(1), F.lit(H))).alias("h")
    nat_rows = nat.select(
        "unique_id", "last_ds", h,
        F.explode(F.array(
            F.struct(F.lit("Naive").alias("model"), F.create_map(F.lit("last"), F.col("naive")).alias("params")),
            F.struct(F.lit("MA4").alias("model"), F.create_map(F.lit("mean"), F.col("ma4")).alias("params")),
            F.struct(F.lit("CrostonClassic").alias("model"),
                     F.create_map(F.lit("size"), F.col("croston_z"), F.lit("interval"), F.col("croston_p")).alias("params")),
        )).alias("_m"),
    ).select("unique_id", "last_ds", "h", F.col("_m.model").alias("model"), F.col("_m.params").alias("params"),
             F.lit(None).cast("array<double>").alias("season"))
    season = F.transform(F.sequence(F.lit(52), F.lit(1)), lambda back: F.element_at("recent", back))
    yearly = nat.where("n_obs >= 52").select("unique_id", F.lit("SN52").alias("model"), "last_ds", F.create_map(F.lit("n"), F.lit(0.0)).alias("params"), season.alias("season"), h)
    tuned = AR.tuned_croston(AR.series_arrays(p))
    params = F.create_map(*[x for c in ("forecast", "alpha_size", "alpha_interval") for x in (F.lit(c), F.col(c))])
    tuned = tuned.select("unique_id", F.lit("CrostonOptimized").alias("model"), "last_ds", params.alias("params"), F.lit(None).cast("array<double>").alias("season"), h)
    ker = FC.kernel_state(p).select("unique_id", "model", "last_ds", "params", "season", h)
    state = nat_rows.unionByName(yearly).unionByName(tuned).unionByName(ker)
    par = F.col("params")
    n = F.element_at(par, F.lit("n"))
    m = F.size(F.col("season"))
    pred = (F.when(F.col("model") == "Naive", F.element_at(par, F.lit("last")))
            .when(F.col("model") == "MA4", F.element_at(par, F.lit("mean")))
            .when(F.col("model") == "CrostonClassic",
                  F.coalesce(F.try_divide(F.element_at(par, F.lit("size")), F.element_at(par, F.lit("interval"))), F.lit(0.0)))
            .when(F.col("model") == "CrostonOptimized", F.element_at(par, F.lit("forecast")))
            .when(F.col("model") == "SN52", F.element_at(F.col("season"), (F.col("h") - 1) % 52 + 1))
            .when(F.col("model") == "HW52",
                  F.element_at(par, F.lit("level")) + F.col("h") * F.element_at(par, F.lit("trend"))
                  + F.element_at(F.col("season"), (F.pmod((n - 1 + F.col("h")).cast("int"), m) + 1))))
    return state.select("unique_id", "model", "params", F.date_add("last_ds", F.col("h") * 7).alias("ds"),
                        pred.cast("double").alias("y_pred"))


def backtest_folds(spark: SparkSession, root: str) -> DataFrame:
    """The four rolling train and test ranges."""
    rows = BT.backtest_folds(last_week(spark, root), H, FOLDS, STEP, INPUT_SIZE)
    return spark.createDataFrame(rows, "fold int, train_start date, cutoff date, test_start date, test_end date")


def backtest_native(spark: SparkSession, root: str, mode: str = "overwrite") -> DataFrame:
    """Naive, MA4 and SN52 over four folds, paired with actuals; written partitioned by model."""
    cuts = BT.fold_cutoffs(last_week(spark, root), H, FOLDS, STEP)
    bt = BT.native_backtest(prepare.zero_filled_weekly(spark, root), cuts, H)
    store = StageStore(spark)
    return store.write(bt, prepare._stage_name("backtest_native", root), mode=mode, partition_by=["model"]) \
        .select("unique_id", "cutoff", "ds", "model", "y", "y_pred")


def inventory_plan(spark: SparkSession, root: str) -> DataFrame:
    """Stock levels for every series and each of the next 13 weeks.

    The model with the lowest WMAPE in the native backtest makes the forecast
    for all series; each series' own backtest errors set its stock range.
    """
    bt = backtest_native(spark, root, mode="keep")
    best = E.portfolio_metrics(bt).orderBy(F.col("wmape").asc_nulls_last(), "model").first()
    champion = best["model"] if best else min(STOCK_MODELS)
    return V.inventory_levels(FC.native_forecasts(panel(spark, root), H, models=(champion,)), bt.where(F.col("model") == champion))


def backtest_baselines(spark: SparkSession, root: str, mode: str = "keep") -> DataFrame:
    """All seven baselines plus Croston's classic form over four folds, one grouped pass per series."""
    cuts = BT.fold_cutoffs(last_week(spark, root), H, FOLDS, STEP)
    bt = FC.kernel_backtest(panel(spark, root), cuts, FC.ALL_MODELS, H, 52, INPUT_SIZE)
    store = StageStore(spark)
    return store.write(bt, prepare._stage_name("backtest_baselines", root), mode=mode, partition_by=["model"]) \
        .select("unique_id", "cutoff", "ds", "model", "y", "y_pred", "used_fallback")


def backtest_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Conformal 80% and 95% bounds for the native models from two inner folds per outer fold."""
    cuts = BT.fold_cutoffs(last_week(spark, root), H, FOLDS, STEP)
    return BT.conformal_backtest_intervals(prepare.zero_filled_weekly(spark, root), cuts, H, (80, 95), 2, STEP)
