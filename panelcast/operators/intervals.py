"""Prediction intervals: normal and conformal bounds, coverage, sharpness, Winkler score and audits.

Residual = actual - forecast. Per-model spreads and quantiles are computed
with one group-by per model, materialised once and broadcast back to the
row-level table after their row count is checked; no window spans a whole
model.
"""

from __future__ import annotations

from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.exprs import id_token
from panelcast.operators.evaluate import evaluation_rows
from panelcast.operators.quantiles import exact_quantiles, join_on_keys, per_group_table

KEY = ["unique_id", "cutoff", "ds", "model"]


def normal_intervals(backtest: DataFrame, level: float = 0.8) -> DataFrame:
    """Forecast +/- z((1 + level) / 2) x population sd of the model's residuals."""
    z = NormalDist().inv_cdf((1 + level) / 2)
    rows = evaluation_rows(backtest).withColumn("_res", F.col("y") - F.col("y_pred"))
    s = rows.groupBy("model").agg(F.stddev_pop("_res").alias("_s"))
    j = rows.join(per_group_table(s), "model")
    lower = F.col("y_pred") - F.lit(z) * F.col("_s")
    upper = F.col("y_pred") + F.lit(z) * F.col("_s")
    return j.select(*KEY, "y", lower.alias("lower"), upper.alias("upper"),
                    ((lower <= F.col("y")) & (F.col("y") <= upper)).alias("within"))


def conformal_intervals(backtest: DataFrame, level: float = 0.8, calibration: DataFrame | None = None) -> DataFrame:
    """Forecast plus the alpha/2 and 1 - alpha/2 quantiles of the model's pooled signed residuals.

    Calibrates on the same rows unless a separate calibration backtest is given.
    """
    alpha = 1 - level
    rows = evaluation_rows(backtest)
    cal = evaluation_rows(calibration) if calibration is not None else rows
    res = cal.withColumn("_res", F.col("y") - F.col("y_pred"))
    q = exact_quantiles(res, ["model"], "_res", {"_qlo": alpha / 2, "_qhi": 1 - alpha / 2}).drop("n")
    j = rows.join(per_group_table(q), "model", "left")
    lower = F.col("y_pred") + F.col("_qlo")
    upper = F.col("y_pred") + F.col("_qhi")
    return j.select(*KEY, "y", "y_pred", lower.alias("lower"), upper.alias("upper"),
                    ((lower <= F.col("y")) & (F.col("y") <= upper)).alias("within"),
                    (upper - F.col("y_pred")).alias("safety_stock"))


def interval_scorecard(intervals: DataFrame, segment_col: str = "cat_id") -> DataFrame:
    """Coverage and width statistics per (model, segment)."""
    df = intervals
    if segment_col not in df.columns:
        df = df.withColumn(segment_col, id_token("unique_id", 0))
    w = F.col("upper") - F.col("lower")
    keys = ["model", segment_col]
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("within").cast("double")).alias("coverage"),
        F.avg(w).alias("mean_width"),
        F.stddev_pop(w).alias("sd_width"),
    )
    med = exact_quantiles(df.withColumn("_w", w), keys, "_w", {"median_width": 0.5}).drop("n")
    return join_on_keys(stats, med, keys).select(*keys, "n", "coverage", "mean_width", "median_width", "sd_width")


def stored_bounds(backtest: DataFrame, level: int = 80) -> DataFrame:
    """Pair each model's stored `<model>-lo-<level>` and `<model>-hi-<level>` rows with the actual."""
    rows = backtest.select("unique_id", "cutoff", "ds", "model", "y", "y_pred").dropDuplicates()
    lo_sfx, hi_sfx = f"-lo-{level}", f"-hi-{level}"
    lo = rows.where(F.col("model").endswith(lo_sfx)).select(
        "unique_id", "cutoff", "ds", F.expr(f"left(model, length(model) - {len(lo_sfx)})").alias("model"),
        F.col("y").alias("_ylo"), F.col("y_pred").alias("lower"))
    hi = rows.where(F.col("model").endswith(hi_sfx)).select(
        "unique_id", "cutoff", "ds", F.expr(f"left(model, length(model) - {len(hi_sfx)})").alias("model"),
        F.col("y").alias("_yhi"), F.col("y_pred").alias("upper"))
    pairs = lo.join(hi, ["unique_id", "cutoff", "ds", "model"])
    return pairs.select("unique_id", "cutoff", "ds", "model", F.coalesce("_ylo", "_yhi").alias("y"), "lower", "upper") \
        .where(F.col("y").isNotNull() & F.col("lower").isNotNull() & F.col("upper").isNotNull())


def winkler(y, lower, upper, alpha: float):
    width = upper - lower
    penalty = F.when(y < lower, lower - y).when(y > upper, y - upper).otherwise(F.lit(0.0))
    return width + F.lit(2.0 / alpha) * penalty


def interval_audit(pairs: DataFrame, target: float = 0.8, tolerance: float = 0.05, max_width: float = 50.0) -> DataFrame:
    """Per model: coverage, mean width, Winkler score and a deployment decision."""
    y, lo, hi = F.col("y"), F.col("lower"), F.col("upper")
    per = pairs.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(((lo <= y) & (y <= hi)).cast("double")).alias("coverage"),
        F.avg(hi - lo).alias("mean_width"),
        F.avg(winkler(y, lo, hi, 1 - target)).alias("winkler"),
    )
    return per.withColumn("decision", deployment_decision(target, tolerance, max_width))


def deployment_decision(target: float = 0.8, tolerance: float = 0.05, max_width: float = 50.0) -> Column:
    """Whether intervals with columns `coverage` and `mean_width` can be used, or in which direction they miss."""
    ok = F.abs(F.col("coverage") - target) < tolerance
    return (F.when(ok & (F.col("mean_width") < max_width), F.lit("deploy"))
            .when(ok, F.lit("deploy_with_warning"))
            .when(F.col("coverage") < target, F.lit("recalibrate_narrow"))
            .otherwise(F.lit("recalibrate_wide")))


def interval_method_report(methods: dict[str, DataFrame], target: float = 0.8, slack: float = 1e-9) -> DataFrame:
    """Coverage, sharpness and Winkler score per model and interval method, with a deployment decision.

    `methods` maps a method's name to rows of `model, y, lower, upper`. A miss
    of at most `slack` counts as covered, so bounds that equal the actual up to
    rounding are not penalised. Results are rounded to six decimals.
    """
    parts = [d.select("model", F.lit(name).alias("method"), "y", "lower", "upper") for name, d in methods.items()]
    y, lo, hi = F.col("y"), F.col("lower"), F.col("upper")
    covered = (lo - y <= slack) & (y - hi <= slack)
    miss = F.when(covered, F.lit(0.0)).otherwise(F.least(F.abs(lo - y), F.abs(y - hi)))
    # one row per interval, read by three aggregations
    rows = reduce(DataFrame.unionByName, parts).select(
        "model", "method", covered.cast("double").alias("covered"), (hi - lo).alias("width"),
        (hi - lo + F.lit(2.0 / (1 - target)) * miss).alias("score")).checkpoint()
    keys = ["model", "method"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("covered").alias("coverage"), F.avg("width").alias("mean_width"),
        F.min("width").alias("min_width"), F.max("width").alias("max_width"), F.stddev_pop("width").alias("sd_width"),
        F.avg("score").alias("winkler_mean"), F.stddev_pop("score").alias("winkler_sd"))
    for value, name in (("width", "median_width"), ("score", "winkler_median")):
        stats = join_on_keys(stats, exact_quantiles(rows, keys, value, {name: 0.5}).drop("n"), keys)
    figures = ["coverage", "mean_width", "median_width", "min_width", "max_width", "sd_width",
               "winkler_mean", "winkler_median", "winkler_sd"]
    return stats.select(*keys, "n", *[F.round(c, 6).alias(c) for c in figures], deployment_decision(target).alias("decision"))


def inventory_levels(forecasts: DataFrame, history: DataFrame, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Stock levels per series and week from a forecast and the errors the same model made before.

    Order point = forecast; min and max stock add the `low` and `high`
    percentile of the series' own residuals in `history` (`unique_id, y,
    y_pred`); safety stock = max stock - order point. Levels are neither
    clipped nor rounded, and are null without a forecast or without residuals.
    """
    residual = F.col("y") - F.col("y_pred")
    spread = history.groupBy("unique_id").agg(F.percentile(residual, low).alias("_lo"), F.percentile(residual, high).alias("_hi"))
    order, top = F.col("y_pred"), F.col("y_pred") + F.col("_hi")
    return forecasts.join(spread, "unique_id", "left").select(
        "unique_id", "ds", "model", order.alias("order_point"), (order + F.col("_lo")).alias("min_stock"),
        top.alias("max_stock"), (top - order).alias("safety_stock"))
