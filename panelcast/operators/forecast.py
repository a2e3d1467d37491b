"""Baseline forecasts over a weekly panel.

Native models are Spark expressions over each series' latest rows:

* Naive: the last value;
* MA4: the mean of the last 4 values;
* SN52: step h repeats y[T - 52 + 1 + (h - 1) mod 52];
* CrostonClassic: smoothed demand size over smoothed inter-demand interval
  (alpha 0.1), written in closed form as geometric-weight sums, so it needs no
  recursion: z = (1 - a)^(m-1) d_1 + sum_{i>=2} a (1 - a)^(m-i) d_i.

Fitted models (CrostonOptimized, HW52, AutoTheta, AutoETS) run as NumPy
kernels on many series at once, in one pass over series arrays; a failed or
impossible fit falls back to Naive and says so in `used_fallback`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.arrays import dealt_rows, map_series, series_arrays
from panelcast.operators.kernels import (croston, croston_fits, ets_forecasts, holt_winters_fits,
                                         holt_winters_forecast, theta_forecasts)

ID, DS, Y = "unique_id", "ds", "y"
NATIVE_MODELS = ("Naive", "MA4", "SN52", "CrostonClassic")
KERNEL_MODELS = ("CrostonOptimized", "HW52", "AutoTheta", "AutoETS")
ALL_MODELS = ("Naive", "MA4", "SN52", "CrostonClassic", "CrostonOptimized", "HW52", "AutoTheta", "AutoETS")
FORECAST_SCHEMA = "unique_id string, ds date, model string, y_pred double"


def _last_rows(panel: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(DS).desc())
    return panel.withColumn("_r", F.row_number().over(w))


def native_state(panel: DataFrame, keys: list[str] | None = None, season: int = 52, alpha: float = 0.1) -> DataFrame:
    """Per series (or per `keys`): last date, Naive value, MA4 mean, the last `season` values
    by recency, and Croston's smoothed size and interval. `panel` may also be series arrays."""
    keys = keys or [ID]
    r = _last_rows(dealt_rows(panel), keys)
    wa = Window.partitionBy(*keys).orderBy(DS)
    r = r.withColumn("_pos", F.row_number().over(wa))
    # Croston: demands in date order with their intervals (the first counts from the first row)
    d = r.where(F.col(Y) > 0).withColumn("_i", F.row_number().over(wa)).withColumn(
        "_q", (F.col("_pos") - F.coalesce(F.lag("_pos").over(wa), F.lit(0))).cast("double"))
    d = d.withColumn("_m", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    a = F.lit(alpha)
    wgt = F.when(F.col("_i") == 1, F.pow(1 - a, F.col("_m") - 1)).otherwise(a * F.pow(1 - a, F.col("_m") - F.col("_i")))
    cro = d.groupBy(*keys).agg(F.sum(wgt * F.col(Y)).alias("croston_z"), F.sum(wgt * F.col("_q")).alias("croston_p"))
    base = r.groupBy(*keys).agg(
        F.max(DS).alias("last_ds"),
        F.max(F.when(F.col("_r") == 1, F.col(Y))).alias("naive"),
        F.avg(F.when(F.col("_r") <= 4, F.col(Y))).alias("ma4"),
        F.count(F.lit(1)).alias("n_obs"),
        F.map_from_entries(F.collect_list(F.when(F.col("_r") <= season, F.struct(F.col("_r"), F.col(Y))))).alias("recent"),
    )
    return base.join(cro, keys, "left")


def native_forecasts(panel: DataFrame, h: int = 13, season: int = 52, models=NATIVE_MODELS,
                     step_days: int = 7) -> DataFrame:
    """Long forecasts `unique_id, ds, model, y_pred` for h steps after each series' last date."""
    st = native_state(panel, [ID], season)
    steps = st.select("*", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("_h"))
    ds = F.date_add(F.col("last_ds"), F.col("_h") * step_days)
    sn_r = F.lit(season) - ((F.col("_h") - 1) % season)
    exprs = {
        "Naive": F.col("naive"),
        "MA4": F.col("ma4"),
        "SN52": F.when(F.col("n_obs") >= season, F.element_at(F.col("recent"), sn_r.cast("int"))),
        "CrostonClassic": F.coalesce(F.try_divide(F.col("croston_z"), F.col("croston_p")), F.lit(0.0)),
    }
    chosen = [m for m in models if m in exprs]
    return steps.select(
        ID, ds.alias(DS),
        F.explode(F.array(*[F.struct(F.lit(m).alias("model"), exprs[m].cast("double").alias("y_pred")) for m in chosen])).alias("_f"),
    ).select(ID, DS, F.col("_f.model").alias("model"), F.col("_f.y_pred").alias("y_pred"))


# ---------------------------------------------------------------- kernel models


def _kernel_forecast(model: str, ys: np.ndarray, h: int, season: int) -> tuple[np.ndarray, np.ndarray]:
    """Forecasts of one fitted model for each row of `ys`, and which rows fell back to Naive."""
    count, n = ys.shape
    naive = np.repeat(ys[:, -1:], h, axis=1)
    fallback = np.zeros(count, dtype=bool)
    if model == "Naive":
        return naive, fallback
    if model == "MA4":
        return np.repeat(ys[:, -4:].mean(axis=1, keepdims=True), h, axis=1), fallback
    if model == "SN52":
        return (ys[:, n - season + np.arange(h) % season] if n >= season else np.full((count, h), np.nan)), fallback
    if model == "CrostonClassic":
        return np.repeat([[croston(y)] for y in ys], h, axis=1), fallback
    if model == "CrostonOptimized":
        return np.repeat(croston_fits(ys)[0][:, None], h, axis=1), fallback
    if model == "HW52":
        fits = holt_winters_fits(ys, season)
        return (naive, ~fallback) if fits is None else (holt_winters_forecast(fits, h), fallback)
    if model == "AutoTheta":
        known = np.isfinite(ys).all(axis=1)
        return np.where(known[:, None], theta_forecasts(np.where(known[:, None], ys, 0.0), h, season)[0], naive), ~known
    if model == "AutoETS":
        fc, form = ets_forecasts(ys, h, season)
        return fc, form == "fallback"
    raise ValueError(f"unknown model {model!r}")


def kernel_forecasts(panel: DataFrame, models=KERNEL_MODELS, h: int = 13, season: int = 52,
                     step_days: int = 7) -> DataFrame:
    """Fit each model on each whole series and forecast h steps (one pass over series arrays)."""
    models = list(models)

    def run(days: np.ndarray, ys: np.ndarray) -> dict:
        found = [_kernel_forecast(m, ys, h, season) for m in models]
        dates = np.tile(days[:, -1:] + step_days * np.arange(1, h + 1), len(models))
        return {DS: dates.astype("datetime64[D]"), "model": np.repeat(models, h).tolist() * len(ys),
                "y_pred": np.hstack([fc for fc, _ in found]).astype(float), "used_fallback": np.repeat(np.stack([fb for _, fb in found], axis=1), h, axis=1)}

    return map_series(series_arrays(panel), run, "ds date, model string, y_pred double, used_fallback boolean").drop("last_ds")


def kernel_backtest(panel: DataFrame, cutoffs: list, models=ALL_MODELS, h: int = 13, season: int = 52,
                    input_size: int | None = 156, step_days: int = 7) -> DataFrame:
    """Rolling-origin backtest of every model on every series, one pass over series arrays.

    Every model is refitted at every cutoff on at most `input_size` periods
    ending at the cutoff, for many series at once, so the panel is shuffled
    once rather than once per fold. Output pairs each forecast with
    the actual: `unique_id, cutoff, ds, model, y, y_pred, used_fallback`.
    """
    models = list(models)
    cut = [(pd.Timestamp(c) - pd.Timestamp(0)).days for c in cutoffs]

    def run(days: np.ndarray, ys: np.ndarray) -> dict | None:
        count, n = ys.shape
        shape = (count, len(cut), len(models), h)
        actual, y_pred, fallback = np.full(shape, np.nan), np.full(shape, np.nan), np.zeros(shape, dtype=bool)
        targets = np.array(cut)[:, None] + step_days * np.arange(1, h + 1)
        sizes = np.stack([(days <= c).sum(axis=1) for c in cut], axis=1)
        for k, at in enumerate(targets):
            same = days[:, None, :] == at[:, None]
            last = n - 1 - np.argmax(same[:, :, ::-1], axis=2)
            actual[:, k] = np.where(same.any(axis=2), np.take_along_axis(ys, last, axis=1), np.nan)[:, None]
            for size in np.unique(sizes[:, k][sizes[:, k] > 0]):
                rows = np.flatnonzero(sizes[:, k] == size)
                train = ys[rows, max(size - input_size, 0) if input_size is not None else 0:size]
                for m, model in enumerate(models):
                    y_pred[rows, k, m], fell = _kernel_forecast(model, train, h, season)
                    fallback[rows, k, m] = fell[:, None]
        every = (count, -1)
        trained = np.repeat(sizes > 0, len(models) * h, axis=1)
        dates = [np.broadcast_to(d.astype("datetime64[D]"), shape).reshape(every) for d in (np.array(cut)[:, None, None], targets[:, None])]
        return {"cutoff": dates[0], DS: dates[1], "model": np.repeat(models, h).tolist() * (count * len(cut)), Y: actual.reshape(every),
                "y_pred": y_pred.reshape(every), "used_fallback": fallback.reshape(every), "trained": trained}

    schema = "cutoff date, ds date, model string, y double, y_pred double, used_fallback boolean, trained boolean"
    return map_series(series_arrays(panel), run, schema).where("trained").drop("last_ds", "trained")


def kernel_state(panel: DataFrame, season: int = 52) -> DataFrame:
    """Fitted state per series and fitted model: parameters as a map and the seasonal profile."""
    names = ("level", "trend", "alpha", "beta", "gamma")

    def run(_, ys: np.ndarray) -> dict | None:
        fits = holt_winters_fits(ys, season)
        return fits and {c: fits[c][:, None] for c in names} | {"n": np.full((len(ys), 1), float(fits["n"])), "season": fits["season"][:, None]}

    fitted = map_series(series_arrays(panel), run, ", ".join(f"{c} double" for c in (*names, "n")) + ", season array<double>")
    params = F.create_map(*[x for c in (*names, "n") for x in (F.lit(c), F.col(c))])
    return fitted.select(ID, F.lit("HW52").alias("model"), "last_ds", params.alias("params"), "season")
