"""Rolling-origin backtests on a zero-filled weekly panel.

Fold k = 1..folds has cutoff = L - step_days * (h + (folds - k) * step),
where L is the panel's last week. Native models are evaluated with Spark
windows only: each panel row is tagged with the (at most two) folds it serves
- as one of the last 4 training weeks before a cutoff, or as a test week -
and all per-fold values come from windows partitioned by series and fold, so
the panel is shuffled once by series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.arrays import croston_at_cutoffs, series_arrays

ID, DS, Y = "unique_id", "ds", "y"


def fold_cutoffs(last: dt.date, h: int = 13, folds: int = 4, step: int = 13, step_days: int = 7) -> list[dt.date]:
    return [last - dt.timedelta(days=step_days * (h + (folds - k) * step)) for k in range(1, folds + 1)]


def backtest_folds(last: dt.date, h: int = 13, folds: int = 4, step: int = 13, input_size: int | None = 156,
                   step_days: int = 7):
    """Rows (fold, train_start, cutoff, test_start, test_end) for the rolling folds."""
    out = []
    for k, c in enumerate(fold_cutoffs(last, h, folds, step, step_days), start=1):
        start = c - dt.timedelta(days=step_days * (input_size - 1)) if input_size else None
        out.append((k, start, c, c + dt.timedelta(days=step_days), c + dt.timedelta(days=step_days * h)))
    return out


def native_backtest(panel: DataFrame, cutoffs: list[dt.date], h: int = 13, season: int = 52,
                    window: int = 4, step_days: int = 7, with_croston: bool = False) -> DataFrame:
    """Naive, MA4 and SN52 for every series and cutoff, paired with actuals; on request CrostonClassic too.

    `panel` must be complete per series (one row per week). Naive is y at the
    cutoff, MA4 the mean of the `window` weeks up to the cutoff, SN52 the value
    `season` weeks before the target week (NULL before the series starts).
    Output: unique_id, cutoff, ds, model, y, y_pred.
    """
    lags = Window.partitionBy(ID).orderBy(DS)
    base = panel.select(ID, DS, Y).withColumn("_sn", F.lag(Y, season).over(lags))
    span_test = step_days * h
    span_train = step_days * (window - 1)
    tags = []
    for c in cutoffs:
        lit_c = F.lit(c)
        d = F.datediff(F.col(DS), lit_c)
        tags.append(F.when((d > -span_train - 1) & (d <= span_test), lit_c))
    tagged = base.select("*", F.explode(F.array_compact(F.array(*tags))).alias("cutoff"))
    w = Window.partitionBy(ID, "cutoff")
    is_train = F.col(DS) <= F.col("cutoff")
    enriched = tagged.withColumn("_naive", F.max(F.when(F.col(DS) == F.col("cutoff"), F.col(Y))).over(w)) \
        .withColumn("_ma", F.avg(F.when(is_train, F.col(Y))).over(w))
    test = enriched.where(~is_train)
    extra = []
    if with_croston:
        test = test.join(croston_at_cutoffs(series_arrays(panel), cutoffs), [ID, "cutoff"])
        extra = [F.struct(F.lit("CrostonClassic").alias("model"), F.col("croston").alias("y_pred"))]
    return test.select(
        ID, "cutoff", DS,
        F.explode(F.array(
            F.struct(F.lit("Naive").alias("model"), F.col("_naive").alias("y_pred")),
            F.struct(F.lit("MA4").alias("model"), F.col("_ma").alias("y_pred")),
            F.struct(F.lit("SN52").alias("model"), F.col("_sn").alias("y_pred")), *extra,
        )).alias("_f"), Y,
    ).select(ID, "cutoff", DS, F.col("_f.model").alias("model"), Y, F.col("_f.y_pred").cast("double").alias("y_pred"))


def conformal_backtest_intervals(panel: DataFrame, cutoffs: list[dt.date], h: int = 13, levels=(80, 95),
                                 inner_windows: int = 2, step: int = 13, step_days: int = 7) -> DataFrame:
    """Conformal bounds for each outer fold from `inner_windows` inner folds inside its training range.

    Inner cutoffs sit `step` weeks apart before each outer cutoff. For every
    series, model and step, the absolute errors of the inner folds give a
    linearly interpolated quantile per level; bounds are forecast -/+ that
    quantile. Only data up to each outer cutoff is used.
    """
    all_cuts = sorted({c - dt.timedelta(days=step_days * step * j) for c in cutoffs for j in range(0, inner_windows + 1)})
    bt = native_backtest(panel, all_cuts, h, step_days=step_days, with_croston=True)
    bt = bt.withColumn("_h", (F.datediff(F.col(DS), F.col("cutoff")) / step_days).cast("int"))
    bt = bt.withColumn("_ae", F.abs(F.col("y_pred") - F.col(Y)))
    w = Window.partitionBy(ID, "model", "_h").orderBy("cutoff")
    prev = [F.lag("_ae", j).over(w) for j in range(1, inner_windows + 1)]
    prev_cut = F.lag("cutoff", inner_windows).over(w)
    ok = prev_cut == F.date_sub(F.col("cutoff"), step_days * step * inner_windows)
    errs = F.array_sort(F.array_compact(F.array(*prev)))
    cols = []
    for lv in levels:
        q = lv / 100.0
        n = F.size(errs)
        pos = (n - 1) * F.lit(q)
        lo_i = F.floor(pos).cast("int")
        frac = pos - lo_i
        v_lo = F.element_at(errs, lo_i + 1)
        v_hi = F.element_at(errs, F.least(lo_i + 2, n))
        qv = F.when(ok & (n == inner_windows), v_lo + frac * (v_hi - v_lo))
        cols += [(F.col("y_pred") - qv).alias(f"lower_{lv}"), (F.col("y_pred") + qv).alias(f"upper_{lv}")]
    out = bt.select(ID, "cutoff", DS, "model", Y, "y_pred", *cols)
    return out.where(F.col("cutoff").isin(list(cutoffs)))
