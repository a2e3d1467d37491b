"""Per-series kernel features and the combined series profile.

Kernel features (STL strengths, spectral entropy and the extended feature set) run on many series
of equal length at once. All other features of the profile are expressions. Both take one pass
over series arrays.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.exprs import ratio, safe_corr
from panelcast.operators import features as FT
from panelcast.operators.arrays import map_series, series_arrays, spread_series
from panelcast.operators.kernels import (EXTENDED_FEATURES, extended_features_of, spectral_entropies,
                                         stl_strengths_of)

ID, DS, Y = "unique_id", "ds", "y"

KERNEL_COLUMNS = {
    "stl": [("trend_strength", "double"), ("seasonal_strength", "double")],
    "spectral": [("entropy", "double")],
    "extended": [(name, "double") for name in EXTENDED_FEATURES],
}


def kernel_features(panel: DataFrame, which=("stl",), period: int = 52) -> DataFrame:
    """One row per series of a panel, or of its series arrays, with the requested kernel feature groups."""
    which = list(which)
    cols = [c for w in which for c in KERNEL_COLUMNS[w]]

    def run(_, ys: np.ndarray) -> dict:
        found = {}
        if "stl" in which:
            found["trend_strength"], found["seasonal_strength"] = stl_strengths_of(ys, period)
        if "spectral" in which:
            found["entropy"] = spectral_entropies(ys)
        if "extended" in which:
            found |= extended_features_of(ys, period)
        return {c: found[c] for c, _ in cols}

    return map_series(series_arrays(panel), run, ", ".join(f"{c} {t}" for c, t in cols)).drop("last_ds")


def _between(values: str, share: float) -> Column:
    """The quantile of a sorted array, interpolated linearly; NULL if it is empty."""
    place = f"(size({values}) - 1) * {share}D"
    low, high = (f"get({values}, cast({f}({place}) as int))" for f in ("floor", "ceil"))
    return F.expr(f"{low} + ({place} - floor({place})) * ({high} - {low})")


def native_profile(series: DataFrame, period: int = 52, block: int = 13, few: int = 10) -> DataFrame:
    """All features of `profile` but the strengths, from one pass over series arrays.

    What a week needs of others (lags, its block, the quartiles) comes from the array itself, so the
    weeks go into a single aggregation, for which only the arrays are shuffled.
    """
    ys = spread_series(series).select(ID, F.transform("weeks", lambda w: w[Y]).alias("ys"))
    known = ys.select(ID, "ys", F.array_sort(F.filter("ys", lambda y: y > 0)).alias("sorted"))
    # a block's mean and population deviation stand at its last week
    last = f"(i + 1) % {block} = 0"
    part = f"slice(ys, i + 2 - {block}, {block})"
    mean = f"aggregate({part}, 0D, (a, b) -> a + b) / {block}"
    sd = f"sqrt(aggregate({part}, 0D, (a, b) -> a + pow(b - {mean}, 2)) / {block})"
    week = f"struct(y, i + 1 as t, get(ys, i - 1) as back1, get(ys, i - {period}) as back2, if({last}, {mean}, null) as bm, if({last}, {sd}, null) as bs)"
    # as a column of its own the transformed array would be built twice, first to see whether it is empty
    weeks = known.select(
        ID, "ys", F.size("ys").alias("n"), F.expr("aggregate(ys, 0D, (a, b) -> a + b) / size(ys)").alias("m"),
        _between("sorted", 0.25).alias("q1"), _between("sorted", 0.75).alias("q3"),
    ).select(ID, "n", "m", "q1", "q3", F.expr(f"inline(transform(ys, (y, i) -> {week}))"))
    y, m = F.col("y"), F.col("m")
    pos, place, fence = F.when(y > 0, y), F.when(y > 0, F.col("t")), 1.5 * (F.col("q3") - F.col("q1"))
    per = weeks.groupBy(ID).agg(
        F.first("n").alias("n"), F.first("m").alias("m"), F.stddev_pop(y).alias("sd"), F.sum((y - m) * (y - m)).alias("den"),
        F.sum((y - m) * (F.col("back1") - m)).alias("s1"), F.sum((y - m) * (F.col("back2") - m)).alias("s2"),
        F.count_if(y == 0).alias("zeros"), F.count(pos).alias("p"), F.min(place).alias("t1"), F.max(place).alias("tp"),
        F.var_pop(pos).alias("var"), F.skewness(pos).alias("skew"), F.kurtosis(pos).alias("kurt"),
        (ratio(F.stddev_pop(F.log1p(pos)), F.avg(F.log1p(pos))) < ratio(F.stddev_pop(pos), F.avg(pos))).alias("log"),
        F.count("bm").alias("k"), safe_corr("bm", "bs").alias("r"), F.stddev_pop("bm").alias("sm"), F.stddev_pop("bs").alias("ss"),
        F.count_if((y > 0) & ((y < F.col("q1") - fence) | (y > F.col("q3") + fence))).alias("out"))
    c = F.col
    cv, adi = F.when(c("m") > 0, c("sd") / c("m")), F.when(c("p") >= 2, (c("tp") - c("t1")) / (c("p") - 1)).otherwise(c("n").cast("double"))
    long, enough, moved = (c("n") >= period + few) & (c("den") > 0), c("p") >= few, (c("p") >= few) & (c("var") > 0)
    level = F.when(c("k") >= 4, F.when((c("sm") == 0) | (c("ss") == 0), 0.0).otherwise(c("r")))
    share = F.when(enough, c("out") / c("p")).otherwise(0.0)
    return per.select(
        ID, F.when(long, c("s1") / c("den")).alias("acf_lag1"), F.when(long, c("s2") / c("den")).alias("acf_lag52"),
        (c("zeros") / c("n")).alias("zero_pct"), cv.alias("cv"), (cv * cv).alias("cv2"), adi.alias("adi"), FT.demand_class(adi, cv * cv).alias("demand_class"),
        F.when(moved, c("skew")).alias("skewness"), F.when(moved, c("kurt")).alias("kurtosis"), F.when(enough, F.coalesce("log", F.lit(False))).alias("log_beneficial"),
        level.alias("level_var_corr"), F.when(c("k") >= 4, F.coalesce(level > 0.5, F.lit(False))).alias("is_heteroscedastic"),
        F.when(enough, c("out")).otherwise(0).cast("bigint").alias("n_outliers"), share.alias("outlier_pct"), (share > 0.02).alias("has_outliers"))


def profile(series: DataFrame, strengths: DataFrame) -> DataFrame:
    """The 17-feature profile of every series, from its array and `trend_strength` and `seasonal_strength`."""
    features = native_profile(series)
    return features.join(strengths.select(ID, "trend_strength", "seasonal_strength"), ID, "left").select(
        ID, "trend_strength", "seasonal_strength", *[c for c in features.columns if c != ID])
