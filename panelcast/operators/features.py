"""Per-series features of a gap-free weekly panel, as Spark aggregates.

All features here are window or group-by expressions partitioned by series,
so the panel is shuffled by series once per feature family and each task sees
whole series. A series is bounded by the length of the calendar, never by
the data volume. Features that need the order of weeks also take series arrays,
which are not sorted again: each task sums its series and shuffles the sums.

Positions (`_pos`, 1-based) follow the date order of each series.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.exprs import ratio, safe_corr

ID, DS, Y = "unique_id", "ds", "y"
SB_ADI, SB_CV2 = 1.32, 0.49


def _w():
    return Window.partitionBy(ID).orderBy(DS)


def with_positions(panel: DataFrame, back: tuple[int, ...] = ()) -> DataFrame:
    """Series rows with their 1-based position, the series length and mean, and as `_y<k>` the value k rows
    before for every k of `back` (after, if negative). `panel` may also be series arrays."""
    if "weeks" in panel.columns:
        near = [f"get(ys, i - {k}) as `_y{k}`" for k in back]
        week = ", ".join(["w.ds as ds", "w.y as y", "i + 1 as _pos", *near])
        known = panel.select(ID, "weeks", F.transform("weeks", lambda w: w[Y]).alias("ys"))
        mean = "try_divide(aggregate(array_compact(ys), 0D, (a, y) -> a + y), size(array_compact(ys)))"
        # what holds for a whole series comes first; beside `inline` it would be found anew for every week
        known = known.select("*", F.size("weeks").alias("_n"), F.expr(mean).alias("_mean"))
        return known.select(ID, "_n", "_mean", F.expr(f"inline(transform(weeks, (w, i) -> struct({week})))"))
    whole = Window.partitionBy(ID)
    return panel.select(ID, DS, Y, *[F.lag(Y, k).over(_w()).alias(f"_y{k}") for k in back]).withColumn(
        "_pos", F.row_number().over(_w())).withColumn("_n", F.count(F.lit(1)).over(whole)).withColumn("_mean", F.avg(Y).over(whole))


def demand_class(adi: Column, cv2: Column) -> Column:
    """Syntetos-Boylan class: ADI splits at 1.32, CV^2 at 0.49; a NULL CV^2 counts as high."""
    low_cv = F.coalesce(cv2 < SB_CV2, F.lit(False))
    return (F.when(adi < SB_ADI, F.when(low_cv, F.lit("Smooth")).otherwise(F.lit("Erratic")))
            .otherwise(F.when(low_cv, F.lit("Intermittent")).otherwise(F.lit("Lumpy"))))


def autocorrelation(panel: DataFrame, lags=(1, 52), min_extra: int = 10) -> DataFrame:
    """r(k) = sum_{t>k}(y_t - m)(y_{t-k} - m) / sum_t (y_t - m)^2 at each lag.

    NULL when the series has fewer than max(lags) + min_extra values or is constant.
    """
    p = with_positions(panel, tuple(lags))
    d = F.col(Y) - F.col("_mean")
    cols = [F.col(ID), (d * d).alias("_d2")] + [(d * (F.col(f"_y{k}") - F.col("_mean"))).alias(f"_c{k}") for k in lags]
    t = p.select(*cols, "_n")
    need = max(lags) + min_extra
    per = t.groupBy(ID).agg(F.sum("_d2").alias("_den"), F.first("_n").alias("_n"),
                            *[F.sum(f"_c{k}").alias(f"_s{k}") for k in lags])
    ok = (F.col("_n") >= need) & (F.col("_den") > 0)
    return per.select(ID, *[F.when(ok, F.col(f"_s{k}") / F.col("_den")).alias(f"acf_lag{k}") for k in lags])


def intermittency(panel: DataFrame) -> DataFrame:
    """Zero share, CV (population sd / mean over all values), CV^2, ADI and demand class."""
    p = with_positions(panel)
    pos_pos = F.when(F.col(Y) > 0, F.col("_pos"))
    per = p.groupBy(ID).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(Y) == 0).alias("_z"),
        F.avg(Y).alias("_m"),
        F.stddev_pop(Y).alias("_sd"),
        F.min(pos_pos).alias("_i1"), F.max(pos_pos).alias("_ip"), F.count(pos_pos).alias("_p"),
    )
    cv = F.when(F.col("_m") > 0, F.col("_sd") / F.col("_m"))
    adi = F.when(F.col("_p") >= 2, (F.col("_ip") - F.col("_i1")) / (F.col("_p") - 1)).otherwise(
        F.col("_n").cast("double"))
    out = per.select(ID, (F.col("_z") / F.col("_n")).alias("zero_pct"), cv.alias("cv"), adi.alias("adi"))
    out = out.withColumn("cv2", F.col("cv") * F.col("cv"))
    return out.select(ID, "zero_pct", "cv", "cv2", "adi", demand_class(F.col("adi"), F.col("cv2")).alias("demand_class"))


def distribution_shape(panel: DataFrame, min_positive: int = 10) -> DataFrame:
    """Population skewness and excess kurtosis of positive values, and whether log1p lowers the CV."""
    pos = F.when(F.col(Y) > 0, F.col(Y))
    lg = F.log1p(pos)
    per = panel.groupBy(ID).agg(
        F.count(pos).alias("_p"), F.var_pop(pos).alias("_m2"), F.skewness(pos).alias("_g1"),
        F.kurtosis(pos).alias("_g2"),
        ratio(F.stddev_pop(lg), F.avg(lg)).alias("_cvl"), ratio(F.stddev_pop(pos), F.avg(pos)).alias("_cvy"),
    )
    enough = F.col("_p") >= min_positive
    moments = enough & (F.col("_m2") > 0)
    return per.select(
        ID,
        F.when(moments, F.col("_g1")).alias("skewness"),
        F.when(moments, F.col("_g2")).alias("kurtosis"),
        F.when(enough, F.coalesce(F.col("_cvl") < F.col("_cvy"), F.lit(False))).alias("log_beneficial"),
    )


def _blocks(panel: DataFrame, size: int) -> DataFrame:
    """Complete, non-overlapping blocks of `size` rows from each series' start (tail dropped)."""
    p = with_positions(panel)
    b = p.withColumn("_blk", F.floor((F.col("_pos") - 1) / size)).where(
        F.col("_blk") < F.floor(F.col("_n") / size))
    return b


def level_volatility(panel: DataFrame, block: int = 13, min_blocks: int = 4, threshold: float = 0.5) -> DataFrame:
    """Correlation of block means and population sds; heteroscedastic when above the threshold."""
    b = _blocks(panel, block).groupBy(ID, "_blk").agg(F.avg(Y).alias("_bm"), F.stddev_pop(Y).alias("_bs"))
    per = b.groupBy(ID).agg(
        F.count(F.lit(1)).alias("_k"), safe_corr("_bm", "_bs").alias("_r"),
        F.stddev_pop("_bm").alias("_sm"), F.stddev_pop("_bs").alias("_ss"))
    ids = panel.select(ID).distinct()
    per = ids.join(per, ID, "left")
    const = (F.col("_sm") == 0) | (F.col("_ss") == 0)
    enough = F.coalesce(F.col("_k"), F.lit(0)) >= min_blocks
    corr = F.when(~enough, F.lit(None).cast("double")).when(const, F.lit(0.0)).otherwise(F.col("_r"))
    return per.select(ID, corr.alias("level_var_corr"),
                      F.when(enough, F.coalesce(corr > threshold, F.lit(False))).alias("is_heteroscedastic"))


def iqr_outliers(panel: DataFrame, threshold: float = 0.02, min_positive: int = 10) -> DataFrame:
    """Positive values outside the 1.5 x IQR fences: count, share and flag."""
    pos = panel.where(F.col(Y) > 0)
    q = pos.groupBy(ID).agg(F.percentile(Y, 0.25).alias("_q1"), F.percentile(Y, 0.75).alias("_q3"),
                            F.count(F.lit(1)).alias("_p"))
    j = pos.join(q, ID)
    iqr = F.col("_q3") - F.col("_q1")
    out_flag = (F.col(Y) < F.col("_q1") - 1.5 * iqr) | (F.col(Y) > F.col("_q3") + 1.5 * iqr)
    per = j.groupBy(ID).agg(F.count_if(out_flag).alias("_o"), F.first("_p").alias("_p"))
    ids = panel.select(ID).distinct()
    per = ids.join(per, ID, "left")
    enough = F.coalesce(F.col("_p"), F.lit(0)) >= min_positive
    n_out = F.when(enough, F.col("_o")).otherwise(F.lit(0)).cast("bigint")
    pct = F.when(enough, F.col("_o") / F.col("_p")).otherwise(F.lit(0.0))
    return per.select(ID, n_out.alias("n_outliers"), pct.alias("outlier_pct"), (pct > threshold).alias("has_outliers"))


def series_statistics(panel: DataFrame) -> DataFrame:
    """Length, total, mean, sample variance, min, max, median, p90 and CV^2 (sample sd)."""
    per = panel.groupBy(ID).agg(
        F.count(F.lit(1)).alias("series_length"), F.sum(Y).alias("total"), F.avg(Y).alias("mean"),
        F.var_samp(Y).alias("var"), F.min(Y).alias("min"), F.max(Y).alias("max"),
        F.percentile(Y, 0.5).alias("p50"), F.percentile(Y, 0.9).alias("p90"), F.stddev_samp(Y).alias("_sd"))
    cv2 = F.when((F.col("mean") != 0) & (F.col("series_length") >= 2), F.pow(F.col("_sd") / F.col("mean"), 2))
    return per.select(ID, "series_length", "total", "mean", "var", "min", "max", "p50", "p90", cv2.alias("cv2"))


def lumpiness(panel: DataFrame, block: int = 52) -> DataFrame:
    """Sample variance of block sample variances (lumpiness) and of block means (stability)."""
    b = _blocks(panel, block).groupBy(ID, "_blk").agg(F.var_samp(Y).alias("_bv"), F.avg(Y).alias("_bm"))
    per = b.groupBy(ID).agg(F.count(F.lit(1)).alias("_k"), F.var_samp("_bv").alias("_l"), F.var_samp("_bm").alias("_s"))
    ids = panel.select(ID).distinct()
    per = ids.join(per, ID, "left")
    two = F.coalesce(F.col("_k"), F.lit(0)) >= 2
    return per.select(ID, F.when(two, F.col("_l")).otherwise(F.lit(0.0)).alias("lumpiness"),
                      F.when(two, F.col("_s")).otherwise(F.lit(0.0)).alias("stability"))


def permutation_entropy(panel: DataFrame) -> DataFrame:
    """Normalised Shannon entropy of order-3 ordinal patterns (stable sort, ties by position)."""
    t = with_positions(panel, (-1, -2))
    A, B, C = F.col(Y), F.col("_y-1"), F.col("_y-2")
    # rank of each position after a stable sort
    ra = (B < A).cast("int") + (C < A).cast("int")
    rb = (A <= B).cast("int") + (C < B).cast("int")
    rc = (A <= C).cast("int") + (B <= C).cast("int")
    pat = t.select(ID, F.when(B.isNotNull() & C.isNotNull(), ra * 9 + rb * 3 + rc).alias("_p"))
    orders = [a * 9 + b * 3 + c for a, b, c in itertools.permutations(range(3))]
    counts = pat.groupBy(ID).agg(F.count("_p").alias("_n"), *[F.count_if(F.col("_p") == k).alias(f"_c{k}") for k in orders])
    shares = [F.try_divide(F.col(f"_c{k}"), F.col("_n")) for k in orders]
    return counts.select(ID, (-sum((F.when(p > 0, p * F.log(p)).when(p == 0, 0.0) for p in shares), F.lit(0.0)) / math.log(6)).alias("permutation_entropy"))


def profile_flags_summary(profile: DataFrame) -> DataFrame:
    """Portfolio shares of notable traits in a profile table, long form (trait, share, n)."""
    n = F.count(F.lit(1))

    def share(cond):
        return F.avg(F.coalesce(cond, F.lit(False)).cast("double"))

    agg = profile.agg(
        share(F.col("trend_strength") > 0.6).alias("strong_trend"),
        share(F.col("seasonal_strength") > 0.6).alias("strong_seasonality"),
        share(F.abs("acf_lag1") > 0.3).alias("autocorrelated_lag1"),
        share(F.abs("acf_lag52") > 0.2).alias("autocorrelated_lag52"),
        share(F.col("demand_class") == "Lumpy").alias("lumpy"),
        share(F.col("skewness") > 1).alias("right_skewed"),
        F.avg(F.col("is_heteroscedastic").cast("double")).alias("heteroscedastic"),
        share(F.col("has_outliers")).alias("has_outliers"),
        n.alias("n_series"),
    )
    traits = ["strong_trend", "strong_seasonality", "autocorrelated_lag1", "autocorrelated_lag52", "lumpy",
              "right_skewed", "heteroscedastic", "has_outliers"]
    return agg.select(F.stack(F.lit(len(traits)), *[x for t in traits for x in (F.lit(t), F.col(t))]).alias("trait", "share"),
                      "n_series")


def strength_band(x: Column) -> Column:
    """Label a strength: unknown if NULL, weak below .3, moderate below .6, else strong."""
    return (F.when(x.isNull(), F.lit("unknown")).when(x < 0.3, F.lit("weak"))
            .when(x < 0.6, F.lit("moderate")).otherwise(F.lit("strong")))
