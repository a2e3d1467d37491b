"""Feature jobs over the gap-filled weekly panel.

The input of every job is the prepared weekly series (first week to the
panel's last week, missing weeks as 0). It is read from a committed stage of
series arrays, which holds exactly the target values of the prepared panel
without its dimension columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.exprs import id_token
from panelcast.operators import arrays as AR
from panelcast.operators import features as FT
from panelcast.operators import profile as PR
from panelcast.operators import segments as SG
from panelcast.operators.quantiles import exact_quantiles, join_on_keys
from panelcast.plans import prepare
from panelcast.sources.stage import StageStore

ID = "unique_id"


def series_arrays(spark: SparkSession, root: str) -> DataFrame:
    """The gap-filled weekly series as one row each, as a stage table."""
    return prepare.filled_series(spark, root, "series")


def filled_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly series from each series' first week to the panel's last week, gaps as 0."""
    return AR.series_rows(series_arrays(spark, root))


def autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    """Lag-1 and lag-52 autocorrelation of each weekly series."""
    return FT.autocorrelation(series_arrays(spark, root), lags=(1, 52))


def intermittency(spark: SparkSession, root: str) -> DataFrame:
    """Zero share, CV, CV^2, ADI and demand class of each weekly series."""
    return FT.intermittency(series_arrays(spark, root))


def distribution_shape(spark: SparkSession, root: str) -> DataFrame:
    """Skewness, excess kurtosis and log benefit over positive values."""
    return FT.distribution_shape(filled_weekly(spark, root))


def level_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Level-spread correlation across 13-week blocks and the heteroscedasticity flag."""
    return FT.level_volatility(series_arrays(spark, root))


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Positive values outside the 1.5 IQR fences."""
    return FT.iqr_outliers(filled_weekly(spark, root))


def series_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Length, moments and quantiles of each weekly series."""
    return FT.series_statistics(filled_weekly(spark, root))


def lumpiness(spark: SparkSession, root: str) -> DataFrame:
    """Variance of 52-week block variances and of block means."""
    return FT.lumpiness(series_arrays(spark, root), 52)


def permutation_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Normalised order-3 permutation entropy."""
    return FT.permutation_entropy(series_arrays(spark, root))


def series_kernel_features(spark: SparkSession, root: str, mode: str = "keep") -> DataFrame:
    """STL strengths and spectral entropy per series, as one stage table.

    One grouped pass computes both; every job that needs one of them
    reads the committed stage.
    """
    store = StageStore(spark)
    name = prepare._stage_name("series_kernel_features", root)
    if mode == "keep" and store.exists(name):
        return store.read(name)
    return store.write(PR.kernel_features(series_arrays(spark, root), ("stl", "spectral")), name, mode="overwrite")


def lag_mutual_information(spark: SparkSession, root: str) -> DataFrame:
    """Sum of the five largest lagged mutual informations (lags 1 to 52)."""
    return AR.lag_mutual_information(series_arrays(spark, root))


def spectral_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Normalised spectral entropy of each centred series."""
    return series_kernel_features(spark, root).select(ID, "entropy")


def stl_strength(spark: SparkSession, root: str) -> DataFrame:
    """Trend and seasonal strength from a robust STL with period 52."""
    return series_kernel_features(spark, root).select(ID, "trend_strength", "seasonal_strength")


def extended_features(spark: SparkSession, root: str) -> DataFrame:
    """About 43 time-series features per series."""
    return PR.kernel_features(series_arrays(spark, root), ("extended",))


def profile_series(spark: SparkSession, root: str) -> DataFrame:
    """The 17-feature profile of every weekly series."""
    return PR.profile(series_arrays(spark, root), stl_strength(spark, root))


def profile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio shares of notable traits in the profile."""
    return FT.profile_flags_summary(profile_series(spark, root))


def strength_bands(spark: SparkSession, root: str) -> DataFrame:
    """Weak / moderate / strong / unknown label of each decomposition strength."""
    st = stl_strength(spark, root)
    return st.select(ID, "trend_strength", FT.strength_band(F.col("trend_strength")).alias("trend_band"),
                     "seasonal_strength", FT.strength_band(F.col("seasonal_strength")).alias("seasonal_band"))


def diagnostics_table(spark: SparkSession, root: str, mode: str = "keep") -> DataFrame:
    """Chosen features with ADI, CV^2 and hierarchy per series: the input of scoring.

    Written as a stage table, since scores, score checks and pair searches all start from it.
    """
    store = StageStore(spark)
    name = prepare._stage_name("diagnostics_table", root)
    if mode == "keep" and store.exists(name):
        return store.read(name)
    p = series_arrays(spark, root)
    kern = series_kernel_features(spark, root)
    inter = FT.intermittency(p).select(ID, "adi", "cv2", "demand_class")
    acf = FT.autocorrelation(p, lags=(1,), min_extra=0).withColumnRenamed("acf_lag1", "x_acf1")
    pe = FT.permutation_entropy(p)
    lump = FT.lumpiness(p).select(ID, "lumpiness")
    length = p.select(ID, F.size("weeks").cast("bigint").alias("series_length"))
    out = length
    for t in (kern, lag_mutual_information(spark, root), inter, acf, pe, lump):
        out = out.join(t, ID, "left")
    from panelcast.operators.clean import parse_hierarchy
    hier = parse_hierarchy(p.select(ID))
    table = out.join(hier, ID, "left").select(
        ID, "item_id", "dept_id", "cat_id", "store_id", "state_id", "series_length",
        F.col("trend_strength").alias("trend"), "seasonal_strength", "x_acf1", "mi_top5", "entropy",
        "permutation_entropy", "adi", "lumpiness", "cv2", "demand_class")
    return store.write(table, name, mode="overwrite")


def features_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of native features per category."""
    p = series_arrays(spark, root)
    feats = FT.intermittency(p).select(ID, "zero_pct", "cv2", "adi").join(FT.permutation_entropy(p), ID, "left")
    names = ["zero_pct", "cv2", "adi", "permutation_entropy"]
    long = feats.select(id_token(ID, 0).alias("cat_id"),
                        F.stack(F.lit(len(names)), *[x for n in names for x in (F.lit(n), F.col(n).cast("double"))]
                                ).alias("feature", "v")).checkpoint(eager=True)
    keys = ["cat_id", "feature"]
    stats = long.groupBy(*keys).agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    qs = exact_quantiles(long, keys, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    return join_on_keys(stats, qs, keys).select(*keys, "count", "mean", "sd", "min", "q1", "median", "q3", "max")


def normalize_features(spark: SparkSession, root: str) -> DataFrame:
    """Permutation entropy, ADI and lumpiness capped at p95 and scaled to [0, 1]."""
    p = series_arrays(spark, root)
    feats = FT.permutation_entropy(p).join(FT.intermittency(p).select(ID, "adi"), ID, "full") \
        .join(FT.lumpiness(p).select(ID, "lumpiness"), ID, "full")
    cols = ["permutation_entropy", "adi", "lumpiness"]
    return SG.normalize_features(feats.select(ID, *cols), cols, capped=cols, cap_quantile=0.95)


def series_length_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Fifty-bin histogram of weekly series lengths (rows per series of the weekly panel)."""
    lengths = prepare.weekly(spark, root).groupBy(ID).agg(F.count(F.lit(1)).alias("n"))
    return SG.histogram(lengths, "n", bins)
