"""Scoring and segmentation of series: ABC volume classes, structure and chaos
scores, forecastability, XYZ classes, archetypes and their cross-tabulation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.exprs import id_token
from panelcast.operators.quantiles import exact_quantiles
from panelcast.functions.selection import running_share

ID = "unique_id"
STRUCTURE_FEATURES = ("trend_strength", "seasonal_strength", "acf_lag1")
CHAOS_FEATURES = ("entropy", "adi", "lumpiness")
DEMAND_CLASSES = ("Smooth", "Erratic", "Intermittent", "Lumpy")
ARCHETYPES = {("low", "low"): "Stable", ("high", "low"): "Complex", ("high", "high"): "Messy",
              ("low", "high"): "Low Signal"}


def abc_class(totals: DataFrame, a: float = 0.80, b: float = 0.95, value: str = "total_volume") -> DataFrame:
    """ABC class by cumulative share of volume (descending, ties by id).

    A while the share of the series ranked before is below `a`, B while below
    `b`, else C; all C when the grand total is 0. The running total is range
    partitioned, so no single task orders every series.
    """
    rs = running_share(totals.select(ID, value), value, [ID])
    cls = (F.when(F.col("share_before").isNull(), F.lit("C"))
           .when(F.col("share_before") < a, F.lit("A"))
           .when(F.col("share_before") < b, F.lit("B")).otherwise(F.lit("C")))
    return rs.select(ID, F.col(value).cast("double").alias("total_volume"),
                     F.col("share_through").alias("cum_share"), cls.alias("abc_class"))


def series_volume(panel: DataFrame, trailing_weeks: int | None = None) -> DataFrame:
    """Total volume per series, optionally over each series' trailing weeks only."""
    p = panel
    if trailing_weeks:
        last = F.max("ds").over(Window.partitionBy(ID))
        p = p.where(F.col("ds") > F.date_sub(last, 7 * trailing_weeks))
    return p.groupBy(ID).agg(F.coalesce(F.sum("y"), F.lit(0.0)).alias("total_volume"))


def scalar_stats(df: DataFrame, cols, cap_q: dict | None = None) -> dict:
    """Table-wide min, max and optional exact percentile caps of a few columns, as driver scalars.

    Min and max come from one aggregation; each cap is an exact quantile
    ranked across the cluster, so no task holds a whole column.
    """
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    out = df.agg(*aggs).collect()[0].asDict() if aggs else {}
    for c in cols:
        if cap_q and c in cap_q:
            out[f"{c}__cap"] = exact_quantiles(df, [], c, {"cap": cap_q[c]}).collect()[0]["cap"]
    return out


def normalize_features(df: DataFrame, cols, capped=(), cap_quantile: float = 0.95) -> DataFrame:
    """Cap `capped` columns at their percentile, then min-max scale every column to [0, 1].

    NULLs stay NULL; a constant column scales to 0. Caps and bounds are
    scalars from one aggregation (two for capped columns, which need the
    bounds after capping).
    """
    cols = list(cols)
    capped = [c for c in capped if c in cols]
    caps = scalar_stats(df, capped, {c: cap_quantile for c in capped}) if capped else {}
    out = df
    for c in capped:
        cap = caps[f"{c}__cap"]
        if cap is not None:
            out = out.withColumn(c, F.when(F.col(c) > F.lit(cap), F.lit(cap)).otherwise(F.col(c)))
    stats = scalar_stats(out, cols)
    for c in cols:
        lo, hi = stats[f"{c}__min"], stats[f"{c}__max"]
        if lo is None:
            continue
        if hi == lo:
            out = out.withColumn(c, F.when(F.col(c).isNotNull(), F.lit(0.0)))
        else:
            out = out.withColumn(c, (F.col(c) - F.lit(lo)) / F.lit(hi - lo))
    return out


def _mean_skipping_nulls(cols) -> Column:
    arr = F.array_compact(F.array(*[F.col(c).cast("double") for c in cols]))
    return F.when(F.size(arr) > 0, F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr))


def structure_chaos_scores(features: DataFrame, structure=STRUCTURE_FEATURES, chaos=CHAOS_FEATURES,
                           cap_quantile: float = 0.95, weights: dict | None = None) -> DataFrame:
    """Structure = mean of scaled structure features; chaos = mean of scaled (p95-capped) chaos features.

    Missing parts are skipped. With `weights`, each score is a weighted mean instead.
    """
    scaled = normalize_features(features, list(structure) + list(chaos), capped=chaos, cap_quantile=cap_quantile)
    if weights:
        def wmean(cs):
            num = sum((F.coalesce(F.col(c) * F.lit(weights.get(c, 1.0)), F.lit(0.0)) for c in cs), F.lit(0.0))
            den = sum((F.when(F.col(c).isNotNull(), F.lit(weights.get(c, 1.0))).otherwise(0.0) for c in cs), F.lit(0.0))
            return F.when(den > 0, num / den)
        s, ch = wmean(structure), wmean(chaos)
    else:
        s, ch = _mean_skipping_nulls(structure), _mean_skipping_nulls(chaos)
    return scaled.select(ID, s.alias("structure_score"), ch.alias("chaos_score"))


def forecastability(scores: DataFrame, lengths: DataFrame | None = None, min_length: int = 104) -> DataFrame:
    """forecastability = (structure + 1 - chaos) / 2, with a short-history flag."""
    out = scores.withColumn("forecastability", (F.col("structure_score") + 1 - F.col("chaos_score")) / 2)
    if lengths is not None:
        out = out.join(lengths.select(ID, "series_length"), ID, "left").withColumn(
            "short_history", F.col("series_length") < min_length)
    return out


def xyz_class(structure: Column, chaos: Column) -> Column:
    """X if chaos < .5; else Y if structure >= .5; else Z."""
    return F.when(chaos < 0.5, F.lit("X")).when(structure >= 0.5, F.lit("Y")).when(
        structure.isNotNull() & chaos.isNotNull(), F.lit("Z"))


def archetype(structure: Column, chaos: Column, labels: dict | None = None) -> Column:
    """Quadrant of (structure, chaos) split at .5, named by `labels`."""
    labels = labels or ARCHETYPES
    s_hi, c_hi = structure >= 0.5, chaos >= 0.5
    expr = None
    for (s, c), name in labels.items():
        cond = (s_hi if s == "high" else ~s_hi) & (c_hi if c == "high" else ~c_hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def abc_xyz_matrix(scores: DataFrame) -> DataFrame:
    """Per ABC x XYZ cell, with margins: series count, volume, volume percent (1 decimal), mean scores."""
    cube = scores.cube("abc_class", "xyz_class").agg(
        F.count(F.lit(1)).alias("n_series"), F.sum("total_volume").alias("volume"),
        F.avg("structure_score").alias("mean_structure"), F.avg("chaos_score").alias("mean_chaos"),
        F.avg("forecastability").alias("mean_forecastability"),
        F.grouping_id().alias("_gid"))
    grand = F.max(F.when(F.col("_gid") == 3, F.col("volume"))).over(Window.partitionBy(F.lit(1)))
    # the cube holds at most (classes + 1) x (classes + 1) rows
    out = cube.withColumn("volume_pct", F.bround(F.lit(100.0) * F.try_divide(F.col("volume"), grand), 1))
    return out.select(
        F.when(F.col("_gid").bitwiseAND(2) == 2, F.lit("All")).otherwise(F.col("abc_class")).alias("abc_class"),
        F.when(F.col("_gid").bitwiseAND(1) == 1, F.lit("All")).otherwise(F.col("xyz_class")).alias("xyz_class"),
        "n_series", "volume", "volume_pct", "mean_structure", "mean_chaos", "mean_forecastability")


def class_distribution(classes: DataFrame, group_col: str = "cat_id") -> DataFrame:
    """Count and share of every demand class overall (group NULL) and per group; dominant class flagged."""
    df = classes if group_col in classes.columns else classes.withColumn(group_col, id_token(ID, 0))
    counts = df.groupingSets([[group_col, "demand_class"], ["demand_class"]], group_col, "demand_class").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid"))
    counts = counts.where(F.col("_gid").isin(0, 2)).select(
        F.when(F.col("_gid") == 2, F.lit(None)).otherwise(F.col(group_col)).cast("string").alias(group_col),
        "demand_class", "n")
    # one row per group with a column per class; absent classes count 0
    wide = counts.groupBy(group_col).pivot("demand_class", list(DEMAND_CLASSES)).agg(F.sum("n"))
    full = wide.select(group_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("demand_class"), F.lit(i).alias("_ord"),
                 F.coalesce(F.col(f"`{c}`"), F.lit(0)).alias("n_series")) for i, c in enumerate(DEMAND_CLASSES)])).alias("_c")
    ).select(group_col, "_c.demand_class", "_c._ord", "_c.n_series")
    w = Window.partitionBy(group_col)
    top = F.row_number().over(w.orderBy(F.col("n_series").desc(), F.col("_ord"))) == 1
    return full.withColumn("share", F.try_divide(F.col("n_series"), F.sum("n_series").over(w))) \
        .withColumn("is_dominant", top).select(group_col, "demand_class", F.col("n_series").cast("bigint"), "share", "is_dominant")


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram from min to max (maximum folded into the last bin), empty bins included."""
    st = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).collect()[0]
    lo, hi = st["lo"], st["hi"]
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n_series bigint")
    lo, hi = float(lo), float(hi)
    if hi == lo:
        n = df.where(F.col(col).isNotNull()).count()
        return spark.createDataFrame([(1, lo, hi, n)], "bin int, lo double, hi double, n_series bigint")
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = df.where(F.col(col).isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n_series"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return edges.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
        F.coalesce(F.col("n_series"), F.lit(0)).cast("bigint").alias("n_series"))


QUADRANTS = ("high trend, smooth", "high trend, intermittent", "low trend, smooth", "low trend, intermittent")


def misleading_features(features: DataFrame, top: int = 20, trend_high: float = 0.6, adi_trusted: float = 1.1,
                        adi_split: float = 1.32) -> DataFrame:
    """Series whose trend strength is not to be trusted because their demand is intermittent.

    Per series with both features: `score` = trend x ADI; `top_rank` is the
    rank (1 = largest score, ties by id) among the `top` highest scores, NULL
    below them; `trustworthy` marks trend > `trend_high` with ADI < `adi_trusted`;
    `quadrant` splits trend at `trend_high` and ADI at `adi_split`, and
    `quadrant_share` is that quadrant's share of all such series.
    """
    base = features.where(F.col("trend").isNotNull() & F.col("adi").isNotNull()).select(
        ID, F.col("trend").cast("double").alias("trend"), F.col("adi").cast("double").alias("adi"))
    base = base.withColumn("score", F.col("trend") * F.col("adi"))
    # a top-k report: the ordered limit keeps k rows per task before the final merge
    leaders = base.orderBy(F.col("score").desc(), F.col(ID)).limit(top).select(ID, "score")
    leaders = leaders.withColumn("top_rank", F.row_number().over(Window.orderBy(F.col("score").desc(), F.col(ID))))
    hi_trend = F.col("trend") > trend_high
    lumpy = F.col("adi") >= adi_split
    quadrant = (F.when(hi_trend & ~lumpy, F.lit(QUADRANTS[0])).when(hi_trend & lumpy, F.lit(QUADRANTS[1]))
                .when(~lumpy, F.lit(QUADRANTS[2])).otherwise(F.lit(QUADRANTS[3])))
    tagged = base.withColumn("quadrant", quadrant).withColumn(
        "trustworthy", hi_trend & (F.col("adi") < adi_trusted))
    # four quadrants at most, so the share table is broadcast by construction
    shares = tagged.groupBy("quadrant").agg(F.count(F.lit(1)).alias("_k"))
    shares = shares.select("quadrant", (F.col("_k") / F.sum("_k").over(Window.partitionBy(F.lit(1)))).alias("quadrant_share"))
    out = tagged.join(F.broadcast(leaders.select(ID, "top_rank")), ID, "left").join(F.broadcast(shares), "quadrant")
    return out.select(ID, "trend", "adi", "score", "top_rank", "trustworthy", "quadrant", "quadrant_share")


def _closest_within(high: DataFrame, low: DataFrame, structure_gap: float, adi_width: float, cv2_width: float) -> DataFrame:
    """The closest pair whose ADI and CV^2 differ by at most the given widths; no row if there is none."""
    def side(rows: DataFrame, tag: str) -> DataFrame:
        return rows.select(F.col(ID).alias(f"{tag}_id"), F.col("structure_score").alias(f"{tag}_s"),
                           F.col("adi").alias(f"{tag}_adi"), F.col("cv2").alias(f"{tag}_cv2"),
                           F.floor(F.col("adi") / adi_width).alias("_a"), F.floor(F.col("cv2") / cv2_width).alias("_c"))

    # each low series also stands in the eight buckets around its own, so the join is an equi-join
    near = F.array(*[F.struct(F.lit(i).alias("a"), F.lit(j).alias("c")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    spread = side(low, "low").withColumn("_d", F.explode(near)).withColumns(
        {"_a": F.col("_a") + F.col("_d.a"), "_c": F.col("_c") + F.col("_d.c")})
    pairs = side(high, "high").join(spread, ["_a", "_c"]).select(
        "high_id", "low_id", (F.col("high_s") - F.col("low_s")).alias("structure_gap"),
        F.abs(F.col("high_adi") - F.col("low_adi")).alias("adi_diff"),
        F.abs(F.col("high_cv2") - F.col("low_cv2")).alias("cv2_diff"))
    pairs = pairs.where((F.col("structure_gap") >= structure_gap) & (F.col("adi_diff") <= adi_width)
                        & (F.col("cv2_diff") <= cv2_width) & (F.col("high_id") != F.col("low_id")))
    return pairs.withColumn("score", F.col("adi_diff") + F.col("cv2_diff")).orderBy("score", "high_id", "low_id").limit(1)


def closest_contrast(high: DataFrame, low: DataFrame, structure_gap: float = 0.25, adi_tolerance: float = 0.3,
                     cv2_tolerance: float = 0.3) -> DataFrame:
    """The pair of a `high` and a `low` series with the smallest |dADI| + |dCV^2| (ties by ids).

    Structure scores must differ by `structure_gap` at least, ADI and CV^2 by their tolerances at
    most. The search starts with buckets so small that a series meets few others, and doubles their
    width until it finds a pair that no pair outside the width can beat, so the pairs looked at
    grow with the number of series and not with its square.
    """
    s = F.col("structure_score")
    top, bottom = high.agg(F.max(s)).first()[0], low.agg(F.min(s)).first()[0]
    if top is not None and bottom is not None:
        # series without any partner at the wanted gap
        high, low = high.where(s >= F.lit(bottom + structure_gap - 1e-9)), low.where(s <= F.lit(top - structure_gap + 1e-9))
    halvings = math.ceil(math.log2(max(high.count(), low.count(), 1)) / 2)
    for k in range(halvings, 0, -1):
        adi_width, cv2_width = adi_tolerance / 2**k, cv2_tolerance / 2**k
        best = _closest_within(high, low, structure_gap, adi_width, cv2_width).checkpoint()
        found = best.first()
        if found and found["score"] <= min(adi_width, cv2_width):
            return best
    return _closest_within(high, low, structure_gap, adi_tolerance, cv2_tolerance)
