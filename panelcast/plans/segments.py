"""Scoring and segmentation jobs: ABC, structure and chaos scores, XYZ, archetypes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.exprs import id_token
from panelcast.operators import segments as SG
from panelcast.operators.quantiles import exact_quantiles
from panelcast.plans import prepare
from panelcast.sources.stage import StageStore

ID = "unique_id"


def abc_class(spark: SparkSession, root: str, trailing_weeks: int | None = None) -> DataFrame:
    """ABC volume class of each series by cumulative share of total volume."""
    from panelcast.plans.features import filled_weekly
    totals = SG.series_volume(filled_weekly(spark, root), trailing_weeks)
    return SG.abc_class(totals)


def abc_tiers(spark: SparkSession, root: str) -> DataFrame:
    return abc_class(spark, root).select(ID, "abc_class")


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Demand-class counts and shares overall and per category, with the dominant class."""
    from panelcast.plans.features import intermittency
    return SG.class_distribution(intermittency(spark, root).select(ID, "demand_class"), "cat_id")


def score_portfolio(spark: SparkSession, root: str, mode: str = "keep") -> DataFrame:
    """Score table: structure, chaos, forecastability, volume, demand class, ABC, XYZ and archetype.

    Written as a stage table, since every scoring report starts from it.
    """
    store = StageStore(spark)
    name = prepare._stage_name("score_portfolio", root)
    if mode == "keep" and store.exists(name):
        return store.read(name)
    from panelcast.plans.features import diagnostics_table as diagnostics
    diag = diagnostics(spark, root)
    sc = SG.structure_chaos_scores(diag.select(ID, "trend", "seasonal_strength", "x_acf1", "entropy", "adi", "lumpiness"),
                                   structure=("trend", "seasonal_strength", "x_acf1"),
                                   chaos=("entropy", "adi", "lumpiness"))
    fc = SG.forecastability(sc, diag.select(ID, "series_length"))
    abc = abc_class(spark, root)
    out = fc.join(abc, ID, "left").join(diag.select(ID, "demand_class"), ID, "left")
    s, c = F.col("structure_score"), F.col("chaos_score")
    out = out.select(
        ID, "structure_score", "chaos_score", "forecastability", "short_history", "series_length",
        "total_volume", F.col("demand_class").alias("sb_quadrant"), "abc_class",
        SG.xyz_class(s, c).alias("xyz_class"), SG.archetype(s, c).alias("archetype"))
    out = out.withColumn("abc_xyz", F.concat(F.col("abc_class"), F.col("xyz_class")))
    return store.write(out, name, mode="overwrite")


def structure_chaos_scores(spark: SparkSession, root: str) -> DataFrame:
    """Structure and chaos score per series from scaled features."""
    return score_portfolio(spark, root).select(ID, "structure_score", "chaos_score")


def forecastability(spark: SparkSession, root: str) -> DataFrame:
    """Forecastability with its short-history flag.

    Structure counts how much past weeks tell about later ones (mutual information), chaos how
    irregular the order of ups and downs is (permutation entropy); both also see non-linear patterns.
    """
    from panelcast.plans import features as FE
    diag = FE.diagnostics_table(spark, root).select(ID, "trend", "seasonal_strength", "adi", "lumpiness", "series_length")
    table = diag.join(FE.lag_mutual_information(spark, root), ID, "left").join(FE.permutation_entropy(spark, root), ID, "left")
    scores = SG.structure_chaos_scores(table, structure=("trend", "seasonal_strength", "mi_top5"),
                                       chaos=("permutation_entropy", "adi", "lumpiness"))
    return SG.forecastability(scores, diag).select(ID, "structure_score", "chaos_score", "forecastability",
                                                   "series_length", "short_history")


def xyz_and_archetypes(spark: SparkSession, root: str) -> DataFrame:
    """XYZ class and structure-chaos archetype per series."""
    return score_portfolio(spark, root).select(ID, "structure_score", "chaos_score", "xyz_class", "archetype")


def abc_xyz_matrix(spark: SparkSession, root: str) -> DataFrame:
    """ABC x XYZ cells with margins."""
    return SG.abc_xyz_matrix(score_portfolio(spark, root))


def segment_exemplars(spark: SparkSession, root: str, k: int = 20, selection: str = "volume",
                      seed: int = 42) -> DataFrame:
    """Top k series per ABC-XYZ segment by volume, at random, or nearest the quadrant centre."""
    from pyspark.sql import Window
    sc = score_portfolio(spark, root)
    if selection == "volume":
        order = [F.col("total_volume").desc(), F.col(ID)]
    elif selection == "random":
        order = [F.xxhash64(F.lit(seed), F.col(ID)), F.col(ID)]
    else:
        cs = F.when(F.col("structure_score") >= 0.5, 0.75).otherwise(0.25)
        cc = F.when(F.col("chaos_score") >= 0.5, 0.75).otherwise(0.25)
        dist = F.pow(F.col("structure_score") - cs, 2) + F.pow(F.col("chaos_score") - cc, 2)
        order = [dist.asc_nulls_last(), F.col(ID)]
    w = Window.partitionBy("abc_xyz").orderBy(*order)
    # row_number <= k keeps the per-segment top k; Spark plans it as a per-partition top-k (window group limit)
    ranked = sc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("abc_xyz", "rank", ID, "total_volume", "structure_score", "chaos_score", "archetype")


def contrasting_pair(spark: SparkSession, root: str, quadrant: str = "Erratic") -> DataFrame:
    """Two series of one demand class with similar ADI and CV^2 but very different structure.

    A series of the class's upper third by structure score is paired with one of the lower third.
    """
    from panelcast.plans.features import diagnostics_table as diagnostics
    sc = score_portfolio(spark, root).select(ID, "structure_score", "sb_quadrant")
    d = diagnostics(spark, root).select(ID, "adi", "cv2")
    pool = sc.join(d, ID).where((F.col("sb_quadrant") == quadrant) & F.col("structure_score").isNotNull()
                                & F.col("adi").isNotNull() & F.col("cv2").isNotNull()).checkpoint()
    q = exact_quantiles(pool, [], "structure_score", {"hi": 0.67, "lo": 0.33}).collect()[0]
    return SG.closest_contrast(pool.where(F.col("structure_score") >= F.lit(q["hi"])),
                               pool.where(F.col("structure_score") <= F.lit(q["lo"])))


def misleading_features(spark: SparkSession, root: str) -> DataFrame:
    """Trend x ADI per series with the 20 highest flagged, the trustworthy set and trend / ADI quadrant shares."""
    from panelcast.plans.features import diagnostics_table as diagnostics
    return SG.misleading_features(diagnostics(spark, root).select(ID, "trend", "adi"))


def score_class_counts(spark: SparkSession, root: str) -> DataFrame:
    return score_portfolio(spark, root).withColumn("cat_id", id_token(ID, 0))
