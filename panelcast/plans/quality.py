"""Data-quality jobs and stage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.exprs import bround_to, safe_corr, sample_skew
from panelcast.operators import quality as Q
from panelcast.operators.evaluate import best_model_per_class
from panelcast.operators.timeline import date_extremes as _extremes
from panelcast.operators.quantiles import exact_quantiles
from panelcast.plans import prepare
from panelcast.plans.forecasting import backtest_native
from panelcast.sources.tables import read_table

ID, DS, Y = "unique_id", "ds", "y"


def _raw(spark, root):
    return read_table(spark, root, "demand_daily", prepare.PANEL_COLS)


def _prepared(spark, root):
    return prepare.prepared(spark, root, mode="keep")


def null_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column, orphans, duplicate rows and the zero-or-missing share of the raw panel."""
    return Q.null_audit(_raw(spark, root))


def date_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Five earliest and latest distinct dates with the span in weeks."""
    return _extremes(read_table(spark, root, "demand_daily", ["ds"]))


def check_target(spark: SparkSession, root: str) -> DataFrame:
    """First-contact date and target checks on the raw panel."""
    return Q.check_target(_raw(spark, root))


def check_target_prepared(spark: SparkSession, root: str) -> DataFrame:
    """Prepared-stage target checks."""
    return Q.check_target_prepared(_prepared(spark, root).select(ID, DS, Y))


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key checks on the raw panel."""
    return Q.check_keys(read_table(spark, root, "demand_daily", [ID, DS]))


def check_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Prepared-stage timeline checks (weekly step)."""
    return Q.check_timeline(_prepared(spark, root).select(ID, DS, Y), 7)


def check_structure(spark: SparkSession, root: str) -> DataFrame:
    """Structure summary of the raw panel and the hierarchy table."""
    return Q.check_structure(read_table(spark, root, "demand_daily", [ID, DS]), read_table(spark, root, "series_attrs"))


def check_panel(spark: SparkSession, root: str) -> DataFrame:
    """Stored-order and date-coverage checks on the raw daily panel.

    Stored order is the order of the Parquet files by path, and of the rows
    inside each file.
    """
    return _stored_order(read_table(spark, root, "demand_daily"), step_days=1)


def _stored_order(table: DataFrame, step_days: int) -> DataFrame:
    stored = F.struct("_metadata.file_path", "_metadata.row_index").alias("_order")
    return Q.check_panel(table.select(ID, DS, stored), "_order", step_days)


def check_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar checks."""
    return Q.check_calendar(read_table(spark, root, "calendar_days"))


def check_calendar_join(spark: SparkSession, root: str) -> DataFrame:
    """Calendar coverage of the prepared panel, overall and on its last eight weeks."""
    return Q.check_calendar_join(_prepared(spark, root), indicators=("snap_CA",))


def check_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Forecast readiness of the prepared panel."""
    return Q.check_readiness(_prepared(spark, root).select(ID, DS, Y), 7)


def panel_flags(spark: SparkSession, root: str) -> DataFrame:
    """Flags of the raw panel that are true."""
    return Q.panel_flags(read_table(spark, root, "demand_daily", [ID, DS, Y]))


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the raw daily panel."""
    s = Q.snapshot(_raw(spark, root))
    return spark.createDataFrame([tuple(s[k] for k in ("n_rows", "n_columns", "n_series", "min_ds", "max_ds", "n_weeks",
                                                       "step_days", "zero_pct", "missing_y", "duplicate_keys"))],
                                 Q.SNAPSHOT_SCHEMA)


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Row change, missing targets and frequency change from the raw daily panel to the weekly panel."""
    before = Q.snapshot(_raw(spark, root))
    after = Q.snapshot(prepare.weekly(spark, root))
    b, a = before["n_rows"], after["n_rows"]
    pct = 0.0 if not b else float(round(100.0 * (a - b) / b))
    return spark.createDataFrame(
        [(b, a, pct, after["missing_y"], before["step_days"] != after["step_days"])],
        "rows_before bigint, rows_after bigint, rows_change_pct double, missing_after bigint, frequency_changed boolean")


def raw_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """First-contact suites on the raw daily panel and calendar; failures are blocking."""
    raw = _raw(spark, root)
    return Q.report({
        "target": Q.check_target(raw),
        "keys": Q.check_keys(raw),
        "structure": Q.check_structure(raw, read_table(spark, root, "series_attrs")),
        "calendar": Q.check_calendar(read_table(spark, root, "calendar_days")),
        "flags": Q.panel_flags(raw),
    })


def prepared_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Prepared-stage suites on the prepared weekly panel; failures are blocking."""
    p = _prepared(spark, root)
    core = p.select(ID, DS, Y)
    return Q.report({
        "target": Q.check_target_prepared(core),
        "timeline": Q.check_timeline(core, 7),
        "panel": _stored_order(p, step_days=7),
        "calendar_join": Q.check_calendar_join(p, indicators=("snap_CA",)),
        "readiness": Q.check_readiness(core, 7),
        "flags": Q.panel_flags(core),
    })


# ---------------------------------------------------------------- score checks

BANDS = {"trend": (0.3, 0.6), "seasonal_strength": (0.3, 0.6), "entropy": (0.5, 0.8), "adi": (1.32, 1.5),
         "cv2": (0.5, 1.0)}
CORE = {"trend": (0.3, 0.6), "seasonal_strength": (0.3, 0.6), "x_acf1": (0.3, 0.6), "entropy": (0.4, 0.8),
        "adi": (1.0, 1.32), "lumpiness": (None, None)}


def _row(section, key, status, value, detail=None):
    st = F.lit(status) if isinstance(status, str) else status
    v = value if hasattr(value, "alias") else F.lit(value)
    d = detail if hasattr(detail, "alias") else F.lit(detail)
    return F.struct(F.lit(section).alias("section"), F.lit(key).alias("key"), st.cast("string").alias("status"),
                    v.cast("double").alias("value"), d.cast("string").alias("detail"))


def score_checks(spark: SparkSession, root: str) -> DataFrame:
    """Feature bands, feature flags, core summaries, score validation, portfolio character and score flags.

    All statistics come from one aggregation over the per-series table. Each demand
    class also gets the model that did best on its series in the native backtest.
    Flag rows appear only when they hold.
    """
    from panelcast.plans.features import diagnostics_table as diagnostics
    from panelcast.plans.segments import score_portfolio
    t = diagnostics(spark, root).join(score_portfolio(spark, root).select(ID, "structure_score", "chaos_score"), ID, "left") \
        .checkpoint(eager=True)
    # exact medians and quartiles are ranked across the cluster, then inlined as scalars
    ranked = {}
    for f in list(CORE) + ["structure_score", "chaos_score"]:
        ranked[f] = exact_quantiles(t, [], f, {"med": 0.5, "q1": 0.25, "q3": 0.75}).collect()[0]
    n = F.count(F.lit(1))
    aggs = [n.alias("n")]
    for f, (lo, hi) in BANDS.items():
        c = F.col(f)
        aggs += [F.count(c).alias(f"{f}__nn"), F.count_if(c < lo).alias(f"{f}__lo"), F.count_if(c >= hi).alias(f"{f}__hi")]
    for f, (lo, hi) in CORE.items():
        c = F.col(f)
        aggs += [F.avg(c).alias(f"{f}__mean"), F.stddev_samp(c).alias(f"{f}__sd"), F.count(c).alias(f"{f}__cnt")]
        if hi is not None:
            aggs += [F.count_if(c > hi).alias(f"{f}__above"), F.count_if(c < lo).alias(f"{f}__below")]
    for s in ("structure_score", "chaos_score"):
        c = F.col(s)
        aggs += [F.avg(c).alias(f"{s}__mean"), F.stddev_samp(c).alias(f"{s}__sd"),
                 sample_skew(c).alias(f"{s}__skew"), F.count_if((c == 0) | (c == 1)).alias(f"{s}__edge")]
    aggs += [safe_corr("structure_score", "chaos_score").alias("corr")]
    for cls in ("Smooth", "Erratic", "Intermittent", "Lumpy"):
        aggs.append(F.count_if(F.col("demand_class") == cls).alias(f"cls_{cls}"))
    aggs += [F.count_if(F.col("entropy") > 0.8).alias("ent_hi"), F.count_if(F.col("adi") > 1.32).alias("adi_hi"),
             F.count_if(F.col("seasonal_strength") > 0.6).alias("seas_hi"),
             F.count_if((F.col("trend") < 0.3) & (F.col("seasonal_strength") < 0.3)).alias("flat"),
             F.count_if(F.col("cv2") > 0.49).alias("cv2_hi"), F.count_if(F.col("seasonal_strength") < 0.3).alias("seas_lo")]
    one = t.agg(*aggs)
    for f, r in ranked.items():
        for stat in ("med", "q1", "q3"):
            one = one.withColumn(f"{f}__{stat}", F.lit(r[stat]).cast("double"))
    N = F.col("n")

    def share(c):
        return F.try_divide(F.col(c), N)

    rows = []
    for f in BANDS:
        nn = F.col(f"{f}__nn")
        lo_p = bround_to(F.lit(100.0) * F.try_divide(F.col(f"{f}__lo"), nn))
        hi_p = bround_to(F.lit(100.0) * F.try_divide(F.col(f"{f}__hi"), nn))
        med_p = bround_to(F.lit(100.0) * F.try_divide(nn - F.col(f"{f}__lo") - F.col(f"{f}__hi"), nn))
        rows += [_row("feature_bands", f"{f}:low_pct", "info", lo_p), _row("feature_bands", f"{f}:medium_pct", "info", med_p),
                 _row("feature_bands", f"{f}:high_pct", "info", hi_p)]
    rows += [
        _row("feature_flags", "high_entropy_share", F.when(share("ent_hi") > 0.3, "warn").otherwise("info"), share("ent_hi")),
        _row("feature_flags", "intermittent_adi_share", F.when(share("adi_hi") > 0.2, "warn").otherwise("info"), share("adi_hi")),
        _row("feature_flags", "strong_seasonality_share", "info", share("seas_hi")),
        _row("feature_flags", "flat_share", F.when(share("flat") > 0.25, "warn").otherwise("info"), share("flat")),
    ]
    for f, (lo, hi) in CORE.items():
        for stat in ("med", "mean", "sd", "q1", "q3"):
            rows.append(_row("core_summary", f"{f}:{stat}", "info", F.col(f"{f}__{stat}")))
        if hi is not None:
            rows.append(_row("core_summary", f"{f}:share_above", "info", F.try_divide(F.col(f"{f}__above"), F.col(f"{f}__cnt"))))
            rows.append(_row("core_summary", f"{f}:share_below", "info", F.try_divide(F.col(f"{f}__below"), F.col(f"{f}__cnt"))))
    sm, cm = F.col("structure_score__med"), F.col("chaos_score__med")
    for s in ("structure_score", "chaos_score"):
        for stat in ("mean", "sd", "skew"):
            rows.append(_row("score_validation", f"{s}:{stat}", "info", F.col(f"{s}__{stat}")))
    rows += [
        _row("score_validation", "structure_score:median",
             F.when(sm.between(0.25, 0.45), "pass").otherwise("warn"), sm),
        _row("score_validation", "chaos_score:median", F.when(cm.between(0.35, 0.55), "pass").otherwise("warn"), cm),
        _row("score_validation", "score_correlation",
             F.when(F.abs("corr") < 0.3, "pass").when(F.col("corr") > 0.5, "warn").otherwise("info"), F.col("corr")),
        _row("score_validation", "structure_skew", F.when(F.col("structure_score__skew") > 0, "pass").otherwise("info"),
             F.col("structure_score__skew")),
        _row("score_validation", "edge_share",
             F.when((F.col("structure_score__edge") + F.col("chaos_score__edge")) / 2 / N > 0.05, "warn").otherwise("pass"),
             (F.col("structure_score__edge") + F.col("chaos_score__edge")) / 2 / N),
    ]
    for cls in ("Smooth", "Erratic", "Intermittent", "Lumpy"):
        rows.append(_row("class_distribution", f"share:{cls}", "info", share(f"cls_{cls}")))
    character = (F.when((sm < 0.35) & (cm > 0.40), F.lit("chaos-dominant"))
                 .when((sm > 0.45) & (cm < 0.35), F.lit("structure-dominant")).otherwise(F.lit("mixed")))
    rows.append(_row("portfolio_character", "character", "info", None, character))
    # at most one row per demand class
    for best in best_model_per_class(backtest_native(spark, root, mode="keep"), t.select(ID, "demand_class")).collect():
        rows.append(_row("portfolio_character", f"best_model:{best['demand_class']}", "info", best["wmape"], best["model"]))
    flags = [
        ("high_entropy", share("ent_hi") > 0.5, "warn", share("ent_hi")),
        ("intermittent", share("adi_hi") > 0.3, "warn", share("adi_hi")),
        ("volatile", share("cv2_hi") > 0.5, "warn", share("cv2_hi")),
        ("lumpy", share("cls_Lumpy") > 0.3, "warn", share("cls_Lumpy")),
        ("correlated_scores", F.abs("corr") > 0.7, "warn", F.col("corr")),
        ("weak_seasonality", share("seas_lo") > 0.5, "info", share("seas_lo")),
    ]
    for key, cond, st, val in flags:
        rows.append(F.when(cond, _row("score_flags", key, st, val)))
    return one.select(F.inline(F.array(*rows))).where(F.col("key").isNotNull())
