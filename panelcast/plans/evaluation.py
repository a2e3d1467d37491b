"""Jobs over the stored long backtest table `backtest_forecasts`.

Each job reads only the columns it needs; Catalyst prunes the Parquet scan
and pushes the point-model filter into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.exprs import id_token
from panelcast.operators import diagnose as D
from panelcast.operators import evaluate as E
from panelcast.operators import intervals as V
from panelcast.operators.drivers import error_drivers as error_drivers_of
from panelcast.operators import clean as CL
from panelcast.plans import prepare
from panelcast.plans import segments as S
from panelcast.sources.tables import read_table

BT_COLS = ["unique_id", "cutoff", "ds", "model", "y", "y_pred"]


def backtest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "backtest_forecasts", BT_COLS)


def _calendar(spark, root):
    return read_table(spark, root, "calendar_days", ["date", "snap_CA", "snap_TX", "snap_WI"])


def fold_errors(spark: SparkSession, root: str) -> DataFrame:
    """Summed forecast, actual and netted error per series, model and cutoff."""
    ft = E.fold_totals(E.evaluation_rows(backtest(spark, root)), ["unique_id"])
    return ft.select("unique_id", "model", "cutoff", "sum_forecast", "sum_actual", "error", "abs_error")


def evaluate_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per series and model over all folds (SN52 anchor)."""
    return E.evaluate_backtest(backtest(spark, root))


def portfolio_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One row of accuracy metrics per model over the whole backtest."""
    return E.portfolio_metrics(backtest(spark, root))


def governance_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Short horizons at series grain, long horizons at item grain; sorted leaderboard."""
    return E.governance_leaderboard(backtest(spark, root))


def segment_scoreboard(spark: SparkSession, root: str, grain: str = "cat") -> DataFrame:
    """WMAPE and bias netted at category (or store) grain."""
    return E.segment_scoreboard(backtest(spark, root), grain)


def segment_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Series-level components rolled up to category and model."""
    return E.segment_metrics(backtest(spark, root))


def evaluate_grains(spark: SparkSession, root: str) -> DataFrame:
    """Series-grain and item-grain metric tables from one scan."""
    return E.evaluate_grains(backtest(spark, root), ("series", "item"))


def anchor_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Clipped series-WMAPE distribution per model against the anchor's median."""
    return E.anchor_comparison(backtest(spark, root))


def fva_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Item-level forecast value added per model, in percent."""
    return E.fva_distribution(backtest(spark, root))


def horizon_metrics(spark: SparkSession, root: str) -> DataFrame:
    """WMAPE and bias per step, plus short and long bands."""
    return E.horizon_metrics(backtest(spark, root))


def tail_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Spread of item WMAPE and bias per model and category."""
    return E.tail_metrics(backtest(spark, root))


def stability_gain(spark: SparkSession, root: str) -> DataFrame:
    """Category jitter and its gain against the anchor."""
    return E.stability_gain(backtest(spark, root))


def enrich_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every backtest row with signed and absolute error."""
    return E.enrich_backtest(backtest(spark, root))


def select_point_forecasts(spark: SparkSession, root: str, models=None) -> DataFrame:
    """Point-forecast rows only, optionally from a model list."""
    return CL.select_point_forecasts(backtest(spark, root), models)


def filter_horizons(spark: SparkSession, root: str, ranges=((1, 4),)) -> DataFrame:
    """Rows whose forecast step in weeks lies in any inclusive range."""
    return CL.filter_horizons(backtest(spark, root), ranges)


def residual_autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each series' errors with their lags 1 to 3 across folds."""
    return D.residual_autocorrelation(backtest(spark, root))


def significant_lags(spark: SparkSession, root: str) -> DataFrame:
    """Category shares among significantly autocorrelated error lags."""
    return D.significant_lags(backtest(spark, root))


def error_by_benefit_days(spark: SparkSession, root: str) -> DataFrame:
    """Error summary per model and number of benefit days in the forecast week."""
    return D.error_by_benefit_days(backtest(spark, root), _calendar(spark, root))


def large_error_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Benefit-day split of each series' largest errors, per category."""
    return D.large_error_attribution(backtest(spark, root), _calendar(spark, root))


def error_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Errors in weeks with and without price promotions and events, per model and category."""
    calendar = read_table(spark, root, "calendar_days", ["date", "wm_yr_wk", "event_name_1", "event_name_2"])
    return error_drivers_of(backtest(spark, root), calendar, read_table(spark, root, "shelf_prices"))


def attach_benefit_days(spark: SparkSession, root: str) -> DataFrame:
    """Every backtest row with its state's benefit days in the forecast week."""
    from panelcast.operators.joins import attach_benefit_days as attach
    return attach(backtest(spark, root), _calendar(spark, root)).select(
        *BT_COLS, "snap_days", "snap_ind")


def attach_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every backtest row with category and store from series_attrs (fails on conflicting rows)."""
    from panelcast.operators.joins import attach_segments as attach
    attrs = read_table(spark, root, "series_attrs")
    return attach(backtest(spark, root), attrs).select(*BT_COLS, "cat_id", "store_id")


def normal_intervals(spark: SparkSession, root: str) -> DataFrame:
    """80% normal bounds from each model's residual spread."""
    return V.normal_intervals(backtest(spark, root), 0.8).drop("y")


def conformal_intervals(spark: SparkSession, root: str) -> DataFrame:
    """80% conformal bounds from pooled signed residual quantiles per model."""
    out = V.conformal_intervals(backtest(spark, root), 0.8)
    return out.select("unique_id", "cutoff", "ds", "model", "lower", "upper", "within", "safety_stock")


def interval_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Coverage and width of conformal bounds per model and category."""
    return V.interval_scorecard(V.conformal_intervals(backtest(spark, root), 0.8), "cat_id")


def audit_interval_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Coverage, width, Winkler score and deployment decision of stored 80% bounds."""
    return V.interval_audit(V.stored_bounds(backtest(spark, root), 80))


def interval_method_report(spark: SparkSession, root: str) -> DataFrame:
    """Normal, conformal and stored 80% intervals per model, by coverage, sharpness and Winkler score."""
    bt = backtest(spark, root)
    return V.interval_method_report({"normal": V.normal_intervals(bt, 0.8), "conformal": V.conformal_intervals(bt, 0.8),
                                     "stored": V.stored_bounds(bt, 80)})


def planning_scoreboards(spark: SparkSession, root: str) -> DataFrame:
    """The models compared by department, by state and by volume tier."""
    return E.planning_scoreboards(backtest(spark, root), S.abc_tiers(spark, root))


def high_bias_mix(spark: SparkSession, root: str) -> DataFrame:
    """Category mix of the items with the largest absolute bias per model."""
    return D.high_bias_mix(backtest(spark, root))


def error_moments(spark: SparkSession, root: str) -> DataFrame:
    """Sample skew, kurtosis and MAD of row errors per model and ABC tier."""
    return D.error_moments(backtest(spark, root), S.abc_tiers(spark, root))


def heavy_tail_items(spark: SparkSession, root: str) -> DataFrame:
    """A-tier items with the heaviest-tailed errors (top fifth by kurtosis) per model, with department mix."""
    return D.heavy_tail_items(backtest(spark, root), S.abc_tiers(spark, root))


def error_by_benefit_flag(spark: SparkSession, root: str) -> DataFrame:
    """Error mean, sd and total absolute error per model, department and benefit-day indicator."""
    return D.error_by_benefit_flag(backtest(spark, root), _calendar(spark, root))


def horizon_decay(spark: SparkSession, root: str) -> DataFrame:
    """A-tier error mean, sd and kurtosis per category and step, long form."""
    return D.horizon_decay(backtest(spark, root), S.abc_tiers(spark, root))


def error_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """The segments (category, volume tier, demand class) behind 80% of each model's error."""
    from panelcast.plans.features import intermittency
    folds = fold_errors(spark, root)
    segments = folds.select("unique_id").distinct().join(S.abc_tiers(spark, root), "unique_id", "left").join(
        intermittency(spark, root).select("unique_id", "demand_class"), "unique_id", "left")
    segments = segments.withColumn("cat_id", id_token("unique_id", 0))
    return D.error_hotspots(folds, segments, ["cat_id", "abc_class", "demand_class"])


def forecast_sniff_test(spark: SparkSession, root: str) -> DataFrame:
    """Plausibility of every stored forecast against its series' weekly history."""
    return D.forecast_sniff_test(backtest(spark, root), prepare.zero_filled_weekly(spark, root).select("unique_id", "ds", "y"))
