"""Forecast accuracy metrics over long backtest tables.

Input rows carry `unique_id, cutoff, ds, model, y, y_pred`. Metrics are
rebuilt from summed components (forecast, actual, netted error), so any
grain can be rolled up without averaging ratios:

* fold totals per (grain, model, cutoff): F = sum(y_pred), A = sum(y),
  e = F - A; errors net inside a grain before the absolute value;
* WMAPE = sum|e| / sum A and bias = sum e / sum A (NULL on a zero denominator);
* jitter = sample sd over cutoffs of |e| / A, skipping 0/0 folds and NULL when
  any fold has A = 0 with a non-zero error or fewer than two folds remain;
* beat rate = share of cells whose fold ratio is strictly below the anchor's
  at the same cutoff (ties, undefined ratios and a missing anchor lose);
* FVA = anchor WMAPE - model WMAPE.

Anchor values are attached with window aggregates over (grain, cutoff) or
small group-by joins, never with self-joins of the row-level table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.exprs import id_token, id_without_last_tokens, id_last_tokens, ratio
from panelcast.operators.clean import hierarchy_columns, horizon_steps, select_point_forecasts
from panelcast.operators.quantiles import exact_quantiles, join_on_keys

ANCHOR = "SN52"


def evaluation_rows(backtest: DataFrame, by: str | None = None) -> DataFrame:
    """Point-forecast rows, identical repeats once, rows without actual or forecast dropped.

    With `by`, rows are partitioned by that column first, so that later steps
    grouped by it need no other shuffle. Name only columns without hot values.
    """
    pts = select_point_forecasts(backtest).where(F.col("y").isNotNull() & F.col("y_pred").isNotNull())
    pts = pts.select("unique_id", "cutoff", "ds", "model", "y", "y_pred")
    return (pts.repartition(by) if by else pts).dropDuplicates()


def grain_expr(grain: str) -> Column:
    """Grain value from a series id: series, item (id minus store), cat (first token) or store."""
    if grain in ("series", "unique_id"):
        return F.col("unique_id")
    if grain == "item":
        return id_without_last_tokens("unique_id", 2)
    if grain in ("cat", "cat_id", "category"):
        return id_token("unique_id", 0)
    if grain in ("store", "store_id"):
        return id_last_tokens("unique_id", 2)
    return F.col(grain)


def fold_totals(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, model, cutoff): summed forecast and actual, netted error and its absolute value."""
    return (
        rows.groupBy(*keys, "model", "cutoff")
        .agg(F.sum("y_pred").alias("sum_forecast"), F.sum("y").alias("sum_actual"))
        .withColumn("error", F.col("sum_forecast") - F.col("sum_actual"))
        .withColumn("abs_error", F.abs(F.col("error")))
    )


def _fold_ratio() -> Column:
    return ratio(F.col("abs_error"), F.col("sum_actual"))


def with_anchor_ratio(ft: DataFrame, keys: list[str], anchor: str = ANCHOR) -> DataFrame:
    """Add the fold ratio and the anchor's fold ratio at the same (keys, cutoff)."""
    w = Window.partitionBy(*keys, "cutoff")
    r = _fold_ratio()
    return (
        ft.withColumn("_ratio", r)
        .withColumn("_anchor_ratio", F.max(F.when(F.col("model") == anchor, r)).over(w))
        .withColumn("_anchor_present", F.max((F.col("model") == anchor).cast("int")).over(w))
    )


def _jitter_agg() -> Column:
    a, e = F.col("sum_actual"), F.col("error")
    undefined = (a == 0) & (e != 0)
    valid = F.when(~((a == 0) & (e == 0)), _fold_ratio())
    sd = F.stddev_samp(valid)
    return F.when(F.count_if(undefined) > 0, F.lit(None).cast("double")).otherwise(
        F.when(F.count(valid) >= 2, sd))


def _win() -> Column:
    return F.coalesce(F.col("_ratio") < F.col("_anchor_ratio"), F.lit(False))


def grain_metrics(ft: DataFrame, keys: list[str], anchor: str = ANCHOR) -> DataFrame:
    """Per (keys, model): WMAPE, bias, jitter, beat rate (0 to 1), FVA, plus the summed components."""
    fa = with_anchor_ratio(ft, keys, anchor)
    per = fa.groupBy(*keys, "model").agg(
        F.sum("abs_error").alias("sum_abs_error"),
        F.sum("error").alias("sum_error"),
        F.sum("sum_actual").alias("sum_actual"),
        F.sum("sum_forecast").alias("sum_forecast"),
        _jitter_agg().alias("jitter"),
        F.sum(_win().cast("int")).alias("wins"),
        F.count(F.lit(1)).alias("cells"),
    )
    per = per.withColumn("wmape", ratio("sum_abs_error", "sum_actual")).withColumn(
        "bias", ratio("sum_error", "sum_actual")
    ).withColumn("beat_rate", F.col("wins") / F.col("cells"))
    wk = Window.partitionBy(*keys)
    anchor_w = F.max(F.when(F.col("model") == anchor, F.col("wmape"))).over(wk)
    return per.withColumn("fva", anchor_w - F.col("wmape"))


def evaluate_backtest(backtest: DataFrame, anchor: str = ANCHOR) -> DataFrame:
    """Per series and model over all folds: wmape, bias, jitter, beat_rate, fva."""
    ft = fold_totals(evaluation_rows(backtest, by="unique_id"), ["unique_id"])
    m = grain_metrics(ft, ["unique_id"], anchor)
    return m.select("unique_id", "model", "wmape", "bias", "jitter", "beat_rate", "fva")


def portfolio_metrics(backtest: DataFrame, anchor: str = ANCHOR) -> DataFrame:
    """One row per model from the series-level components; beat rate in percent."""
    ft = fold_totals(evaluation_rows(backtest), ["unique_id"])
    m = grain_metrics(ft, ["unique_id"], anchor)
    per = m.groupBy("model").agg(
        F.sum("sum_abs_error").alias("sae"), F.sum("sum_error").alias("se"), F.sum("sum_actual").alias("sa"),
        F.avg("jitter").alias("jitter"), F.sum("wins").alias("wins"), F.sum("cells").alias("cells"),
    )
    per = per.select(
        "model",
        ratio("sae", "sa").alias("wmape"),
        ratio("se", "sa").alias("bias"),
        "jitter",
        (F.lit(100.0) * F.col("wins") / F.col("cells")).alias("beat_rate_pct"),
    )
    anchor_w = F.max(F.when(F.col("model") == anchor, F.col("wmape"))).over(Window.partitionBy(F.lit(1)))
    # one row per model: the window over the whole (tiny) table is fine
    return per.withColumn("fva", anchor_w - F.col("wmape"))


def horizon_band_metrics(rows: DataFrame, bands: dict[str, tuple[float, float, str]], anchor: str = ANCHOR) -> DataFrame:
    """Per band and model: netted WMAPE, bias and FVA at each band's grain.

    `bands` maps a band label to (lo, hi, grain) with inclusive step bounds.
    Rows are tagged with their band and grain value in one projection, so the
    table is scanned and shuffled once for all bands.
    """
    step = F.datediff(F.col("ds"), F.col("cutoff")) / F.lit(7.0)
    tags = [
        F.when(step.between(float(lo), float(hi)), F.struct(F.lit(label).alias("band"), grain_expr(g).alias("gv")))
        for label, (lo, hi, g) in bands.items()
    ]
    tagged = rows.select("*", F.explode(F.array_compact(F.array(*tags))).alias("_t")).select(
        "cutoff", "model", "y", "y_pred", F.col("_t.band").alias("horizon_group"), F.col("_t.gv").alias("gv"))
    ft = fold_totals(tagged, ["horizon_group", "gv"])
    per = ft.groupBy("horizon_group", "model").agg(
        ratio(F.sum("abs_error"), F.sum("sum_actual")).alias("wmape"),
        ratio(F.sum("error"), F.sum("sum_actual")).alias("bias"),
    )
    anchor_w = F.max(F.when(F.col("model") == anchor, F.col("wmape"))).over(Window.partitionBy("horizon_group"))
    return per.withColumn("fva", anchor_w - F.col("wmape"))


def governance_leaderboard(backtest: DataFrame, anchor: str = ANCHOR) -> DataFrame:
    """Weeks 1-4 at series grain and weeks 5-13 at item grain, sorted by band then WMAPE."""
    bands = {"1-4": (1, 4, "series"), "5-13": (5, 13, "item")}
    out = horizon_band_metrics(evaluation_rows(backtest), bands, anchor)
    return out.select("model", "horizon_group", "wmape", "bias", "fva").orderBy(
        "horizon_group", F.col("wmape").asc_nulls_last(), "model")


def segment_scoreboard(backtest: DataFrame, grain: str = "cat") -> DataFrame:
    """WMAPE and bias with errors netted at a segment grain (category or store)."""
    rows = evaluation_rows(backtest).withColumn("segment", grain_expr(grain))
    ft = fold_totals(rows, ["segment"])
    return ft.groupBy("segment", "model").agg(
        ratio(F.sum("abs_error"), F.sum("sum_actual")).alias("wmape"),
        ratio(F.sum("error"), F.sum("sum_actual")).alias("bias"),
    )


def planning_scoreboards(backtest: DataFrame, tiers: DataFrame, weeks=(5, 13), anchor: str = ANCHOR) -> DataFrame:
    """WMAPE, bias, jitter and FVA per department, per state and per volume tier.

    Errors net inside a segment before their absolute value is taken.
    Departments and states count only forecasts made `weeks` ahead, the range
    that plans rest on; tiers (`unique_id, abc_class`) count all. A series
    without a department, state or tier is left out of that level.
    """
    rows = evaluation_rows(backtest).join(tiers.select("unique_id", "abc_class"), "unique_id", "left")
    places, planned = hierarchy_columns(), horizon_steps().between(float(weeks[0]), float(weeks[1]))
    segments = {"dept": F.when(planned, places["dept_id"]), "state": F.when(planned, places["state_id"]),
                "abc": F.col("abc_class")}
    tags = F.array(*[F.struct(F.lit(level).alias("level"), s.alias("segment")) for level, s in segments.items()])
    tagged = rows.select("cutoff", "model", "y", "y_pred", F.inline(tags)).where(F.col("segment").isNotNull())
    per = fold_totals(tagged, ["level", "segment"]).groupBy("level", "segment", "model").agg(
        ratio(F.sum("abs_error"), F.sum("sum_actual")).alias("wmape"),
        ratio(F.sum("error"), F.sum("sum_actual")).alias("bias"),
        _jitter_agg().alias("jitter"),
    )
    anchor_w = F.max(F.when(F.col("model") == anchor, F.col("wmape"))).over(Window.partitionBy("level", "segment"))
    return per.withColumn("fva", anchor_w - F.col("wmape"))


def segment_metrics(backtest: DataFrame, anchor: str = ANCHOR) -> DataFrame:
    """Series-level components rolled up to (category, model), no netting across series."""
    ft = fold_totals(evaluation_rows(backtest), ["unique_id"])
    fa = with_anchor_ratio(ft, ["unique_id"], anchor).withColumn("cat_id", id_token("unique_id", 0))
    return fa.groupBy("cat_id", "model").agg(
        ratio(F.sum("abs_error"), F.sum("sum_actual")).alias("wmape"),
        ratio(F.sum("error"), F.sum("sum_actual")).alias("bias"),
        (F.lit(100.0) * F.sum(_win().cast("int")) / F.count(F.lit(1))).alias("beat_rate_pct"),
    )


def evaluate_grains(backtest: DataFrame, grains=("series", "item")) -> DataFrame:
    """Metric tables for several grains from one scan: rows are tagged per grain and aggregated together."""
    if not grains:
        raise ValueError("at least one grain is needed")
    rows = evaluation_rows(backtest)
    tagged = rows.select(
        "cutoff", "model", "y", "y_pred",
        F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), grain_expr(g).alias("value")) for g in grains])).alias("_g"),
    ).select("cutoff", "model", "y", "y_pred", F.col("_g.grain").alias("grain"), F.col("_g.value").alias("value"))
    ft = fold_totals(tagged, ["grain", "value"])
    return ft.groupBy("grain", "value", "model").agg(
        ratio(F.sum("abs_error"), F.sum("sum_actual")).alias("wmape"),
        ratio(F.sum("error"), F.sum("sum_actual")).alias("bias"),
    )


def item_metrics(backtest: DataFrame) -> DataFrame:
    return evaluate_grains(backtest, ("item",)).select(F.col("value").alias("item_id"), "model", "wmape", "bias")


def anchor_comparison(backtest: DataFrame, anchor: str = ANCHOR, clip=(0.05, 0.95)) -> DataFrame:
    """Per model distribution of series WMAPE clipped at table-wide quantiles, against the anchor's median."""
    # one row per (series, model): materialised once, then ranked several times
    s = evaluate_backtest(backtest, anchor).where(F.col("wmape").isNotNull()).select("model", "wmape") \
        .checkpoint(eager=True)
    # the two table-wide clip points are scalars: fetch them and inline as literals
    b = exact_quantiles(s, [], "wmape", {"lo": clip[0], "hi": clip[1]}).collect()[0]
    lo, hi = F.lit(b["lo"]).cast("double"), F.lit(b["hi"]).cast("double")
    clipped = s.select(
        "model",
        F.when(F.col("wmape") < lo, lo).when(F.col("wmape") > hi, hi).otherwise(F.col("wmape")).alias("v"),
    )
    stats = clipped.groupBy("model").agg(F.avg("v").alias("mean"))
    qs = exact_quantiles(clipped, ["model"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    per = join_on_keys(stats, qs, ["model"]).select("model", "n", "mean", "q1", "median", "q3")
    am = F.max(F.when(F.col("model") == anchor, F.col("median"))).over(Window.partitionBy(F.lit(1)))
    return per.withColumn("delta", F.col("median") - am).withColumn(
        "delta_pct", F.lit(100.0) * F.try_divide(F.col("delta"), F.when(am != 0, am)))


def fva_distribution(backtest: DataFrame, anchor: str = ANCHOR) -> DataFrame:
    """Mean, sample sd and median of item-level FVA per model, in percent; nulls where no item has one."""
    im = item_metrics(backtest)
    a = F.max(F.when(F.col("model") == anchor, F.col("wmape"))).over(Window.partitionBy("item_id"))
    fva = im.withColumn("fva", a - F.col("wmape")).select("model", "fva") \
        .checkpoint(eager=True)
    stats = fva.groupBy("model").agg(
        (F.avg("fva") * 100).alias("fva_mean"),
        (F.stddev_samp("fva") * 100).alias("fva_sd"),
    )
    med = exact_quantiles(fva, ["model"], "fva", {"_med": 0.5}).select("model", (F.col("_med") * 100).alias("fva_median"))
    return join_on_keys(stats, med, ["model"]).select("model", "fva_mean", "fva_sd", "fva_median")


def horizon_metrics(backtest: DataFrame, short=(1, 5), long=(6, 13)) -> DataFrame:
    """Row-level WMAPE and bias per step, plus 'short' and 'long' band rows (errors not netted)."""
    rows = evaluation_rows(backtest)
    days = F.datediff(F.col("ds"), F.col("cutoff"))
    step = days / F.lit(7.0)
    label = F.when(days % 7 == 0, (days / 7).cast("int").cast("string")).otherwise(step.cast("string"))
    tags = F.array_compact(F.array(
        label,
        F.when(step.between(float(short[0]), float(short[1])), F.lit("short")),
        F.when(step.between(float(long[0]), float(long[1])), F.lit("long")),
    ))
    e = F.col("y_pred") - F.col("y")
    t = rows.select("model", F.explode(tags).alias("h"), e.alias("e"), "y")
    return t.groupBy("model", "h").agg(
        ratio(F.sum(F.abs("e")), F.sum("y")).alias("wmape"),
        ratio(F.sum("e"), F.sum("y")).alias("bias"),
    )


def tail_metrics(backtest: DataFrame) -> DataFrame:
    """Spread of item WMAPE and bias per model and category."""
    im = item_metrics(backtest).withColumn("cat_id", id_token("item_id", 0)) \
        .select("model", "cat_id", "wmape", "bias").checkpoint(eager=True)
    keys = ["model", "cat_id"]
    stats = im.groupBy(*keys).agg(F.avg("wmape").alias("wmape_mean"), F.avg(F.abs("bias")).alias("abs_bias_mean"))
    wq = exact_quantiles(im, keys, "wmape", {"wmape_p10": 0.1, "wmape_p90": 0.9}).drop("n")
    bq = exact_quantiles(im, keys, "bias", {"bias_p10": 0.1, "bias_p90": 0.9}).drop("n")
    out = join_on_keys(join_on_keys(stats, wq, keys), bq, keys)
    return out.select(*keys, "wmape_mean", "wmape_p10", "wmape_p90", "abs_bias_mean", "bias_p10", "bias_p90")


def stability_gain(backtest: DataFrame, anchor: str = ANCHOR, grain: str = "cat") -> DataFrame:
    """Jitter per (category, model) with errors netted per category, and its gain against the anchor."""
    rows = evaluation_rows(backtest).withColumn("cat_id", grain_expr(grain))
    ft = fold_totals(rows, ["cat_id"])
    j = ft.groupBy("cat_id", "model").agg(_jitter_agg().alias("jitter"))
    a = F.max(F.when(F.col("model") == anchor, F.col("jitter"))).over(Window.partitionBy("cat_id"))
    return j.withColumn("gain", (a - F.col("jitter")) * 100)


def enrich_backtest(backtest: DataFrame) -> DataFrame:
    """Every row with error = y_pred - y and its absolute value."""
    e = F.col("y_pred") - F.col("y")
    return backtest.select("unique_id", "cutoff", "ds", "model", "y", "y_pred",
                           e.alias("error"), F.abs(e).alias("abs_error"))


def best_model_per_class(backtest: DataFrame, classes: DataFrame) -> DataFrame:
    """`demand_class`, `model` and `wmape` of the model with the lowest WMAPE on the series of each class.

    Errors net within a series and fold. A class without sales in the backtest has no best model.
    """
    folds = fold_totals(evaluation_rows(backtest), ["unique_id"]).join(classes.where("demand_class is not null"), "unique_id")
    per = folds.groupBy("demand_class", "model").agg(ratio(F.sum("abs_error"), F.sum("sum_actual")).alias("wmape")).where("wmape is not null")
    return per.groupBy("demand_class").agg(F.min(F.struct("wmape", "model")).alias("_best")).select("demand_class", "_best.model", "_best.wmape")


def live_accuracy(forecasts: DataFrame, actuals: DataFrame, last_week: dt.date | None, anchor: str = ANCHOR) -> DataFrame:
    """`n_series`, `wmape`, `bias` and `fva` per model and weeks since `last_week`.

    A forecast counts if its series has an actual row for its week. Errors are
    not netted across series. `fva` is the anchor's WMAPE at that step less the
    model's.
    """
    e = F.col("y_pred") - F.col("y")
    scored = forecasts.where("y_pred is not null").join(actuals.select("unique_id", "ds", "y"), ["unique_id", "ds"])
    steps = scored.withColumn("h", F.expr(f"datediff(ds, date'{last_week}') div 7").cast("int") if last_week else F.lit(None).cast("int"))
    per = steps.groupBy("model", "h").agg(
        F.count(F.lit(1)).alias("n_series"), ratio(F.sum(F.abs(e)), F.sum("y")).alias("wmape"), ratio(F.sum(e), F.sum("y")).alias("bias"))
    of_anchor = F.max(F.when(F.col("model") == anchor, F.col("wmape"))).over(Window.partitionBy("h"))
    return per.withColumn("fva", of_anchor - F.col("wmape"))
