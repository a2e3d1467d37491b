"""Which model forecasts which series: rankings, published forecasts and tests of selection policies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.exprs import ratio
from panelcast.operators.arrays import spread_series
from panelcast.operators.clean import hierarchy_columns, select_point_forecasts
from panelcast.operators.features import demand_class

ID = "unique_id"
#: sums of errors closer than this are equal
TIE = 1e-6


def rank_models(folds: DataFrame, classes: DataFrame, models: tuple[str, ...]) -> DataFrame:
    """`models` ranked per demand class by WMAPE over the netted errors `folds`, lowest first.

    Models without a WMAPE come last, Naive before the others. Every class has every model.
    """
    grid = classes.select("demand_class").distinct().select("demand_class", F.explode(F.array(*map(F.lit, models))).alias("model"))
    scores = folds.where(F.col("model").isin(*models)).join(classes, ID).groupBy("demand_class", "model").agg(
        F.round(ratio(F.sum("abs_error"), F.sum("sum_actual")), 9).alias("wmape"))
    order = Window.partitionBy("demand_class").orderBy(F.col("wmape").asc_nulls_last(), F.col("wmape").isNull() & (F.col("model") != "Naive"), "model")
    return grid.join(scores, ["demand_class", "model"], "left").withColumn("rank", F.row_number().over(order))


def choose_forecasts(forecasts: DataFrame, classes: DataFrame, ranking: DataFrame) -> DataFrame:
    """Per series and week, the forecast of the best-ranked model of its class that is complete and never negative.

    Series without such a model keep their weeks, with NULL as model and forecast.
    """
    each = forecasts.groupBy(ID, "model").agg(F.array_sort(F.collect_list(F.struct("ds", "y_pred"))).alias("weeks"),
                                              (F.count_if(F.col("y_pred") >= 0) == F.count(F.lit(1))).alias("usable"))
    # a handful of models for each of four classes
    ranked = each.join(classes, ID, "left").join(F.broadcast(ranking.select("demand_class", "model", "rank")), ["demand_class", "model"], "left")
    fit = F.when(F.col("usable"), F.col("rank"))
    chosen = ranked.groupBy(ID).agg(F.min_by(F.struct("model", "weeks"), fit).alias("_best"), F.transform(F.max("weeks"), lambda w: w["ds"]).alias("_days"))
    missing = F.transform("_days", lambda d: F.struct(d.alias("ds"), F.lit(None).cast("double").alias("y_pred")))
    return chosen.select(ID, F.col("_best.model").alias("model"), F.explode(F.coalesce("_best.weeks", missing)).alias("_w")).select(ID, "_w.ds", "model", "_w.y_pred")


def with_group_totals(forecasts: DataFrame) -> DataFrame:
    """Forecasts of series, and their weekly sums per department, per category and in total."""
    levels = hierarchy_columns(ID)
    nodes = {"cat": levels["cat_id"], "dept": levels["dept_id"], "total": F.lit("all")}
    above = forecasts.select("ds", "y_pred", F.explode(F.array(*[F.struct(F.lit(name).alias("level"), node.alias("node")) for name, node in nodes.items()])).alias("_n"))
    sums = above.groupBy("_n.level", "_n.node", "ds").agg(F.coalesce(F.sum("y_pred"), F.lit(0.0)).alias("y_pred"))
    series = forecasts.select(F.lit("series").alias("level"), F.col(ID).alias("node"), "ds", "model", "y_pred")
    return series.unionByName(sums.withColumn("model", F.lit(None).cast("string")))


def comparable_errors(backtest: DataFrame, models: list[str]) -> DataFrame:
    """Per series and cutoff: `actual`, and `errors` netted over the weeks that every model forecast.

    `errors` follows `models`; `median_error` is that of each week's median forecast. Of repeated keys the
    smallest value counts.
    """
    rows = spread_series(select_point_forecasts(backtest)).groupBy(ID, "cutoff", "ds").agg(
        F.min("y").alias("y"), F.array(*[F.min(F.when(F.col("model") == m, F.col("y_pred"))) for m in models]).alias("preds"))
    rows = rows.withColumn("y", F.min("y").over(Window.partitionBy(ID, "ds"))).where(F.col("y").isNotNull() & ~F.exists("preds", lambda p: p.isNull()))
    ordered = F.array_sort("preds")
    median = (F.get(ordered, F.lit((len(models) - 1) // 2)) + F.get(ordered, F.lit(len(models) // 2))) / 2
    return rows.withColumn("median", median).groupBy(ID, "cutoff").agg(
        F.sum("y").alias("actual"), F.array(*[F.sum(F.get("preds", F.lit(i))) - F.sum("y") for i in range(len(models))]).alias("errors"),
        (F.sum("median") - F.sum("y")).alias("median_error"))


def classes_at(series: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Demand class of each series (one row with its `weeks`) as it was known at each cutoff."""
    known = series.select(ID, "weeks", F.explode(F.array(*map(F.lit, cutoffs))).alias("cutoff"))
    known = known.select(ID, "cutoff", F.transform(F.filter("weeks", lambda w: w["ds"] <= F.col("cutoff")), lambda w: w["y"]).alias("y")).where(F.size("y") > 0)

    def total(of: Column | str, value=lambda v: v) -> Column:
        return F.aggregate(of, F.lit(0.0), lambda a, v: a + value(v))

    known = known.withColumn("n", F.size("y")).withColumn("mean", total("y") / F.col("n"))
    known = known.withColumn("at", F.array_compact(F.transform("y", lambda v, i: F.when(v > 0, i))))
    variance = total("y", lambda v: (v - F.col("mean")) * (v - F.col("mean"))) / F.col("n")
    cv2 = F.when(F.col("mean") > 0, variance / (F.col("mean") * F.col("mean")))
    adi = F.when(F.size("at") >= 2, (F.element_at("at", -1) - F.element_at("at", 1)) / (F.size("at") - 1)).otherwise(F.col("n").cast("double"))
    return known.select(ID, "cutoff", demand_class(adi, cv2).alias("demand_class"))


def pick_models(errors: DataFrame, classes: DataFrame, models: list[str], cutoffs: list[dt.date]) -> DataFrame:
    """The model with the smallest past errors: of all series, of each demand class and of each series.

    For each of `cutoffs`, only earlier ones count. Returns `policy`, `cutoff`, `group` (NULL, a class or
    a series) and `model`; of models that tie, the first name.
    """
    later = F.filter(F.array(*map(F.lit, cutoffs)), lambda c: c > F.col("cutoff"))
    past = errors.select(ID, "errors", F.explode(later).alias("cutoff"))
    sums = F.array(*[F.sum(F.abs(F.get("errors", F.lit(i)))) for i in range(len(models))])
    first = F.array_position(F.transform("_sums", lambda s: s <= F.array_min("_sums") + TIE), True)
    policies = {
        "global": past.withColumn("group", F.lit(None).cast("string")),
        "class": past.join(classes.select(ID, "cutoff", F.col("demand_class").alias("group")), [ID, "cutoff"]),
        "series": past.withColumn("group", F.col(ID)),
    }
    picks = [rows.groupBy("cutoff", "group").agg(sums.alias("_sums")).select(
        F.lit(name).alias("policy"), "cutoff", "group", F.element_at(F.array(*map(F.lit, models)), first.cast("int")).alias("model")) for name, rows in policies.items()]
    return picks[0].unionByName(picks[1]).unionByName(picks[2])


def selection_policies(errors: DataFrame, classes: DataFrame, picks: DataFrame, models: list[str], anchor: str = "SN52") -> DataFrame:
    """Accuracy of each policy at each cutoff that has picks, against the anchor model.

    Series and classes without earlier weeks use the pick made for all series.
    """
    def of(policy: str) -> DataFrame:
        return picks.where(F.col("policy") == policy).select("cutoff", "group", F.col("model").alias(f"_{policy}"))

    # one row per cutoff, and one per cutoff and class
    tested = errors.join(F.broadcast(of("global").drop("group")), "cutoff").join(classes, [ID, "cutoff"], "left")
    tested = tested.join(F.broadcast(of("class").withColumnRenamed("group", "demand_class")), ["cutoff", "demand_class"], "left")
    tested = tested.join(of("series").withColumnRenamed("group", ID), [ID, "cutoff"], "left")

    def error(model: Column) -> Column:
        return F.element_at(F.map_from_arrays(F.array(*map(F.lit, models)), F.col("errors")), model)

    found = {"global": error(F.col("_global")), "class": error(F.coalesce("_class", "_global")), "series": error(F.coalesce("_series", "_global")), "median": F.col("median_error")}
    if anchor in models:
        found["anchor"] = error(F.lit(anchor))
    each = tested.select("cutoff", "actual", F.explode(F.array(*[F.struct(F.lit(p).alias("policy"), e.alias("error")) for p, e in found.items()])).alias("_p")).select("cutoff", "actual", "_p.*")
    out = each.groupBy("policy", "cutoff").agg(F.count(F.lit(1)).alias("n_series"), ratio(F.sum(F.abs("error")), F.sum("actual")).alias("wmape"), ratio(F.sum("error"), F.sum("actual")).alias("bias"))
    base = F.max(F.when(F.col("policy") == "anchor", F.col("wmape"))).over(Window.partitionBy("cutoff"))
    return out.withColumn("fva", base - F.col("wmape")).select("policy", "cutoff", "n_series", *[F.round(c, 9).alias(c) for c in ("wmape", "bias", "fva")])
