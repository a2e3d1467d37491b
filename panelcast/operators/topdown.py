"""Forecasts of whole groups, split among their series, against forecasts of each series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.exprs import ratio
from panelcast.operators.arrays import dealt_series
from panelcast.operators.clean import hierarchy_columns

ID = "unique_id"


def aggregate_up_backtest(panel: DataFrame, classes: DataFrame, cutoffs: list[dt.date], h: int = 13, season: int = 52) -> DataFrame:
    """Accuracy per demand class of seasonal naive forecasts made per series, item, department and in total.

    `panel` must hold every week of every series. A group's forecast is its sum `season` weeks before, and
    a series gets the share that it had in the `season` weeks up to the cutoff; 0 if the group sold
    nothing then. Errors count per week and are not netted.

    A series is one row with its weeks as an array, so weeks are shuffled once. The table of groups has
    one row per group and cutoff; adaptive execution broadcasts it while it is small and otherwise
    splits the large groups.
    """
    levels = hierarchy_columns(ID)
    # an id of another shape has no item or department; all such ids form one group
    groups = {"item": F.coalesce(levels["item_id"], F.lit("")), "dept": F.coalesce(levels["dept_id"], F.lit("")), "total": F.lit("")}
    series = dealt_series(panel).select(ID, "last_ds", F.transform("weeks", lambda w: w["y"]).alias("y"), F.explode(F.array(*map(F.lit, cutoffs))).alias("cutoff"))
    placed = series.withColumn("at", (F.size("y") - F.datediff("last_ds", "cutoff") / 7).cast("int")).where("at > 0")

    def weeks(shift: int):
        return F.transform(F.sequence(F.lit(0), F.lit(h - 1)), lambda j: F.get("y", F.col("at") + j - shift))

    recent = F.slice("y", F.greatest(F.col("at") - season + 1, F.lit(1)), F.least("at", F.lit(season)))
    folds = placed.select(ID, "cutoff", weeks(0).alias("actual"), weeks(season).alias("before"), F.aggregate(recent, F.lit(0.0), lambda a, b: a + b).alias("volume"))
    dealt = folds.select("*", F.explode(F.array(*[F.struct(F.lit(m).alias("method"), g.alias("group")) for m, g in groups.items()])).alias("_g")).select("*", "_g.*").drop("_g")
    keys = ["method", "group", "cutoff"]
    totals = dealt.groupBy(*keys).agg(F.sum("volume").alias("_volume"), F.array(*[F.sum(F.get("before", F.lit(j))) for j in range(h)]).alias("_before"))
    share = F.when(F.col("_volume") > 0, F.col("volume") / F.col("_volume")).otherwise(F.lit(0.0))
    split = dealt.join(totals, keys).select(ID, "method", "actual", F.transform("_before", lambda v: v * share).alias("forecast"))
    own = folds.select(ID, F.lit("series").alias("method"), "actual", F.col("before").alias("forecast"))
    pairs = F.filter(F.arrays_zip("actual", "forecast"), lambda p: p["actual"].isNotNull() & p["forecast"].isNotNull())

    def total(value):
        return F.aggregate("pairs", F.lit(0.0), lambda a, p: a + value(p))

    scored = own.unionByName(split).withColumn("pairs", pairs).where(F.size("pairs") > 0).select(
        ID, "method", total(lambda p: F.abs(p["forecast"] - p["actual"])).alias("miss"),
        total(lambda p: p["forecast"] - p["actual"]).alias("error"), total(lambda p: p["actual"]).alias("sold"))
    # one row per series before classes are attached
    scored = scored.groupBy(ID, "method").agg(*[F.sum(c).alias(c) for c in ("miss", "error", "sold")]).join(classes, ID, "left")
    out = scored.groupBy("method", "demand_class").agg(F.count(F.lit(1)).alias("n_series"), ratio(F.sum("miss"), F.sum("sold")).alias("wmape"), ratio(F.sum("error"), F.sum("sold")).alias("bias"))
    base = F.max(F.when(F.col("method") == "series", F.col("wmape"))).over(Window.partitionBy("demand_class"))
    return out.withColumn("fva", base - F.col("wmape")).select("method", "demand_class", "n_series", *[F.round(c, 9).alias(c) for c in ("wmape", "bias", "fva")])
