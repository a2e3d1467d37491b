"""What price promotions, calendar events and benefit days do to sales and to forecast errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.exprs import id_token, ratio
from panelcast.operators.clean import hierarchy_columns
from panelcast.operators.evaluate import evaluation_rows

PROMO_BELOW, PRICED_WEEKS = 0.95, 13


def promotions(prices: DataFrame, below: float = PROMO_BELOW, weeks: int = PRICED_WEEKS) -> DataFrame:
    """`store_id`, `item_id` and `wm_yr_wk` of weeks whose price is below `below` times the usual one.

    The usual price is the median of the up to `weeks` latest earlier weeks that have a price, however
    long ago they are. A week's price is its largest one; a first price is no promotion.
    """
    keys = ["store_id", "item_id"]
    weekly = prices.where("sell_price is not null").groupBy(*keys, "wm_yr_wk").agg(F.max("sell_price").alias("price"))
    before = Window.partitionBy(*keys).orderBy("wm_yr_wk").rowsBetween(-weeks, -1)
    priced = weekly.withColumn("_past", F.sort_array(F.collect_list("price").over(before)))
    middle = [F.get("_past", F.expr(f"cast((size(_past) - {odd}) div 2 as int)")) for odd in (1, 0)]
    return priced.where(F.col("price") < below * (middle[0] + middle[1]) / 2).select(*keys, "wm_yr_wk")


def event_weeks(calendar: DataFrame) -> DataFrame:
    """`ds` of every seven-day span, named by its first day, that holds an event; at most seven rows a day."""
    events = calendar.where("event_name_1 is not null or event_name_2 is not null")
    return events.select(F.explode(F.sequence(F.date_sub("date", 6), "date")).alias("ds")).distinct()


def error_drivers(backtest: DataFrame, calendar: DataFrame, prices: DataFrame, q: float = 0.9) -> DataFrame:
    """Errors per model, category, promotion and event flag, and how many of them are large.

    A row's error is large if it is above the q-quantile of its own series and model, so busy series do
    not crowd out quiet ones. A promotion is judged in the fiscal week of the forecast's first day, an
    event in the seven days from there.
    """
    of_series = Window.partitionBy("unique_id", "model")
    rows = evaluation_rows(backtest).withColumn("e", F.col("y_pred") - F.col("y"))
    rows = rows.withColumn("large", F.abs("e") > F.percentile(F.abs("e"), q).over(of_series) + 1e-6)
    levels = hierarchy_columns("unique_id")
    # the calendar has one row a day, so both of its tables stay small
    fiscal = calendar.select(F.col("date").alias("ds"), "wm_yr_wk").dropDuplicates(["ds"])
    placed = rows.select("*", levels["store_id"].alias("store_id"), levels["item_id"].alias("item_id")).join(F.broadcast(fiscal), "ds", "left")
    placed = placed.join(F.broadcast(event_weeks(calendar).withColumn("_event", F.lit(True))), "ds", "left")
    placed = placed.join(promotions(prices).withColumn("_promo", F.lit(True)), ["store_id", "item_id", "wm_yr_wk"], "left")
    flags = [F.coalesce(f"_{f}", F.lit(False)).alias(f"is_{f}") for f in ("promo", "event")]
    groups = placed.groupBy("model", id_token("unique_id", 0).alias("cat_id"), *flags)
    n = F.count(F.lit(1))
    return groups.agg(
        n.alias("n"), F.avg("e").alias("mean_error"), F.avg(F.abs("e")).alias("mean_abs_error"),
        ratio(F.sum(F.abs("e")), F.sum("y")).alias("wmape"), (F.count_if("large") / n).alias("large_share"))


def driver_days(calendar: DataFrame) -> DataFrame:
    """One row per `ds`: its fiscal week, benefit flags and the distinct names of its events."""
    flags = ["snap_CA", "snap_TX", "snap_WI"]
    names = F.array_union(F.collect_set("event_name_1"), F.collect_set("event_name_2"))
    return calendar.groupBy(F.col("date").alias("ds")).agg(F.max("wm_yr_wk").alias("wm_yr_wk"), *[F.max(f).alias(f) for f in flags], F.array_distinct(names).alias("events"))


def demand_drivers(daily: DataFrame, calendar: DataFrame, prices: DataFrame, weeks: int = 4) -> DataFrame:
    """How much events, benefit days and price promotions lift the daily sales of each department.

    A day with a driver is compared with the same weekday of the same series up to `weeks` weeks before
    and after, on days without that driver. Days that have no such neighbour are left out. A day counts
    once under each of its events. Departments are NULL for ids of another shape than five tokens.

    Promotions come as one short list of weeks per series, so the daily rows are shuffled once, by series.
    """
    promo = promotions(prices).where((F.size(F.split("item_id", "_")) == 3) & (F.size(F.split("store_id", "_")) == 2))
    promo = promo.groupBy(F.concat_ws("_", "item_id", "store_id").alias("unique_id")).agg(F.collect_set("wm_yr_wk").alias("_promo_weeks"))
    rows = daily.where("y is not null").select("unique_id", "ds", "y").join(F.broadcast(driver_days(calendar)), "ds", "left").join(promo, "unique_id", "left")
    state = id_token("unique_id", 3)
    flag = F.when(state == "CA", F.col("snap_CA")).when(state == "WI", F.col("snap_WI")).otherwise(F.col("snap_TX"))
    active = {"event": F.size("events") > 0, "benefit": flag == 1, "promo": F.array_contains("_promo_weeks", F.col("wm_yr_wk"))}
    day = F.datediff("ds", F.lit("1970-01-01").cast("date"))
    rows = rows.select("unique_id", "ds", "y", "events", F.pmod(day, F.lit(7)).alias("_weekday"), F.floor(day / 7).alias("_week"),
                       *[F.coalesce(on, F.lit(False)).alias(f"_{name}") for name, on in active.items()])
    # the day itself is inside the frame, but has the driver and so never counts
    near = Window.partitionBy("unique_id", "_weekday").orderBy("_week").rangeBetween(-weeks, weeks)
    found = rows.select("unique_id", "y", "events", *[F.when(F.col(f"_{d}"), F.avg(F.when(~F.col(f"_{d}"), F.col("y"))).over(near)).alias(d) for d in active])

    def named(driver: str) -> Column:
        names = F.col("events") if driver == "event" else F.array(F.lit(None).cast("string"))
        return F.transform(names, lambda name: F.struct(F.lit(driver).alias("driver"), name.alias("event_name"), F.col(driver).alias("expected")))

    each = F.concat(*map(named, active))
    lifted = found.where(F.coalesce(*active).isNotNull()).select(hierarchy_columns("unique_id")["dept_id"].alias("dept_id"), "y", F.explode(each).alias("_d"))
    groups = lifted.where("_d.expected is not null").groupBy("_d.driver", "_d.event_name", "dept_id")
    sums = groups.agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("units"), F.sum("_d.expected").alias("expected_units"))
    return sums.withColumn("lift", F.when(F.col("expected_units") > 0, F.round(F.col("units") / F.col("expected_units") - 1, 9)))
