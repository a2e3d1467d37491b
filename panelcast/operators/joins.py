"""Dimension joins: hierarchy, calendar, prices, segments and benefit days.

Dimension tables whose size is bounded by the calendar (weekly calendar,
benefit days per week start) are broadcast. Dimensions that grow with the
number of series (the hierarchy) are left to adaptive execution, which turns
the join into a broadcast only when the runtime size is under
`spark.sql.autoBroadcastJoinThreshold`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.exprs import id_token
from panelcast.operators.timeline import benefit_days_from

HIERARCHY_COLS = ("item_id", "dept_id", "cat_id", "store_id", "state_id")


def unique_dimension(dim: DataFrame, key: str, cols: list[str], what: str = "dimension") -> DataFrame:
    """Distinct rows of a dimension, failing when one key maps to two different rows.

    The check is an expression inside the same job (`raise_error`), so no
    extra pass or collect is needed.
    """
    distinct = dim.select(key, *cols).distinct()
    counted = distinct.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in cols]
    )
    guard = F.when(
        F.col("_n") > 1,
        F.raise_error(F.concat(F.lit(f"{what}: key maps to several rows: "), F.col(key).cast("string"))),
    )
    return counted.select(key, *[(F.coalesce(guard.cast(dim.schema[c].dataType), F.col(c))).alias(c) for c in cols])


def attach_hierarchy(df: DataFrame, attrs: DataFrame, id_col: str = "unique_id",
                     cols=HIERARCHY_COLS) -> DataFrame:
    """Left join of the distinct hierarchy rows; fails on conflicting rows."""
    dim = unique_dimension(attrs, id_col, list(cols), "series_attrs")
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep).join(dim, id_col, "left")


def attach_segments(df: DataFrame, attrs: DataFrame, id_col: str = "unique_id",
                    cols=("cat_id", "store_id")) -> DataFrame:
    """Many-to-one label lookup; row count unchanged.

    Exact copies in `attrs` count once. An id with two different rows fails,
    whichever column they differ in.
    """
    dim = unique_dimension(attrs, id_col, [c for c in attrs.columns if c != id_col], "segment lookup")
    return df.join(dim.select(id_col, *cols), id_col, "left")


def attach_calendar(panel: DataFrame, weekly_cal: DataFrame, date_col: str = "ds") -> DataFrame:
    """Weekly calendar features by week label; row count unchanged.

    The weekly calendar holds one row per week of the calendar span, so it is
    broadcast.
    """
    cal_cols = [c for c in weekly_cal.columns if c != date_col]
    base = panel.select(*[c for c in panel.columns if c not in cal_cols])
    return base.join(F.broadcast(weekly_cal), date_col, "left")


def attach_prices(panel: DataFrame, calendar: DataFrame, prices: DataFrame) -> DataFrame:
    """Shelf price of each daily row's store, item and fiscal week.

    The daily calendar (one row per day) is broadcast; the price table grows
    with the data and is first reduced to one row per key (largest non-null
    price) with partial aggregation, then joined on the three keys. Each task
    looks its part of the prices up, so the many more sales are never sorted.
    """
    cal = F.broadcast(calendar.select(F.col("date").alias("ds"), "wm_yr_wk"))
    dated = panel.join(cal, "ds", "left")
    price = prices.groupBy("store_id", "item_id", "wm_yr_wk").agg(F.max("sell_price").alias("sell_price")).hint("shuffle_hash")
    return dated.join(price, ["store_id", "item_id", "wm_yr_wk"], "left").select(
        "unique_id", "ds", "y", F.col("wm_yr_wk").cast("int").alias("wm_yr_wk"), "sell_price"
    )


def state_of(uid: str = "unique_id"):
    """The state token of an item-store id (fourth `_` token)."""
    return id_token(uid, 3)


def attach_benefit_days(df: DataFrame, calendar: DataFrame, id_col: str = "unique_id",
                        date_col: str = "ds") -> DataFrame:
    """Benefit-day count of the series' state over the 7 days starting at `date_col`.

    CA and WI use their own flag and every other state uses TX. NULL when the
    week has no calendar days; `snap_ind` is snap_days > 0.
    """
    weeks = F.broadcast(benefit_days_from(calendar).withColumnRenamed("week_start", "_wk"))
    joined = df.join(weeks, F.col(date_col) == F.col("_wk"), "left")
    st = state_of(id_col)
    days = (F.when(st == "CA", F.col("snap_CA"))
            .when(st == "WI", F.col("snap_WI"))
            .otherwise(F.col("snap_TX"))).cast("int")
    return (joined.withColumn("snap_days", days)
            .withColumn("snap_ind", F.col("snap_days") > 0)
            .drop("_wk", "snap_CA", "snap_TX", "snap_WI"))
