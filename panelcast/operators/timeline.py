"""Timeline operators: weekly resampling, gap filling, calendars and spans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.exprs import week_start
from panelcast.operators.arrays import fill_series, spread_series

FREQ_LABELS = {1: "daily", 7: "weekly", 14: "biweekly", 28: "four-weekly", 30: "monthly", 31: "monthly"}
SNAP_STATES = ("CA", "TX", "WI")


def resample_weekly(df: DataFrame, id_col: str = "unique_id", date_col: str = "ds",
                    target_col: str = "y", week_start_day: str = "SUN") -> DataFrame:
    """Sum the target per series and week, labelled by the week's first day.

    A week whose rows are all NULL sums to 0; weeks without rows are absent. Days that
    `clean_daily_panel` packed by week are summed where they are.
    """
    if isinstance(df.schema[target_col].dataType, T.ArrayType):
        if week_start_day.upper() != "SUN":
            raise ValueError("packed weeks begin on Sunday")
        days = [F.coalesce(F.get(target_col, F.lit(k)), F.lit(0.0)) for k in range(7)]
        return df.select(id_col, date_col, sum(days[1:], days[0]).cast("double").alias(target_col))
    if week_start_day.upper() == "SUN":
        label = week_start(date_col)
    else:
        label = F.date_sub(F.next_day(F.col(date_col), week_start_day), 7)
    return (
        df.where(F.col(date_col).isNotNull())
        .groupBy(F.col(id_col).alias(id_col), label.alias(date_col))
        .agg(F.coalesce(F.sum(target_col), F.lit(0.0)).cast("double").alias(target_col))
    )


def fill_gaps(df: DataFrame, id_col: str = "unique_id", date_col: str = "ds", target_col: str = "y",
              step_days: int = 7, start: str | dt.date = "series", end: str | dt.date = "global",
              fill_value: float | None = None) -> DataFrame:
    """Complete each series' grid of dates at a fixed step.

    start "series" begins at each series' first date, "global" at the panel's
    first date; end "global" runs to the panel's last date, "series" to the
    series' own last. New rows get `fill_value` (NULL by default) and
    `is_gap` = 1; existing rows keep their target and `is_gap` = 0.

    Of weekly series arrays the missing weeks are added to each array. Here `end` is a date, and
    `start` a date or "series".
    """
    if "weeks" in df.columns:
        return fill_series(df, None if start == "series" else start, end, step_days, fill_value)
    first, last = F.min(date_col), F.max(date_col)
    d, step, order = F.col(date_col), int(step_days), Window.partitionBy(id_col).orderBy(date_col)
    # in date order, the least date so far is the series' first, and its last row holds its last date
    ends = {"_s": first.over(order.rowsBetween(Window.unboundedPreceding, 0)), "_e": d}
    if start == "global" or end == "global":
        g = df.agg(first.alias("_gs"), last.alias("_ge")).collect()[0]
        if g["_gs"] is None:
            return df.withColumn("is_gap", F.lit(0))
        if start == "global":
            ends["_s"] = F.lit(g["_gs"])
        if end == "global":
            ends["_e"] = F.lit(g["_ge"])
    # each row also brings the missing dates between itself and the next one; the first row, those before it
    rows = spread_series(df, id_col).withColumns(ends | {
        "_next": F.lead(date_col).over(order), "_more": F.lead(F.lit(True), 1, False).over(order), "_at": F.row_number().over(order)})
    after = F.when(d.isNull(), F.col("_s")).otherwise(F.date_add(d, 1))
    until = F.when(F.col("_next").isNotNull(), F.date_sub("_next", 1)).when(~F.col("_more"), F.col("_e"))

    def missing(low: Column, high: Column) -> Column:
        low = F.date_add(low, F.pmod(F.datediff(F.col("_s"), low), F.lit(step)))
        dates = F.when(low <= high, F.sequence(low, high, F.expr(f"INTERVAL {step} DAYS")))
        return F.transform(F.coalesce(dates, F.array().cast("array<date>")), lambda x: F.struct(x.alias("d"), F.lit(1).alias("gap")))

    none = F.array().cast("array<struct<d: date, gap: int>>")
    itself = F.when(F.pmod(F.datediff(d, "_s"), F.lit(step)) == 0, F.array(F.struct(d.alias("d"), F.lit(0).alias("gap")))).otherwise(none)
    before = F.when((F.col("_at") == 1) & d.isNotNull(), missing(F.col("_s"), F.date_sub(d, 1))).otherwise(none)
    # most rows stand on the grid with the next date one step ahead, and bring nothing but themselves
    alone = (F.pmod(F.datediff(d, "_s"), F.lit(step)) == 0) & (F.col("_next") == F.date_add(d, step)) & ((F.col("_at") > 1) | (F.col("_s") == d))
    grid = rows.withColumn("_g", F.explode(F.when(alone, F.array(F.struct(d.alias("d"), F.lit(0).alias("gap")))).otherwise(F.concat(before, itself, missing(after, until)))))
    fill = F.lit(fill_value).cast("double") if fill_value is not None else F.lit(None).cast("double")
    own = F.col("_g.gap") == 0
    others = [c for c in df.columns if c not in (id_col, date_col, target_col)]
    return grid.select(
        id_col, F.col("_g.d").alias(date_col), F.when(own, F.col(target_col)).otherwise(fill).alias(target_col),
        F.col("_g.gap").alias("is_gap"), *[F.when(own, F.col(c)).alias(c) for c in others])


def impute_zero(df: DataFrame, target_col: str = "y") -> DataFrame:
    """Flag missing targets in `is_gap` and fill them with 0."""
    missing = F.col(target_col).isNull().cast("int")
    gap = F.greatest(F.col("is_gap"), missing) if "is_gap" in df.columns else missing
    return df.withColumn("is_gap", gap).withColumn(target_col, F.coalesce(F.col(target_col), F.lit(0.0)))


def weekly_calendar(calendar: DataFrame, date_col: str = "date", week_start_day: str = "SUN") -> DataFrame:
    """Aggregate a daily calendar to weeks labelled by their first day.

    Fiscal week, month and year come from the earliest day where they are
    non-null; benefit-day flags take the weekly max; event names (and, on
    their own, event types) list distinct slot-1 values in date order followed
    by distinct slot-2 values in date order. The calendar has one row per day,
    so this aggregation is bounded by the calendar span.
    """
    d = F.col(date_col)
    label = week_start(d) if week_start_day.upper() == "SUN" else F.date_sub(F.next_day(d, week_start_day), 7)
    cols = set(calendar.columns)

    def first_nonnull(c):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), d)).alias(c)

    def ordered_distinct(c):
        items = F.array_sort(F.collect_list(F.when(F.col(c).isNotNull(), F.struct(d.alias("d"), F.col(c).alias("v")))))
        return F.array_distinct(F.transform(items, lambda s: s["v"]))

    aggs = [first_nonnull(c) for c in ("wm_yr_wk", "month", "year") if c in cols]
    aggs += [F.max(f"snap_{s}").cast("int").alias(f"snap_{s}") for s in SNAP_STATES if f"snap_{s}" in cols]
    for kind in ("name", "type"):
        a, b = f"event_{kind}_1", f"event_{kind}_2"
        if a in cols or b in cols:
            parts = [ordered_distinct(c) for c in (a, b) if c in cols]
            aggs.append(F.concat(*parts).alias(f"event_{kind}s"))
    return calendar.groupBy(label.alias("ds")).agg(*aggs)


def weekly_benefit_days(calendar: DataFrame, date_col: str = "date", label: str = "start") -> DataFrame:
    """Benefit-payment days per state and week (0 to 7).

    label "start" names a week by its opening Sunday; "end" by its closing
    Sunday, as pandas' W-SUN grouping does.
    """
    d = F.col(date_col)
    wk = week_start(d) if label == "start" else F.next_day(F.date_sub(d, 1), "SUN")
    weekly = calendar.groupBy(wk.alias("ds")).agg(
        *[F.sum(F.col(f"snap_{s}")).cast("int").alias(s) for s in SNAP_STATES]
    )
    return weekly.select("ds", F.stack(F.lit(len(SNAP_STATES)),
                                       *[x for s in SNAP_STATES for x in (F.lit(s), F.col(s))]
                                       ).alias("state_id", "snap_days"))


def benefit_days_from(calendar: DataFrame, date_col: str = "date") -> DataFrame:
    """Benefit days per state for the 7-day week starting on any calendar date.

    Each calendar day is credited to the 7 start dates whose week covers it,
    so a lookup works for any week start. Bounded by 7 x calendar days.
    """
    exploded = calendar.select(
        F.explode(F.sequence(F.date_sub(F.col(date_col), 6), F.col(date_col))).alias("week_start"),
        *[F.col(f"snap_{s}") for s in SNAP_STATES],
    )
    return exploded.groupBy("week_start").agg(
        *[F.sum(f"snap_{s}").cast("int").alias(f"snap_{s}") for s in SNAP_STATES]
    )


def distinct_dates(df: DataFrame, date_col: str = "ds") -> DataFrame:
    return df.where(F.col(date_col).isNotNull()).select(date_col).distinct()


def infer_frequency(df: DataFrame, date_col: str = "ds") -> DataFrame:
    """Most common step in days between neighbouring distinct dates (smallest on ties), and its label.

    The distinct dates of a panel are bounded by its time span, so the
    ordered window over them is small.
    """
    dates = distinct_dates(df, date_col)
    steps = dates.select(
        F.datediff(F.col(date_col), F.lag(date_col).over(Window.orderBy(date_col))).alias("step")
    ).where(F.col("step").isNotNull())
    counts = steps.groupBy("step").count()
    best = counts.agg(F.min_by("step", F.struct((-F.col("count")).alias("c"), F.col("step").alias("s"))).alias("step_days"))
    one = best
    label = F.lit(None).cast("string")
    for k, v in FREQ_LABELS.items():
        label = F.when(F.col("step_days") == k, F.lit(v)).otherwise(label)
    label = F.when(F.col("step_days").isNull(), F.lit(None)).otherwise(
        F.coalesce(label, F.concat(F.col("step_days").cast("string"), F.lit(" days"))))
    return one.select(F.col("step_days").cast("int").alias("step_days"), label.alias("label"))


def gap_diagnostics(df: DataFrame, id_col: str = "unique_id", date_col: str = "ds",
                    expected_step_days: int = 1) -> DataFrame:
    """Per series: gaps (steps longer than expected) and surplus rows per key."""
    dated = df.where(F.col(date_col).isNotNull())
    keys = dated.groupBy(id_col, date_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(id_col).orderBy(date_col)
    stepped = keys.withColumn("_step", F.datediff(F.col(date_col), F.lag(date_col).over(w)))
    per = stepped.groupBy(id_col).agg(
        F.count_if(F.col("_step") > expected_step_days).alias("n_gaps"),
        (F.sum("_n") - F.count(F.lit(1))).alias("duplicate_keys"),
    )
    ids = df.select(id_col).distinct()
    return ids.join(per, id_col, "left").select(
        id_col,
        F.coalesce(F.col("n_gaps"), F.lit(0)).cast("bigint").alias("n_gaps"),
        F.coalesce(F.col("duplicate_keys"), F.lit(0)).cast("bigint").alias("duplicate_keys"),
    )


def series_spans(df: DataFrame, id_col: str = "unique_id", date_col: str = "ds", target_col: str = "y") -> DataFrame:
    """Per series: dated rows, distinct dates, first and last date, total volume."""
    d = F.col(date_col)
    return df.groupBy(id_col).agg(
        F.count(d).alias("n_rows"),
        F.count_distinct(d).alias("n_dates"),
        F.min(d).alias("first_ds"),
        F.max(d).alias("last_ds"),
        F.coalesce(F.sum(target_col), F.lit(0.0)).cast("double").alias("total_y"),
    )


def series_per_date(df: DataFrame, id_col: str = "unique_id", date_col: str = "ds") -> DataFrame:
    """Distinct series with a row on each date.

    Distinct (date, series) pairs are formed first so that the count needs no
    per-date set of ids; a date with many series still spreads over tasks.
    """
    pairs = df.where(F.col(date_col).isNotNull()).select(date_col, id_col).distinct()
    return pairs.groupBy(date_col).agg(F.count(F.lit(1)).alias("n_series"))


def date_extremes(df: DataFrame, date_col: str = "ds", k: int = 5) -> DataFrame:
    """The k earliest and k latest distinct dates, with the span in weeks.

    Only 2k dates survive the two top-k steps; the span comes from the
    extremes among them, which are the global extremes.
    """
    dates = distinct_dates(df, date_col)
    first = (dates.orderBy(F.col(date_col).asc()).limit(k)
             .withColumn("rank", F.row_number().over(Window.orderBy(F.col(date_col).asc())))
             .withColumn("kind", F.lit("first")))
    last = (dates.orderBy(F.col(date_col).desc()).limit(k)
            .withColumn("rank", F.row_number().over(Window.orderBy(F.col(date_col).desc())))
            .withColumn("kind", F.lit("last")))
    both = first.unionByName(last)
    whole = Window.partitionBy(F.lit(1))
    span = (F.floor(F.datediff(F.max(date_col).over(whole), F.min(date_col).over(whole)) / 7) + 1).cast("bigint")
    return both.select("kind", F.col("rank").cast("int").alias("rank"), date_col, span.alias("span_weeks"))


def hierarchy_rollup(weekly: DataFrame, attrs: DataFrame, id_col: str = "unique_id",
                     date_col: str = "ds", target_col: str = "y") -> DataFrame:
    """Weekly volume in total, per category and per department, in one grouping-sets pass."""
    dim = attrs.select(id_col, "cat_id", "dept_id").distinct()
    joined = weekly.join(dim, id_col, "left")
    g = (joined.groupingSets([[date_col], [date_col, "cat_id"], [date_col, "cat_id", "dept_id"]],
                             date_col, "cat_id", "dept_id")
         .agg(F.sum(target_col).alias(target_col), F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 3, F.lit("total"))
             .when(F.col("_gid") == 1, F.lit("cat"))
             .otherwise(F.lit("dept")))
    out = g.select(level.alias("level"), "cat_id", "dept_id", date_col, F.col(target_col).cast("double").alias(target_col))
    # series without attributes count in the total only
    return out.where((F.col("level") == "total") | F.col("cat_id").isNotNull())
