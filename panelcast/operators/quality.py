"""Data-quality checks as DataFrames of check rows `key, status, value`.

Status is one of pass, warn, fail or info. Each suite is a handful of
aggregations whose one-row results are turned into check rows with
`inline(array(struct(...)))`, so no per-check job or driver loop is needed.
Reports union suites and mark every failure as blocking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.quantiles import exact_quantiles
from panelcast.operators.timeline import FREQ_LABELS, infer_frequency, series_per_date

ID, DS, Y = "unique_id", "ds", "y"
KNOWN_STEPS = tuple(FREQ_LABELS)


def check(key: str, status: Column | str, value: Column | float | None) -> Column:
    st = F.lit(status) if isinstance(status, str) else status
    v = value if isinstance(value, Column) else F.lit(value)
    return F.struct(F.lit(key).alias("key"), st.cast("string").alias("status"), v.cast("double").alias("value"))


def rows(one_row: DataFrame, checks: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into check rows."""
    return one_row.select(F.inline(F.array(*checks)))


def fail_if(cond: Column) -> Column:
    return F.when(cond, F.lit("fail")).otherwise(F.lit("pass"))


def warn_if(cond: Column) -> Column:
    return F.when(cond, F.lit("warn")).otherwise(F.lit("pass"))


def empty_checks(spark) -> DataFrame:
    return spark.createDataFrame([], "key string, status string, value double")


# ---------------------------------------------------------------- raw panel


def null_audit(df: DataFrame) -> DataFrame:
    """Missing values per column, orphan rows, duplicate rows and the zero-or-missing target share."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(df.columns)]
    orphan_cols = [c for c in ("item_id", "store_id") if c in df.columns]
    orphan = F.lit(False)
    for c in orphan_cols:
        orphan = orphan | F.col(c).isNull()
    aggs += [F.count_if(orphan).alias("orphans"), F.count(F.lit(1)).alias("rows"),
             F.avg(((F.col(Y) == 0) | F.col(Y).isNull()).cast("double")).alias("zom")]
    base = df.agg(*aggs)
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("d"))
    out = base.select(F.inline(F.array(
        *[F.struct(F.lit(f"null:{c}").alias("key"), F.col(f"n_{i}").cast("double").alias("value"))
          for i, c in enumerate(df.columns)],
        F.struct(F.lit("orphans").alias("key"), F.col("orphans").cast("double").alias("value")),
        F.struct(F.lit("zero_or_missing_share").alias("key"), F.col("zom").alias("value")),
        F.struct(F.lit("_rows").alias("key"), F.col("rows").cast("double").alias("value")),
    )))
    dup = distinct_rows.select(F.lit("_distinct").alias("key"), F.col("d").cast("double").alias("value"))
    both = out.unionByName(dup)
    # duplicates = rows - distinct rows, from the two one-row results
    w = Window.partitionBy(F.lit(1))
    total = F.max(F.when(F.col("key") == "_rows", F.col("value"))).over(w)
    dist = F.max(F.when(F.col("key") == "_distinct", F.col("value"))).over(w)
    marked = both.withColumn("_dup", total - dist)
    dups = marked.where(F.col("key") == "_rows").select(F.lit("duplicates").alias("key"), F.col("_dup").alias("value"))
    return marked.where(~F.col("key").startswith("_")).select("key", "value").unionByName(dups)


def check_target(df: DataFrame) -> DataFrame:
    """First-contact checks of the date and target columns."""
    schema = {f.name: f.dataType for f in df.schema.fields}
    out = []
    if DS in schema:
        out.append(check("date_type", "pass" if isinstance(schema[DS], (T.DateType, T.TimestampType,
                                                                        T.TimestampNTZType)) else "fail", None))
    else:
        out.append(check("date_type", "fail", None))
    if Y in schema:
        out.append(check("target_type", "pass" if isinstance(schema[Y], T.NumericType) else "fail", None))
    else:
        out.append(check("target_type", "fail", None))
    aggs = [F.count(F.lit(1)).alias("rows")]
    if DS in schema:
        aggs.append(F.count_if(F.col(DS).isNull()).alias("nd"))
    if Y in schema:
        y = F.col(Y).cast("double") if not isinstance(schema[Y], T.NumericType) else F.col(Y)
        aggs += [F.count_if(y < 0).alias("neg"), F.count_if(F.col(Y).isNull()).alias("ny"),
                 F.count_if(y == 0).alias("zero")]
    one = df.agg(*aggs)
    if DS in schema:
        out.append(check("missing_dates", fail_if(F.col("nd") > 0), F.col("nd")))
    if Y in schema:
        out += [check("negative_target", fail_if(F.col("neg") > 0), F.col("neg")),
                check("missing_target", warn_if(F.col("ny") > 0), F.col("ny")),
                check("zero_share", "info", F.try_divide(F.col("zero"), F.col("rows")))]
    return rows(one, out)


def check_keys(df: DataFrame) -> DataFrame:
    """Surplus rows per (series, date), shortest and longest series, unequal end dates."""
    dated = df.where(F.col(DS).isNotNull())
    keys = dated.groupBy(ID, DS).agg(F.count(F.lit(1)).alias("_n"))
    per = keys.groupBy(ID).agg(F.count(F.lit(1)).alias("_dates"), F.sum("_n").alias("_rows"), F.max(DS).alias("_end"))
    one = per.agg(
        (F.sum("_rows") - F.sum("_dates")).alias("surplus"), F.min("_dates").alias("short"),
        F.max("_dates").alias("long"), F.count_distinct("_end").alias("ends"))
    return rows(one, [
        check("surplus_keys", fail_if(F.coalesce(F.col("surplus"), F.lit(0)) > 0), F.coalesce(F.col("surplus"), F.lit(0))),
        check("shortest_series", "info", F.col("short")),
        check("longest_series", "info", F.col("long")),
        check("end_dates", warn_if(F.col("ends") > 1), F.col("ends")),
    ])


def _freq_status(step: Column, known_pass: int | None, unknown: str = "warn", other: str = "pass") -> Column:
    known = step.isin(*KNOWN_STEPS)
    if known_pass is None:
        return F.when(step.isNull() | ~known, F.lit(unknown)).otherwise(F.lit(other))
    return (F.when(step == known_pass, F.lit("pass")).when(known, F.lit(other)).otherwise(F.lit(unknown)))


def check_structure(df: DataFrame, attrs: DataFrame | None = None,
                    levels=("item_id", "dept_id", "cat_id", "store_id", "state_id")) -> DataFrame:
    """Date range in weeks, step, series count, cardinality per hierarchy level, series per date."""
    dated = df.where(F.col(DS).isNotNull())
    one = dated.agg(F.floor(F.datediff(F.max(DS), F.min(DS)) / 7).alias("weeks"),
                    F.count_distinct(ID).alias("series"))
    parts = [rows(one, [check("weeks", "info", F.col("weeks")), check("series", "info", F.col("series"))])]
    freq = infer_frequency(dated)
    parts.append(rows(freq, [check("step_days", _freq_status(F.col("step_days"), None, "warn", "info"), F.col("step_days"))]))
    if attrs is not None:
        lv = [c for c in levels if c in attrs.columns]
        a = attrs.agg(*[F.count_distinct(c).alias(c) for c in lv])
        parts.append(rows(a, [check(f"n_{c}", "info", F.col(c)) for c in lv]))
    spd = series_per_date(dated).agg(F.min("n_series").alias("lo"), F.max("n_series").alias("hi"))
    parts.append(rows(spd, [check("min_series_per_date", "info", F.col("lo")),
                            check("max_series_per_date", "info", F.col("hi"))]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_calendar(calendar: DataFrame | None) -> DataFrame:
    """Calendar present, its step, distinct events over both slots, benefit-day columns."""
    if calendar is None:
        raise ValueError("a calendar table is required")
    one = calendar.agg(F.count(F.lit(1)).alias("n"))
    parts = [rows(one, [check("calendar_rows", fail_if(F.col("n") == 0), F.col("n"))])]
    step = infer_frequency(calendar.select(F.col("date").alias(DS)))
    parts.append(rows(step, [check("calendar_step", _freq_status(F.col("step_days"), 1, "fail", "warn"), F.col("step_days"))]))
    slots = [c for c in ("event_name_1", "event_name_2") if c in calendar.columns]
    if slots:
        ev = calendar.select(F.explode(F.array(*[F.col(c) for c in slots])).alias("e")).where(F.col("e").isNotNull())
        parts.append(rows(ev.agg(F.count_distinct("e").alias("k")), [check("distinct_events", "info", F.col("k"))]))
    n_snap = len([c for c in calendar.columns if c.startswith("snap_")])
    parts.append(rows(one, [check("snap_columns", "info" if n_snap == 0 else "pass", float(n_snap))]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def panel_flags(df: DataFrame) -> DataFrame:
    """Flags emitted only when true: many zeros, missing targets, uneven series per date."""
    one = df.agg(F.avg(F.coalesce(F.col(Y) == 0, F.lit(False)).cast("double")).alias("zs"),
                 F.count_if(F.col(Y).isNull()).alias("ny"))
    spd = series_per_date(df).agg((F.max("n_series") - F.min("n_series")).alias("spread"))
    a = rows(one, [
        F.when(F.col("zs") > 0.30, check("high_zero_share", "warn", F.col("zs"))),
        F.when(F.col("ny") > 0, check("missing_target", "fail", F.col("ny"))),
    ])
    b = rows(spd, [F.when(F.col("spread") > 0, check("uneven_series_per_date", "warn", F.col("spread")))])
    return a.unionByName(b).where(F.col("key").isNotNull())


# ---------------------------------------------------------------- prepared panel


def check_target_prepared(df: DataFrame) -> DataFrame:
    """check_target plus constant series, robust outliers (MAD rule) and weekday regularity."""
    base = check_target(df)
    per = df.groupBy(ID).agg((F.count_distinct(Y) + F.max(F.col(Y).isNull().cast("int"))).alias("_k"))
    const = rows(per.agg(F.count_if(F.col("_k") <= 1).alias("c")), [check("constant_series", "info", F.col("c"))])
    med = exact_quantiles(df, [], Y, {"m": 0.5}).collect()[0]["m"]
    parts = [base, const]
    if med is not None:
        dev = df.select(F.abs(F.col(Y) - F.lit(med)).alias("_dev"))
        mad = exact_quantiles(dev, [], "_dev", {"mad": 0.5}).collect()[0]["mad"]
        if mad:
            score = F.abs(F.col(Y) - F.lit(med)) / (F.lit(1.4826) * F.lit(mad))
            o = df.agg(F.count_if(score > 10).alias("o"))
            parts.append(rows(o, [check("robust_outliers", warn_if(F.col("o") > 0), F.col("o"))]))
    wd = df.where(F.col(DS).isNotNull()).groupBy(F.weekday(DS).alias("wd")).agg(F.count(F.lit(1)).alias("n"))
    share = wd.agg(F.try_divide(F.max("n"), F.sum("n")).alias("s"))
    parts.append(rows(share, [check("modal_weekday", F.when(F.col("s") > 0.95, F.lit("pass")).otherwise(F.lit("warn")),
                                    F.col("s"))]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _series_steps(df: DataFrame, step_days: int) -> DataFrame:
    keys = df.where(F.col(DS).isNotNull()).groupBy(ID, DS).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(ID).orderBy(DS)
    return keys.withColumn("_step", F.datediff(F.col(DS), F.lag(DS).over(w)))


def check_timeline(df: DataFrame, expected_step_days: int = 7) -> DataFrame:
    """Duplicates, gaps, modal step per series, end dates, start dates and length spread."""
    st = _series_steps(df, expected_step_days)
    mode_step = st.where(F.col("_step").isNotNull()).groupBy(ID, "_step").agg(F.count(F.lit(1)).alias("_c")) \
        .groupBy(ID).agg(F.min_by("_step", F.struct((-F.col("_c")).alias("c"), F.col("_step").alias("s"))).alias("_mode"))
    per = st.groupBy(ID).agg(
        (F.sum("_n") - F.count(F.lit(1))).alias("_dup"), F.count_if(F.col("_step") > expected_step_days).alias("_gaps"),
        F.count(F.lit(1)).alias("_len"), F.min(DS).alias("_start"), F.max(DS).alias("_end"))
    per = per.join(mode_step, ID, "left")
    one = per.agg(
        F.sum("_dup").alias("dup"), F.sum("_gaps").alias("gaps"),
        F.count_if(F.col("_mode").isNotNull() & (F.col("_mode") != expected_step_days)).alias("odd"),
        F.count_distinct("_end").alias("ends"), F.count_distinct("_start").alias("starts"),
        F.max("_len").alias("longest")).withColumn("_one", F.lit(0))
    lens = exact_quantiles(per, [], "_len", {"p10": 0.1, "p50": 0.5}).select("p10", "p50", F.lit(0).alias("_one"))
    one = one.join(lens, "_one").drop("_one")
    return rows(one, [
        check("duplicate_keys", fail_if(F.col("dup") > 0), F.col("dup")),
        check("gaps", fail_if(F.col("gaps") > 0), F.col("gaps")),
        check("unexpected_modal_step", warn_if(F.col("odd") > 0), F.col("odd")),
        check("end_dates", warn_if(F.col("ends") > 1), F.col("ends")),
        check("start_dates", "info", F.col("starts")),
        check("p10_length_pct", "info", F.floor(F.lit(100.0) * F.floor(F.col("p10")) / F.col("longest"))),
        check("p50_length_pct", "info", F.floor(F.lit(100.0) * F.floor(F.col("p50")) / F.col("longest"))),
    ])


def check_panel(df: DataFrame, order_col: str, step_days: int = 7) -> DataFrame:
    """Structure of a prepared panel plus: dates that decrease within a series in stored order
    (`order_col` carries that order), and dates of the global grid without any series."""
    w = Window.partitionBy(ID).orderBy(order_col)
    dec = df.where(F.col(DS).isNotNull()).withColumn("_prev", F.lag(DS).over(w)).agg(
        F.count_if(F.col(DS) < F.col("_prev")).alias("d"))
    a = rows(dec, [check("decreasing_dates", warn_if(F.col("d") > 0), F.col("d"))])
    dates = df.where(F.col(DS).isNotNull()).select(DS).distinct()
    g = dates.agg(F.min(DS).alias("lo"), F.max(DS).alias("hi"), F.count(F.lit(1)).alias("k"))
    grid = g.select(((F.datediff("hi", "lo") / step_days).cast("long") + 1 - F.col("k")).alias("missing"))
    b = rows(grid, [check("dates_without_series", warn_if(F.col("missing") > 0), F.col("missing"))])
    return a.unionByName(b)


def check_calendar_join(df: DataFrame, indicators=("snap_CA", "snap_TX", "snap_WI", "event_names"),
                        recent: int = 8, threshold: float = 0.01) -> DataFrame:
    """Warn when the first present calendar column is missing overall or on the latest dates."""
    col = next((c for c in indicators if c in df.columns), None)
    if col is None:
        one = df.agg(F.count(F.lit(1)).alias("n"))
        return rows(one, [check("calendar_columns", "warn", 0.0)])
    miss = F.avg(F.col(col).isNull().cast("double"))
    overall = df.agg(miss.alias("m"))
    last = df.where(F.col(DS).isNotNull()).select(DS).distinct().orderBy(F.col(DS).desc()).limit(recent)
    rec = df.join(F.broadcast(last), DS, "left_semi").agg(miss.alias("m"))
    return rows(overall, [check("calendar_missing", warn_if(F.col("m") >= threshold), F.col("m"))]).unionByName(
        rows(rec, [check("calendar_missing_recent", warn_if(F.col("m") >= threshold), F.col("m"))]))


def check_readiness(df: DataFrame, expected_step_days: int = 7) -> DataFrame:
    """No gaps, no missing target, expected frequency, equal end dates, complete panel."""
    st = _series_steps(df, expected_step_days)
    per = st.groupBy(ID).agg(F.count_if(F.col("_step") > expected_step_days).alias("_g"), F.max(DS).alias("_end"))
    g = per.agg(F.sum("_g").alias("gaps"), F.count_distinct("_end").alias("ends"), F.count(F.lit(1)).alias("series"))
    one = df.agg(F.count_if(F.col(Y).isNull()).alias("ny"), F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(DS).alias("dates"))
    freq = infer_frequency(df)
    a = rows(g, [check("gaps", fail_if(F.col("gaps") > 0), F.col("gaps")),
                 check("end_dates", warn_if(F.col("ends") > 1), F.col("ends")),
                 check("_series", "info", F.col("series"))])
    b = rows(one, [check("missing_target", fail_if(F.col("ny") > 0), F.col("ny")),
                   check("_rows", "info", F.col("rows")), check("_dates", "info", F.col("dates"))])
    c = rows(freq, [check("frequency", F.when(F.col("step_days") == expected_step_days, F.lit("pass")).otherwise(F.lit("fail")),
                          F.col("step_days"))])
    allr = a.unionByName(b).unionByName(c)
    w = Window.partitionBy(F.lit(1))
    def v(k):
        return F.max(F.when(F.col("key") == k, F.col("value"))).over(w)
    complete = allr.withColumn("_c", v("_dates") * v("_series") - v("_rows")).where(F.col("key") == "_rows").select(
        F.lit("complete_panel").alias("key"), warn_if(F.col("_c") > 0).alias("status"), F.col("_c").alias("value"))
    return allr.where(~F.col("key").startswith("_")).unionByName(complete)


def snapshot(df: DataFrame) -> dict:
    """One-row panel summary as a dict of driver scalars (three small aggregations)."""
    one = df.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(ID).alias("n_series"),
        F.min(DS).alias("min_ds"), F.max(DS).alias("max_ds"),
        F.count_if(F.col(Y) == 0).alias("zeros"), F.count_if(F.col(Y).isNull()).alias("missing_y")).collect()[0]
    keys = df.groupBy(ID, DS).count().agg(F.count(F.lit(1)).alias("k")).collect()[0]["k"]
    step = infer_frequency(df).collect()[0]["step_days"]
    n = one["n_rows"]
    weeks = ((one["max_ds"] - one["min_ds"]).days // 7 + 1) if one["min_ds"] is not None else None
    return {"n_rows": n, "n_columns": len(df.columns), "n_series": one["n_series"], "min_ds": one["min_ds"],
            "max_ds": one["max_ds"], "n_weeks": weeks, "step_days": step,
            "zero_pct": (100.0 * one["zeros"] / n) if n else None, "missing_y": one["missing_y"],
            "duplicate_keys": n - keys}


SNAPSHOT_SCHEMA = ("n_rows bigint, n_columns int, n_series bigint, min_ds date, max_ds date, n_weeks bigint, "
                   "step_days int, zero_pct double, missing_y bigint, duplicate_keys bigint")


def report(suites: dict[str, DataFrame]) -> DataFrame:
    """Union of check suites with their section and a blocking flag on every failure."""
    out = None
    for section, df in suites.items():
        d = df.select(F.lit(section).alias("section"), "key", "status", "value")
        out = d if out is None else out.unionByName(d)
    return out.withColumn("blocking", F.col("status") == "fail")
