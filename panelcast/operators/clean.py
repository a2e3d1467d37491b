"""Projections, filters and cleaning of raw panels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.exprs import id_token, week_start
from panelcast.operators.arrays import spread_series


def clean_daily_panel(df: DataFrame, id_col: str = "unique_id", date_col: str = "ds",
                      target_col: str = "y", by_week: bool = False) -> DataFrame:
    """One row per (series, day): undated rows dropped, repeats collapsed.

    The target of a repeated key is its smallest non-null value (NULL if all
    are NULL); item and store are the key's non-null value. Rows are dealt by
    series first: hardly any key repeats, so collapsing rows before the shuffle
    would sort each task's whole input to save next to nothing. A stored result
    has every series in one file, which later sums per series gain from.

    With `by_week` the same values come as one row per series and week: the date is the week's Sunday and
    the target an array of its seven days, NULL where a day has no value. Each task then packs its days
    before the shuffle, which moves about a seventh of the rows and no text columns.
    """
    if by_week:
        d, at = F.col(date_col), "_day"
        days = df.where(d.isNotNull()).select(id_col, week_start(d).alias(date_col), F.dayofweek(d).alias(at), target_col)
        least = [F.min(F.when(F.col(at) == k, F.col(target_col))) for k in range(1, 8)]
        return days.groupBy(id_col, date_col).agg(F.array(*least).alias(target_col))
    extra = [c for c in ("item_id", "store_id") if c in df.columns]
    return (
        spread_series(df.where(F.col(date_col).isNotNull()), id_col)
        .groupBy(id_col, date_col)
        .agg(F.min(target_col).alias(target_col), *[F.min(c).alias(c) for c in extra])
        .select(id_col, *extra, date_col, target_col)
    )


def make_series_id(df: DataFrame, columns: Iterable[str] = ("item_id", "store_id"), sep: str = "_",
                   out_col: str = "series_id") -> DataFrame:
    """Join id parts as text; NULL when any part is NULL (an orphan row)."""
    cols = list(columns)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown id columns: {missing}")
    parts = [F.col(c).cast("string") for c in cols]
    any_null = F.lit(False)
    for p in parts:
        any_null = any_null | p.isNull()
    return df.withColumn(out_col, F.when(~any_null, F.concat_ws(sep, *parts)))


def hierarchy_columns(id_col: str = "unique_id") -> dict[str, Column]:
    """Category, department, item, state and store of a five-token id; NULL for ids of another shape."""
    ok = F.size(F.split(F.col(id_col), "_")) == 5
    t = [id_token(id_col, i) for i in range(5)]
    return {
        "cat_id": F.when(ok, t[0]),
        "dept_id": F.when(ok, F.concat_ws("_", t[0], t[1])),
        "item_id": F.when(ok, F.concat_ws("_", t[0], t[1], t[2])),
        "state_id": F.when(ok, t[3]),
        "store_id": F.when(ok, F.concat_ws("_", t[3], t[4])),
    }


def parse_hierarchy(df: DataFrame, id_col: str = "unique_id") -> DataFrame:
    """The id with its five hierarchy columns. Pure projection, no join."""
    return df.select(id_col, *[c.alias(name) for name, c in hierarchy_columns(id_col).items()])


def select_point_forecasts(df: DataFrame, models: Iterable[str] | None = None,
                           model_col: str = "model") -> DataFrame:
    """Drop interval-bound models (names containing -lo or -hi); optionally keep a list."""
    m = F.col(model_col)
    cond = ~m.contains("-lo") & ~m.contains("-hi")
    if models is not None:
        cond = cond & m.isin(list(models))
    return df.where(cond)


def horizon_steps(ds: str = "ds", cutoff: str = "cutoff"):
    """Forecast step in weeks, unrounded: days(ds - cutoff) / 7."""
    return F.datediff(F.col(ds), F.col(cutoff)) / F.lit(7.0)


def filter_horizons(df: DataFrame, ranges=((1, 4),), ds: str = "ds", cutoff: str = "cutoff") -> DataFrame:
    """Keep rows whose step lies in any inclusive (lo, hi) range."""
    if not ranges:
        raise ValueError("at least one horizon range is needed")
    step = horizon_steps(ds, cutoff)
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | step.between(float(lo), float(hi))
    return df.where(cond)


_INT_TYPES = [("tinyint", -(2**7), 2**7 - 1), ("smallint", -(2**15), 2**15 - 1),
              ("int", -(2**31), 2**31 - 1), ("bigint", -(2**63), 2**63 - 1)]


def narrow_types_report(df: DataFrame) -> DataFrame:
    """Smallest lossless type per column, from one aggregation pass.

    Whole-number doubles map to the smallest integer type holding their range;
    other doubles become float when every value survives a 32-bit round trip.
    """
    numeric = [f for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    aggs = []
    for f in numeric:
        c = F.col(f.name)
        aggs += [
            F.min(c).alias(f"{f.name}__min"),
            F.max(c).alias(f"{f.name}__max"),
            F.count(c).alias(f"{f.name}__n"),
            F.count_if(c.isNotNull() & (c != F.floor(c))).alias(f"{f.name}__frac"),
            F.count_if(c.isNotNull() & (c.cast("float").cast("double") != c.cast("double"))).alias(f"{f.name}__f32"),
        ]
    stats = df.agg(*aggs) if aggs else None
    rows = []
    for f in df.schema.fields:
        current = f.dataType.simpleString()
        if f not in numeric:
            rows.append(F.struct(F.lit(f.name).alias("column"), F.lit(current).alias("current"),
                                 F.lit(current).alias("proposed")))
            continue
        lo, hi, n = F.col(f"{f.name}__min"), F.col(f"{f.name}__max"), F.col(f"{f.name}__n")
        whole = F.col(f"{f.name}__frac") == 0
        int_choice = F.lit("bigint")
        for name, a, b in reversed(_INT_TYPES):
            int_choice = F.when((lo >= a) & (hi <= b), F.lit(name)).otherwise(int_choice)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            proposed = (
                F.when(n == 0, F.lit(current))
                .when(whole & (lo >= -(2.0**63)) & (hi < 2.0**63), int_choice)
                .when(F.col(f"{f.name}__f32") == 0, F.lit("float"))
                .otherwise(F.lit("double" if not isinstance(f.dataType, T.FloatType) else current))
            )
        else:
            proposed = F.when(n == 0, F.lit(current)).otherwise(int_choice)
        rows.append(F.struct(F.lit(f.name).alias("column"), F.lit(current).alias("current"),
                             proposed.alias("proposed")))
    base = stats if stats is not None else df.sparkSession.range(1)
    return base.select(F.inline(F.array(*rows)))


def apply_narrow_types(df: DataFrame, report: DataFrame) -> DataFrame:
    """Cast each column to its proposed type (report collected: one row per column)."""
    plan = {r["column"]: r["proposed"] for r in report.collect()}
    return df.select(*[F.col(c).cast(plan.get(c, df.schema[c].dataType.simpleString())).alias(c)
                       for c in df.columns])
