"""Operators on whole series held as arrays: one row per series, so no later step shuffles weeks again.

A series is bounded by its number of weeks. What a formula allows is a Spark expression; work on every
pair of weeks or constants runs as NumPy kernels on many series at once (`map_series`).
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import panelcast
from panelcast.operators.kernels import croston_fits, lag_information

# ship the package's functions with the task closures, so workers need no install; code that runs
# inside tasks therefore refers to functions by name, never through a module object
cloudpickle.register_pickle_by_value(sys.modules[panelcast.__name__])

ID, DS, Y = "unique_id", "ds", "y"
#: smoothing constants that tuned Croston tries for demand sizes and for intervals
CROSTON_GRID = [k / 100 for k in range(10, 31)]


def series_arrays(panel: DataFrame) -> DataFrame:
    """Per series: `weeks`, an array of `ds` and `y` in date order, with `least`, `most` and `last_ds`.

    Series arrays are returned as they are.
    """
    if "weeks" in panel.columns:
        return panel
    return spread_series(panel.select(ID, DS, Y)).groupBy(ID).agg(
        F.sort_array(F.collect_list(F.struct(DS, F.col(Y).cast("double").alias(Y)))).alias("weeks"),
        F.min(Y).cast("double").alias("least"), F.max(Y).cast("double").alias("most"), F.max(DS).alias("last_ds"))


def fill_series(series: DataFrame, first: dt.date | None, last: dt.date, step_days: int = 7, fill_value: float | None = None) -> DataFrame:
    """Series arrays with every missing date up to `last`, and from `first` on if it is given.

    The dates of each series must be distinct and lie on one grid of `step_days`, as those of weekly sums do.
    """
    value = F.lit(fill_value).cast("double")
    begin = F.col("weeks")[0][DS] if first is None else F.least(F.lit(first), F.col("weeks")[0][DS])
    dates = F.sequence(begin, F.greatest(F.lit(last), "last_ds"), F.expr(f"interval {step_days} days"))
    # few series lack a date, so only their arrays are built anew
    some = F.size("missing") > 0
    added = F.transform("missing", lambda d: F.struct(d.alias(DS), value.alias(Y)))
    return series.withColumn("missing", F.array_except(dates, F.col("weeks")[DS])).select(
        ID, F.when(some, F.array_sort(F.concat("weeks", added))).otherwise(F.col("weeks")).alias("weeks"),
        F.when(some, F.least("least", value)).otherwise(F.col("least")).alias("least"),
        F.when(some, F.greatest("most", value)).otherwise(F.col("most")).alias("most"),
        F.greatest(F.lit(last), "last_ds").alias("last_ds"))


def spread_series(rows: DataFrame, id_col: str = ID) -> DataFrame:
    """Rows dealt by series over all shuffle partitions, so that later steps on whole series move nothing.

    The number of partitions is fixed: rows of a panel take so little room in a shuffle that partitions
    sized by it would be merged until a task has to sort many times its memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.col(id_col))


def series_rows(series: DataFrame) -> DataFrame:
    """The panel that series arrays were made from. Only arrays are shuffled, and steps on whole series move no rows."""
    return spread_series(series.select(ID, "weeks")).select(ID, F.inline("weeks"))


def dealt_series(panel: DataFrame) -> DataFrame:
    """The series arrays of a panel, or stored ones, dealt over all shuffle partitions."""
    return spread_series(panel) if "weeks" in panel.columns else series_arrays(panel)


def dealt_by_length(series: DataFrame) -> DataFrame:
    """Series arrays dealt evenly over all shuffle partitions, with those of similar length together."""
    parts = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return series.repartitionByRange(parts, F.size("weeks"), F.xxhash64(ID))


def dealt_rows(panel: DataFrame) -> DataFrame:
    """The rows of a panel, or of its series arrays, dealt by series."""
    return series_rows(panel) if "weeks" in panel.columns else spread_series(panel)


def _column(values: np.ndarray | list, depth: int) -> pa.Array:
    """One value per row; NaN is NULL. A further axis than `depth` makes lists."""
    if isinstance(values, list):
        return pa.array(values)
    flat = pa.array(values.ravel(), from_pandas=True)
    if values.ndim <= depth:
        return flat
    return pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, values.shape[-1], dtype=np.int32), flat)


def map_series(series: DataFrame, run: Callable[[np.ndarray, np.ndarray], dict | None], schema: str, at_once: int = 64) -> DataFrame:
    """The id and last date of every series with what `run` finds for it.

    `run(days, ys)` gets up to `at_once` series of equal length as the rows of two arrays, their dates as
    days since 1970 and their values, and returns the columns of `schema`. Each has one entry per series or,
    with a second axis, the same number of rows for every series; a third axis makes lists. A result of
    None leaves these series out. Series are dealt by length first: a call takes about as long for one
    series as for many, and in a large panel series begin in any week.
    """
    table = dealt_by_length(series).select(ID, "last_ds", F.transform("weeks", lambda w: F.unix_date(w[DS])).alias("days"), F.transform("weeks", lambda w: w[Y]).alias("ys"))
    fields = T.StructType(table.schema.fields[:2] + T.StructType.fromDDL(schema).fields)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            lists = part.column("ys")
            starts, sizes = np.asarray(lists.offsets)[:-1], np.asarray(lists.value_lengths())
            first = np.asarray(part.column("days").offsets)[:-1]
            ys = lists.values.to_numpy(zero_copy_only=False).astype(float)
            days = part.column("days").values.to_numpy(zero_copy_only=False)
            for n in np.unique(sizes):
                equal = np.flatnonzero(sizes == n)
                for lo in range(0, len(equal), at_once):
                    rows = equal[lo:lo + at_once]
                    found = run(days[first[rows, None] + np.arange(n)], ys[starts[rows, None] + np.arange(n)])
                    if found is None:
                        continue
                    shapes = [v.shape for v in found.values() if isinstance(v, np.ndarray)]
                    each = shapes[0][1] if len(shapes[0]) > 1 else 1
                    at = pa.array(np.repeat(rows, each))
                    columns = [part.column(c).take(at) for c in (ID, "last_ds")] + [_column(v, len(shapes[0])) for v in found.values()]
                    yield pa.RecordBatch.from_arrays(columns, names=fields.names)

    return table.mapInArrow(batches, fields)


def lag_mutual_information(series: DataFrame, lags: int = 52, bins: int = 8, top: int = 5) -> DataFrame:
    """`mi_top5`: the sum of the `top` largest mutual informations (nats) between a series and its lags.

    Values are put in `bins` equal steps between the series' least and largest, and pairs of steps are
    counted per lag. NULL for constant series and those too short for two pairs.
    """
    def run(_, ys):
        return {"mi_top5": lag_information(ys, lags, bins, top)}

    return map_series(series, run, "mi_top5 double").drop("last_ds")


def tuned_croston(series: DataFrame, grid: list[float] = CROSTON_GRID) -> DataFrame:
    """Croston's forecast with the two constants of `grid` that fit a series best.

    Each pair of constants is judged by the squared errors of its one-step forecasts from the first demand
    on. Of equal pairs the smallest constants win. Weeks with more returns than sales count as weeks
    without demand. A series without demand has the forecast 0.
    """
    def run(_, ys):
        return dict(zip(("forecast", "alpha_size", "alpha_interval"), croston_fits(np.maximum(ys, 0), grid)))

    return map_series(series, run, "forecast double, alpha_size double, alpha_interval double")


def croston_at_cutoffs(series: DataFrame, cutoffs: list[dt.date], alpha: float = 0.1) -> DataFrame:
    """Croston's forecast as it stood at every cutoff: `unique_id`, `cutoff`, `croston`.

    One pass over a series keeps the smoothed size and interval and notes their ratio at each cutoff,
    so no fold is fitted anew and none sees later weeks.
    """
    asked = F.array(*[F.lit(c) for c in cutoffs])
    fold = f"""aggregate(weeks, struct(0D as z, 0D as p, 0D as gap, cast(array() as array<struct<cutoff: date, croston: double>>) as noted),
        (s, w) -> transform(array(struct(
            case when w.y > 0 then if(s.p = 0, w.y, s.z + {alpha}D * (w.y - s.z)) else s.z end as z,
            case when w.y > 0 then if(s.p = 0, s.gap + 1, s.p + {alpha}D * (s.gap + 1 - s.p)) else s.p end as p)),
            n -> struct(n.z as z, n.p as p, if(w.y > 0, 0D, s.gap + 1) as gap,
                        if(array_contains(asked, w.ds), concat(s.noted, array(struct(w.ds as cutoff, coalesce(try_divide(n.z, n.p), 0D) as croston))), s.noted) as noted))[0],
        s -> s.noted)"""
    return series.withColumn("asked", asked).select(ID, F.expr(f"inline({fold})"))
