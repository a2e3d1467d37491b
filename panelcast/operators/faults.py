"""Seeded fault injection on panels, for exercising data-quality gates at scale.

Every step changes an exact number of rows, chosen without replacement by a
seeded 64-bit hash of a row's content (see `panelcast.functions.selection.pick_rows`),
so the same seed changes the same rows however the input is split into files.
Rows are never shuffled for it: a step reads the panel to find the limit of the
hashes and then marks the rows in passing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.selection import pick_k, pick_rows
from panelcast.operators.quantiles import join_on_keys, per_group_table

ID, DS, Y = "unique_id", "ds", "y"
SERIES_TO_BROADCAST = 5_000_000


def _share(frac: float):
    return lambda total: math.floor(frac * total)


def inject_nulls(df: DataFrame, frac: float = 0.15, seed: int = 42) -> DataFrame:
    """Set floor(frac x zero targets) zero targets to NULL."""
    if not frac:
        return df
    m = pick_rows(df, _share(frac), seed, F.col(Y) == 0)
    return m.select(*[F.when(F.col("_picked"), F.lit(None).cast("double")).otherwise(F.col(Y)).alias(Y)
                      if c == Y else F.col(c) for c in df.columns])


def inject_duplicates(df: DataFrame, n: int = 150, seed: int = 42) -> DataFrame:
    """Append one exact copy of each of min(n, rows) different rows."""
    if not n:
        return df
    m = pick_rows(df, lambda total: min(int(n), total), seed)
    times = F.when(F.col("_picked"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return m.withColumn("_copy", F.explode(times)).select(*df.columns)


def _drop(df: DataFrame, cond, frac, seed) -> DataFrame:
    if not frac:
        return df
    return pick_rows(df, _share(frac), seed, cond).where(~F.col("_picked")).select(*df.columns)


def drop_zero_rows(df: DataFrame, frac: float = 0.02, seed: int = 42) -> DataFrame:
    """Remove floor(frac x zero-target rows) zero-target rows."""
    return _drop(df, F.col(Y) == 0, frac, seed)


def drop_null_rows(df: DataFrame, frac: float | None = None, seed: int = 42) -> DataFrame:
    """Remove floor(frac x missing-target rows) rows with a missing target."""
    return _drop(df, F.col(Y).isNull(), frac, seed)


def inject_gaps(df: DataFrame, frac: float | None = None, seed: int = 42) -> DataFrame:
    """Remove floor(frac x candidates) interior zero rows (never on a series' first or last date)."""
    if not frac:
        return df
    # one small row per series, so that the panel itself stays where it is
    ends = per_group_table(df.groupBy(ID).agg(F.min(DS).alias("_first"), F.max(DS).alias("_last")), SERIES_TO_BROADCAST)
    inner = (F.col(Y) == 0) & (F.col(DS) > F.col("_first")) & (F.col(DS) < F.col("_last"))
    return _drop(join_on_keys(df, ends, [ID]), inner, frac, seed).select(*df.columns)


def plain_decimal(y: Column) -> Column:
    """A double's shortest exact text without an exponent, always with a fractional digit."""
    text = y.cast("string")
    parts = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign, power = F.regexp_extract(text, parts, 1), F.regexp_extract(text, parts, 4).try_cast("int")
    tail = F.regexp_extract(text, parts, 3)
    digits = F.concat(F.regexp_extract(text, parts, 2), F.when(tail == "0", F.lit("")).otherwise(tail))
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(sign, F.rpad(digits, power + 1, F.lit("0")), F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    # hardly any target has an exponent, so the others never meet the patterns
    return F.when(~text.contains("E"), text).when(power < 0, small).otherwise(large)


def stringify_columns(df: DataFrame) -> DataFrame:
    """Date as YYYY-MM-DD text; target as decimal text with a fractional digit, NULL as 'nan'."""
    y = F.col(Y).cast("double")
    text = F.when(y.isNull() | F.isnan(y), F.lit("nan")).otherwise(plain_decimal(y))
    return df.select(*[F.date_format(F.col(DS), "yyyy-MM-dd").alias(DS) if c == DS else text.alias(Y) if c == Y
                       else F.col(c) for c in df.columns])


def corrupt_panel(df: DataFrame, seed: int = 42, nulls: float | None = 0.15, duplicates: int | None = 150,
                  zero_drop: float | None = 0.02, null_drop: float | None = None, gaps: float | None = None,
                  stringify: bool = True) -> DataFrame:
    """Null injection, duplicates, zero drops, null drops, gaps and stringification, in that order.

    A parameter of None or 0 skips its step; each step counts on its own input.
    """
    out = df
    if nulls:
        out = inject_nulls(out, nulls, seed)
    if duplicates:
        out = inject_duplicates(out, duplicates, seed)
    if zero_drop:
        out = drop_zero_rows(out, zero_drop, seed)
    if null_drop:
        out = drop_null_rows(out, null_drop, seed)
    if gaps:
        out = inject_gaps(out, gaps, seed)
    if stringify:
        out = stringify_columns(out)
    return out


def sample_series(df: DataFrame, n: int = 100, seed: int = 42, broadcast_limit: int = 100_000) -> DataFrame:
    """All rows of exactly min(n, series) seeded-random series.

    The chosen ids are broadcast when n is at most `broadcast_limit`, else joined by shuffle.
    """
    ids = df.select(ID).distinct()
    chosen = pick_k(ids, int(n), seed, [ID]).where("_picked").select(ID)
    side = F.broadcast(chosen) if n <= broadcast_limit else chosen
    return df.join(side, ID, "left_semi")
