"""Ingest of wide one-column-per-day unit files (columns `d_<n>`)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_COL = re.compile(r"^d_[0-9]+$")
STATIC_COLS = ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")


def day_columns(wide: DataFrame) -> list[str]:
    """The day columns; fails when a non-static column does not match `d_<n>`."""
    days = [c for c in wide.columns if c not in STATIC_COLS]
    bad = [c for c in days if not DAY_COL.match(c)]
    if bad:
        raise ValueError(f"day columns must be named d_<n>: {bad}")
    return days


def wide_to_long(wide: DataFrame, calendar: DataFrame) -> DataFrame:
    """Long panel `unique_id, ds, y`: one row per series and dated day column.

    The calendar maps day labels to dates; it is one row per day, so it is
    broadcast. Day columns without a calendar date are dropped.
    """
    days = day_columns(wide)
    long = wide.select(F.col("id").alias("unique_id"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("d"), F.col(c).cast("double").alias("y")) for c in days])).alias("_c")).select(
        "unique_id", F.col("_c.d").alias("d"), F.col("_c.y").alias("y"))
    cal = F.broadcast(calendar.select("d", F.col("date").alias("ds")))
    return long.join(cal, "d", "inner").select("unique_id", "ds", "y")


def static_table(wide: DataFrame) -> DataFrame:
    """One row per distinct id with its hierarchy columns."""
    return wide.select(F.col("id").alias("unique_id"), "item_id", "dept_id", "cat_id", "store_id", "state_id") \
        .dropDuplicates(["unique_id"])
