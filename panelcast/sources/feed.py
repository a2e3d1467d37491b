"""Store feed records: typing, validation and upsert into the daily panel.

Feed records arrive as text. A record is valid when its item is present, its
business date is exactly `YYYY-MM-DD` (after trimming) and a real date, and
its units are empty or `nan` (meaning missing) or a finite number >= 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.stage import StageStore

BEST_TYPE = "struct<received_at: timestamp, _u: double, record_id: bigint, units_num: double>"
QUARANTINE_COLS = ["record_id", "store_id", "item_id", "business_date", "units", "received_at", "batch_id", "reason"]
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _typed_fields() -> list:
    """Typed date and units of a feed record, with flags for what failed to parse."""
    d = F.trim(F.col("business_date"))
    ds = F.when(d.rlike(DATE_RE), F.try_to_date(d, "yyyy-MM-dd"))
    u = F.trim(F.col("units"))
    missing = u.isNull() | (u == "") | (F.lower(u) == "nan")
    num = F.when(u.rlike(NUMBER_RE), u.try_cast("double"))
    finite = num.isNotNull() & ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
    units = F.when(~missing & finite, num)
    return [ds.alias("ds"), units.alias("units_num"), ds.isNull().alias("bad_date"),
            (~missing & ~finite).alias("bad_units")]


def coerce_feed_types(feed: DataFrame) -> DataFrame:
    """Typed date and units per record, with flags for what failed to parse."""
    return feed.select(F.col("record_id").cast("bigint").alias("record_id"), *_typed_fields())


def validate_feed(feed: DataFrame) -> DataFrame:
    """All records with typed fields, the derived series id and a rejection reason (NULL when valid).

    A pure projection, so it runs inside the scan stage on a batch table and
    on a stream alike.
    """
    store = F.upper(F.trim(F.col("store_id")))
    typed = feed.select("record_id", "store_id", "item_id", "business_date", "units", "received_at", "batch_id",
                        *_typed_fields())
    reason = (F.when(F.col("item_id").isNull(), F.lit("missing_item"))
              .when(F.col("bad_date"), F.lit("bad_date"))
              .when(F.col("bad_units"), F.lit("bad_units"))
              .when(F.col("units_num") < 0, F.lit("negative_units")))
    return typed.withColumn("store", store).withColumn(
        "unique_id", F.concat(F.col("item_id"), F.lit("_"), store)).withColumn("reason", reason)


def winning_records(valid: DataFrame) -> DataFrame:
    """Per (unique_id, ds), as `best`, the valid record with the latest arrival (then larger units, then larger record id).

    A max over a struct of the ordering keys picks the winner with partial
    aggregation, so a key sent many times still costs one row per task.
    """
    return valid.groupBy("unique_id", "ds").agg(F.max(F.struct(
        F.col("received_at"), F.coalesce(F.col("units_num"), F.lit(float("-inf"))).alias("_u"),
        F.col("record_id"), F.col("units_num"))).alias("best"))


def latest_feed_values(valid: DataFrame) -> DataFrame:
    """The units and the record id of every key's winning record."""
    return winning_records(valid).select("unique_id", "ds", F.col("best.units_num").alias("y"), F.col("best.record_id").alias("record_id"))


def upsert_panel(panel: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace or add panel rows by (unique_id, ds) from `updates`; tag the source."""
    return merge_by_rank({"panel": panel, "feed": updates})


def merge_by_rank(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per (unique_id, ds) found in any source; of several sources the last one wins.

    `source` names the winner, whose `y` counts even if it is NULL. All sources
    meet in one aggregation instead of a join for each.
    """
    ranked = [rows.select("unique_id", "ds", F.struct(F.lit(rank).alias("rank"), F.col("y").cast("double").alias("y"), F.lit(name).alias("source")).alias("_row"))
              for rank, (name, rows) in enumerate(sources.items())]
    best = reduce(DataFrame.union, ranked).groupBy("unique_id", "ds").agg(F.max("_row").alias("_row"))
    return best.select("unique_id", "ds", F.col("_row.y").alias("y"), F.col("_row.source").alias("source"))


def with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", F.date_format("ds", "yyyy-MM"))


def panel_rows(panel: DataFrame) -> DataFrame:
    """Panel rows in the form that `merge_into_months` updates: `best` is the record behind a row, if any."""
    return panel.select("unique_id", "ds", F.col("y").cast("double").alias("y"), F.lit(None).cast(BEST_TYPE).alias("best"))


def merge_into_months(store: StageStore, base: str, name: str, winners: DataFrame) -> DataFrame:
    """The panel of stage `base` with `winners` merged in, written as stage `name`; both may be the same.

    Only months with a winner are read and written. A record that came earlier
    but won stays, so merging deliveries one by one, in any order and more than
    once, ends like merging all records at once.
    """
    new = with_month(winners.select("unique_id", "ds", F.col("best.units_num").alias("y"), F.col("best").cast(BEST_TYPE).alias("best"))).persist()
    touched = [r[0] for r in new.select("month").distinct().collect()]
    known = with_month(store.read_parts(base, touched))
    # a row without a record has a NULL in `best`, which any record exceeds
    merged = known.unionByName(new).groupBy("unique_id", "ds", "month").agg(F.max(F.struct("best", "y")).alias("_row"))
    out = store.write_parts(merged.select("unique_id", "ds", "_row.y", "_row.best", "month"), name, "month", keep=store.parts(base))
    new.unpersist()
    return out


def merged_panel(rows: DataFrame) -> DataFrame:
    """The rows of a stage of months, with the source of each."""
    return rows.select("unique_id", "ds", "y", F.when(F.col("best").isNull(), "panel").otherwise("feed").alias("source"))
