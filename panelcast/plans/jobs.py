"""Jobs for ingestion, cleaning, timeline summaries, dimension joins, stage I/O and fault injection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import clean as CL
from panelcast.operators import faults as FA
from panelcast.operators import joins as JN
from panelcast.operators import timeline as TL
from panelcast.plans import prepare
from panelcast.sources import feed as FD
from panelcast.sources import wide as WD
from panelcast.sources.csv_io import csv_round_trip
from panelcast.sources.stage import StageStore
from panelcast.sources.tables import read_table, scan_panel, table_path
from panelcast.streaming.feed_ingest import start_panel_ingest

PANEL_COLS = prepare.PANEL_COLS
FEED_TABLES = ("demand_daily", "pos_feed")
WIDE_TABLES = ("daily_units_wide", "calendar_days")
UNITED_TABLES = FEED_TABLES + WIDE_TABLES


def _raw(spark, root):
    return read_table(spark, root, "demand_daily", PANEL_COLS)


def clean_daily_panel(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily panel, one row per series and day; written as a stage table with a count report."""
    return prepare.cleaned_daily(spark, root, mode="overwrite")


def weekly_panel(spark: SparkSession, root: str) -> DataFrame:
    """Sunday-to-Saturday weekly sums per series; written as a stage table."""
    prepare.cleaned_daily(spark, root, mode="keep")
    return prepare.weekly(spark, root, mode="overwrite")


def prepare_weekly_panel(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled weekly panel with hierarchy and weekly calendar; reused on restart when complete."""
    return prepare.prepared(spark, root, mode="keep")


def ingest_wide_units(spark: SparkSession, root: str) -> DataFrame:
    """Long dated panel from the wide day-column file; writes the panel and the static hierarchy table."""
    wide = read_table(spark, root, "daily_units_wide")
    cal = read_table(spark, root, "calendar_days", ["d", "date"])
    store = StageStore(spark)
    store.write(WD.static_table(wide), prepare._stage_name("wide_units_static", root, tables=WIDE_TABLES), mode="overwrite")
    return store.write(WD.wide_to_long(wide, cal), prepare._stage_name("wide_units_long", root, tables=WIDE_TABLES), mode="overwrite")


def coerce_feed_types(spark: SparkSession, root: str) -> DataFrame:
    """Typed date and units of each feed record with failure flags."""
    return FD.coerce_feed_types(read_table(spark, root, "pos_feed"))


def merge_feed_updates(spark: SparkSession, root: str) -> DataFrame:
    """Validate the store feed, quarantine bad records and upsert the latest valid counts into the daily panel.

    Quarantined records (with their reason) and the merged panel are written
    as stage tables. Only months that the feed touches are written; the others
    stay where the cleaned panel has them. The merge reads the cleaned panel,
    never its own output, so re-running with the same feed gives the same table.
    """
    base = prepare.daily_by_month(spark, root)
    merged = FD.merge_into_months(StageStore(spark), base, prepare._stage_name("merged_daily_panel", root, tables=FEED_TABLES), FD.winning_records(_checked_feed(spark, root)))
    return FD.merged_panel(merged)


def _checked_feed(spark: SparkSession, root: str) -> DataFrame:
    """Valid feed records; the others are written as a stage table with the reason."""
    checked = FD.validate_feed(read_table(spark, root, "pos_feed"))
    StageStore(spark).write(checked.where("reason is not null").select(*FD.QUARANTINE_COLS), prepare._stage_name("feed_quarantine", root, tables=FEED_TABLES), mode="overwrite")
    return checked.where("reason is null")


def feed_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The daily panel after every store feed delivery so far, merged one by one as a stream.

    It equals `merge_feed_updates` over the same records. Another call goes on
    with deliveries that came since; a changed sales history starts anew.
    """
    store, names = StageStore(spark), [prepare._stage_name(n, root) for n in ("streamed_panel", "streamed_quarantine")]
    base = prepare.daily_by_month(spark, root)
    # a stream reads folders or patterns, and the table may be a single file
    start_panel_ingest(spark, f"{table_path(root, 'pos_feed')[:-1]}[t]", base, *names).awaitTermination()
    return FD.merged_panel(store.read_parts(base if store.parts(names[0]) is None else names[0]))


def unite_sales_history(spark: SparkSession, root: str, mode: str = "overwrite") -> DataFrame:
    """The sales history, the wide delivery after it and the store feed as one daily panel.

    Where several of them report a series' day, the feed beats the wide
    delivery and that beats the history. Days that none reports stay absent.
    The panel and the rejected feed records are written as stage tables.
    """
    store, name = StageStore(spark), prepare._stage_name("united_daily_panel", root, tables=UNITED_TABLES)
    if mode == "keep" and store.exists(name):
        return store.read(name)
    wide = WD.wide_to_long(read_table(spark, root, "daily_units_wide"), read_table(spark, root, "calendar_days", ["d", "date"]))
    feed = FD.latest_feed_values(_checked_feed(spark, root))
    return store.write(FD.merge_by_rank({"panel": prepare.cleaned_daily(spark, root), "wide": wide, "feed": feed}), name, mode="overwrite")


def weekly_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Daily calendar aggregated to Sunday weeks with flags and event lists."""
    return TL.weekly_calendar(read_table(spark, root, "calendar_days"))


def weekly_benefit_days(spark: SparkSession, root: str) -> DataFrame:
    """Benefit-payment days per state and Sunday week."""
    return TL.weekly_benefit_days(read_table(spark, root, "calendar_days"))


def infer_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Modal step between distinct dates of the daily panel, and its label."""
    return TL.infer_frequency(read_table(spark, root, "demand_daily", ["ds"]))


def gap_diagnostics(spark: SparkSession, root: str, expected_step_days: int = 1) -> DataFrame:
    """Timeline gaps and surplus keys per series of the daily panel."""
    return TL.gap_diagnostics(read_table(spark, root, "demand_daily", ["unique_id", "ds"]),
                              expected_step_days=expected_step_days)


def series_spans(spark: SparkSession, root: str) -> DataFrame:
    """Dated rows, distinct dates, first and last date and total volume per series."""
    return TL.series_spans(read_table(spark, root, "demand_daily", ["unique_id", "ds", "y"]))


def series_per_date(spark: SparkSession, root: str) -> DataFrame:
    """Distinct series reporting on each date."""
    return TL.series_per_date(read_table(spark, root, "demand_daily", ["unique_id", "ds"]))


def hierarchy_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Weekly volume in total, per category and per department."""
    return TL.hierarchy_rollup(prepare.weekly(spark, root), read_table(spark, root, "series_attrs"))


def attach_prices(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned daily rows with the shelf price of their store, item and fiscal week."""
    return JN.attach_prices(prepare.cleaned_daily(spark, root),
                            read_table(spark, root, "calendar_days", ["date", "wm_yr_wk"]),
                            read_table(spark, root, "shelf_prices"))


def make_series_id(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row with series_id = item + '_' + store (NULL for orphans)."""
    return CL.make_series_id(_raw(spark, root), ("item_id", "store_id"))


def parse_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Category, department, item, state and store parsed from each distinct series id."""
    ids = read_table(spark, root, "series_attrs", ["unique_id"]).distinct()
    return CL.parse_hierarchy(ids)


def load_panel(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """A Parquet or CSV panel, typed and with the hierarchy of each series id; the daily panel if no path is given."""
    panel = scan_panel(spark, path or table_path(root, "demand_daily"))
    levels = CL.hierarchy_columns("unique_id")
    return panel.select("*", *[levels[c].alias(c) for c in ("cat_id", "dept_id", "item_id", "state_id", "store_id")])


def narrow_types(spark: SparkSession, root: str) -> DataFrame:
    """Smallest lossless type per column of the daily panel."""
    return CL.narrow_types_report(_raw(spark, root))


def sample_series(spark: SparkSession, root: str, n: int = 100, seed: int = 42) -> DataFrame:
    """All rows of exactly min(n, series) seeded-random series."""
    return FA.sample_series(_raw(spark, root), n, seed)


def parquet_stage(spark: SparkSession, root: str, name: str = "demand_daily_copy", mode: str = "keep") -> DataFrame:
    """Write the daily table as a named stage and return what is read back."""
    store = StageStore(spark)
    return store.write(_raw(spark, root), prepare._stage_name(name, root), mode=mode)


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of the backtest table through CSV with a header and an explicit schema."""
    bt = read_table(spark, root, "backtest_forecasts", ["unique_id", "cutoff", "ds", "model", "y", "y_pred"])
    store = StageStore(spark)
    import uuid
    path = f"{store.root}/{prepare._stage_name('csv_export', root, tables=('backtest_forecasts',))}/csv-{uuid.uuid4().hex[:12]}"
    return csv_round_trip(spark, bt, path)


def inject_nulls(spark: SparkSession, root: str, frac: float = 0.15, seed: int = 42) -> DataFrame:
    """Set floor(frac x zeros) zero targets to NULL."""
    return FA.inject_nulls(_raw(spark, root), frac, seed)


def inject_duplicates(spark: SparkSession, root: str, n: int = 150, seed: int = 42) -> DataFrame:
    """Append copies of min(n, rows) different rows."""
    return FA.inject_duplicates(_raw(spark, root), n, seed)


def drop_zero_rows(spark: SparkSession, root: str, frac: float = 0.02, seed: int = 42) -> DataFrame:
    """Remove floor(frac x zeros) zero-target rows."""
    return FA.drop_zero_rows(_raw(spark, root), frac, seed)


def drop_null_rows(spark: SparkSession, root: str, frac: float = 0.5, seed: int = 42) -> DataFrame:
    """Remove floor(frac x missing) rows with a missing target."""
    return FA.drop_null_rows(_raw(spark, root), frac, seed)


def inject_gaps(spark: SparkSession, root: str, frac: float = 0.02, seed: int = 42) -> DataFrame:
    """Remove floor(frac x candidates) interior zero rows."""
    return FA.inject_gaps(_raw(spark, root), frac, seed)


def stringify_columns(spark: SparkSession, root: str) -> DataFrame:
    """Date and target as text, as a raw file holds them."""
    return FA.stringify_columns(_raw(spark, root))


def corrupt_panel(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The full corruption chain with its defaults."""
    return FA.corrupt_panel(_raw(spark, root), seed=seed)
