"""Stage tables, CSV round trips and store-feed parsing."""

import datetime as dt
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from panelcast.sources import feed as FD
from panelcast.sources.csv_io import csv_round_trip, write_csv
from panelcast.sources.stage import StageStore
from panelcast.sources.tables import scan_panel


def test_stage_keep_and_overwrite(spark):
    store = StageStore(spark)
    name = f"test-stage-{uuid.uuid4().hex[:8]}"
    a = spark.createDataFrame([(1, "x"), (1, "x"), (None, None)], "k int, v string")
    assert store.latest(name) is None
    got = store.write(a, name, mode="keep")
    assert sorted(got.collect(), key=str) == sorted(a.collect(), key=str)
    b = spark.createDataFrame([(2, "y")], "k int, v string")
    assert store.write(b, name, mode="keep").count() == 3
    assert store.write(b, name, mode="overwrite").collect() == b.collect()
    assert store.read(name).collect() == b.collect()


def test_partial_attempt_is_never_read(spark):
    store = StageStore(spark)
    name = f"test-partial-{uuid.uuid4().hex[:8]}"
    # a data folder without a commit record, as an interrupted job leaves it
    spark.range(5).write.parquet(f"{store.root}/{name}/data-partial")
    assert store.latest(name) is None
    assert store.write(spark.range(2), name, mode="keep").count() == 2


def test_csv_round_trip_is_exact(spark):
    store = StageStore(spark)
    df = spark.createDataFrame(
        [("a", dt.date(2024, 1, 7), 0.1, None), ("b", None, 1e-300, 12345678.125), (None, dt.date(1999, 12, 31), -0.0, 3.0)],
        "id string, ds date, x double, y double")
    back = csv_round_trip(spark, df, f"{store.root}/test-csv-{uuid.uuid4().hex[:8]}")
    assert back.schema == df.schema
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_csv_keeps_blanks_quotes_and_line_breaks(spark):
    texts = ["", " ", " a ", None, "two\nlines", 'say "x", then \\', '"', "null", "a,b", "\\N", "#x"]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "i int, a string, b string")
    back = csv_round_trip(spark, df, f"{StageStore(spark).root}/test-csv-{uuid.uuid4().hex[:8]}")
    assert sorted(back.collect(), key=lambda r: r.i) == df.collect()


FEED_SCHEMA = "record_id bigint, store_id string, item_id string, business_date string, units string, received_at timestamp, batch_id string"


def feed(spark):
    t = dt.datetime(2024, 1, 2, 8, 0)
    # made-up feed records covering the malformed shapes a store system sends
    return spark.createDataFrame([
        (1, " ca_1", "FOODS_1_001", "2024-01-01", " 3 ", t, "b1"),
        (2, "CA_1", "FOODS_1_001", "2024-01-01", "5.0", t + dt.timedelta(hours=1), "b1"),
        (3, "CA_1", "FOODS_1_001", "2024-01-02", "nan", t, "b1"),
        (4, "CA_1", "FOODS_1_001", "01/02/2024", "4", t, "b1"),
        (5, "CA_1", "FOODS_1_001", "2024-02-30", "4", t, "b1"),
        (6, "CA_1", None, "2024-01-01", "4", t, "b1"),
        (7, "CA_1", "FOODS_1_001", " 2024-01-03 ", "abc", t, "b1"),
        (8, "CA_1", "FOODS_1_001", "2024-01-03", "", t, "b1"),
        (9, "CA_1", "FOODS_1_001", "2024-01-04", "-2", t, "b1"),
        (10, "CA_1", "FOODS_1_001", "2024-01-01", "7", t + dt.timedelta(hours=1), "b2"),
    ], FEED_SCHEMA)


def test_coerce_feed_types(spark):
    got = {r.record_id: r for r in FD.coerce_feed_types(feed(spark)).collect()}
    assert got[1].ds == dt.date(2024, 1, 1) and got[1].units_num == 3.0 and not got[1].bad_units
    assert got[3].units_num is None and not got[3].bad_units
    assert got[4].bad_date and got[5].bad_date
    assert got[7].ds == dt.date(2024, 1, 3) and got[7].bad_units
    assert got[8].units_num is None and not got[8].bad_units
    assert got[9].units_num == -2.0


def test_latest_valid_value_wins_and_merge_is_idempotent(spark):
    checked = FD.validate_feed(feed(spark))
    reasons = {r.record_id: r.reason for r in checked.collect()}
    assert reasons[6] == "missing_item" and reasons[9] == "negative_units" and reasons[7] == "bad_units"
    latest = {(r.unique_id, r.ds): r.y for r in FD.latest_feed_values(checked.where("reason IS NULL")).collect()}
    # records 2 and 10 arrive together; the larger count wins
    assert latest[("FOODS_1_001_CA_1", dt.date(2024, 1, 1))] == 7.0
    assert latest[("FOODS_1_001_CA_1", dt.date(2024, 1, 2))] is None
    panel = spark.createDataFrame([("FOODS_1_001_CA_1", dt.date(2024, 1, 1), 1.0), ("X_CA_1", dt.date(2024, 1, 1), 2.0)],
                                  "unique_id string, ds date, y double")
    updates = FD.latest_feed_values(checked.where("reason IS NULL"))
    once = FD.upsert_panel(panel, updates)
    twice = FD.upsert_panel(once.select("unique_id", "ds", "y"), updates)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.where(F.col("source") == "feed").count() == 3


def test_panel_loads_alike_from_parquet_and_csv(spark, tmp_path):
    ids = ["A_1_2_CA_3", 'x "y"\nz', " a ", "A_1_2_CA_3"]
    ys = [1.5, float("nan"), None, float("inf")]
    rows = [(i, dt.date(2023, 1, 1) if y else None, y, 7) for i, y in zip(ids, ys)]
    panel = spark.createDataFrame(rows, "unique_id string, ds date, y double, other int")
    panel.write.parquet(str(tmp_path / "p"))
    write_csv(panel, str(tmp_path / "c"))
    want = sorted([(i, d, 1.5 if y == 1.5 else None) for i, d, y, _ in rows], key=str)
    for folder in ("p", "c"):
        assert sorted(map(tuple, scan_panel(spark, str(tmp_path / folder)).collect()), key=str) == want


def test_panel_with_bad_dates_or_columns_fails(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("unique_id,ds,y\na,2023-02-30,1\n")
    (tmp_path / "short.csv").write_text("unique_id,ds\na,2023-02-03\n")
    (tmp_path / "text.csv").write_text("unique_id,ds,y\na,,nan\nb,2023-02-03,1e2\nc,2023-02-03,1d\n")
    with pytest.raises(Exception, match="not a date: 2023-02-30"):
        scan_panel(spark, str(tmp_path / "bad.csv")).collect()
    with pytest.raises(ValueError, match="no column y"):
        scan_panel(spark, str(tmp_path / "short.csv"))
    with pytest.raises(AnalysisException):
        scan_panel(spark, str(tmp_path / "absent.csv"))
    day = dt.date(2023, 2, 3)
    assert sorted(map(tuple, scan_panel(spark, str(tmp_path / "text.csv")).collect())) == [("a", None, None), ("b", day, 100.0), ("c", day, None)]
