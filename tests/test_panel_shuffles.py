"""How often the steps from daily sales to features of series move and sort rows."""

import datetime as dt

import pytest

from panelcast.operators import arrays, clean, features, forecast, joins, timeline


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def daily(spark):
    rows = [(f"A_1_{i}_CA_1", f"A_1_{i}", "CA_1", dt.date(2024, 1, 7) + dt.timedelta(days=d), float(d % 3)) for i in range(3) for d in range(0, 60, 1 + i)]
    return spark.createDataFrame(rows, "unique_id string, item_id string, store_id string, ds date, y double").checkpoint()


def test_cleaning_and_weekly_sums_share_one_shuffle(daily):
    assert plan(timeline.resample_weekly(clean.clean_daily_panel(daily.select("unique_id", "ds", "y")))).count("Exchange") == 1


def test_days_are_packed_by_week_before_the_shuffle(spark):
    """The same weekly sums as from cleaned days, with one row per series and week in the shuffle."""
    day = dt.date(2024, 1, 7)
    rows = [(f"s{i % 3}", day + dt.timedelta(days=i % 40), float(i % 7 - 1) if i % 5 else None) for i in range(200)]
    rows += [("s0", None, 5.0), ("empty", day, None), ("empty", day, None), ("one", day + dt.timedelta(days=6), 2.0), ("one", day + dt.timedelta(days=6), 1.0)]
    raw = spark.createDataFrame(rows, "unique_id string, ds date, y double").repartition(4).checkpoint()
    packed = timeline.resample_weekly(clean.clean_daily_panel(raw, by_week=True))
    steps = plan(packed).split("Exchange")
    assert len(steps) == 2 and "partial_min" in steps[1]
    assert sorted(packed.collect()) == sorted(timeline.resample_weekly(clean.clean_daily_panel(raw)).collect())


@pytest.mark.parametrize("start", ["series", "global"])
def test_gaps_of_series_arrays_are_filled_in_place(spark, start):
    first = dt.date(2024, 1, 7)
    weeks = {"a": (0, 1, 5), "b": (2,), "c": (3, 9), "d": range(10)}
    panel = spark.createDataFrame([(i, first + dt.timedelta(weeks=k), 1.0 + k) for i, ks in weeks.items() for k in ks], "unique_id string, ds date, y double")
    want = timeline.impute_zero(timeline.fill_gaps(panel, start=start)).select("unique_id", "ds", "y")
    series = arrays.series_arrays(panel).checkpoint()
    filled = timeline.fill_gaps(series, start=first if start == "global" else start, end=first + dt.timedelta(weeks=9), fill_value=0.0)
    assert "Exchange" not in plan(filled) and "Window" not in plan(filled)
    assert sorted(filled.selectExpr("unique_id", "inline(weeks)").collect()) == sorted(want.collect())
    assert {r.unique_id: (r.least, r.most) for r in filled.collect()}["c"] == (0.0, 10.0)


def test_gaps_next_to_dates_off_the_grid(spark):
    """A date between two steps has no place on the grid, and the step after it is missing."""
    first = dt.date(2024, 1, 7)
    panel = spark.createDataFrame([("a", first + dt.timedelta(days=k), 1.0) for k in (0, 3, 10, 14)], "unique_id string, ds date, y double")
    got = sorted((r.ds - first).days for r in timeline.fill_gaps(panel).collect())
    assert got == [0, 7, 14]


def test_gaps_are_filled_without_a_join(daily):
    filled = plan(timeline.fill_gaps(daily, step_days=1))
    assert filled.count("Exchange") == 1 and "Join" not in filled


def test_features_of_stored_series_move_only_arrays(daily):
    series = arrays.series_arrays(daily).checkpoint()
    assert sorted(arrays.series_rows(series).collect()) == sorted(daily.select("unique_id", "ds", "y").collect())
    for feature in (features.intermittency, features.autocorrelation):
        assert plan(feature(arrays.series_rows(series))).count("Exchange") == 1


def test_prices_are_looked_up_without_sorting_sales(spark, daily):
    calendar = spark.createDataFrame([(dt.date(2024, 1, 7), 1)], "date date, wm_yr_wk int")
    prices = spark.createDataFrame([("CA_1", "A_1_0", 1, 2.5)], "store_id string, item_id string, wm_yr_wk int, sell_price double")
    priced = joins.attach_prices(daily, calendar, prices)
    assert "ShuffledHashJoin" in plan(priced) and "SortMergeJoin" not in plan(priced)
    assert [r.unique_id for r in priced.where("sell_price = 2.5").collect()] == ["A_1_0_CA_1"]


def test_features_of_series_arrays_sort_no_weeks(daily):
    """The same features as from rows, without a window over the weeks."""
    series = arrays.series_arrays(daily).checkpoint()
    for feature in (lambda p: features.autocorrelation(p, (1, 5)), features.intermittency, lambda p: features.level_volatility(p, 5), lambda p: features.lumpiness(p, 8), features.permutation_entropy):
        assert "Window" not in plan(feature(series))
        got, want = ({r[0]: r[1:] for r in feature(p).collect()} for p in (series, daily))
        assert got.keys() == want.keys() and len(got) == 3
        for i, values in want.items():
            assert all(g == pytest.approx(w) if isinstance(w, float) else g == w for g, w in zip(got[i], values))


def test_series_without_gaps_are_not_built_anew(daily):
    """Filling gaps looks for missing dates and goes through no week of a series that has them all."""
    series = arrays.series_arrays(daily).checkpoint()
    assert "transform(weeks" not in plan(timeline.fill_gaps(series, step_days=1, end=dt.date(2024, 3, 6), fill_value=0.0))
