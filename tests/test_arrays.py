"""Operators on series arrays against brute force: mutual information, tuned Croston and Croston at cutoffs."""

import datetime as dt
import math
import os
from collections import Counter

import numpy as np
import pytest

from panelcast.operators import arrays as A
from panelcast.operators.backtest import conformal_backtest_intervals
from panelcast.operators import features as FT
from panelcast.operators.profile import native_profile
from panelcast.plans import features, forecasting

START = dt.date(2021, 1, 3)


def week(k):
    return START + dt.timedelta(7 * k)


@pytest.fixture(scope="module")
def known():
    rng = np.random.default_rng(4)
    series = {f"s{k}": np.where(rng.random(120) < 0.2 + 0.1 * k, rng.integers(1, 9 + k, 120), 0).astype(float) for k in range(8)}
    return series | {"none": np.zeros(60), "flat": np.full(60, 3.0), "one": np.array([5.0]), "late": np.array([0, 0, 0, 2.0, 0]), "pair": np.array([1.0, 2.0, 1.0])}


@pytest.fixture(scope="module")
def panel(spark, known):
    rows = [(i, week(t), float(v)) for i, y in known.items() for t, v in enumerate(y)]
    return spark.createDataFrame(rows, "unique_id string, ds date, y double").repartition(5).persist()


def mutual_information(y, lag):
    b = [min(int((v - min(y)) / (max(y) - min(y)) * 8), 7) for v in y]
    pairs = list(zip(b[lag:], b[:-lag]))
    n, both, now, then = len(pairs), Counter(pairs), Counter(a for a, _ in pairs), Counter(c for _, c in pairs)
    return sum(k / n * math.log(k * n / (now[a] * then[c])) for (a, c), k in both.items())


def test_mutual_information(panel, known):
    got = {r.unique_id: r.mi_top5 for r in A.lag_mutual_information(A.series_arrays(panel)).collect()}
    assert got.keys() == known.keys()
    for i, y in known.items():
        y = y.tolist()
        each = [mutual_information(y, k) for k in range(1, 53) if len(y) - k >= 2] if max(y) > min(y) else []
        assert got[i] == (pytest.approx(sum(sorted(each)[-5:]), abs=1e-9) if each else None)


def croston(y, a, b):
    """The forecast after the last week, and the squared errors of those on the way."""
    z = p = None
    gap, errors = 0, 0.0
    for v in y:
        gap += 1
        if z is not None:
            errors += (v - z / p) ** 2
        if v > 0:
            z, p, gap = (v, gap, 0) if z is None else (z + a * (v - z), p + b * (gap - p), 0)
    return (z / p if z else 0.0), errors


def test_tuned_croston(panel, known):
    grid = [0.1, 0.15, 0.2, 0.3]
    for r in A.tuned_croston(A.series_arrays(panel), grid).collect():
        tried = [(round(croston(known[r.unique_id], a, b)[1], 9), a, b) for a in grid for b in grid]
        _, a, b = min(tried)
        assert (r.alpha_size, r.alpha_interval) == (a, b)
        assert r.forecast == pytest.approx(croston(known[r.unique_id], a, b)[0]) and r.last_ds == week(len(known[r.unique_id]) - 1)


def test_croston_at_cutoffs(panel, known):
    cuts = [week(k) for k in (2, 50, 119)]
    got = {(r.unique_id, r.cutoff): r.croston for r in A.croston_at_cutoffs(A.series_arrays(panel), cuts).collect()}
    want = {(i, c): croston(y[: (c - START).days // 7 + 1], 0.1, 0.1)[0] for i, y in known.items() for c in cuts if week(len(y) - 1) >= c}
    assert got == pytest.approx(want)


def test_croston_intervals_use_no_later_weeks(spark, known):
    """Changing every week after a cutoff changes no bound of that cutoff."""
    cut, y = week(93), known["s3"]

    def bounds(values):
        df = spark.createDataFrame([("a", week(t), float(v)) for t, v in enumerate(values)], "unique_id string, ds date, y double")
        rows = conformal_backtest_intervals(df, [cut], 13).where("model = 'CrostonClassic'").collect()
        return sorted((r.ds, r.y_pred, r.lower_80, r.upper_80, r.lower_95, r.upper_95) for r in rows)

    later = np.where(np.arange(120) > 93, y + 50, y)
    got = bounds(y)
    assert len(got) == 13 and got == bounds(later) and got[0][1] == pytest.approx(croston(y[:94], 0.1, 0.1)[0])
    inner = [abs(croston(y[: 94 - 13 * j], 0.1, 0.1)[0] - y[94 - 13 * j]) for j in (1, 2)]
    assert got[0][3] - got[0][1] == pytest.approx(min(inner) + 0.8 * abs(inner[0] - inner[1]))


def test_stored_states_give_the_forecasts(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    got = {(r.unique_id, r.model, r.ds): r.y_pred for r in forecasting.fit_predict(spark, root).collect()}
    models = {r.model for r in forecasting.fit_predict(spark, root).select("model").distinct().collect()}
    assert models == {"Naive", "MA4", "SN52", "CrostonClassic", "CrostonOptimized", "HW52"}
    jobs = (forecasting.forecast_naive, forecasting.forecast_window_average, forecasting.forecast_seasonal_naive, forecasting.forecast_croston, forecasting.forecast_croston_tuned)
    for job in jobs:
        want = {(r.unique_id, r.model, r.ds): r.y_pred for r in job(spark, root).collect()}
        assert want and {k: got[k] for k in want} == pytest.approx(want)


def test_profile_equals_its_feature_families(spark, data_root, panel):
    """The one-pass profile against the windowed features, which reference SQL checks."""
    for weeks in (panel, features.filled_weekly(spark, os.path.join(data_root, "sf0.001"))):
        got = native_profile(A.series_arrays(weeks))
        families = [FT.autocorrelation(weeks), FT.intermittency(weeks), FT.distribution_shape(weeks), FT.level_volatility(weeks), FT.iqr_outliers(weeks)]
        want = {r.unique_id: r.asDict() for r in families[0].collect()}
        for family in families[1:]:
            for r in family.collect():
                want[r.unique_id] |= r.asDict()
        rows = got.collect()
        assert len(rows) == len(want)
        for r in rows:
            for name, value in r.asDict().items():
                expected = want[r.unique_id][name]
                same = value == pytest.approx(expected, rel=1e-6, abs=1e-9) if isinstance(value, float) and expected is not None else value == expected
                assert same, (r.unique_id, name, value, expected)


def test_profile_reads_series_arrays_once(spark, data_root):
    series = features.series_arrays(spark, os.path.join(data_root, "sf0.001"))
    plan = native_profile(series)._jdf.queryExecution().executedPlan().toString()
    # the only exchange carries one array per series
    assert plan.count("Scan parquet") == 1 and plan.count("Exchange") == 1 and "Window" not in plan


def test_profile_builds_its_weeks_once(spark, data_root):
    """A filter on the weeks that a profile sums would compute all of them a second time."""
    series = features.series_arrays(spark, os.path.join(data_root, "sf0.001"))
    plan = native_profile(series)._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Filter" in line and "transform" in line for line in plan.splitlines())


def test_tuned_croston_shuffles_once(panel):
    plan = A.tuned_croston(A.series_arrays(panel).checkpoint())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_series_of_one_length_run_together(spark):
    """Series of a panel begin in any week, and a kernel call takes as long for one series as for many."""
    rows = [(f"s{i}", week(t), float(t)) for i in range(200) for t in range(1 + i % 10)]
    series = A.series_arrays(spark.createDataFrame(rows, "unique_id string, ds date, y double"))
    got = A.map_series(series, lambda _, ys: {"together": np.full(len(ys), float(len(ys)))}, "together double").collect()
    assert len(got) == 200 and np.mean([r.together for r in got]) > 8
