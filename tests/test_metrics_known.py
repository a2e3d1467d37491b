"""Known answers for the accuracy metrics on a tiny hand-made backtest."""

import datetime as dt

import pytest

from panelcast.operators import evaluate as E

C1, C2 = dt.date(2024, 1, 7), dt.date(2024, 4, 7)


def rows(split_a1=False):
    # fold totals: (series, cutoff, actual, SN52, M); includes a tie and a zero-demand fold
    folds = [("a", C1, 20, 16, 20), ("a", C2, 40, 50, 30), ("b", C1, 10, 15, 12), ("b", C2, 0, 2, 0)]
    out = []
    for sid, c, a, sn, m in folds:
        ds = c + dt.timedelta(days=7)
        if split_a1 and sid == "a" and c == C1:
            out += [(sid, c, ds, "SN52", 10.0, 8.0), (sid, c, ds + dt.timedelta(days=7), "SN52", 10.0, 8.0),
                    (sid, c, ds, "M", 10.0, 15.0), (sid, c, ds + dt.timedelta(days=7), "M", 10.0, 5.0)]
        else:
            out += [(sid, c, ds, "SN52", float(a), float(sn)), (sid, c, ds, "M", float(a), float(m))]
    return out


SCHEMA = "unique_id string, cutoff date, ds date, model string, y double, y_pred double"
EXPECTED = {
    ("a", "M"): (0.166667, -0.166667, 0.176777, 0.5, 0.066667),
    ("a", "SN52"): (0.233333, 0.1, 0.035355, 0.0, 0.0),
    ("b", "M"): (0.2, 0.2, None, 0.5, 0.5),
    ("b", "SN52"): (0.7, 0.7, None, 0.0, 0.0),
}


@pytest.mark.parametrize("split", [False, True])
def test_series_metrics(spark, split):
    df = spark.createDataFrame(rows(split), SCHEMA)
    got = {(r["unique_id"], r["model"]): r for r in E.evaluate_backtest(df).collect()}
    for key, (w, b, j, br, fva) in EXPECTED.items():
        r = got[key]
        assert r["wmape"] == pytest.approx(w, abs=1e-6)
        assert r["bias"] == pytest.approx(b, abs=1e-6)
        assert (r["jitter"] is None) if j is None else r["jitter"] == pytest.approx(j, abs=1e-6)
        assert r["beat_rate"] == pytest.approx(br)
        assert r["fva"] == pytest.approx(fva, abs=1e-6)


def test_portfolio(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    got = {r["model"]: r for r in E.portfolio_metrics(df).collect()}
    assert got["M"]["wmape"] == pytest.approx(0.171429, abs=1e-6)
    assert got["M"]["bias"] == pytest.approx(-0.114286, abs=1e-6)
    assert got["M"]["jitter"] == pytest.approx(0.176777, abs=1e-6)
    assert got["M"]["beat_rate_pct"] == pytest.approx(50.0)
    assert got["M"]["fva"] == pytest.approx(0.128571, abs=1e-6)
    assert got["SN52"]["wmape"] == pytest.approx(0.3)
    assert got["SN52"]["beat_rate_pct"] == 0.0
    assert got["SN52"]["fva"] == 0.0


def test_repeats_and_bounds_are_ignored(spark):
    base = rows()
    extra = base[:2] + [("a", C1, C1 + dt.timedelta(days=7), "SN52-lo-80", 20.0, 1.0),
                        ("a", C1, C1 + dt.timedelta(days=14), "M", None, 3.0)]
    df = spark.createDataFrame(base + extra, SCHEMA)
    got = {(r["unique_id"], r["model"]): r["wmape"] for r in E.evaluate_backtest(df).collect()}
    assert set(got) == set(EXPECTED)
    assert got[("a", "M")] == pytest.approx(0.166667, abs=1e-6)


def test_abs_bias_never_exceeds_wmape(spark):
    df = spark.createDataFrame(rows(True), SCHEMA)
    for r in E.evaluate_backtest(df).collect():
        if r["wmape"] is not None:
            assert abs(r["bias"]) <= r["wmape"] + 1e-12


def test_leaderboard_bands(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    out = E.governance_leaderboard(df).collect()
    assert {r["horizon_group"] for r in out} == {"1-4"}
    assert [r["model"] for r in out] == ["M", "SN52"]
