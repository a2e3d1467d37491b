"""NumPy kernels: planted patterns, fallbacks and edge cases."""

import numpy as np
import pytest

from panelcast.operators import kernels as K

T = np.arange(208)
PLANTED = 100 + 0.5 * T + 20 * np.sin(2 * np.pi * T / 52)


def truth(h):
    t = np.arange(208, 208 + h)
    return 100 + 0.5 * t + 20 * np.sin(2 * np.pi * t / 52)


def test_stl_recovers_trend_and_season():
    ts, ss = K.stl_strengths(PLANTED, 52)
    assert ts > 0.95 and ss > 0.95
    t, s, r = K.stl(PLANTED, 52)
    assert np.allclose(t + s + r, PLANTED)


def test_stl_needs_two_periods_and_variation():
    assert K.stl_strengths(PLANTED[:103], 52) == (None, None)
    assert K.stl_strengths(PLANTED[:104], 52)[0] is not None
    assert K.stl_strengths(np.full(120, 4.0), 52) == (None, None)


def test_holt_winters_continues_the_pattern():
    st = K.holt_winters_fit(PLANTED, 52)
    assert np.allclose(K.holt_winters_forecast(st, 13), truth(13), atol=0.5)
    assert K.holt_winters_fit(PLANTED[:100], 52) is None


def test_ets_and_theta_follow_the_level():
    fc, form = K.ets_forecast(PLANTED, 13)
    assert np.max(np.abs(fc - truth(13))) < 5
    th, _ = K.theta_forecast(PLANTED, 13)
    assert np.all(np.isfinite(th)) and abs(th.mean() - truth(13).mean()) < 25


def test_croston():
    y = np.array([0, 3, 0, 0, 5, 0, 2.0])
    # sizes 3, 5, 2 with intervals 2, 3, 2: z = 3.17, p = 2.09
    z = 3 + 0.1 * (5 - 3)
    z = z + 0.1 * (2 - z)
    p = 2 + 0.1 * (3 - 2)
    p = p + 0.1 * (2 - p)
    assert K.croston(y) == pytest.approx(z / p)
    assert K.croston(np.zeros(5)) == 0.0
    f, az, ap = K.croston_tuned(y)
    assert 0.1 <= az <= 0.3 and 0.1 <= ap <= 0.3 and f > 0


def test_spectral_entropy():
    sine = np.sin(2 * np.pi * np.arange(104) / 13)
    noise = np.random.default_rng(0).normal(size=104)
    assert K.spectral_entropy(sine) < K.spectral_entropy(noise)
    assert K.spectral_entropy(np.ones(10)) is None


def test_extended_features_are_finite_or_missing():
    f = K.extended_features(PLANTED)
    assert set(f) == set(K.EXTENDED_FEATURES)
    assert all(v is None or np.isfinite(v) for v in f.values())
    short = K.extended_features(np.array([1.0, 2.0]))
    assert short["series_length"] == 2.0


def test_extended_features_of_many_series_at_once():
    """Each row has the features that it has alone, and a constant row none that need movement."""
    rng = np.random.default_rng(5)
    ys = np.vstack([PLANTED[:130] + rng.random(130), rng.poisson(0.3, 130), np.full(130, 0.1), np.arange(130.0)])
    got = K.extended_features_of(ys)
    for i, y in enumerate(ys[:3]):
        alone = [np.nan if v is None else v for v in K.extended_features(y).values()]
        assert np.allclose([got[c][i] for c in K.EXTENDED_FEATURES], alone, rtol=1e-6, atol=1e-8, equal_nan=True)
    assert abs(got["x_acf1"][1] - np.corrcoef(ys[1, 1:], ys[1, :-1])[0, 1]) < 0.05
    assert got["crossing_points"][3] == 1 and got["flat_spots"][3] == 13
    assert np.isnan([got[c][2] for c in ("unitroot_pp", "arch_r2", "nonlinearity", "std1st_der")]).all()
