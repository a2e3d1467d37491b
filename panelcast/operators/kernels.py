"""NumPy kernels for per-series numerical work.

These run inside Spark tasks (see `arrays.map_series`); Spark partitions and
shuffles the work. Kernels that walk along a series take many series of equal
length at once, as the rows of a 2-D float array in date order, so that one
step serves all of them. Each has a short form for a single 1-D series.

Definitions follow the published methods:
  STL: Cleveland, Cleveland, McRae and Terpenning (1990), with local-linear
       loess throughout; strengths after Wang, Smith and Hyndman (2006).
  Croston (1972); Holt-Winters additive (Winters 1960); Theta
  (Assimakopoulos and Nikolopoulos 2000); exponential smoothing in
  state-space form with AICc selection (Hyndman et al. 2002).
Parameters are fitted by deterministic grids evaluated for all candidates at
once, so every fit is reproducible.
"""

from __future__ import annotations

import math

import numpy as np

# ---------------------------------------------------------------- loess / STL


class _TaskMemo(dict):
    """Per-process memo of weight matrices. It pickles as empty, so a task closure that
    refers to it never carries cached arrays to the executors."""

    def __reduce__(self):
        return (type(self), ())


_TRICUBE_MEMO = _TaskMemo()


def _tricube(n: int, span: int, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tricube weights of points 0..n-1 around evaluation positions lo..hi-1 (memoised per shape)."""
    key = (n, span, lo, hi)
    hit = _TRICUBE_MEMO.get(key)
    if hit is None:
        if len(_TRICUBE_MEMO) >= 256:
            _TRICUBE_MEMO.clear()
        hit = _TRICUBE_MEMO[key] = _tricube_weights(n, span, lo, hi)
    return hit


def _tricube_weights(n: int, span: int, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = np.arange(n, dtype=float)
    at = np.arange(lo, hi, dtype=float)
    q = min(span, n)
    d = np.abs(at[:, None] - x[None, :])
    h = np.partition(d, q - 1, axis=1)[:, q - 1]
    if span > n:
        h = h + (span - n) / 2.0
    h = np.maximum(h, 1e-12)
    u = np.clip(d / h[:, None], 0.0, 1.0)
    k = (1 - u ** 3) ** 3
    k.setflags(write=False)
    return k, x, at


def _loess(y: np.ndarray, w: np.ndarray, span: int, lo: int | None = None, hi: int | None = None) -> np.ndarray:
    """Local-linear loess along the last axis of y (at positions 0..n-1, weights w), evaluated at positions lo..hi-1."""
    n = y.shape[-1]
    lo = 0 if lo is None else lo
    hi = n if hi is None else hi
    k, x, at = _tricube(n, span, lo, hi)
    k, wx, wy = k.T, w * x, w * y
    s0, s1, s2 = w @ k, wx @ k, (wx * x) @ k
    t0, t1 = wy @ k, (wy * x) @ k
    den = s0 * s2 - s1 * s1
    safe0 = np.where(s0 > 0, s0, 1.0)
    ok = np.abs(den) > 1e-12 * np.maximum(s0 * s2, 1e-300)
    slope = np.where(ok, (s0 * t1 - s1 * t0) / np.where(ok, den, 1.0), 0.0)
    mean = np.where(s0 > 0, t0 / safe0, 0.0)
    xbar = np.where(s0 > 0, s1 / safe0, 0.0)
    return mean + slope * (at - xbar)


def _cycle_subseries(detr: np.ndarray, rw: np.ndarray, period: int, span: int) -> np.ndarray:
    """Loess of every cycle-subseries, extended one step at each end, laid out on n + 2 * period points.

    Subseries of equal length share one weight matrix, so they are smoothed in a single batched step.
    """
    n = detr.shape[-1]
    c = np.zeros((len(detr), n + 2 * period))
    by_len: dict[int, list[int]] = {}
    for j in range(min(period, n)):
        by_len.setdefault(len(range(j, n, period)), []).append(j)
    for m, starts in by_len.items():
        js = np.array(starts)[:, None]
        idx = js + period * np.arange(m)
        c[:, js + period * np.arange(m + 2)] = _loess(detr[:, idx], rw[:, idx], span, -1, m + 1)
    return c


def _moving_average(x: np.ndarray, k: int) -> np.ndarray:
    c = np.cumsum(np.insert(x, 0, 0.0, axis=-1), axis=-1)
    return (c[..., k:] - c[..., :-k]) / k


def _odd(v: float) -> int:
    v = int(math.ceil(v))
    return v if v % 2 == 1 else v + 1


def stl(y: np.ndarray, period: int, seasonal_span: int = 7, robust: bool = True,
        inner: int = 2, outer: int = 5):
    """Seasonal-trend decomposition by loess of one series, or of each row. Returns (trend, seasonal, remainder)."""
    y = np.asarray(y, dtype=float)
    if y.ndim == 1:
        return tuple(part[0] for part in stl(y[None], period, seasonal_span, robust, inner, outer))
    n = y.shape[1]
    ns = _odd(max(seasonal_span, 7))
    nl = _odd(period)
    nt = _odd(1.5 * period / (1 - 1.5 / ns))
    trend, season = np.zeros(y.shape), np.zeros(y.shape)
    rows, rw = np.arange(len(y)), np.ones(y.shape)  # series still being fitted, and the weights of their values
    for _ in range(outer if robust else 1):
        some, tr = y[rows], trend[rows]
        for _ in range(inner):
            c = _cycle_subseries(some - tr, rw, period, ns)
            lp = _moving_average(_moving_average(_moving_average(c, period), period), 3)
            lp = _loess(lp, np.ones((1, lp.shape[1])), nl)
            se = c[:, period:period + n] - lp[:, :n]
            tr = _loess(some - se, rw, nt)
        trend[rows], season[rows] = tr, se
        if robust:
            r = np.abs(some - tr - se)
            h = 6 * np.median(r, axis=1)
            # a remainder of rounding errors alone says nothing about outliers
            left = h > 1e-12 * np.abs(some).max(axis=1)
            if not left.any():
                break
            rows = rows[left]
            rw = (1 - np.clip(r[left] / h[left, None], 0, 1) ** 2) ** 2
    return trend, season, y - trend - season


def _strength(rest: np.ndarray, part: np.ndarray) -> np.ndarray:
    """1 - var(rest) / var(part + rest) of each row, at least 0."""
    both = np.var(part + rest, axis=1)
    return np.where(both > 0, np.maximum(0.0, 1 - np.var(rest, axis=1) / np.where(both > 0, both, 1.0)), 0.0)


def stl_strengths_of(ys: np.ndarray, period: int = 52) -> tuple[np.ndarray, np.ndarray]:
    """Trend and seasonal strength of each row; NaN when n < 2 periods, constant, or not finite."""
    out = np.full((2, len(ys)), np.nan)
    fit = np.flatnonzero(np.isfinite(ys).all(axis=1) & (ys != ys[:, :1]).any(axis=1)) if ys.shape[1] >= 2 * period else []
    if len(fit):
        t, s, r = stl(ys[fit], period)
        out[:, fit] = _strength(r, t), _strength(r, s)
    return out[0], out[1]


def stl_strengths(y: np.ndarray, period: int = 52):
    """(trend strength, seasonal strength) of one series; None where `stl_strengths_of` has NaN."""
    return tuple(_nan(v[0]) for v in stl_strengths_of(np.asarray(y, dtype=float)[None], period))


# ---------------------------------------------------------------- entropy / information


def spectral_entropies(ys: np.ndarray) -> np.ndarray:
    """Normalised Shannon entropy of the periodogram of each centred row; NaN if constant or under 4 values."""
    count, n = ys.shape
    m = n // 2
    if n < 4:
        return np.full(count, np.nan)
    p = np.abs(np.fft.fft(ys - ys.mean(axis=1, keepdims=True), axis=1)[:, 1:m + 1]) ** 2
    total = p.sum(axis=1)
    known = (ys != ys[:, :1]).any(axis=1) & (total > 0)
    p = p / np.where(known, total, 1.0)[:, None]
    return np.where(known, -(p * np.log(np.where(p > 0, p, 1.0))).sum(axis=1) / math.log(m), np.nan)


def spectral_entropy(y: np.ndarray):
    """`spectral_entropies` of one series; None where it has NaN."""
    return _nan(spectral_entropies(np.asarray(y, dtype=float)[None])[0])


def lag_information(ys: np.ndarray, lags: int = 52, bins: int = 8, top: int = 5) -> np.ndarray:
    """The sum of the `top` largest mutual informations (nats) between each row and its lags.

    Values are put in `bins` equal steps between the row's least and largest, and pairs of steps are
    counted per lag. NaN for constant rows and those too short for two pairs.
    """
    count, n = ys.shape
    least, most = ys.min(axis=1, keepdims=True), ys.max(axis=1, keepdims=True)
    varied = most > least
    b = np.minimum(np.floor((ys - least) / np.where(varied, most - least, 1.0) * bins), bins - 1)
    b = np.where(np.isfinite(b), b, 0).astype(np.int64)
    rows = np.arange(count)[:, None] * bins * bins
    spread = np.arange(n + 1) * np.log(np.maximum(np.arange(n + 1), 1))  # c ln c of every possible count
    each = []
    for lag in range(1, min(lags, n - 2) + 1):
        pairs = np.bincount((rows + b[:, lag:] * bins + b[:, :-lag]).ravel(), minlength=count * bins * bins).reshape(count, bins, bins)
        # over counts c of pairs, with row sums r and column sums s: sum(p ln(p / (p_r p_s))) =
        # (sum(c ln c) - sum(r ln r) - sum(s ln s)) / n + ln n
        margins = spread[pairs.sum(axis=2)].sum(axis=1) + spread[pairs.sum(axis=1)].sum(axis=1)
        each.append((spread[pairs].sum(axis=(1, 2)) - margins) / (n - lag) + math.log(n - lag))
    if not each:
        return np.full(count, np.nan)
    return np.where(varied[:, 0], np.sort(np.array(each), axis=0)[-top:].sum(axis=0), np.nan)


# ---------------------------------------------------------------- extended features


def _nan(v):
    return None if v is None or not np.isfinite(v) else float(v)


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """part / whole, NaN where the whole is not positive."""
    return np.where(whole > 0, part / np.where(whole > 0, whole, 1.0), np.nan)


def _acf(x: np.ndarray, nlags: int) -> np.ndarray:
    """Autocorrelations of each row at lags 0 to `nlags`; NaN for constant rows and lags beyond the row."""
    n = x.shape[1]
    out = np.full((len(x), nlags + 1), np.nan)
    d = x - x.mean(axis=1, keepdims=True)
    den = (d * d).sum(axis=1)
    for k in range(min(nlags, n - 1) + 1 if n > 1 else 0):
        out[:, k] = _share(np.einsum("ij,ij->i", d[:, k:], d[:, :n - k]), den)
    return out


def _squares(r: np.ndarray) -> np.ndarray:
    """The sum of the known squares of each row of correlations; NaN if the first is unknown."""
    return np.where(np.isnan(r[:, 0]), np.nan, np.nansum(r ** 2, axis=1))


def _pacf(x: np.ndarray, nlags: int) -> np.ndarray:
    """Partial autocorrelations of each row at lags 1 to `nlags` by the Durbin-Levinson recursion."""
    r = _acf(x, nlags)
    out = np.full((len(x), nlags), np.nan)
    going = ~np.isnan(r[:, 1:]).any(axis=1)
    r = np.where(going[:, None], r, 0.0)
    phi = r[:, 1:2]
    out[going, 0] = r[going, 1]
    for k in range(2, nlags + 1):
        den = 1 - np.einsum("ij,ij->i", phi, r[:, 1:k])
        going = going & (np.abs(den) >= 1e-12)
        last = np.where(going, (r[:, k] - np.einsum("ij,ij->i", phi, r[:, k - 1:0:-1])) / np.where(going, den, 1.0), 0.0)[:, None]
        out[going, k - 1] = last[going, 0]
        phi = np.concatenate([phi - last * phi[:, ::-1], last], axis=1)
    return out


def _unexplained(t: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
    """The squared error that the least-squares fit of each row of `t` on a constant and the same row of `columns` leaves."""
    x = np.stack([np.ones(t.shape), *columns], axis=2)
    u, size, _ = np.linalg.svd(x, full_matrices=False)
    u = u * (size > np.finfo(float).eps * max(x.shape[1:]) * size[:, :1])[:, None]
    rest = t - (u @ (t[:, None] @ u).transpose(0, 2, 1))[:, :, 0]
    return (rest * rest).sum(axis=1)


def _longest_runs(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The length of each row's longest run of equal values, and the value of the first such run."""
    at = np.arange(x.shape[1])
    new = np.diff(x, axis=1, prepend=x[:, :1] - 1) != 0
    run = at - np.maximum.accumulate(np.where(new, at, 0), axis=1) + 1
    return run.max(axis=1), x[np.arange(len(x)), run.argmax(axis=1)]


def _long_run_variance(e: np.ndarray) -> np.ndarray:
    """The variance of each row of residuals with Bartlett weights for their autocovariances."""
    n = e.shape[1]
    lags = int(4 * (n / 100) ** 0.25)
    weighted = [2 * (1 - k / (lags + 1)) * (e[:, k:] * e[:, :-k]).sum(axis=1) / n for k in range(1, lags + 1)]
    return sum(weighted, (e * e).sum(axis=1) / n)


def _hurst(x: np.ndarray) -> np.ndarray:
    """Hurst exponent of each row from rescaled-range slopes over dyadic window sizes."""
    count, n = x.shape
    sizes = [s for s in (8, 16, 32, 64, 128, 256) if s <= n]
    if len(sizes) < 2:
        return np.full(count, np.nan)
    rs = []
    for s in sizes:
        seg = x[:, :n // s * s].reshape(count, -1, s)
        dev = np.cumsum(seg - seg.mean(axis=2, keepdims=True), axis=2)
        each = _share(dev.max(axis=2) - dev.min(axis=2), seg.std(axis=2))
        known = ~np.isnan(each)
        rs.append(_share(np.where(known, each, 0.0).sum(axis=1), known.sum(axis=1)))
    place = np.log(sizes) - np.log(sizes).mean()
    return place @ np.log(rs) / (place @ place)


def _kpss(x: np.ndarray) -> np.ndarray:
    """KPSS level-stationarity statistic of each row with a Bartlett long-run variance."""
    n = x.shape[1]
    if n < 4:
        return np.full(len(x), np.nan)
    e = x - x.mean(axis=1, keepdims=True)
    s = np.cumsum(e, axis=1)
    return _share((s * s).sum(axis=1), n * n * _long_run_variance(e))


def _pp(x: np.ndarray) -> np.ndarray:
    """Phillips-Perron Z-alpha statistic of each row for a unit root (regression with constant)."""
    m = x.shape[1] - 1
    if m < 3:
        return np.full(len(x), np.nan)
    now, before = (v - v.mean(axis=1, keepdims=True) for v in (x[:, 1:], x[:, :-1]))
    sxx = (before * before).sum(axis=1)
    slope = _share((now * before).sum(axis=1), sxx)
    u = now - np.where(np.isnan(slope), 0.0, slope)[:, None] * before
    return m * (slope - 1) - 0.5 * _share((_long_run_variance(u) - (u * u).sum(axis=1) / m) * m * m, sxx)


EXTENDED_FEATURES = [
    "x_acf1", "x_acf10", "diff1_acf1", "diff1_acf10", "diff2_acf1", "diff2_acf10", "seas_acf1",
    "x_pacf5", "diff1x_pacf5", "diff2x_pacf5", "seas_pacf", "crossing_points", "flat_spots",
    "hurst", "unitroot_kpss", "unitroot_pp", "arch_acf", "arch_r2", "nonlinearity",
    "alpha", "beta", "trend", "seasonal_strength", "spike", "linearity", "curvature", "peak", "trough",
    "e_acf1", "e_acf10", "entropy", "lumpiness", "stability", "max_level_shift", "max_var_shift",
    "max_kl_shift", "std1st_der", "histogram_mode", "hw_alpha", "hw_beta", "hw_gamma", "series_length",
]


def extended_features_of(ys: np.ndarray, period: int = 52) -> dict[str, np.ndarray]:
    """About 43 features in the spirit of the FFORMA feature set, each with one value per row; NaN where undefined."""
    count, n = ys.shape
    f = {c: np.full(count, np.nan) for c in EXTENDED_FEATURES}
    f["series_length"] = np.full(count, float(n))
    if n < 3:
        return f
    d1, d2 = np.diff(ys), np.diff(ys, 2)
    low, high, sd = ys.min(axis=1, keepdims=True), ys.max(axis=1, keepdims=True), ys.std(axis=1)
    moved = (high > low)[:, 0]  # the deviation of equal numbers may differ from 0 by rounding
    for name, x in (("x", ys), ("diff1", d1), ("diff2", d2)):
        a = _acf(x, 10)
        f[f"{name}_acf1"], f[f"{name}_acf10"] = a[:, 1], _squares(a[:, 1:])
    if n > period:
        f["seas_acf1"] = _acf(ys, period)[:, period]
    for name, x, least in (("x_pacf5", ys, 0), ("diff1x_pacf5", d1, 7), ("diff2x_pacf5", d2, 7)):
        if x.shape[1] >= least:
            f[name] = _squares(_pacf(x, 5))
    if n > period + 1:
        f["seas_pacf"] = _pacf(ys, period)[:, -1]
    above = ys > np.median(ys, axis=1, keepdims=True)
    f["crossing_points"] = (above[:, 1:] != above[:, :-1]).sum(axis=1).astype(float)
    tenth = np.minimum(np.floor((ys - low) / np.where(high > low, high - low, 1.0) * 10), 9)
    f["flat_spots"] = _longest_runs(tenth)[0].astype(float)
    f["hurst"], f["unitroot_kpss"], f["unitroot_pp"] = _hurst(ys), _kpss(ys), np.where(moved, _pp(ys), np.nan)
    z = (ys - ys.mean(axis=1, keepdims=True)) / np.where(moved, sd, 1.0)[:, None]
    if n > 13:
        square = z * z
        f["arch_acf"] = np.where(moved, np.nansum(_acf(square, 12)[:, 1:] ** 2, axis=1), np.nan)
        t = square[:, 12:]
        spread = np.where((t != t[:, :1]).any(axis=1), ((t - t.mean(axis=1, keepdims=True)) ** 2).sum(axis=1), 0.0)
        f["arch_r2"] = np.where(moved, 1 - _share(_unexplained(t, [square[:, 12 - k:n - k] for k in range(1, 13)]), spread), np.nan)
        # nonlinearity: gain from quadratic and cubic lag terms over a linear AR(1)
        before, now = z[:, :-1], z[:, 1:]
        linear = _unexplained(now, [before])
        linear = np.where(linear > 1e-12, linear, 0.0)  # of a perfect fit only rounding errors are left
        f["nonlinearity"] = np.where(moved, 10 * _share(linear - _unexplained(now, [before, before ** 2, before ** 3]), linear), np.nan)
    f["alpha"], f["beta"] = (np.array(v, dtype=float) for v in zip(*_holt_params(ys)))
    if n >= 2 * period:
        trend, season, rest = stl(ys, period)
        dev = rest - rest.mean(axis=1, keepdims=True)  # variances without one value each, from the sums of all
        total = dev.sum(axis=1, keepdims=True)
        without = ((dev * dev).sum(axis=1, keepdims=True) - dev * dev) / (n - 1) - ((total - dev) / (n - 1)) ** 2
        place = np.arange(n) - (n - 1) / 2
        curve = np.polyfit(place / place.std(), trend.T, 2)
        profile = np.stack([season[:, j::period].mean(axis=1) for j in range(period)], axis=1)
        a = _acf(rest, 10)
        decomposed = {"trend": _strength(rest, trend), "seasonal_strength": _strength(rest, season), "spike": without.var(axis=1),
                      "linearity": curve[1], "curvature": curve[0], "peak": profile.argmax(axis=1) + 1.0, "trough": profile.argmin(axis=1) + 1.0,
                      "e_acf1": a[:, 1], "e_acf10": _squares(a[:, 1:])}
        f |= {c: np.where(moved, v, np.nan) for c, v in decomposed.items()}
    f["entropy"] = spectral_entropies(ys)
    size = period if n >= 2 * period else 10
    if n >= 2 * size:
        blocks = ys[:, :n // size * size].reshape(count, -1, size)
        f["lumpiness"] = blocks.var(axis=2, ddof=1).var(axis=1, ddof=1)
        f["stability"] = blocks.mean(axis=2).var(axis=1, ddof=1)
    w = 10
    if n > 2 * w:
        m = _moving_average(ys, w)
        v = np.maximum(_moving_average(ys * ys, w) - m ** 2, 0)
        f["max_level_shift"] = np.abs(m[:, w:] - m[:, :-w]).max(axis=1)
        f["max_var_shift"] = np.abs(v[:, w:] - v[:, :-w]).max(axis=1)
        eps = 1e-9
        kl = 0.5 * (np.log((v[:, w:] + eps) / (v[:, :-w] + eps)) + (v[:, :-w] + (m[:, :-w] - m[:, w:]) ** 2) / (v[:, w:] + eps) - 1)
        f["max_kl_shift"] = np.abs(kl).max(axis=1)
    f["std1st_der"] = np.where(moved, np.diff(z).std(axis=1, ddof=1), np.nan)
    f["histogram_mode"] = np.where(moved, _longest_runs(np.sort(np.round(ys, 6), axis=1))[1], np.nan)
    hw = holt_winters_fits(ys, period)
    if hw:
        f |= {f"hw_{c}": hw[c] for c in ("alpha", "beta", "gamma")}
    return {c: np.where(np.isfinite(v), v, np.nan) for c, v in f.items()}


def extended_features(y: np.ndarray, period: int = 52) -> dict:
    """`extended_features_of` one series; None where it has NaN."""
    return {c: _nan(v[0]) for c, v in extended_features_of(np.asarray(y, dtype=float)[None], period).items()}


# ---------------------------------------------------------------- models


def croston(y: np.ndarray, alpha_z: float = 0.1, alpha_p: float = 0.1) -> float:
    """Croston's smoothed size over smoothed interval; 0 when there is no demand."""
    y = np.asarray(y, dtype=float)
    idx = np.flatnonzero(y > 0)
    if len(idx) == 0:
        return 0.0
    sizes = y[idx]
    intervals = np.diff(np.insert(idx, 0, -1)).astype(float)
    z, p = sizes[0], intervals[0]
    for s, q in zip(sizes[1:], intervals[1:]):
        z += alpha_z * (s - z)
        p += alpha_p * (q - p)
    return float(z / p)


CROSTON_GRID = np.round(np.arange(0.10, 0.3001, 0.01), 2)


def croston_fits(ys: np.ndarray, grid: np.ndarray = CROSTON_GRID) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Croston of each row with the size and interval constants of `grid` that have the least one-step squared error.

    The smoothed size z depends on one constant and the smoothed interval p on the other. All weeks up to
    the next demand share the forecast z / p, so the errors of every pair of constants are sums over the
    demands, (q z^2) / p^2 - 2 (y z) / p with q weeks to the next demand and y their total, taken as two
    matrix products; the squares of all weeks are added. The smallest constants win ties. Returns (forecast, size constant, interval constant).
    """
    (count, n), grid = ys.shape, np.asarray(grid, dtype=float)
    demand = ys > 0
    found, most = demand.sum(axis=1), int(demand.sum(axis=1).max(initial=0))
    if not most:
        return np.zeros(count), np.full(count, grid[0]), np.full(count, grid[0])
    row, at = np.nonzero(demand)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(found) - found, found)
    place = np.full((count, most + 1), n - 1)  # after the last demand, the last week
    place[row, nth] = at
    size = np.zeros((count, most + 1))
    size[row, nth] = ys[row, at]
    gap = np.diff(place, axis=1, prepend=-1).astype(float)
    z, p = np.empty((most, count, len(grid))), np.empty((most, count, len(grid)))
    z[0], p[0] = size[:, :1], gap[:, :1]
    for i in range(1, most):
        more = (i < found)[:, None]
        z[i] = np.where(more, z[i - 1] + grid * (size[:, i:i + 1] - z[i - 1]), z[i - 1])
        p[i] = np.where(more, p[i - 1] + grid * (gap[:, i:i + 1] - p[i - 1]), p[i - 1])
    p[:, found == 0] = 1.0
    size_path, inverse = z.transpose(1, 2, 0), 1 / p.transpose(1, 0, 2)
    q, y = gap[:, None, 1:], np.diff(np.take_along_axis(np.cumsum(ys, axis=1), place, axis=1))[:, None]
    squares = np.where(np.arange(n) > place[:, :1], ys * ys, 0.0).sum(axis=1)[:, None, None]
    sse = (q * size_path ** 2) @ inverse ** 2 - 2 * (y * size_path) @ inverse + squares
    a, b = np.divmod(np.argmin(np.round(sse.reshape(count, -1), 9), axis=1), len(grid))
    rows, some = np.arange(count), found > 0
    a, b = np.where(some, a, 0), np.where(some, b, 0)
    return np.where(some, z[-1][rows, a] / p[-1][rows, b], 0.0), grid[a], grid[b]


def croston_tuned(y: np.ndarray, grid: np.ndarray = CROSTON_GRID):
    """`croston_fits` of one series: (forecast, size constant, interval constant)."""
    return tuple(float(v[0]) for v in croston_fits(np.asarray(y, dtype=float)[None], grid))


def _holt_params(ys: np.ndarray) -> list[tuple]:
    """Smoothing constants of Holt's linear method for each row, fitted on a grid; None for constant rows."""
    n = ys.shape[1]
    if n < 4:
        return [(None, None)] * len(ys)
    al, be = np.meshgrid(np.linspace(0.05, 0.95, 19), np.array([0.01, 0.05, 0.1, 0.2, 0.3]), indexing="ij")
    al, be = al.ravel(), be.ravel()
    lv = np.repeat(ys[:, :1], len(al), axis=1)
    tr = np.repeat(ys[:, 1:2] - ys[:, :1], len(al), axis=1)
    sse = np.zeros(lv.shape)
    for t in range(1, n):
        f = lv + tr
        e = ys[:, t:t + 1] - f
        sse += e * e
        nl = f + al * e
        tr = tr + be * (nl - lv - tr)
        lv = nl
    return [(float(al[b]), float(be[b])) if sd > 0 else (None, None) for b, sd in zip(np.argmin(sse, axis=1), np.std(ys, axis=1))]


HW_ALPHA = np.array([0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7])
HW_BETA = np.array([0.0, 0.01, 0.05, 0.1])
HW_GAMMA = np.array([0.0, 0.05, 0.1, 0.2, 0.4])


def holt_winters_fits(ys: np.ndarray, period: int) -> dict | None:
    """Additive Holt-Winters of each row, fitted by one-step squared error over a parameter grid.

    Needs two full seasons, else None. Returns the final states and parameters, one row per series.
    """
    count, n = ys.shape
    if n < 2 * period:
        return None
    a, b, g = (v.ravel() for v in np.meshgrid(HW_ALPHA, HW_BETA, HW_GAMMA, indexing="ij"))
    l0 = ys[:, :period].mean(axis=1, keepdims=True)
    b0 = (ys[:, period:2 * period].mean(axis=1, keepdims=True) - l0) / period
    # detrended first season; the level starts at the end of that season
    s0 = ys[:, :period] - (l0 + b0 * (np.arange(period) - (period - 1) / 2))
    lv = np.repeat(l0 + b0 * (period - 1) / 2, len(a), axis=1)
    tr = np.repeat(b0, len(a), axis=1)
    seas = np.repeat(s0.T[:, :, None], len(a), axis=2)  # seas[j] holds season slot j for every series and candidate
    sse = np.zeros(lv.shape)
    for t in range(period, n):
        y, sj = ys[:, t:t + 1], seas[t % period]
        ahead = lv + tr
        e = y - (ahead + sj)
        sse += e * e
        nl = a * (y - sj) + (1 - a) * ahead
        tr = b * (nl - lv) + (1 - b) * tr
        seas[t % period] = g * (y - nl) + (1 - g) * sj
        lv = nl
    rows, best = np.arange(count), np.argmin(np.round(sse, 9), axis=1)
    return {"level": lv[rows, best], "trend": tr[rows, best], "season": seas[:, rows, best].T,
            "alpha": a[best], "beta": b[best], "gamma": g[best], "n": n, "period": period, "sse": sse[rows, best]}


def holt_winters_fit(y: np.ndarray, period: int):
    """`holt_winters_fits` of one series: its final state and parameters, or None."""
    fits = holt_winters_fits(np.asarray(y, dtype=float)[None], period)
    return fits and {k: v if k in ("n", "period") else v[0] if k == "season" else float(v[0]) for k, v in fits.items()}


def holt_winters_forecast(state: dict, h: int) -> np.ndarray:
    """The next h values of one state, or of each row of `holt_winters_fits`."""
    steps = np.arange(1, h + 1)
    return np.asarray(state["level"])[..., None] + steps * np.asarray(state["trend"])[..., None] + state["season"][..., (state["n"] - 1 + steps) % state["period"]]


def _seasonal_test(ys: np.ndarray, m: int) -> np.ndarray:
    """Seasonality test of each row at lag m: |r_m| above 1.645 standard errors (Bartlett)."""
    n = ys.shape[1]
    if n < 2 * m:
        return np.zeros(len(ys), dtype=bool)
    d = ys - ys.mean(axis=1, keepdims=True)
    den = (d * d).sum(axis=1)
    r = np.array([(d[:, k:] * d[:, :n - k]).sum(axis=1) for k in range(1, m + 1)]) / np.where(den > 0, den, 1.0)
    return (den > 0) & (np.abs(r[-1]) > 1.645 * np.sqrt((1 + 2 * (r[:-1] ** 2).sum(axis=0)) / n))


def _classical_indices(ys: np.ndarray, m: int, multiplicative: bool) -> np.ndarray:
    """Seasonal indices of each row from a centred 2 x m moving average."""
    ma = _moving_average(ys, m)
    if m % 2 == 0:
        ma = _moving_average(ma, 2)
    off = m // 2
    trend = np.full(ys.shape, np.nan)
    trend[:, off:off + ma.shape[1]] = ma
    ratio = ys / trend if multiplicative else ys - trend
    idx = np.stack([np.nanmean(ratio[:, j::m], axis=1) for j in range(m)], axis=1)
    mean = idx.mean(axis=1, keepdims=True)
    return idx / mean if multiplicative else idx - mean


THETA_ALPHAS = np.linspace(0.05, 0.95, 19)
THETA_VALUES = (1.0, 1.5, 2.0, 2.5, 3.0)


def theta_forecasts(ys: np.ndarray, h: int, period: int = 52) -> tuple[np.ndarray, np.ndarray]:
    """Automatic Theta of each row: seasonal adjustment (multiplicative when all values are positive) when the
    seasonality test passes, then the best theta line combination by in-sample one-step MSE.
    Returns (forecasts, chosen thetas); a theta is NaN for fewer than 3 values."""
    count, n = ys.shape
    if n < 3:
        return np.repeat(ys[:, -1:] if n else np.zeros((count, 1)), h, axis=1), np.full(count, np.nan)
    seasonal = _seasonal_test(ys, period)
    mult = seasonal & (ys > 0).all(axis=1)
    factor, shift = np.ones((count, period)), np.zeros((count, period))
    if mult.any():
        factor[mult] = _classical_indices(ys[mult], period, True)
    if (seasonal & ~mult).any():
        shift[seasonal & ~mult] = _classical_indices(ys[seasonal & ~mult], period, False)
    slots = np.arange(n) % period
    x = ys / factor[:, slots] - shift[:, slots]
    t = np.arange(n, dtype=float)
    centred = t - t.mean()
    b1 = ((x - x.mean(axis=1, keepdims=True)) @ centred / (centred @ centred))[:, None]
    b0 = x.mean(axis=1, keepdims=True) - b1 * t.mean()
    line = b0 + b1 * t
    thetas = np.array(THETA_VALUES)[:, None]
    # theta lines, one row per theta; every row is smoothed with every alpha in one pass
    z = thetas * x[:, None, :] + (1 - thetas) * line[:, None, :]
    level = np.repeat(z[:, :, :1], len(THETA_ALPHAS), axis=2)
    sse = np.zeros(level.shape)
    for i in range(1, n):
        e = z[:, :, i:i + 1] - level
        sse += e * e
        level = level + THETA_ALPHAS * e
    # the one-step fits again for the best alpha of each line, combined with the trend line
    alpha, w = THETA_ALPHAS[np.argmin(sse, axis=2)], 1 - 1 / thetas[:, 0]
    level, sse = z[:, :, 0], np.zeros(alpha.shape)
    for i in range(1, n):
        sse += (x[:, i:i + 1] - (w * line[:, i:i + 1] + (1 - w) * level)) ** 2
        level = level + alpha * (z[:, :, i] - level)
    mse, best, rows = sse / (n - 1), np.zeros(count, dtype=int), np.arange(count)
    for r in range(1, len(THETA_VALUES)):
        best = np.where(mse[:, r] < mse[rows, best] - 1e-12, r, best)
    w = w[best][:, None]
    fc = w * (b0 + b1 * np.arange(n, n + h)) + (1 - w) * level[rows, best][:, None]
    slots = np.arange(n, n + h) % period
    return (fc + shift[:, slots]) * factor[:, slots], np.array(THETA_VALUES)[best]


def theta_forecast(y: np.ndarray, h: int, period: int = 52):
    """`theta_forecasts` of one series: (forecast array, chosen theta or None)."""
    fc, theta = theta_forecasts(np.asarray(y, dtype=float)[None], h, period)
    return fc[0], _nan(theta[0])


ETS_ALPHA = np.array([0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9])
ETS_BETA = np.array([0.01, 0.05, 0.1, 0.2])
ETS_GAMMA = np.array([0.01, 0.05, 0.1, 0.2])


def _ets_run(ys, m, season, phi, a, b, g, b0):
    """Additive-error damped-trend ETS of each row over parameter vectors, one pass over time.

    `b0` is the initial trend per series and candidate; a candidate with b0 = 0 and b = 0
    is the form without trend. Returns (sse, level, trend, season states
    with one layer per season slot, effective length).
    """
    n = ys.shape[1]
    if season:
        m0 = ys[:, :m].mean(axis=1, keepdims=True)
        centre = np.arange(m) - (m - 1) / 2
        s = ys[:, :m].T[:, :, None] - (m0 + b0 * centre[:, None, None])
        lv = m0 + b0 * (m - 1) / 2
    else:
        lv = np.repeat(ys[:, :1], len(a), axis=1)
        s = None
    tr = b0.copy()
    sse = np.zeros(b0.shape)
    start = m if season else 1
    for t in range(start, n):
        ahead = lv + phi * tr
        e = ys[:, t:t + 1] - (ahead + s[t % m] if season else ahead)
        sse += e * e
        lv = ahead + a * e
        tr = phi * tr + b * e
        if season:
            s[t % m] += g * e
    return sse, lv, tr, s, n - start


def ets_forecasts(ys: np.ndarray, h: int, period: int = 52, phi: float = 0.98) -> tuple[np.ndarray, np.ndarray]:
    """Automatic damped ETS with additive errors of each row: picks none/damped trend and none/additive season by AICc.
    Returns (forecasts, chosen forms)."""
    count, n = ys.shape
    if n < 4:
        return np.repeat(ys[:, -1:] if n else np.zeros((count, 1)), h, axis=1), np.full(count, "fallback", dtype=object)
    groups = [(False, [("ANN", False), ("AAdN", True)])]
    if n >= 2 * period + 4:
        groups.append((True, [("ANA", False), ("AAdA", True)]))
    steps, rows = np.arange(1, h + 1), np.arange(count)
    least = None
    for season, forms in groups:
        if season:
            trend_start = (ys[:, period:2 * period].mean(axis=1) - ys[:, :period].mean(axis=1)) / period
        else:
            trend_start = ys[:, 1] - ys[:, 0]
        parts = []
        for name, trend in forms:
            grids = [ETS_ALPHA, ETS_BETA if trend else np.array([0.0]), ETS_GAMMA if season else np.array([0.0])]
            a, b, g = (v.ravel() for v in np.meshgrid(*grids, indexing="ij"))
            if season:
                keep = g <= 1 - a
                a, b, g = a[keep], b[keep], g[keep]
            parts.append((name, trend, a, b, g, np.full(len(a), float(trend))))
        a, b, g, trended = (np.concatenate([p[i] for p in parts]) for i in (2, 3, 4, 5))
        sse_all, lv_all, tr_all, s_all, neff = _ets_run(ys, period, season, phi, a, b, g, trend_start[:, None] * trended)
        lo = 0
        for name, trend, pa, _, _, _ in parts:
            i = lo + np.argmin(np.round(sse_all[:, lo:lo + len(pa)], 9), axis=1)
            lo += len(pa)
            sse = sse_all[rows, i]
            kpar = 1 + (1 if trend else 0) + (1 if season else 0) + 1 + (1 if trend else 0) + ((period - 1) if season else 0)
            aicc = np.full(count, np.inf)
            if neff - kpar - 1 > 0:
                aicc = neff * np.log(np.where(sse > 0, sse, 1.0) / neff) + 2 * kpar + 2 * kpar * (kpar + 1) / (neff - kpar - 1)
            aicc = np.where(sse > 0, aicc, -np.inf)
            damp = np.cumsum(phi ** steps) if trend else np.zeros(h)
            fc = lv_all[rows, i][:, None] + damp * tr_all[rows, i][:, None]
            if season:
                fc = fc + s_all[:, rows, i].T[:, (n - 1 + steps) % period]
            if least is None:
                least, best, form = aicc, fc, np.full(count, name, dtype=object)
            else:
                better = aicc < least
                least, best, form = np.where(better, aicc, least), np.where(better[:, None], fc, best), np.where(better, name, form)
    return best, form


def ets_forecast(y: np.ndarray, h: int, period: int = 52, phi: float = 0.98):
    """`ets_forecasts` of one series: (forecast array, chosen form)."""
    fc, form = ets_forecasts(np.asarray(y, dtype=float)[None], h, period, phi)
    return fc[0], form[0]
