"""Expression building blocks.

Every helper returns a `Column` so the work stays inside Spark's generated
code. The rules here settle behaviour that differs between pandas habits and
Spark SQL under ANSI mode:

* ratios use `try_divide`, so a zero denominator gives NULL instead of an error;
* correlation is computed from population covariance and standard deviations,
  because the built-in `corr` raises on a constant side under ANSI mode;
* sample skewness and excess kurtosis are derived from Spark's population
  moments with the usual small-sample corrections;
* weeks run Sunday to Saturday and are labelled by their opening Sunday.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(ds) -> Column:
    """The Sunday on or before `ds` (weeks run Sunday to Saturday)."""
    d = _col(ds)
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_end_label(ds) -> Column:
    """The Sunday on or after `ds`: the closing-Sunday label of pandas' W-SUN."""
    d = _col(ds)
    return F.next_day(F.date_sub(d, 1), "SUN")


def ratio(num, den) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(_col(num), _col(den))


def safe_corr(x, y) -> Column:
    """Pearson correlation as an aggregate; NULL when either side is constant.

    Callers pass only complete pairs (both sides non-null), e.g. by wrapping
    each side in `when(other.isNotNull(), ...)`.
    """
    xc, yc = _col(x), _col(y)
    both = xc.isNotNull() & yc.isNotNull()
    xs = F.when(both, xc)
    ys = F.when(both, yc)
    den = F.stddev_pop(xs) * F.stddev_pop(ys)
    # compared as values: the deviation of equal numbers may differ from 0 by rounding
    vary = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    return F.when(vary, F.try_divide(F.covar_pop(xs, ys), F.when(den > 0, den)))


def sample_skew(x) -> Column:
    """Sample skewness G1 (bias corrected); NULL when n < 3 or variance is 0."""
    xc = _col(x)
    n = F.count(xc).cast("double")
    g1 = F.skewness(xc)
    return F.when((n >= 3) & (F.var_pop(xc) > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))


def sample_kurtosis(x) -> Column:
    """Sample excess kurtosis G2 (bias corrected); NULL when n < 4 or variance is 0."""
    xc = _col(x)
    n = F.count(xc).cast("double")
    g2 = F.kurtosis(xc)
    return F.when(
        (n >= 4) & (F.var_pop(xc) > 0),
        ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)),
    )


def bround_to(x, scale: int = 0) -> Column:
    """Round half to even."""
    return F.bround(_col(x), scale)


def id_token(uid, i: int) -> Column:
    """The i-th (0-based) `_`-separated token of a series id."""
    return F.get(F.split(_col(uid), "_"), F.lit(i))


def id_without_last_tokens(uid, n: int = 2) -> Column:
    """The id minus its last n `_` tokens, e.g. the item part of an item-store id."""
    parts = F.split(_col(uid), "_")
    return F.when(
        F.size(parts) > n,
        F.array_join(F.slice(parts, F.lit(1), F.size(parts) - n), "_"),
    )


def id_last_tokens(uid, n: int = 2) -> Column:
    """The last n `_` tokens of a series id, e.g. its store."""
    parts = F.split(_col(uid), "_")
    return F.when(
        F.size(parts) >= n,
        F.array_join(F.slice(parts, -n, n), "_"),
    )
