"""Trend x ADI leaders, trustworthy set and quadrant shares against a brute-force count."""

import random

import pytest

from panelcast.operators.segments import misleading_features


def test_matches_brute_force(spark):
    rnd = random.Random(5)
    # made-up per-series features, with missing values, tied scores and values on the thresholds
    rows = [(f"S{i:03d}", round(rnd.random(), 2), round(1 + 2 * rnd.random(), 2)) for i in range(120)]
    rows += [("N1", None, 1.5), ("N2", 0.7, None), ("T1", 0.5, 2.0), ("T2", 0.5, 2.0), ("E1", 0.6, 1.32),
             ("E2", 0.61, 1.1)]
    df = spark.createDataFrame(rows, "unique_id string, trend double, adi double")
    got = {r.unique_id: r for r in misleading_features(df).collect()}

    full = [(u, t, a) for u, t, a in rows if t is not None and a is not None]
    assert set(got) == {u for u, _, _ in full}
    ranked = sorted(full, key=lambda r: (-(r[1] * r[2]), r[0]))[:20]
    ranks = {u: i + 1 for i, (u, _, _) in enumerate(ranked)}

    def quad(t, a):
        return ("high" if t > 0.6 else "low", a >= 1.32)

    counts = {}
    for _, t, a in full:
        counts[quad(t, a)] = counts.get(quad(t, a), 0) + 1
    for u, t, a in full:
        r = got[u]
        assert r.score == pytest.approx(t * a)
        assert r.top_rank == ranks.get(u)
        assert r.trustworthy == (t > 0.6 and a < 1.1)
        assert r.quadrant.startswith("high trend" if t > 0.6 else "low trend")
        assert r.quadrant.endswith("intermittent" if a >= 1.32 else "smooth")
        assert r.quadrant_share == pytest.approx(counts[quad(t, a)] / len(full))
