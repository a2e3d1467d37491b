"""Exact distributed quantiles equal Spark's exact percentile, including a hot group, ties and nulls."""

import random

import pytest
from pyspark.sql import functions as F

from panelcast.operators.quantiles import exact_quantiles

PROBS = {"p0": 0.0, "p10": 0.1, "p25": 0.25, "med": 0.5, "p90": 0.9, "p975": 0.975, "p100": 1.0}


def _rows():
    rnd = random.Random(7)
    rows = []
    # one hot group with a third of all rows and many ties
    rows += [("hot", "A", float(rnd.randint(-50, 50))) for _ in range(6000)]
    rows += [("m2", "A", rnd.gauss(0, 10)) for _ in range(3000)]
    rows += [("m2", "B", rnd.gauss(5, 1)) for _ in range(2000)]
    rows += [("m3", None, rnd.random()) for _ in range(500)]
    rows += [("single", "A", 3.5), ("pair", "A", 1.0), ("pair", "A", 2.0)]
    rows += [("nulls", "A", None), ("nulls", "A", None), ("m2", "A", None)]
    rows += [("hot", "A", -1e9), ("hot", "A", 1e9)]
    rnd.shuffle(rows)
    return rows


def _check(got, want, keys):
    g = {tuple(r[k] for k in keys): r for r in got}
    w = {tuple(r[k] for k in keys): r for r in want}
    assert set(g) == set(w)
    for k in w:
        assert g[k]["n"] == w[k]["n"]
        for name in PROBS:
            a, b = g[k][name], w[k][name]
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12, abs=1e-12), (k, name, a, b)


def test_matches_percentile_per_group(spark):
    df = spark.createDataFrame(_rows(), "model string, tier string, v double").repartition(7)
    got = exact_quantiles(df, ["model", "tier"], "v", PROBS).collect()
    want = df.groupBy("model", "tier").agg(
        F.count("v").alias("n"), *[F.percentile("v", p).alias(name) for name, p in PROBS.items()]
    ).where(F.col("n") > 0).collect()
    _check(got, want, ["model", "tier"])


def test_matches_percentile_overall(spark):
    df = spark.createDataFrame(_rows(), "model string, tier string, v double").repartition(5)
    got = exact_quantiles(df, [], "v", PROBS).collect()
    want = df.agg(F.count("v").alias("n"), *[F.percentile("v", p).alias(name) for name, p in PROBS.items()]).collect()
    assert len(got) == 1
    _check(got, want, [])


def test_empty_input_gives_one_null_row(spark):
    df = spark.createDataFrame([], "v double")
    row = exact_quantiles(df, [], "v", {"med": 0.5}).collect()
    assert len(row) == 1 and row[0]["n"] == 0 and row[0]["med"] is None


def test_rejects_bad_probability(spark):
    df = spark.createDataFrame([(1.0,)], "v double")
    with pytest.raises(ValueError):
        exact_quantiles(df, [], "v", {"x": 1.5})


def test_join_on_keys_matches_null_keys(spark):
    from panelcast.operators.quantiles import join_on_keys
    left = spark.createDataFrame([("a", None, 1), ("a", "x", 2), ("b", "x", 3)], "m string, t string, v int")
    right = spark.createDataFrame([("a", None, 10.0), ("b", "x", 30.0)], "m string, t string, w double")
    got = sorted(join_on_keys(left, right, ["m", "t"]).select("m", "t", "v", "w").collect(), key=lambda r: r.v)
    assert [tuple(r) for r in got] == [("a", None, 1, 10.0), ("a", "x", 2, None), ("b", "x", 3, 30.0)]


def test_per_group_table_keeps_rows(spark):
    from panelcast.operators.quantiles import per_group_table
    small = spark.createDataFrame([(i, float(i)) for i in range(5)], "k int, s double")
    # under the limit the table is marked for broadcast, over it it is joined by shuffle; rows are the same
    for limit in (10, 2):
        t = per_group_table(small, limit)
        assert sorted(tuple(r) for r in t.collect()) == sorted(tuple(r) for r in small.collect())
        joined = spark.range(20).select(F.col("id").cast("int").alias("k")).join(t, "k")
        assert sorted(r.k for r in joined.collect()) == [0, 1, 2, 3, 4]
