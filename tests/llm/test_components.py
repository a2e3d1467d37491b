"""Connected components on chains, stars and odd links."""

import numpy as np

from panelcast.llm import components as C


def found(spark, links, schema="a long, b long"):
    return {r.node: r.component for r in C.components(spark.createDataFrame(links, schema)).collect()}


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    n, rounds = 10_000, []
    ids = [int(i) for i in np.random.default_rng(3).permutation(n) + 5]
    frame = type(spark.range(0))
    empty = frame.isEmpty
    monkeypatch.setattr(frame, "isEmpty", lambda self: rounds.append(1) or empty(self))
    assert found(spark, list(zip(ids, ids[1:], strict=False))) == dict.fromkeys(ids, 5)
    assert len(rounds) <= 21


def test_groups_stay_apart(spark):
    star = [(7, i) for i in range(100, 600)]
    odd = [(1, 1), (2, 3), (3, 2), (2, 3), (4, 3)]
    want = dict.fromkeys([2, 3, 4], 2) | dict.fromkeys([7, *range(100, 600)], 7)
    assert found(spark, star + odd) == want
    assert found(spark, [("b", "c"), ("c", "a")], "a string, b string") == dict.fromkeys("abc", "a")
    assert found(spark, []) == {} == found(spark, [(1, 1)])
