"""Hard negatives against brute force, with odd vectors and ties."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import negatives


def brute_force(rows, is_anchor, positives, most, low, high):
    usable = [(i, int(k), np.floor(256 * np.array(v, float))) for i, v, k in rows if i is not None and k is not None and v is not None and None not in v and np.isfinite(v).all()]
    out = []
    for i, k, v in filter(lambda r: is_anchor(r[0]), usable):
        scores = sorted((-int(v[: len(x)] @ x[: len(v)]), j, label) for j, label, x in usable if j != i)
        for p, j, _ in [s for s in scores if s[2] == k][:positives]:
            inside = [s for s in scores if s[2] != k and low * -p <= 100 * -s[0] <= high * -p][:most]
            out += [(i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(inside, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [8_192, 7])
def test_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "MOST_ANCHORS", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 12))
    rows = [(i, [*map(float, centres[i % 8] + rng.normal(size=12) * (0.4 if i % 3 else 0.0))], i // 8 % 3) for i in range(300)]
    odd = [(310, None, 1), (320, [0.0] * 12, 1), (330, [float("nan")] * 12, 1), (340, rows[0][1], None), (350, [None] * 12, 1), (None, rows[0][1], 1), (360, [1.0, -2.0], 2), (370, [], 0), rows[20]]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, label int, score int").repartition(3)
    got = negatives.mine_negatives(table, F.col("vec_id") % 10 == 0)
    want = brute_force(rows + odd, lambda i: i % 10 == 0, 5, 3, 50, 95)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 200
    named = table.select(F.concat(F.lit("v"), "vec_id").alias("name"), "embedding", F.col("label").cast("string").alias("kind"), (F.col("vec_id") % 50 == 0).alias("asked"))
    got = negatives.mine_negatives(named, F.col("asked"), 2, 4, 10, 99, row_id="name", label="kind")
    texts = [(None if i is None else f"v{i}", v, k) for i, v, k in rows + odd]
    assert sorted(map(tuple, got.collect())) == brute_force(texts, lambda i: int(i[1:]) % 50 == 0, 2, 4, 10, 99)


def test_bounds_spare_scores():
    rng = np.random.default_rng(3)
    # tight groups far apart: scores at one anchor of a group tell enough about the others
    rows = np.floor(256 * (np.repeat(rng.normal(size=(6, 16)) * 4, 100, axis=0) + rng.normal(size=(600, 16)) * 0.02))
    labels, ids = np.arange(600) % 2, np.arange(600)
    tree = negatives.spanning_tree(rows[::10], labels[::10], ids[::10])
    search = negatives.Search(np.full((60, 1), -np.inf), np.full((60, 1), np.inf), 5, same_label=True)
    best = negatives.Best(search, ids[:0])
    visit = [negatives.visit(tree, best, rows[k::4], labels[k::4], ids[k::4]) for k in range(4)]
    assert sum(visit[1:]) > 0.5 * 60 * 225
    for k, i in enumerate(tree.ids):
        scores = rows @ rows[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i and labels[j] == labels[i]][:5]
        assert best.found[k][0][1].tolist() == order


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.mine_negatives(empty, F.col("vec_id") % 50 == 0).count() == 0
