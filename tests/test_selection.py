"""Exact k-selection and range-partitioned running totals against brute force."""

import pandas as pd
import pytest

from panelcast.functions.selection import pick_k, running_share


@pytest.mark.parametrize("k", [0, 1, 17, 999, 1000, 5000])
def test_pick_k_exact_and_stable(spark, k):
    df = spark.range(1000).withColumnRenamed("id", "rid")
    a = pick_k(df, k, 42, ["rid"]).where("_picked").select("rid").collect()
    b = pick_k(df.repartition(13), k, 42, ["rid"]).where("_picked").select("rid").collect()
    assert len(a) == min(k, 1000)
    assert sorted(a) == sorted(b)


def test_pick_k_seed_changes_choice(spark):
    df = spark.range(1000).withColumnRenamed("id", "rid")
    a = {r.rid for r in pick_k(df, 50, 1, ["rid"]).where("_picked").collect()}
    b = {r.rid for r in pick_k(df, 50, 2, ["rid"]).where("_picked").collect()}
    assert a != b


def test_running_share_matches_brute_force(spark):
    # ties and zeros included; ties are ordered by id
    data = [(f"s{i:03d}", float(v)) for i, v in enumerate([5, 5, 0, 3, 9, 0, 1, 5, 2, 9] * 7)]
    df = spark.createDataFrame(data, "unique_id string, v double")
    got = {r.unique_id: (r.share_before, r.share_through) for r in running_share(df, "v", ["unique_id"]).collect()}
    pdf = pd.DataFrame(data, columns=["unique_id", "v"]).sort_values(["v", "unique_id"], ascending=[False, True])
    total = pdf.v.sum()
    pdf["through"] = pdf.v.cumsum() / total
    pdf["before"] = pdf.through - pdf.v / total
    for r in pdf.itertuples():
        assert got[r.unique_id][0] == pytest.approx(r.before) and got[r.unique_id][1] == pytest.approx(r.through)


def test_running_share_zero_total(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 0.0)], "unique_id string, v double")
    assert all(r.share_before is None for r in running_share(df, "v", ["unique_id"]).collect())
