"""Ranks, quantiles and running shares must not depend on how rows are partitioned or exchanges reused."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelcast.functions.selection import running_share
from panelcast.operators.quantiles import exact_quantiles, rank_within_groups
from panelcast.sources.stage import input_version


@pytest.fixture(params=["true", "false"])
def rows(spark, request):
    spark.conf.set("spark.sql.exchange.reuse", request.param)
    table = spark.range(0, 400_000, 1, 24).select("id", (F.col("id") % 3).alias("g"), (F.xxhash64("id") % 100_003).cast("double").alias("v"))
    yield table
    spark.conf.unset("spark.sql.exchange.reuse")


def test_ranks_match_window(rows):
    got = rank_within_groups(rows, ["g"], ["v", "id"])
    want = rows.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy("v", "id"))).select("id", "want")
    assert got.join(want, "id").where("rank = want").count() == 400_000


def test_quantiles_match_percentile(rows):
    got = {r.g: r.m for r in exact_quantiles(rows, ["g"], "v", {"m": 0.37}).collect()}
    assert got == {r.g: r.m for r in rows.groupBy("g").agg(F.percentile("v", 0.37).alias("m")).collect()}


def test_running_share_matches_cumulative_sum(rows):
    table = running_share(rows.withColumn("v", F.abs("v")), "v", ["id"]).select("id", "v", "share_through").toPandas()
    table = table.sort_values(["v", "id"], ascending=[False, True])
    assert np.allclose(table["share_through"], table["v"].cumsum() / table["v"].sum(), atol=1e-9)


def test_new_input_file_changes_version(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "t.parquet"))
    first = input_version(str(tmp_path))
    assert input_version(str(tmp_path)) == first
    spark.range(5).write.mode("append").parquet(str(tmp_path / "t.parquet"))
    assert input_version(str(tmp_path)) != first
