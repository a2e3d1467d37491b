"""Fault injection changes exactly the documented number of rows."""

import datetime as dt
import math

from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from panelcast.operators import faults as FA


def raw(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/demand_daily.parquet")


def counts(df):
    r = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") == 0).alias("z"),
               F.count_if(F.col("y").isNull()).alias("nul")).collect()[0]
    return r["n"], r["z"], r["nul"]


def test_inject_nulls_and_drops(spark, data_root):
    df = raw(spark, data_root)
    n, z, nul = counts(df)
    out = FA.inject_nulls(df, 0.15, 42)
    n2, z2, nul2 = counts(out)
    k = math.floor(0.15 * z)
    assert (n2, z2, nul2) == (n, z - k, nul + k)
    n3, z3, _ = counts(FA.drop_zero_rows(df, 0.02, 42))
    assert (n3, z3) == (n - math.floor(0.02 * z), z - math.floor(0.02 * z))
    n4, _, nul4 = counts(FA.drop_null_rows(df, 0.5, 7))
    assert (n4, nul4) == (n - math.floor(0.5 * nul), nul - math.floor(0.5 * nul))
    assert FA.drop_null_rows(df, None).count() == n


def test_duplicates_keep_originals(spark, data_root):
    df = raw(spark, data_root)
    out = FA.inject_duplicates(df, 150, 42)
    assert out.count() == df.count() + 150
    assert out.exceptAll(df).count() == 150
    assert df.exceptAll(out).count() == 0


def test_gaps_keep_series_ends(spark, data_root):
    df = raw(spark, data_root)
    out = FA.inject_gaps(df, 0.3, 42)
    ends = lambda d: sorted(d.groupBy("unique_id").agg(F.min("ds"), F.max("ds")).collect())
    assert ends(out) == ends(df)
    assert out.count() < df.count()


def test_stringify_and_chain(spark):
    df = spark.createDataFrame([("a", "i", "s", None, None), ("a", "i", "s", None, 3.0), ("a", "i", "s", None, 12345678.0)],
                               "unique_id string, item_id string, store_id string, ds date, y double")
    assert [r.y for r in FA.stringify_columns(df).collect()] == ["nan", "3.0", "12345678.0"]
    chain = FA.corrupt_panel(df, duplicates=2)
    assert dict(chain.dtypes)["y"] == "string" and chain.count() == 5


def test_target_text_has_no_exponent(spark):
    want = {12345678.5: "12345678.5", 1e20: "1" + "0" * 20 + ".0", -1.25e-5: "-0.0000125", 1e-4: "0.0001", -3.5: "-3.5", 0.0: "0.0",
            12345678.0: "12345678.0", 1.5e7: "15000000.0"}
    df = spark.createDataFrame([(None, y) for y in want], "ds date, y double")
    assert [r.y for r in FA.stringify_columns(df).collect()] == list(want.values())


def test_choice_depends_on_rows_not_on_partitions(spark, data_root):
    df = raw(spark, data_root)
    copies = df.limit(1).crossJoin(spark.range(70_000)).select(*df.columns)
    df = df.unionByName(copies)
    one, many = df.coalesce(1), df.repartition(13)
    for fault in (FA.inject_nulls, FA.inject_duplicates, FA.drop_zero_rows, lambda d: FA.inject_gaps(d, 0.1)):
        a, b = fault(one), fault(many)
        assert a.exceptAll(b).count() == 0 and a.count() == b.count()


def test_sample_series_count_and_completeness(spark, data_root):
    df = raw(spark, data_root)
    out = FA.sample_series(df, 7, 42)
    ids = [r[0] for r in out.select("unique_id").distinct().collect()]
    assert len(ids) == 7
    assert out.count() == df.where(F.col("unique_id").isin(ids)).count()
    assert FA.sample_series(df, 10_000, 1).count() == df.count()


def test_choice_among_copies_is_exact(spark):
    """Rows made up for the test: almost all of them are copies of one row."""
    df = spark.range(100_000).selectExpr("'a' as unique_id", "date '2024-01-01' as ds", "0D as y").unionByName(
        spark.createDataFrame([("a", None, 0.0), ("b", None, 1.0)], "unique_id string, ds date, y double"))
    assert counts(FA.inject_nulls(df, 0.3)) == (100_002, 100_002 - 1 - 30_000, 30_000)
    assert FA.inject_duplicates(df, 150).count() == 100_152
    assert FA.drop_zero_rows(df, 0.5).count() == 100_002 - 50_000


def test_faults_never_shuffle_the_panel(spark, data_root):
    df = raw(spark, data_root)
    for out in (FA.corrupt_panel(df), FA.inject_gaps(df, 0.1)):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan and "Window" not in plan


def test_only_candidates_are_read_to_find_the_limit(spark, tmp_path, monkeypatch):
    """The passes before the last one read rows with a zero target alone, also behind the join of `inject_gaps`."""
    day = dt.date(2024, 1, 1)
    rows = [(f"s{i % 5}", day + dt.timedelta(days=i // 5), float(i % 4 > 0)) for i in range(2000)]
    spark.createDataFrame(rows, "unique_id string, ds date, y double").write.parquet(str(tmp_path / "panel"))
    plans, count = [], GroupedData.count

    def counted(self):
        out = count(self)
        plans.append(out._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(GroupedData, "count", counted)
    out = FA.inject_gaps(spark.read.parquet(str(tmp_path / "panel")), 0.1)
    assert len(plans) >= 2 and all("EqualTo(y,0.0)" in p for p in plans)
    inner = sum(1 for s, ds, y in rows if y == 0 and day < ds < day + dt.timedelta(days=399))
    assert out.count() == 2000 - int(0.1 * inner)
