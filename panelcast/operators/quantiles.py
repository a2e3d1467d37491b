"""Exact quantiles and ranks of large groups without holding a group in one task.

`F.percentile` is exact but buffers every value of a group in one
aggregation buffer, which fails when one group (a model, a tier, the whole
panel) holds billions of rows. `exact_quantiles` returns the same numbers
(linear interpolation between the values at ranks floor and ceil of
(n - 1) * p, nulls ignored) from value counts:

1. equal values of a group are counted, so ties collapse before any shuffle;
2. the counted values are range-partitioned by (group keys, value), which
   spreads a hot group over many partitions in sorted order;
3. running sums inside each partition, plus the totals of the partitions
   before, give the ranks that each value covers;
4. the values at the wanted ranks are picked by a plain aggregate.

Use `F.percentile` directly only for groups that are small by construction
(one series, one item).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_TARGET_ROWS = 1_000_000
_POS_BITS = 33  # monotonically_increasing_id puts the partition index above the low 33 bits


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """One row per group of `keys` (one row overall when `keys` is empty) with a column per
    entry of `probs` (output name -> probability in [0, 1]), plus `n`, the non-null count."""
    keys = list(keys)
    if not keys:
        # one overall group: a constant key, and a one-row frame so an empty input still gives a row
        out = exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value, probs)
        base = df.sparkSession.range(1).select(F.lit(0).alias("_all"))
        return base.join(out, "_all", "left").select(
            F.coalesce(F.col("n"), F.lit(0)).alias("n"), *[F.col(c) for c in probs])
    if not probs:
        raise ValueError("at least one probability is needed")
    for name, p in probs.items():
        if not 0.0 <= float(p) <= 1.0:
            raise ValueError(f"probability of {name!r} must lie in [0, 1], not {p}")
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counted = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    # written once: a second range partitioning could draw other boundaries
    counted = counted.repartitionByRange(*keys, "_v").withColumn("_part", F.spark_partition_id()).checkpoint()

    group = Window.partitionBy(*keys)
    before = F.sum("_c").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    blocks = counted.groupBy("_part", *keys).agg(F.sum("_c").alias("_c")).select(
        "_part", *keys, F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_c").over(group).alias("_n"))
    inside = F.sum("_c").over(Window.partitionBy("_part", *keys).orderBy("_v"))
    ranked = join_on_keys(counted.withColumn("_inside", inside), blocks, ["_part", *keys])
    # the value covers the ranks from _end - _c to _end - 1
    ranked = ranked.withColumn("_end", F.col("_before") + F.col("_inside"))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_c")), F.col("_v")))

    def place(n: str, p: float) -> Column:
        return (F.col(n) - 1) * F.lit(float(p))

    ends = [value_at(side(place("_n", p))).alias(f"_{tag}_{name}")
            for name, p in probs.items() for tag, side in (("lo", F.floor), ("hi", F.ceil))]
    per = ranked.groupBy(*keys).agg(F.max("_n").alias("n"), *ends)

    def between(name: str, p: float) -> Column:
        # the interpolation Spark's percentile uses, so results agree with it exactly
        x, lo, hi = place("n", p), F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        return F.when(F.floor(x) == F.ceil(x), lo).otherwise((F.ceil(x) - x) * lo + (x - F.floor(x)) * hi)

    return per.select(*keys, "n", *[between(name, p).alias(name) for name, p in probs.items()])


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join two per-group tables on `keys`, treating null keys as equal; keeps the left key columns."""
    keys = list(keys)
    if not keys:
        raise ValueError("at least one key is needed")
    r = right.select(*[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)],
                     *[c for c in right.columns if c not in keys])
    on = [left[k].eqNullSafe(r[f"_rk{i}"]) for i, k in enumerate(keys)]
    return left.join(r, on, how).drop(*[f"_rk{i}" for i in range(len(keys))])


def per_group_table(df: DataFrame, limit: int = BROADCAST_TARGET_ROWS) -> DataFrame:
    """Materialise a per-group result once (a reliable checkpoint in the session's checkpoint
    folder) and mark it for broadcast when its counted size is at most `limit` rows."""
    done = df.checkpoint(eager=True)
    return F.broadcast(done) if done.count() <= limit else done


def rank_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence, rank_col: str = "rank") -> DataFrame:
    """Add `rank_col`, the 1-based position of each row inside its group of `keys` under the sort
    order `order` (columns or column names; give a unique order for unique ranks).

    Works like `row_number()` over a window partitioned by the keys, but a
    large group is spread over many range partitions instead of one task:
    per (partition, group) block counts give each block's first rank, and
    that small block table is joined back, broadcast after its size check.
    """
    keys = list(keys)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    ranked = (df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
              .withColumn("_id", F.monotonically_increasing_id()))
    ranked = ranked.withColumn("_part", F.shiftright("_id", _POS_BITS)).withColumn(
        "_pos", F.col("_id").bitwiseAND(F.lit((1 << _POS_BITS) - 1))).drop("_id")
    # written once: a second range partitioning could draw other boundaries
    ranked = ranked.checkpoint()
    blocks = ranked.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_c"), F.min("_pos").alias("_first"))
    group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    before = F.sum("_c").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    blocks = per_group_table(blocks.select(
        F.col("_part").alias("_bp"), *[F.col(k).alias(f"_bk{i}") for i, k in enumerate(keys)], "_first",
        F.coalesce(before, F.lit(0)).alias("_before")))
    on = [ranked["_part"] == blocks["_bp"]] + [ranked[k].eqNullSafe(blocks[f"_bk{i}"]) for i, k in enumerate(keys)]
    out = ranked.join(blocks, on).withColumn(rank_col, F.col("_before") + F.col("_pos") - F.col("_first") + 1)
    return out.drop("_part", "_pos", "_bp", "_first", "_before", *[f"_bk{i}" for i in range(len(keys))])
