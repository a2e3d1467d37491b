"""Exact, reproducible random selection of k rows, and global running totals.

All avoid funnelling the table through one task:

* `pick_k` gives every row a 64-bit seeded hash and finds the k-th smallest
  one with two histogram passes over the hash bits. Only histograms of at
  most 65,536 buckets reach the driver; the final boundary bucket holds
  about rows / 2^32 entries.
* `pick_rows` does the same for rows without an id, which may have exact
  copies. Copies have the same hash, so they need no numbers but where the
  limit falls among them.
* `running_share` ranks rows by a sort key through range partitioning:
  each range bucket is totalled, bucket offsets are computed on the small
  bucket table, and the running total is finished inside each bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BITS = 16
COPIES_AT_ONCE = 1 << 16


def _bucket(u: Column, level: int) -> Column:
    # level 0: top 16 bits of the unsigned hash, level 1: the next 16 bits
    shift = 64 - _BITS * (level + 1)
    return F.shiftrightunsigned(u, shift).bitwiseAND(F.lit((1 << _BITS) - 1))


def _signed_to_unsigned_order(h: Column) -> Column:
    # flip the sign bit so that signed comparison orders like unsigned
    return h.bitwiseXOR(F.lit(-(1 << 63)))


def pick_k(df: DataFrame, k: int, seed: int, id_cols: list[str], flag: str = "_picked",
           candidates: Column | None = None) -> DataFrame:
    """Add a boolean column `flag` that is true on exactly min(k, candidate rows) rows.

    Only rows where `candidates` holds (all rows by default) can be picked.
    `id_cols` must make rows unique (add a row id first when the table holds
    exact copies). The choice depends only on the seed and the row identity,
    never on partitioning or row order.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in id_cols])
    scored = df.withColumn("_u", h)
    if k <= 0:
        return scored.withColumn(flag, F.lit(False)).drop("_u")
    ukey = _signed_to_unsigned_order(F.col("_u"))
    remaining = int(k)
    cond = F.coalesce(candidates, F.lit(False)) if candidates is not None else F.lit(True)
    prefix_below = F.lit(False)
    for level in range(2):
        hist = (
            scored.where(cond)
            .groupBy(_bucket(F.col("_u"), level).alias("b"))
            .count()
            .orderBy("b")
            .collect()
        )
        total = sum(r["count"] for r in hist)
        if total <= remaining:
            return scored.withColumn(flag, prefix_below | cond).drop("_u")
        acc = 0
        boundary = None
        for r in hist:
            if acc + r["count"] >= remaining:
                boundary = r["b"]
                break
            acc += r["count"]
        prefix_below = prefix_below | (cond & (_bucket(F.col("_u"), level) < boundary))
        cond = cond & (_bucket(F.col("_u"), level) == boundary)
        remaining -= acc
        if remaining == 0:
            return scored.withColumn(flag, prefix_below).drop("_u")
    # boundary bucket of the second level: about rows / 2^32 entries
    order = [ukey.alias("_k")] + [F.col(c) for c in id_cols]
    last = (
        scored.where(cond)
        .select(*order)
        .orderBy(*[F.col("_k")] + [F.col(c).asc_nulls_first() for c in id_cols])
        .limit(remaining)
        .collect()[-1]
    )
    # rows of the boundary bucket up to and including the remaining-th in (hash, ids) order
    le = _tuple_le([ukey] + [F.col(c) for c in id_cols], list(last))
    return scored.withColumn(flag, prefix_below | (cond & le)).drop("_u")


def pick_rows(df: DataFrame, how_many: Callable[[int], int], seed: int, candidates: Column | None = None,
              flag: str = "_picked") -> DataFrame:
    """Add a boolean column `flag` that is true on exactly `how_many(candidate rows)` rows.

    Rows may have exact copies, which count one by one. The choice depends only on the seed and the
    rows' content, so `df` must give the same rows each time it is read.
    """
    cols = df.columns
    scored = df.withColumn("_u", F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols], F.lit(0).cast("long")))
    key = _signed_to_unsigned_order(F.col("_u"))
    some = F.coalesce(candidates, F.lit(False)) if candidates is not None else F.lit(True)
    # a plain filter reaches the files and any join in `df`, so that only candidates are read and joined
    pool = scored if candidates is None else scored.where(candidates)
    near, left = F.lit(True), None
    for level in range(2):
        # the bucket of hashes in which the last picked row lies
        sizes = sorted(pool.where(near).groupBy(_bucket(F.col("_u"), level).alias("b")).count().collect())
        if left is None:
            total = sum(size for _, size in sizes)
            left = how_many(total)
            if left <= 0 or left >= total:
                return scored.withColumn(flag, some if left > 0 else F.lit(False)).drop("_u")
        for bucket, size in sizes:
            if size >= left:
                break
            left -= size
        near = near & (_bucket(F.col("_u"), level) == bucket)
        if size <= COPIES_AT_ONCE:
            break
    for limit, size in sorted(map(tuple, pool.where(near).groupBy(key.alias("k")).count().collect())):
        if size >= left:
            break
        left -= size
    if size == left:
        return scored.withColumn(flag, some & (key <= F.lit(limit))).drop("_u")
    # the limit falls among rows with one hash: number these, written out again in steps
    tied = some & (key == F.lit(limit))
    rest = scored.where(~tied).withColumn(flag, some & (key < F.lit(limit))).drop("_u")
    counted = scored.where(tied).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    end = F.sum("_n").over(Window.orderBy(*cols))  # different rows with one 64-bit hash are hardly ever more than one
    step = F.lit(COPIES_AT_ONCE).cast("long")
    runs = counted.withColumn("_end", end).withColumn("_from", F.explode(F.sequence(F.col("_end") - F.col("_n"), F.col("_end") - 1, step)))
    numbered = runs.withColumn("_at", F.explode(F.sequence(F.col("_from"), F.least(F.col("_from") + step, F.col("_end")) - 1)))
    return rest.unionByName(numbered.select(*cols, (F.col("_at") < left).alias(flag)))


def _tuple_le(cols: list[Column], values: list) -> Column:
    """Lexicographic (cols) <= (values) with NULLs ordered first."""
    def lt(c, v):
        if v is None:
            return F.lit(False)
        return c.isNull() | (c < F.lit(v))

    def eq(c, v):
        return c.isNull() if v is None else (c.isNotNull() & (c == F.lit(v)))

    expr = F.lit(True)
    for c, v in reversed(list(zip(cols, values))):
        expr = lt(c, v) | (eq(c, v) & expr)
    return expr


def running_share(
    df: DataFrame,
    value: str,
    tie_cols: list[str],
) -> DataFrame:
    """Add `share_before` and `share_through`: running totals of `value` in
    descending value order (ties by `tie_cols` ascending), divided by the
    grand total. Grand total 0 gives NULL shares.

    The rows are range partitioned on the sort key, so no single task sees the
    whole table; only one row per partition is combined on the small side. The
    partitioned rows are written once, because a second range partitioning
    could draw other boundaries.
    """
    order = [F.col(value).desc()] + [F.col(c).asc() for c in tie_cols]
    ranged = df.repartitionByRange(*order).withColumn("_bucket", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy("_bucket").agg(F.sum(value).alias("_bsum"))
    # one row per bucket: a window without partitioning is fine at this size
    offsets = sums.select(
        "_bucket",
        F.coalesce(
            F.sum("_bsum").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0.0),
        ).alias("_offset"),
        F.sum("_bsum").over(Window.partitionBy(F.lit(1))).alias("_grand"),
    )
    w = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = ranged.withColumn("_through_in_bucket", F.sum(value).over(w))
    out = inner.join(F.broadcast(offsets), "_bucket")
    through = F.col("_offset") + F.col("_through_in_bucket")
    return (
        out.withColumn("share_through", F.try_divide(through, F.when(F.col("_grand") != 0, F.col("_grand"))))
        .withColumn(
            "share_before",
            F.try_divide(through - F.col(value), F.when(F.col("_grand") != 0, F.col("_grand"))),
        )
        .drop("_bucket", "_offset", "_grand", "_through_in_bucket")
    )
