"""Even shards that all hold the same mixture of sources.

Rows are put in a seeded random order within their source, and each row's rank is divided by the
size of its source. Sorted by that fraction, the sources interleave in proportion, so cutting the
sorted rows into equal runs gives every shard the mixture of the whole.

Neither ranking nor sorting ever meets a whole source in one task: both number the rows inside
many small runs of the order and add the counts of the runs before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

RUN_ROWS = 50_000


def _numbered(rows: DataFrame, group: list[str], run: str, order: list[str], into: str) -> DataFrame:
    """`rows` with each row's position in its group from 0; `run` is a coarser form of the order."""
    counts = rows.groupBy(*group, run).agg(F.count(F.lit(1)).alias("_n"))
    before = W.partitionBy(*group).orderBy(run).rowsBetween(W.unboundedPreceding, -1)
    offsets = counts.select(*group, run, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(W.partitionBy(*group, run).orderBy(*order))
    return rows.withColumn("_inside", inside).join(offsets, [*group, run]).withColumn(into, F.col("_before") + F.col("_inside") - 1).drop("_before", "_inside")


def interleave(rows: DataFrame, shards: int, source: str, key: list[str | Column], seed: int = 0) -> DataFrame:
    """`rows` with `shard` (from 0) and `slot` (from 0, without gaps, within the shard).

    Shard sizes differ by one row at most, and each source is spread over the shards in proportion
    to its size. `key` names the columns that tell rows apart; rows equal in them may swap places.
    Rows without a source count as a source of their own. `rows` is written to the session's
    checkpoint folder once, so it should hold no column that is not needed.
    """
    spark = rows.sparkSession
    stored = rows.select(
        "*",
        F.xxhash64(F.lit("source"), source).alias("_stratum"),
        F.xxhash64(F.lit(seed), *key).alias("_order"),
    ).checkpoint()
    total = stored.count()
    runs = max(total // RUN_ROWS, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    coarse = F.floor((F.col("_order") / F.lit(2.0**64) + 0.5) * runs)
    ranked = _numbered(stored.withColumn("_run", coarse), ["_stratum"], "_run", ["_order"], "_rank")
    sizes = stored.groupBy("_stratum").agg(F.count(F.lit(1)).alias("_size"))
    share = ((F.col("_rank") + 0.5) / F.col("_size")).alias("_share")
    mixed = ranked.join(sizes, "_stratum").select(*rows.columns, "_stratum", "_order", share, F.floor(share * runs).alias("_run")).withColumn("_all", F.lit(0)).checkpoint()
    placed = _numbered(mixed, ["_all"], "_run", ["_share", "_stratum", "_order"], "_place")
    shard = F.expr(f"_place * {shards} div {max(total, 1)}")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(*rows.columns, F.col("shard").cast("int").alias("shard"), (F.col("_place") - start).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = 0) -> DataFrame:
    """The shard and slot of every document, with its size in bytes and the CRC-32 of its text.

    Document counts per shard differ by one at most. A null text has no bytes and the CRC of an
    empty one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = interleave(rows, shards, "source", ["doc_id", "text_crc32"], seed)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
