"""Connected components of links between rows, and a bounded filter for rows that have any."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.stage import checkpoint_folder

FILTER_BITS = 22


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable over `links` (columns `a` and `b`).

    Every round contracts the graph: each node merges into the first of its neighbours and itself by
    a seeded random order. Chains lose about half of their nodes a round, whatever their ids, and a
    star is done after the two rounds that share an order. The merges of all rounds are then
    followed backwards, from the few last nodes to all. Nodes without links do not appear.

    Rounds are written as Parquet to the session's checkpoint folder: unlike a checkpoint, a table
    read back brings no constraints of earlier plans along, which would double with each join. Joins
    are sorted, never broadcast. So the driver's memory does not depend on the number of rounds.
    """
    spark, folder = links.sparkSession, f"{checkpoint_folder(links.sparkSession)}/components-{uuid.uuid4().hex}"

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    edges = stored(links.where("a <> b").select("a", "b").distinct(), "edges-0")
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        seed = F.lit(len(merges) // 2)
        first = F.least(*[F.struct(F.xxhash64(seed, c).alias("place"), F.col(c).alias("id")) for c in ("a", "b")]).alias("first")
        seen = edges.select(F.col("a").alias("node"), first).union(edges.select("b", first))
        merged = stored(seen.groupBy("node").agg(F.min("first").alias("first")).select("node", F.col("first.id").alias("into")), f"merges-{len(merges)}")
        merges.append(merged)
        for end in ("a", "b"):
            edges = edges.join(merged.withColumnRenamed("node", end).hint("merge"), end).drop(end).withColumnRenamed("into", end)
        edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), f"edges-{len(merges)}")
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    last = merges.pop()
    while merges:
        later = last.select(F.col("node").alias("into"), F.col("into").alias("end")).hint("merge")
        last = stored(merges.pop().join(later, "into", "left").select("node", F.coalesce("end", "into").alias("into")), f"ends-{len(merges)}")
    least = last.groupBy("into").agg(F.min("node").alias("component"))
    return stored(last.join(least.hint("merge"), "into").select("node", "component"), "components")


def id_filter(rows: DataFrame, column: str) -> np.ndarray:
    """A table of 2**FILTER_BITS bits that marks the hashes of all values of a column; see `may_hold`."""
    cell = F.shiftrightunsigned(F.xxhash64(column), 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({column}), {64 - FILTER_BITS}) & 63 as int))")
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    found = rows.select(F.shiftright(cell, 6).alias("at"), bit.alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()
    out[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that are certainly not in the table."""
    cell = hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (table[(cell >> np.uint64(6)).astype(np.int64)] >> (cell & np.uint64(63)) & np.uint64(1)).astype(bool)
