"""Hard negatives: rows of another label that score just below an anchor's positives.

Anchors are joined into a minimum spanning tree. A row's score with a child anchor differs from its
score with the parent by at most the length of the edge between them times the row's norm. So scores
at the parent bound those at the child, and only rows whose bounds overlap the wanted window of
scores are scored anew. The bounds drop no row that could be chosen.

The table stays where it is: anchors go to it in blocks of bounded size, each task keeps the best few
rows for every anchor of the block, and those are merged. Every block's result is written before the
next block starts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from panelcast.sources.stage import checkpoint_folder

#: numbers in one block of anchors; 32 MB
BLOCK_NUMBERS = 4 << 20
MOST_ANCHORS = 8_192


class Tree(NamedTuple):
    """Anchors in an order that puts parents first; `parent` is -1 for the root, whose edge is its norm."""

    vectors: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    parent: np.ndarray
    edge: np.ndarray
    last_child: np.ndarray


class Search(NamedTuple):
    """For every anchor some windows of scores, each of which takes the first `most` rows in it."""

    low: np.ndarray
    high: np.ndarray
    most: int
    same_label: bool


def numbers(vectors: pa.Array, width: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of `width` whole numbers, and which rows are usable.

    Each number is the largest integer up to `scale` times the component. Shorter vectors end in
    zeros. Null vectors and those with null or non-finite components are not usable.
    """
    sizes = np.asarray(vectors.value_lengths().fill_null(0)).astype(np.int64)
    flat = vectors.flatten()
    values = np.asarray(flat.fill_null(float("nan")) if flat.null_count else flat, np.float64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    usable = (np.bincount(row[~np.isfinite(values)], minlength=len(sizes)) == 0) & ~np.asarray(vectors.is_null())
    out = np.zeros((len(sizes), width))
    kept = (place < width) & usable[row]
    out[row[kept], place[kept]] = np.floor(scale * values[kept])
    return out, usable


def spanning_tree(vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> Tree:
    """The minimum spanning tree of the anchors by Prim's method, laid out depth first."""
    n, squares = len(vectors), (vectors * vectors).sum(1)
    near, parent = np.full(n, np.inf), np.full(n, -1)
    open_, at, joined = np.ones(n, bool), 0, []
    while len(joined) < n:
        open_[at] = False
        joined.append(at)
        apart = np.maximum(squares + squares[at] - 2 * (vectors @ vectors[at]), 0)
        closer = open_ & (apart < near)
        near[closer], parent[closer] = apart[closer], at
        at = int(np.argmin(np.where(open_, near, np.inf)))
    children: list[list[int]] = [[] for _ in range(n)]
    weight = np.ones(n, np.int64)
    for k in reversed(joined[1:]):
        children[parent[k]].append(k)
        weight[parent[k]] += weight[k]
    # the largest branch comes last, so few parents wait for their children at a time
    order, stack = [], [0] if n else []
    while stack:
        k = stack.pop()
        order.append(k)
        stack += sorted(children[k], key=lambda c: -weight[c])
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    above = np.where(parent[order] < 0, -1, place[parent[order]])
    last = np.full(n, -1)
    for k, p in enumerate(above):
        if p >= 0:
            last[p] = k
    edge = np.sqrt(np.where(above < 0, squares[order], near[order]))
    return Tree(vectors[order], labels[order], ids[order], above, edge, last)


def _column(table: pa.Table, name: str) -> pa.Array:
    parts = table.column(name).chunks
    return pa.concat_arrays(parts) if parts else pa.array([], table.schema.field(name).type)


def _plain(values: pa.Array) -> np.ndarray:
    out = values.to_numpy(zero_copy_only=False)
    return out.astype(str) if out.dtype == object else out


class Best:
    """The first rows in every window of every anchor so far, by score and then by id."""

    def __init__(self, search: Search, no_ids: np.ndarray):
        self.search = search
        self.found = [[(np.zeros(0), no_ids)] * search.low.shape[1] for _ in search.low]
        #: scores below these cannot be chosen any more
        self.least = search.low.astype(np.float64).copy()

    def offer(self, anchor: int, scores: np.ndarray, ids: np.ndarray) -> None:
        for slot, high in enumerate(self.search.high[anchor]):
            inside = np.flatnonzero((scores >= self.least[anchor, slot]) & (scores <= high))
            if not len(inside):
                continue
            if len(inside) > self.search.most:
                bar = np.partition(scores[inside], -self.search.most)[-self.search.most]
                inside = inside[scores[inside] >= bar]
            old = self.found[anchor][slot]
            s, i = np.concatenate([old[0], scores[inside]]), np.concatenate([old[1], ids[inside]])
            first = np.lexsort((i, -s))[: self.search.most]
            self.found[anchor][slot] = s[first], i[first]
            if len(first) == self.search.most:
                self.least[anchor, slot] = s[first[-1]]


def visit(tree: Tree, best: Best, rows: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> int:
    """Offer the rows to all anchors; returns how many scores the bounds made unnecessary."""
    # a little more than the exact norm, so rounding never hides a row
    norms, spared = np.sqrt((rows * rows).sum(1)) * (1 + 1e-9) + 1e-6, 0
    known: dict[int, tuple[np.ndarray, np.ndarray]] = {-1: (np.zeros(len(rows)), np.zeros(len(rows)))}
    for k in range(len(tree.ids)):
        above = tree.parent[k]
        score, slack = known[above]
        if above >= 0 and tree.last_child[above] == k:
            del known[above]
        slack = slack + tree.edge[k]
        asked = ((labels == tree.labels[k]) == best.search.same_label) & (ids != tree.ids[k])
        reach = slack * norms
        overlapping = asked & (score + reach >= best.least[k].min(initial=np.inf)) & (score - reach <= best.search.high[k].max(initial=-np.inf))
        at = np.flatnonzero(overlapping)
        exact = rows[at] @ tree.vectors[k] if 2 * len(at) < len(rows) else (rows @ tree.vectors[k])[at]
        best.offer(k, exact, ids[at])
        spared += int(asked.sum()) - len(at)
        if tree.last_child[k] >= 0:
            score = score.copy()
            score[at], slack[at] = exact, 0
            known[k] = score, slack
    return spared


def first_rows(rows: DataFrame, tree: Tree, search: Search, scale: float) -> DataFrame:
    """`anchor` (its place in the tree), `slot`, `rank` from 1, `score` and `id` of the chosen rows."""
    sent = rows.sparkSession.sparkContext.broadcast((tree, search))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, search = sent.value
        best = Best(search, tree.ids[:0])
        for batch in batches:
            vectors, usable = numbers(batch.column("v"), tree.vectors.shape[1], scale)
            ids, labels = (_plain(batch.column(c))[usable] for c in ("id", "label"))
            visit(tree, best, vectors[usable], labels, ids)
        flat = [(k, slot, s, i) for k, slots in enumerate(best.found) for slot, (scores, ids) in enumerate(slots) for s, i in zip(scores, ids, strict=True)]
        for lo in range(0, len(flat), 100_000):
            anchor, slot, score, ids = zip(*flat[lo : lo + 100_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchor, pa.int32()), pa.array(slot, pa.int32()), pa.array(np.array(score, np.int64)), pa.array(np.array(ids).tolist(), id_arrow)], names=["anchor", "slot", "score", "id"])

    id_type = rows.schema["id"].dataType
    id_arrow = to_arrow_type(id_type)
    schema = T.StructType([T.StructField("anchor", T.IntegerType()), T.StructField("slot", T.IntegerType()), T.StructField("score", T.LongType()), T.StructField("id", id_type)])
    order = F.row_number().over(W.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return rows.mapInArrow(run, schema).withColumn("rank", order).where(F.col("rank") <= search.most)


def mine_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: float = 256.0,
    row_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    `anchors` says which rows are anchors. Components are rounded down to whole multiples of
    1 / `scale`, so scores are whole inner products, the same on every machine (exact up to 2 ** 53).
    An anchor's positives are the `positives` best other rows of its label. For each of them, the
    `negatives` best rows of another label are returned whose score is between `low` and `high`
    percent of the positive's. Equal scores are ordered by id.

    Rows without an id, a label or a vector, and vectors with null or non-finite components, take no
    part. A shorter vector counts as if it ended in zeros. Repeated rows are rows of their own, but
    no row is chosen for an anchor with the same id.
    """
    spark = rows.sparkSession
    folder = f"{checkpoint_folder(spark)}/negatives-{uuid.uuid4().hex}"
    used = rows.select(F.col(row_id).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v"), anchors.alias("is_anchor"))
    used = used.where("id is not null and label is not null and v is not null")
    table, asked = used.select("id", "label", "v"), used.where("is_anchor").select("id", "label", "v")
    count, width = asked.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    id_type = used.schema["id"].dataType.simpleString()
    if not count:
        return spark.createDataFrame([], f"anchor_id {id_type}, positive_id {id_type}, rank int, negative_id {id_type}, positive_score bigint, negative_score bigint")
    blocks = -(-count // max(1, min(MOST_ANCHORS, BLOCK_NUMBERS // max(width, 1))))
    # written once, so a repeated task meets the same blocks
    dealt = asked.withColumn("block", F.floor(F.rand(0) * blocks).cast("int"))
    dealt.repartition("block").write.partitionBy("block").parquet(f"{folder}/anchors")
    for block in range(blocks):
        part = spark.read.parquet(f"{folder}/anchors").where(F.col("block") == block).toArrow().combine_chunks()
        vectors, usable = numbers(_column(part, "v"), width, scale)
        tree = spanning_tree(vectors[usable], *(_plain(_column(part, c))[usable] for c in ("label", "id")))
        n = len(tree.ids)
        every = Search(np.full((n, 1), -np.inf), np.full((n, 1), np.inf), positives, same_label=True)
        # at most `positives` rows for each anchor of the block
        found = first_rows(table, tree, every, scale).select("anchor", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).toArrow()
        anchor, slot, score = (found.column(c).to_numpy() for c in ("anchor", "slot", "positive_score"))
        windows = Search(np.full((n, positives), np.inf), np.full((n, positives), -np.inf), negatives, same_label=False)
        windows.low[anchor, slot], windows.high[anchor, slot] = -((-low * score) // 100), (high * score) // 100
        known = spark.createDataFrame(found.append_column("anchor_id", pa.array(tree.ids[anchor].tolist(), found.schema.field("positive_id").type)))
        chosen = first_rows(table, tree, windows, scale).join(F.broadcast(known), ["anchor", "slot"])
        chosen.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.mode("append").parquet(f"{folder}/negatives")
    return spark.read.parquet(f"{folder}/negatives")
