"""Near-duplicate embeddings by product quantisation.

Unit vectors are assigned to the nearest of many centroids (inverted lists), and what remains is
coded piecewise by small codebooks. A query visits every list that can hold a vector close enough:
all lists whose border lies within the wanted distance. There, distances to the codes come from
lookup tables; a code whose distance, less its own coding error, is within reach is compared
exactly. Both tests only drop vectors that cannot qualify, so no link is lost, however well or badly
the sample fits the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import components

#: vectors that centroids and codebooks are fitted on at most
SAMPLE_VECTORS = 16_000
MOST_LISTS = 4_096
BLOCK_VECTORS, BLOCK_VISITS = 1_000, 4_000
PIECES, CODES = 8, 64


class Codebook(NamedTuple):
    centroids: np.ndarray
    words: np.ndarray

    def parts(self, residuals: np.ndarray) -> np.ndarray:
        """Residuals cut into pieces of equal width, padded with zeros."""
        width = self.words.shape[2]
        padded = np.pad(residuals, ((0, 0), (0, PIECES * width - residuals.shape[1])))
        return padded.reshape(len(residuals), PIECES, width)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)[None, :], 0)


def k_means(points: np.ndarray, k: int, seed: int, rounds: int = 8) -> np.ndarray:
    centres = points[np.random.default_rng(seed).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        home = np.concatenate([squared_distances(points[i : i + 2048], centres).argmin(1) for i in range(0, len(points), 2048)])
        sums = np.zeros_like(centres)
        np.add.at(sums, home, points)
        sizes = np.bincount(home, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def fit_codebook(sample: np.ndarray, lists: int) -> Codebook:
    centroids = k_means(sample, lists, 0)
    width = -(-sample.shape[1] // PIECES)
    book = Codebook(centroids, np.zeros((PIECES, 1, width)))
    home = np.concatenate([squared_distances(sample[i : i + 2048], centroids).argmin(1) for i in range(0, len(sample), 2048)])
    parts = book.parts(sample - centroids[home])
    return book._replace(words=np.stack([k_means(parts[:, p], CODES, p + 1) for p in range(PIECES)]) if len(sample) >= CODES else parts.transpose(1, 0, 2))


def links_in_list(book: Codebook, centre: int, queries: np.ndarray, members: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of queries and members whose cosine is at least `least`."""
    reach = np.sqrt(2 - 2 * least) + 1e-6
    parts = book.parts(members - book.centroids[centre])
    codes = np.stack([squared_distances(parts[:, p], book.words[p]).argmin(1) for p in range(PIECES)])
    error = np.sqrt(sum(((parts[:, p] - book.words[p][codes[p]]) ** 2).sum(1) for p in range(PIECES)))
    own = book.parts(queries - book.centroids[centre])
    table = np.zeros((len(queries), len(members)))
    for p in range(PIECES):
        table += squared_distances(own[:, p], book.words[p])[:, codes[p]]
    near = np.sqrt(table) - error[None, :] <= reach
    if near.sum() * 16 > near.size:
        # one matrix product is cheaper than so many single ones; it leaves rounding to the exact step
        near &= queries @ members.T >= least - 1e-9
    a, b = np.nonzero(near)
    same = np.concatenate([np.einsum("ij,ij->i", queries[a[i : i + 65536]], members[b[i : i + 65536]]) for i in range(0, len(a), 65536)] or [np.zeros(0)])
    return a[same >= least], b[same >= least]


def _unit(raw: pa.Array) -> np.ndarray:
    vectors = np.stack([np.frombuffer(v.as_buffer(), np.float64) for v in raw]) if len(raw) else np.zeros((0, 1))
    # scaled first, so that squares of very large or small numbers stay finite
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def similar_vectors(vectors: DataFrame, least: float = 0.98, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` for every row.

    Rows link when their labels are equal and not null and the cosine of their vectors is at least
    `least`. Vectors link only with others of the same length. Null, empty and zero vectors and
    those with null or non-finite numbers link with nothing, as do rows without an id. Equal vectors
    are compared once and counted as often as they occur.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    # vectors of another length are compared among themselves only; zeros change no cosine
    usable = usable.withColumn("label", F.concat_ws(":", F.size("v"), F.col("label").cast("string")))
    width = usable.agg(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0]
    usable = usable.withColumn("v", F.when(F.size("v") < width, F.concat("v", F.array_repeat(F.lit(0.0), width - F.size("v")))).otherwise(F.col("v")))
    digest = [F.xxhash64("label", "v").alias("digest1"), F.hash("v", "label").alias("digest2")]
    known = usable.select("id", *digest)
    classes = known.groupBy("digest1", "digest2").agg(F.min("id").alias("class"), F.count(F.lit(1)).alias("copies")).checkpoint()
    distinct = usable.join(classes.select(F.col("class").alias("id"), "copies"), "id").select("id", "label", "copies", "v").checkpoint()
    largest = distinct.groupBy("label").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    sample = distinct.select("v").orderBy(F.xxhash64("id")).limit(SAMPLE_VECTORS).toArrow().column("v").to_pylist()
    points = _unit(pa.array([np.asarray(v).tobytes() for v in sample], pa.binary())) if sample else np.ones((1, 1))
    book = spark.sparkContext.broadcast(fit_codebook(points, min(len(points), MOST_LISTS, max(1, int(largest**0.5)))))
    reach = float(np.sqrt(2 - 2 * least)) + 1e-6
    id_type, label_type = distinct.schema["id"].dataType, distinct.schema["label"].dataType

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = book.value.centroids
        apart = np.sqrt(squared_distances(centres, centres))
        for whole in batches:
            for lo in range(0, len(whole), 1024):
                batch = whole.slice(lo, 1024)
                raw = pa.array([np.asarray(v, np.float64).tobytes() for v in batch.column("v").to_pylist()], pa.binary())
                squares = squared_distances(_unit(raw), centres)
                home = squares.argmin(1)
                nearest = squares[np.arange(len(home)), home]
                border = (squares - nearest[:, None]) / (2 * np.maximum(apart[home], 1e-12))
                row, centre = np.nonzero(border <= reach)
                take = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(take), batch.column("label").take(take), batch.column("copies").take(take), raw.take(take), pa.array(centre, pa.int32()), pa.array(centre == home[row])],
                    names=["id", "label", "copies", "v", "list", "home"],
                )

    schema = T.StructType([T.StructField("id", id_type), T.StructField("label", label_type), T.StructField("copies", T.LongType()), T.StructField("v", T.BinaryType()), T.StructField("list", T.IntegerType()), T.StructField("home", T.BooleanType())])
    visits = distinct.repartition(F.col("id")).mapInArrow(visit, schema)
    # a long list's members are dealt into blocks, and so are its visitors; each pair of blocks is one
    # task. Few lists have more than one block of members, so hardly a visitor is copied
    sizes = visits.groupBy("label", "list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VISITS).cast("int").alias("qs"), F.ceil(F.count_if("home") / BLOCK_VECTORS).cast("int").alias("ms")).where("ms > 0").checkpoint()
    dealt = visits.join(sizes, ["label", "list"])
    own = {n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int") for n in ("qs", "ms")}
    every = {n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("qs", "ms")}
    as_query = dealt.select("id", "label", "copies", "v", "list", F.lit(False).alias("member"), own["qs"].alias("q"), every["ms"].alias("m"))
    as_member = dealt.where("home").select("id", "label", "copies", "v", "list", F.lit(True).alias("member"), every["qs"].alias("q"), own["ms"].alias("m"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        queries, members = rows[~rows["member"]], rows[rows["member"]]
        if not len(members) or not len(queries):
            return pd.DataFrame({"a": [], "b": [], "n": []})
        a, b = links_in_list(book.value, int(rows["list"].iloc[0]), _unit(pa.array(queries["v"], pa.binary())), _unit(pa.array(members["v"], pa.binary())), least)
        left, right = queries["id"].to_numpy(), members["id"].to_numpy()
        other = left[a] != right[b]
        a, b = a[other], b[other]
        counts = np.bincount(a, members["copies"].to_numpy()[b], len(left)).astype(np.int64)
        # one link per node is enough to keep together what is linked here
        nodes, place = np.unique(np.concatenate([left, right]), return_inverse=True)
        x, y, tree = place[a], place[len(left) + b], np.arange(len(nodes))
        while True:
            before = tree.copy()
            np.minimum.at(tree, x, tree[y])
            np.minimum.at(tree, y, tree[x])
            tree = tree[tree]
            if (tree == before).all():
                break
        linked = tree != np.arange(len(nodes))
        return pd.concat([pd.DataFrame({"a": left, "b": left, "n": counts})[counts > 0], pd.DataFrame({"a": nodes, "b": nodes[tree], "n": 0})[linked]])

    found = as_query.union(as_member).groupBy("label", "list", "q", "m").applyInPandas(compare, T.StructType([T.StructField("a", id_type), T.StructField("b", id_type), T.StructField("n", T.LongType())])).checkpoint()
    counts = found.where("n > 0").groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("others"))
    joined = components(found.where("n = 0")).select(F.col("node").alias("class"), F.col("component"))
    of_class = classes.join(counts, "class", "left").join(joined, "class", "left")
    of_class = of_class.select("digest1", "digest2", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "class").alias("component_id")).checkpoint()
    linked = known.join(of_class, ["digest1", "digest2"]).select("id", "n_links", "component_id")
    alone = rows.select("id").where("id is not null").join(known.select("id"), "id", "left_anti").union(rows.select("id").where("id is null"))
    out = linked.union(alone.select("id", F.lit(0).cast("long"), "id"))
    return out.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
