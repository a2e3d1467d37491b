"""Near-duplicate documents: exact Jaccard similarity of their sets of word shingles.

1. Every document gets many short signatures of its set. Sets at or above the wanted similarity
   share at least one of them but for a chance below one in a billion, so documents joined by equal
   signatures form clusters that no link leaves.
2. Inside a cluster, documents are partitioned into small groups of similar ones, and a matrix
   holds the union of each group's shingles. The overlap of a document with that union bounds its
   overlap with every member, so only groups whose bound reaches the wanted similarity are opened
   and compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import components, id_filter, may_hold
from .words import VISIBLE, Words, mix, shingles, slices

MISS_CHANCE = 1e-9
GROUP = 32
#: documents of one cluster that one task compares with as many others
BLOCK_DOCUMENTS = 1_000
COLUMNS = 4_096


def signature_plan(percent: int) -> tuple[int, int]:
    """How many signatures a document gets, and of how many smallest shingles each is made."""
    size = 6 if percent >= 88 else 5
    return math.ceil(math.log(MISS_CHANCE) / math.log1p(-((percent / 100) ** size))), size


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and each text's range of them."""
    words = Words(texts, VISIBLE)
    found, counts = shingles(words.hashes(), words.first, width)
    row = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def signatures(sets: np.ndarray, first: np.ndarray, bands: int, size: int) -> np.ndarray:
    """One row of `bands` numbers for each set that is not empty."""
    starts, short = first[:-1][np.diff(first) > 0], (sets >> np.uint64(32)).astype(np.uint32)
    factors = (mix(np.arange(1, bands * size + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    out = np.empty((len(starts), bands), np.uint64)
    for band in range(bands):
        value = np.full(len(starts), band + 1, np.uint64)
        for factor in factors[band * size : (band + 1) * size]:
            value = mix(value * np.uint64(31) + np.minimum.reduceat(short * factor, starts))
        out[:, band] = value
    return out


def described(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """`id`, size of the set, a 128-bit digest of it, and its signatures."""
    bands, size = signature_plan(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets, first = shingle_sets(part.column("text"), width)
                n = np.diff(first)
                digests = [np.append(np.uint64(0), np.cumsum(mix(sets + np.uint64(k)))) for k in (1, 2)]
                marks = signatures(sets, first, bands, size) if len(sets) else np.zeros((0, bands), np.uint64)
                columns = [part.column("id"), pa.array(n, pa.int64()), *[pa.array((d[first[1:]] - d[first[:-1]]).view(np.int64)) for d in digests]]
                keys = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum((n > 0) * bands)), pa.int32()), pa.array(marks.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([*columns, keys], names=["id", "n_shingles", "digest1", "digest2", "keys"])

    schema = T.StructType([T.StructField("id", docs.schema["id"].dataType)] + [T.StructField(n, T.LongType()) for n in ("n_shingles", "digest1", "digest2")] + [T.StructField("keys", T.ArrayType(T.LongType()))])
    return docs.select("id", "text").mapInArrow(run, schema)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest position of a set that links lead to, by exact comparison."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    _, column, count = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    renumbered = np.cumsum(count > 1) - 1
    column, owner = renumbered[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = int(column[-1]) + 1 if len(column) else 0
    cuts = np.searchsorted(column, range(0, width + COLUMNS, COLUMNS))

    def parts() -> Iterator[np.ndarray]:
        for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            part = np.zeros((n, min(COLUMNS, width - k * COLUMNS)), np.float32)
            part[owner[a:b], column[a:b] - k * COLUMNS] = 1
            yield part

    groups = range(0, n, GROUP)
    least = np.array([sizes[g : g + GROUP].min() for g in groups])
    # overlap >= percent / (100 + percent) * (size + size) at the wanted similarity
    bound = np.zeros((n, len(least)), np.float32)
    for part in parts():
        bound += part @ np.stack([part[g : g + GROUP].max(axis=0) for g in groups]).T
    opened = bound * (100 + percent) >= percent * (sizes[:, None] + least[None, :])
    overlap = np.zeros((n, n), np.float32)
    for part in parts():
        for k, g in enumerate(groups):
            some = np.flatnonzero(opened[:, k])
            overlap[some, g : g + GROUP] += part[some] @ part[g : g + GROUP].T
    a, b = np.nonzero(overlap)
    same = overlap[a, b].astype(np.int64)
    links = 100 * same >= percent * (sizes[a] + sizes[b] - same)
    a, b = a[links], b[links]
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        label = label[label]
        if (label == before).all():
            return label


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id`, the smallest id that links lead to.

    Documents link when their sets of `width`-word shingles have a Jaccard similarity of at least
    `percent` / 100. Words are split at white space, with A-Z lower-cased. A text of fewer words is
    one shingle; null and empty texts have none and link with nothing. Equal sets count as one set
    until the end, so copies are never compared with each other. Rows that share an id count as
    one document for links; rows without an id link with nothing.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    known = described(rows, width, percent).checkpoint()
    digest = ["n_shingles", "digest1", "digest2"]
    classes = known.where("n_shingles > 0 and id is not null").groupBy(*digest).agg(F.min("id").alias("class"))
    classes = classes.checkpoint()
    keys = known.join(classes.select("class").distinct(), F.col("id") == F.col("class"), "left_semi").select("id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("root"), F.max("id").alias("last")).where("root <> last").select("key", "root").checkpoint()
    clusters = components(keys.join(shared, "key").select(F.col("id").alias("a"), F.col("root").alias("b")))
    members = clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    links = _links_within(rows, members, width, percent)
    joined = components(links).select(F.col("node").alias("class"), "component")
    of_class = classes.join(joined, "class", "left").select(*digest, F.coalesce("component", "class").alias("component_id"))
    out = known.drop("keys").join(of_class.checkpoint(), digest, "left")
    return out.select(F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def _links_within(rows: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that hold each cluster's similar documents together; a spanning tree, not all pairs."""
    spark, id_type = rows.sparkSession, rows.schema["id"].dataType
    wanted = spark.sparkContext.broadcast(id_filter(members, "id"))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(wanted.value, batch.column("hash").to_numpy())))
            for part in slices(batch, "text"):
                sets, first = shingle_sets(part.column("text"), width)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([sets[a:b].tobytes() for a, b in zip(first, first[1:], strict=False)], pa.binary())], names=["id", "shingles"])

    sets = rows.where("id is not null").select("id", F.xxhash64("id").alias("hash"), "text").mapInArrow(sets_of, T.StructType([T.StructField("id", id_type), T.StructField("shingles", T.BinaryType())]))
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    buckets = max(1, members.count() // BLOCK_DOCUMENTS)
    # a cluster of several blocks has a task for each pair of blocks
    blocks = F.ceil(F.col("size") / BLOCK_DOCUMENTS).cast("int")
    placed = members.join(sizes, "cluster").select("id", "cluster", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"))
    pairs = placed.select("id", "cluster", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    tasks = pairs.select("id", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), F.pmod(F.xxhash64("cluster"), F.lit(buckets)).alias("bucket"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, part in rows.drop_duplicates("id").groupby("cluster", sort=False):
            if len(part) > 1:
                part = part.assign(size=part["shingles"].str.len()).sort_values(["size", "id"])
                ids = part["id"].to_numpy()
                label = linked([np.frombuffer(s, np.uint64) for s in part["shingles"]], percent)
                out.append(pd.DataFrame({"a": ids, "b": ids[label]})[label != np.arange(len(ids))])
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []})

    schema = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)])
    return sets.join(tasks, "id").groupBy("bucket", "low", "high").applyInPandas(compare, schema)
