"""Text quality by logistic regression on hashed word n-grams.

Features are words, runs of symbols, and pairs of neighbours, hashed into a table of fixed size.
Weights are learned one document at a time by follow-the-regularised-leader updates, which keep
weights of uninformative features at exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .features import Rows, fold, hashed_rows, sample, stacked
from .words import WORDS_AND_SYMBOLS, Words, mix, slices, with_text_columns

BITS = 18
#: labelled documents that the model is fitted on at most
SAMPLE_DOCUMENTS = 8_000


def ngram_rows(texts: pa.Array) -> Rows:
    """Words and pairs of neighbours; a word that repeats the one before it counts as one feature for all words."""
    words = Words(texts, WORDS_AND_SYMBOLS)
    hashes, row = words.hashes(), words.text_of()
    same_text = row[1:] == row[:-1]
    pairs = np.where(hashes[1:] == hashes[:-1], np.uint64(1), hashes[:-1] * np.uint64(3) + hashes[1:])
    return hashed_rows(len(texts), np.concatenate([row, row[1:][same_text]]), np.concatenate([hashes, mix(pairs[same_text])]), BITS)


def feature_values(rows: Rows) -> np.ndarray:
    """Square roots of the features' shares in their text, so that rows have length one."""
    total = np.append(0, np.cumsum(rows.count))
    sizes = total[rows.first[1:]] - total[rows.first[:-1]]
    return np.sqrt(rows.count / np.repeat(np.maximum(sizes, 1), np.diff(rows.first)))


def fit_ftrl(rows: Rows, labels: np.ndarray, passes: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.05, l2: float = 0.1) -> np.ndarray:
    """Weights of all features, and the bias as the last one."""
    values = feature_values(rows)
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(passes):
        for i, label in enumerate(labels):
            part = slice(rows.first[i], rows.first[i + 1])
            at, x = np.append(rows.index[part], 1 << BITS), np.append(values[part], 1.0)
            w = weights(at)
            step = (1 / (1 + np.exp(-(w @ x))) - label) * x
            z[at] += step - (np.sqrt(n[at] + step**2) - np.sqrt(n[at])) / alpha * w
            n[at] += step**2
    return weights(slice(None))


def fit_quality(labelled: DataFrame, text: str, label: str, doc_id: str, documents: int = SAMPLE_DOCUMENTS) -> np.ndarray:
    """Fit on at most `documents` rows with a 0/1 label, in one task."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        parts, labels = [], []
        if len(table):
            for batch in table.sort_by("order").combine_chunks().to_batches():
                for part in slices(batch, "text"):
                    parts.append(ngram_rows(part.column("text")))
                    labels.append(part.column("label").to_numpy(zero_copy_only=False))
        weights = fit_ftrl(stacked(parts), np.concatenate([*labels, np.zeros(0)]))
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], names=["weights"])

    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("double").alias("label"), F.xxhash64(doc_id).alias("order"))
    found = rows.limit(documents).repartition(1).mapInArrow(train, "weights binary").collect()
    return np.frombuffer(found[0].weights) if found else np.zeros((1 << BITS) + 1)


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text", into: str = "score") -> DataFrame:
    """`docs` with the probability that a text is good; null and empty texts get that of the bias alone."""
    held = docs.sparkSession.sparkContext.broadcast(weights)

    def make():
        def score(texts: pa.Array) -> list[pa.Array]:
            rows = ngram_rows(texts)
            return [pa.array(1 / (1 + np.exp(-rows.dot(held.value, feature_values(rows)) - held.value[-1])))]

        return score

    return with_text_columns(docs, text, [T.StructField(into, T.DoubleType())], make)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document after learning from the labels outside fold 1 of 3."""
    usable = labels.where((fold("doc_id", 3) != 1) & F.col("quality").isNotNull()).select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = F.broadcast(sample(usable, "doc_id", SAMPLE_DOCUMENTS))
    weights = fit_quality(docs.select("doc_id", "text").join(chosen, "doc_id"), "text", "quality", "doc_id")
    scored = score_quality(docs.select("doc_id", "text"), weights)
    return scored.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
