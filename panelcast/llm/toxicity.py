"""Toxicity by learning from confirmed toxic texts and unlabelled ones.

Unlabelled texts hold an unknown few toxic ones. Their risk as clean texts is corrected by the
share of toxic texts among all (the class prior), and the corrected part is kept from falling below
zero, where a model would only fit noise (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .features import Rows, fold, hashed_rows, sample, stacked
from .words import ALNUM, Words, slices, with_text_columns

BITS = 18
#: documents of either kind that the model is fitted on at most
SAMPLE_TOXIC, SAMPLE_UNLABELLED = 4_000, 8_000
REJECT_FROM = 0.3


def word_rows(texts: pa.Array) -> Rows:
    """Which words a text holds, and which beginnings of four and of five bytes, for inflected words."""
    words = Words(texts, ALNUM)
    row = words.text_of()
    long = words.ends - words.starts > 5
    starts = [words.hashes(n)[long] ^ np.uint64(n) for n in (4, 5)]
    return hashed_rows(len(texts), np.concatenate([row, row[long], row[long]]), np.concatenate([words.hashes(), *starts]), BITS)


def telling(rows: Rows, positive: np.ndarray, prior: float, least: float = 4.0) -> Rows:
    """The rows with only those features that are clearly more frequent in confirmed rows.

    `least` is the difference of the two shares in standard errors. A word that only toxic texts hold
    is 1 / prior times as frequent in confirmed texts; half of that ratio is asked for. Without this choice a model
    with far more features than confirmed texts learns those texts by heart, and harmless words of
    a long text outweigh the insults in it.
    """
    row = np.repeat(np.arange(len(positive)), np.diff(rows.first))
    toxic, other = (np.bincount(rows.index[positive[row] == kind], minlength=1 << BITS) for kind in (True, False))
    a, b = max(positive.sum(), 1), max((~positive).sum(), 1)
    share = (toxic + other) / (a + b)
    error = np.sqrt(np.maximum(share * (1 - share), 1 / (a + b)) * (1 / a + 1 / b))
    kept = ((toxic / a - other / b >= least * error) & (toxic / a >= 0.5 / prior * other / b))[rows.index]
    return Rows(np.append(0, np.cumsum(kept))[rows.first], rows.index[kept], rows.count[kept])


def fit_positive_unlabelled(rows: Rows, positive: np.ndarray, prior: float, steps: int = 800, batch: int = 512, rate: float = 0.05, l1: float = 2e-5, seed: int = 0) -> np.ndarray:
    """Weights of all features, none below zero, and the bias as the last one; `positive` marks the confirmed rows."""
    rows = telling(rows, positive, prior)
    weights = np.zeros((1 << BITS) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    random, kinds = np.random.default_rng(seed), [np.flatnonzero(positive), np.flatnonzero(~positive)]
    if not len(kinds[0]) or not len(kinds[1]):
        return weights

    def gradient(chosen: np.ndarray, slope: np.ndarray) -> np.ndarray:
        sizes = rows.first[chosen + 1] - rows.first[chosen]
        at = np.repeat(rows.first[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        out = np.bincount(rows.index[at], np.repeat(slope, sizes), len(weights))
        out[-1] = slope.sum()
        return out

    def chance(chosen: np.ndarray) -> np.ndarray:
        sizes = rows.first[chosen + 1] - rows.first[chosen]
        at = np.repeat(rows.first[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        total = np.append(0.0, np.cumsum(weights[rows.index[at]]))
        ends = np.cumsum(sizes)
        return 1 / (1 + np.exp(-np.clip(total[ends] - total[ends - sizes] + weights[-1], -30, 30)))

    for step in range(1, steps + 1):
        toxic, other = (random.choice(k, min(batch, len(k)), replace=False) for k in kinds)
        p, u = chance(toxic), chance(other)
        # sigmoid loss: unlike the logistic one it is bounded, so no single text decides the sign of the corrected risk
        as_clean = u.mean() - prior * p.mean()
        clean = gradient(other, u * (1 - u) / len(u)) - gradient(toxic, prior * p * (1 - p) / len(p))
        change = clean - gradient(toxic, prior * p * (1 - p) / len(p)) if as_clean >= 0 else -clean
        mean = 0.9 * mean + 0.1 * change
        square = 0.99 * square + 0.01 * change**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        weights[:-1] = np.maximum(weights[:-1] - l1, 0)
    return weights


def fit_toxicity(rows: DataFrame, text: str, confirmed: str, doc_id: str, prior: float) -> np.ndarray:
    """Fit on a bounded sample in one task; `confirmed` marks the toxic rows, all others are unlabelled."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        parts, marks = [], [np.zeros(0, bool)]
        if len(table):
            for batch in table.sort_by("order").combine_chunks().to_batches():
                for part in slices(batch, "text"):
                    parts.append(word_rows(part.column("text")))
                    marks.append(part.column("confirmed").to_numpy(zero_copy_only=False))
        weights = fit_positive_unlabelled(stacked(parts), np.concatenate(marks).astype(bool), prior)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], names=["weights"])

    chosen = rows.select(F.col(text).alias("text"), F.col(confirmed).alias("confirmed"), F.xxhash64(doc_id, confirmed).alias("order"))
    found = chosen.repartition(1).mapInArrow(train, "weights binary").collect()
    return np.frombuffer(found[0].weights) if found else np.append(np.zeros(1 << BITS), np.log(prior / (1 - prior)))


def score_toxicity(docs: DataFrame, weights: np.ndarray, text: str = "text", into: str = "score") -> DataFrame:
    """`docs` with the probability that a text is toxic; null and empty texts get that of the bias alone."""
    held = docs.sparkSession.sparkContext.broadcast(weights)

    def make():
        def score(texts: pa.Array) -> list[pa.Array]:
            rows = word_rows(texts)
            sums = rows.dot(held.value, np.ones(len(rows.index))) + held.value[-1]
            return [pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))]

        return score

    return with_text_columns(docs, text, [T.StructField(into, T.DoubleType())], make)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Learn from the labels outside fold 2 of 4 and from documents whose labels are not looked at.

    At most SAMPLE_TOXIC confirmed and SAMPLE_UNLABELLED other documents are read. The class prior
    is the share of toxic rows among all usable labels.
    """
    usable = labels.where((fold("doc_id", 4) != 2) & F.col("toxic").isNotNull()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    prior = usable.agg(F.avg("toxic")).first()[0] or 0.0
    texts = docs.select("doc_id", "text").where(fold("doc_id", 4) != 2)
    toxic = sample(usable.where("toxic = 1").select("doc_id"), "doc_id", SAMPLE_TOXIC).withColumn("confirmed", F.lit(True))
    other = sample(texts.select("doc_id"), "doc_id", SAMPLE_UNLABELLED).withColumn("confirmed", F.lit(False))
    # an id that was delivered many times still gives one row
    rows = texts.join(F.broadcast(toxic.union(other)), "doc_id").dropDuplicates(["doc_id", "confirmed"])
    return fit_toxicity(rows, "text", "confirmed", "doc_id", float(np.clip(prior, 0.001, 0.9)))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document after learning from the labels outside fold 2 of 4."""
    scored = score_toxicity(docs.select("doc_id", "text"), learn_toxicity(docs, labels))
    return scored.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))
