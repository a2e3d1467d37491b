"""Quality filtering by weak supervision instead of rules that must all pass.

Every rule votes that a text is good or bad, or abstains where its measure says little. Nobody knows
beforehand how far to trust a rule: expectation-maximisation estimates, from the agreement of the
votes over all documents, how often each rule is right on good and on bad texts. The votes then give
each document a probability of being good.

Only the number of documents per combination of votes is needed for that, which at most
3 ** len(RULES) rows hold, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import VISIBLE, Words, mix, shingles, slices

SYMBOLS, SENTENCE_ENDS = b"#*$%&|<>", b".!?"
REPEAT_WIDTH = 3
#: bad votes start where hardly a good text is met; without this bound, a kind of bad text that only
#: one rule knows would pass for that rule's errors on good ones
LEAST_RIGHT_ON_GOOD = 0.998
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_ends", "n_capitals", "n_lettered"]


class Rule(NamedTuple):
    """Votes good where `good` holds for a share of two measures, bad where `bad` holds, else abstains."""

    name: str
    share: tuple[str, str]
    good: Callable[[Column], Column]
    bad: Callable[[Column], Column]


RULES = [
    Rule("word_length", ("word_chars", "n_words"), lambda x: x.between(3.5, 8), lambda x: ~x.between(3, 10)),
    Rule("symbols", ("n_symbols", "n_words"), lambda x: x <= 0.01, lambda x: x > 0.1),
    Rule("repeated_lines", ("n_dup_lines", "n_lines"), lambda x: x <= 0.05, lambda x: x > 0.3),
    Rule("repeated_words", ("n_repeat_words", "n_words"), lambda x: x <= 0.1, lambda x: x > 0.3),
    Rule("sentences", ("n_ends", "n_words"), lambda x: x.between(0.02, 0.25), lambda x: ~x.between(0.005, 0.5)),
    Rule("capitals", ("n_capitals", "word_chars"), lambda x: x <= 0.1, lambda x: x > 0.3),
    Rule("lettered_words", ("n_lettered", "n_words"), lambda x: x >= 0.9, lambda x: x < 0.7),
]


def _marks(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


_LINE = (np.arange(256) != 10).astype(np.uint8)
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80
_CAPITAL = _marks(bytes(range(65, 91)))
_LETTER = _marks(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))


def occurrences(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each hash occurs in its text, and whether it stands there for the first time."""
    key = mix(hashes ^ mix(text.astype(np.uint64)))
    _, first, place, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    new = np.zeros(len(key), bool)
    new[first] = True
    return count[place], new


def measures_of(texts: pa.Array) -> list[np.ndarray]:
    """One array per name in MEASURES, with a number for each text."""
    words = Words(texts, VISIBLE, fold=False)
    row, n = words.text_of(), len(texts)

    def inside(kind: np.ndarray, parts: Words = words) -> np.ndarray:
        total = np.append(0, np.cumsum(kind[parts.data]))
        return total[parts.ends] - total[parts.starts]

    def per_text(values: np.ndarray, text: np.ndarray = row) -> np.ndarray:
        return np.bincount(text, values, n).astype(np.int64)

    lines = Words(texts, _LINE, fold=False)
    worded = inside(VISIBLE, lines) > 0
    of_line = lines.text_of()[worded]
    _, new = occurrences(of_line, lines.hashes()[worded] ^ (lines.ends - lines.starts)[worded].astype(np.uint64))
    runs, counts = shingles(words.hashes(), words.first, REPEAT_WIDTH)
    before = np.cumsum(counts) - counts
    start = np.arange(len(runs)) + np.repeat(words.first[:-1] - before, counts)
    times, _ = occurrences(np.repeat(np.arange(n), counts), runs)
    repeated = np.zeros(len(row) + REPEAT_WIDTH, bool)
    for k in range(REPEAT_WIDTH):
        repeated[start[times > 1] + k] = True
    last = words.data[words.ends - 1]
    return [
        words.counts.astype(np.int64), per_text(inside(_FIRST_BYTE)), per_text(inside(_marks(SYMBOLS))),
        per_text(np.ones(len(of_line)), of_line), per_text(~new, of_line), per_text(repeated[: len(row)]),
        per_text(_marks(SENTENCE_ENDS)[last]), per_text(inside(_CAPITAL)), per_text(inside(_LETTER) > 0),
    ]


def measured(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """`id` and the measures of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, measures_of(part.column("text")))], names=["id", *MEASURES])

    schema = T.StructType([T.StructField("id", docs.schema[doc_id].dataType), *[T.StructField(m, T.LongType()) for m in MEASURES]])
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(run, schema)


def vote(rule: Rule) -> Column:
    """1 for good, -1 for bad, 0 for no opinion; a text without the divisor's things gets no vote."""
    share = F.try_divide(F.col(rule.share[0]), F.col(rule.share[1]))
    return F.when(rule.bad(share), -1).when(rule.good(share), 1).otherwise(0)


class Trust(NamedTuple):
    """The share of good texts, and for good and for bad texts how often each rule's votes are right."""

    good: float
    right: np.ndarray


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 300, weight: float = 20.0) -> Trust:
    """Expectation-maximisation over combinations of votes and the number of documents with each.

    It starts from rules that seldom fault a good text and see through one bad text in three, since
    a bad text is mostly bad in one or two ways.
    Those values also count as `weight` documents, so rules that hardly vote keep them.
    """
    start = np.stack([np.full(votes.shape[1], 0.99), np.full(votes.shape[1], 0.3)])
    trust = Trust(0.8, start)
    for _ in range(rounds):
        good = counts / (1 + np.exp(-log_odds(trust, votes)))
        bad = counts - good
        share = (good.sum() + 0.8 * weight) / (counts.sum() + weight)
        right = np.stack([(mass @ (votes == sign) + start[k] * weight) / (mass @ (votes != 0) + weight) for k, (mass, sign) in enumerate([(good, 1), (bad, -1)])])
        right[0] = np.maximum(right[0], LEAST_RIGHT_ON_GOOD)
        new = Trust(float(np.clip(share, 0.01, 0.99)), np.clip(right, 0.001, 0.999))
        settled = abs(new.good - trust.good) + np.abs(new.right - trust.right).max() < 1e-9
        trust = new
        if settled:
            break
    return trust


def weights(trust: Trust) -> tuple[float, np.ndarray, np.ndarray]:
    """Log odds of a good text without votes, and what a good and a bad vote of each rule add."""
    on_good, on_bad = trust.right
    return float(np.log(trust.good / (1 - trust.good))), np.log(on_good / (1 - on_bad)), np.log((1 - on_good) / on_bad)


def log_odds(trust: Trust, votes: np.ndarray) -> np.ndarray:
    base, up, down = weights(trust)
    return base + (votes == 1) @ up + (votes == -1) @ down


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id`, all MEASURES, a `votes` column of rule names to -1, 0 or 1, and `quality`, from 0 to 1.

    One row per input row; other columns are not used. A null text counts as an empty one: rules
    have no opinion on it, so it gets the share of good texts.
    """
    names = [r.name for r in RULES]
    known = measured(docs, doc_id, text).select("*", *[vote(r).alias(f"vote_{r.name}") for r in RULES]).checkpoint()
    found = known.groupBy(*[f"vote_{n}" for n in names]).count().toPandas().to_numpy(np.int64)
    base, up, down = weights(estimate(found[:, :-1], found[:, -1].astype(float)))
    odds = F.lit(base)
    for n, a, b in zip(names, up.tolist(), down.tolist(), strict=True):
        odds = odds + F.when(F.col(f"vote_{n}") == 1, a).when(F.col(f"vote_{n}") == -1, b).otherwise(0.0)
    votes = F.create_map(*[x for n in names for x in (F.lit(n), F.col(f"vote_{n}"))])
    return known.select(F.col("id").alias("doc_id"), *MEASURES, votes.alias("votes"), (1 / (1 + F.exp(-odds))).alias("quality"))


def quality_verdicts(docs: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """The measures of every document and whether it is kept.

    Texts of fewer than 50 words, and those of which more than half stands in repeated runs of three
    words, always go (`base_failed`); of the others those stay whose quality is at least `keep_from`.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= keep_from)).alias("kept"), "quality",
    )
