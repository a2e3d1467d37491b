"""Named jobs over a folder of tables: `(spark, root) -> DataFrame`.

`root` holds `documents`, `labels`, `benchmark` and `embeddings` as Parquet. Jobs that need a
tokenizer read `byte_bpe_50k.json` from the folder in TOKENIZER_DIR, or from `tokenizers`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.tables import read_table

from . import audit, benchmarks, licences, packing, quality, repeats, sharding, similarity, supervision, tokencount, toxicity, vectors


def vocabulary(tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def even_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of equal size and equal mixture of sources."""
    return sharding.shard_documents(read_table(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more, and the groups they form."""
    return vectors.similar_vectors(read_table(spark, root, "embeddings"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.licence_report(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack(read_table(spark, root, "documents"), vocabulary(tokenizers))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item."""
    return benchmarks.passage_digest(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether there are more than 512."""
    return tokencount.token_budget(read_table(spark, root, "documents"), vocabulary(tokenizers))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose three-word shingles agree to 90 % or more, and the groups they form."""
    return similarity.similar_documents(read_table(spark, root, "documents"), width=3, percent=90)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document."""
    return quality.quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds."""
    return repeats.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are worth keeping, by the votes of rules that learn how far to trust each other."""
    return supervision.quality_verdicts(read_table(spark, root, "documents"))


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each language, in every order they could run in."""
    return audit.audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
