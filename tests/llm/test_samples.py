"""Bounded samples, and packing in many small blocks."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from panelcast.llm import packing
from panelcast.llm.features import sample

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_sample_is_the_one_with_the_smallest_hashes(spark):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id")
    for most in (0, 30, 4000, 9000):
        best = rows.orderBy(F.xxhash64(F.lit("sample"), "doc_id")).limit(most)
        assert {r.doc_id for r in sample(rows, "doc_id", most).collect()} == {r.doc_id for r in best.collect()}
        assert {r.doc_id for r in sample(rows.repartition(7), "doc_id", most).collect()} == {r.doc_id for r in best.collect()}


def test_small_blocks_share_their_last_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_PIECES", 60)
    rng, capacity = random.Random(3), 24
    docs = spark.createDataFrame([(i, " ".join(["word"] * rng.randint(0, 40))) for i in range(900)], "doc_id long, text string")
    rows = packing.pack(docs, VOCABULARY, capacity).collect()
    lengths = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths.get(r.sequence_id, 0)
        lengths[r.sequence_id] = r.offset + r.length
    assert {r.doc_id for r in rows} == set(range(900)) and max(lengths.values()) <= capacity
    # compared with one block that holds everything, blocks packed apart would cost about one sequence each
    pieces = np.array([r.length for r in rows])
    together = len(set(packing.empty_bins(pieces, packing.best_fit(pieces, capacity), capacity).tolist()))
    blocks = np.count_nonzero(pieces < capacity) / 60
    assert 4 * (len(lengths) - together) < blocks
