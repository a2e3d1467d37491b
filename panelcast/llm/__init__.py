"""Preparation of text and vector corpora for training language models.

sharding      even shards that share one mixture of sources
vectors       near-duplicate embeddings by product quantisation
licences      licence notices by positional lookup of rare words
packing       documents packed into fixed-length token sequences
benchmarks    benchmark passages inside documents
toxicity      toxicity scores from positive and unlabelled texts
tokencount    token counts by byte-pair merging
similarity    near-duplicate documents by exact Jaccard similarity
quality       quality scores by hashed word n-grams
repeats       passages of several lines that repeat across documents
supervision   quality verdicts from rules that vote
negatives     rows of another label that score just below an anchor's best ones
audit         what filters remove in every order

`jobs` holds the named jobs `(spark, root) -> DataFrame` over a folder of tables.
"""

import sys

from pyspark import cloudpickle

# functions of this package travel to the executors with their tasks, so workers need no install
cloudpickle.register_pickle_by_value(sys.modules[__name__])
