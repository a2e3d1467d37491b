"""A table of fixed size that tells how often hashed items occur in a whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .words import slices

_CHUNK_BITS = 12
_LANES = 1024


def cells(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def count_sketch(docs: DataFrame, text: str, hashed: Callable[[pa.Array], np.ndarray], bits: int) -> np.ndarray:
    """Occurrences over all texts, summed per cell of the hash; 2**bits numbers, however large the corpus.

    An item's cell never counts less than the item itself. Tasks hand on one partial table each,
    which is added up in two steps, so no task reads more than about a thousand of them.
    """
    bits = max(bits, _CHUNK_BITS)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                total += np.bincount(cells(hashed(part.column(text)), bits), minlength=1 << bits)
        lane = TaskContext.get().partitionId() % _LANES
        parts = total.reshape(-1, 1 << _CHUNK_BITS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(parts)), pa.int32()), pa.array([lane] * len(parts), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
            names=["chunk", "lane", "counts"],
        )

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(1 << _CHUNK_BITS, np.int64)
        for value in table.column("counts"):
            total += np.frombuffer(value.as_buffer(), np.int64)
        return pa.table({"chunk": table.column("chunk")[:1], "lane": table.column("lane")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "chunk int, lane int, counts binary"
    sums = docs.select(text).mapInArrow(partial, schema).groupBy("chunk", "lane").applyInArrow(add, schema)
    out = np.zeros(1 << bits, np.int64)
    for row in sums.groupBy("chunk").applyInArrow(add, schema).collect():
        out[row.chunk << _CHUNK_BITS : (row.chunk + 1) << _CHUNK_BITS] = np.frombuffer(row.counts, np.int64)
    return out
