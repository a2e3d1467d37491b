"""Hashed text features, as sparse rows of a batch, and bounded training samples."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rows(NamedTuple):
    """Sparse rows: the features of row i are `index[first[i]:first[i + 1]]`, each once."""

    first: np.ndarray
    index: np.ndarray
    count: np.ndarray

    def dot(self, weights: np.ndarray, values: np.ndarray) -> np.ndarray:
        total = np.append(0.0, np.cumsum(weights[self.index] * values))
        return total[self.first[1:]] - total[self.first[:-1]]


def hashed_rows(n: int, row: np.ndarray, hashes: np.ndarray, bits: int) -> Rows:
    key, count = np.unique(row << bits | (hashes >> np.uint64(64 - bits)).astype(np.int64), return_counts=True)
    return Rows(np.searchsorted(key, np.arange(n + 1) << bits), (key & ((1 << bits) - 1)).astype(np.int32), count)


def stacked(parts: list[Rows]) -> Rows:
    if not parts:
        return Rows(np.zeros(1, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64))
    shifts = np.cumsum([0, *[len(p.index) for p in parts]])
    first = np.concatenate([[0], *[p.first[1:] + s for p, s in zip(parts, shifts, strict=False)]])
    return Rows(first, np.concatenate([p.index for p in parts]), np.concatenate([p.count for p in parts]))


def fold(doc_id: str, folds: int) -> Column:
    """A fold number that depends on the id's text alone."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def sample(rows: DataFrame, doc_id: str, most: int) -> DataFrame:
    """At most `most` rows, chosen by a hash of the id, so the choice does not depend on partitions.

    Only hashes below a limit are sorted. It lets about twice as many rows pass as are wanted, whatever
    the size of the table, so no task receives a share of every other one.
    """
    order, share = F.xxhash64(F.lit("sample"), doc_id), 2 * most / max(rows.count(), 1)
    if share < 1:
        rows = rows.where(order < int(share * 2**64) - 2**63)
    return rows.orderBy(order, doc_id).limit(most)
