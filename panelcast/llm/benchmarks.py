"""Benchmark passages inside documents.

Every run of `width` consecutive words of a benchmark item is a window. A document holds a window
only if it holds the window's rarest word, so that word is the only one looked up. Each find fixes
where the window would have to start; finds that would begin before the document or end behind it
are dropped, and the rest are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sketch import cells, count_sketch
from .words import ALNUM, Words, with_text_columns

RARITY_BITS = 18
#: words of benchmark text that one pass over the documents looks for
BLOCK_WORDS = 500_000


class WindowIndex:
    """Windows of some items, found by their rarest word."""

    def __init__(self, ids: list[str | None], texts: list[str], width: int, counts: np.ndarray):
        words = Words(pa.array(texts, pa.string()), ALNUM)
        hashes, first = words.hashes(), words.first
        n = words.counts
        lengths = np.minimum(n, width)
        runs = np.where(n > 0, n - lengths + 1, 0)
        item = np.repeat(np.arange(len(n)), runs)
        start = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + first[:-1][item]
        length = lengths[item]
        at = np.minimum(start[:, None] + np.arange(width), max(len(hashes) - 1, 0))
        used = np.arange(width) < length[:, None]
        rows = np.where(used, hashes[at], 0) if len(hashes) else np.zeros((0, width), np.uint64)
        rarity = np.where(used, counts[cells(rows, RARITY_BITS)], np.iinfo(np.int64).max)
        offset = np.argmin(rarity, axis=1) if len(rows) else np.zeros(0, np.int64)
        key = rows[np.arange(len(rows)), offset]
        order = np.argsort(key, kind="stable")
        self.ids, self.width = ids, width
        self.item, self.length, self.offset, self.rows = item[order], length[order], offset[order], rows[order]
        self.keys, self.begin = np.unique(key[order], return_index=True)
        self.begin = np.append(self.begin, len(order))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[cells(self.keys, 20)] = True

    def find(self, hashes: np.ndarray, first: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words and windows of all occurrences."""
        at = np.flatnonzero(self.seen[cells(hashes, 20)])
        place = np.searchsorted(self.keys, hashes[at])
        found = self.keys[np.minimum(place, len(self.keys) - 1)] == hashes[at] if len(self.keys) else np.zeros(0, bool)
        at, place = at[found], place[found]
        many = self.begin[place + 1] - self.begin[place]
        window = np.repeat(self.begin[place] - np.cumsum(many) + many, many) + np.arange(many.sum())
        at = np.repeat(at, many)
        start, text = at - self.offset[window], text_of[at]
        fits = (start >= first[text]) & (start + self.length[window] <= first[text + 1])
        start, window = start[fits], window[fits]
        same = np.ones(len(start), bool)
        for k in range(self.width):
            short = k >= self.length[window]
            same &= short | (hashes[np.minimum(start + k, len(hashes) - 1)] == self.rows[window, k])
        return start[same], window[same]


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list]]:
    ids, texts, size = [], [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        if row[1]:
            ids.append(row[0])
            texts.append(row[1])
            size += len(row[1]) // 4
            if size >= BLOCK_WORDS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", width: int = 10) -> DataFrame:
    """`docs` with `n_words`, `hit_words` and `hit_items`: which words lie inside a benchmark window, and of which items.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. An item
    of fewer than `width` words is one window; an item without words has none. Null and empty
    texts have no words. Items with a null id mark words but have no id to list; repeated items
    are listed once. Input columns named like the new ones are replaced.

    The items are read in blocks of bounded size. Each block travels to the tasks as one broadcast
    and costs one pass over the documents, so a benchmark of any size is searched whole.
    """
    spark = docs.sparkSession
    counts = count_sketch(docs, text, lambda t: Words(t, ALNUM).hashes(), RARITY_BITS)
    new = ["n_words", "hit_words", "hit_items"]
    fields = [T.StructField("n_words", T.LongType()), T.StructField("hit_words", T.ArrayType(T.LongType())), T.StructField("hit_items", T.ArrayType(T.StringType()))]
    held: list[Column] | None = None
    for ids, texts in [*_blocks(items, item_id, item_text)] or [([], [])]:
        index = spark.sparkContext.broadcast(WindowIndex(ids, texts, width, counts))

        def make(index=index):
            windows = index.value

            def compute(texts: pa.Array) -> list[pa.Array]:
                words = Words(texts, ALNUM)
                text_of = words.text_of()
                start, window = windows.find(words.hashes(), words.first, text_of)
                change = np.zeros(len(text_of) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + windows.length[window], -1)
                hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
                ends = np.searchsorted(hit, words.first)
                items = [set() for _ in range(len(texts))]
                for i, w in zip(text_of[start].tolist(), windows.item[window].tolist()):
                    items[i].add(windows.ids[w])
                return [
                    pa.array(words.counts, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hit - words.first[text_of[hit]], pa.int64())),
                    pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string())),
                ]

            return compute

        if held is not None:
            docs = docs.withColumnsRenamed({"hit_words": "_held_words", "hit_items": "_held_items"})
        docs = with_text_columns(docs, text, fields, make)
        if held is not None:
            docs = docs.withColumns({"hit_words": F.array_union("_held_words", "hit_words"), "hit_items": F.array_union("_held_items", "hit_items")}).drop("_held_words", "_held_items")
        held = new
    return docs


def passage_digest(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: hit words, number of items found and a digest of their ids."""
    found = find_passages(docs.select("doc_id", "text"), items)
    ids = F.array_sort("hit_items")
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
