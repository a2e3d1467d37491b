"""Passages that repeat, across documents or inside one.

Two kinds of passages count: any run of `min_words` words, wherever lines break, and any three
consecutive lines, however short. Each stays where it stands first, by document id and place; the
words of all later occurrences are cut, so a cut passage ends exactly where the shared text ends.

Comparing every run of words would take a row per word. Instead, each run is filed under its anchor,
the short run inside it with the smallest hash. Neighbouring runs mostly share their anchor and
form a block. Runs whose anchor occurs once cannot repeat and are left out. Where all blocks of an
anchor are equal, a block is compared as one unit; only where they differ, at the edges of shared
passages, is every run a unit of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import VISIBLE, Words, inverse_powers, mix, powers, slices

WINDOW_LINES = 3
#: tables of anchors hold 2**FILTER_BITS bits, 32 MiB
FILTER_BITS = 28


class Units(NamedTuple):
    """Ranges of words to compare: their hashes, anchors, rows of their texts, and bounds."""

    hashes: np.ndarray
    anchors: np.ndarray
    row: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def take(self, some: np.ndarray) -> Units:
        return Units(*[column[some] for column in self])


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the smallest of each `width` consecutive values, the first one among equals."""
    at, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = at[:-step], at[step:]
        at, reach = np.where(values[right] < values[left], right, left), reach + step
    return at


class Passages:
    """Blocks of runs of `min_words` words, and short windows of lines, in a batch of texts."""

    def __init__(self, texts: pa.Array, min_words: int):
        self.words = words = Words(texts, VISIBLE, fold=False)
        self.min_words, n = min_words, len(words.starts)
        self.total, self.down = np.zeros(n + 1, np.uint64), inverse_powers(n + 1)
        np.cumsum(words.hashes() * powers(n + 1)[:n], out=self.total[1:])
        text = words.text_of()
        self.blocks, self.lines = self._blocks(text), self._lines(text)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ranges of words."""
        return mix((self.total[ends] - self.total[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def _blocks(self, text: np.ndarray) -> Units:
        short = max(1, self.min_words * 2 // 5)
        begin = np.arange(max(len(text) - short + 1, 0))
        runs = np.arange(max(len(text) - self.min_words + 1, 0))
        runs = runs[text[runs] == text[runs + self.min_words - 1]]
        if not len(runs):
            return Units(*[np.zeros(0, np.uint64)] * 2, *[np.zeros(0, np.int64)] * 3)
        parts = self.hashes(begin, begin + short)
        anchor = smallest(parts, self.min_words - short + 1)[runs]
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        starts, ends = runs[first], runs[np.append(first[1:], len(runs)) - 1] + self.min_words
        return Units(self.hashes(starts, ends), parts[anchor[first]], text[starts], starts, ends)

    def _lines(self, text: np.ndarray) -> Units:
        """Three consecutive lines with words on them; longer ones are runs of words anyway."""
        words = self.words
        breaks = np.cumsum(words.data == 10, dtype=np.int32)
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (breaks[words.ends[:-1] - 1] != breaks[words.starts[1:] - 1])
        bounds = np.append(np.flatnonzero(new), len(text))
        starts, ends = bounds[:-WINDOW_LINES], bounds[WINDOW_LINES:]
        some = (ends - starts < self.min_words) & (text[starts] == text[ends - 1])
        at = np.flatnonzero(some)
        hashes = np.zeros(len(at), np.uint64)
        for k in range(WINDOW_LINES):
            hashes = mix(hashes + self.hashes(bounds[at + k], bounds[at + k + 1]))
        return Units(hashes, hashes, text[starts[at]], starts[at], ends[at])

    def units(self, repeated: np.ndarray, differing: np.ndarray) -> Units:
        """What may repeat: whole blocks, or their runs of words one by one where the anchor's blocks differ."""
        blocks = self.blocks.take(_marked(repeated, self.blocks.anchors))
        lines = self.lines.take(_marked(repeated, self.lines.anchors))
        apart = _marked(differing, blocks.anchors)
        split, whole = blocks.take(apart), blocks.take(~apart)
        runs = split.ends - split.starts - self.min_words + 1
        starts = np.repeat(split.starts - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        ends = starts + self.min_words
        single = Units(self.hashes(starts, ends), np.repeat(split.anchors, runs), np.repeat(split.row, runs), starts, ends)
        return Units(*map(np.concatenate, zip(whole, single, lines, strict=True)))


def _marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have both their bits set. The bits lie at the low end of a hash: an anchor is the
    smallest of many hashes, so its high end is mostly zeros and would crowd a small part of the table."""
    found = np.ones(len(hashes), bool)
    for shift in (0, FILTER_BITS):
        cell = hashes >> np.uint64(shift) & np.uint64((1 << FILTER_BITS) - 1)
        found &= (table[(cell >> np.uint64(6)).astype(np.int64)] >> (cell & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def _anchor_tables(docs: DataFrame, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Two tables of 2**FILTER_BITS bits, two for each anchor: anchors that occur again, and those whose blocks differ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = Passages(part.column("text"), min_words)
                for units in (found.blocks, found.lines):
                    yield pa.RecordBatch.from_arrays([pa.array(units.anchors.view(np.int64)), pa.array(units.hashes.view(np.int64))], names=["anchor", "block"])

    rows = docs.select("text").mapInArrow(run, "anchor long, block long")
    found = rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("block").alias("low"), F.max("block").alias("high")).where("n > 1")
    places = F.array(*[F.shiftrightunsigned("anchor", shift).bitwiseAND((1 << FILTER_BITS) - 1) for shift in (0, FILTER_BITS)])
    bit = F.expr("shiftleft(1L, cast(cell & 63 as int))")
    cells = found.select(F.explode(places).alias("cell"), (F.col("low") != F.col("high")).alias("differ")).select(
        F.shiftright("cell", 6).alias("at"), bit.alias("bit"), F.when(F.col("differ"), bit).otherwise(F.lit(0)).alias("apart"))
    bits = cells.groupBy("at").agg(F.bit_or("bit").alias("bits"), F.bit_or("apart").alias("apart")).toArrow()
    tables = np.zeros((2, 1 << (FILTER_BITS - 6)), np.int64)
    for table, name in zip(tables, ("bits", "apart"), strict=True):
        table[bits.column("at").to_numpy()] = bits.column(name).to_numpy()
    return tables[0].view(np.uint64), tables[1].view(np.uint64)


def later_words(units: Units, owned: pa.ListArray, n_words: int) -> np.ndarray:
    """Which words belong to a unit that stands earlier, in its own text or in another.

    `owned` lists for each text the units that no text before it holds.
    """
    order = np.lexsort((units.starts, units.hashes, units.row))
    units = units.take(order)
    first = np.ones(len(order), bool)
    first[1:] = (units.hashes[1:] != units.hashes[:-1]) | (units.row[1:] != units.row[:-1])
    sizes = np.asarray(owned.value_lengths().fill_null(0)).astype(np.int64)
    known = mix(owned.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) + mix(np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64)))
    later = ~(first & np.isin(mix(units.hashes + mix(units.row.astype(np.uint64))), known))
    depth = np.bincount(units.starts[later], minlength=n_words + 1) - np.bincount(units.ends[later], minlength=n_words + 1)
    return np.cumsum(depth)[:n_words] > 0


def cut_words(texts: pa.Array, words: Words, gone: np.ndarray) -> tuple[list[str | None], np.ndarray]:
    """The texts without the marked words and the white space after them, and how many words went."""
    counts = np.diff(np.append(0, np.cumsum(gone))[words.first])
    out, sizes = texts.to_pylist(), np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    for i in np.flatnonzero(counts).tolist():
        a, b = words.first[i], words.first[i + 1]
        edges = np.flatnonzero(np.diff(gone[a:b].astype(np.int8), prepend=0, append=0)) + a
        raw, parts, at, offset = out[i].encode(), [], 0, int(offsets[i])
        for lo, hi in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            parts.append(raw[at : int(words.starts[lo]) - offset])
            at = int(words.starts[hi]) - offset if hi < b else len(raw)
        out[i] = b"".join([*parts, raw[at:]]).decode()
    return out, counts


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 25) -> DataFrame:
    """`docs` with repeated passages cut out of `text`, and `n_removed`, the number of words that went.

    Repeated passages of fewer than `min_words` words stay, unless they are three whole lines:
    stock phrases and single common lines are no copied passages. Repeats inside one document are
    cut like those of other documents. Null and empty texts, and rows without an id, are left as
    they are. Rows that share an id are not compared with each other. An input column `n_removed`
    is replaced.
    """
    known = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    tables = docs.sparkSession.sparkContext.broadcast(_anchor_tables(known, min_words))

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = Passages(part.column("text"), min_words).units(*tables.value)
                yield pa.RecordBatch.from_arrays([pa.array(found.hashes.view(np.int64)), part.column("id").take(pa.array(found.row))], names=["unit", "id"])

    schema = T.StructType([T.StructField("unit", T.LongType()), T.StructField("id", known.schema["id"].dataType)])
    owners = known.mapInArrow(units, schema).groupBy("unit").agg(F.min("id").alias("_owner"))
    owned = owners.groupBy("_owner").agg(F.collect_list("unit").alias("_owned"))
    rows = docs.drop("n_removed")
    names = rows.columns
    joined = rows.join(owned, rows[doc_id] == owned["_owner"], "left").drop("_owner")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                texts = part.column(text)
                found = Passages(texts, min_words)
                gone = later_words(found.units(*tables.value), part.column("_owned"), len(found.words.starts))
                gone &= np.asarray(part.column(doc_id).is_valid())[found.words.text_of()]
                cut, counts = cut_words(texts, found.words, gone)
                new = {text: pa.array(cut, texts.type), "n_removed": pa.array(counts, pa.int64())}
                yield pa.RecordBatch.from_arrays([new[n] if n in new else part.column(n) for n in [*names, "n_removed"]], names=[*names, "n_removed"])

    return joined.mapInArrow(run, T.StructType(rows.schema.fields + [T.StructField("n_removed", T.LongType())]))
