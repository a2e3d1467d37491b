"""Documents packed into token sequences of fixed length.

Documents longer than a sequence are cut into full sequences, with a shorter first piece. The
short pieces are dealt at random into blocks, and each block is packed on its own: best fit first,
then a local search that moves documents from the emptiest sequence into gaps of fuller ones, or
exchanges one or two of its documents for a smaller one there. Every step raises the sum of squared
fills, until sequences run empty and no step is left. The underfull sequences of all blocks are then
packed again together, in ever fewer blocks, so that few are left in all and not a few per block.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tokencount import PIECES, byte_characters, read_vocabulary
from .words import with_text_columns

#: short pieces per block
BLOCK_PIECES = 5_000
#: more rounds than any corpus needs; keeps their sequence ids apart
ROUNDS = 64

PIECE_TYPE = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())]))


def token_ranks(vocabulary: dict) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids by the bytes they stand for, and special tokens; ids must follow the order of merges."""
    ids, names = vocabulary["model"]["vocab"], byte_characters()
    special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
    merged = [ids["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in vocabulary["model"]["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:], strict=False)):
        raise ValueError("the vocabulary's ids do not follow the order of its merges")
    return {bytes(map(names.__getitem__, name)): i for name, i in ids.items() if name not in special}, special


def cut_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, text: str = "text", end_id: int = 0) -> DataFrame:
    """`docs` with `pieces`: start, length and CRC-32 of the ids of each piece of the tokenised text.

    A text's ids are followed by `end_id`. Null and empty texts have that id alone.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(token_ranks(read_vocabulary(vocabulary_path)))

    def make():
        own, special = ranks.value
        tokenizer = tiktoken.Encoding("packing", pat_str=PIECES, mergeable_ranks=own, special_tokens=special)

        def pieces(text: str | None) -> list[dict]:
            ids = np.append(tokenizer.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
            starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
            return [{"start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes())} for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]

        return lambda texts: [pa.array([pieces(t) for t in texts.to_pylist()], pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])))]

    return with_text_columns(docs, text, [T.StructField("pieces", PIECE_TYPE)], make)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each length, longest first into the fullest bin that has room."""
    bins, gaps = np.empty(len(lengths), np.int64), [[] for _ in range(capacity + 1)]
    open_gaps, n = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = open_gaps >> size
        if fits:
            gap = size + (fits & -fits).bit_length() - 1
            bin_id = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps ^= 1 << gap
        else:
            gap, bin_id, n = capacity, n, n + 1
        bins[i] = bin_id
        if gap - size:
            gaps[gap - size].append(bin_id)
            open_gaps |= 1 << (gap - size)
    return bins


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """The packing after local search among underfull bins."""
    bins = bins.copy()
    fill = np.bincount(bins, weights=lengths).astype(np.int64)
    at = np.flatnonzero(fill[bins] < capacity)
    size, home = lengths[at], bins[at]
    for source in np.argsort(fill, kind="stable").tolist():
        if fill[source] == capacity or fill.sum() > (np.count_nonzero(fill) - 1) * capacity:
            break
        moved = True
        while moved and fill[source]:
            moved = False
            own = np.flatnonzero(home == source)
            own = own[np.argsort(-size[own], kind="stable")]
            gap = np.where((fill > 0) & (np.arange(len(fill)) != source), capacity - fill, -1)
            for i in own.tolist():
                room = np.flatnonzero(gap >= size[i])
                if len(room):
                    to = room[np.argmin(gap[room])]
                    fill[source] -= size[i]
                    fill[to] += size[i]
                    gap[to] -= size[i]
                    home[i], moved = to, True
            if moved:
                continue
            own = own[home[own] == source]
            other = np.flatnonzero(home != source)
            # documents of equal length are alike, so a sequence has few lengths to try
            sizes, counts = np.unique(size[own], return_counts=True)
            most = size[other] + gap[home[other]]
            gain, group, back = 0, (), None
            for k, one in enumerate([0, *sizes.tolist()] if len(other) else [], -1):
                # the longest second document that still fits
                second = np.searchsorted(sizes, most - one, "right") - 1
                if k >= 0 and counts[k] == 1:
                    second[second == k] -= 1
                gains = np.where(second >= 0, one + sizes[second] - size[other], 0)
                top = int(np.argmax(gains))
                if gains[top] > gain:
                    pair = own[size[own] == sizes[second[top]]][:1], own[size[own] == one][-1:]
                    gain, group, back = int(gains[top]), np.concatenate(pair), other[top]
            if gain:
                to = home[back]
                home[group], home[back] = to, source
                fill[to] += gain
                fill[source] -= gain
                moved = True
    bins[at] = home
    return bins


def pack(docs: DataFrame, vocabulary_path: str, capacity: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    Returns `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id` and `offset`. No
    document is dropped: a null or empty text is one piece that holds the end id alone. Rows with
    the same id are packed as separate documents.
    """
    spark = docs.sparkSession
    cut = cut_pieces(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), vocabulary_path, capacity)
    pieces = cut.select("doc_id", F.posexplode("pieces").alias("piece", "p")).select("doc_id", "piece", "p.*").checkpoint()
    blocks = max(1, round(pieces.where(F.col("length") < capacity).count() / BLOCK_PIECES))
    wide = "doc_id " + pieces.schema["doc_id"].dataType.simpleString() + ", piece int, start long, length long, ids_crc32 long"

    def pack_blocks(rows: DataFrame, blocks: int, round_: int) -> DataFrame:
        def pack_block(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["length", "ids_crc32", "doc_id", "piece"], kind="stable", ignore_index=True)
            lengths = rows["length"].to_numpy()
            bins = empty_bins(lengths, best_fit(lengths, capacity), capacity)
            order = np.argsort(bins, kind="stable")
            rows, bins, lengths = rows.iloc[order], bins[order], lengths[order]
            new = np.append(True, bins[1:] != bins[:-1])
            before = np.cumsum(lengths) - lengths
            local = np.cumsum(new) - 1
            fill, count = np.bincount(local, weights=lengths), np.bincount(local)
            emptiest = np.argsort(fill, kind="stable")
            # at most half of the pieces, so that every round has less to pack
            again = np.zeros(len(fill), bool)
            again[emptiest] = (fill[emptiest] < capacity) & (np.cumsum(count[emptiest]) <= len(rows) / 2)
            ids = (local * blocks + rows["block"].to_numpy()) * ROUNDS + round_
            return rows.assign(sequence_id=ids, offset=before - before[new][local], again=again[local]).drop(columns="block")

        block = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)).cast("long").alias("block")
        return rows.select("*", block).groupBy("block").applyInPandas(pack_block, wide + ", sequence_id long, offset long, again boolean")

    out = pieces.where(F.col("length") == capacity).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = pieces.where(F.col("length") < capacity)
    for round_ in range(ROUNDS):
        packed = pack_blocks(short, blocks, round_)
        if blocks == 1 or round_ == ROUNDS - 1:
            break
        packed = packed.checkpoint()
        out = out.unionByName(packed.where("not again").drop("again"))
        short = packed.where("again").select(*pieces.columns)
        blocks = max(1, round(short.count() / BLOCK_PIECES))
    return out.unionByName(packed.drop("again"))
