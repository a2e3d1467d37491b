"""Token counts of texts under a byte-level byte-pair vocabulary, without making token ids."""

from __future__ import annotations

import json
import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import with_text_columns

#: how byte-level vocabularies cut a text before merging
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: the same for texts of the characters in PLAIN, in the faster standard library
PLAIN_PIECES = r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
NOT_PLAIN = re.compile("[^\t\n\r -~À-ɏ]")
CACHED = 600_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> dict:
    """The vocabulary file, checked to be a plain byte-level byte-pair one."""
    with open(path, encoding="utf-8") as f:
        data = json.load(f)
    before = data.get("pre_tokenizer") or {}
    odd = [t for t in data["added_tokens"] if t["single_word"] or t["lstrip"] or t["rstrip"]]
    if data["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or data.get("normalizer") or odd:
        raise ValueError(f"{path} is not a plain byte-level byte-pair vocabulary")
    return data


class MergeTable:
    """Ranks of the pairs that may merge. Symbols are numbers: bytes first, then merged pairs."""

    def __init__(self, vocabulary: dict):
        names = byte_characters()
        self.pairs: dict[int, int] = {}
        self.made: list[int] = []
        for rank, pair in enumerate(vocabulary["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.made.append(names.setdefault(left + right, 256 + rank))
            self.pairs.setdefault(names[left] << 20 | names[right], rank)
        self.special = [t["content"] for t in vocabulary["added_tokens"]]


class PieceCounts(dict):
    """Tokens per piece of text, worked out when first asked for."""

    def __init__(self, table: MergeTable):
        super().__init__()
        self.pairs, self.made = table.pairs, table.made

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHED:
            self.clear()
        self[piece] = n = self.merged(piece.encode())
        return n

    def merged(self, piece: bytes) -> int:
        """Symbols left after merging the adjacent pair of lowest rank, leftmost first, until none can merge."""
        n = len(piece)
        rank_of, made = self.pairs.get, self.made
        symbols = list(piece)
        # the rank of each symbol with the one after it; a find in the heap that no longer agrees is stale
        ranks = [rank_of(a << 20 | b) for a, b in zip(piece, piece[1:], strict=False)]
        ranks.append(None)
        heap = [rank * n + i for i, rank in enumerate(ranks) if rank is not None]
        if not heap:
            return n
        heapify(heap)
        after, before, left = list(range(1, n + 1)), list(range(-1, n - 1)), n
        while heap:
            found = heappop(heap)
            i = found % n
            rank = found // n
            if ranks[i] != rank:
                continue
            symbols[i] = new = made[rank]
            j = after[i]
            ranks[j] = None
            after[i] = k = after[j]
            left -= 1
            if k < n:
                before[k] = i
                ranks[i] = rank = rank_of(new << 20 | symbols[k])
                if rank is not None:
                    heappush(heap, rank * n + i)
            else:
                ranks[i] = None
            h = before[i]
            if h >= 0:
                ranks[h] = rank = rank_of(symbols[h] << 20 | new)
                if rank is not None:
                    heappush(heap, rank * n + h)
        return left


class TokenCounter:
    def __init__(self, table: MergeTable):
        self.counts = PieceCounts(table)
        self.special = regex.compile("|".join(map(regex.escape, sorted(table.special, key=len, reverse=True)))) if table.special else None
        self.plain, self.full = re.compile(PLAIN_PIECES).findall, regex.compile(PIECES).findall

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        parts, extra = [text], 0
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            extra = len(parts) - 1
        pieces = self.full if NOT_PLAIN.search(text) else self.plain
        return extra + sum(sum(map(self.counts.__getitem__, pieces(part))) for part in parts)


def count_tokens(docs: DataFrame, vocabulary_path: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """`docs` with the number of tokens of each whole text; null and empty texts have none.

    Strings of the vocabulary's special tokens count as one token each. The vocabulary file is
    read once, where the job is started, and its merge table is sent to the tasks.
    """
    table = docs.sparkSession.sparkContext.broadcast(MergeTable(read_vocabulary(vocabulary_path)))

    def make():
        count = TokenCounter(table.value)
        return lambda texts: [pa.array([count(t) for t in texts.to_pylist()], pa.int64())]

    return with_text_columns(docs, text, [T.StructField(into, T.LongType())], make)


def token_budget(docs: DataFrame, vocabulary_path: str, limit: int = 512) -> DataFrame:
    """One row per document: bytes, tokens, and whether the tokens exceed `limit`."""
    sized = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(sized, vocabulary_path).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
