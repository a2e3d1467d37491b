"""Words of whole batches of texts as NumPy arrays, without a Python object per word.

Texts arrive as Arrow string columns. Every function works on their UTF-8 bytes, so a batch
costs a few array passes over its bytes. Hashes do not depend on where a word stands or on how
the texts are split into batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20
_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15

_bytes = np.arange(256)
_FOLD = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
_SPACE = (_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13))

#: letters, digits and everything beyond ASCII
ALNUM = (((_bytes >= 48) & (_bytes <= 57)) | ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128)).astype(np.uint8)
#: everything but white space
VISIBLE = (~_SPACE).astype(np.uint8)
#: runs of letters and digits (1) and runs of symbols (2) as separate words
WORDS_AND_SYMBOLS = np.where(_SPACE, 0, np.where(ALNUM | ((_bytes >= 65) & (_bytes <= 90)), 1, 2)).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int, base: int = _BASE) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def inverse_powers(n: int) -> np.ndarray:
    return powers(n, pow(_BASE, -1, 1 << 64))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_UP, _DOWN = powers(_BLOCK + 1), inverse_powers(_BLOCK + 1)


class Words:
    """Words of a batch of texts: byte ranges in `data`, and each text's range of words in `first`."""

    def __init__(self, texts: pa.Array, kinds: np.ndarray, fold: bool = True):
        texts = texts.fill_null("") if texts.null_count else texts
        wide = pa.types.is_large_string(texts.type)
        bounds = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        raw = texts.buffers()[2] if len(texts) else None
        data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw is not None else np.zeros(0, np.uint8)
        bounds = bounds.astype(np.int64) - int(bounds[0])
        self.data = _FOLD[data] if fold else data
        kind = kinds[self.data]
        change = np.empty(len(kind) + 1, bool)
        change[0] = change[-1] = True
        np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
        change[bounds] = True
        edges = np.flatnonzero(change)
        kept = kind[edges[:-1]] > 0 if len(kind) else np.zeros(0, bool)
        self.starts, self.ends = edges[:-1][kept], edges[1:][kept]
        self.first = np.searchsorted(self.starts, bounds)
        self.counts = np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The row number of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first `longest` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        out, lo, n = np.empty(len(ends), np.uint64), 0, len(ends)
        while lo < n:
            a = int(self.starts[lo])
            hi = max(lo + 1, int(np.searchsorted(ends, a + _BLOCK, "right")))
            b = int(ends[hi - 1])
            up, down = (_UP, _DOWN) if b - a <= _BLOCK else (powers(b - a + 1), inverse_powers(b - a + 1))
            total = np.zeros(b - a + 1, np.uint64)
            np.cumsum(_LETTER[self.data[a:b]] * up[: b - a], out=total[1:])
            s = self.starts[lo:hi] - a
            out[lo:hi] = (total[ends[lo:hi] - a] - total[s]) * down[s]
            lo = hi
        return mix(out)


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of `width` words, and the number of runs per text.

    A text of fewer words, but not none, gives one run of all its words.
    """
    counts = np.diff(first)
    out = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + words[k : k + len(out)]
    whole = np.zeros(len(words), bool)
    starts = np.repeat(first[1:], counts) - np.arange(len(words)) >= width
    whole[: len(out)] = starts[: len(out)]
    full = np.zeros(len(words), np.uint64)
    full[: len(out)] = out
    short = np.flatnonzero((counts > 0) & (counts < width))
    for i in short:
        value = int(counts[i])
        for w in words[first[i] : first[i + 1]].tolist():
            value = (value * _BASE + w) & 0xFFFFFFFFFFFFFFFF
        full[first[i]], whole[first[i]] = value, True
    runs = np.maximum(counts - width + 1, (counts > 0).astype(counts.dtype))
    return mix(full[whole]), runs


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about `most` bytes of text; a longer text stands alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64)
    ends, lo = np.cumsum(sizes), 0
    while lo < len(sizes):
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + most, "right")))
        yield batch.slice(lo, hi - lo)
        lo = hi


def with_text_columns(docs: DataFrame, text: str, fields: list[T.StructField], make: Callable[[], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """`docs` with columns computed from whole texts; an input column of the same name is replaced.

    `make` runs once per task and returns the function that turns a run of texts into one array
    per field.
    """
    kept = docs.drop(*[f.name for f in fields if f.name.lower() != text.lower()])
    replaced = any(f.name.lower() == text.lower() for f in fields)
    names = [f.name for f in kept.schema.fields if not (replaced and f.name.lower() == text.lower())]
    at = next(f.name for f in kept.schema.fields if f.name.lower() == text.lower())
    schema = T.StructType([f for f in kept.schema.fields if f.name in names] + fields)
    columns = names + [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, at):
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + compute(part.column(at)), names=columns)

    return kept.mapInArrow(run, schema)
