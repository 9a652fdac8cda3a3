"""Text handling shared by the operators: bounded Arrow slices and vectorised word hashes.

Words are hashed straight from the UTF-8 buffer of an Arrow column, without a
Python object per word.  A word's hash is a polynomial over its bytes modulo
2**64, finished with an avalanche step; equal words have equal hashes, and two
different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: UTF-8 bytes of text that one task works on at a time; a longer text is one slice of its own.
SLICE_BYTES = 4 << 20

#: Bytes that end a word: the ASCII white space.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``limit`` bytes of ``column``."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(lengths)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mixed(h: np.ndarray) -> np.ndarray:
    """An avalanche step: every input bit moves every output bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _power_table(base: int, size: int) -> np.ndarray:
    """Powers of ``base``; the table's size is a power of two, so that few tables are built."""
    return _powers(base, 1 << max(size, 1 << 16).bit_length())


@cache
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


def word_hashes(texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, in order, and where each text's words begin.

    The second array has one entry more than there are texts: text ``i`` has the
    words ``starts[i]:starts[i + 1]``.  ``fold_case`` takes A-Z as a-z.  A null
    text has no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    size = int(offsets[-1] - offsets[0]) if len(texts) else 0
    if not size:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    breaks = np.zeros(256, dtype=bool)
    breaks[list(separators)] = True
    inside = ~breaks[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    inner = bounds[(bounds > 0) & (bounds < size)]
    begins[inner] = inside[inner]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[inner - 1] = inside[inner - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_byte_values(fold_case)[raw] * _power_table(_BASE, size)[:size], out=sums[1:])
    hashes = (sums[last + 1] - sums[first]) * _power_table(_INVERSE, size)[first]
    return mixed(hashes), np.searchsorted(first, bounds)
