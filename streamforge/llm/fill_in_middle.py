"""Fill-in-middle training texts: each text is cut in three and written with its middle last.

Cuts are chosen between units, which are runs of ASCII letters and single other
characters.  Texts stay UTF-8 bytes throughout.  An index of the characters that
take more than one byte, with the bytes they take in excess, converts between
bytes and characters by binary search; between two such characters the
conversion is a subtraction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamforge.llm.text import slices

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_ANY_MARK = "<[PSM]>"


class CharacterIndex:
    """Where characters lie in UTF-8 bytes; only those of more than one byte are recorded."""

    def __init__(self, raw: np.ndarray):
        self._bytes = np.flatnonzero(raw >= 0xC0)
        first = raw[self._bytes]
        excess = np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0), dtype=np.int64)
        self._excess = np.concatenate([[0], excess])
        self._characters = self._bytes - self._excess[:-1]

    def characters(self, at: np.ndarray) -> np.ndarray:
        """How many characters begin before the byte places ``at``."""
        return at - self._excess[np.searchsorted(self._bytes, at)]

    def bytes(self, at: np.ndarray) -> np.ndarray:
        """The byte places at which the characters numbered ``at`` begin."""
        return at + self._excess[np.searchsorted(self._characters, at)]


def unit_starts(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte places of all units of the texts that ``bounds`` separates, and the end of the last text."""
    letter = ((raw | 0x20) >= 0x61) & ((raw | 0x20) <= 0x7A)
    begins = (raw & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.append(np.flatnonzero(begins), len(raw))


def _draws(keys: list, seed: int) -> np.ndarray:
    """Four numbers of 32 bits for every key, from the digest of the seed and the key."""
    digests = (hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()[:16] for key in keys)
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def _rearranged(batch: pa.RecordBatch, seed: int, plain_percent: int, suffix_first_percent: int) -> list[pa.Array]:
    texts = pc.fill_null(batch["text"], "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    raw = np.frombuffer(data, np.uint8)
    units = unit_starts(raw, bounds)
    first = np.searchsorted(units, bounds)
    n = np.diff(first)

    draws = _draws(batch["key"].to_pylist(), seed)
    cuts = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
    low, high = (units[first[:-1] + cuts[:, k]] for k in (0, 1))
    marked = pc.match_substring_regex(texts, _ANY_MARK).to_numpy(zero_copy_only=False)
    plain = (n == 0) | marked | (draws[:, 2] % 100 >= 100 - plain_percent)
    suffix_first = draws[:, 3] % 100 < suffix_first_percent

    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    outputs = []
    for start, a, b, end, kept, swapped in zip(*(x.tolist() for x in (bounds[:-1], low, high, bounds[1:], plain, suffix_first)), strict=True):
        if kept:
            outputs.append(bytes(data[start:end]))
        elif swapped:
            outputs.append(b"".join((s, data[b:end], p, data[start:a], m, data[a:b])))
        else:
            outputs.append(b"".join((p, data[start:a], s, data[b:end], m, data[a:b])))

    index = CharacterIndex(raw)
    at_start, at_low, at_high = (index.characters(x) for x in (bounds[:-1], low, high))
    form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
    sizes = [pa.array(x, pa.int64(), mask=plain) for x in (at_low - at_start, at_high - at_low)]
    return [batch["key"], pa.array(n.astype(np.int64)), pa.array(form, pa.string()), *sizes, pa.array(outputs, pa.binary()).cast(pa.string())]


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20
) -> DataFrame:
    """``key``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row of ``docs``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``, where the output is the text itself: about ``plain_percent`` of the
    texts, empty ones, and those that contain a mark.  The sizes are in characters
    and null for plain texts.  Cuts and form depend on the seed and the key alone,
    so rows with one key and text give the same result; a null key counts as an
    empty one and a null text as empty.  A text is never shortened; a very long
    one is handled alone and takes about twenty times its size in memory.
    """

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(_rearranged(batch, seed, plain_percent, suffix_first_percent), names)

    names = ["key", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, n_units long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(rearranged, schema).withColumnRenamed("key", key)


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The original text, put together again from a rearranged one."""
    # a text with marks of its own stays plain, so the marks give four parts, the first one empty
    parts = F.split(F.col(output), _ANY_MARK)
    order = lambda *places: F.concat(*[F.get(parts, F.lit(k)) for k in places])
    return F.when(F.col(form) == "psm", order(1, 3, 2)).when(F.col(form) == "spm", order(2, 3, 1)).otherwise(F.col(output))
