"""Language identification by compression.

Each language has a raw-content zstandard dictionary of sample texts.  A text is
compressed with every dictionary, block by block so that the dictionary counts
as much at its end as at its start; the language whose dictionary makes it
smallest is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamforge.llm.text import slices

#: Maps ASCII bytes that are no letters to spaces.
_ASCII_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))

#: A run before each block that costs the same in every language.  The format stores
#: a short block as it is when it saves little; with the run it saves enough.
_RUN = b" " * 256

#: Of longer texts, a piece of this many characters is a sample.
LONGEST_SAMPLE = 10_000

#: Size of a language's dictionary.
DICTIONARY_BYTES = 64 << 10


def language_samples(labelled: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = 100) -> dict[str, str]:
    """About ``texts_per_language`` texts of each language, joined, by language, the most frequent first.

    The sample is bounded: texts are chosen evenly by their hash, and of a long text
    a piece of ``LONGEST_SAMPLE`` characters is used, at a place that its hash gives.
    All texts have a part in the result, which has the size of a dictionary.  Rows
    without text or language are ignored.
    """
    spare = F.greatest(F.length(text) - LONGEST_SAMPLE, F.lit(0)) + 1
    piece = F.substr(F.col(text), (F.pmod(F.xxhash64(text), spare) + 1).cast("int"), F.lit(LONGEST_SAMPLE))
    rows = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(piece.alias("text"), F.col(lang).alias("lang"))
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    spread = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    chosen: Column = F.lit(False)
    for name, count in counts.items():
        chosen |= (F.col("lang") == name) & (spread < texts_per_language / count)
    found: dict[str, set[str]] = {name: set() for name in counts}
    for row in rows.where(chosen).distinct().collect():
        found[row["lang"]].add(row["text"])
    return {name: _even_parts(found[name]) for name in sorted(found, key=lambda x: (-counts[x], x)) if found[name]}


def _letters(text: str) -> bytes:
    """The lower-cased words of a text without ASCII signs and digits, which tell no language."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_ASCII_LETTERS).split())


def _even_parts(texts: set[str], size: int = DICTIONARY_BYTES) -> str:
    """The letters of all texts in ``size`` bytes; what short texts leave goes to the longer ones."""
    parts, left = [], size
    for k, letters in enumerate(sorted(map(_letters, texts), key=lambda x: (len(x), x))):
        part = letters[: max(left // (len(texts) - k) - 1, 0)]
        parts.append(part)
        left -= len(part) + 1
    return b"\n".join(parts).decode("utf-8", "ignore")


class CompressionClassifier:
    """Sizes of texts under each language's dictionary."""

    def __init__(self, samples: dict[str, str], dictionary_bytes: int = DICTIONARY_BYTES, block_bytes: int = 8 << 10, level: int = 5):
        self.languages = list(samples)
        self._block = block_bytes
        self._compressors = []
        for sample in samples.values():
            content = zstandard.ZstdCompressionDict(
                _letters(sample)[:dictionary_bytes], dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            content.precompute_compress(level=level)
            self._compressors.append(
                zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False)
            )

    def sizes(self, text: str) -> list[int]:
        data = _letters(text)
        blocks = [data[i : i + self._block] for i in range(0, len(data), self._block)]
        return [sum(len(c.compress(_RUN + block)) for block in blocks) for c in self._compressors]


def identify_language(
    docs: DataFrame, samples: dict[str, str], key: str = "doc_id", text: str = "text", narrow: float = 0.02
) -> DataFrame:
    """``key``, ``lang_pred``, ``score`` and ``rejected`` of every row of ``docs``.

    ``lang_pred`` is the best language; ``score``, from 0 to 1, is its lead over
    the second, relative to the second's size, full at a fifth.  ``rejected``
    marks a lead under ``narrow``, where the text may be in neither.  A text that
    is null or has no letter is ``und`` with score 0 and rejected, and so is
    every text if there are no samples.  Of equal sizes the first language of
    ``samples`` is taken.
    """

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = CompressionClassifier(samples)
        for batch in slices(batches):
            found, scores = [], []
            for value in batch["text"].to_pylist():
                if not model.languages or not value or not any(map(str.isalpha, value)):
                    found.append("und")
                    scores.append(0.0)
                    continue
                sizes = np.array(model.sizes(value), dtype=np.float64)
                best = int(sizes.argmin())
                second = np.delete(sizes, best).min() if len(sizes) > 1 else sizes[best] * 1.25
                found.append(model.languages[best])
                scores.append(float((second - sizes[best]) / second))
            leads = np.array(scores)
            arrays = [batch["key"], pa.array(found, pa.string()), pa.array(np.minimum(leads * 5, 1.0)), pa.array(leads < narrow)]
            yield pa.RecordBatch.from_arrays(arrays, ["key", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, lang_pred string, score double, rejected boolean"
    return rows.mapInArrow(identified, schema).withColumnRenamed("key", key)
