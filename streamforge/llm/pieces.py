"""SentencePiece BPE encoding by vectorised merge rounds, and decoding.

Texts are cut into words that no piece spans.  The words of a slice that are not
in the cache lie in one flat array of symbols; each round finds the best-ranked
pair of every word, merges all its places from left to right, and closes the
gaps, until no word has a pair left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamforge.llm.text import slices

SPACE = "▁"

#: Rank of a pair that is no piece.
_NO_RANK = np.iinfo(np.int32).max


class _PairTable:
    """A hash table from pairs of symbols to the piece they form, looked up for whole arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        keys = self._key(left, right)
        bits = max(16, int(len(keys) * 8).bit_length())
        self._shift = np.uint64(64 - bits)
        self._keys = np.full((1 << bits) + 64, -1, dtype=np.int64)
        self._values = np.full(len(self._keys), -1, dtype=np.int32)
        at = self._slot(keys)
        left_over = np.arange(len(keys))
        while len(left_over):
            free = left_over[self._keys[at[left_over]] == -1]
            _, first = np.unique(at[free], return_index=True)
            placed = free[first]
            self._keys[at[placed]], self._values[at[placed]] = keys[placed], merged[placed]
            left_over = np.setdiff1d(left_over, placed, assume_unique=True)
            at[left_over] += 1

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right.astype(np.int64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece of each pair, or -1."""
        keys = self._key(left, right)
        at = self._slot(keys)
        found = self._keys[at]
        values = np.where(found == keys, self._values[at], -1)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            at[open_] += 1
            found = self._keys[at[open_]]
            hit = found == keys[open_]
            values[open_[hit]] = self._values[at[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return values


class PieceCodec:
    """Encodes and decodes as the sentencepiece library does with a BPE model, without sampling."""

    def __init__(self, model: bytes, cached_words: int = 150_000):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp = self.processor
        self._pieces = {
            sp.id_to_piece(i): i
            for i in range(sp.get_piece_size())
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))
        }
        self._bytes = {int(sp.id_to_piece(i)[3:5], 16): i for i in range(sp.get_piece_size()) if sp.is_byte(i)}
        longer = [piece for piece in self._pieces if len(piece) > 1]
        # characters that have no id of their own can still be parts of longer pieces
        joined = set(chain.from_iterable(longer))
        self._other = sp.get_piece_size()
        symbols = dict(self._pieces)
        for char in sorted(joined - symbols.keys()):
            symbols[char] = self._other + 1 + len(symbols)
        self._symbol_of = np.full(0x110000, self._other, dtype=np.int32)
        for piece, i in symbols.items():
            if len(piece) == 1:
                self._symbol_of[ord(piece)] = i
        # one object per id, shared by all cached words
        self._numbers = np.arange(max(symbols.values(), default=0) + self._other + 2).astype(object)
        scores = np.array([-sp.get_score(i) for i in range(sp.get_piece_size())])
        self._rank = np.append(np.unique(scores, return_inverse=True)[1], _NO_RANK).astype(np.int32)
        pairs = [
            (symbols[piece[:k]], symbols[piece[k:]], self._pieces[piece])
            for piece in longer
            for k in range(1, len(piece))
            if piece[:k] in symbols and piece[k:] in symbols
        ]
        self._pairs = _PairTable(*np.array(pairs, dtype=np.int64).reshape(-1, 3).T)
        alone = "".join(c for c in "\n\t\r" if c not in joined)
        words = f"[{alone}]|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" if alone else f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        spans_words = any(SPACE in piece.lstrip(SPACE) for piece in longer)
        self._words = re.compile(r"(?s).+" if spans_words else words)
        self._cache: dict[str, tuple[int, ...]] = {}
        self._cached_words = cached_words

    def _best(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        merged = self._pairs.merged(left, right)
        return merged, self._rank[merged]

    def _one_by_one(self, symbol: np.ndarray, word: np.ndarray, merged: np.ndarray, best: np.ndarray, at: np.ndarray) -> np.ndarray:
        """``at`` without the later merges of words where an earlier one forms a better pair."""
        later = np.zeros(len(at), dtype=bool)
        later[1:] = word[at[1:]] == word[at[:-1]]
        if not later.any():
            return at
        after = np.minimum(at + 2, len(symbol) - 1)
        before = np.maximum(at - 1, 0)
        left = symbol[before].copy()
        joins = np.zeros(len(at), dtype=bool)
        joins[1:] = at[1:] - at[:-1] == 2
        left[joins] = merged[at[np.flatnonzero(joins) - 1]]
        better = (self._best(merged[at], symbol[after])[1] < best[at]) & (word[after] == word[at]) & (after == at + 2)
        better |= (self._best(left, merged[at])[1] < best[at]) & (word[before] == word[at]) & (before == at - 1)
        return at[~(later & np.isin(word[at], word[at[better]]))]

    def _merge(self, words: list[str]) -> list[tuple[int, ...]]:
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        symbol, origin = self._symbol_of[chars], np.arange(len(chars))
        done = []
        while len(symbol):
            merged = np.full(len(symbol), -1, dtype=np.int32)
            merged[:-1] = self._pairs.merged(symbol[:-1], symbol[1:])
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            merged[begins[1:] - 1] = -1
            rank = self._rank[merged]
            lowest = np.minimum.reduceat(rank, begins)
            best = np.repeat(lowest, np.diff(begins, append=len(word)))
            live = best != _NO_RANK
            if not live.all():
                done.append((origin[~live], word[~live], symbol[~live]))
                symbol, word, origin, merged, rank, best = (x[live] for x in (symbol, word, origin, merged, rank, best))
                if not len(symbol):
                    break
            chosen = rank == best
            place = np.arange(len(symbol))
            chosen &= (place - np.maximum.accumulate(np.where(chosen, -1, place))) % 2 == 1
            at = self._one_by_one(symbol, word, merged, best, np.flatnonzero(chosen))
            symbol[at] = merged[at]
            kept = np.ones(len(symbol), dtype=bool)
            kept[at + 1] = False
            symbol, word, origin = symbol[kept], word[kept], origin[kept]
        origin, word, symbol = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(origin)
        origin, word, symbol = origin[order], word[order], symbol[order]
        ends = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        ids, odd = self._numbers[symbol].tolist(), set(word[symbol >= self._other].tolist())
        out, start = [], 0
        for i, end in enumerate(ends):
            found = ids[start:end]
            if i in odd:
                found = chain.from_iterable(
                    self._unknown(chr(chars[origin[k]])) if ids[k] >= self._other else (ids[k],) for k in range(start, end)
                )
            out.append(tuple(found))
            start = end
        return out

    def _unknown(self, char: str) -> list[int]:
        """A character that no piece covers: its UTF-8 bytes, or the unknown id where the model has no byte pieces."""
        return [self._bytes[b] for b in char.encode("utf-8", "replace")] if self._bytes else [self.processor.unk_id()]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The piece ids of every text."""
        found = [self._words.findall(text) for text in self.processor.normalize(texts)]
        cache = self._cache
        new = list({word for words in found for word in words if word not in cache})
        if new:
            if len(cache) + len(new) > self._cached_words:
                self._cache = cache = {word: cache[word] for words in found for word in words if word in cache}
            cache.update(zip(new, self._merge(new), strict=True))
        return [list(chain.from_iterable(map(cache.__getitem__, words))) for words in found]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.processor.decode(ids)


def encode_and_decode(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", end: bool = True) -> DataFrame:
    """``key``, ``piece_ids`` and ``decoded`` of every row of ``docs``.

    ``piece_ids`` ends with the model's end id if ``end``.  A null text is an
    empty one.  Repeated rows and null keys are kept as they are.  The model file
    is read once, here, and sent to the tasks.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model.value)
        tail = [codec.processor.eos_id()] if end else []
        for batch in slices(batches, limit=1 << 20):
            ids = [found + tail for found in codec.encode(batch["text"].to_pylist())]
            decoded = codec.decode(ids)
            lengths = np.fromiter(map(len, ids), np.int32, len(ids))
            flat = np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum()))
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            arrays = [batch["key"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["key", "piece_ids", "decoded"])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, piece_ids array<int>, decoded string"
    return rows.mapInArrow(coded, schema).withColumnRenamed("key", key)
