"""Scores of texts under a bigram language model with deleted interpolation.

Counts are taken over all training texts.  Each slice of texts sends its distinct
words and word pairs, with their counts, to the groups that sum them over the
corpus, and gets the sums back in the same order, so a frequent word is one entry
per slice.  The probability of a word mixes its share after the previous word, its
share overall and a uniform one.  The weights depend on how frequent the previous
word is; expectation-maximisation learns them on all training texts, each with
counts from which that text is deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamforge.llm.components import settled
from streamforge.llm.text import mixed, slices, word_hashes

#: Stands after the last word of every text, and before the first.
END = np.uint64(0x5EED_0F_7E87)

PAIR_BITS = 48
FREQUENCIES = 40


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens, the pair each forms with the one before, and where each text begins."""
    words, starts = word_hashes(texts)
    tokens = np.insert(words, starts[1:], END)
    before = np.concatenate([[END], tokens[:-1]])
    return tokens, mixed(before * np.uint64(3) + tokens) >> np.uint64(64 - PAIR_BITS), starts + np.arange(len(starts))


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct keys, the place of each key among them, and the sum of their counts."""
    different, place = np.unique(keys, return_inverse=True)
    return different, place, np.bincount(place, weights=counts, minlength=len(different)).astype(np.int64)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers of 64 bits, all first bytes together, then all second ones: the many zeros take no room."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack_one(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _unpack(packed: list[bytes]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *map(_unpack_one, packed)])


def _pack_sorted(keys: np.ndarray) -> bytes:
    """Ascending keys as the steps between them, which are smaller."""
    return _pack(np.diff(keys, prepend=keys.dtype.type(0)))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack_one(packed).view(np.uint64), dtype=np.uint64)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices with a number that a second reading of the same table gives again."""
    first = TaskContext.get().partitionId() << 32
    for n, batch in enumerate(slices(batches)):
        yield first + n, batch


def _slice_counts(rows: DataFrame, group_bits: int) -> DataFrame:
    """A row per slice and group of keys: the slice's distinct words and pairs with their training counts."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange((1 << group_bits) + 1, dtype=object)
        for number, batch in _numbered(batches):
            tokens, pairs, starts = _tokens(batch["text"])
            train = np.repeat(batch["train"].to_numpy(zero_copy_only=False).astype(np.float64), np.diff(starts))
            columns = []
            for keys, bits in ((tokens, 64), (pairs, PAIR_BITS)):
                different, _, counts = _counted(keys, train)
                inner = np.array([int(x) << (bits - group_bits) for x in edges[1:-1]], dtype=np.uint64)
                cuts = [0, *np.searchsorted(different, inner).tolist(), len(different)]
                parts = list(zip(cuts[:-1], cuts[1:], strict=True))
                columns += [pa.array([_pack_sorted(different[a:b]) for a, b in parts], pa.binary())]
                columns += [pa.array([_pack(counts[a:b]) for a, b in parts], pa.binary())]
            groups = pa.array(np.arange(1 << group_bits, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([pa.array([number] * len(groups), pa.int64()), groups, *columns], names)

    names = ["slice", "part", "words", "word_counts", "pairs", "pair_counts"]
    return rows.mapInArrow(listed, "slice long, part int, words binary, word_counts binary, pairs binary, pair_counts binary")


def _corpus_counts(counted: DataFrame) -> DataFrame:
    """For every row of ``_slice_counts``, the counts of its keys over all slices."""

    def summed(table: pa.Table) -> pa.Table:
        totals, sizes = [], None
        for name in ("word", "pair"):
            keys = [_unpack_sorted(x) for x in table[f"{name}s"].to_pylist()]
            different, place, counts = _counted(np.concatenate(keys), _unpack(table[f"{name}_counts"].to_pylist()))
            sizes = sizes or (int(counts.sum()), int((counts > 0).sum()))
            ends = np.cumsum([len(x) for x in keys])[:-1]
            totals.append(pa.array([_pack(x) for x in np.split(counts[place], ends)], pa.binary()))
        once = np.zeros(table.num_rows, np.int64)
        once[0] = 1
        return pa.table([table["slice"], table["part"], *totals, pa.array(once * sizes[0]), pa.array(once * sizes[1])], names)

    names = ["slice", "part", "word_totals", "pair_totals", "tokens", "types"]
    schema = "slice long, part int, word_totals binary, pair_totals binary, tokens long, types long"
    return counted.groupBy("part").applyInArrow(summed, schema)


def _shares(texts: pa.Array, train: np.ndarray, totals: pa.Table, tokens: int, deleted: bool):
    """Of every token: its count, its previous token's frequency class, its share after that token, and overall.

    ``deleted`` takes each text's own counts out of what its tokens get.
    """
    words, pairs, starts = _tokens(texts)
    totals = totals.sort_by("part")
    own = np.repeat(train.astype(np.float64), np.diff(starts))
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    found = []
    for keys, name in ((words, "word_totals"), (pairs, "pair_totals")):
        different, place = np.unique(keys, return_inverse=True)
        corpus = _unpack(totals[name].to_pylist())
        if len(corpus) != len(different):
            raise RuntimeError("The texts changed between two readings; write them to a table first.")
        count = corpus[place]
        if deleted:
            _, within, counts = _counted(text * len(different) + place, own)
            count -= counts[within]
        found.append(count)
    of_word, of_pair = found
    of_context = np.roll(of_word, 1)
    # a text begins after an end, and its own end has the count for it
    of_context[starts[:-1]] = of_word[starts[1:] - 1]
    after = of_pair / np.maximum(of_context, 1)
    frequency = np.ceil(np.log2(of_context + 1)).astype(np.int64)
    overall = of_word / np.maximum(1, tokens - (np.add.reduceat(own, starts[:-1])[text] if deleted else 0))
    return of_word, frequency, after, overall, starts


def learn_weights(cells: np.ndarray, uniform: float, rounds: int = 40) -> np.ndarray:
    """Mixture weights per frequency class by expectation-maximisation.

    ``cells`` has columns class, share after the previous word, overall share and
    number of tokens.  Classes without tokens trust the overall share.
    """
    weights = np.tile([0.3, 0.6, 0.1], (FREQUENCIES, 1))
    kind, number = cells[:, 0].astype(np.int64), cells[:, 3]
    shares = np.column_stack([cells[:, 1], cells[:, 2], np.full(len(cells), uniform)])
    for _ in range(rounds if len(cells) else 0):
        parts = weights[kind] * shares
        parts *= (number / parts.sum(axis=1))[:, None]
        sums = np.column_stack([np.bincount(kind, weights=x, minlength=FREQUENCIES) for x in parts.T])
        # a little of each part stays, so no token has probability 0
        weights = (sums + [0.0, 0.5, 0.5]) / (sums.sum(axis=1, keepdims=True) + 1)
    weights[0] = [0, weights[0, 1] + weights[0, 0], weights[0, 2]]
    return weights


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of every text, learned from the rows where ``training`` holds.

    Returns ``key``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (the sum of log10 of each token's smoothed
    share) and ``score`` (under the interpolated model).  Tokens are words in
    lower case and one end; a null or empty text has the end only.  Repeated rows
    and null keys are kept as they are.  Counts are exact up to 2 ** 53.  ``docs`` is
    read more than once and must give its rows in the same order each time, as tables
    read from files do.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("train"))
    # the ranges of keys that are summed by one task each grow in number with the input's splits
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.rdd.getNumPartitions())
    totals = settled(_corpus_counts(_slice_counts(rows, partitions.bit_length())))
    tokens, types = totals.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    uniform = 1 / (types + 1)
    id_type = rows.schema["id"].dataType.simpleString()

    def sliced() -> DataFrame:
        """Every slice as one row, compressed for its way to the counts of its words."""

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for number, batch in _numbered(batches):
                out = pa.BufferOutputStream()
                with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(batch)
                columns = [pa.array([number], pa.int64()), pa.array([out.getvalue().to_pybytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["slice", "texts"])

        return rows.mapInArrow(packed, "slice long, texts binary")

    def unpacked(texts: pa.Table) -> pa.Table:
        return pa.ipc.open_stream(texts["texts"][0].as_buffer()).read_all()

    def train_flags(texts: pa.Table) -> np.ndarray:
        return texts["train"].to_numpy()

    def held_out_cells(texts: pa.Table, counts: pa.Table) -> pa.Table:
        texts = unpacked(texts)
        _, frequency, after, overall, starts = _shares(texts["text"].combine_chunks(), train_flags(texts), counts, tokens, True)
        used = np.repeat(train_flags(texts).astype(bool), np.diff(starts))
        # shares are rounded to steps of a quarter power of two, so that cells are few
        rounded = lambda x: np.where(x > 0, np.round(4 * np.log2(np.maximum(x, 1e-30))), -1000).astype(np.int64)
        cells = np.column_stack([frequency, rounded(after), rounded(overall)])[used]
        different, number = np.unique(cells, axis=0, return_counts=True)
        return pa.table([*map(pa.array, different.T), pa.array(number)], ["frequency", "after", "overall", "number"])

    cells = sliced().groupBy("slice").cogroup(totals.groupBy("slice")).applyInArrow(held_out_cells, "frequency long, after long, overall long, number long")
    cells = cells.groupBy("frequency", "after", "overall").agg(F.sum("number").alias("number")).collect()
    share = lambda step: 0.0 if step == -1000 else 2 ** (step / 4)
    weights = learn_weights(np.array([(r[0], share(r[1]), share(r[2]), r[3]) for r in cells]).reshape(-1, 4), uniform)

    def scored(texts: pa.Table, counts: pa.Table) -> pa.Table:
        texts = unpacked(texts)
        count, frequency, after, overall, starts = _shares(texts["text"].combine_chunks(), train_flags(texts), counts, tokens, False)
        mixture = weights[frequency]
        model = np.log10(mixture[:, 0] * after + mixture[:, 1] * overall + mixture[:, 2] * uniform)
        base = np.log10((count + 0.5) / (tokens + 0.5 * (types + 1)))
        total = lambda x: pa.array(np.add.reduceat(x, starts[:-1]))
        columns = [texts["id"], pa.array(np.diff(starts)), total((count > 0).astype(np.int64)), total(base), total(model)]
        return pa.table(columns, ["id", "n_tokens", "n_known", "base_score", "score"])

    schema = f"id {id_type}, n_tokens long, n_known long, base_score double, score double"
    found = sliced().groupBy("slice").cogroup(totals.groupBy("slice")).applyInArrow(scored, schema)
    return found.select(
        F.col("id").alias(key), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
