"""Near-duplicate documents by one-permutation MinHash with optimal densification.

Every document gets one hash per shingle; the smallest hash in each of 64 ranges
is its signature, and an empty range borrows the value of another one, found by
a fixed random sequence.  Documents whose signatures agree in a whole band share
a bucket.  A bucket proposes a star, each member with the bucket's smallest id,
so pairs grow with the members and not with their square.  Links are confirmed
on the full shingle sets.  Members that a star did not connect are then compared
with each other, so that no link between different texts is lost; a parity sketch
of each set, which can only understate how much two sets differ, rules out most
of these pairs inside the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamforge.llm.components import bounded, connected_components, settled
from streamforge.llm.text import mixed, slices, word_hashes

BINS, BAND_ROWS = 64, 4

_BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_BIN_STARTS = np.arange(BINS, dtype=np.uint64) << _BIN_SHIFT
#: For each range, the ranges it borrows from while they are empty, itself first.
_DONORS = np.array([[k, *np.delete(row, np.flatnonzero(row == k))] for k, row in enumerate(np.random.default_rng(5).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1))])
#: Words of 64 bits in a parity sketch.
SKETCH_WORDS = 8
#: Bytes of text that a task hashes at a time: hashing takes about forty times as much memory.
HASHED_BYTES = 1 << 19
_BAND_FACTORS = mixed(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND_SALTS = mixed(np.arange(101, 101 + BINS // BAND_ROWS, dtype=np.uint64))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles.

    A text with fewer words is one shingle; a text without words has none.
    """
    words, starts = word_hashes(texts)
    joined = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        joined = mixed(joined * np.uint64(3) + words[k : k + len(joined)])
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if end - start >= width:
            yield np.unique(joined[start : end - width + 1])
        else:
            whole = np.zeros(int(end > start), dtype=np.uint64)
            for word in words[start:end]:
                whole = mixed(whole * np.uint64(5) + word)
            yield whole


def hashed_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of ``batches``, each with the shingle sets of its texts; only a slice at a time is in memory."""
    for batch in slices(batches, limit=HASHED_BYTES):
        yield batch, list(shingle_sets(batch["text"], width))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band of the signature of a sorted, non-empty set."""
    first = np.searchsorted(shingles, _BIN_STARTS)
    filled = np.diff(first, append=len(shingles)) > 0
    donor = _DONORS[np.arange(BINS), filled[_DONORS].argmax(axis=1)]
    signature = shingles[first[donor]].reshape(-1, BAND_ROWS)
    return mixed((signature * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) ^ _BAND_SALTS)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit per range of hashes: whether the set has an odd number there.

    Two sketches differ in at most as many bits as their sets have elements that
    are not in both.
    """
    odd = np.bincount((mixed(shingles) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(rows: DataFrame, width: int) -> DataFrame:
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in hashed_sets(batches, width):
            sizes, sets, bands, sketches = [], [], [], []
            for shingles in found:
                sizes.append(len(shingles))
                sets.append(int(mixed(shingles).sum(dtype=np.uint64).astype(np.int64)))
                bands.append(band_keys(shingles).astype(np.int64) if len(shingles) else None)
                sketches.append(parity_sketch(shingles))
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (bands, sketches)]
            arrays = [batch["id"], pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "size", "set", "bands", "sketch"])

    return rows.mapInArrow(signed, f"id {rows.schema['id'].dataType.simpleString()}, size long, set long, bands array<long>, sketch array<long>")


def _sets(rows: DataFrame, width: int) -> DataFrame:
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in hashed_sets(batches, width):
            sets = pa.array([shingles.view(np.int64) for shingles in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["id"], sets], ["id", "shingles"])

    return rows.mapInArrow(listed, f"id {rows.schema['id'].dataType.simpleString()}, shingles array<long>")


def _confirmed(pairs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets have ``100 * intersection >= percent * union``."""
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))).distinct()
    sets = settled(_sets(rows.join(wanted, "id", "left_semi").dropDuplicates(["id"]), width))
    both = (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .select("a", "b", F.size("of_a").alias("n"), F.size("of_b").alias("m"), F.size(F.array_intersect("of_a", "of_b")).alias("common"))
    )
    return settled(both.where(f"100L * common >= {percent}L * (n + m - common)").select("a", "b"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    Two documents are linked if their sets of ``width``-word shingles have
    ``100 * intersection >= percent * union``.  ``component_id`` is the smallest
    key that links reach, and ``kept`` marks the document with that key.  A null
    text, or one without words, is linked with nothing.  Repeated rows with one
    key are one document.  A row without a key is a document of its own, kept and
    without a component id.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = settled(_signatures(rows, width))
    known = signed.where("size > 0 AND id IS NOT NULL")
    # equal sets are one group from the start, and only their smallest id is compared
    different = settled(known.groupBy("set", "size").agg(F.min("id").alias("id"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch")))
    members = different.select("id", "size", F.explode("bands").alias("bucket"))
    alike = f"100L * least(size, other_size) >= {percent}L * greatest(size, other_size)"

    centres = settled(
        members.groupBy("bucket").agg(F.min(F.struct("id", "size")).alias("centre"), F.count("*").alias("n")).where("n > 1")
        .select("bucket", F.col("centre.id").alias("other"), F.col("centre.size").alias("other_size"))
    )
    stars = members.join(centres, "bucket").where("id > other").where(alike).select(F.col("other").alias("a"), F.col("id").alias("b"))
    links = _confirmed(settled(stars.distinct()), rows, width, percent)
    groups = settled(connected_components(links))

    # buckets that still hold several groups: compare across the groups
    shared = members.join(centres.select("bucket"), "bucket").join(groups, "id", "left").select(
        "bucket", "id", "size", F.coalesce("component", "id").alias("component")
    )
    shared = settled(shared)
    split = settled(
        shared.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    )
    left = settled(shared.join(split, "bucket").join(different.select("id", "sketch"), "id"))
    right = left.select("bucket", *[F.col(name).alias(f"other_{name}") for name in ("id", "size", "component", "sketch")])
    differing = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    # similar enough means that at most this share of both sizes together is not in both sets
    possible = differing * (100 + percent) <= (100 - percent) * (F.col("size") + F.col("other_size"))
    across = settled(
        left.join(right, "bucket").where("component < other_component").where(alike).where(possible)
        .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()
    )
    if not across.isEmpty():
        more = _confirmed(across, rows, width, percent)
        if not more.isEmpty():
            groups = settled(connected_components(links.unionByName(more)))

    named = different.select("set", "size", "id").join(groups, "id", "left").select("set", "size", F.coalesce("component", "id").alias("component"))
    return signed.join(named, ["set", "size"], "left").select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, unchanged, without near duplicates of a document with a smaller key."""
    groups = near_duplicate_groups(docs, key, text, width, percent)
    dropped = settled(groups.where("NOT kept").select(F.col(key).alias("__dropped")).distinct())
    return docs.join(bounded(dropped), docs[key] == F.col("__dropped"), "left_anti")
