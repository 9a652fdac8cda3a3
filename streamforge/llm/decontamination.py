"""Benchmark passages in documents, by SimHash windows and a multi-index of their fingerprints.

A passage as similar as asked for shares a word shingle with its benchmark item,
so item-sized windows are laid where a document has one.  A window's fingerprint
is 64 bits in four blocks.  The items' blocks are stored with all their variants
of up to three flipped bits; two fingerprints that differ in at most fifteen bits
then agree in at least one block, whichever bits differ.  What the index finds is
verified by the exact similarity of the weighted shingle sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamforge.llm.columns import let, split_words
from streamforge.llm.components import bounded, settled

BLOCKS, BLOCK_BITS, FLIPPED = 4, 16, 3
RADIUS = BLOCKS * (FLIPPED + 1) - 1

#: Java class of what separates words: ASCII signs and white space.
_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

def _words(text: str) -> Column:
    return split_words(F.lower(F.col(text)), _BREAKS)


def _shingles(words: Column, width: int) -> Column:
    """Hashes of all ``width``-word shingles in order; fewer words have none."""
    hashes = lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)])
    )
    return let(words, lambda w: F.when(F.size(w) >= width, hashes(w)).otherwise(F.array().cast("array<bigint>")))


def _fingerprint(words: Column) -> Column:
    """The 64-bit SimHash of a list of words, each weighted by how often it occurs."""

    def bits(hashes: Column) -> Column:
        def majority(bit: Column) -> Column:
            ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
            return F.when(2 * ones > F.size(hashes), F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))

        pack = lambda made, bit: F.call_function("shiftleft", made, F.lit(1)).bitwiseOR(majority(bit))
        return F.aggregate(F.sequence(F.lit(0), F.lit(BLOCKS * BLOCK_BITS - 1)), F.lit(0).cast("long"), pack)

    return let(F.transform(words, lambda w: F.xxhash64(w)), bits)


def _block(fingerprint: Column, block: Column) -> Column:
    moved = F.call_function("shiftrightunsigned", fingerprint, (block * BLOCK_BITS).cast("int"))
    return moved.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


def _similarity(a: Column, b: Column) -> Column:
    """Sum of the smaller over sum of the larger counts of every shingle of two lists."""
    count = lambda shingles, x: F.size(F.filter(shingles, lambda y: y == x))
    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x)))
    return let(common, lambda n: n / (F.size(a) + F.size(b) - n))


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    width: int = 5,
    least_similarity: float = 0.8,
) -> DataFrame:
    """``key``, ``item_key``, ``first_word`` and ``similarity`` for every item that a document holds.

    ``first_word`` is where the most similar window begins, in words from 0.
    Case and ASCII signs do not count.  Null or empty texts, rows without a key
    and items of fewer than ``width`` words match nothing.  Repeated rows give
    one result.
    """
    known = (
        items.select(F.col(item_key).alias("item"), _words(item_text).alias("words")).where(F.col("item").isNotNull())
        .withColumn("shingles", _shingles(F.col("words"), width)).where(F.size("shingles") > 0)
        .select("item", F.size("words").alias("size"), "shingles", _fingerprint(F.col("words")).alias("print")).distinct()
    )
    known = settled(known)
    anchors = settled(known.select("size", F.posexplode("shingles").alias("offset", "shingle")).distinct())

    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where(F.col("doc").isNotNull())
    placed = (
        rows.select("doc", F.posexplode(_shingles(_words("text"), width)).alias("at", "shingle"))
        .join(bounded(anchors), "shingle")
        .select("doc", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "size")
    )
    places = settled(placed.groupBy("doc").agg(F.collect_set(F.struct("start", "size")).alias("places")))

    # equal windows, as in copies of one document, are looked up once
    windows = settled(
        rows.join(bounded(places), "doc")
        .select("doc", _words("text").alias("words"), "places")
        .select("doc", let(F.col("words"), lambda w: F.transform("places", lambda p: F.struct(
            p["start"].alias("start"), F.slice(w, p["start"] + 1, p["size"]).alias("words")))).alias("windows"))
        .select("doc", F.explode("windows").alias("window"))
        .select("doc", "window.start", "window.words", F.xxhash64("window.words").alias("content"))
    )
    different = windows.groupBy("content").agg(F.any_value("words").alias("words")).select(
        "content", _shingles(F.col("words"), width).alias("shingles"), _fingerprint(F.col("words")).alias("print")
    )
    different = settled(different)

    blocks = F.sequence(F.lit(0), F.lit(BLOCKS - 1))
    variants = F.filter(F.sequence(F.lit(0), F.lit((1 << BLOCK_BITS) - 1)), lambda x: F.bit_count(x) <= FLIPPED)
    index = (
        known.select("item", "print", F.explode(blocks).alias("block"))
        .select("item", F.col("print").alias("item_print"), "block", F.explode(variants).alias("flips"))
        .select("item", "item_print", "block", _block(F.col("item_print"), F.col("block")).bitwiseXOR(F.col("flips").cast("long")).alias("value"))
    )
    probes = different.select("content", "print", F.explode(blocks).alias("block")).withColumn("value", _block(F.col("print"), F.col("block")))
    near = (
        probes.join(index, ["block", "value"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("content", "item").distinct()
    )
    verified = (
        near.join(different.select("content", "shingles"), "content")
        .join(known.select("item", F.col("shingles").alias("item_shingles")), "item")
        .select("content", "item", _similarity(F.col("shingles"), F.col("item_shingles")).alias("similarity"))
        .where(F.col("similarity") >= least_similarity)
    )
    found = windows.select("doc", "start", "content").join(bounded(settled(verified)), "content")
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best")
    return found.groupBy("doc", "item").agg(best).select(
        F.col("doc").alias(key), F.col("item").alias(item_key), (-F.col("best.start")).alias("first_word"), "best.similarity"
    )


def drop_leaked(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text holds no passage of ``items``."""
    leaked = settled(find_benchmark_passages(docs, items, key, text, **options).select(F.col(key).alias("__leaked")).distinct())
    return docs.join(bounded(leaked), docs[key] == F.col("__leaked"), "left_anti")
