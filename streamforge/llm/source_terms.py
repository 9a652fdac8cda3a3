"""How the wording of sources differs within a language, by exact term counts.

A first pass counts in how many texts of its language each term stands and keeps
the frequent ones.  The kept terms of a language are split into shards, each with
a minimal perfect hash that gives every term a slot of its own; the term stored in
a slot tells whether a looked-up one is really there.  A second pass has these
hashes in every task and counts into one dense row of slots per source.  Shares are
whole numbers in billionths, so every result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamforge.llm.components import bounded, settled
from streamforge.llm.text import mixed, slices, word_hashes

#: Terms per shard on average, and bytes of shards that tasks hold at a time.
SHARD_TERMS, WAVE_BYTES = 1 << 12, 64 << 20

#: Counters that a task keeps before it passes them on, and shares that one task compares at a time.
COUNTERS, CELLS = 1 << 23, 1 << 22

#: Terms that are compared at a time, unless there are so many sources that more or fewer suit them.
BLOCK_TERMS = 1 << 10

#: What shares are parts of, and what every count is raised by.
WHOLE, RAISED = 1_000_000_000, 5

_LETTERS = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def term_codes(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different terms of ``texts``, the term of every occurrence, and its text's number.

    A term is a run of ASCII letters, in lower case, and characters beyond ASCII.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    buffers = [None, pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(_LETTERS[raw].tobytes())]
    words = pc.split_pattern(pa.Array.from_buffers(pa.large_string(), len(texts), buffers), " ")
    parent = pc.list_parent_indices(words).to_numpy()
    coded = pc.list_flatten(words).dictionary_encode()
    codes = coded.indices.to_numpy()
    # what stands between two neighbouring separators is no term
    nothing = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    real = codes != nothing
    return coded.dictionary, codes[real], parent[real]


def _hashes(terms: pa.Array) -> np.ndarray:
    """One hash for every term; no term is empty."""
    return word_hashes(terms, b"", fold_case=False)[0]


class PerfectHash:
    """A slot from 0 to n - 1 for each of n known keys, and any slot or none for other keys.

    On each level keys take places by their hash.  Who is alone keeps the place;
    the rest go on to the next level.  Slots are the places in order.
    """

    def __init__(self, levels: list[tuple[int, bytes]]):
        self.levels = levels
        self._taken = [np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool) for size, bits in levels]
        sizes = [0, *(int(taken.sum()) for taken in self._taken)]
        self._slots = [np.cumsum(taken) - 1 + before for taken, before in zip(self._taken, np.cumsum(sizes), strict=False)]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mixed(keys + salt) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of different ``keys``."""
        levels = []
        if len(np.unique(keys)) < len(keys):
            raise ValueError("two keys are equal, so no hash can tell them apart")
        while len(keys):
            size = 2 * len(keys)
            places = cls._places(keys, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append((size, np.packbits(alone).tobytes()))
            keys = keys[~alone[places]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key; -1 for some of the keys that are not known."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, taken in enumerate(self._taken):
            places = self._places(keys[left], level, len(taken))
            here = taken[places]
            found[left[here]] = self._slots[level][places[here]]
            left = left[~here]
        return found


class _Shard:
    """The kept terms of one part of a language, with the slots they have within the language."""

    def __init__(self, row):
        self.first, self.size = row["first"], row["size"]
        self._hash = PerfectHash([(level["size"], bytes(level["taken"])) for level in row["levels"]])
        self._terms = pa.array(row["terms"], pa.large_string())

    def slots(self, terms: pa.Array, hashes: np.ndarray) -> np.ndarray:
        slots = self._hash.slots(hashes)
        stored = self._terms.take(pa.array(slots, mask=slots < 0))
        same = pc.fill_null(pc.equal(stored, terms.cast(pa.large_string())), False).to_numpy(zero_copy_only=False)
        return np.where(same, slots + self.first, -1)


def _frequent_terms(rows: DataFrame, least_texts: int) -> DataFrame:
    """``lang``, ``term`` and ``hash`` of the terms in at least ``least_texts`` texts of their language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            terms, codes, parent = term_codes(batch["text"])
            langs = batch["lang"].dictionary_encode()
            once = np.unique(parent * len(terms) + codes)
            of_lang = langs.indices.to_numpy()[once // max(len(terms), 1)].astype(np.int64)
            different, texts = np.unique(of_lang * len(terms) + once % max(len(terms), 1), return_counts=True)
            lang, term = np.divmod(different, max(len(terms), 1))
            columns = [langs.dictionary.take(pa.array(lang)), terms.take(pa.array(term)).cast(pa.string()), pa.array(texts)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "texts"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_hashes(batch["term"]).view(np.int64))], ["lang", "term", "hash"])

    counts = rows.mapInArrow(counted, "lang string, term string, texts long").groupBy("lang", "term").agg(F.sum("texts").alias("texts"))
    return counts.where(F.col("texts") >= least_texts).select("lang", "term").mapInArrow(hashed, "lang string, term string, hash long")


def _shards(kept: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """A perfect hash and its stored terms for every part of every language's terms."""

    def built(table: pa.Table) -> pa.Table:
        keys = table["hash"].to_numpy().view(np.uint64)
        found = PerfectHash.of(keys)
        terms = table["term"].take(pa.array(np.argsort(found.slots(keys)))).to_pylist()
        levels = [{"size": size, "taken": taken} for size, taken in found.levels]
        kind = pa.list_(pa.struct([("size", pa.int64()), ("taken", pa.binary())]))
        columns = [table["lang"][:1], table["part"][:1], pa.array([len(terms)], pa.int64()), pa.array([levels], kind), pa.array([terms], pa.list_(pa.string()))]
        return pa.table(columns, ["lang", "part", "size", "levels", "terms"])

    parts = F.ceil(F.col("n_terms") / SHARD_TERMS)
    split = kept.join(bounded(vocabularies), "lang").select("lang", F.pmod("hash", parts).alias("part"), "term", "hash")
    schema = "lang string, part long, size long, levels array<struct<size:long,taken:binary>>, terms array<string>"
    return split.groupBy("lang", "part").applyInArrow(built, schema)


def _recounted(rows: DataFrame, shards: list, parts: dict[str, int]) -> DataFrame:
    """``lang``, ``source``, ``slot`` and ``n``: how often the terms of ``shards`` stand in each source's texts."""
    sent = rows.sparkSession.sparkContext.broadcast([row.asDict() for row in shards])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict[int, _Shard]] = {}
        for row in sent.value:
            known.setdefault(row["lang"], {})[row["part"]] = _Shard(row)
        low = {lang: min(shard.first for shard in of.values()) for lang, of in known.items()}
        width = {lang: max(shard.first + shard.size for shard in of.values()) - low[lang] for lang, of in known.items()}
        counters: dict[tuple[str, str], np.ndarray] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in counters.items():
                slots = np.flatnonzero(counts)
                names = [pa.array([x] * len(slots), pa.string()) for x in (lang, source)]
                yield pa.RecordBatch.from_arrays([*names, pa.array(slots + low[lang]), pa.array(counts[slots])], ["lang", "source", "slot", "n"])
            counters.clear()

        for batch in slices(batches):
            terms, codes, parent = term_codes(batch["text"])
            hashes = _hashes(terms.filter(pc.not_equal(terms, "")))
            at = np.cumsum(pc.not_equal(terms, "").to_numpy(zero_copy_only=False)) - 1
            groups = pa.StructArray.from_arrays([batch["lang"], batch["source"]], ["lang", "source"]).to_pylist()
            names = sorted({(group["lang"], group["source"]) for group in groups if group["lang"] in known})
            number = {name: k for k, name in enumerate(names)}
            group = np.array([number.get((x["lang"], x["source"]), -1) for x in groups], np.int64)[parent]
            order = np.argsort(group, kind="stable")
            starts = np.searchsorted(group[order], np.arange(len(names) + 1))
            slot_of: dict[str, np.ndarray] = {}
            for k, (lang, source) in enumerate(names):
                if lang not in slot_of:
                    # every different term is looked up once per language
                    slot_of[lang] = np.full(len(terms), -1, np.int64)
                    used = np.unique(codes[np.isin(group, [number[x] for x in names if x[0] == lang])])
                    part = hashes[at[used]].view(np.int64) % parts[lang]
                    for p, shard in known[lang].items():
                        here = used[part == p]
                        slot_of[lang][here] = shard.slots(terms.take(pa.array(here)), hashes[at[here]])
                slots = slot_of[lang][codes[order[starts[k] : starts[k + 1]]]]
                if (lang, source) not in counters:
                    if sum(map(len, counters.values())) + width[lang] > COUNTERS:
                        yield from passed_on()
                    counters[lang, source] = np.zeros(width[lang], np.int64)
                counters[lang, source] += np.bincount(slots[slots >= 0] - low[lang], minlength=width[lang])
        yield from passed_on()

    return rows.mapInArrow(counted, "lang string, source string, slot long, n long")


def _share(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """The share of a term in billionths, with all counts raised; decimals keep it exact for any count."""
    number = lambda x: (F.col(x) if isinstance(x, str) else x).cast("decimal(20,0)")
    part = F.lit(WHOLE).cast("decimal(10,0)") * (number(count) + F.lit(RAISED))
    whole = number(total) + F.lit(RAISED) * number(terms)
    return F.when(whole > 0, F.call_function("div", part, whole) + 1).otherwise(F.lit(0)).cast("long")


def _distances(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value`` for every two sources of a language.

    Terms are compared in blocks.  These grow with the sources, as each gives a row
    per pair, up to what a task can hold.
    """

    def compared(table: pa.Table) -> pa.Table:
        table = table.sort_by("source")
        width = table["width"][0].as_py()
        shares = np.repeat(table["absent"].to_numpy()[:, None], width, axis=1)
        for row, (slots, values) in enumerate(zip(table["slots"].to_pylist(), table["shares"].to_pylist(), strict=True)):
            shares[row, slots or []] = values or []
        first, second, value = [], [], []
        for row in range(len(shares) - 1):
            first.append(np.full(len(shares) - 1 - row, row))
            second.append(np.arange(row + 1, len(shares)))
            value.append(np.abs(shares[row + 1 :] - shares[row]).sum(axis=1))
        a, b, f = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (first, second, value))
        sources = table["source"].combine_chunks()
        lang = pa.array([table["lang"][0].as_py()] * len(a), pa.string())
        return pa.table([lang, sources.take(pa.array(a)), sources.take(pa.array(b)), pa.array(f)], ["lang", "source", "item", "value"])

    most = F.floor(F.lit(CELLS) / F.col("n_sources"))
    width = F.greatest(F.lit(1), F.least(most, F.greatest(F.lit(BLOCK_TERMS), 4 * F.col("n_sources"))))
    sized = groups.withColumn("width", width)
    listed = counts.join(bounded(sized.select("lang", "source", "width", "total", "n_terms")), ["lang", "source"]).groupBy(
        "lang", "source", F.expr("slot div width").alias("block")
    ).agg(F.collect_list(F.struct(F.expr("slot % width").alias("slot"), _share("n", "total", "n_terms").alias("share"))).alias("found"))
    # a language without terms has one empty block
    last = F.greatest(F.lit(0), F.expr("(n_terms - 1) div width"))
    blocks = sized.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long")))).join(
        listed, ["lang", "source", "block"], "left"
    )
    blocks = blocks.select(
        "lang", "source", "block", F.least(F.col("width"), F.col("n_terms") - F.col("block") * F.col("width")).alias("width"),
        _share(F.lit(0), "total", "n_terms").alias("absent"), F.col("found.slot").alias("slots"), F.col("found.share").alias("shares"),
    )
    parts = blocks.groupBy("lang", "block").applyInArrow(compared, "lang string, source string, item string, value long")
    summed = settled(parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    return summed.unionByName(summed.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def _ranked(found: DataFrame, part: str, most: int | None = None) -> DataFrame:
    rank = F.expr("row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)")
    ranked = found.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= most) if most else ranked


def compare_sources(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_texts: int = 30, most_terms: int = 50
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: how each source's wording differs.

    Part ``pair`` has every other source of the language with the summed
    difference of all term shares.  Part ``term`` has the ``most_terms`` terms that
    the source uses most above its language.  Shares are in billionths, of the
    terms that stand in at least ``least_texts`` texts of the language, each count
    raised by five.  Null texts, languages and sources count as empty ones; a
    source without such terms is compared too.  Every row counts, repeated or not.
    An empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(F.col(name), F.lit("")).alias(to) for name, to in ((text, "text"), (lang, "lang"), (source, "source"))])
    kept = settled(_frequent_terms(rows, least_texts))
    vocabularies = settled(kept.groupBy("lang").agg(F.count("*").alias("n_terms")))
    shards = _shards(kept, vocabularies)
    before = F.expr("coalesce(sum(size) OVER (PARTITION BY lang ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    shards = settled(shards.withColumn("first", before))

    # tasks hold a bounded part of all shards at a time; a larger vocabulary takes more readings of the texts
    sizes = shards.select("lang", "part", F.expr("size * 8 + aggregate(terms, 0L, (n, term) -> n + octet_length(term) + 4)").alias("bytes"))
    waves: list[list[tuple[str, int]]] = [[]]
    held = 0
    for row in sizes.orderBy("lang", "part").collect():
        if held + row["bytes"] > WAVE_BYTES and waves[-1]:
            waves.append([])
            held = 0
        waves[-1].append((row["lang"], row["part"]))
        held += row["bytes"]
    parts = {row["lang"]: -(-row["n_terms"] // SHARD_TERMS) for row in vocabularies.collect()}
    counts = None
    for wave in waves:
        wanted = docs.sparkSession.createDataFrame(wave, "lang string, part long")
        found = _recounted(rows, shards.join(F.broadcast(wanted), ["lang", "part"]).collect(), parts)
        counts = found if counts is None else counts.unionByName(found)
    counts = settled(counts.groupBy("lang", "source", "slot").agg(F.sum("n").alias("n")))

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct()
    sources = groups.groupBy("lang").agg(F.count("*").alias("n_sources"))
    groups = groups.join(totals, ["lang", "source"], "left").join(sources, "lang").join(vocabularies, "lang", "left")
    groups = groups.na.fill(0, ["total", "n_terms"]).withColumn("lang_total", F.expr("sum(total) OVER (PARTITION BY lang)"))
    groups = settled(groups)

    of_lang = counts.groupBy("lang", "slot").agg(F.sum("n").alias("lang_n"))
    terms = shards.select("lang", "first", F.posexplode("terms").alias("at", "item")).select("lang", (F.col("first") + F.col("at")).alias("slot"), "item")
    above = (
        counts.join(bounded(groups), ["lang", "source"]).join(of_lang.join(terms, ["lang", "slot"]), ["lang", "slot"])
        .withColumn("value", _share("n", "total", "n_terms") - _share("lang_n", "lang_total", "n_terms")).where("value > 0")
    )
    return _ranked(_distances(groups, counts), "pair").unionByName(_ranked(above, "term", most_terms))
