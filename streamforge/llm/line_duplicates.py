"""Lines that documents repeat, exactly or nearly: one occurrence stays.

Lines are compared as lower-case words with one space between them.  Equal lines
are grouped first, so only different ones are compared.  Each gets min-hashes of
its runs of bytes as keys, and one task sees all records of a key.  Two lines that
are near have a common run at places that differ by no more than the edits allow,
so lines whose lengths or places differ more are not compared.  Nor are lines whose
numbers of each letter tell that they are too far apart.  First every line is
verified, by the edit distance, against the line that shares most keys with it.  Then
all pairs under a key that this has not linked yet are verified too.  Of each connected
group the first occurrence, by document and line number, is kept.

Near lines without a common key are not found.  That is rare for changed words; it
happens more often if single characters are changed all over the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamforge.llm.components import bounded, connected_components, settled
from streamforge.llm.text import mixed, slices, word_hashes

#: Keys of a line, and characters that it needs to be compared at all.
BANDS, LEAST_CHARS = 20, 8

#: Bytes of a run, lines by characters that have such runs, and which of their keys these make.
#: Longer lines have longer runs, as short ones are too common.  Around a limit lines
#: have both kinds, so near lines have keys of one kind.
RUNS = (
    (8, 0, 56, slice(BANDS)),
    (8, 56, 72, slice(BANDS // 2)),
    (12, 56, 72, slice(BANDS // 2, BANDS)),
    (12, 72, 240, slice(BANDS)),
    (12, 240, 300, slice(BANDS // 2)),
    (14, 240, 300, slice(BANDS // 2, BANDS)),
    (14, 300, 1 << 31, slice(BANDS)),
)

#: Lines of a key up to which all are compared at once.  Those of other keys are first compared with the first one left, so many times.
FEW_LINES, ROUNDS = 64, 4

#: Different lines per task that pairs them, and records that a task gathers before it passes them on.
PART_LINES, GATHERED = 50_000, 1 << 20

#: Bytes of text that a task works on at a time where it can, few enough for a processor's cache.
CACHED_BYTES = 1 << 18

#: Rows up to which a table is sent to every task.
SENT_ROWS = 300_000

#: Java and Arrow pattern of what separates words: all of ASCII but letters and digits.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: What a line has under each of its keys: the place is that of the run, in characters.
_RECORD = np.dtype([("key", "u8"), ("content", "i8"), ("place", "u8"), ("size", "i4")])

#: The same as it is sent, to a task that knows the rest of the key.
_SENT = np.dtype([("key", "u4"), ("content", "i8"), ("place", "u2"), ("size", "u2"), ("letters", "u8")])

#: Lengths and places from here on are sent as this one, and not compared.
_FAR = 0xFFFF

_PLAIN = np.array([b if b > 127 or b == 10 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)

#: The class of each byte for ``letter_counts``: frequent letters have one of their own, and 16 is for bytes that begin no character.
_CLASSES = np.array([16 if 0x80 <= b < 0xC0 else 8 + b % 8 for b in range(256)])
_CLASSES[np.frombuffer(b" etaoinsrhlducmfpgwybvkxjqz", np.uint8)] = [*range(16), *range(15, 4, -1)]

_FACTORS = (mixed(np.arange(1, BANDS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _joined(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all lines in a row, and how many each line has."""
    sizes = pc.binary_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    lines = lines.cast(pa.large_binary())
    first = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset]
    return np.frombuffer(lines.buffers()[2], np.uint8)[first : first + sizes.sum()], sizes


def letter_counts(lines: pa.Array) -> np.ndarray:
    """How many characters of each of 16 classes a line has, modulo 16, in four bits each."""
    raw, sizes = _joined(lines)
    counts = np.bincount(np.repeat(np.arange(len(sizes)) * 17, sizes) + _CLASSES[raw], minlength=17 * len(sizes)).reshape(-1, 17)
    return ((counts[:, :16] & 15).astype(np.uint64) << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def letters_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """By how much the letter counts of lines differ, all classes together, at least.

    An edit that replaces a character changes two counts by one, any other edit one.
    """
    four, ones = np.uint64(0x0F0F0F0F0F0F0F0F), np.uint64(0x1010101010101010)
    apart = np.zeros((len(a), 8), np.uint8)
    for shift in (np.uint64(0), np.uint64(4)):
        more = (((a >> shift & four | ones) - (b >> shift & four)) & four).view(np.uint8).reshape(-1, 8)
        apart += np.minimum(more, 16 - more)
    return apart.sum(axis=1, dtype=np.int64)


def _least_runs(lines: pa.Array, run: int, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line and factor, the hash and the place of the run of ``run`` bytes that comes first in the factor's order."""
    raw, sizes = _joined(lines)
    raw = np.append(raw, np.zeros(16, np.uint8))
    count = len(raw) - 16
    eight = np.ndarray(count + 9, "<u8", raw, strides=(1,))
    runs = eight[:count] * np.uint64(0x9E3779B97F4A7C15)
    if run > 8:
        runs = ((runs ^ runs >> np.uint64(32)) + eight[run - 8 : run - 8 + count]) * np.uint64(0xBF58476D1CE4E5B9)
    runs ^= runs >> np.uint64(32)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    # runs that reach into the next line are left out
    chosen = np.ones(count, dtype=bool)
    if run == RUNS[-1][0]:
        # half of all runs, chosen by their hash, tell as much; the first one stays, so that no line is without any
        chosen = runs < np.uint64(1 << 63)
        chosen[begins] = True
    for k in range(1, run):
        chosen[ends - k] = False
    at = np.flatnonzero(chosen)
    starts = np.searchsorted(at, begins)
    # the number of a run in its line takes the lowest bits of what is compared
    counts = np.diff(starts, append=len(at))
    bits = np.uint32(int(counts.max()).bit_length())
    short, number = runs[at].astype(np.uint32), (np.arange(len(at)) - np.repeat(starts, counts)).astype(np.uint32)
    chars = np.cumsum((raw[:count] & 0xC0) != 0x80)
    found = np.empty((len(sizes), len(factors)), np.int64)
    for n, factor in enumerate(factors):
        least = np.minimum.reduceat(short * factor >> bits << bits | number, starts)
        found[:, n] = at[starts + (least & (np.uint32(1) << bits) - np.uint32(1))]
    return runs[found], (chars[found] - chars[begins][:, None]).astype(np.uint64)


def band_keys(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of ``BANDS`` keys, and one of their places, for each line; no line may have fewer than ``LEAST_CHARS`` bytes."""
    sizes = pc.utf8_length(lines).to_numpy(zero_copy_only=False)
    keys, places = np.empty((2, len(sizes), BANDS), np.uint64)
    for run, low, high, bands in RUNS:
        rows = np.flatnonzero((sizes >= low) & (sizes < high))
        if len(rows):
            keys[rows, bands], places[rows, bands] = _least_runs(lines.take(pa.array(rows)), run, _FACTORS[bands])
    return keys, places


def _plain(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with one space before each word that follows another character but a line end."""
    texts = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = _PLAIN[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    bounds = offsets - offsets[0]
    word = (raw != 32) & (raw != 10)
    before_word = np.append(word[1:], False)[: len(word)]
    before_word[bounds[1:][np.diff(bounds) > 0] - 1] = False
    kept = word | (raw == 10) | before_word
    places = np.concatenate([[0], np.cumsum(kept)])[bounds]
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(places.tobytes()), pa.py_buffer(raw[kept].tobytes())])


def _plain_lines(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Of every line with a word: its document's row in ``batch``, its number, its words and their hash."""
    lines = pc.split_pattern(_plain(batch["text"]), "\n")
    texts, parent = pc.list_flatten(lines), pc.list_parent_indices(lines).to_numpy()
    number = np.arange(len(texts)) - np.searchsorted(parent, parent)
    texts = pc.ascii_ltrim(texts, " ")
    worded = np.flatnonzero(pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0)
    texts = texts.take(pa.array(worded))
    return parent[worded], number[worded], texts, word_hashes(texts, b"")[0].view(np.int64)


def _lines(rows: DataFrame) -> DataFrame:
    """``id``, ``line`` and ``content`` of every line with a word."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=CACHED_BYTES):
            row, number, _, contents = _plain_lines(batch)
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(row)), pa.array(number.astype(np.int32)), pa.array(contents)], ["id", "line", "content"])

    return rows.mapInArrow(split, f"id {rows.schema['id'].dataType.simpleString()}, line int, content long")


def _records(rows: DataFrame, least_chars: int, parts: int) -> DataFrame:
    """The records of all lines of at least ``least_chars`` characters, packed by ``part`` of their keys."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[tuple[np.ndarray, np.ndarray]] = []

        def passed_on() -> pa.RecordBatch:
            part, records = (np.concatenate(x) for x in zip(*gathered, strict=True))
            order = np.argsort(part, kind="stable")
            different, starts = np.unique(part[order], return_index=True)
            pieces = np.split(records[order], starts[1:])
            gathered.clear()
            return pa.RecordBatch.from_arrays([pa.array(different), pa.array([x.tobytes() for x in pieces], pa.binary())], ["part", "records"])

        for batch in slices(batches, limit=1 << 20):
            _, _, texts, contents = _plain_lines(batch)
            sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
            different = np.unique(contents, return_index=True)[1]
            long = different[sizes[different] >= max(least_chars, LEAST_CHARS)]
            if not len(long):
                continue
            lines = pa.RecordBatch.from_arrays([texts.take(pa.array(long))], ["text"])
            some = [(*band_keys(x["text"]), letter_counts(x["text"])) for x in slices([lines], limit=CACHED_BYTES)]
            keys, places, letters = (np.concatenate(x) for x in zip(*some, strict=True))
            order = np.argsort(keys, axis=1)
            keys, places = np.take_along_axis(keys, order, 1), np.take_along_axis(places, order, 1)
            once = np.diff(keys, axis=1, prepend=~keys[:, :1]) != 0
            records = np.empty(int(once.sum()), _SENT)
            records["key"] = (keys[once] // np.uint64(parts)).astype(np.uint32)
            records["place"] = np.minimum(places[once], _FAR)
            for name, values in (("content", contents[long]), ("size", np.minimum(sizes[long], _FAR)), ("letters", letters)):
                records[name] = np.repeat(values, once.sum(axis=1))
            gathered.append(((keys[once] % np.uint64(parts)).astype(np.int64), records))
            if sum(len(x) for _, x in gathered) >= GATHERED:
                yield passed_on()
        if gathered:
            yield passed_on()

    return rows.mapInArrow(packed, "part long, records binary")


def _alike(a: np.ndarray, b: np.ndarray, least_similarity: float) -> np.ndarray:
    """Whether two lines may be near: edits before and after the common run make up for all differences in length, and in letters if known."""
    sizes, places = (np.stack([a[name], b[name]]).astype(np.float64) for name in ("size", "place"))
    most = np.floor((1 - least_similarity) * sizes.max(axis=0) + 1e-6)
    before = places[0] - places[1]
    after = sizes[0] - sizes[1] - before
    like = np.abs(before) + np.abs(after) <= most
    if "letters" in a.dtype.names:
        at = np.flatnonzero(like)
        like[at] = letters_apart(a["letters"][at], b["letters"][at]) + np.abs(sizes[0] - sizes[1])[at] <= 2 * most[at]
    return like | (sizes.max(axis=0) >= _FAR)


def _by_key(records: np.ndarray) -> np.ndarray:
    """Records by key, length and content, each content once under a key."""
    records = records[np.lexsort((records["content"], records["size"], records["key"]))]
    again = (records["key"][1:] == records["key"][:-1]) & (records["content"][1:] == records["content"][:-1])
    return records[np.append(True, ~again)[: len(records)]]


def _first_pairs(records: np.ndarray, least_similarity: float) -> np.ndarray:
    """Pairs of contents of records by key: each line with the first one like it, for the first ``ROUNDS`` such lines."""
    left = records[np.lexsort((records["content"], records["key"]))]
    pairs = [np.zeros((0, 2), np.int64)]
    for _ in range(ROUNDS):
        begins = np.append(True, left["key"][1:] != left["key"][:-1])[: len(left)]
        first = left[np.flatnonzero(begins)[np.cumsum(begins) - 1]]
        like = _alike(left, first, least_similarity) & ~begins
        pairs.append(np.column_stack([first["content"][like], left["content"][like]]))
        left = left[~like & ~begins]
    return np.unique(np.concatenate(pairs), axis=0)


def alike_pairs(records: np.ndarray, least_similarity: float, linked: np.ndarray | None = None) -> np.ndarray:
    """All pairs of contents that share a key and may be near, but those that ``linked``, by content, has in one group."""
    records = _by_key(records)
    group = records["content"]
    if linked is not None:
        group = linked["group"][np.searchsorted(linked["content"], group)]
    # keys whose lines are all in one group have nothing left to compare
    _, begins, key = np.unique(records["key"], return_index=True, return_inverse=True)
    several = (np.minimum.reduceat(group, begins) != np.maximum.reduceat(group, begins))[key]
    records, group = records[several], group[several]
    pairs = [np.zeros((0, 2), np.int64)]
    at, step = np.arange(len(records)), 1
    while len(at):
        at = at[at + step < len(records)]
        a, b = records[at], records[at + step]
        # later lines of the key are longer still
        near = (a["key"] == b["key"]) & ((b["size"] - a["size"] <= (1 - least_similarity) * b["size"] + 1e-6) | (b["size"] >= _FAR))
        like = near & (group[at] != group[at + step]) & _alike(a, b, least_similarity)
        pairs.append(np.sort(np.column_stack([a["content"][like], b["content"][like]]), axis=1))
        at, step = at[near], step + 1
    return np.unique(np.concatenate(pairs), axis=0)


def _candidates(rows: DataFrame, least_chars: int, least_similarity: float, parts: int) -> DataFrame:
    """Pairs ``(a, b)`` of line contents that may be near, and ``records`` of the keys that more than ``FEW_LINES`` lines share."""

    def paired(table: pa.Table) -> pa.Table:
        records = _by_key(np.frombuffer(b"".join(table["records"].to_pylist()), _SENT))
        _, key, lines = np.unique(records["key"], return_inverse=True, return_counts=True)
        many = records[lines[key] > FEW_LINES]
        few = alike_pairs(records[(lines[key] > 1) & (lines[key] <= FEW_LINES)], least_similarity)
        found = np.unique(np.concatenate([few, _first_pairs(many, least_similarity)]), axis=0)
        shared = pa.array([None] * len(found) + [many.tobytes()], pa.binary())
        a, b = (pa.array(np.append(x, 0)) for x in found.T)
        return pa.table([pa.array(np.full(len(shared), table["part"][0].as_py())), a, b, shared], ["part", "a", "b", "records"])

    return _records(rows, least_chars, parts).groupBy("part").applyInArrow(paired, "part long, a long, b long, records binary")


def _other_pairs(shared: DataFrame, groups: DataFrame, least_similarity: float) -> DataFrame:
    """All pairs ``(a, b)`` under the keys of ``shared`` that may be near and are not in one of ``groups`` yet."""

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, packed in zip(batch["part"], batch["records"], strict=True):
                records = np.frombuffer(packed.as_py(), _SENT)
                for start in range(0, len(records), GATHERED // 8):
                    some = records[start : start + GATHERED // 8]
                    key = np.int64(part.as_py()) << 32 | some["key"].astype(np.int64)
                    where = some["place"].astype(np.int64) << 16 | some["size"]
                    columns = [key, some["content"].copy(), where, some["letters"].astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "id", "where", "letters"])

    def paired(table: pa.Table) -> pa.Table:
        columns = {name: table[name].to_numpy() for name in ("key", "id", "where", "letters", "group")}
        records = np.empty(len(table), [*_RECORD.descr, ("letters", "u8")])
        records["key"], records["content"] = columns["key"], columns["id"]
        records["place"], records["size"] = columns["where"] >> 16, columns["where"] & _FAR
        records["letters"] = columns["letters"].view(np.uint64)
        contents, first = np.unique(columns["id"], return_index=True)
        found = alike_pairs(records, least_similarity, {"content": contents, "group": columns["group"][first]})
        return pa.table([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    members = shared.mapInArrow(unpacked, "key long, id long, where long, letters long").join(groups, "id", "left")
    members = members.select("key", "id", "where", "letters", F.coalesce("component", "id").alias("group"), F.shiftright("key", 32).alias("part"))
    return members.groupBy("part").applyInArrow(paired, "a long, b long").distinct()


def _edits_at_most(a: str, b: str, most: int) -> int:
    """Edits that turn ``a`` into ``b``, though fewer may do; if it gives up, more than ``most``.

    Where the texts part, they go on at the nearest place where eight characters agree.
    """
    i = j = edits = 0
    while i < len(a) and j < len(b):
        if a[i : i + 64] == b[j : j + 64]:
            i, j = i + 64, j + 64
            continue
        while i < len(a) and j < len(b) and a[i] == b[j]:
            i, j = i + 1, j + 1
        left = most - edits
        nearest = (left + 1, 0, 0)
        for skipped in range(left + 1):
            if skipped >= nearest[0] or j + skipped + 8 > len(b):
                break
            at = a.find(b[j + skipped : j + skipped + 8], i, i + left + 8)
            if at >= 0:
                nearest = min(nearest, (max(at - i, skipped), at - i, skipped))
        if nearest[0] > left:
            break
        edits, i, j = edits + nearest[0], i + nearest[1], j + nearest[2]
    return edits + max(len(a) - i, len(b) - j, 0)


def within(a: str, b: str, most: int) -> bool:
    """Whether at most ``most`` edits of a character turn ``a`` into ``b``.

    A plain alignment settles most texts that are near, and the numbers of each
    character and of each run of four most others.  For the rest, what both have in common at their ends is
    left out, and what remains takes one step per character of the longer text, on
    whole numbers with a bit per character of the shorter one.
    """
    if _edits_at_most(a, b, most) <= most:
        return True
    x, y = (np.frombuffer(text.encode("utf-32-le"), np.uint32) for text in (a, b))
    # an edit changes one character, and at most four runs of four
    for run in (1, 4):
        if min(len(x), len(y)) < run:
            break
        counts = []
        for chars in (x, y):
            end = len(chars) - run + 1
            runs = chars if run == 1 else ((chars[:end] * 31 + chars[1 : end + 1]) * 31 + chars[2 : end + 2]) * 31 + chars[3:]
            counts.append(np.bincount(runs % 4093, minlength=4093))
        more = counts[0] - counts[1]
        apart, longer = int(np.abs(more).sum()), abs(len(x) - len(y))
        if (apart + longer) // 2 > run * most:
            return False
    for ahead in (1, -1):
        size = min(len(x), len(y))
        differing = x[::ahead][:size] != y[::ahead][:size]
        same = int(differing.argmax()) if differing.any() else size
        x, y = (z[same:] if ahead > 0 else z[: len(z) - same] for z in (x, y))
    short, long = sorted((x.tolist(), y.tolist()), key=len)
    if len(long) <= most or not short:
        return len(long) <= most
    places: dict[int, int] = {}
    for place, char in enumerate(short):
        places[char] = places.get(char, 0) | 1 << place
    every, last = (1 << len(short)) - 1, 1 << len(short) - 1
    # bits of rows where the distance grows, and where it falls, from one character of the shorter text to the next
    grows, falls, distance = every, 0, len(short)
    for step, char in enumerate(long, 1):
        match = places.get(char, 0)
        diagonal = (((match & grows) + grows) ^ grows) | match | falls
        up, down = falls | ~(diagonal | grows) & every, grows & diagonal
        distance += bool(up & last) - bool(down & last)
        # every further step can bring the distance down by one
        if distance - (len(long) - step) > most:
            return False
        up, down = up << 1 | 1, down << 1
        grows, falls = (down | ~(diagonal | up)) & every, up & diagonal & every
    return distance <= most


def _texts(pairs: DataFrame, lines: DataFrame, rows: DataFrame) -> DataFrame:
    """``content`` and ``words`` of the lines in ``pairs``, each read from the first document that has it."""

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=CACHED_BYTES):
            row, _, texts, found = _plain_lines(batch)
            asked = pc.list_flatten(batch["contents"]).to_numpy(zero_copy_only=False)
            # a content counts in the document that was asked for it, and there once
            of_row = lambda contents, rows: contents ^ mixed(rows.astype(np.uint64) + np.uint64(1)).view(np.int64)
            places, at = np.unique(of_row(found, row), return_index=True)
            wanted = pa.array(at[np.isin(places, of_row(asked, pc.list_parent_indices(batch["contents"]).to_numpy()))])
            yield pa.RecordBatch.from_arrays([pa.array(found).take(wanted), texts.take(wanted).cast(pa.string())], ["content", "words"])

    contents = pairs.select(F.col("a").alias("content")).union(pairs.select("b")).distinct()
    wanted = contents.join(lines.select("content", "first"), "content")
    wanted = settled(wanted.groupBy("first.id").agg(F.collect_set("content").alias("contents")))
    texts = rows.join(bounded(wanted, SENT_ROWS), "id").select("text", "contents")
    return settled(texts.mapInArrow(picked, "content long, words string"))


def _links(pairs: DataFrame, texts: DataFrame, least_similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` of line contents whose words have an edit similarity of at least ``least_similarity``."""

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = zip(batch["words_a"].to_pylist(), batch["words_b"].to_pylist(), strict=True)
            # the small term keeps whole numbers whole
            near = [within(x, y, int((1 - least_similarity) * max(len(x), len(y)) + 1e-6)) for x, y in words]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    both = pairs.join(texts.toDF("a", "words_a"), "a").join(texts.toDF("b", "words_b"), "b")
    return settled(both.mapInArrow(verified, "a long, b long"))


def repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = 20, least_similarity: float = 0.9
) -> DataFrame:
    """``key`` and ``lines``, the sorted numbers of the lines to drop, for each document that repeats any.

    Every line with a word counts as repeated if its words are.  Lines of at least
    ``least_chars`` characters also count if they are nearly repeated; in shorter
    ones, such as numbered headings, one character makes another line.  Null and
    empty texts, and rows without a key, have no such lines.  Rows that repeat a
    key count as one document.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    lines = settled(_lines(rows).distinct())
    different = settled(lines.groupBy("content").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("n")))

    parts = 1 + different.count() // PART_LINES
    found = settled(_candidates(rows, least_chars, least_similarity, parts))
    pairs = settled(found.where("records IS NULL").groupBy("a", "b").agg(F.count("*").alias("n")))
    # one pair of every line is verified first; what that links already needs no other pair
    first = settled(pairs.groupBy("b").agg(F.max(F.struct("n", "a")).alias("most")).select("most.a", "b"))
    links = _links(first, _texts(first, different, rows), least_similarity)
    groups = bounded(settled(connected_components(links)), SENT_ROWS)
    group = lambda name: groups.select(F.col("id").alias(name), F.col("component").alias(f"of_{name}"))
    others = pairs.select("a", "b").join(first, ["a", "b"], "left_anti").join(group("a"), "a", "left").join(group("b"), "b", "left")
    others = others.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")
    others = others.union(_other_pairs(found.where("records IS NOT NULL").select("part", "records"), groups, least_similarity))
    others = settled(others.distinct().join(first, ["a", "b"], "left_anti"))
    groups = settled(connected_components(links.unionByName(_links(others, _texts(others, different, rows), least_similarity))))

    grouped = different.join(bounded(groups, SENT_ROWS), different["content"] == groups["id"], "left").select(
        "content", "first", "n", F.coalesce("component", "content").alias("group")
    )
    repeated = settled(
        grouped.groupBy("group").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1").select("group", "kept")
    )
    repeated = settled(grouped.join(bounded(repeated, SENT_ROWS), "group").select("content", "kept"))
    dropped = lines.join(bounded(repeated, SENT_ROWS), "content").where("struct(id, line) != kept")
    return dropped.groupBy("id").agg(F.array_sort(F.collect_set("line")).alias("lines")).withColumnRenamed("id", key)


def drop_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = 20, least_similarity: float = 0.9, keep_emptied: bool = True
) -> DataFrame:
    """``docs`` with repeated lines taken out of their texts; all other columns stay.

    With ``keep_emptied`` all rows stay, with an empty text if need be.  Without
    it, a row goes that lost lines and has no word left, as a copy of another
    document has.
    """
    dropped = settled(repeated_lines(docs, key, text, least_chars, least_similarity)).toDF("__id", "__lines")
    left = F.filter(F.split(docs[text], "\n"), lambda _, i: ~F.array_contains("__lines", i))
    joined = docs.join(bounded(dropped, SENT_ROWS), docs[key] == F.col("__id"), "left")
    if not keep_emptied:
        worded = F.exists(left, lambda line: F.regexp_replace(line, BREAKS, "") != "")
        joined = joined.where(F.col("__lines").isNull() | worded)
    kept = F.when(F.col("__lines").isNull(), docs[text]).otherwise(F.array_join(left, "\n")).alias(text)
    return joined.select(*[kept if name == text else docs[name] for name in docs.columns])
