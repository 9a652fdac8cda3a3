"""Near-duplicate groups against all pairs of full shingle sets."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa

from streamforge.llm.near_duplicates import hashed_sets, near_duplicate_groups


def _shingles(text, width):
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1)))


def _expected(rows, width, percent):
    sets = {i: _shingles(text, width) for i, text in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {i: (len(sets[i]), top(i), top(i) == i) for i in ids}


def _made_up_documents():
    """Made-up texts: chains of edits, copies, texts of a few words, and odd ones."""
    pick = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for size in (4, 7, 12, 30, 60, 200):
        for _ in range(6):
            text = [pick.choice(words) for _ in range(size)]
            for _ in range(pick.randint(1, 9)):
                texts.append(" ".join(text))
                text = list(text)
                for _ in range(max(1, size // 60)):
                    text[pick.randrange(size)] = pick.choice(words)
    texts += [None, "", " \t\n", "one", "One", "two words", "two  WORDS", "É é", "é É", "x " * 3000, "x " * 4000]
    return list(enumerate(pick.sample(texts, len(texts))))


def test_groups_equal_all_pairs(spark):
    rows = _made_up_documents()
    for width, percent in ((3, 85), (5, 80)):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs, width=width, percent=percent).collect()}
        assert got == _expected(rows, width, percent)


def test_odd_rows(spark):
    rows = [(1, "a b c d", 9), (1, "a b c d", 9), (None, "a b c d", 1), (3, "a b c d", None), (4, None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bands int")
    got = [tuple(r) for r in near_duplicate_groups(docs).select("doc_id", "component_id", "kept").collect()]
    assert sorted(got, key=str) == sorted([(1, 1, True), (1, 1, True), (None, None, True), (3, 1, False), (4, 4, True)], key=str)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_hashing_many_texts_takes_little_memory():
    """Made-up texts of 8 MB in one batch."""
    texts = pa.RecordBatch.from_arrays([pa.array([f"{i} some words of a text " * 400 for i in range(800)])], ["text"])
    tracemalloc.start()
    try:
        assert sum(len(sets) for _, sets in hashed_sets(iter([texts]), 5)) == 800
        assert tracemalloc.get_traced_memory()[1] < 80 << 20
    finally:
        tracemalloc.stop()
