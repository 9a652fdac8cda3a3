"""Benchmark passages against every window of every document."""

from __future__ import annotations

import random
import re
from collections import Counter

from streamforge.llm.decontamination import find_benchmark_passages


def _shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def _expected(docs, items):
    """Pairs by the best similarity over all item-sized windows."""
    best = {}
    for doc, text in docs:
        words = re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").lower())
        for item, passage in items:
            wanted = _shingles(re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (passage or "").lower()))
            size = sum(wanted.values()) + 4
            for start in range(len(words)) if wanted else ():
                window = _shingles(words[start : start + size])
                both = sum((window & wanted).values())
                similarity = both / max(1, sum((window | wanted).values()))
                best[doc, item] = max(best.get((doc, item), 0), similarity)
    return {pair: round(value, 9) for pair, value in best.items() if value >= 0.8}


def test_pairs_equal_all_windows(spark):
    """Made-up items, planted whole, cut, changed and repeated in made-up documents."""
    pick = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(pick.choice(words) for _ in range(pick.randint(20, 70)))) for i in range(20)]
    items += [(20, None), (21, ""), (22, "too short here"), (0, items[0][1]), (23, "the same words the same words the same words the same words")]
    docs = []
    for i in range(120):
        passage = pick.choice(items[:20])[1].split()
        change = i % 4
        if change == 1:
            passage = passage[pick.randint(1, 3) :]
        elif change == 2:
            passage[pick.randrange(len(passage))] = "changed"
        text = [pick.choice(words) for _ in range(pick.randint(0, 80))] + (passage if change < 3 else [])
        text += [pick.choice(words) for _ in range(pick.randint(0, 80))]
        docs.append((i, pick.choice([" ", ", "]).join(text).upper()))
    docs += [(500, None), (501, ""), (502, items[24][1]), (503, items[3][1] + " " + items[4][1])]
    frame = spark.createDataFrame([(*r, 1) for r in docs] + [(None, items[1][1], 1), (docs[0][0], docs[0][1], 1)], "doc_id long, text string, item_id int")
    found = find_benchmark_passages(frame, spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found.collect()}
    assert got == _expected(docs, items)
    assert len(got) > 60


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
    assert find_benchmark_passages(docs, items.limit(0)).count() == 0
    assert find_benchmark_passages(docs, items).count() == 1
