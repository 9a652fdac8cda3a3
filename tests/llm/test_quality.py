"""Quality measures against plain counts, and the cascade's verdicts."""

from __future__ import annotations

import random
import re
from collections import Counter

from streamforge.llm.quality import RULES, keep_good, order_rules, quality_report


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def _made_up_texts():
    pick = random.Random(5)
    texts = [None, "", " \n ", "a b c", "a a a a", "a b c a b c", "x " * 5000, "🙂 é b #1"]
    for _ in range(300):
        vocabulary = [f"w{i}" for i in range(pick.randint(2, 60))] + ["A#", "&", "🙂"]
        texts.append(pick.choice(" \n").join(pick.choice(vocabulary) + pick.choice(["", "\t", "\n"]) for _ in range(pick.randint(0, 150))))
    return texts


def test_measures_equal_plain_counts(spark):
    texts = _made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_report(docs).collect():
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == _expected(texts[row.doc_id]), texts[row.doc_id]
        base = row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        assert row.rejected_by is not None or not base
        # of several rules the first in their fixed order is named
        assert (row.rejected_by == "few_words") == (row.n_words < 50)


def test_order_changes_no_verdict_and_rows_stay_whole(spark):
    texts = _made_up_texts()
    good = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate([*texts, good, good])] + [(None, good, 3)], "doc_id long, text string, n_words int")
    assert sorted(rule.name for rule in order_rules(docs, RULES)) == sorted(rule.name for rule in RULES)
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    expected = {r.doc_id for r in quality_report(docs).collect() if r.rejected_by is None}
    assert {r.doc_id for r in kept.collect()} == expected and {None, len(texts), len(texts) + 1} <= expected
    assert keep_good(docs.limit(0)).count() == 0
