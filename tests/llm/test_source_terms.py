"""Differences between sources against plain exact arithmetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from streamforge.llm import source_terms
from streamforge.llm.queries import source_differences
from streamforge.llm.source_terms import PerfectHash, compare_sources


def _expected(rows, least_texts, most_terms=50):
    counts, texts = defaultdict(Counter), defaultdict(Counter)
    groups = set()
    for text, lang, source in rows:
        text, lang, source = (x or "" for x in (text, lang, source))
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m.group().lower(), text))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        texts[lang].update(set(terms))
    out = []
    for lang, source in groups:
        kept = [t for t, n in texts[lang].items() if n >= least_texts]

        def shares(of):
            total = sum(of[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (of[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = shares(counts[lang, source])
        whole = shares(sum((counts[g] for g in groups if g[0] == lang), Counter()))
        pairs = []
        for other in {g[1] for g in groups if g[0] == lang} - {source}:
            q = shares(counts[lang, other])
            pairs.append((other, sum(abs(own[t] - q[t]) for t in kept)))
        terms = [(t, own[t] - whole[t]) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
        for part, found, most in (("pair", pairs, None), ("term", terms, most_terms)):
            found.sort(key=lambda x: (-x[1], x[0].encode()))
            out += [(lang, source, part, item, value, k) for k, (item, value) in enumerate(found[:most], 1)]
    return sorted(out)


def _rows():
    """Made-up texts in three languages; one language has no frequent term, and one source no term at all."""
    pick = random.Random(9)
    words = [f"{a}{b}" for a in ("tra", "Über", "字", "ne", "Z") for b in "abcdefghijkl"]
    rows = []
    for _ in range(500):
        source = f"s{int(pick.paretovariate(0.8)) % 7}"
        text = pick.choice([" ", "-", "\n", "7"]).join(pick.choice(words[: 20 + 5 * int(source[1:])]) for _ in range(pick.randint(0, 25)))
        rows.append((text, pick.choice(["en", "en", "en", None]), source))
    return rows + [("rare words only", "xx", "s1"), ("others here", "xx", None), ("...", "en", "empty"), (None, "en", None), rows[0], rows[0]]


@pytest.mark.parametrize("small", [False, True])
def test_results_are_exact(spark, monkeypatch, small):
    """With small limits there are several shards, waves, hand-overs and blocks."""
    if small:
        for name, value in {"SHARD_TERMS": 8, "WAVE_BYTES": 200, "COUNTERS": 20, "BLOCK_TERMS": 7}.items():
            monkeypatch.setattr(source_terms, name, value)
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, rank int")
    found = compare_sources(docs, least_texts=12, most_terms=9)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 12, 9)


def test_empty_table(spark):
    assert compare_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_job_equals_plain_counts(spark, tmp_path):
    rows = _rows()
    spark.createDataFrame(rows, "text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = source_differences(spark, str(tmp_path))
    assert found.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
    assert sorted(map(tuple, found.collect())) == _expected(rows, 30)


def test_perfect_hash_has_one_slot_per_key():
    keys = np.random.default_rng(2).integers(0, 1 << 63, 10_000).astype(np.uint64)
    found = PerfectHash.of(keys)
    assert (np.sort(found.slots(keys)) == np.arange(len(keys))).all()
    assert len(PerfectHash.of(keys[:0]).slots(keys[:3])) == 3
