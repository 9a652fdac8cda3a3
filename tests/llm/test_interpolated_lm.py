"""Language-model scores against plain counts, and held-out gain."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamforge.llm.interpolated_lm import _pack, _pack_sorted, _unpack, _unpack_sorted, score_texts


def test_counts_and_base_score(spark):
    pick = random.Random(6)
    words = [f"W{int(pick.paretovariate(0.7))}" for _ in range(500)]
    texts = [" ".join(pick.choice(words) for _ in range(pick.randint(0, 60))) for _ in range(300)] + [None, "", " \n", "unseen1 unseen2"]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    training = Counter(x for i, found in enumerate(tokens) if i % 4 and i < 303 for x in found)
    total = sum(training.values())
    got = {r.doc_id: r for r in score_texts(docs, (F.col("doc_id") % 4 != 0) & (F.col("doc_id") < 303)).collect()}
    for i, found in enumerate(tokens):
        base = sum(math.log10((training[x] + 0.5) / (total + 0.5 * (len(training) + 1))) for x in found)
        row = got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(training[x] > 0 for x in found), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert all(r.score < 0 for r in score_texts(docs, F.lit(False)).collect())


def test_context_helps_on_held_out_texts(spark):
    """Made-up texts where most words follow from the previous one."""
    pick = random.Random(8)
    texts = []
    for _ in range(600):
        text = [pick.randrange(200)]
        for _ in range(40):
            text.append((text[-1] * 7 + 3) % 200 if pick.random() < 0.8 else pick.randrange(200))
        texts.append(" ".join(f"w{x}" for x in text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # in one partition all texts are one slice
    for table in (docs, docs.coalesce(1)):
        held_out = score_texts(table, F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0").agg(F.sum("score"), F.sum("base_score")).first()
        assert held_out[0] > 0.7 * held_out[1]


def test_weights_are_learned_on_all_slices(spark):
    """Made-up texts in many slices: the weights are those of the same texts in one slice."""
    word = lambda n: F.concat(F.lit("w"), F.pmod(F.xxhash64("id", n), F.col("id") + 1))
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(30)), word), " ").alias("text")
    docs = lambda partitions: spark.range(0, 60, 1, partitions).select(F.col("id").alias("doc_id"), text)
    score = lambda table: [r.score for r in score_texts(table, F.lit(True)).orderBy("doc_id").collect()]
    assert score(docs(40)) == pytest.approx(score(docs(1)))


def test_packed_numbers_come_back_whole():
    """Counts beyond 32 bits, as frequent words of a large corpus have."""
    counts = np.array([0, 5, (1 << 32) + 5, 1 << 50])
    assert _unpack([_pack(counts), _pack(counts[:0])]).tolist() == counts.tolist()
    keys = np.array([3, 1 << 33, (1 << 64) - 1], np.uint64)
    assert _unpack_sorted(_pack_sorted(keys)).tolist() == keys.tolist()
