"""Toxicity scores on held-out texts, and folding and exceptions of the lexicon."""

from __future__ import annotations

import random

import pytest

from streamforge.llm.queries import toxicity_scores
from streamforge.llm.toxicity import ToxicityModel, collected_weight, learn_toxicity, score_toxicity


def _labelled(size=800, seed=5):
    """Made-up words; texts labelled toxic have some that begin with an invented stem."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("abdefgmnoprstu") for _ in range(pick.randint(3, 9))) for _ in range(400)]
    rows = []
    for i in range(size):
        text = [pick.choice(words) for _ in range(pick.randint(20, 200))]
        toxic = int(pick.random() < 0.2)
        for _ in range(2 + len(text) // 25 if toxic else 0):
            text.insert(pick.randrange(len(text)), "zörg" + pick.choice(["ok", "uma", "7en", "iss"]))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = _labelled()
    docs = spark.createDataFrame([(i, text, 1.0) for i, text, _ in rows] + [(-1, None, 1.0), (-2, "", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i % 2] + [(-1, 1), (-2, None), (None, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()}
    assert len(scores) == len(rows) + 2
    right = [(scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i % 2 == 0]
    assert sum(right) / len(right) > 0.97
    assert 0 <= scores[-1] == scores[-2] == min(scores.values()) < 0.5


def test_job_columns(spark, tmp_path):
    rows = _labelled(300)
    spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = toxicity_scores(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    held = {r.doc_id: r.predicted for r in found.collect() if r.held_out}
    assert 30 < len(held) < 90
    assert sum(held[i] == toxic for i, _, toxic in rows if i in held) / len(held) > 0.9


def test_spelling_and_harmless_phrases():
    """Made-up insults in disguise weigh as much as plain ones."""
    automaton = ToxicityModel().automaton()
    weight = lambda text: collected_weight(automaton, text)
    plain = weight("you idiot and loser")
    assert plain > 0
    for text in ("You 1D10T and l0ser", "you іdiоt and L0S3R!!", "you ｉｄｉｏｔ and lo​ser"):
        assert weight(text) == pytest.approx(plain)
    assert weight("put the trash can out by the pathetic fallacy") == 0
    assert weight("put the trash out") > 0
    assert weight("a videotape of closers") == 0
    assert weight("idiot " + "word " * 50) > weight("idiot " + "word " * 5000) > 0


def test_without_labels_the_written_lexicon_is_used(spark):
    docs = spark.createDataFrame([(1, "what a stupid worthless idiot"), (2, "what a fine day")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, learn_toxicity(docs, none)).collect()}
    assert scores[1] > 0.5 > scores[2]
    assert score_toxicity(docs.limit(0), ToxicityModel()).count() == 0
