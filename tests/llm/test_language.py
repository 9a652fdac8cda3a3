"""Held-out accuracy of language identification, and odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamforge.llm.language import _even_parts, identify_language, language_samples


def test_held_out_accuracy(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_language(docs.where(held_out), language_samples(docs.where(~held_out)))
    right = found.join(docs.where("lang IS NOT NULL AND text IS NOT NULL"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95


def test_odd_texts(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 %% ²", "de"), (None, "the house and the garden", "en"), (5, "das Haus und der Garten", "de"), (6, "das " * 50_000, None)]
    docs = spark.createDataFrame([(*r, 0.0) for r in rows], "doc_id long, text string, lang string, score double")
    samples = language_samples(docs)
    assert set(samples) == {"de", "en"}
    got = {r.doc_id: r for r in identify_language(docs, samples).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, None, 5, 6)] == ["und", "und", "und", "en", "de", "de"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[1].rejected
    assert {r.lang_pred for r in identify_language(docs, {}).collect()} == {"und"}
    assert language_samples(docs.limit(0)) == {}


def test_languages_with_long_texts_only_are_learned(spark):
    rows = [(1, "das Haus und der Garten " * 2000, "de"), (2, "the house and the garden", "en"), (3, "the house and the garden", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language_samples(docs)
    assert list(samples) == ["en", "de"] and samples["en"] == "the house and the garden"
    found = {r.doc_id: r.lang_pred for r in identify_language(docs, samples).collect()}
    assert found == {1: "de", 2: "en", 3: "en"}
    # equal sizes: the first language of the samples is taken
    assert {r.lang_pred for r in identify_language(docs, {"b": "x y", "a": "x y"}).collect()} == {"b"}


def test_every_sample_has_a_part_in_the_dictionary():
    texts = {"short words", *(chr(97 + k) * 50_000 for k in range(10))}
    joined = _even_parts(texts, 10_000)
    assert len(joined) <= 10_000 and "short words" in joined and all(chr(97 + k) * 900 in joined for k in range(10))
