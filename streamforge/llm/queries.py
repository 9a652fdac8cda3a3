"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamforge.llm.decontamination import find_benchmark_passages
from streamforge.llm.fill_in_middle import fill_in_middle, restored_text
from streamforge.llm.language import identify_language, language_samples
from streamforge.llm.interpolated_lm import score_texts
from streamforge.llm.licenses import find_licenses
from streamforge.llm.line_duplicates import drop_repeated_lines
from streamforge.llm.near_duplicates import near_duplicate_groups
from streamforge.llm.page_text import extract_main_text, train_trees
from streamforge.llm.personal_data import find_personal_data
from streamforge.llm.pieces import encode_and_decode
from streamforge.llm.quality import quality_report
from streamforge.llm.source_terms import compare_sources
from streamforge.llm.toxicity import learn_toxicity, score_toxicity
from streamforge.session import table_path


def piece_model_path() -> str:
    """The piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def _fold(key: str = "doc_id") -> Column:
    """One of five parts that a document belongs to by its id; 0 where the id is null."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5, F.lit(0))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of the piece ids of every document, and the digest of the text decoded from them."""
    coded = encode_and_decode(_documents(spark, tables_dir), piece_model_path())
    return coded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("piece_ids", " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    found = extract_main_text(pages.withColumn("page", F.struct("page_id", "url")), train_trees(spark), key="page")
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def _joined_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, and where its fixed license phrases stand."""
    found = find_licenses(_documents(spark, tables_dir))
    found = found.withColumn("phrases", F.filter("licenses", lambda x: x["phrase"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        _joined_labels(F.col("phrases.label")).alias("base_labels"),
        _joined_labels(F.col("licenses.label")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a bigram model of four fifths of them."""
    held_out = _fold() == 1
    found = score_texts(_documents(spark, tables_dir), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and how similar it is."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return find_benchmark_passages(_documents(spark, tables_dir), items)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or line has, and how many it lost."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    lines = lambda text: F.when(F.length(text) > 0, F.size(F.split(text, "\n"))).otherwise(0).cast("long")
    kept = drop_repeated_lines(docs.withColumn("n_lines", lines(F.col("text"))))
    return kept.select("doc_id", "text", "n_lines", lines(F.col("text")).alias("n_kept"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    counted = ("email", "ip", "card", "phone")
    found = find_personal_data(_documents(spark, tables_dir))
    of_kinds = lambda *kinds: F.filter("personal_data", lambda span: span["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in counted],
        F.sha2(listed(of_kinds(*counted)), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word shingles, similarity 0.85 or more."""
    return near_duplicate_groups(_documents(spark, tables_dir), width=3, percent=85)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    report = quality_report(_documents(spark, tables_dir))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return report.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"), "rejected_by",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _documents(spark, tables_dir).withColumn("held_out", _fold() == 0)
    samples = language_samples(docs.where(~F.col("held_out")))
    found = identify_language(docs, samples)
    return found.select("doc_id", (_fold() == 0).alias("held_out"), "lang_pred", "score", "rejected")


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut and rearranged, and digests of the result and of the text restored from it."""
    made = fill_in_middle(_documents(spark, tables_dir))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of them."""
    docs = _documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(_fold() != 0)
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select("doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the wording of every source differs from that of other sources and of its language."""
    return compare_sources(_documents(spark, tables_dir))
