"""Quality rules as a short-circuit cascade of built-in expressions.

Each rule rejects a text by one or two measures.  A bounded sample shows how
long each rule takes and how much it rejects; the cascade then tries the rules
by rejection per cost, and a text that one rule rejects is not measured for the
next.  The order changes the time only: a text is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamforge.llm.columns import WHITE_SPACE, let, split_words

Measure = Callable[[str], Column]


def _kept_chars(text: Column, dropped: str) -> Column:
    return F.length(F.regexp_replace(text, dropped, "")).cast("long")


def _repeated_words(text: Column) -> Column:
    """Words inside 3-word windows that the text holds twice or more."""

    def windows(words: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
        )

    def repeated(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, k: (F.get(ordered, k + 1)["h"] == x["h"]) | ((k > 0) & (F.get(ordered, k - 1)["h"] == x["h"])))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    return let(
        split_words(text),
        lambda words: F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(
            let(F.sort_array(windows(words)), lambda ordered: let(repeated(ordered), covered))
        ),
    )


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


#: What rules can ask of a text.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.size(split_words(text)).cast("long"),
    "word_chars": lambda text: _kept_chars(text, WHITE_SPACE),
    "n_symbols": lambda text: _kept_chars(text, r"[^#*$%&|<>]+"),
    "n_capitals": lambda text: _kept_chars(text, r"[^A-Z]+"),
    "n_dup_lines": _repeated_lines,
    "n_repeat_words": _repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets a function that gives a measure by its name."""

    name: str
    rejects: Callable[[Measure], Column]


RULES = (
    Rule("few_words", lambda m: m("n_words") < 50),
    Rule("repeated_words", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
    Rule("symbols", lambda m: 4 * m("n_symbols") > m("n_words")),
    Rule("capitals", lambda m: 2 * m("n_capitals") > m("word_chars")),
    Rule("word_length", lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 25 * m("n_words"))),
    Rule("repeated_lines", lambda m: 8 * m("n_dup_lines") > m("n_words")),
)


def measure_text(text: str | Column = "text") -> Measure:
    """Measures taken from the text where a rule asks for them; a null text is an empty one."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return lambda name: MEASURES[name](text)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", sample_rows: int = 1000) -> tuple[Rule, ...]:
    """``rules`` by rejection per second on the first ``sample_rows`` rows.

    The sample sets the order of evaluation alone, never a verdict.
    """
    sample = docs.select(F.col(text).alias("text")).limit(sample_rows).persist()

    def run(rejects: Column) -> tuple[float, float]:
        began = time.perf_counter()
        share = sample.agg(F.avg(rejects.cast("double"))).first()[0] or 0.0
        return share, time.perf_counter() - began

    try:
        run(F.lit(False))
        _, idle = run(F.col("text").isNull())
        found = {rule.name: run(rule.rejects(measure_text())) for rule in rules}
    finally:
        sample.unpersist()
    return tuple(sorted(rules, key=lambda rule: -found[rule.name][0] / max(found[rule.name][1] - idle, 1e-3)))


def rejected_by(rules: tuple[Rule, ...], measure: Measure) -> Column:
    """The name of the first of ``rules`` that rejects, else null; later rules are then not evaluated."""
    first, *rest = rules
    verdict = F.when(first.rejects(measure), first.name)
    for rule in rest:
        verdict = verdict.when(rule.rejects(measure), rule.name)
    return verdict


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text no rule rejects.

    A null or empty text has no words and is rejected by ``few_words``.
    Repeated rows get the same verdict.
    """
    if not rules:
        return docs
    return docs.where(rejected_by(order_rules(docs, rules, text), measure_text(docs[text])).isNull())


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every measure of every text of ``docs`` (``doc_id``, ``text``), and which rule rejects it, if any.

    The cascade gives the verdict; ``rejected_by`` then names the first rule, in the
    order of ``rules``, that rejects the text, so it does not depend on measured times.
    A null or empty text has no words and is rejected by ``few_words``.  Repeated rows
    and null ids are kept as they are.
    """
    taken = measure_text()
    measured = docs.select("doc_id", *[taken(name).alias(name) for name in MEASURES])
    verdict = rejected_by(order_rules(docs, rules), F.col)
    return measured.withColumn("rejected_by", F.when(verdict.isNotNull(), rejected_by(rules, F.col)))
