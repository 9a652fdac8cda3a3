"""Toxicity of texts by a weighted lexicon.

Lexicon and texts are folded alike: case, look-alike letters of other scripts and
digits that stand for letters make no difference.  One Aho-Corasick automaton finds
all terms and all exception phrases; a term inside an exception does not count.
The weights that a text collects are divided by its length and turned into a
probability.  Term weights and that last step are learned from labelled texts.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamforge.llm.components import settled
from streamforge.llm.text import mixed, slices, word_hashes

#: Insults and their weights, for use without labels and until labels say otherwise.
INSULTS = {
    "idiot": 4.0, "moron": 4.0, "imbecile": 4.0, "stupid": 3.0, "dumbass": 4.0, "loser": 3.0, "scum": 4.0, "trash": 2.0, "pathetic": 3.0,
    "worthless": 3.0, "disgusting": 3.0, "bastard": 4.0, "bitch": 4.0, "asshole": 5.0, "shithead": 5.0, "shut up": 2.0, "drop dead": 4.0,
    "kill yourself": 6.0,
}

#: Phrases in which such words insult nobody.
HARMLESS = [
    "trash can", "trash bin", "trash bag", "trash collection", "trash day", "pathetic fallacy", "idiot proof", "idiot light", "drop dead date",
    "drop dead gorgeous", "scum line", "pond scum",
]

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁαβεικνορτυχ", "abekmhopctyxijsdabeikvoptux", strict=True))

#: Digits that stand for letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}

#: Characters of a word's beginning that may be a term of its own.
SHORTEST, LONGEST = 3, 13


class _Folding(dict):
    """What each character becomes, worked out when it is first met."""

    def __missing__(self, code: int) -> str:
        found = ""
        for char in unicodedata.normalize("NFKC", chr(code)).lower():
            char = DIGITS.get(char, LOOKALIKES.get(char, char))
            # 1 stands for i and for l, so these are one letter
            char = "i" if char == "l" else char
            # marks and invisible characters do not end a word
            found += "" if unicodedata.category(char) in ("Mn", "Cf") else char if char.isalpha() else " "
        self[code] = found
        return found


_FOLDING = _Folding()


def folded_words(text: str) -> list[str]:
    return text.translate(_FOLDING).split()


def _term(words: str) -> str:
    """The folded form of the beginning of a word or phrase; the space ties it to a word's start."""
    return " " + " ".join(folded_words(words))


@dataclass(frozen=True)
class ToxicityModel:
    """Folded terms with weights, folded exceptions, and the step from collected weight to probability."""

    terms: dict[str, float] = field(default_factory=lambda: {_term(word): weight for word, weight in INSULTS.items()})
    exceptions: tuple[str, ...] = tuple(map(_term, HARMLESS))
    slope: float = 3.0
    intercept: float = -4.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), 0.0))
        if len(found):
            found.make_automaton()
        return found


def collected_weight(automaton: ahocorasick.Automaton, text: str) -> float:
    """The weight of all toxic words of a text for its length, on a scale that grows ever slower.

    Of several terms that fit one word the heaviest counts.
    """
    words = folded_words(text)
    weights: dict[int, float] = {}
    harmless = []
    for end, (size, weight) in automaton.iter(f" {' '.join(words)} ") if len(automaton) else ():
        start = end - size + 1
        if weight:
            weights[start] = max(weight, weights.get(start, 0.0))
        else:
            harmless.append((start, end))
    total = sum(weight for at, weight in weights.items() if not any(start <= at < end for start, end in harmless))
    return float(np.log1p(100 * total / (len(words) + 20)))


def _probabilities(model: ToxicityModel, collected: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.slope * collected + model.intercept, -30, 30)))


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the lowest and highest hash of two neighbouring words, which copies of a text nearly always share."""
    for batch in slices(batches):
        words, starts = word_hashes(batch["text"])
        pairs = mixed(words * np.uint64(3) + np.roll(words, -1))
        # the last pair of a text reaches into the next text, so it is left out where there is another
        spans = zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)
        parts = [pairs[a : max(b - 1, a + 1)] if a < b else np.zeros(1, np.uint64) for a, b in spans]
        ends = [pa.array(np.array([pick(x) for x in parts], np.uint64).view(np.int64)) for pick in (np.min, np.max)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *ends], [*batch.schema.names, "low", "high"])


def _word_beginnings(text: str) -> set[str]:
    words = {f" {word} " for word in folded_words(text)}
    return words | {word[: size + 1] for word in words for size in range(SHORTEST, min(LONGEST, len(word) - 2) + 1)}


def _term_counts(texts: DataFrame) -> DataFrame:
    """``term``, and the number of toxic and of other texts with it; the term '' counts all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = Counter(), Counter()
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                found[toxic].update(_word_beginnings(text) | {""})
            terms = list(found[0] | found[1])
            counts = [pa.array([of[term] for term in terms], pa.int64()) for of in (found[1], found[0])]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *counts], ["term", "toxic", "other"])

    counts = texts.select("text", "toxic").mapInArrow(counted, "term string, toxic long, other long")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _weighted(counts: DataFrame, least_texts: int, least_weight: float, most_terms: int) -> dict[str, float]:
    """Weights of the terms that toxic texts have more often than others.

    A weight is the logarithm of the ratio of both shares, with the toxic count
    lowered by its standard error.  Of a beginning and a longer one in nearly as
    many toxic texts, the longer is kept.
    """
    totals = counts.where("term = ''").first()
    if totals is None or not totals["toxic"] or not totals["other"]:
        return ToxicityModel().terms
    known = ToxicityModel().terms
    share = ((F.col("toxic") - F.sqrt("toxic")) / totals["toxic"]) / ((F.col("other") + 0.5) / totals["other"])
    weighted = counts.where("term != ''").withColumn("weight", F.log(share))
    telling = weighted.where((F.col("toxic") >= least_texts) & (F.col("weight") >= least_weight))
    found = telling.orderBy(F.desc("toxic"), "term").limit(most_terms).collect()
    met = {row["term"] for row in weighted.where(F.col("term").isin(list(known)) & (F.col("toxic") + F.col("other") >= 4 * least_texts)).collect()}

    longer = {}
    for row in sorted(found, key=lambda row: -len(row["term"])):
        shorter = row["term"][:-1]
        most = max(row["toxic"], longer.get(row["term"], 0))
        longer[shorter] = max(longer.get(shorter, 0), most)
    kept = {row["term"]: row["weight"] for row in found if row["toxic"] * 0.9 > longer.get(row["term"], 0)}
    return {term: weight for term, weight in known.items() if term not in met} | kept


def _fitted(model: ToxicityModel, collected: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> ToxicityModel:
    """``model`` with the logistic step fitted by Newton's method, slightly drawn towards its own values."""
    start = np.array([model.slope, model.intercept])
    found, inputs = start.copy(), np.column_stack([collected, np.ones_like(collected)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        gradient = inputs.T @ (weight * (p - toxic)) + 0.1 * (found - start)
        curvature = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        found = found - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return replace(model, slope=float(found[0]), intercept=float(found[1]))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", most_toxic: int = 4000,
    most_other: int = 8000, least_texts: int = 4, least_weight: float = 1.5, most_terms: int = 5000,
) -> ToxicityModel:
    """A model of the texts that ``labels`` marks 1, against those it marks 0.

    At most about ``most_toxic`` and ``most_other`` labelled texts are used, chosen
    evenly by their keys; four fifths give the term weights, with one of each group
    of copies, and the rest the step to a probability.  Null labels and texts are
    left out.  Without texts of both kinds the hand-written lexicon is used as it is.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).where("key IS NOT NULL AND toxic IN (0, 1)")
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel()
    spread = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.where(spread < F.when(F.col("toxic") == 1, most_toxic / counts[1]).otherwise(most_other / counts[0])).dropDuplicates(["key"])
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text IS NOT NULL").join(F.broadcast(chosen), "key")
    texts = texts.withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "key"), F.lit(5)).cast("int"))
    schema = f"key {texts.schema['key'].dataType.simpleString()}, text string, toxic int, part int, low long, high long"
    texts = settled(texts.mapInArrow(_marks, schema))

    learned = texts.where("part != 0")
    for mark in ("low", "high"):
        first = learned.groupBy(mark).agg(F.min("key").alias("key"))
        learned = learned.join(first, [mark, "key"], "left_semi")
    model = replace(ToxicityModel(), terms=_weighted(settled(_term_counts(learned)), least_texts, least_weight, most_terms))

    def collected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in slices(batches):
            found = [collected_weight(automaton, value) for value in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch["toxic"]], ["collected", "toxic"])

    held = texts.where("part = 0").select("text", "toxic").mapInArrow(collected, "collected double, toxic int").collect()
    x, y = (np.array([row[name] for row in held], dtype=float) for name in ("collected", "toxic"))
    if len(set(y)) < 2:
        return model
    # each kind weighs as much as it has labelled texts
    shares = np.where(y == 1, counts[1] / (y == 1).sum(), counts[0] / (y == 0).sum())
    return _fitted(model, x, y, shares * len(y) / shares.sum())


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score``, the probability from 0 to 1 that the text is toxic, of every row of ``docs``.

    A null text counts as empty and gets the lowest score.  Whole texts are read,
    however long; repeated rows and null keys are kept as they are.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in slices(batches):
            found = np.array([collected_weight(automaton, value or "") for value in batch["text"].to_pylist()], dtype=float)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(_probabilities(model, found))], ["key", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(scored, f"key {rows.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)
