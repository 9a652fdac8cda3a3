"""Column helpers for work on whole texts inside one row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Java pattern of the ASCII white space between words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

_SPANS = "array<struct<start:bigint,end:bigint,found:string,before:string>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The words of a text between runs of ``separators``; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def matches(text: Column, pattern: str, context: int = 40) -> Column:
    """All leftmost, non-overlapping matches as an array of ``(start, end, found, before)``.

    Starts and ends are code points from 0, the end exclusive; ``before`` is up to
    ``context`` characters since the previous match.  The text between matches
    and the matches alternate, so their lengths add up to the positions.
    """

    def placed(found: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPANS).alias("spans"))

        def step(state: Column, pair: Column) -> Column:
            begin = state["at"] + F.length(pair["gap"])
            end = begin + F.length(pair["found"])
            span = F.struct(
                begin.alias("start"), end.alias("end"), pair["found"].alias("found"), F.right(pair["gap"], F.lit(context)).alias("before")
            )
            return F.struct(end.alias("at"), F.array_append(state["spans"], span).cast(_SPANS).alias("spans"))

        pairs = F.arrays_zip(F.slice(F.split(text, pattern), 1, F.size(found)).alias("gap"), found.alias("found"))
        return F.aggregate(pairs, start, step, lambda state: state["spans"])

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda x: F.when(F.size(x) > 0, placed(x)).otherwise(F.array().cast(_SPANS)))
