"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is a built-in expression over the whole text of a row.  Patterns are
written so that a run of characters is tried once: they begin at the start of a
run, or where the previous match ended, and never give back what they took.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamforge.llm.columns import let, matches


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _digit_count(found: Column, least: int, most: int) -> Column:
    return F.length(_digits(found)).between(least, most)


def passes_luhn(found: Column) -> Column:
    """Whether the digits of ``found`` have a Luhn check digit."""

    def total(reversed_digits: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(reversed_digits))
        value = lambda i: F.substring(reversed_digits, i, F.lit(1)).cast("int")
        doubled = lambda i: F.when(i % 2 == 1, value(i)).when(value(i) < 5, value(i) * 2).otherwise(value(i) * 2 - 9)
        return F.aggregate(places, F.lit(0), lambda sum_, i: sum_ + doubled(i))

    return let(F.reverse(_digits(found)), total) % 10 == 0


def passes_mod_97(found: Column) -> Column:
    """Whether an international account number has a remainder of 1 by 97."""
    compact = F.replace(found, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))
    code = lambda char: F.when(char.between("0", "9"), F.ascii(char) - 48).otherwise(F.ascii(char) - 55)
    step = lambda rest, char: (rest * F.when(code(char) < 10, 10).otherwise(100) + code(char)) % 97
    return F.aggregate(F.array_remove(F.split(turned, ""), ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """What spans of one kind look like.

    ``sign`` is a text that every match contains, so texts without it are not
    searched.  ``score`` rises by ``raised`` if one of ``context`` stands shortly
    before the span.
    """

    name: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirmed: Callable[[Column], Column] = lambda found: F.lit(True)
    sign: str = ""
    raised: float = 0.3


_LOCAL = "A-Za-z0-9._%+-"

#: Characters of an international account number, and the countries whose numbers have that many.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}

_ACCOUNTS = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items()
)

KINDS = (
    Kind("email", rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.7, ("mail", "contact", "write"), sign="@"),
    Kind(
        "ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", 0.5, ("ip", "host", "address", "server"),
        lambda found: F.forall(F.split(found, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})$")), ".",
    ),
    Kind(
        "card", r"[0-9](?:[\x20-]?[0-9])++", 0.6, ("card", "visa", "credit", "payment"),
        lambda found: _digit_count(found, 13, 19) & passes_luhn(found),
    ),
    Kind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, ("phone", "tel", "call", "mobile", "fax"),
        lambda found: _digit_count(found, 9, 15), "+",
    ),
    Kind(
        "iban", rf"(?<![A-Za-z0-9])(?:{_ACCOUNTS})(?![A-Za-z0-9])", 0.7, ("iban", "account", "bank"), passes_mod_97,
    ),
    Kind("secret", r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![A-Za-z0-9])", 0.3, ("token", "secret", "password", "key")),
    Kind("access_key", r"(?<![A-Za-z0-9])A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])", 0.7, ("key", "access", "secret"), sign="IA"),
)


def _spans(text: Column, kind: Kind) -> Column:
    def scored(span: Column) -> Column:
        before = F.lower(span["before"])
        near = F.lit(False)
        for word in kind.context:
            near |= before.contains(word)
        score = F.lit(kind.score) + F.when(near, kind.raised).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), score.alias("score"))

    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    found = F.transform(F.filter(matches(text, kind.pattern), lambda span: kind.confirmed(span["found"])), scored)
    return F.when(text.contains(kind.sign), found).otherwise(none) if kind.sign else found


def find_personal_data(
    docs: DataFrame, key: str = "doc_id", text: str = "text", kinds: tuple[Kind, ...] = KINDS, least_score: float = 0.5
) -> DataFrame:
    """``key`` and ``personal_data`` of every row of ``docs``.

    ``personal_data`` lists ``(kind, start, end, score)`` by kind, in the order of
    ``kinds``, then by start; positions are code points, the end exclusive.  Spans
    of one kind do not overlap, those of two kinds can.  A null or empty text has
    none.  Repeated rows and null keys are kept as they are.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    spans = F.concat(*[_spans(whole, kind) for kind in kinds])
    return docs.select(F.col(key), F.filter(spans, lambda span: span["score"] >= least_score).alias("personal_data"))
