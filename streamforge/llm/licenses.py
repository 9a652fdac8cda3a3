"""License statements in texts by ordered signature rules.

Rules are regular expressions over a text's normalised words.  Each rule has a
keyword, and only rules whose keyword occurs are tried.  A detection inside
another one is suppressed; of two that overlap in part, or have the same extent,
the one of the rule with the higher priority stays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamforge.llm.columns import let, split_words

#: Java class of what separates words once A-Z are lower case, and before.
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BREAKS_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Label, keyword and names of each license, as words of lower-case letters and digits.
LICENSES = """
apache-2.0    apache    apache (?:software )?license(?: version)? 2(?: 0)?|apache 2(?: 0)?(?: license)?|asl 2 0
apache-1.1    apache    apache (?:software )?license(?: version)? 1 1
apache        apache    apache (?:software )?licensed?
mit           mit       mit(?: x11| expat)? licen[cs]ed?
bsd-2-clause  bsd       (?:simplified|2 clause|two clause|freebsd) bsd license|bsd 2 clause(?: license)?
bsd-3-clause  bsd       (?:new|revised|modified|3 clause|three clause) bsd license|bsd 3 clause(?: license)?
bsd-4-clause  bsd       (?:original|old|4 clause|four clause) bsd license|bsd 4 clause(?: license)?
bsd           bsd       bsd (?:style )?licensed?
gpl-2.0       general   (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)? (?:2|v2)(?: 0)?
gpl-3.0       general   (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)? (?:3|v3)(?: 0)?
gpl-2.0       gpl       (?:gnu )?gpl(?: version| v)? ?2(?: 0)?(?: only| or later)?|gplv2
gpl-3.0       gpl       (?:gnu )?gpl(?: version| v)? ?3(?: 0)?(?: only| or later)?|gplv3
gpl           gpl       gnu gpl|gpl licensed
lgpl-2.1      lgpl      (?:gnu )?lgpl(?: version| v)? ?2 1(?: only| or later)?|lgplv2 1
lgpl-3.0      lgpl      (?:gnu )?lgpl(?: version| v)? ?3(?: 0)?(?: only| or later)?|lgplv3
lgpl          lgpl      (?:gnu )?lgpl
agpl-3.0      agpl      (?:gnu )?agpl(?: version| v)? ?3(?: 0)?(?: only| or later)?|agplv3
lgpl-2.1      lesser    (?:gnu )?lesser general public license(?: version| v)? 2 1
lgpl-3.0      lesser    (?:gnu )?lesser general public license(?: version| v)? 3(?: 0)?
lgpl          lesser    (?:gnu )?lesser general public license
lgpl          library   gnu library general public license(?: version 2(?: 0)?)?
agpl-3.0      affero    (?:gnu )?affero general public license(?: version| v)?(?: 3(?: 0)?)?
gfdl          documentation gnu free documentation license(?: version 1 [123])?
mpl-1.1       mozilla   mozilla public license(?: version| v)? 1 1
mpl-2.0       mozilla   mozilla public license(?: version| v)? 2(?: 0)?
mpl           mozilla   mozilla public license
epl-1.0       eclipse   eclipse public license(?: version| v)? 1(?: 0)?
epl-2.0       eclipse   eclipse public license(?: version| v)? 2(?: 0)?
cddl          distribution common development and distribution license(?: version 1 [01])?
cpl-1.0       public    common public license(?: version 1 0)?
eupl          european  european union public licence(?: version| v)?(?: 1 [12])?
isc           isc       isc license
zlib          zlib      zlib(?: libpng)? license
boost-1.0     boost     boost software license(?: version 1 0)?
artistic-2.0  artistic  artistic license(?: version)? 2(?: 0)?
artistic      artistic  (?:perl )?artistic license
python-2.0    python    python (?:software foundation )?license(?: version 2)?
php-3.01      php       php license(?: version 3 01)?
postgresql    postgres  postgresql license
openssl       openssl   openssl license
ofl-1.1       font      sil open font license(?: version 1 1)?
odbl          database  open data ?commons open database license|open database license
unlicense     unlicense unlicense
wtfpl         fuck      do what the fuck you want to public license
cc0-1.0       cc0       cc0(?: 1 0)?(?: universal)?|creative commons (?:zero|cc0)
cc-by-sa      creative  creative commons attribution share ?alike(?: [1234] [05])?(?: international| unported)?
cc-by-nc      creative  creative commons attribution non ?commercial(?: [1234] [05])?(?: international| unported)?
cc-by-nd      creative  creative commons attribution no ?deriv(?:ative)?s(?: [1234] [05])?(?: international| unported)?
cc-by         creative  creative commons attribution(?: [1234] [05])?(?: international| unported)?(?: license)?
cc-by-sa      cc        cc by sa(?: [1234] [05])?
cc-by-nc      cc        cc by nc(?: sa| nd)?(?: [1234] [05])?
cc-by-nd      cc        cc by nd(?: [1234] [05])?
public-domain domain    (?:in|into|to) the public domain
"""

#: Label, keyword and SPDX identifier of each license, as words.
IDENTIFIERS = """
0bsd          0bsd      0bsd
agpl-3.0      agpl      agpl 3 0(?: only| or later)?
apache-1.1    apache    apache 1 1
apache-2.0    apache    apache 2 0
artistic-2.0  artistic  artistic 2 0
boost-1.0     bsl       bsl 1 0
bsd-2-clause  bsd       bsd 2 clause
bsd-3-clause  bsd       bsd 3 clause
bsd-4-clause  bsd       bsd 4 clause
cc-by         cc        cc by [1-4] [05]
cc-by-nc      cc        cc by nc(?: sa| nd)? [1-4] [05]
cc-by-nd      cc        cc by nd [1-4] [05]
cc-by-sa      cc        cc by sa [1-4] [05]
cc0-1.0       cc0       cc0 1 0
cddl          cddl      cddl 1 [01]
cpl-1.0       cpl       cpl 1 0
epl-1.0       epl       epl 1 0
epl-2.0       epl       epl 2 0
eupl          eupl      eupl 1 [012]
gfdl          gfdl      gfdl 1 [123](?: only| or later)?
gpl-2.0       gpl       gpl 2 0(?: only| or later)?
gpl-3.0       gpl       gpl 3 0(?: only| or later)?
isc           isc       isc
lgpl          lgpl      lgpl 2 0(?: only| or later)?
lgpl-2.1      lgpl      lgpl 2 1(?: only| or later)?
lgpl-3.0      lgpl      lgpl 3 0(?: only| or later)?
mit           mit       mit
mpl-1.1       mpl       mpl 1 1
mpl-2.0       mpl       mpl 2 0
odbl          odbl      odbl 1 0
ofl-1.1       ofl       ofl 1 1
openssl       openssl   openssl
php-3.01      php       php 3 01
postgresql    postgres  postgresql
python-2.0    psf       psf 2 0
python-2.0    python    python 2 0
unlicense     unlicense unlicense
wtfpl         wtfpl     wtfpl
zlib          zlib      zlib
"""

#: How an identifier is stated: in its own tag, as a further one there, or after words that leave no doubt.
IDENTIFIER_FORMS = (
    ("spdx license identifier (?:{name})", 50, 1.0),
    ("(?:or|and) (?<=spdx license identifier [a-z0-9 ]{{5,60}})(?:{name})", 50, 1.0),
    ("licensed under (?:the )?(?:{name})", 40, 0.9),
)

#: How a license is stated by its name, with the rule's priority and how sure a match is.
FORMS = (
    ("(?:dual |re)?(?:licensed|released|distributed|published|available|redistributed) under (?:the terms of )?(?:the |an? )?(?:{name})", 40, 1.0),
    ("(?:under|subject to|governed by|covered by) (?:the )?(?:terms (?:and conditions )?(?:of|in) )?(?:the |an? )?(?:{name})", 30, 0.9),
    ("(?:see|copy of|accompanying) (?:the )?(?:{name})", 20, 0.7),
    ("(?:{name})", 10, 0.6),
)

#: Label, a keyword of one word, and a sentence of the license's own text, which need not name it.
TEXTS = """
bsd           redistribution redistribution and use in source and binary forms with or without modification are permitted
bsd-2-clause  reproduce      binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution this software is provided
bsd-3-clause  endorse        (?:neither the names? of (?:[^ ]+ ){1,20}?nor the names? of (?:[^ ]+ ){1,8}?may|the names? of (?:[^ ]+ ){1,20}?may not) be used to endorse or promote products derived from this software
bsd-4-clause  advertising    all advertising materials mentioning features or use of this software must display the following acknowledge?ment
mit           permission     permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
boost-1.0     permission     permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
isc           permission     permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
postgresql    permission     permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
zlib          misrepresented the origin of this software must not be misrepresented you must not claim that you wrote the original software
apache-2.0    perpetual      each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
gpl-2.0       freedom        the licenses for most software are designed to take away your freedom to share and change it
gpl-3.0       freedom        the licenses for most software and other practical works are designed to take away your freedom to share and change the works
unlicense     unencumbered   this is free and unencumbered software released into the public domain
"""

#: Phrases that are reported wherever their words stand, also inside another detection.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))


@dataclass(frozen=True)
class Signature:
    keyword: str
    pattern: str
    label: str
    priority: int
    score: float
    phrase: bool = False


def signatures() -> list[Signature]:
    """All rules: the fixed phrases, every license by name and identifier in every form, and sentences of license texts."""
    rules = [Signature(f" {words} ", words, label, 0, 0.5, True) for words, label in PHRASES]
    for line in LICENSES.strip().splitlines():
        label, keyword, name = line.split(None, 2)
        rules += [Signature(keyword, form.format(name=name), label, priority, score) for form, priority, score in FORMS]
    for line in IDENTIFIERS.strip().splitlines():
        label, keyword, name = line.split(None, 2)
        rules += [Signature(keyword, form.format(name=name), label, priority, score) for form, priority, score in IDENTIFIER_FORMS]
    for line in TEXTS.strip().splitlines():
        label, keyword, sentence = line.split(None, 2)
        rules.append(Signature(keyword, sentence, label, 45, 1.0))
    return rules


_DETECTIONS = "array<struct<start:bigint,end:bigint,priority:int,label:string,score:double,phrase:boolean>>"


def _found_by(rule: Column, words: Column) -> Column:
    """Where ``rule`` matches in a text of single-spaced words, by word numbers."""
    marked = F.regexp_replace(words, F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )")), F.lit("\x01$0\x02"))

    def places(parts: Column) -> Column:
        numbered = F.transform(parts, lambda word, i: F.struct(word.alias("word"), i.cast("long").alias("i")))
        starts = F.filter(numbered, lambda x: x["word"].startswith("\x01"))
        ends = F.filter(numbered, lambda x: x["word"].endswith("\x02"))
        return F.transform(
            F.arrays_zip(starts.alias("first"), ends.alias("last")),
            lambda x: F.struct(
                x["first"]["i"].alias("start"), (x["last"]["i"] + 1).alias("end"), rule["priority"].alias("priority"),
                rule["label"].alias("label"), rule["score"].alias("score"), rule["phrase"].alias("phrase"),
            ),
        )

    found = let(F.split(F.trim(marked), " "), places).cast(_DETECTIONS)
    return F.when(marked.contains("\x01"), found).otherwise(F.array().cast(_DETECTIONS))


def _unsuppressed(found: Column) -> Column:
    """Without detections inside another one, or less important than one they overlap; phrases always stay.

    The last detection kept so far is the one that ends at ``reach``.
    """

    def order(a: Column, b: Column) -> Column:
        less, more = F.lit(-1), F.lit(1)
        return (
            F.when(a["start"] < b["start"], less).when(a["start"] > b["start"], more)
            .when(a["end"] > b["end"], less).when(a["end"] < b["end"], more)
            .when(a["priority"] > b["priority"], less).when(a["priority"] < b["priority"], more).otherwise(0)
        )

    def step(state: Column, x: Column) -> Column:
        overlaps = x["start"] < state["reach"]
        beyond = (x["end"] > state["reach"]) & (~overlaps | (x["priority"] >= state["priority"]))
        replaces = ~x["phrase"] & beyond & overlaps & (x["priority"] > state["priority"])
        before = F.when(replaces, F.filter(state["kept"], lambda y: y["phrase"] | (y["end"] != state["reach"]))).otherwise(state["kept"])
        counts = ~x["phrase"] & beyond
        return F.struct(
            F.when(counts, x["end"]).otherwise(state["reach"]).alias("reach"),
            F.when(counts, x["priority"]).otherwise(state["priority"]).alias("priority"),
            F.when(x["phrase"] | beyond, F.array_append(before, x)).otherwise(before).cast(_DETECTIONS).alias("kept"),
        )

    start = F.struct(F.lit(0).cast("long").alias("reach"), F.lit(0).alias("priority"), F.array().cast(_DETECTIONS).alias("kept"))
    return F.aggregate(F.array_sort(found, order), start, step, lambda state: state["kept"])


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: list[Signature] | None = None) -> DataFrame:
    """``key``, ``n_words`` and ``licenses`` of every row of ``docs``.

    ``licenses`` lists ``(start, end, priority, label, score, phrase)`` by start, in
    words counted from 0, the end exclusive.  Words are runs of letters and digits;
    every character beyond ASCII counts as a letter.  A null or empty text has no
    words.  Repeated rows and null keys are kept as they are.
    """
    rules = signatures() if rules is None else rules
    table = F.array(*[
        F.struct(
            F.lit(r.keyword).alias("keyword"), F.lit(r.pattern).alias("pattern"), F.lit(r.label).alias("label"),
            F.lit(r.priority).alias("priority"), F.lit(r.score).alias("score"), F.lit(r.phrase).alias("phrase"),
        )
        for r in rules
    ])
    whole = F.coalesce(F.col(text), F.lit(""))
    # a text with the first word of no rule's keyword is not normalised
    lowered, signs = F.lower(whole), F.lit(False)
    for sign in sorted({rule.keyword.split()[0] for rule in rules}):
        signs |= lowered.contains(sign)
    words = F.regexp_replace(F.translate(whole, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), _BREAKS, " ")
    words = F.concat(F.lit(" "), F.trim(words), F.lit(" "))

    def scanned(line: Column) -> Column:
        tried = F.filter(table, lambda rule: line.contains(rule["keyword"]))
        return _unsuppressed(F.flatten(F.transform(tried, lambda rule: _found_by(rule, line))))

    found = F.when(signs, let(words, scanned)).otherwise(F.array().cast(_DETECTIONS))
    return docs.select(F.col(key), F.size(split_words(whole, _BREAKS_ANY_CASE)).cast("long").alias("n_words"), found.alias("licenses"))
