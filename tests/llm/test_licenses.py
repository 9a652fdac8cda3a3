"""License phrases against a plain word search, and the rules on known statements."""

from __future__ import annotations

import random
import re

from streamforge.llm.licenses import PHRASES, Signature, find_licenses, signatures

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def _found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in find_licenses(docs).collect()}


def test_phrases_equal_a_word_search(spark):
    pick = random.Random(11)
    parts = ["CC", "by", "cc-by", "General", "public", "LICENSE", "all", "rights", "reserved", "K", "É", "x1", "gnu", "version", "3", "sa", "cc by cc by"]
    texts = [pick.choice([" ", ", ", "\n"]).join(pick.choice(parts) for _ in range(pick.randint(0, 30))) for _ in range(400)]
    texts += [None, "", "...", "cc\x01by", "all rights reserved " * 2000]
    found = _found(spark, texts)
    for i, text in enumerate(texts):
        words = WORD.findall(_lower(text))
        expected = sorted(
            (k, label) for phrase, label in PHRASES for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()
        )
        assert found[i].n_words == len(words)
        assert sorted((x.start, x.label) for x in found[i].licenses if x.phrase) == expected, text


def test_known_statements(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
        "Released under the MIT License.": {"mit"},
        "This work is licensed under the GNU General Public License, version 3.": {"gpl-3.0", "gpl"},
        "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
        "Creative Commons Attribution-ShareAlike 4.0 International": {"cc-by-sa"},
        "SPDX-License-Identifier: MIT": {"mit"},
        "// SPDX-License-Identifier: ISC */": {"isc"},
        "SPDX-License-Identifier: MPL-2.0": {"mpl-2.0"},
        "SPDX-License-Identifier: LGPL-2.1-or-later": {"lgpl-2.1"},
        "SPDX-License-Identifier: AGPL-3.0": {"agpl-3.0"},
        "SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC": {"mit", "apache-2.0", "isc"},
        "Licensed under the LGPL v2.1": {"lgpl-2.1"},
        "Licensed under MIT or later agreements": {"mit"},
        "MIT licensed": {"mit"},
        "the committee permits it": set(),
        "Students of MIT and ISC members": set(),
    }
    found = _found(spark, list(texts))
    for i, (text, labels) in enumerate(texts.items()):
        assert {x.label for x in found[i].licenses} == labels, text
    assert len(signatures()) > 200


def test_license_texts_without_a_name(spark):
    """Shortened license texts under made-up copyright lines."""
    bsd = """
     * Copyright (c) 2001 A. Nobody
     * Redistribution and use in source and binary forms, with or without
     * modification, are permitted provided that the following conditions are met:
     * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
     * following disclaimer in the documentation and/or other materials provided with the distribution.
    """
    texts = {
        bsd: {"bsd"},
        bsd + " * THIS SOFTWARE IS PROVIDED BY THE AUTHOR ``AS IS''": {"bsd", "bsd-2-clause"},
        bsd + " * 3. Neither the name of Nobody Inc. nor the names of its\n * contributors may be used to endorse or promote products derived from\n * this software": {"bsd", "bsd-3-clause"},
        "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files (the \"Software\")": {"mit"},
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": {"isc"},
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original software.": {"zlib"},
        "This is free and unencumbered software released into the public domain.": {"unlicense"},
        "Permission is hereby granted to enter; redistribution of seats is permitted": set(),
    }
    found = _found(spark, list(texts))
    for i, (text, labels) in enumerate(texts.items()):
        assert {x.label for x in found[i].licenses} == labels, text


def test_priority_decides_between_overlapping_rules(spark):
    """Made-up rules whose matches overlap in part, lie inside each other or are equal."""
    rule = lambda pattern, label, priority: Signature("b", pattern, label, priority, 1.0)
    cases = [
        ([rule("a b", "low", 1), rule("b c", "high", 2)], {"high"}),
        ([rule("a b", "high", 2), rule("b c", "low", 1)], {"high"}),
        ([rule("a b", "one", 1), rule("b c", "other", 1)], {"one", "other"}),
        ([rule("a b c", "long", 1), rule("b", "inside", 9)], {"long"}),
        ([rule("a b", "low", 1), rule("a b", "high", 2)], {"high"}),
        ([Signature("b", "a b", "phrase", 0, 1.0, True), rule("b c", "high", 2)], {"phrase", "high"}),
    ]
    docs = spark.createDataFrame([(1, "A b, c")], "doc_id long, text string")
    for rules, labels in cases:
        assert {x.label for x in find_licenses(docs, rules=rules).first().licenses} == labels


def test_extra_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "mit license", 1), (2, None, 2)], "doc_id long, text string, licenses int")
    assert sorted(len(r.licenses) for r in find_licenses(docs).collect()) == [0, 1]
    assert find_licenses(docs.limit(0)).count() == 0
