"""Rearranged texts against a plain version over characters, and the exact way back."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from streamforge.llm.fill_in_middle import CharacterIndex, fill_in_middle, restored_text
from streamforge.llm.queries import fill_in_middle_texts


def _expected(key, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _texts():
    """Made-up texts of one-byte to four-byte characters, with marks, line ends and a very long one."""
    pick = random.Random(3)
    pieces = ["word", "Über", "ß", "汉字", "😀", " ", "\n", "\r\n", "<", "S>", "<M", "é", "0", "\x00", "A"]
    texts = ["".join(pick.choice(pieces) for _ in range(pick.randint(0, 30))) for _ in range(300)]
    return texts + [None, "", "a", "é", "<P>", "x<S>y", "one two 😀" * 60_000]


def test_outputs_equal_a_plain_version_and_are_restored(spark):
    texts = _texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x"), (None, "no key", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = fill_in_middle(docs).withColumn("restored", restored_text()).collect()
    assert len(made) == len(rows)
    wanted = {key: _expected(key, text) for key, text, _ in rows}
    sources = {key: text or "" for key, text, _ in rows}
    for row in made:
        assert (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.output) == wanted[row.doc_id]
        assert row.restored == sources[row.doc_id]
    assert {row.form for row in made} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_character_index_converts_both_ways():
    text = "aé汉😀b" * 3 + "plain" * 10
    index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    places = np.array([len(text[:k].encode()) for k in range(len(text) + 1)])
    assert (index.characters(places) == np.arange(len(text) + 1)).all()
    assert (index.bytes(np.arange(len(text) + 1)) == places).all()


def test_job_columns(spark, tmp_path):
    texts = _texts()[:40]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = fill_in_middle_texts(spark, str(tmp_path)).orderBy("doc_id").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for key, (row, text) in enumerate(zip(rows, texts, strict=True)):
        n, form, prefix, middle, output = _expected(key, text)
        assert tuple(row) == (key, n, form, prefix, middle, digest(output), digest(text or ""))
    assert rows[0].__fields__ == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
