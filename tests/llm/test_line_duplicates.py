"""Repeated lines against all pairs of lines."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from streamforge.llm.line_duplicates import alike_pairs, band_keys, drop_repeated_lines, letter_counts, letters_apart, within


def _near(a, b):
    """Whether at most a tenth of the longer one's characters are edited; counts of characters rule out most pairs."""
    most = max(len(a), len(b)) // 10
    return (Counter(a) - Counter(b)).total() <= most and (Counter(b) - Counter(a)).total() <= most and _distance(a, b) <= most


def _distance(a, b):
    row = np.arange(len(b) + 1)
    for i, x in enumerate(a, 1):
        new = np.empty_like(row)
        new[0] = i
        for k, y in enumerate(b, 1):
            new[k] = min(row[k] + 1, new[k - 1] + 1, row[k - 1] + (x != y))
        row = new
    return row[-1]


def _expected(docs, least_chars):
    lines = []
    for doc, text in sorted((d, t) for d, t in docs if d is not None and t is not None):
        for i, line in enumerate(text.split("\n")):
            words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m.group().lower(), line))
            if words:
                lines.append((doc, i, " ".join(words)))
    group = list(range(len(lines)))
    for k, (_, _, words) in enumerate(lines):
        for j in range(k):
            if group[j] != group[k]:
                if words == lines[j][2] or min(len(words), len(lines[j][2])) >= least_chars and _near(words, lines[j][2]):
                    old, new = max(group[j], group[k]), min(group[j], group[k])
                    group = [new if g == old else g for g in group]
    dropped = {(doc, i) for k, (doc, i, _) in enumerate(lines) if group[k] != k}
    return {doc: text if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if (doc, i) not in dropped) for doc, text in docs}


def test_texts_equal_all_pairs(spark):
    """Made-up lines, repeated whole, in other case and signs, and with a changed word."""
    pick = random.Random(4)
    words = [f"word{i}" for i in range(500)]
    known = [[pick.choice(words) for _ in range(pick.randint(4, 40))] for _ in range(25)]
    docs = []
    for i in range(60):
        lines = []
        for _ in range(pick.randint(0, 5)):
            line = list(pick.choice(known)) if pick.random() < 0.6 else [pick.choice(words) for _ in range(pick.randint(1, 30))]
            if pick.random() < 0.4:
                line[pick.randrange(len(line))] += "s"
            lines.append(pick.choice([" ".join, ", ".join])(line) if pick.random() < 0.7 else " ".join(line).upper())
        docs.append((i, "\n".join(lines)))
    docs += [(100, None), (101, ""), (102, "\n\n"), (103, docs[3][1])]
    frame = spark.createDataFrame([(*r, 5) for r in docs] + [(None, docs[3][1], 5)], "doc_id long, text string, lines int")
    kept = drop_repeated_lines(frame)
    assert kept.columns == frame.columns
    got = {r.doc_id: r.text for r in kept.collect()}
    assert got.pop(None) == docs[3][1]
    assert got == _expected(docs, 20)
    assert drop_repeated_lines(frame.limit(0)).count() == 0


def test_edit_distance_with_a_limit():
    """Made-up words against the plain table of distances."""
    pick = random.Random(2)
    for _ in range(600):
        a = "".join(pick.choice("abß😀") for _ in range(pick.randint(0, 12)))
        b = list(a) if pick.random() < 0.7 else []
        for _ in range(pick.randint(0, 5)):
            b.insert(pick.randint(0, len(b)), pick.choice("abß"))
        b = "".join(b)
        for most in (0, 1, 3, 8):
            assert within(a, b, most) == (_distance(a, b) <= most), (a, b, most)


def test_letter_counts_rule_out_unlike_lines_only():
    """Made-up lines: edited ones differ by no more than their edits allow, most others by more."""
    pick = random.Random(3)
    letters = "eeettaoinsrhldu  éß中😀xyz"
    lines = ["".join(pick.choice(letters) for _ in range(pick.randint(20, 120))) for _ in range(400)]
    edited = []
    for line in lines:
        chars = list(line)
        for _ in range(len(line) // 10):
            place = pick.randrange(len(chars))
            chars[place : place + pick.randint(0, 1)] = pick.choice(letters) * pick.randint(0, 1)
        edited.append("".join(chars))
    sizes = np.array([len(line) for line in lines])
    counts = letter_counts(pa.array(lines))
    assert (letters_apart(counts, letter_counts(pa.array(edited))) <= 2 * (sizes // 10)).all()
    assert letters_apart(counts, counts).max() == 0
    assert (letters_apart(counts, np.roll(counts, 1)) > 2 * (sizes // 10)).mean() > 0.8


def test_unlike_lines_with_a_common_passage_are_no_pairs():
    """Made-up records of one key: only the lines with about the same letters may be near."""
    from streamforge.llm.line_duplicates import _SENT

    counts = letter_counts(pa.array(["the same passage " + rest for rest in ("aaaaaaaannnnnnnn", "aaaaaaaannnnnnnb", "oooooooossssssss")]))
    records = np.array([(7, k, 0, 33, x) for k, x in enumerate(counts)], _SENT)
    assert alike_pairs(records, 0.9).tolist() == [[0, 1]]


def test_every_line_of_a_key_meets_one_like_it():
    """Made-up records of one key: two groups of like signatures and one line alone."""
    from streamforge.llm.line_duplicates import _RECORD

    signatures = [0, 0, 0xFFFF_FFFF_FFFF_FFFF, 0, 0xFFFF_FFFF_FFFF_FFFF, 0x5555_5555_5555_5555]
    records = np.array([(7, k, x, 100) for k, x in enumerate(signatures)] + [(7, 1, 0, 100), (8, 0, 0, 100)], _RECORD)
    assert alike_pairs(records, 0.9).tolist() == [[0, 1], [0, 3], [1, 3], [2, 4]]


def test_lines_with_changed_words_share_a_key():
    """Made-up lines, each with a twentieth of its words replaced."""
    pick = random.Random(7)
    word = lambda: "".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(pick.randint(2, 9)))
    for size in (10, 20, 30, 50, 200):
        lines = [[word() for _ in range(size)] for _ in range(300)]
        changed = [list(line) for line in lines]
        for line in changed:
            for place in pick.sample(range(size), max(1, size // 20)):
                line[place] = word()
        before, after = (band_keys(pa.array([" ".join(line) for line in x]))[0] for x in (lines, changed))
        assert (before == after).any(axis=1).mean() > 0.95, size


def test_lines_with_typing_errors_share_a_key():
    """Made-up lines, each with a twentieth to a tenth of its characters replaced all over the line."""
    pick = random.Random(8)
    letter = lambda: pick.choice("abcdefghijklmnopqrstuvwxyz ")
    for size in (25, 40, 60, 80, 200, 600):
        for part, least in ((20, 0.97), (10, 0.9)):
            lines = [[letter() for _ in range(size)] for _ in range(300)]
            changed = [list(line) for line in lines]
            for line in changed:
                for place in pick.sample(range(size), size // part):
                    line[place] = letter()
            before, after = (band_keys(pa.array(["".join(line) for line in x]))[0] for x in (lines, changed))
            share = (before == after).any(axis=1).mean()
            assert share > least, (size, part)


def test_near_lines_are_linked_though_neither_is_near_the_first(spark):
    """Made-up lines with a common beginning: the first is unlike the others, and each of these is near the next one only."""
    pick = random.Random(9)
    letters = lambda size: "".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(size))
    start, rest = letters(100), letters(100)
    steps = [start + rest]
    for k in range(1, 7):
        steps.append(steps[-1][: 100 + 15 * (k - 1)] + letters(15) + steps[-1][100 + 15 * k :])
    docs = [(0, start + letters(100))] + [(i + 1, line) for i, line in enumerate(pick.sample(steps, len(steps)))]
    kept = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == _expected(docs, 20)


def test_short_lines_and_text_without_spaces(spark):
    """Made-up lines of few words: equal ones repeat, numbered ones do not."""
    docs = [(1, "Read more\nChapter 11\n本文由编辑部整理发布，转载请注明出处和作者姓名，谢谢合作。"), (2, "read more!\nChapter 12\n...\n本文由编辑部整理发布，转载请注明出处和作者姓名，谢谢支持。\n...")]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: docs[0][1], 2: "Chapter 12\n...\n..."}


def test_only_documents_without_words_left_go(spark):
    """Made-up poem of short lines under a shared notice, and a copy of the notice alone."""
    notice = "all texts on this site may be read aloud in schools and libraries"
    docs = [(1, notice), (2, f"{notice}\nthe sea\nis wide"), (3, f"{notice}\n---")]
    kept = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), keep_emptied=False)
    assert {r.doc_id: r.text for r in kept.collect()} == {1: notice, 2: "the sea\nis wide"}
