"""Piece ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import random

import sentencepiece

from streamforge.llm.pieces import encode_and_decode
from streamforge.llm.queries import piece_model_path


def test_ids_equal_the_library(spark):
    pick = random.Random(1)
    signs = "abcdeth ation.,\n\tééß日1-=(){}_/\"'<>▁\x00🙂"
    texts = ["".join(pick.choice(signs) for _ in range(pick.randint(0, 90))) for _ in range(2000)]
    texts += [None, "", " ", "  a", "a  ", "a" * 20_000, "the" * 5000, "ab" * 999, "▁▁a▁", "\r\n\r\n", "0123456789" * 300]
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model_path())
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "x", 0)], "doc_id long, text string, piece_ids int")
    got = {r.doc_id: r for r in encode_and_decode(docs, piece_model_path()).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "") + [library.eos_id()]
        assert got[i].piece_ids == ids and got[i].decoded == library.decode(ids), text
    assert got[None].decoded == "x"
    assert encode_and_decode(docs.limit(0), piece_model_path()).count() == 0
