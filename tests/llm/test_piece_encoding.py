"""Piece encoding against the sentencepiece library, and round trips."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gridlens.llm import piece_encoding
from gridlens.llm.piece_encoding import PieceModel

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
MODEL, LIBRARY = PieceModel(PATH), SentencePieceProcessor(model_file=PATH)


def ids(text: str) -> list[int]:
    raw = MODEL.encode(text)
    return [int.from_bytes(raw[i:i + 4], "little") for i in range(0, len(raw), 4)]


@settings(max_examples=600, deadline=None)
@given(st.text(st.sampled_from("aeinorstThé ▁\n\t.,0123—xü漢\u0000<>|"), max_size=60))
def test_equals_the_library(text):
    assert ids(text) == LIBRARY.encode(text)
    assert MODEL.decode(ids(text)) == LIBRARY.decode(LIBRARY.encode(text))


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=40))
def test_any_characters(text):
    assert ids(text) == LIBRARY.encode(text)


@pytest.mark.parametrize("text", ["", " ", "  a", "a" * 700, "<s> </s> <0x41> <unk>", "ha" * 300, "ing" * 90, "\n\n x"])
def test_odd_texts(text):
    assert ids(text) == LIBRARY.encode(text)


def test_runs_of_blanks():
    for n in range(80):
        for text in (" " * n, " " * n + "the", "x" + " " * n + "y"):
            assert ids(text) == LIBRARY.encode(text), (n, text)


def test_invented_words():
    rnd = random.Random(2)
    parts = ["th", "er", "ing", "tion", "ble", "eau", "ç", "ü", "sch", "a", "I", "N", "X!", "9", "lla"]
    text = " ".join("".join(rnd.choices(parts, k=rnd.randint(1, 12))) for _ in range(20_000))
    assert ids(text) == LIBRARY.encode(text)


def test_tables(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "Thé end\n", None), (3, "Thé end\n", None)],
                                 "doc_id long, text string, ids string")
    out = piece_encoding.decode(piece_encoding.encode(docs, PATH), PATH).collect()
    assert sorted((r.doc_id, list(r.ids), r.text) for r in out) == [
        (1, [], ""), (2, [], ""), *[(3, LIBRARY.encode("Thé end\n"), "Thé end\n")] * 2]
    assert piece_encoding.encode(docs.limit(0), PATH).collect() == []
