"""Token counts against the library of the model."""

from __future__ import annotations

import os
import random

from sentencepiece import SentencePieceProcessor

from gridlens.llm import token_counts
from gridlens.llm.token_counts import Transducer, count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "   a  b ", "▁x▁ y", "日本語テキスト", "😀😀 á", "\x00\n\t", "<s> </s> <unk>", "aaaaab" * 999, "    " * 300,
       "ab9f" * 3000, "Ññé" * 700, "x" * 70000]


def random_texts(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    parts = ["the", "tion", "er", "s", "un", "é", "ß", "漢", "😀", "​", "1", "00", "_", "==", "\n", " ", "  ", " ", " ", "▁"]
    return ["".join(rnd.choices(parts, k=rnd.randint(0, 400))) for _ in range(n)]


def library(texts: list[str]) -> list[int]:
    return [len(ids) for ids in SentencePieceProcessor(model_file=MODEL).encode(texts, num_threads=1)]


def test_equals_library(spark):
    texts = ODD + random_texts(1, 300)
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, "", "y"), (-1, None, "y"), (5, "twice", None), (5, "twice", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    got = sorted(map(tuple, count_tokens(docs, MODEL).collect()))
    filled = [t or "" for _, t, _ in rows]
    assert got == sorted((i, len(t.encode()), n) for (i, _, _), t, n in zip(rows, filled, library(filled)))
    assert count_tokens(docs.limit(0), MODEL).collect() == []


def test_block_borders_and_a_full_table_change_nothing(monkeypatch):
    letters = random.Random(3)
    texts = ODD[:-1] + random_texts(2, 60) + ["".join(letters.choices("abcdefghijklmnop rstu", k=9000))]
    monkeypatch.setattr(token_counts, "CHUNK", 7)
    monkeypatch.setattr(token_counts, "BLOCK", 1000)
    transducer = Transducer(MODEL)
    cleared = []
    monkeypatch.setattr(transducer, "clear", lambda keep=0: cleared.append(1) or Transducer.clear(transducer, keep))
    monkeypatch.setattr(token_counts, "TABLE_BITS", 12)
    monkeypatch.setattr(token_counts, "_SHIFT", token_counts.np.uint64(52))
    transducer.clear()
    assert transducer.count(texts).tolist() == library(texts)
    assert len(cleared) > 1
