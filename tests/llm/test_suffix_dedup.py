"""Removal of repeated byte strings against a brute-force count of every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridlens.llm.suffix_dedup import as_text, remove_repeated_bytes


def brute(texts: list[str | None], length: int) -> list[tuple[int, int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def corpus() -> list[str | None]:
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeé ") for _ in range(rnd.randint(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(25) for _ in range(4)]
    out: list[str | None] = [None, "", "a", "ab" * 400, "x" * 333, "ab" * 30]
    for _ in range(60):
        parts = [text(rnd.randint(0, 30))]
        for _ in range(rnd.randint(0, 3)):
            s = rnd.choice(shared)
            a = rnd.randint(0, len(s) // 2)
            parts += [s[a:a + rnd.randint(20, len(s))], text(rnd.randint(0, 8))]
        out.append("".join(parts))
    return out + out[10:14]


@pytest.mark.parametrize("length, crowded", [(64, 20_000), (64, 1), (16, 20_000), (40, 3)])
def test_equals_brute_force(spark, length, crowded):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, span string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in remove_repeated_bytes(docs.repartition(3), length=length, crowded=crowded).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, length)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(docs).collect() == []


def test_repeated_rows_are_repeats(spark):
    docs = spark.createDataFrame([(1, "abcdefgh" * 8)] * 2 + [(None, "short")], "doc_id long, text string")
    rows = remove_repeated_bytes(docs, length=64).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 64), (1, 64)]


def test_cut_characters_are_dropped(spark):
    rows = spark.createDataFrame([(b"a\xc3",), ("é漢".encode()[1:],), (b"",)], "kept binary")
    assert [r[0] for r in rows.select(as_text(F.col("kept"))).collect()] == ["a", "漢", ""]
