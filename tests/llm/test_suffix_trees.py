"""Removal of earlier passages against a brute-force scan of every run of words."""

from __future__ import annotations

import random

import pytest

from gridlens.llm.suffix_trees import remove_repeated_passages


def brute(docs: list[tuple[int, str | None]], length: int) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for i, text in sorted(docs):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - length + 1):
            run = tuple(words[k:k + length])
            if run in seen:
                gone[k:k + length] = [True] * length
            seen.add(run)
        out[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return out


def corpus() -> list[tuple[int, str | None]]:
    rnd = random.Random(8)
    text = lambda n: " ".join(rnd.choice(["the", "of", "und", "été", "x y", "a.", "b", "c", "d", "e"]) for _ in range(n))
    shared = [text(60) for _ in range(4)]
    out = [None, "", " \t\n", "ho " * 90, "a b " * 30]
    for _ in range(60):
        parts = [text(rnd.randint(0, 30))]
        for _ in range(rnd.randint(0, 3)):
            s = rnd.choice(shared).split()
            a = rnd.randint(0, 30)
            parts += [rnd.choice([" ", "\n", "\t "]).join(s[a:a + rnd.randint(10, 60)]), text(rnd.randint(0, 9))]
        out.append(" ".join(parts))
    out += out[8:12]
    ids = rnd.sample(range(1000), len(out))
    return list(zip(ids, out))


@pytest.mark.parametrize("length, crowded", [(20, 20_000), (20, 1), (7, 20_000), (7, 2)])
def test_equals_brute_force(spark, length, crowded):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(3)
    got = remove_repeated_passages(docs, length=length, crowded=crowded).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == brute(rows, length)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d")] * 2 + [(2, "a b c d"), (None, "c d")], "doc_id long, text string")
    assert remove_repeated_passages(docs.limit(0)).collect() == []
    rows = remove_repeated_passages(docs, length=2).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 2), (1, 2), (2, 4)]


def test_copies_at_any_place_in_a_batch(spark):
    """Neighbours with equal texts, in batches that end by size and so after other rows in each read."""
    rnd = random.Random(5)
    rows = [(i, " ".join(str(rnd.randrange(10**6)) for _ in range(30))) for i in range(0, 2000, 2)]
    rows = sorted(rows + [(i + 1, text) for i, text in rows])
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(name, 12_000)
    try:
        docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).sortWithinPartitions("doc_id")
        got = remove_repeated_passages(docs).collect()
    finally:
        spark.conf.unset(name)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == brute(rows, 20)
