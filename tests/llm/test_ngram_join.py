"""Similar documents against all pairs of a small corpus, compared by brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gridlens.llm import ngram_join
from gridlens.llm.ngram_join import similar_documents


def brute(docs: list[tuple[int, str | None]], percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in docs:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in range(len(pairs)):
        before = dict(label)
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
        if before == label:
            break
    return {i: (len(sets[i]), label[i]) for i in sets}


def corpus() -> list[tuple[int, str | None]]:
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choices("abcdefgh", k=rnd.randint(2, 5)))
    line = " ".join(word() for _ in range(12))
    out: list[str | None] = [None, "", " \n", "One", "one", "a b c", "A b c", "a b"]
    for _ in range(40):
        base = [word() for _ in range(rnd.randint(4, 160))]
        for _ in range(rnd.randint(1, 9)):
            copy = list(base)
            for _ in range(rnd.randint(0, max(1, len(base) // 30))):
                copy[rnd.randrange(len(copy))] = word()
            out.append(" ".join(copy) + (f"\n{line}" if rnd.random() < 0.7 else ""))
    return list(zip(rnd.sample(range(9999), len(out)), out))


@pytest.mark.parametrize("percent, part", [(80, 256), (80, 3), (60, 4)])
def test_equals_brute_force(spark, monkeypatch, percent, part):
    monkeypatch.setattr(ngram_join, "PART", part)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, key int").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, percent=percent).collect()}
    assert got == brute(rows, percent)


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(4, "a b c d e f"), (4, "a b c d e f"), (2, "A B C D E F"), (None, "x y")], "doc_id long, text string")
    assert similar_documents(docs.limit(0)).collect() == []
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in similar_documents(docs).collect())
    assert got == [(0, 1, None), (2, 2, 2), (4, 2, 2), (4, 2, 2)]


@pytest.mark.parametrize("size", [9, 63, 1000, 1024, 20_000])
def test_only_sets_that_could_link_send_their_ngrams(size):
    rnd = np.random.default_rng(size)
    base, other, longer = (rnd.integers(-2**62, 2**62, n) for n in (size, size, size * 9 // 8))
    part = np.concatenate([base, longer[:size // 4]])  # shares 80 % with base, the least that links
    sets = [base, other, longer, part]
    found = ngram_join.could_link(np.array([len(s) for s in sets]), [ngram_join.sketch(s) for s in sets], 80)
    assert found.tolist() == [True, False, False, True]
