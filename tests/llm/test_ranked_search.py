"""Ranked search against a search that scores every document, and against its SQL form."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
from conftest import data_dir
from oracle import assert_same

import gridlens.llm
from gridlens.llm import ranked_search
from gridlens.llm.ranked_search import Best, search, search_lot

SQL = open(os.path.join(os.path.dirname(gridlens.llm.__file__), "ranked_documents.sql"), encoding="utf-8").read()
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute(docs, queries, top):
    found = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(found), sum(c.total() for _, c in found)
    held = Counter(t for _, c in found for t in c)
    asked: dict = {}
    for i, t in queries:
        asked.setdefault(i, set()).update(terms(t))
    out = []
    for item, wanted in asked.items():
        scores = []
        for i, c in found:
            m = 10 + 90 * c.total() * n_docs // n_terms
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                    for t in wanted if c[t])
            scores.append((-s, i))
        out += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:top], 1)]
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "TERMS_PER_PASS", 25)
    monkeypatch.setattr(ranked_search, "FIRST", 40)
    monkeypatch.setattr(ranked_search, "ROOM", 1000)
    rnd = random.Random(4)
    words = [f"{a}{b}" for a in "abcdEFé7" for b in "xyz漢0"]
    text = lambda k: " ".join(rnd.choices(words, range(1, len(words) + 1), k=rnd.randint(0, k)))
    docs = [(i, text(40)) for i in range(400)] + [(500 + i, "ax ay same") for i in range(15)] + [(600, None), (601, ""), (602, "!?"), (3, "ax")]
    queries = [(i, text(12)) for i in range(12)] + [(20, None), (21, "unknown"), (22, "same AX"), (22, "ay"), (23, "...")]
    d = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    q = spark.createDataFrame(queries, "item_id int, text string")
    assert sorted(map(tuple, search(d, q, top=7).collect())) == brute(docs, queries, 7)
    assert search(d.limit(0), q).collect() == []
    assert search(d, q.limit(0)).collect() == []


def test_blocks_below_the_bound_stay_closed():
    rnd = np.random.default_rng(5)
    scores = np.where(rnd.random((3000, 40)) < np.linspace(0.01, 0.6, 40), rnd.integers(1, 50, (3000, 40)) * np.linspace(40, 1, 40).round(), 0)
    holds = rnd.random((20, 40)) < 0.3
    best = Best(10, np.zeros(20, np.int64))
    opened = [search_lot(scores[low:low + 500], np.arange(low, low + 500), holds, best) for low in range(0, 3000, 500)]
    every = scores @ holds.T
    assert sorted(best.score[best.query == 3]) == sorted(every[:, 3])[-10:]
    assert opened[-1] < 0.7 * opened[0]


def test_whole_table_equals_sql(spark):
    folder = data_dir("odd")
    read = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    assert_same(search(read("documents"), read("benchmark")), SQL, folder)
