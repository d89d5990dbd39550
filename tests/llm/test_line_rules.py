"""Quality counts and line frequencies against a plain Python version."""

from __future__ import annotations

import random
import re
from collections import Counter

from gridlens.llm.line_rules import judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(docs, most: int) -> dict:
    normal = lambda line: tuple(w.encode().lower() for w in WORD.findall(line))
    different = {(t or "", h) for _, t, h in docs}
    per_host = Counter((h, line) for t, h in different for line in {normal(x) for x in t.split("\n")})
    size = Counter(h for _, h in different)
    out = {}
    for i, t, h in docs:
        t = t or ""
        words, lines = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)]
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        many, repeated = Counter(runs), set()
        for k, r in enumerate(runs):
            if many[r] > 1:
                repeated |= {k, k + 1, k + 2}
        gone = [k for k, x in enumerate(lines) if per_host[h, normal(x)] > max(most, 0.05 * size[h])]
        lost = sum(len(WORD.findall(lines[k])) for k in gone)
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        out[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)),
                  len(repeated), failed, gone, lost, not failed and len(words) - lost >= 0.3 * len(words))
    return out


def test_equals_brute_force(spark):
    rnd = random.Random(6)
    line = lambda: rnd.choice([" ", ""]).join(rnd.choices(["the ", "été ", "a#", "X$ ", "漢 ", "\t", "of ", " "], k=rnd.randint(0, 14)))
    shared = [line() for _ in range(8)]
    texts = [None, "", "\n\n", "one", *("\n".join(rnd.choice([rnd.choice(shared), line()]) for _ in range(rnd.randint(1, 25)))
                                        for _ in range(150))]
    rows = [(i, t, rnd.choice(["h1", "h1", "h2", None])) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, lines int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in judge(docs, most_documents=10).collect()}
    assert got == brute(rows, 10)
    assert any(r[-1] for r in got.values()) and any(r[-2] for r in got.values())


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_copies_and_large_hosts_keep_their_lines(spark):
    """A text with many copies, and a line in few of a host's texts, are no boilerplate; a line in most texts is."""
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    copies = [(i, own("c"), "copies") for i in range(30)]
    large = [(100 + i, own(i) + ("\nseldom seen" if i < 15 else "\nall rights reserved"), "large") for i in range(400)]
    docs = spark.createDataFrame(copies + large, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in judge(docs, most_documents=10).collect()}
    assert all(r.kept for r in got.values())
    assert {i for i, r in got.items() if r.removed_lines} == set(range(115, 500))
    assert all(r.removed_lines in ([], [1]) for r in got.values())
