"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from gridlens.llm import near_vectors
from gridlens.llm.near_vectors import near_duplicates


def brute(rows, cosine):
    ok = [v is not None and label is not None and None not in v and bool(np.isfinite(v).all()) and bool(np.any(v)) for _, v, label in rows]
    links = {i: set() for i, *_ in rows}
    for a, (i, v, l) in enumerate(rows):
        for b, (j, w, m) in enumerate(rows):
            if a != b and ok[a] and ok[b] and l == m and len(v) == len(w) and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= cosine:
                links[i].add(j)
    group = {i: i for i in links}
    for _ in links:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), group[i], group[i] == i) for i in links}


@pytest.mark.parametrize("part, pivots, size", [(1024, 8, 4), (7, 60, 4), (16, 30, 12), (16, 1, 12)])
def test_equals_all_pairs(spark, monkeypatch, part, pivots, size):
    monkeypatch.setattr(near_vectors, "PART", part)
    rng, rows = np.random.default_rng(3), []
    centres = rng.normal(size=(12, size))
    for i in rng.permutation(260).tolist():
        v = centres[rng.integers(12)] * rng.uniform(0.5, 2) + rng.normal(size=size) * rng.choice([0, 0.05, 0.2, 1])
        rows.append((i, [float(np.float32(x)) for x in v], int(rng.integers(2))))
    rows += [(900, None, 1), (901, [0.0] * size, 1), (902, [float("nan")] * size, 1), (903, rows[0][1], None),
             (904, [None] * size, 0), (905, [float("inf")] * size, 0), (906, [1.0], 0), (907, [], 0)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, key int").repartition(3)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicates(vectors, pivots=pivots).collect()}
    assert got == brute(rows, 0.98)


def test_empty_and_repeated_rows(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0], 1)] * 2, "vec_id long, embedding array<float>, label int")
    assert near_duplicates(vectors.limit(0)).collect() == []
    assert [tuple(r) for r in near_duplicates(vectors).collect()] == [(1, 1, 1, True)] * 2
