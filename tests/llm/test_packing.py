"""Packing: ids equal the tokenizers library, sequences are gapless, whole and few."""

from __future__ import annotations

import os
import random
import struct
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridlens.llm.packing import Vocabulary, pack_documents, plan

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
VOCABULARY = Vocabulary(RANKS)
LIBRARY = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from("aeinT's  \n\t.,019é漢  "), max_size=50))
def test_ids_equal_the_library(text):
    raw = VOCABULARY.encode(text)
    assert list(struct.unpack(f"<{len(raw) // 4}I", raw)) == LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=300))
def test_plan_places_every_length_once(lengths):
    count = np.bincount(lengths, minlength=65)
    places, used = plan(count, 64), defaultdict(int)
    for n in range(1, 65):
        rows = places[places[:, 0] == n]
        assert (np.diff(rows[:, 1]) > 0).all()
        assert rows[:1, 1].tolist() == [0][:len(rows)]
    for n, first, times, sequence, _ in places.tolist():
        used[sequence] += n * times
    assert all(u <= 64 for u in used.values())


def test_two_pieces_replace_the_smallest():
    count = np.zeros(11, np.int64)
    count[[6, 3, 2]] = 1, 1, 2
    first = [r for r in plan(count, 10).tolist() if r[3] == 0]
    assert sorted((n, times) for n, _, times, *_ in first) == [(2, 2), (6, 1)]


@pytest.mark.parametrize("capacity", [16, 128])
def test_sequences(spark, capacity):
    rnd = random.Random(1)
    texts = [None, "", "end"] + ["".join(rnd.choices(["the ", "of\n", "tion", " X9"], k=rnd.randint(1, 400))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(5)
    rows = pack_documents(docs, RANKS, capacity=capacity).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and r.length * 4 == len(r.ids)
        assert r.piece == 0 or r.length == capacity
        ids[r.doc_id] += struct.unpack(f"<{r.length}I", r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(texts):
        assert ids[i] == LIBRARY.encode(t or "", add_special_tokens=False).ids + [2]
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= capacity
    assert len(sequences) <= -(-sum(map(len, ids.values())) // capacity) * 1.02 + 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), RANKS).collect() == []
