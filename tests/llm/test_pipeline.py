"""The pipeline on a few invented documents: each stage's decision shows in the next one's input."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rnd = random.Random(3)
    words = lambda n: " ".join("".join(rnd.choices(["th", "ing", "er", "é"], k=3)) for _ in range(n))
    text, passage = words(300), words(120)
    docs = [(1, text), (2, text + " end"), (3, words(80) + passage), (4, words(70) + passage), (5, None), (6, "12 34"),
            (7, words(90) + " password=made-up-for-this-test")]
    frame = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in docs],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, frame, str(tmp_path))
        assert out.schema.names == frame.schema.names
        seen[name] = {r.doc_id: r.text for r in out.collect()}
        frame = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in seen[name].items()], frame.schema)
    assert set(seen["language"]) == {1, 2, 3, 4, 7}
    assert set(seen["near-duplicates"]) == {1, 3, 4, 7}
    assert all(len(seen["repeated strings"][i]) < len(dict(docs)[i]) - 600 for i in (3, 4))
    assert seen["secrets"][7].endswith(" [secret]")
    packed = corpus_pipeline.STAGES[-1][1](spark, frame, "").collect()
    assert {r.doc_id for r in packed} == {1, 3, 4, 7}
    assert all(len(r.ids) == 4 * r.length for r in packed)


def test_stages_on_repeated_rows_missing_ids_and_empty_tables(spark, tmp_path):
    rnd = random.Random(5)
    words = lambda n: " ".join("".join(rnd.choices(["th", "ing", "er", "é"], k=3)) for _ in range(n))
    a, b, c, d = (words(200) for _ in range(4))
    rows = [(1, a), (1, a), (2, b), (2, c), (None, d), (None, d), (None, b + " end"), (3, None), (3, None)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    expected = {
        "language": [(1, a), (1, a), (2, b), (2, c), (None, d), (None, d), (None, b + " end")],
        "near-duplicates": [(1, a), (2, c), (None, d), (3, None)],
        "repeated strings": [(1, a), (2, c), (None, d), (3, "")],
        "secrets": [(i, t or "") for i, t in rows],
    }
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
        found = [(r.doc_id, r.text) for r in stage(spark, docs, str(tmp_path)).collect()] if name in expected else None
        if name == "near-duplicates":
            shared = [x for x in found if x[1] and x[1].startswith(b)]
            assert len(shared) == 1
            found.remove(shared[0])
        if name == "repeated strings":
            found = [x for x in found if x[1] != " end"]
        if found is not None:
            assert sorted(found, key=str) == sorted(expected[name], key=str), name
    assert len(corpus_pipeline.training_sequences(spark, docs, "").collect()) == len(rows)


def test_passages_of_fifty_words_are_cut(spark, tmp_path):
    rnd = random.Random(6)
    words = lambda n: " ".join("".join(rnd.choices(["th", "ing", "er", "on"], k=rnd.randint(1, 4))) for _ in range(n))
    passage = words(52)
    docs = spark.createDataFrame([(i, f"{words(90)} {passage} {words(90)}", "en", "a", 0) for i in range(5)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    out = corpus_pipeline.without_repeated_strings(spark, docs, str(tmp_path)).collect()
    assert len(out) == 5 and not any(passage[5:-5] in r.text for r in out)


def test_cuts_drop_only_characters_they_touch(spark, tmp_path):
    """Invented texts: the repeated bytes begin and end inside characters; U+FFFD stands in the input itself."""
    passage = "".join(random.Random(4).choices("abcdefgh ", k=600))
    docs = [(1, f"one \ufffd é{passage}é end", "one \ufffd  end"), (2, f"two ©{passage}è stop", "two  stop"), (3, "clean \ufffd text", "clean \ufffd text")]
    frame = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t, _ in docs],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    out = corpus_pipeline.without_repeated_strings(spark, frame, str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in out} == {i: kept for i, _, kept in docs}
