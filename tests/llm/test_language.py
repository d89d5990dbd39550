"""Language identification: held-out accuracy, and what each kind of evidence adds."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from gridlens.llm.language import identify, identify_pages

SYLLABLES = {"en": ["the", "ing", "tion", "wh", "ou", "sh"], "de": ["sch", "ung", "ein", "ü", "keit", "pf"],
             "fr": ["eau", "ç", "é", "que", "oi", "aux"]}


def words(rnd: random.Random, language: str, n: int) -> str:
    return " ".join("".join(rnd.choices(SYLLABLES[language], k=rnd.randint(1, 3))) for _ in range(n))


def pages(spark):
    rnd, rows = random.Random(9), []
    for i in range(600):
        truth = rnd.choice(list(SYLLABLES))
        declared = truth if rnd.random() < 0.9 else rnd.choice(list(SYLLABLES))
        rows.append((i, f"https://www.{truth}{rnd.randint(0, 3)}.example.org/{i}",
                     f'<!DOCTYPE html><HTML class="x" lang="{declared}-XX"><script>the the the</script><p>{words(rnd, truth, rnd.randint(2, 60))}</p>', truth))
    return spark.createDataFrame(rows, "page_id long, url string, html string, truth string")


def test_accuracy_with_noisy_declarations(spark):
    docs = pages(spark)
    found = identify_pages(docs).join(docs, F.col("doc_id") == F.col("page_id"))
    right = found.agg(F.avg((F.col("language") == F.col("truth")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert right[0] > 0.98 and right[1] > 0.98


def test_host_decides_without_text(spark):
    more = spark.createDataFrame([(1000, "http://www.de1.example.org/x", None, "de")], "page_id long, url string, html string, truth string")
    row = identify_pages(pages(spark).unionByName(more)).filter("doc_id = 1000").first()
    assert row.language == "de" and not row.accepted


def test_nulls_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "the end", None, None), (2, "the end", None, None)],
                                 "doc_id long, text string, lang string, source string")
    judge = lambda d: identify(d, "doc_id", F.col("text"), F.col("lang"), F.lit(None).cast("string"), F.col("source"))
    assert [r.accepted for r in judge(docs).collect()] == [False] * 3
    assert judge(docs.limit(0)).collect() == []


def test_every_declared_language_counts(spark):
    """Three hundred made-up languages, each with its own syllables and the last ones with the least text."""
    letters = "abcdefghijklmnopqrst"
    rows = [(i, " ".join([f"{letters[i % 20]}{letters[i // 20]}z"] * (330 - i)), f"x{i:03}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    nothing = F.lit(None).cast("string")
    found = identify(docs, "doc_id", F.col("text"), F.col("lang"), nothing, nothing).collect()
    assert {r.doc_id: r.text_language for r in found} == {i: lang for i, _, lang in rows}
    assert all(r.language == r.declared for r in found)
