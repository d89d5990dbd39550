"""Source divergence against its SQL form, on small rows with ties, nulls and sources without words."""

from __future__ import annotations

import os
import random

import pytest
from conftest import data_dir
from oracle import assert_same

import gridlens.llm
from gridlens.llm import source_audit
from gridlens.llm.source_audit import audit_sources

SQL = open(os.path.join(os.path.dirname(gridlens.llm.__file__), "source_divergence.sql"), encoding="utf-8").read()


def stored(spark, tmp_path, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, value string")
    docs.coalesce(1).write.parquet(str(tmp_path / "t"))
    part = next((tmp_path / "t").glob("*.parquet"))
    part.rename(tmp_path / "documents.parquet")
    return spark.read.parquet(str(tmp_path / "documents.parquet"))


@pytest.mark.parametrize("tile, part", [(512, 20_000), (2, 5)])
def test_equals_sql(spark, tmp_path, monkeypatch, tile, part):
    monkeypatch.setattr(source_audit, "TILE", tile)
    monkeypatch.setattr(source_audit, "SLICE", part)
    rnd = random.Random(3)
    words = ["the", "The", "of", "été", "漢字", "x1y", "a-b", "", "\n", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(i, " ".join(rnd.choices(words, k=rnd.randint(0, 30))), rnd.choice(["en", "en", "fr", None]),
             rnd.choice(["a", "b", "c", "é", None, "hot", "hot", "hot"]), "x") for i in range(300)]
    rows += [(900, None, "en", "silent", None), (901, "12 34", "en", "digits", None), (902, "rare words", "de", "one", None),
             (903, "rare words", "de", "two", None), (904, "", "xx", "alone", None), rows[0], rows[0]]
    docs = stored(spark, tmp_path, rows)
    assert_same(audit_sources(docs), SQL, str(tmp_path))


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_whole_table_equals_sql(spark):
    folder = data_dir("odd")
    assert_same(audit_sources(spark.read.parquet(os.path.join(folder, "documents.parquet"))), SQL, folder)
