"""Prepare a corpus for training: from raw documents to packed sequences.

STAGES lists the steps in order. Each takes (spark, docs, sf_dir), works on all documents that
the step before kept, and returns a DataFrame that is written as Parquet and read again as the
next step's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import language, ngram_join, packing, secret_scan, suffix_dedup
from gridlens.llm.tables import each_row_once, row_key, staged
from gridlens.sources.sinks import scratch_path


# Bytes of a repeated string: passages of over 50 words are longer than this.
PASSAGE = 240


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told from text, metadata and source together.

    Documents without text go; those without an id, or with another document's id, are judged by
    their own text. Equal rows share one fate. An empty table stays empty.
    """
    keyed = docs.withColumn("_row", row_key("doc_id", "text"))
    found = language.identify(keyed, "_row", F.col("text"), F.col("lang"), F.lit(None).cast("string"), F.col("source"))
    rejected = found.filter("not accepted").select(F.col("doc_id").alias("_row")).distinct()
    return keyed.join(rejected, "_row", "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one of each
    set of equal rows.

    Documents without words are in no group and stay. Ids may repeat; missing ones come last. An
    empty table stays empty.
    """
    keyed = each_row_once(docs, "doc_id", "text").withColumn("_row", row_key("doc_id", "text"))
    found = ngram_join.similar_documents(keyed, "_row").filter("n_shingles > 0").select(F.col("doc_id").alias("_row"), "component_id")
    members = staged(found.join(keyed.select("_row", "doc_id"), "_row"), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    copies = members.join(first, "component_id").filter("_row <> first._row").select("_row")
    return keyed.join(copies, "_row", "left_anti").select(docs.columns)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of ``PASSAGE`` bytes that stand in several places; drop documents of which
    nothing is left.

    Equal rows are one document, so they are no repeats of each other; one of them stays. Empty
    documents stay, with an empty text for a null one. An empty table stays empty.
    """
    cut = suffix_dedup.remove_repeated_bytes(each_row_once(docs, "doc_id", "text"), length=PASSAGE, carry=("lang", "source"),
                                             whole_characters=True, gram=PASSAGE // 5)
    text = F.col("kept").cast("string")
    return (cut.filter("n_bytes = 0 or octet_length(kept) > 0")
            .select("doc_id", text.alias("text"), "lang", "source", F.length(text).cast("long").alias("n_chars")))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts.

    Every row stays, with an empty text for a null one. An empty table stays empty.
    """
    found = secret_scan.find_secrets(docs, scratch_path(spark, "ledger"), carry=("lang", "source"))
    text = secret_scan.redact(F.col("text"), F.col("findings"))
    return found.select("doc_id", text.alias("text"), "lang", "source", F.length(text).cast("long").alias("n_chars"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 1024.

    One row per piece of a document, with its token ids (``ids``: little-endian 32-bit integers), its
    sequence and its place there. A document without text is one piece that holds the end token.
    Equal rows are packed as often as they occur. An empty table gives no sequences.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(docs, ranks)


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each_group),
    ("repeated strings", without_repeated_strings),
    ("secrets", without_secrets),
    ("sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
