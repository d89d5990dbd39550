"""Ready-to-run corpus jobs over a folder of Parquet tables.

Each function takes a session and the folder, applies one operator to its whole table with
production settings, and returns digests of what the operator produced. Tokenizer files are
looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import (language, line_rules, near_vectors, ngram_join, packing, piece_encoding, ranked_search, secret_scan,
                          source_audit, suffix_dedup, suffix_trees, token_counts)
from gridlens.sources.sinks import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into training sequences of at most 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"), keep_ids=False)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of equal label that lie within a cosine of 0.98, and their groups."""
    return near_vectors.near_duplicates(_table(spark, folder, "embeddings"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text that they decode to, as digests."""
    model = _tokenizer("piece_bpe_32k.model")
    coded = piece_encoding.decode(piece_encoding.encode(_table(spark, folder, "documents"), model), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of documents, with boilerplate lines counted per source."""
    judged = line_rules.judge(_table(spark, folder, "documents"))
    return judged.select("doc_id", *line_rules.COUNTS, "base_failed", "kept", "n_removed_words")


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the strings of 400 bytes that also stand elsewhere in the corpus."""
    out = suffix_dedup.remove_repeated_bytes(_table(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, from a scan ledger that this run starts."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"), scratch_path(spark, "ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def spans(findings: Column | str) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    base = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(spans(base), 256).alias("base_sha256"),
                        spans("findings").alias("spans"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the runs of 20 words that already stand earlier in the corpus."""
    out = suffix_trees.remove_repeated_passages(_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their 5-word shingles."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page from its text, markup, address and host."""
    return language.identify_pages(_table(spark, folder, "pages")).withColumnRenamed("doc_id", "page_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words differ from other sources, and which words it overuses."""
    return source_audit.audit_sources(_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
