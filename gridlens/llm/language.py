"""Identify the language of documents by fusing several kinds of evidence.

Bayesian evidence fusion. The posterior of each language adds up, in logarithms:

- the *text*: likelihood of its character trigrams;
- the *declared* language (markup or metadata) and the *address suffix*: how often texts of
  each language carry that value, counted over the corpus;
- the *host*: the share of each language among the host's documents, smoothed towards the
  share among all documents with its suffix, and that towards the whole corpus.

Trigram counts are gathered from all documents under their declared language; the others are
grouped aggregates over the language that the text alone suggests. Only tables of trigram
buckets and languages reach the driver, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.tables import bodies, body, in_blocks, staged, use_small_batches

BUCKETS = 1 << 15


def _trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each trigram that holds a letter, and the ends of the texts among them.

    A trigram is three neighbouring bytes; A-Z count as lower case, and characters beyond
    ASCII as letters.
    """
    data = np.frombuffer(b"  ".join(texts).lower() + b"   ", np.uint8).astype(np.uint32)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    code = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(17)
    held = np.flatnonzero(letter[:-2] | letter[1:-1] | letter[2:])
    return code[held], np.searchsorted(held, np.cumsum([len(t) + 2 for t in texts]) - 1)


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of a partition by declared language."""
    for batch in batches:
        names = batch.column("declared").dictionary_encode()
        label, texts = names.indices.to_numpy(), bodies(batch)
        count = np.zeros((len(names.dictionary), BUCKETS), np.int64)
        for low, high in in_blocks(texts):
            code, ends = _trigrams(texts[low:high])
            owner = np.repeat(label[low:high], np.diff(ends, prepend=0))
            count += np.bincount(owner * BUCKETS + code[:len(owner)], minlength=count.size).reshape(count.shape)
        language, bucket = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(language)), pa.array(bucket, pa.int32()),
                                          pa.array(count[language, bucket])], names=["declared", "bucket", "n"])


def score_texts(buckets: list[np.ndarray], counts: list[np.ndarray]):
    """Log-likelihood of each text under each language; 0 for all if it has no letters.

    Languages come as the buckets they hold and their counts, so a rare one takes little memory;
    every other bucket counts as half a trigram.
    """
    def weights(held: np.ndarray, n: np.ndarray) -> np.ndarray:
        count = np.full(BUCKETS, 0.5)
        count[held] += n
        return np.log(count / count.sum()).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, scores = bodies(batch), [np.zeros((0, len(buckets)))]
            for low, high in in_blocks(texts):
                code, ends = _trigrams(texts[low:high])
                edges = np.concatenate([[0], ends])
                sums = [np.concatenate([[0], np.cumsum(weights(*x)[code], dtype=np.float64)])[edges] for x in zip(buckets, counts)]
                scores.append(np.diff(np.array(sums), axis=1).T)
            flat = np.concatenate(scores)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * len(buckets), pa.int32()), pa.array(flat.ravel()))
            columns = [batch.column(c) for c in batch.schema.names if c != "body"]
            yield pa.RecordBatch.from_arrays([*columns, lists], names=[c for c in batch.schema.names if c != "body"] + ["text_score"])
    return run


def _best(scores: Column) -> Column:
    """Place of the greatest score, from 1; the first of equals."""
    return F.array_position(scores, F.array_max(scores)).cast("int")


def _documents(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Documents per language for each value of ``keys``, as an array over the languages, and in all."""
    held = F.map_from_entries(F.collect_list(F.struct("guess", "count")))
    return (found.groupBy(*keys, "guess").count().groupBy(*keys).agg(held.alias("held"), F.sum("count").alias("total"))
            .select(*keys, F.transform(F.sequence(F.lit(1), F.lit(n)), lambda k: F.coalesce(F.col("held")[k], F.lit(0))).alias("n"), "total"))


def identify(docs: DataFrame, id_col: str, text: Column, declared: Column, suffix: Column, host: Column,
             least_confidence: float = 0.6, temper: float = 0.1, smoothing: float = 20.0) -> DataFrame:
    """Language of every row: doc_id, language, confidence, text_language, declared, accepted.

    ``temper`` scales the text's likelihood, since neighbouring trigrams are not independent;
    ``smoothing`` is the weight, in documents, of the wider group's shares. A row is accepted if
    its text has letters and its best language has ``least_confidence`` of the posterior. Null
    evidence of any kind is a value of its own, and a null text is empty. Without any declared
    language in the table no language is known and no row is accepted. Rows are judged one by
    one, so repeated rows get equal results; only the given columns are read.
    """
    use_small_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    known = F.lower(F.trim(declared))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.when(known != "", known).alias("declared"), suffix.alias("suffix"),
                        host.alias("host"), text.alias("body")).withColumn("body", body("body"))
    counted = staged(texts.filter("declared is not null").select("declared", "body")
                     .mapInArrow(count_trigrams, "declared string, bucket int, n long")
                     .groupBy("declared", "bucket").agg(F.sum("n").alias("n")), "trigrams")
    table = (counted.groupBy("declared").agg(F.collect_list("bucket").alias("bucket"), F.collect_list("n").alias("n"))
             .orderBy("declared").toArrow())
    languages = table.column("declared").to_pylist()
    if not languages:
        return texts.select("doc_id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"),
                            F.lit(None).cast("string").alias("text_language"), "declared", F.lit(False).alias("accepted"))
    buckets, counts = ([x.values.to_numpy().astype(t) for x in table.column(c)] for c, t in (("bucket", np.uint16), ("n", np.float64)))

    scored = staged(texts.mapInArrow(score_texts(buckets, counts), f"doc_id {kind}, declared string, suffix string, host string, "
                                     "text_score array<double>").withColumn("guess", _best(F.col("text_score"))), "scored")
    n = len(languages)
    lettered = scored.filter(F.array_min("text_score") < 0)
    guessed = dict(lettered.groupBy("guess").count().collect())
    n_all = [guessed.get(k + 1, 0) for k in range(n)]
    by_suffix = _documents(lettered, ["suffix"], n).toDF("suffix_", "n_suffix", "suffix_total")
    by_declared = _documents(lettered, ["declared"], n).toDF("declared_", "n_declared", "declared_total")
    by_host = _documents(lettered, ["suffix", "host"], n).toDF("suffix__", "host_", "n_host", "host_total")
    joined = (scored.join(by_suffix, F.col("suffix").eqNullSafe(F.col("suffix_")), "left")
              .join(by_declared, F.col("declared").eqNullSafe(F.col("declared_")), "left")
              .join(by_host, F.col("suffix").eqNullSafe(F.col("suffix__")) & F.col("host").eqNullSafe(F.col("host_")), "left"))

    def smoothed(group: str, wider: Column) -> Column:
        """Shares among a group's documents; those of the wider group if it has none."""
        return F.zip_with(F.coalesce(f"n_{group}", none), wider, lambda c, share: (c + smoothing * share) / (
            F.coalesce(f"{group}_total", F.lit(0)) + smoothing))

    none = F.array_repeat(F.lit(0).cast("long"), n)
    share = smoothed("host", smoothed("suffix", F.lit([(k + 1) / (sum(n_all) + n) for k in n_all])))
    said = F.zip_with(F.coalesce("n_declared", none), F.lit([k + n for k in n_all]), lambda c, k: (c + 1) / k)
    evidence = F.zip_with(F.col("text_score"), share, lambda t, s: temper * t + F.log(s))
    fused = joined.withColumn("score", F.zip_with(evidence, said, lambda e, s: e + F.log(s)))
    # The one-element array holds the greatest score, so that it is found once and not for each language.
    sure = F.transform(F.array(F.array_max("score")), lambda top: 1 / F.aggregate(
        "score", F.lit(0.0), lambda a, s: a + F.exp(s - top)))[0]
    names = F.lit(languages)
    return fused.select("doc_id", names[_best(F.col("score")) - 1].alias("language"), sure.alias("confidence"),
                        names[F.col("guess") - 1].alias("text_language"), "declared", (F.array_min("text_score") < 0).alias("lettered")
                        ).select("doc_id", "language", "confidence", "text_language", "declared",
                                 (F.col("lettered") & (F.col("confidence") >= least_confidence)).alias("accepted"))


def visible_text(html: Column) -> Column:
    """Text of a page without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def identify_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Languages of web pages, with the ``lang`` of their markup and the suffix of their host."""
    host = F.regexp_extract(F.lower(F.col(url_col)), r"^[a-z][a-z0-9+.-]*://([^/:?#]+)", 1)
    declared = F.regexp_extract(F.col(html_col), r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1)
    return identify(pages, id_col, visible_text(F.col(html_col)), declared, F.substring_index(host, ".", -1), host)
