"""Compare the sources of a corpus by the words they use.

For every language, each source's use of the common words is set beside that of every other
source, and beside the language as a whole. A high divergence points to a source with another
subject, another kind of text, or a fault in its extraction.

Word counts form one column per source over the language's vocabulary. The vocabulary is put in
an order in which equal counts lie together, so that a column becomes a few runs of equal
counts. Two sources are compared run by run: where both columns stay the same, the divergence of
one word is multiplied by the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.tables import staged, use_small_batches
from gridlens.llm.terms import LETTERS, find_terms

SCALE = 1_000_000_000
TILE = 512
SLICE = 20_000
# The counts of this many of the largest sources decide the order of the vocabulary.
ORDERING = 16
# Words counted together before their counts are passed on.
COUNTED = 4_000_000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term, summed over some batches."""
    waiting, words = [], 0
    for batch in batches:
        for low in range(0, batch.num_rows, 1000):
            part = batch.slice(low, 1000)
            terms, ends = find_terms(part.column("text"), LETTERS)
            coded = terms.dictionary_encode()
            size = max(1, len(coded.dictionary))
            doc = np.repeat(np.arange(part.num_rows), np.diff(ends, prepend=0))
            pairs, n = np.unique(doc * size + coded.indices.to_numpy(), return_counts=True)
            doc, term = pairs // size, pairs % size
            waiting.append(pa.table({"lang": part.column("lang").take(pa.array(doc)),
                                     "source": part.column("source").take(pa.array(doc)),
                                     "term": coded.dictionary.cast(pa.string()).take(pa.array(term)),
                                     "n": n, "docs": np.ones(len(n), np.int64)}))
            words += len(n)
            if words > COUNTED:
                yield from _summed(waiting)
                waiting, words = [], 0
    if waiting:
        yield from _summed(waiting)


def _summed(parts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    names = ["lang", "source", "term"]
    total = pa.concat_tables(parts).group_by(names, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    yield from total.select([*names, "n_sum", "docs_sum"]).rename_columns([*names, "n", "docs"]).to_batches(50_000)


def share(n: Column, total: Column, vocabulary: Column) -> Column:
    """Smoothed share of a term in billionths, 1 + SCALE * (n + 2) div (total + 2 * vocabulary).

    Divided in two steps, so that no product leaves 64 bits below 9e13 words.
    """
    n, total = n + 2, total + 2 * vocabulary
    high = n * 100_000
    return F.lit(1) + F.call_function("div", high, total) * 10_000 + F.call_function("div", high % total * 10_000, total)


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _shares(n: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
    n, total = n + 2, total + 2 * vocabulary
    high = n * 100_000
    return 1 + high // total * 10_000 + high % total * 10_000 // total


def _compare(key: tuple, counts: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergence of each pair of sources over one slice of the vocabulary.

    ``counts`` has one row per set of counts, with the number of terms that share it.
    """
    _, _, low_tile, high_tile = (k.as_py() for k in key)
    sources = sources.sort_by("number")
    numbers = sources["number"].to_numpy()
    lists = counts["counts"].combine_chunks()
    row = np.repeat(np.arange(len(counts)), lists.value_lengths().to_numpy(zero_copy_only=False))
    number, n = (lists.flatten().field(name).to_numpy() for name in ("number", "n"))
    by_source = np.argsort(number, kind="stable")
    row, n = row[by_source], n[by_source]
    low, high = np.searchsorted(number[by_source], [numbers, numbers + 1])

    def column(i: int, place: np.ndarray) -> np.ndarray:
        out = np.zeros(len(counts), np.int64)
        out[place[row[low[i]:high[i]]]] = n[low[i]:high[i]]
        return out

    place = np.arange(len(counts))
    order = np.lexsort([column(i, place) for i in range(min(ORDERING, len(numbers)))][::-1])
    place[order] = np.arange(len(counts))
    terms = np.concatenate([[0], np.cumsum(counts["terms"].to_numpy()[order])])
    starts, shares = [], []
    for i in range(len(numbers)):
        values = column(i, place)
        starts.append(np.flatnonzero(np.diff(values, prepend=-1)))
        shares.append(_shares(values[starts[i]], sources["total"][i].as_py(), sources["vocabulary"][i].as_py()))
    out = []
    tiles = sources["tile"].to_numpy()
    for i in np.flatnonzero(tiles == low_tile):
        for j in np.flatnonzero((tiles == high_tile) & (numbers > numbers[i])):
            begin = np.union1d(starts[i], starts[j])
            p = shares[i][np.searchsorted(starts[i], begin, side="right") - 1]
            q = shares[j][np.searchsorted(starts[j], begin, side="right") - 1]
            run = np.diff(terms[np.append(begin, len(counts))])
            out.append((numbers[i], numbers[j], int(((p - q) * (p - q) // (p + q) * run).sum())))
    a, b, value = zip(*out) if out else ((), (), ())
    return pa.table({"lang": pa.array([key[0].as_py()] * len(out), pa.string()), "a": pa.array(a, pa.int64()),
                     "b": pa.array(b, pa.int64()), "value": pa.array(value, pa.int64())})


def audit_sources(docs: DataFrame, least_documents: int = 10, top_terms: int = 10, text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Divergence between sources: (lang, source, part, item, value, rank).

    ``part`` is "pair", where ``item`` is another source of the language, all of them ranked by
    falling divergence, or "term", where it is one of the ``top_terms`` words that the source
    uses more than its language does. A language's vocabulary holds the terms that stand in
    ``least_documents`` of its documents. Ties are ranked by ``item``.

    Null texts, languages and sources count as empty strings. A source without terms is compared
    too; a language without vocabulary gives a value of 0. Repeated rows count each time. An
    empty table gives no rows; other columns are not read.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    found = texts.mapInArrow(_count, "lang string, source string, term string, n bigint, docs bigint")
    by_term = Window.partitionBy("lang", "term")
    kept = staged(found.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                  .select("lang", "source", "term", "n", F.sum("n").over(by_term).alias("lang_n"),
                          F.sum("docs").over(by_term).alias("lang_docs"))
                  .filter(F.col("lang_docs") >= least_documents).drop("lang_docs"), "word-counts")

    langs = (kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n"))
             .groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("n").alias("lang_total")))
    groups = (texts.select("lang", "source").distinct()
              .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0))
    # the largest sources come first, so that their counts order the vocabulary
    groups = staged(groups.withColumn("number", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("total"), "source")).cast("long") - 1), "sources")

    joined = kept.join(groups, ["lang", "source"])
    p, q = share(F.col("n"), F.col("total"), F.col("vocabulary")), share(F.col("lang_n"), F.col("lang_total"), F.col("vocabulary"))
    top = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (joined.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), p.alias("p"), q.alias("q"))
             .filter("p > q").withColumn("value", divergence(F.col("p"), F.col("q"))).drop("p", "q")
             .withColumn("rank", F.row_number().over(top)).filter(F.col("rank") <= top_terms))

    sizes = groups.groupBy("lang").agg(F.floor(F.max("number") / TILE).alias("last_tile"),
                                       F.floor(F.max("vocabulary") / SLICE).alias("last_slice"))
    tile = F.floor(F.col("number") / TILE)
    pairs_of_tiles = (sizes.withColumn("low_tile", F.explode(F.expr("sequence(0L, last_tile)")))
                      .withColumn("high_tile", F.explode(F.expr("sequence(low_tile, last_tile)"))))
    slots = (pairs_of_tiles.withColumn("slice", F.explode(F.expr("sequence(0L, last_slice)")))
             .select("lang", "slice", "low_tile", "high_tile"))
    keys = ["lang", "slice", "low_tile", "high_tile"]
    members = (groups.join(slots, "lang").filter((tile == F.col("low_tile")) | (tile == F.col("high_tile")))
               .select(*keys, "number", tile, "total", "vocabulary").toDF(*keys, "number", "tile", "total", "vocabulary"))
    in_tiles = F.filter("counts", lambda c: F.floor(c["number"] / TILE).isin(F.col("low_tile"), F.col("high_tile")))
    counts = (joined.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("number", "n"))).alias("counts"))
              .groupBy("lang", "counts").agg(F.count("*").alias("terms"))
              .join(pairs_of_tiles, "lang")
              .select("lang", F.pmod(F.xxhash64("counts"), F.col("last_slice") + 1).alias("slice"), "low_tile", "high_tile",
                      in_tiles.alias("counts"), "terms"))
    compared = (counts.groupBy(*keys).cogroup(members.groupBy(*keys))
                .applyInArrow(_compare, "lang string, a bigint, b bigint, value bigint")
                .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both = compared.select("lang", "value", F.inline(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    names = groups.select("lang", "number", "source")
    pairs = (both.join(names.withColumnRenamed("number", "a"), ["lang", "a"])
             .join(names.select("lang", F.col("number").alias("b"), F.col("source").alias("item")), ["lang", "b"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
             .withColumn("rank", F.row_number().over(top)))
    return pairs.unionByName(terms)
