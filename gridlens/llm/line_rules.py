"""Quality rules for texts, with line frequencies across documents.

A line that many different texts of one host carry is boilerplate. Each text's lines are hashed
after normalisation, the hashes are counted per host (copies of a text once), and lines above
the limit, a share of the host's texts, are removed. A document is rejected if too few of its words remain, or if it fails
the rules on its own words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.rolling import Rolling
from gridlens.llm.tables import bodies, body, in_blocks, row_key, staged, word_spans

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, whether its group holds it again, and whether it stands there earlier."""
    order = np.lexsort((np.arange(len(value)), value, group))
    same = np.zeros(len(value) + 1, bool)
    same[1:-1] = (np.diff(group[order]) == 0) & (np.diff(value[order]) == 0)
    again, earlier = np.zeros(len(value), bool), np.zeros(len(value), bool)
    earlier[order], again[order] = same[:-1], same[:-1] | same[1:]
    return again, earlier


def _block(texts: list[bytes], window: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts per text, then per line with a word: its text, normalised hash and words."""
    data, starts, ends, upto = word_spans(texts)
    edges = np.cumsum([len(t) + 1 for t in texts])
    doc = np.searchsorted(upto, np.arange(len(starts)), side="right")
    per_text = lambda values, where: np.bincount(where, values, minlength=len(texts)).astype(np.int64)

    head = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = per_text(head[ends] - head[starts], doc)
    signs = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
    symbols = signs[edges] - signs[np.concatenate([[0], edges[:-1]])]

    words = Rolling(data).spans(starts, ends)
    runs = words if window == 1 else Rolling(words).each(window)
    inside = np.flatnonzero(np.arange(len(runs)) + window <= upto[doc[:len(runs)]])
    hit = inside[_repeats(doc[inside], runs[inside])[0]]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, hit, 1)
    np.add.at(cover, hit + window, -1)
    repeated = per_text((np.cumsum(cover)[:-1] > 0).astype(np.int64), doc)

    breaks = np.flatnonzero(data == 10)
    first = np.searchsorted(starts, np.concatenate([[0], breaks[:-1] + 1]))
    last = np.searchsorted(starts, breaks)
    full = last > first
    first, last, low, high = first[full], last[full], np.concatenate([[0], breaks[:-1] + 1])[full], breaks[full]
    line_doc = doc[first]
    doubled = per_text(_repeats(line_doc, Rolling(data).spans(low, high))[1].astype(np.int64), line_doc)
    lower = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    line = Rolling(Rolling(lower).spans(starts, ends)).spans(first, last)
    return [np.diff(upto, prepend=0), chars, symbols, doubled, repeated], line_doc, line, last - first


def measured(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = bodies(batch)
            for low, high in in_blocks(texts):
                counts, doc, line, words = _block(texts[low:high], window)
                ends = pa.array(np.searchsorted(doc, np.arange(high - low + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (line.view(np.int64), words.astype(np.int32))]
                part = batch.slice(low, high - low)
                keys = ("row", "doc_id", "host", "copy")
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keys), *map(pa.array, counts), *lists],
                                                 names=[*keys, *COUNTS, "lines", "words"])
    return run


def judge(docs: DataFrame, host_col: str = "source", id_col: str = "doc_id", text_col: str = "text", most_documents: int = 100,
          least_share: float = 0.3, least_words: int = 50, most_repeated: int = 50, window: int = 3,
          most_share: float = 0.05) -> DataFrame:
    """Counts and a verdict for every document.

    Returns doc_id, the counts of ``COUNTS``, base_failed (fewer than ``least_words`` words, or
    more than ``most_repeated`` percent of them in repeated windows), removed_lines (numbers of
    the lines with a word, from 0, that more than ``most_share`` of the host's different texts
    carry), n_removed_words, and kept: not base_failed, and at least ``least_share`` of the words
    remain. In small hosts a few texts are a large share, so a line also stays as long as no more
    than ``most_documents`` different texts carry it. Copies of a text count once, however many a
    host has. A null text has no words; null hosts count as one host; an empty table gives an
    empty result; other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    layout = f"row long, doc_id {kind}, host long, copy long, {', '.join(f'{c} long' for c in COUNTS)}, lines array<long>, words array<int>"
    found = staged(docs.select(row_key(id_col, text_col).alias("row"), F.col(id_col).alias("doc_id"),
                               F.xxhash64(host_col).alias("host"),
                               F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("copy"), body(text_col).alias("body"))
                   .mapInArrow(measured(window), layout), "lines")
    texts = found.select("host", "copy", "lines").dropDuplicates(["host", "copy"])
    sizes = texts.groupBy("host").agg(F.count("*").alias("texts"))
    common = (texts.select("host", F.explode(F.array_distinct("lines")).alias("line")).groupBy("host", "line").count()
              .filter(F.col("count") > most_documents).join(sizes, "host").filter(F.col("count") > most_share * F.col("texts"))
              .select(F.xxhash64("host", "line").alias("key")))
    removed = (found.select("row", "host", F.posexplode(F.arrays_zip("lines", "words")).alias("at", "line"))
               .select("row", "at", F.col("line.words").alias("words"), F.xxhash64("host", "line.lines").alias("key"))
               .join(common, "key").select("row", "at", "words").distinct().groupBy("row")
               .agg(F.sort_array(F.collect_list("at")).alias("removed_lines"), F.sum("words").alias("n_removed_words")))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (found.select("row", "doc_id", *COUNTS).join(removed, "row", "left").select(
        "doc_id", *COUNTS, failed.alias("base_failed"), F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
        F.coalesce("n_removed_words", F.lit(0)).alias("n_removed_words"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_words") - F.col("n_removed_words") >= least_share * F.col("n_words"))))
