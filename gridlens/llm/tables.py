"""Helpers shared by the corpus jobs: staged tables, row keys and linked groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.sources.sinks import scratch_path


def use_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send texts to Python workers a thousand at a time, unless the session sets a size itself.

    Spark's own size of 10,000 rows makes a worker hold some hundred megabytes of long texts.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, rows)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the session's checkpoint directory and read again.

    The written copy is shared by all executors, so losing one costs no recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str) -> Column:
    """Identity of a row: rows that repeat an id keep apart unless their texts are equal."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def each_row_once(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One of each set of rows that are equal in id and text.

    Such rows are rare, so they are looked for by a hash first; texts move only if there are any.
    """
    keyed = docs.withColumn("_row", row_key(id_col, text_col))
    repeated = staged(keyed.groupBy("_row").count().filter("count > 1").select("_row"), "repeated")
    if repeated.isEmpty():
        return docs
    once = keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return keyed.join(repeated, "_row", "left_anti").unionByName(once).select(docs.columns)


def body(text_col: str) -> Column:
    """The text as UTF-8 bytes; a null text is empty."""
    return F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")


def bodies(batch: pa.RecordBatch, column: str = "body") -> list[bytes]:
    return batch.column(column).to_pylist()


def in_blocks(texts: list[bytes], size: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts of about ``size`` bytes together."""
    first, total = 0, 0
    for i, t in enumerate(texts):
        total += len(t)
        if total >= size:
            yield first, i + 1
            first, total = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def word_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined texts as bytes, each word's start and end there, and words up to each text's end.

    Words are runs without the ASCII blanks (space, and tab to carriage return).
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edge[::2], edge[1::2]
    return data, starts, ends, np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """Smallest id reachable from each linked id: (id, component).

    ``links`` holds (a, b) pairs in either order. Each round takes the least label among an
    id's neighbours, then the label of that label, so long chains close in few rounds; both
    steps are aggregates and joins, so one huge group is spread over tasks.
    """
    both = F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    edges = staged(links.filter("a <> b").select(both).distinct(), name)
    labels = staged(edges.groupBy(F.col("a").alias("id"))
                    .agg(F.min("b").alias("near")).select("id", F.least("id", "near").alias("component")), name)
    while True:
        near = (edges.join(labels, edges.b == labels.id).groupBy("a").agg(F.min("component").alias("near")))
        step = (labels.join(near, labels.id == near.a)
                .select("id", F.least("component", "near").alias("next"), F.col("component").alias("was")))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("far"))
        moved = staged(step.join(jump, "next", "left")
                       .select("id", F.least("next", "far").alias("component"), "was"), name)
        labels = moved.select("id", "component")
        if moved.filter("component <> was").isEmpty():
            return labels
