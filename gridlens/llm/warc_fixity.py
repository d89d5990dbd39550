"""Audit replicas of web archives with Merkle trees, reading only where they differ.

Each record of an archive file is hashed. Records are grouped by ordered ranges of their byte
offset, 16 ranges make the next wider one, and the hash of a range covers its children's hashes
in order, up to one root per file. Two replicas compare their roots; only below a root that
differs are the next ranges compared, down to the records that are damaged, missing or extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.tables import staged

RANGE_BITS = 16
FAN_BITS = 4
LEVELS = 4


def archive(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", per_file: int = 1000) -> DataFrame:
    """Pages as WARC response records: file, offset, length, record.

    A file holds ``per_file`` ids in order, so no file grows with the corpus. Null fields are
    written as empty ones; rows that repeat an id follow each other by content.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(F.col(url_col), F.lit("")),
                    F.lit("\r\nContent-Length: "), F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"))
    record = F.concat(head, payload, F.lit("\r\n\r\n"))
    order = Window.partitionBy("file").orderBy("id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    rows = pages.select(F.coalesce(F.floor(F.col(id_col) / per_file), F.lit(-1)).alias("file"), F.col(id_col).alias("id"),
                        F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("digest"))
    return rows.withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0)))


def _range(offset: Column | str, level: int) -> Column:
    return F.shiftright(offset, RANGE_BITS + FAN_BITS * level)


def tree(records: DataFrame) -> list[DataFrame]:
    """Hashes of all ranges, narrowest level first; the last level is one root per file.

    ``records`` has file, offset, length and digest. Every range hashes at most 16 children, or
    the records of 64 KiB.
    """
    leaf = F.struct("offset", "length", "digest")
    joined = lambda items: F.sha2(F.to_json(F.sort_array(F.collect_list(items))), 256)
    levels = [staged(records.groupBy("file", _range("offset", 0).alias("range")).agg(joined(leaf).alias("digest")), "ranges")]
    for _ in range(LEVELS - 1):
        levels.append(levels[-1].groupBy("file", F.shiftright("range", FAN_BITS).alias("range")).agg(joined(F.struct("range", "digest")).alias("digest")))
    roots = levels[-1].groupBy("file").agg(joined(F.struct("range", "digest")).alias("digest"))
    return [*levels, roots.select("file", F.lit(0).cast("long").alias("range"), "digest")]


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ, or that only one side has."""
    a, b = left.select(*keys, F.col("digest").alias("a")), right.select(*keys, F.col("digest").alias("b"))
    return a.join(b, keys, "full").filter(~F.col("a").eqNullSafe(F.col("b")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica departs from the original: file, offset, fault.

    Both inputs have file, offset, length and digest. ``fault`` is ``damaged`` (same place, other
    content), ``missing`` or ``extra``. Equal replicas, and empty tables, give an empty result.
    """
    original, replica = (staged(r.select("file", "offset", "length", "digest"), "records") for r in (original, replica))
    left, right = tree(original), tree(replica)
    below = staged(_differing(left[-1], right[-1], ["file"]).select("file"), "differing")
    for level in range(LEVELS - 1, -1, -1):
        parent = F.shiftright("range", FAN_BITS)
        keys = ["file"] if level == LEVELS - 1 else ["file", "parent"]
        inside = [side[level].withColumn("parent", parent).join(below, keys, "left_semi") for side in (left, right)]
        below = staged(_differing(*inside, ["file", "range"]).select("file", F.col("range").alias("parent")), "differing")
    inside = [r.withColumn("parent", _range("offset", 0)).join(below, ["file", "parent"], "left_semi") for r in (original, replica)]
    fault = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("damaged")
    return _differing(*inside, ["file", "offset"]).select("file", "offset", fault.alias("fault"))
