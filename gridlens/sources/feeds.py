"""Landed JSON documents: pick one document per feed and day, explode keyed objects.

Resource catalogues land as JSON documents ``{name: attributes}``, about one per feed
and day (some days are missing, some land twice). A daily snapshot uses the newest
document of its day; ties on the landing time go to the greatest body text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType


def daily_documents(docs: DataFrame, feed: str) -> DataFrame:
    """One document per UTC day of a feed: ``datetime`` (the day as a date), ``body``.

    A day's group holds the few documents landed that day, so the aggregate is tiny;
    it is partial before the shuffle and never gathers a feed in one task.
    """
    return (
        docs.filter(F.col("feed") == feed)
        .groupBy(F.to_date("datetime").alias("datetime"))
        .agg(F.max_by("body", F.struct("datetime", "body")).alias("body"))
    )


def document_by_url(docs: DataFrame, feed: str) -> DataFrame:
    """The newest document of each url of a feed: ``url``, ``body``."""
    return (
        docs.filter(F.col("feed") == feed)
        .groupBy("url")
        .agg(F.max_by("body", F.struct("datetime", "body")).alias("body"))
    )


def read_keyed_json(docs: DataFrame, value_schema: DataType, key: str = "key") -> DataFrame:
    """Explode documents of shape ``{name: attributes}`` into one row per name.

    ``docs`` carries a ``body`` column; other columns (such as the snapshot day) are
    kept. The attributes land in ``value``, parsed with ``value_schema``; a document
    that does not parse yields no rows.
    """
    parsed = docs.withColumn("_m", F.from_json("body", MapType(StringType(), value_schema)))
    others = [c for c in docs.columns if c != "body"]
    return parsed.select(*others, F.explode("_m").alias(key, "value"))
