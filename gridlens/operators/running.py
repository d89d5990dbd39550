"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.sources.sinks import staged


def running_totals(df: DataFrame, keys: Iterable[str], order: Iterable[Column], totals: Mapping[str, Column],
                   maxima: Mapping[str, Column] | None = None, previous: Mapping[str, Column] | None = None) -> DataFrame:
    """Add running totals and maxima per ``keys``, each over the rows up to and including a row,
    and values of the ``previous`` row (NULL in a group's first one).

    ``order`` must tell the rows of a group apart; keys are never NULL. Rows are dealt to tasks by
    ranges of key and order, so that one large group is spread over many of them. Each range is
    worked out on its own, and continues from what the ranges before it come to.
    """
    keys, order, maxima, previous = list(keys), list(order), maxima or {}, previous or {}
    values = {**totals, **maxima, **{n: F.struct(v.alias("value")) for n, v in previous.items()}}
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = staged(df.select("*", *[v.alias(f"_{n}") for n, v in values.items()]).repartitionByRange(ranges, *keys, *order)
                   .withColumn("_range", F.spark_partition_id()))
    in_range = Window.partitionBy("_range", *keys).orderBy(*order)
    so_far = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = dealt.withColumn("_final", F.lead(F.lit(True)).over(in_range).isNull()) if previous else dealt
    of_range = ends.groupBy("_range", *keys).agg(
        *[F.sum(f"_{n}").alias(f"_{n}") for n in totals], *[F.max(f"_{n}").alias(f"_{n}") for n in maxima],
        *[F.max(F.when(F.col("_final"), F.col(f"_{n}"))).alias(f"_{n}") for n in previous])
    before = of_range.select(
        "_range", *keys, *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_before_{n}") for n in totals],
        *[F.max(f"_{n}").over(earlier).alias(f"_before_{n}") for n in maxima],
        *[F.last(f"_{n}").over(earlier).alias(f"_before_{n}") for n in previous])
    return dealt.join(before, ["_range", *keys]).select(
        *df.columns, *[(F.col(f"_before_{n}") + F.sum(f"_{n}").over(so_far)).alias(n) for n in totals],
        *[F.greatest(f"_before_{n}", F.max(f"_{n}").over(so_far)).alias(n) for n in maxima],
        *[F.coalesce(F.lag(f"_{n}").over(in_range), F.col(f"_before_{n}"))["value"].alias(n) for n in previous])
