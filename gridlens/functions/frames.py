"""Attaching scalar aggregates to every row of a DataFrame, null-safe joins, and clustering by size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    The aggregate becomes one scalar subquery (a struct of its columns): it is computed
    once, partially per partition and then finally, and projected onto each row, so no
    join, broadcast or cross product appears in the plan.
    """
    cols = one_row.columns
    value = one_row.select(F.struct(*cols).alias("_v")).scalar()
    return df.withColumn("_scalars", value).select(*df.columns, *[F.col("_scalars")[c].alias(c) for c in cols])


def scalar(one_value: DataFrame) -> Column:
    """The single value of a one-row, one-column aggregate, as a scalar subquery."""
    return one_value.scalar()


def left_join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where NULL matches NULL (a NULL key is a group like any other).

    The right side's key columns are renamed for the join and dropped afterwards, so the
    result has the left side's key columns once.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def clustered(df: DataFrame, key: str, rows_per_task: int = 250_000, sized_by: DataFrame | None = None) -> DataFrame:
    """Rows of one ``key`` in one partition, with about ``rows_per_task`` rows in each.

    Narrow rows shrink to a few bytes in a shuffle, so partitions sized by bytes can hold millions
    of them, and each row takes hundreds of bytes in the sorts and aggregates that follow. Above a
    million rows their number therefore decides; smaller tables are left to adaptive execution.
    ``sized_by`` is counted instead of ``df``: a table with no fewer rows that is cheaper to read.
    """
    tasks = -(-(df if sized_by is None else sized_by).count() // rows_per_task)
    if tasks <= 4:
        return df.repartition(key)
    return df.repartition(max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), key)
