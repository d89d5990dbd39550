"""Periods of the data, and staging of intermediate results.

The ready-made reports cover the whole span of their input; these helpers find that
span with one small aggregate (a single row reaches the driver).
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def hour_bounds(df: DataFrame, col: str) -> tuple[datetime, datetime]:
    """First hour and the hour after the newest value of a time column, as UTC times."""
    r = df.agg(F.unix_timestamp(F.date_trunc("hour", F.min(col))).alias("lo"),
               F.unix_timestamp(F.date_trunc("hour", F.max(col)) + F.expr("INTERVAL 1 HOUR")).alias("hi")).first()
    return datetime.fromtimestamp(r["lo"] or 0, timezone.utc), datetime.fromtimestamp(r["hi"] or 0, timezone.utc)


def day_bounds(df: DataFrame, col: str) -> tuple[datetime, datetime]:
    """First day and the day after the newest value of a time column."""
    lo, hi = hour_bounds(df, col)
    last = (hi - timedelta(hours=1)).date()
    return datetime.combine(lo.date(), time.min, timezone.utc), datetime.combine(
        last + timedelta(days=1), time.min, timezone.utc)


def last_day(df: DataFrame, col: str) -> date | None:
    """The UTC date of the newest value of a time or date column."""
    return df.agg(F.to_date(F.max(col)).alias("d")).first()["d"]


def first_day(df: DataFrame, col: str) -> date | None:
    """The UTC date of the oldest value of a time or date column."""
    return df.agg(F.to_date(F.min(col)).alias("d")).first()["d"]
