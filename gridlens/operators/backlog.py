"""Hourly reports that start from the jobs open before them, instead of looking back in the log.

The hourly reports see a job's last change only if it lies within their lookback, so a job that
waits or runs for longer drops out. The backlog keeps the last change of every open job at the end
of a day. With it in front, one day of log is enough for all hours of the next day, and a job stays
in every hour until it ends.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.exprs import seconds
from gridlens.functions.states import JOB_END, lifecycle_rank
from gridlens.operators.intervals import LOG_COLUMNS

# Longer than any job is open: the rows given to a report decide what it sees.
ANY_AGE = timedelta(days=36_500)


def since_backlog(log: DataFrame, backlog: DataFrame, day: date) -> DataFrame:
    """Log rows from which the hours of ``day`` can be reported: those of the day, and the last
    earlier row of every job in ``backlog``, the open jobs at the end of the day before."""
    start = datetime.combine(day, time.min, timezone.utc)
    t = F.col("modificationtime")
    rows = log.filter((t >= F.lit(start)) & (t < F.lit(start + timedelta(days=1)))).select(*LOG_COLUMNS)
    return rows.unionByName(backlog.withColumnRenamed("since", "modificationtime").select(*LOG_COLUMNS))


def advance_backlog(log: DataFrame, backlog: DataFrame, day: date) -> DataFrame:
    """The open jobs at the end of ``day``, from those of the day before and the day's log rows."""
    rows = since_backlog(log, backlog, day).join(backlog.select("pandaid", "first_seen").distinct(), "pandaid", "left")
    order = F.struct("modificationtime", lifecycle_rank(F.col("jobstatus")).alias("rank"), "computingsite", "prodsourcelabel", "jobstatus")
    end = F.lit(datetime.combine(day + timedelta(days=1), time.min, timezone.utc))
    last = rows.groupBy("pandaid").agg(F.max(order).alias("row"), F.min(F.coalesce("first_seen", "modificationtime")).alias("first_seen"))
    return last.filter(~F.col("row.jobstatus").isin(*JOB_END)).select(
        F.lit(day).alias("day"), "pandaid", "row.computingsite", "row.prodsourcelabel", "row.jobstatus",
        F.col("row.modificationtime").alias("since"), "first_seen",
        seconds(F.col("row.modificationtime"), end).alias("state_seconds"), seconds(F.col("first_seen"), end).alias("open_seconds"))


def report_day(report: Callable[..., DataFrame], log: DataFrame, jobs: DataFrame, backlog: DataFrame, day: date) -> DataFrame:
    """An hourly report of (log, jobs, start, end, lookback) for the hours of one day."""
    start = datetime.combine(day, time.min, timezone.utc)
    return report(since_backlog(log, backlog, day), jobs, start, start + timedelta(days=1), ANY_AGE)
