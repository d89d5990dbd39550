"""State intervals of job logs, clipped to report periods.

A state change lasts until the job's next change. The hourly reports see, for an
hour ``[s, e)``, only changes in ``[s - lookback, e)``; a change at or after ``e``
is not yet known and looks like none. Instead of re-reading the lookback for every
hour, each interval is exploded once into the hours it is visible in, so a whole
range of hours is one job: the period is a column, not a parameter.

Shuffles: the log is hash-partitioned on ``pandaid`` once; de-duplication, the
lead/lag window, the per-job phase aggregate and the join with consolidated jobs
all reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.exprs import seconds
from gridlens.functions.frames import clustered
from gridlens.functions.states import JOB_END, job_phase, lifecycle_rank

LOG_COLUMNS = ("pandaid", "modificationtime", "jobstatus", "computingsite", "prodsourcelabel")


def dedupe_log(log: DataFrame, key: str = "pandaid", sized_by: DataFrame | None = None) -> DataFrame:
    """Drop exact repeats, clustering the rows by ``key`` for the windows that follow.

    The rows are counted first, so that a task holds a bounded number of them (see ``clustered``).
    """
    return clustered(log, key, sized_by=sized_by).dropDuplicates()


def job_order(time_col: str = "modificationtime") -> list[Column]:
    """Order of one job's rows: time, lifecycle rank, queue, label (NULL first)."""
    return [F.col(time_col), lifecycle_rank(F.col("jobstatus")), F.col("computingsite"),
            F.col("prodsourcelabel").asc_nulls_first()]


def points_in_ranges(points: DataFrame, ranges: DataFrame, key: str, at: Column, low: Column, high: Column,
                     width: int = 86400) -> DataFrame:
    """Pairs of equal ``key`` whose time ``at`` lies in a range, ``low <= at <= high``.

    A range gets a row for every ``width`` seconds that it reaches into, and rows are matched by key
    and such a bucket: a key with many ranges and many points meets only those of the same time.
    Ranges without both ends hold nothing.
    """
    def bucket(time: Column) -> Column:
        return F.floor(F.unix_timestamp(time) / width)

    cut = ranges.filter(low <= high).withColumn("_bucket", F.explode(F.sequence(bucket(low), bucket(high))))
    return points.withColumn("_bucket", bucket(at)).join(cut, [key, "_bucket"]).filter((at >= low) & (at <= high)).drop("_bucket")


def status_intervals(log: DataFrame, states: Iterable[str] | None = None,
                     keys: Iterable[str] = ("pandaid",), dedupe: bool = True,
                     sized_by: DataFrame | None = None) -> DataFrame:
    """Each state change with its previous and next change of the same job.

    A ``states`` filter applies before the window, so neighbours are the neighbouring
    kept rows. Adds ``prev_time``, ``next_time``, ``seconds_from_prev`` and
    ``seconds_to_next`` (whole seconds, NULL at the ends). ``sized_by`` is a table to count in
    place of a ``log`` that is costly to compute.
    """
    keys = list(keys)
    df = dedupe_log(log, keys[0], sized_by) if dedupe else log
    if states is not None:
        df = df.filter(F.col("jobstatus").isin(*list(states)))
    w = Window.partitionBy(*keys).orderBy(*job_order())
    return (
        df.withColumn("prev_time", F.lag("modificationtime").over(w))
        .withColumn("next_time", F.lead("modificationtime").over(w))
        .withColumn("seconds_from_prev", seconds("prev_time", "modificationtime"))
        .withColumn("seconds_to_next", seconds("modificationtime", "next_time"))
    )


def lookback_rows(log: DataFrame, start: datetime, end: datetime, lookback: timedelta) -> DataFrame:
    """The log rows that can be visible in the hours of [start, end).

    Clipping sees, for an hour ``[s, e)``, only changes in ``[s - lookback, e)``, and a
    next change at or after the range end looks like none. So the interval window over
    just these rows gives the same clipped rows as over the whole log, while the time
    predicate reaches the Parquet scan (row-group and day-partition pruning) instead of
    sitting above a window that would read the whole history.
    """
    s0, e0 = hour_range(start, end)
    t = F.col("modificationtime")
    return log.filter((t >= F.lit(s0 - lookback)) & (t < F.lit(e0)))


def hour_range(start: datetime, end: datetime) -> tuple[datetime, datetime]:
    """Whole hours covering [start, end)."""
    s = start.replace(minute=0, second=0, microsecond=0)
    e = end.replace(minute=0, second=0, microsecond=0)
    if e < end:
        e += timedelta(hours=1)
    return s, e


def clip_intervals(intervals: DataFrame, start: datetime, end: datetime,
                   lookback: timedelta = timedelta(days=4),
                   terminal: Iterable[str] = JOB_END) -> DataFrame:
    """Explode intervals into the hours of [start, end) in which they are visible.

    For the hour ``[s, e)`` a row that began at ``t`` is visible when
    ``s - lookback <= t < e``. A non-terminal row is kept when it began at or after
    ``s`` or its next change is at or after ``s`` (a zero-length touch counts) or it
    has no next change before ``e``; it is clipped to ``[max(t, s), min(next, e))``,
    an open row ending at ``e``. An end state is an instant: it is kept in the hour it
    was entered, with zero duration.

    Adds ``start_time``, ``end_time`` (the hour), ``clip_start``, ``clip_end``,
    ``duration`` (clipped seconds) and ``total_duration`` (seconds from the unclipped
    start to the clipped end). The explode is capped by the lookback: at most
    ``lookback / 1h`` rows per interval.
    """
    s0, e0 = hour_range(start, end)
    last_hour = e0 - timedelta(hours=1)
    one_hour = F.expr("INTERVAL 1 HOUR")
    look = F.expr(f"INTERVAL {int(lookback.total_seconds())} SECONDS")
    t = F.col("modificationtime")
    nxt = F.col("next_time")
    is_end = F.col("jobstatus").isin(*list(terminal))
    first = F.greatest(F.date_trunc("hour", t), F.lit(s0))
    last_open = F.date_trunc("hour", t + look)
    last = F.least(
        F.when(is_end, F.date_trunc("hour", t))
        .when(nxt.isNotNull(), F.least(F.date_trunc("hour", nxt), last_open))
        .otherwise(last_open),
        F.lit(last_hour),
    )
    hour_end = F.col("start_time") + one_hour
    clip_start = F.greatest(t, F.col("start_time"))
    clip_end = F.when(is_end, clip_start).otherwise(
        F.least(F.coalesce(nxt, hour_end), hour_end))
    return (
        intervals.filter((t < F.lit(e0)) & (t >= F.lit(s0) - look))
        .withColumn("_first", first)
        .withColumn("_last", last)
        .filter(F.col("_first") <= F.col("_last"))
        .withColumn("start_time", F.explode(F.sequence("_first", "_last", one_hour)))
        .drop("_first", "_last")
        .withColumn("end_time", hour_end)
        .withColumn("clip_start", clip_start)
        .withColumn("clip_end", clip_end)
        .withColumn("duration", seconds("clip_start", "clip_end"))
        .withColumn("total_duration", F.when(is_end, F.lit(0)).otherwise(seconds(t, "clip_end")))
    )


def collapse_phases(clipped: DataFrame, keys: Iterable[str] = ("computingsite", "prodsourcelabel"),
                    terminal: Iterable[str] = JOB_END) -> DataFrame:
    """Per hour, job, keys and phase: the span ``max(clip_end) - min(clip_start)``.

    States map to phases (waiting, running, finalizing; end states are their own
    phase, with zero duration). The span, not the sum, is the phase duration, so a
    job that re-enters a phase within the hour is not counted twice.
    """
    keys = list(keys)
    df = clipped.withColumn("phase", job_phase(F.col("jobstatus")))
    out = df.groupBy("start_time", "end_time", "pandaid", *keys, "phase").agg(
        F.min("clip_start").alias("phase_start"),
        F.max("clip_end").alias("phase_end"),
    )
    return out.withColumn(
        "duration",
        F.when(F.col("phase").isin(*list(terminal)), F.lit(0))
        .otherwise(seconds("phase_start", "phase_end")),
    )


def state_profile(intervals: DataFrame, keys: Iterable[str], status_col: str = "jobstatus",
                  time_col: str = "modificationtime", seconds_col: str = "seconds_to_next") -> DataFrame:
    """Per entity and state: first time, last time and total seconds in that state."""
    keys = list(keys)
    return intervals.groupBy(*keys, status_col).agg(
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        F.sum(F.coalesce(F.col(seconds_col), F.lit(0))).cast("long").alias("seconds"),
    )
