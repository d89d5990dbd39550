"""Backfill and stream refresh of hourly reports stored by day.

An hourly report table is partitioned by ``day``. Replacing a range of hours rewrites
only the days the range touches: the stored rows of those days outside the range are
kept, the new rows of the range are added, and the days are written back with
dynamic partition overwrite. The result is staged first under the session's
checkpoint directory, because the write replaces the partitions it reads.

A stream refresh lands each micro-batch of the job log, then recomputes every day that the
batch can affect: from the day of each row up to the lookback after it, and all days since the
newest time seen before, in which open jobs go on counting. Late rows therefore correct history,
however late they are. Every step can be repeated: a batch lands in partitions of its own, whole
days are recomputed, and the newest time is noted only once they are written. A refresh that was
stopped at any point continues with the same batch and loses or doubles nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gridlens.sources.landing import validate_job_log
from gridlens.sources.sinks import empty_periods, scratch_path

Report = Callable[[datetime, datetime], DataFrame]
LogReport = Callable[[DataFrame, datetime, datetime], DataFrame]


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def replace_hours(df: DataFrame, path: str, time_col: str, start: datetime, end: datetime,
                  skip_stored: bool = False) -> None:
    """Replace the rows with ``start <= time_col < end`` of a day-partitioned table by ``df``.

    ``df`` holds only rows of the range. Days touched by the range keep their other
    stored rows. A dynamic overwrite writes no empty partition, so a stored day that ends up
    without rows is overwritten on its own. With ``skip_stored``, days that already have rows
    stay as they are.
    """
    spark = df.sparkSession
    t = F.col(time_col)
    new = df.filter((t >= F.lit(start)) & (t < F.lit(end))).withColumn("day", F.to_date(t))
    stored = _read_if_exists(spark, path)
    if stored is not None and skip_stored:
        new = new.join(stored.select("day").distinct(), "day", "left_anti")
        new.write.mode("append").partitionBy("day").parquet(path)
        return
    if stored is not None:
        first, last = start.date(), (end - timedelta(microseconds=1)).date()
        kept = (stored.filter((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last)))
                .filter((t < F.lit(start)) | (t >= F.lit(end))))
        staged = scratch_path(spark, "stage")
        new.unionByName(kept.select(*new.columns)).write.mode("overwrite").parquet(staged)
        new = spark.read.parquet(staged)
        touched = stored.filter((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last))).select("day").distinct()
        empty_periods(touched.join(new.select("day"), "day", "left_anti"), new, path, "day")
    (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def backfill(report: Report, start: datetime, end: datetime, target: str, time_col: str = "start_time") -> None:
    """Compute ``report`` for every hour of [start, end) in one job and replace those
    hours in ``target``; equal to running each hour alone."""
    replace_hours(report(start, end), target, time_col, start, end)


def land_job_log(batch: DataFrame, landed: str, batch_id: int) -> None:
    """Store the valid, normalized rows of a batch by day; landing it again replaces them."""
    valid, _ = validate_job_log(batch)
    (valid.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(landed))


def affected_days(days: Iterable[date], lookback: timedelta, before: date | None, newest: date) -> list[tuple[date, date]]:
    """Runs of days whose hours can change: (first, last), in order and apart.

    ``days`` are those of the new rows, ``before`` and ``newest`` the days of the newest time seen
    without and with them.
    """
    reach = timedelta(days=-(-lookback // timedelta(days=1)))
    runs: list[tuple[date, date]] = []
    for first, last in sorted([(d, min(d + reach, newest)) for d in days] + [(before or newest, newest)]):
        if runs and first <= runs[-1][1] + timedelta(days=1):
            runs[-1] = (runs[-1][0], max(last, runs[-1][1]))
        else:
            runs.append((first, last))
    return runs


def refresh_batch(batch: DataFrame, batch_id: int, landed: str, journal: str, reports: Mapping[str, LogReport],
                  lookback: timedelta, open_hour: bool) -> None:
    """Land one micro-batch, then recompute the days it affects in the table of each report.

    Only the batch's days and the newest time reach the driver. ``journal`` holds the newest time
    of every finished batch.
    """
    spark = batch.sparkSession
    land_job_log(batch, landed, batch_id)
    log = _read_if_exists(spark, landed)
    if log is None:
        return
    t = F.col("modificationtime")
    rows = log.filter(F.col("batch") == batch_id).groupBy("day").agg(F.unix_seconds(F.max(t)).alias("newest")).collect()
    if not rows:
        return
    done = _read_if_exists(spark, journal)
    before = done.filter(F.col("batch") < batch_id).agg(F.max("newest")).first()[0] if done is not None else None
    newest = max([r["newest"] for r in rows] + [before or 0])
    utc = lambda s: datetime.fromtimestamp(s, timezone.utc)
    end = utc(newest).replace(minute=0, second=0) + timedelta(hours=int(open_hour))
    for first, last in affected_days([r["day"] for r in rows], lookback, before and utc(before).date(), utc(newest).date()):
        start = datetime.combine(first, time.min, timezone.utc)
        stop = min(end, start + (last - first + timedelta(days=1)))
        if start >= stop:
            continue
        seen = (log.filter((F.col("day") >= F.lit((start - lookback).date())) & (F.col("day") <= F.lit(last)))
                .filter((t >= F.lit(start - lookback)) & (t < F.lit(stop))).drop("day", "batch"))
        for target, report in reports.items():
            replace_hours(report(seen, start, stop), target, "start_time", start, stop)
    spark.createDataFrame([(batch_id, newest)], "batch long, newest long").write.mode("append").parquet(journal)


def stream_refresh_reports(stream: DataFrame, landed: str, checkpoint: str, reports: Mapping[str, LogReport],
                           lookback: timedelta = timedelta(days=4), open_hour: bool = False) -> None:
    """Keep hourly reports, one table folder each, current from every available micro-batch.

    ``reports`` maps table folders to functions of (log, start, end). With ``open_hour``, the
    hour of the newest row is reported as far as it is known; otherwise only hours that have
    ended are. The stream's checkpoint holds the offsets and the journal of finished batches.
    """
    journal = os.path.join(checkpoint, "refreshed")

    def each(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(batch, batch_id, landed, journal, reports, lookback, open_hour)

    q = (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_refresh(stream: DataFrame, landed: str, target: str, checkpoint: str, report: LogReport,
                   lookback: timedelta = timedelta(days=4)) -> None:
    """Keep the ended hours of one report current (see :func:`stream_refresh_reports`)."""
    stream_refresh_reports(stream, landed, checkpoint, {target: report}, lookback)
