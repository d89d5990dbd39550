"""The scheduled hourly and daily reports, loaded by day into lasting tables.

Each report has a table of its own, partitioned by day. A load covers one day or a range of
days in one job per report; loading days singly, together or again gives the same tables.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from datetime import date, datetime, time, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import catalogs, hourly, popularity, queues, snapshots
from gridlens.operators.catalogs import enrich_queues
from gridlens.plans.periods import day_bounds, hour_bounds
from gridlens.sources.sinks import scratch_path
from gridlens.sources.tables import Tables
from gridlens.streaming.refresh import LogReport, replace_hours, stream_refresh_reports

Report = Callable[[Tables, datetime, datetime], DataFrame]


def _workload(t: Tables, start: datetime, end: datetime) -> DataFrame:
    found = queues.queue_workload(t.job_status_log, t.jobs, start, end)
    return enrich_queues(found, catalogs.queue_catalog(t.feed_documents), "start_time", end.date())


def _residency(t: Tables, start: datetime, end: datetime) -> DataFrame:
    found = hourly.queue_state_residency(t.job_status_log, t.jobs, start, end)
    return enrich_queues(found, catalogs.queue_catalog(t.feed_documents), "start_time", end.date(),
                         architectures=catalogs.queue_architectures(t.feed_documents))


def _transfers(t: Tables, start: datetime, end: datetime) -> DataFrame:
    return queues.transfers_by_nucleus(t.job_status_log, t.jobs, start, end)


HOURLY: dict[str, Report] = {
    "hourly_queue_workload": _workload,
    "hourly_state_residency": _residency,
    "hourly_transfers_by_nucleus": _transfers,
}
PLACEMENT = ("queue_daily_snapshot", "dataset_task_users", "dataset_replicas", "resource_snapshot")
DAILY: dict[str, Report] = {
    "daily_queue_catalog_snapshot": lambda t, start, end: catalogs.queue_catalog(t.feed_documents),
    "daily_storage_snapshot": lambda t, start, end: catalogs.storage_snapshot(t.feed_documents),
    "daily_dataset_usage": lambda t, start, end: popularity.daily_dataset_usage(
        t.tasks, t.task_datasets, start.date(), end.date()),
    "group_popularity": lambda t, start, end: popularity.daily_group_popularity(
        t.tasks, t.task_datasets, start.date(), end.date()),
}


def load_days(t: Tables, target: str, first: date, last: date, mode: str = "replace") -> None:
    """Load the days ``first`` to ``last`` of every scheduled report into ``target/<report>``.

    ``replace`` also empties stored days that have no rows any more; ``skip`` leaves days
    that have rows as they are. Hours outside the job log have no rows.
    """
    if mode not in ("replace", "skip"):
        raise ValueError(f"mode must be replace or skip, not {mode}")
    start, end = (datetime.combine(d, time.min, timezone.utc) for d in (first, last + timedelta(days=1)))
    log_start, log_end = hour_bounds(t.job_status_log, "modificationtime")
    from_hour, to_hour = max(start, log_start), min(end, log_end)
    for name, report in HOURLY.items():
        rows = report(t, from_hour, to_hour) if from_hour < to_hour else report(t, log_start, log_end).limit(0)
        replace_hours(rows, os.path.join(target, name), "start_time", start, end, mode == "skip")
    for name, report in DAILY.items():
        replace_hours(report(t, start, end), os.path.join(target, name), "datetime", start, end, mode == "skip")


def load_placement_days(t: Tables, target: str, first: date, last: date) -> None:
    """Load the days ``first`` to ``last`` of the tables that queue and replica ranking read.

    Each day is replaced as a whole, so queues, datasets and replicas that are gone from it
    disappear, and other days stay untouched. The resource snapshot joins what the first table
    then holds, so the job log is read once.
    """
    start, end = (datetime.combine(d, time.min, timezone.utc) for d in (first, last + timedelta(days=1)))
    days = F.col("datetime").between(F.lit(first), F.lit(last))

    def load(name: str, rows: DataFrame) -> DataFrame:
        path = os.path.join(target, name)
        replace_hours(rows, path, "datetime", start, end)
        return t.spark.read.schema(rows.schema).parquet(path).filter(days)

    queue_days = load("queue_daily_snapshot", queues.queue_daily_snapshot(t.job_status_log, start, end))
    users = load("dataset_task_users", popularity.dataset_task_users(t.jobs, first, last + timedelta(days=1)))
    load("dataset_replicas", snapshots.daily_dataset_replicas(users, t.replicas, t.rules, t.dataset_metadata))
    catalog, storage = (rows.filter(days) for rows in (catalogs.queue_catalog(t.feed_documents),
                                                       catalogs.storage_snapshot(t.feed_documents)))
    load("resource_snapshot", snapshots.resource_snapshot(queue_days, catalog, storage))


def stored_days(spark: SparkSession, target: str, first: date, last: date, names: Iterable[str] = (*HOURLY, *DAILY)) -> DataFrame:
    """Rows that each report's table holds for each day: (report, day, n_rows)."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    slots = days.select(F.explode(F.array(*map(F.lit, names))).alias("report"), "day")
    counts = reduce(DataFrame.unionByName, [
        spark.read.schema("day date").parquet(os.path.join(target, n)).groupBy("day").agg(F.count("*").alias("n"))
        .select(F.lit(n).alias("report"), "day", "n") for n in names])
    return slots.join(counts, ["report", "day"], "left").select("report", "day", F.coalesce("n", F.lit(0)).alias("n_rows"))


def refresh_states(stream: DataFrame, t: Tables, landed: str, checkpoint: str, residency: str, transfers: str) -> None:
    """Keep the stored hourly state residency and transfers current from a job-log stream.

    ``t`` supplies jobs and catalogue documents; every hour up to the newest row is stored.
    """
    def over_log(report: Report) -> LogReport:
        def run(log: DataFrame, start: datetime, end: datetime) -> DataFrame:
            tables = Tables(t.spark, t.folder)
            tables.job_status_log, tables.jobs, tables.feed_documents = log, t.jobs, t.feed_documents
            return report(tables, start, end)
        return run

    reports = {residency: over_log(HOURLY["hourly_state_residency"]),
               transfers: over_log(HOURLY["hourly_transfers_by_nucleus"])}
    stream_refresh_reports(stream, landed, checkpoint, reports, open_hour=True)


def scheduled_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every day of the job log into new tables and list what each day holds."""
    t = Tables(spark, folder)
    start, end = day_bounds(t.job_status_log, "modificationtime")
    first, last = start.date(), (end - timedelta(days=1)).date()
    target = scratch_path(spark, "scheduled")
    load_days(t, target, first, last)
    return stored_days(spark, target, first, last)


def placement_tables_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every day of the job log into new tables for ranking, and list what each day holds."""
    t = Tables(spark, folder)
    start, end = day_bounds(t.job_status_log, "modificationtime")
    first, last = start.date(), (end - timedelta(days=1)).date()
    target = scratch_path(spark, "placement")
    load_placement_days(t, target, first, last)
    return stored_days(spark, target, first, last, PLACEMENT)
