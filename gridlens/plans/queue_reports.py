"""Ready-to-run queue reports over a folder of input tables (hourly and trailing).

Hourly reports cover every hour of the job log in one job; trailing and point-in-time
reports run at ``at`` = the hour after the newest log row, as a scheduled run sees it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import catalogs, hourly, queues, utilization
from gridlens.operators.catalogs import enrich_queues
from gridlens.plans.periods import day_bounds, hour_bounds
from gridlens.sources import sinks
from gridlens.sources.tables import Tables
from gridlens.streaming import refresh


def queue_workload_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly user-job workload per queue, share, user, transformation and resource type."""
    t = Tables(spark, folder)
    start, end = hour_bounds(t.job_status_log, "modificationtime")
    return hourly.queue_workload_by_user(t.job_status_log, t.jobs, start, end)


def job_phase_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, user job, queue and phase: span, final status and job attributes."""
    t = Tables(spark, folder)
    start, end = hour_bounds(t.job_status_log, "modificationtime")
    return hourly.job_phase_hours(t.job_status_log, t.jobs, start, end)


def hourly_state_residency(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly jobs and mean durations per raw state, with catalogue and architecture."""
    t = Tables(spark, folder)
    start, end = hour_bounds(t.job_status_log, "modificationtime")
    res = hourly.queue_state_residency(t.job_status_log, t.jobs, start, end)
    docs = t.feed_documents
    return enrich_queues(res, catalogs.queue_catalog(docs), "start_time", end.date(),
                         architectures=catalogs.queue_architectures(docs))


def queue_state_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts and mean durations of the states entered in each hour."""
    t = Tables(spark, folder)
    start, end = hour_bounds(t.job_status_log, "modificationtime")
    return hourly.queue_state_entries(t.job_status_log, t.jobs, start, end)


def queue_volume_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly state entries, volumes and ratios of user jobs on physics datasets."""
    t = Tables(spark, folder)
    start, end = hour_bounds(t.job_status_log, "modificationtime")
    return utilization.queue_volume_metrics(t.job_status_log, t.jobs, t.files, start, end)


def queue_start_delay_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly state volumes with creation-to-start delays per state."""
    t = Tables(spark, folder)
    start, end = hour_bounds(t.job_status_log, "modificationtime")
    return utilization.queue_start_delay_metrics(t.job_status_log, t.jobs, t.files, start, end)


def queue_dwell_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly state entries, volumes and dwell times of user jobs."""
    t = Tables(spark, folder)
    start, end = hour_bounds(t.job_status_log, "modificationtime")
    return utilization.queue_dwell_metrics(t.job_status_log, t.jobs, t.files, start, end)


def queue_phase_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly queued and executing spans, outcomes and ratios of user jobs."""
    t = Tables(spark, folder)
    start, end = hour_bounds(t.job_status_log, "modificationtime")
    return utilization.queue_phase_metrics(t.job_status_log, t.jobs, start, end)


def queue_runtime_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Running-time weighted utilization per queue for every hour of the last four days."""
    log = Tables(spark, folder).job_status_log
    _, at = hour_bounds(log, "modificationtime")
    return utilization.queue_runtime_weighted(log, at - timedelta(hours=96), at, hours=1)


def open_jobs_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog at the end of every day of the log, stored by day."""
    log = Tables(spark, folder).job_status_log
    start, end = day_bounds(log, "modificationtime")
    backlog = queues.open_jobs_daily(log, (end - timedelta(days=1)).date())
    path = sinks.scratch_path(spark, "open_jobs")
    refresh.replace_hours(backlog, path, "day", start, end)
    return spark.read.schema(backlog.schema).parquet(path).select(*backlog.columns)


def queue_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Scorecard of user jobs per queue over the last day of the job records."""
    t = Tables(spark, folder)
    _, at = hour_bounds(t.jobs, "modificationtime")
    return utilization.queue_scorecard(t.jobs, t.job_status_log, at)


def running_slots_by_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean running slots per queue over all monitoring samples."""
    s = Tables(spark, folder).slot_samples
    start, end = hour_bounds(s, "timestamp")
    return queues.running_slots_by_queue(s, start, end)
