"""Ready-to-run job and task timing reports over a folder of input tables.

Each covers the whole history of its input in one job: the window is the span of the
data, and periodic roll-ups carry their day as a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import catalogs, timings
from gridlens.operators.catalogs import enrich_queues
from gridlens.plans.periods import hour_bounds
from gridlens.sources.tables import Tables


def _job_timings(t: Tables) -> DataFrame:
    start, end = hour_bounds(t.jobs, "modificationtime")
    jt = timings.job_timings(t.jobs, t.job_status_log, t.files, t.task_attempts, start, end)
    return enrich_queues(jt, catalogs.queue_catalog(t.feed_documents), "last_change", end.date(), how="inner")


def job_timings(spark: SparkSession, folder: str) -> DataFrame:
    """Timings of finished human analysis jobs, enriched with queue attributes."""
    return _job_timings(Tables(spark, folder))


def job_timings_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily roll-up of the job timings with byte-weighted mean times."""
    return timings.job_timings_rollup(_job_timings(Tables(spark, folder)))


def task_timings(spark: SparkSession, folder: str) -> DataFrame:
    """Per attempt of done human analysis tasks: entries, seconds per state, inputs."""
    t = Tables(spark, folder)
    start, end = hour_bounds(t.tasks, "modificationtime")
    return timings.task_timings(t.tasks, t.task_datasets, t.task_status_log, t.task_attempts, start, end)


def rerefined_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Per renumbered attempt of re-refined ended analysis tasks."""
    t = Tables(spark, folder)
    start, end = hour_bounds(t.tasks, "modificationtime")
    return timings.rerefined_attempts(t.tasks, t.task_status_log, start, end)


def task_attempt_timings(spark: SparkSession, folder: str) -> DataFrame:
    """Per attempt of ended analysis tasks on physics inputs."""
    t = Tables(spark, folder)
    start, end = hour_bounds(t.tasks, "modificationtime")
    return timings.task_attempt_timings(t.tasks, t.task_datasets, t.task_status_log, start, end)


def long_task_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs of long analysis tasks in start order, past the 80,000 s span."""
    t = Tables(spark, folder)
    start, end = hour_bounds(t.tasks, "modificationtime")
    return timings.long_task_jobs(t.tasks, t.jobs, start, end)
