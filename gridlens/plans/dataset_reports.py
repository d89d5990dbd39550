"""Ready-to-run dataset processing reports over a folder of input tables.

Each covers the whole history of its input in one job; daily reports carry the day
as a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import processing
from gridlens.plans.periods import hour_bounds
from gridlens.sources.tables import Tables


def dataset_job_processing(spark: SparkSession, folder: str) -> DataFrame:
    """Per running row of finished long-archive user jobs on clean physics datasets."""
    t = Tables(spark, folder)
    start, end = hour_bounds(t.jobs, "modificationtime")
    return processing.dataset_job_processing(t.jobs, t.job_status_log, t.files, t.task_datasets, start, end)


def processing_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Daily processing throughput per queue, cloud, project and file type."""
    t = Tables(spark, folder)
    start, end = hour_bounds(t.jobs, "modificationtime")
    return processing.processing_throughput(t.jobs, t.job_status_log, t.files, start, end)


def dataset_queue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, day and queue: analysis tasks, jobs and times around running rows."""
    t = Tables(spark, folder)
    start, end = hour_bounds(t.tasks, "modificationtime")
    return processing.dataset_queue_daily(t.tasks, t.task_datasets, t.jobs, t.job_status_log, start, end)


def dataset_attempt_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per task, dataset, attempt, queue and job state of ended analysis tasks."""
    t = Tables(spark, folder)
    start, end = hour_bounds(t.tasks, "modificationtime")
    return processing.dataset_attempt_history(t.tasks, t.task_datasets, t.jobs, t.files, t.task_status_log,
                                              start, end)
