"""Ready-to-run snapshot joins and rankings over a folder of input tables.

Rankings score the last whole day (or hour) of the data against the days (or hours)
before it; the snapshots they read are computed over the whole history in one job and
staged under the session's checkpoint directory, which also cuts their lineage.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import catalogs, processing, ranking, snapshots, utilization
from gridlens.operators.catalogs import enrich_queues
from gridlens.operators.replicas import dataset_replicas
from gridlens.plans.periods import day_bounds, hour_bounds, last_day
from gridlens.plans.reports import dataset_task_users
from gridlens.plans.timing_reports import job_timings
from gridlens.sources.sinks import staged
from gridlens.sources.tables import Tables
from gridlens.operators.queues import queue_daily_snapshot


def _daily_snapshots(t: Tables) -> DataFrame:
    start, end = day_bounds(t.job_status_log, "modificationtime")
    return queue_daily_snapshot(t.job_status_log, start, end)


def _resource_snapshot(t: Tables) -> DataFrame:
    docs = t.feed_documents
    return snapshots.resource_snapshot(_daily_snapshots(t), catalogs.queue_catalog(docs),
                                       catalogs.storage_snapshot(docs))


def resource_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Daily queue snapshots joined to the same day's catalogue and storage measures."""
    return _resource_snapshot(Tables(spark, folder))


def dataset_access_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Daily dataset usage rows joined to the day's catalogue and replicas accessed that day."""
    t = Tables(spark, folder)
    return snapshots.dataset_access_snapshot(dataset_task_users(t.spark, t.folder), catalogs.queue_catalog(t.feed_documents),
                                             t.replicas, t.rules, t.dataset_metadata)


def replica_usage_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's used-dataset replicas x queues at their endpoint, with that day's usage."""
    t = Tables(spark, folder)
    start, end = hour_bounds(t.tasks, "modificationtime")
    usage = processing.dataset_queue_daily(t.tasks, t.task_datasets, t.jobs, t.job_status_log, start, end)
    return snapshots.replica_usage_snapshot(dataset_task_users(t.spark, t.folder), catalogs.queue_catalog(t.feed_documents),
                                            t.replicas, t.rules, t.dataset_metadata, usage)


def _enhanced(t: Tables, grain: str) -> DataFrame:
    start, end = hour_bounds(t.job_status_log, "modificationtime")
    util = utilization.queue_status_by_cpu_periods(t.job_status_log, t.jobs, start, end, "hour")
    util = enrich_queues(util, catalogs.queue_catalog(t.feed_documents), "period", end.date(), how="inner")
    return utilization.queue_utilization_enhanced(util, job_timings(t.spark, t.folder), grain)


def queue_utilization_enhanced(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-CPU queue utilization joined with the timings of jobs that ended that day."""
    return _enhanced(Tables(spark, folder), "day")


def _enriched_snapshots(t: Tables) -> DataFrame:
    snaps = _daily_snapshots(t)
    last = (day_bounds(t.job_status_log, "modificationtime")[1]).date()
    return enrich_queues(snaps, catalogs.queue_catalog(t.feed_documents), "datetime", last, how="inner")


def queue_weights_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Queue weights of the last day of the log against the week before it."""
    t = Tables(spark, folder)
    snaps = staged(_enriched_snapshots(t))
    at = last_day(snaps, "datetime") + timedelta(days=1)
    return ranking.queue_weights_daily(snaps, at)


def resource_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Queue and endpoint weights of the last day of the resource snapshots."""
    res = staged(_resource_snapshot(Tables(spark, folder)))
    at = last_day(res, "datetime") + timedelta(days=1)
    return ranking.resource_weights(res, at)


def route_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Route weights from source sites to queues and endpoints on the last resource day."""
    t = Tables(spark, folder)
    res = staged(_resource_snapshot(t))
    at = last_day(res, "datetime") + timedelta(days=1)
    return ranking.route_weights(res, catalogs.site_distances(t.feed_documents), at)


def queue_weights_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly queue weights per queue and CPU type for the newest hour with job timings."""
    t = Tables(spark, folder)
    enhanced = staged(_enhanced(t, "hour"))
    snaps = staged(_daily_snapshots(t))
    _, at = hour_bounds(enhanced, "period")
    return ranking.queue_weights_hourly(enhanced, snaps, at)


def _weighted(t: Tables, hours: int) -> tuple[DataFrame, object]:
    log = t.job_status_log
    _, at = hour_bounds(log, "modificationtime")
    w = utilization.queue_runtime_weighted(log, at - timedelta(hours=hours), at, hours=1)
    return w, at


def queue_weights_load(spark: SparkSession, folder: str) -> DataFrame:
    """Current and historical load weights per queue at the end of the log."""
    w, at = _weighted(Tables(spark, folder), 96)
    return ranking.queue_weights_load(staged(w), at)


def queue_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Grid queue classes at the end of the log against the week before."""
    t = Tables(spark, folder)
    w, at = _weighted(t, 24 * 7)
    w = enrich_queues(w, catalogs.queue_catalog(t.feed_documents), "tstart", at.date(), how="inner")
    return ranking.queue_classes(staged(w), at)


def placement_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Destinations with queue metrics for every dataset with a primary replica."""
    t = Tables(spark, folder)
    names = t.replicas.select(F.col("name").alias("datasetname")).distinct()
    reps = dataset_replicas(names, t.replicas, t.rules, t.dataset_metadata, None)
    docs = t.feed_documents
    metrics = staged(_enriched_snapshots(t))
    at = last_day(metrics, "datetime") + timedelta(days=1)
    return ranking.placement_candidates(reps, catalogs.endpoint_sites(docs), catalogs.site_distances(docs),
                                        metrics, at)
