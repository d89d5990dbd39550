"""Ready-to-run backfill and streaming jobs over a folder of input tables.

The job log is read as a stream (``job_status_log``, one file or a folder of files, in the
order they were stored). All files that have arrived form one batch, so days that many of them
touch are recomputed once. Outputs, checkpoints and the landed log go to fresh folders
under the session's checkpoint directory, and each job returns its output table as
read back.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gridlens.functions.states import JOB_END
from gridlens.operators import catalogs, queues
from gridlens.operators.catalogs import enrich_queues
from gridlens.operators.hourly import RESIDENT_STATES
from gridlens.plans import scheduled
from gridlens.plans.periods import hour_bounds
from gridlens.sources import sinks
from gridlens.sources.tables import Tables, use_utc
from gridlens.streaming import refresh, status_stream

LOG_GLOB = "job_status_log*.parquet"


def stream_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-queue user job counts from the log read as a stream (closed hours)."""
    use_utc(spark)
    return status_stream.run_status_counts(spark, folder, sinks.scratch_path(spark, "status_counts"),
                                           sinks.scratch_path(spark, "status_counts_checkpoint"), LOG_GLOB)


def _workload_report(t: Tables):
    catalog = catalogs.queue_catalog(t.feed_documents)
    jobs = t.jobs

    def report(log: DataFrame, start, end) -> DataFrame:
        wl = queues.queue_workload(log, jobs, start, end)
        return enrich_queues(wl, catalog, "start_time", end.date())

    return report


def backfill_queue_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Load the hourly workload of the whole log, then backfill its last four days in
    one job, replacing those hours; returns the stored table."""
    t = Tables(spark, folder)
    log = t.job_status_log
    start, end = hour_bounds(log, "modificationtime")
    report = _workload_report(t)
    target = sinks.scratch_path(spark, "workload")
    refresh.backfill(lambda s, e: report(log, s, e), start, end, target)
    refresh.backfill(lambda s, e: report(log, s, e), max(start, end - timedelta(days=4)), end, target)
    return spark.read.parquet(target).drop("day")


def stream_refresh_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Land the log stream and keep the hourly workload of closed hours current; returns the stored table."""
    t = Tables(spark, folder)
    stream = status_stream.read_log_stream(spark, folder, LOG_GLOB)
    target = sinks.scratch_path(spark, "workload")
    refresh.stream_refresh(stream, sinks.scratch_path(spark, "landed_log"), target,
                           sinks.scratch_path(spark, "refresh_checkpoint"), _workload_report(t))
    return spark.read.parquet(target).drop("day")


STATE_COLUMNS = (
    "start_time", "end_time", "queue", "prodsourcelabel", "gshare", "resource_type",
    *[f"{s}_jobs" for s in (*RESIDENT_STATES, *JOB_END, "not_completed")], "running_slots", "cpuconsumptiontime",
    *[f"avg_{s}_{kind}" for s in RESIDENT_STATES for kind in ("duration", "total_duration")],
    "site", "cloud", "tier_level", "status", "state", "cric_resource_type", "region", "architecture", "instruction", "processor_type")


def stream_refresh_states(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log as a stream into stored hourly residency and transfer tables; returns the
    residency table."""
    t = Tables(spark, folder)
    residency = sinks.scratch_path(spark, "residency")
    scheduled.refresh_states(status_stream.read_log_stream(spark, folder, LOG_GLOB), t,
                             sinks.scratch_path(spark, "landed_log"), sinks.scratch_path(spark, "states_checkpoint"),
                             residency, sinks.scratch_path(spark, "transfers"))
    renamed = {"computingsite": "queue", "avg_running_cpu": "cpuconsumptiontime", "arch": "architecture",
               "instr": "instruction", "type": "processor_type"}
    return spark.read.parquet(residency).withColumnsRenamed(renamed).select(*STATE_COLUMNS)
