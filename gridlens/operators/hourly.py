"""Hourly per-queue reports built on clipped state intervals.

All of them reuse one pipeline: the job log becomes state intervals (one window per
job), the intervals are exploded into the hours they are visible in, and the rows
are reduced to **one row per hour, queue and job** before any report aggregate. That
reduction is what keeps counts exact (a job re-entering a state, or seen in several
states, never counts twice) and what bounds every later group: the final aggregates
are plain conditional sums over job rows, partially aggregated before their shuffle.

Jobs are looked up as one row per job (see ``consolidate_jobs``), joined on
``pandaid`` after the per-job reduction, so the join input is already small.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.exprs import mean_half_up, round_half_up, seconds
from gridlens.functions.states import EXECUTING, JOB_END, NOT_COMPLETED, WAIT6, WAIT7
from gridlens.operators.intervals import (clip_intervals, collapse_phases, hour_range, lookback_rows,
                                          status_intervals)
from gridlens.operators.jobs import consolidate_jobs

PHASES = ("waiting", "running", "finalizing")
# States with a duration in the residency report: the queued states, then executing.
RESIDENT_STATES = WAIT7 + EXECUTING


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("long")


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _median(c: Column) -> Column:
    """Exact median rounded half up; the aggregate keeps one counter per distinct
    value, and clipped durations are whole seconds within an hour."""
    return round_half_up(F.median(c), 0)


def user_jobs(jobs: DataFrame, columns: Iterable[str], stores: Iterable[str] | None = None,
              ids: DataFrame | None = None) -> DataFrame:
    """One row per user job (``prodsourcelabel = 'user'`` on the winning copy), with
    ``columns`` and the byte counts; ``ids`` restricts the jobs looked up."""
    return consolidate_jobs(jobs, stores, ids, columns=("prodsourcelabel", *columns)).filter(
        F.col("prodsourcelabel") == "user")


def queue_workload_by_user(log: DataFrame, jobs: DataFrame, start: datetime, end: datetime,
                           lookback: timedelta = timedelta(days=2)) -> DataFrame:
    """Hourly user-job workload per queue, share, user, transformation and resource type.

    For the waiting, running and finalizing phases: jobs, input volume, mean (half up)
    and true median of the per-job phase span in the hour. Each job has one outcome per
    hour: ``finished`` when it finished in the hour, ``failed`` when it ended otherwise,
    else ``not_completed``; jobs and volume are given per outcome. A job with no row in
    the job tables, or not a user job, is left out.
    """
    log = lookback_rows(log, start, end, lookback)
    iv = status_intervals(log)
    clipped = clip_intervals(iv, start, end, lookback)
    phases = collapse_phases(clipped, keys=("computingsite",))
    p = F.col("phase")
    per_job = phases.groupBy("start_time", "end_time", "pandaid", "computingsite").agg(
        *[F.max(F.when(p == ph, F.col("duration"))).alias(f"d_{ph}") for ph in PHASES],
        F.max(F.when(p == "finished", 2).when(p.isin(*NOT_COMPLETED), 1).otherwise(0)).alias("_end"))
    per_job = per_job.withColumn(
        "outcome", F.when(F.col("_end") == 2, "finished").when(F.col("_end") == 1, "failed")
        .otherwise("not_completed"))
    keys = ["gshare", "produsername", "transformation", "resource_type"]
    j = user_jobs(jobs, keys, ids=log).select("pandaid", *keys, F.col("inputfilebytes").alias("bytes"))
    df = per_job.join(j, "pandaid")
    aggs = []
    for ph in PHASES:
        d = F.col(f"d_{ph}")
        aggs += [F.count(d).alias(f"{ph}_jobs"),
                 _sum0(F.when(d.isNotNull(), F.col("bytes"))).alias(f"{ph}_input_volume"),
                 mean_half_up(F.sum(d), F.count(d)).alias(f"avg_{ph}_duration"),
                 _median(d).alias(f"median_{ph}_duration")]
    for oc in ("finished", "failed", "not_completed"):
        aggs += [_count_if(F.col("outcome") == oc).alias(f"{oc}_jobs"),
                 _sum0(F.when(F.col("outcome") == oc, F.col("bytes"))).alias(f"{oc}_input_volume")]
    out = df.groupBy("start_time", "end_time", "computingsite", *keys).agg(*aggs)
    fill = [c for c in out.columns if c.startswith(("avg_", "median_"))]
    return out.fillna(0.0, subset=fill)


def _entry_exit_hours(iv: DataFrame, start: datetime, end: datetime, lookback: timedelta,
                      terminal: Iterable[str] = JOB_END) -> DataFrame:
    """Hours of [start, end) in which an interval begins or ends, clipped to them.

    A row that is still open at the end of an hour (no next change before it) counts
    only in the hour it began, so a row is visible in at most two hours: the one it
    began in and the one its next change falls in, if that change lies within the
    lookback. The explode therefore has at most two elements per row.
    """
    s0, e0 = hour_range(start, end)
    one_hour = F.expr("INTERVAL 1 HOUR")
    look = F.expr(f"INTERVAL {int(lookback.total_seconds())} SECONDS")
    t, nxt = F.col("modificationtime"), F.col("next_time")
    is_end = F.col("jobstatus").isin(*list(terminal))
    h_begin = F.date_trunc("hour", t)
    h_next = F.when(~is_end & nxt.isNotNull() & (nxt < F.date_trunc("hour", t + look) + one_hour),
                    F.date_trunc("hour", nxt))
    hours = F.array_distinct(F.filter(F.array(h_begin, h_next), lambda h: h.isNotNull()))
    hour_end = F.col("start_time") + one_hour
    clip_start = F.greatest(t, F.col("start_time"))
    clip_end = F.when(is_end, clip_start).otherwise(F.least(F.coalesce(nxt, hour_end), hour_end))
    return (iv.filter((t < F.lit(e0)) & (t >= F.lit(s0) - look))
            .withColumn("start_time", F.explode(hours))
            .filter((F.col("start_time") >= F.lit(s0)) & (F.col("start_time") < F.lit(e0)))
            .withColumn("end_time", hour_end)
            .withColumn("clip_start", clip_start)
            .withColumn("clip_end", clip_end)
            .withColumn("duration", seconds("clip_start", "clip_end")))


# Job attributes carried by the per-job phase rows.
PHASE_JOB_ATTRS = ("jeditaskid", "produsername", "gshare", "resource_type", "transformation",
                   "processingtype", "proddblock", "cloud", "nucleus")


def job_phase_hours(log: DataFrame, jobs: DataFrame, start: datetime, end: datetime,
                    lookback: timedelta = timedelta(days=21)) -> DataFrame:
    """One row per hour, user job, queue and phase (waiting, executing).

    ``duration`` is the phase's span in the hour; ``final_status`` is the end state the
    job entered in that hour (the last one if several), else NULL. An interval still
    open at the end of an hour counts only in the hour it began. Adds nine job
    attributes and the input and output bytes.
    """
    log = lookback_rows(log, start, end, lookback)
    iv = status_intervals(log)
    rows = _entry_exit_hours(iv, start, end, lookback)
    s = F.col("jobstatus")
    phase = F.when(s.isin(*(WAIT7 + ("waiting",))), F.lit("waiting")).when(
        s.isin(*EXECUTING), F.lit("executing"))
    keys = ["start_time", "end_time", "pandaid", "computingsite"]
    spans = (rows.withColumn("phase", phase).filter(F.col("phase").isNotNull())
             .groupBy(*keys, "phase")
             .agg(seconds(F.min("clip_start"), F.max("clip_end")).alias("duration")))
    finals = (rows.filter(s.isin(*JOB_END)).groupBy(*keys)
              .agg(F.max_by("jobstatus", F.struct("modificationtime", "jobstatus")).alias("final_status")))
    j = user_jobs(jobs, PHASE_JOB_ATTRS, ids=log).select("pandaid", *PHASE_JOB_ATTRS, "inputfilebytes", "outputfilebytes")
    out = spans.join(finals, keys, "left").join(j, "pandaid")
    return out.select(*keys, "phase", "duration", "final_status", *PHASE_JOB_ATTRS,
                      "inputfilebytes", "outputfilebytes")


def queue_state_residency(log: DataFrame, jobs: DataFrame, start: datetime, end: datetime,
                          lookback: timedelta = timedelta(days=4)) -> DataFrame:
    """Per hour, queue, label, resource type and share: jobs per raw state.

    For the eleven queued and executing states, the mean clipped duration and the mean
    ``total_duration`` (from the unclipped start), each job's repeat visits averaged
    first. ``running_slots`` sums the running jobs' ``actualcorecount``,
    ``avg_running_cpu`` is their mean ``cpuconsumptiontime``; ``not_completed_jobs`` =
    failed + closed + cancelled. Jobs absent from the job tables keep NULL attributes.
    """
    log = lookback_rows(log, start, end, lookback)
    iv = status_intervals(log)
    clipped = clip_intervals(iv, start, end, lookback)
    keys = ["start_time", "end_time", "pandaid", "computingsite", "prodsourcelabel"]
    per_job_state = clipped.groupBy(*keys, "jobstatus").agg(
        F.avg("duration").alias("d"), F.avg("total_duration").alias("td"))
    s = F.col("jobstatus")
    per_job = per_job_state.groupBy(*keys).agg(
        *[F.max(F.when(s == st, F.col("d"))).alias(f"d_{st}") for st in RESIDENT_STATES],
        *[F.max(F.when(s == st, F.col("td"))).alias(f"td_{st}") for st in RESIDENT_STATES],
        *[F.max(F.when(s == st, F.lit(1))).alias(f"e_{st}") for st in JOB_END])
    j = consolidate_jobs(jobs, ids=log, columns=("resource_type", "gshare", "actualcorecount", "cpuconsumptiontime")).select(
        "pandaid", "resource_type", "gshare", "actualcorecount",
                                      "cpuconsumptiontime")
    df = per_job.join(j, "pandaid", "left")
    aggs = []
    for st in RESIDENT_STATES:
        d = F.col(f"d_{st}")
        aggs += [F.count(d).alias(f"{st}_jobs"),
                 round_half_up(F.avg(d), 0).alias(f"avg_{st}_duration"),
                 round_half_up(F.avg(F.col(f"td_{st}")), 0).alias(f"avg_{st}_total_duration")]
    for st in JOB_END:
        aggs.append(F.count(F.col(f"e_{st}")).alias(f"{st}_jobs"))
    running = F.col("d_running").isNotNull()
    aggs += [_sum0(F.when(running, F.col("actualcorecount"))).alias("running_slots"),
             round_half_up(F.avg(F.when(running, F.col("cpuconsumptiontime"))), 0).alias("avg_running_cpu")]
    out = df.groupBy("start_time", "end_time", "computingsite", "prodsourcelabel",
                     "resource_type", "gshare").agg(*aggs)
    out = out.withColumn("not_completed_jobs",
                         sum((F.col(f"{st}_jobs") for st in NOT_COMPLETED), F.lit(0)).cast("long"))
    fill = [c for c in out.columns if c.startswith("avg_")]
    return out.fillna(0.0, subset=fill)


def queue_state_entries(log: DataFrame, jobs: DataFrame, start: datetime, end: datetime,
                        lookback: timedelta = timedelta(days=4)) -> DataFrame:
    """Per hour and the residency keys: states **entered** in the hour.

    For each queued (six states) and executing state: jobs that entered it in the hour
    and their mean clipped duration (repeat entries averaged per job first). Each job
    has one outcome per hour, as in the by-user workload: finished, failed or
    not_completed.
    """
    log = lookback_rows(log, start, end, lookback)
    iv = status_intervals(log)
    clipped = clip_intervals(iv, start, end, lookback).filter(
        F.col("modificationtime") >= F.col("start_time"))
    keys = ["start_time", "end_time", "pandaid", "computingsite", "prodsourcelabel"]
    s = F.col("jobstatus")
    states = WAIT6 + EXECUTING
    per_job = clipped.groupBy(*keys).agg(
        *[F.avg(F.when(s == st, F.col("duration"))).alias(f"d_{st}") for st in states],
        F.max(F.when(s == "finished", 2).when(s.isin(*NOT_COMPLETED), 1).otherwise(0)).alias("_end"))
    j = consolidate_jobs(jobs, ids=log, columns=("resource_type", "gshare")).select("pandaid", "resource_type", "gshare")
    df = per_job.join(j, "pandaid", "left")
    aggs = []
    for st in states:
        d = F.col(f"d_{st}")
        aggs += [F.count(d).alias(f"{st}_jobs"), round_half_up(F.avg(d), 0).alias(f"avg_{st}_duration")]
    e = F.col("_end")
    aggs += [_count_if(e == 2).alias("finished_jobs"), _count_if(e == 1).alias("failed_jobs"),
             _count_if(e == 0).alias("not_completed_jobs")]
    out = df.groupBy("start_time", "end_time", "computingsite", "prodsourcelabel",
                     "resource_type", "gshare").agg(*aggs)
    return out.fillna(0.0, subset=[c for c in out.columns if c.startswith("avg_")])
