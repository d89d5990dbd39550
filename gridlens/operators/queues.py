"""Queue reports: load, residency, state counts, waits and shares per queue.

The hourly reports (workload, residency, transfers, phases) share one pipeline:
status intervals -> hourly clipping -> per-job phase spans -> one conditional
aggregate per report key. A whole range of hours is computed in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.exprs import mean_half_up, ratio, round_half_up, seconds
from gridlens.functions.frames import with_scalars
from gridlens.functions.states import FINALIZING, JOB_END, NOT_COMPLETED, WAIT4, WAIT4S, lifecycle_rank
from gridlens.operators.intervals import (clip_intervals, collapse_phases, dedupe_log,
                                          lookback_rows, status_intervals)
from gridlens.operators.jobs import consolidate_jobs

PHASES = ("waiting", "running", "finalizing")


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("long")


def _median_half_up(c: Column) -> Column:
    return round_half_up(F.median(c), 0)


def queue_workload(log: DataFrame, jobs: DataFrame, start: datetime, end: datetime,
                   lookback: timedelta = timedelta(days=4)) -> DataFrame:
    """Hourly workload per queue, label and resource type for the hours of [start, end).

    For the waiting, running and finalizing phases: job count, input volume (sum of
    ``inputfilebytes``), mean duration rounded half up and true median duration over
    the jobs; for each end state: job count and volume. ``running_slots`` sums the
    running jobs' ``actualcorecount``; ``not_completed_jobs`` = failed + closed +
    cancelled. Missing values are 0.

    Jobs come from every store, one row per job; a job missing from the job tables
    keeps its log rows under a NULL resource type.

    Memory: the median holds each group's distinct durations, and a clipped duration
    is a whole number of seconds within one hour, so at most 3,601 values per group.
    """
    rows = lookback_rows(log, start, end, lookback)
    clipped = clip_intervals(status_intervals(rows), start, end, lookback)
    phases = collapse_phases(clipped)
    j = consolidate_jobs(jobs, ids=rows, columns=("resource_type", "actualcorecount")).select(
        "pandaid", "resource_type", "actualcorecount", "inputfilebytes")
    df = phases.join(j, "pandaid", "left").withColumn(
        "bytes", F.coalesce("inputfilebytes", F.lit(0)))
    p = F.col("phase")
    aggs = []
    for ph in PHASES:
        aggs += [
            _count_if(p == ph).alias(f"{ph}_jobs"),
            _sum0(F.when(p == ph, F.col("bytes"))).alias(f"{ph}_input_volume"),
            F.sum(F.when(p == ph, F.col("duration"))).alias(f"_{ph}_sum"),
            _median_half_up(F.when(p == ph, F.col("duration"))).alias(f"median_{ph}_duration"),
        ]
    for st in JOB_END:
        aggs += [_count_if(p == st).alias(f"{st}_jobs"),
                 _sum0(F.when(p == st, F.col("bytes"))).alias(f"{st}_input_volume")]
    aggs.append(_sum0(F.when(p == "running", F.col("actualcorecount"))).alias("running_slots"))
    keys = ["start_time", "end_time", "computingsite", "prodsourcelabel", "resource_type"]
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("running_jobs"), F.col("running_slots")]
    for ph in PHASES:
        cols += [
            F.coalesce(mean_half_up(f"_{ph}_sum", f"{ph}_jobs"), F.lit(0.0)).alias(f"avg_{ph}_duration"),
            F.coalesce(F.col(f"median_{ph}_duration"), F.lit(0.0)).alias(f"median_{ph}_duration"),
        ]
    cols += [F.col(f"{ph}_jobs") for ph in PHASES if ph != "running"]
    cols += [F.col(f"{st}_jobs") for st in JOB_END]
    cols.append(sum((F.col(f"{st}_jobs") for st in NOT_COMPLETED), F.lit(0)).cast("long")
                .alias("not_completed_jobs"))
    cols += [F.col(f"{ph}_input_volume") for ph in PHASES]
    cols += [F.col(f"{st}_input_volume") for st in JOB_END]
    return out.select(*cols)


def _ratios(queued: Column, running: Column, finished: Column, completed: Column,
            digits: int = 4) -> list[Column]:
    """utilization = queued / completed, fullness = queued / running,
    efficiency = finished / completed; half up, 0 on a zero divisor."""
    return [ratio(queued, completed, digits).alias("utilization"),
            ratio(queued, running, digits).alias("fullness"),
            ratio(finished, completed, digits).alias("efficiency")]


def _state_group_counts(df: DataFrame, keys: list[str], groups: dict[str, Iterable[str]]) -> DataFrame:
    """Distinct jobs per key and state group.

    Rows are first reduced to one per key, job and group, so the counts that follow
    are plain conditional counts (no multiplied rows from several distinct counts).
    """
    g = F.lit(None).cast("string")
    for name, states in reversed(list(groups.items())):
        g = F.when(F.col("jobstatus").isin(*list(states)), F.lit(name)).otherwise(g)
    slim = df.withColumn("_g", g).filter(F.col("_g").isNotNull()).select(*keys, "pandaid", "_g").distinct()
    return slim.groupBy(*keys).agg(*[_count_if(F.col("_g") == n).alias(n) for n in groups])


def _counted(extra: dict[str, Iterable[str]] | None = None, queued: Iterable[str] = WAIT4) -> dict:
    groups = {"queued": tuple(queued), "running": ("running",)}
    groups.update(extra or {})
    groups.update({s: (s,) for s in JOB_END})
    return groups


def _with_completed_and_ratios(df: DataFrame, lead_cols: list[str], count_cols: list[str]) -> DataFrame:
    completed = sum((F.col(s) for s in JOB_END), F.lit(0)).cast("long")
    return df.select(*lead_cols, *count_cols, completed.alias("completed")).select(
        *lead_cols, *count_cols, "completed",
        *_ratios(F.col("queued"), F.col("running"), F.col("finished"), F.col("completed")))


def queue_status_counts(log: DataFrame, since: datetime, grain: str = "hour") -> DataFrame:
    """Distinct user jobs per queue and period entering queued, running and end states.

    ``grain`` is ``day`` or ``hour`` (UTC). Repeated rows count once; the three ratios
    are rounded half up to 4 decimals and are 0 on a zero divisor.
    """
    df = (log.filter((F.col("prodsourcelabel") == "user") & (F.col("modificationtime") >= F.lit(since)))
          .withColumn("period", F.date_trunc(grain, "modificationtime")))
    groups = _counted()
    counts = _state_group_counts(df, ["computingsite", "period"], groups)
    return _with_completed_and_ratios(counts, ["computingsite", "period"], list(groups))


def queue_status_trailing(log: DataFrame, at: datetime,
                          horizons: Iterable[int] = (1, 3, 6, 12, 24)) -> DataFrame:
    """Distinct user jobs per queue over trailing horizons ``[H - n hours, H)``.

    ``H`` is ``at`` truncated to the hour; each row is counted once for every horizon
    that contains it, in one pass over the longest horizon.
    """
    hs = sorted({int(h) for h in horizons})
    top = at.replace(minute=0, second=0, microsecond=0)
    t = F.col("modificationtime")
    df = (log.filter((F.col("prodsourcelabel") == "user") & (t < F.lit(top))
                     & (t >= F.lit(top - timedelta(hours=hs[-1]))))
          .withColumn("interval_hours", F.explode(F.filter(
              F.array(*[F.lit(h).cast("long") for h in hs]),
              lambda n: t >= F.lit(top) - F.make_dt_interval(hours=n.cast("int"))))))
    groups = _counted({s: (s,) for s in FINALIZING}, queued=WAIT4S)
    counts = _state_group_counts(df, ["interval_hours", "computingsite"], groups)
    out = _with_completed_and_ratios(counts, ["interval_hours", "computingsite"], list(groups))
    return out.select(F.lit(top).alias("datetime"), *out.columns)


def queue_status_by_cpu(log: DataFrame, jobs: DataFrame, at: datetime, hours: int = 1,
                        minutes: int | None = None) -> DataFrame:
    """Distinct archived jobs per queue and CPU type over ``[H - hours, H)``.

    With ``minutes``, the window is instead the last whole slot of that many minutes
    counted from the top of ``at``'s hour (at 10:37 with 15 minutes: [10:15, 10:30)).
    Log rows of any label; the job must be in the recent or long archive (one row per
    job, recent winning) and archived before the window ends. Queue and CPU type are
    the job's.
    """
    hour = at.replace(minute=0, second=0, microsecond=0)
    if minutes:
        top = hour + timedelta(minutes=(at.minute // minutes) * minutes)
        lo = top - timedelta(minutes=minutes)
    else:
        top = hour
        lo = top - timedelta(hours=hours)
    j = (consolidate_jobs(jobs, stores=("recent", "archive"),
                          columns=("computingsite", "cpuconsumptionunit", "modificationtime"))
         .filter(F.col("modificationtime") < F.lit(top))
         .select("pandaid", "computingsite", "cpuconsumptionunit"))
    rows = (log.filter((F.col("modificationtime") >= F.lit(lo)) & (F.col("modificationtime") < F.lit(top)))
            .select("pandaid", "jobstatus").join(j, "pandaid"))
    groups = _counted({"transferring": ("transferring",)})
    keys = ["computingsite", "cpuconsumptionunit"]
    counts = _state_group_counts(rows, keys, groups)
    out = _with_completed_and_ratios(counts, keys, list(groups))
    return out.select(F.lit(top).alias("datetime"), *out.columns)


def _pair_stats(df: DataFrame, keys: list[str], value: str, suffix: str,
                with_stddev: bool = True) -> DataFrame:
    """mean, median, max, min, mode (smallest of the most frequent) and sample
    standard deviation (0 for one value) of whole seconds, each rounded half up."""
    v = F.col(value)
    aggs = [
        mean_half_up(F.sum(v), F.count(v)).alias(f"mean_{suffix}"),
        _median_half_up(v).alias(f"median_{suffix}"),
        F.max(v).cast("double").alias(f"max_{suffix}"),
        F.min(v).cast("double").alias(f"min_{suffix}"),
        F.mode(v, True).cast("double").alias(f"mode_{suffix}"),
    ]
    if with_stddev:
        aggs.append(F.when(F.count(v) == 1, F.lit(0.0))
                    .otherwise(round_half_up(F.stddev_samp(v), 0)).alias(f"stddev_{suffix}"))
    return df.groupBy(*keys).agg(*aggs)


def _pairs(log: DataFrame, states: tuple[str, str], since: datetime | None, direction: str) -> DataFrame:
    """User rows in two states, with the seconds from the previous row (``lag``) or to
    the next row (``lead``) of the same job and queue."""
    df = dedupe_log(log).filter((F.col("prodsourcelabel") == "user") & F.col("jobstatus").isin(*states))
    if since is not None:
        df = df.filter(F.col("modificationtime") >= F.lit(since))
    w = Window.partitionBy("pandaid", "computingsite").orderBy(
        "modificationtime", lifecycle_rank(F.col("jobstatus")))
    if direction == "lag":
        df = df.withColumn("other", F.lag("modificationtime").over(w))
        return df.withColumn("secs", seconds("other", "modificationtime"))
    df = df.withColumn("other", F.lead("modificationtime").over(w))
    return df.withColumn("secs", seconds("modificationtime", "other"))


def queue_wait_stats(log: DataFrame, since: datetime | None = None) -> DataFrame:
    """Per queue and day: statistics of the seconds user jobs wait before a running row.

    A wait runs from a job's previous activated or running row on the same queue to
    its running row; the day is the running row's UTC date.
    """
    p = _pairs(log, ("activated", "running"), since, "lag").filter(
        (F.col("jobstatus") == "running") & F.col("other").isNotNull())
    return _pair_stats(p.withColumn("day", F.to_date("modificationtime")),
                       ["computingsite", "day"], "secs", "wait")


def queue_run_stats(log: DataFrame, since: datetime | None = None) -> DataFrame:
    """Per queue and day: statistics of the seconds from a user job's running row to
    its next running or finished row on the same queue."""
    p = _pairs(log, ("running", "finished"), since, "lead").filter(
        (F.col("jobstatus") == "running") & F.col("other").isNotNull())
    return _pair_stats(p.withColumn("day", F.to_date("modificationtime")),
                       ["computingsite", "day"], "secs", "run")


def queue_daily_snapshot(log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Per queue and day of [start, end): user job state counts, ratios, and wait and
    run statistics whose both rows lie in that day.

    Only queues with counts, at least one wait and at least one run that day appear.
    """
    t = F.col("modificationtime")
    user = log.filter((F.col("prodsourcelabel") == "user") & (t >= F.lit(start)) & (t < F.lit(end)))
    groups = _counted({"transferring": ("transferring",)})
    counts = _state_group_counts(user.withColumn("datetime", F.to_date(t)), ["computingsite", "datetime"], groups)
    cols = ["queued", "running", "transferring", *JOB_END]
    counts = _with_completed_and_ratios(counts, ["computingsite", "datetime"], cols)
    same_day = F.to_date("other") == F.to_date("modificationtime")
    waits = _pairs(user, ("activated", "running"), None, "lag").filter(
        (F.col("jobstatus") == "running") & F.col("other").isNotNull() & same_day)
    runs = _pairs(user, ("running", "finished"), None, "lead").filter(
        (F.col("jobstatus") == "running") & F.col("other").isNotNull() & same_day)
    keys = ["computingsite", "datetime"]
    ws = _pair_stats(waits.withColumn("datetime", F.to_date(t)), keys, "secs", "wait", False)
    rs = _pair_stats(runs.withColumn("datetime", F.to_date(t)), keys, "secs", "run", False)
    out = counts.join(ws, keys).join(rs, keys)
    return out.select("datetime", "computingsite", *[c for c in out.columns if c not in keys])


def queue_occupancy(jobs: DataFrame, at: datetime) -> DataFrame:
    """Occupancy per queue from active and defined jobs changed in ``[at - 24h, at)``.

    occupancy = (running + 1) / ((queued + 10) * r), r = assigned / activated clamped
    to [1, 2], half up to 2 decimals, 0 when nothing is activated. Highest first.
    """
    t = F.col("modificationtime")
    j = consolidate_jobs(jobs, stores=("active", "defined"),
                         columns=("jobstatus", "computingsite", "modificationtime")).filter(
        (t >= F.lit(at - timedelta(hours=24))) & (t < F.lit(at)))
    s = F.col("jobstatus")
    c = j.groupBy("computingsite").agg(
        _count_if(s == "running").alias("running"), _count_if(s.isin(*WAIT4)).alias("queued"),
        _count_if(s == "transferring").alias("transferring"),
        _count_if(s == "assigned").alias("assigned"), _count_if(s == "activated").alias("activated"))
    run1, q10 = F.col("running") + 1, F.col("queued") + 10
    asg, act = F.col("assigned"), F.col("activated")
    num = F.when(asg < act, run1).when(asg > act * 2, run1).otherwise(run1 * act)
    den = F.when(asg < act, q10).when(asg > act * 2, q10 * 2).otherwise(q10 * asg)
    occ = F.when(act == 0, F.lit(0.0)).otherwise(ratio(num, den, 2))
    return (c.select("computingsite", "running", "queued", "transferring", occ.alias("occupancy"))
            .orderBy(F.desc("occupancy"), "computingsite"))


def _one_row_totals(per_key: DataFrame, cols: list[str]) -> DataFrame:
    """Attach column totals of a per-key aggregate (one scalar subquery, no join)."""
    return with_scalars(per_key, per_key.agg(*[F.sum(c).alias(f"_t_{c}") for c in cols]))


def queue_shares(jobs: DataFrame, at: datetime) -> DataFrame:
    """Each queue's share of recent user jobs running, queued and completed.

    Jobs in the defined, active, recent and archive stores (one row per job, the most
    advanced winning), user jobs changed in ``[at - 24h, at)``. Shares are half up to
    6 decimals, 0 when the total is 0. Highest total share first.
    """
    t = F.col("modificationtime")
    j = consolidate_jobs(jobs, stores=("defined", "active", "recent", "archive"),
                         columns=("prodsourcelabel", "jobstatus", "computingsite", "modificationtime")).filter(
        (F.col("prodsourcelabel") == "user") & (t >= F.lit(at - timedelta(hours=24))) & (t < F.lit(at)))
    s = F.col("jobstatus")
    c = j.groupBy("computingsite").agg(
        _count_if(s == "running").alias("running"), _count_if(s.isin(*WAIT4)).alias("queued"),
        _count_if(s.isin("finished", "failed")).alias("completed"))
    c = c.withColumn("total", F.col("running") + F.col("queued") + F.col("completed"))
    cols = ["running", "queued", "completed", "total"]
    w = _one_row_totals(c, cols)
    return (w.select("computingsite", *cols,
                     *[ratio(F.col(k), F.col(f"_t_{k}"), 6).alias(f"{k}_share") for k in cols])
            .orderBy(F.desc("total_share"), "computingsite"))


def transfers_by_nucleus(log: DataFrame, jobs: DataFrame, start: datetime, end: datetime,
                         lookback: timedelta = timedelta(days=4)) -> DataFrame:
    """Hourly count and mean clipped and total seconds of jobs in ``transferring``,
    per queue and the job's nucleus (NULL or unknown job: ``undefined``).

    The state filter comes after the interval window, so a transferring row lasts until
    the job's next row of any state. Each job's rows are averaged first.
    """
    rows = lookback_rows(log, start, end, lookback)
    clipped = clip_intervals(status_intervals(rows), start, end, lookback)
    per_job = (clipped.filter(F.col("jobstatus") == "transferring")
               .groupBy("start_time", "end_time", "computingsite", "pandaid")
               .agg(F.avg("duration").alias("d"), F.avg("total_duration").alias("td")))
    j = consolidate_jobs(jobs, ids=rows.filter("jobstatus = 'transferring'"), columns=("nucleus",)).select("pandaid", "nucleus")
    df = per_job.join(j, "pandaid", "left").withColumn(
        "nucleus", F.coalesce("nucleus", F.lit("undefined")))
    return df.groupBy("start_time", "end_time", "computingsite", "nucleus").agg(
        F.count_distinct("pandaid").alias("jobs"),
        round_half_up(F.avg("d"), 0).alias("mean_duration"),
        round_half_up(F.avg("td"), 0).alias("mean_total_duration"),
    )


def running_slots_by_activity(samples: DataFrame, start: datetime, end: datetime,
                              limit: int = 500) -> DataFrame:
    """Total running slots per activity over samples in [start, end); the first
    ``limit`` activities in descending name order."""
    ts = F.col("timestamp")
    df = samples.filter((ts >= F.lit(start)) & (ts < F.lit(end)) & F.col("adcactivity").isNotNull()
                        & F.col("computingsite").isNotNull())
    return (df.groupBy("adcactivity")
            .agg(F.sum(F.coalesce("wavg_actualcorecount", F.lit(0.0))).alias("slots"))
            .orderBy(F.desc("adcactivity")).limit(limit))


def job_status_intervals(log: DataFrame, states: Iterable[str] | None = None) -> DataFrame:
    """Each job state change with its neighbouring changes (see ``status_intervals``)."""
    return status_intervals(log, states).select(
        "pandaid", "modificationtime", "jobstatus", "computingsite", "prodsourcelabel",
        "prev_time", "next_time", "seconds_from_prev", "seconds_to_next")


def running_slots_by_queue(samples: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Hourly running slots per queue from monitoring samples in [start, end).

    Samples lie on a 10-minute grid. Per hour and queue: the number of sampling
    instants with a value, the summed slots over them (missing value = 0) and
    ``mean_slots`` = that sum over the instants, half up to 2 decimals; samples without
    a queue are left out. A queue's hourly group holds at most six instants, and the
    aggregate is partial before its shuffle, so a queue holding a large share of all
    samples is summed across tasks.
    """
    ts = F.col("timestamp")
    df = samples.filter((ts >= F.lit(start)) & (ts < F.lit(end)) & F.col("computingsite").isNotNull())
    out = df.groupBy(F.date_trunc("hour", ts).alias("hour"), "computingsite").agg(
        F.count_distinct("timestamp").alias("samples"),
        F.sum(F.coalesce("wavg_actualcorecount", F.lit(0.0))).alias("slots"))
    return out.select("hour", "computingsite", "samples", round_half_up(F.col("slots"), 2).alias("slots"),
                      round_half_up(F.col("slots") / F.col("samples"), 2).alias("mean_slots"))


def open_jobs_daily(log: DataFrame, last: date) -> DataFrame:
    """Per day up to ``last``, every job still open at the day's end, with its state and age.

    A job counts from its first log row until it ends, however long that takes, and again if
    it gets new rows after an end. Its last row of a day gives state, queue and label. Each
    job is first reduced to one row per day with log rows, then repeated over the quiet days
    that follow, so nothing but a job's own days meet in one group.
    """
    t = F.col("modificationtime")
    order = F.struct("modificationtime", lifecycle_rank(F.col("jobstatus")).alias("rank"), "computingsite",
                     "prodsourcelabel", "jobstatus")
    days = log.groupBy("pandaid", F.to_date(t).alias("first_day")).agg(F.max(order).alias("row"), F.min(t).alias("seen"))
    per_job = Window.partitionBy("pandaid")
    until = F.coalesce(F.date_sub(F.lead("first_day").over(per_job.orderBy("first_day")), 1), F.lit(last))
    spans = (days.withColumn("until", until).withColumn("first_seen", F.min("seen").over(per_job))
             .filter(~F.col("row.jobstatus").isin(*JOB_END)))
    day_end = F.date_add("day", 1).cast("timestamp")
    return (spans.withColumn("day", F.explode(F.sequence("first_day", "until")))
            .select("day", "pandaid", "row.computingsite", "row.prodsourcelabel", "row.jobstatus",
                    F.col("row.modificationtime").alias("since"), "first_seen",
                    seconds(F.col("row.modificationtime"), day_end).alias("state_seconds"),
                    seconds(F.col("first_seen"), day_end).alias("open_seconds")))


def queue_peak_usage(log: DataFrame, jobs: DataFrame, end: date) -> DataFrame:
    """Per queue and day: distinct running jobs, the most at one moment and when, cores, and the mean.

    A job runs from each running row to its next row, or to the day ``end`` if none follows. Starts
    and stops are added up per second first, so a day of a queue is at most 86,400 rows in a window.
    """
    t = F.col("modificationtime")
    until = F.coalesce("next_time", F.lit(end).cast("timestamp"))
    cores = consolidate_jobs(jobs, ids=log.filter("jobstatus = 'running'"), columns=("actualcorecount",)).select("pandaid", "actualcorecount")
    day_start, day_end = F.col("day").cast("timestamp"), F.date_add("day", 1).cast("timestamp")
    spans = (status_intervals(log).filter(F.col("jobstatus") == "running").withColumn("until", until).filter(F.col("until") > t)
             .select("pandaid", "computingsite", t.alias("since"), "until",
                     F.explode(F.sequence(F.to_date(t), F.to_date(F.col("until") - F.expr("INTERVAL 1 MICROSECOND")))).alias("day"))
             .join(cores, "pandaid", "left")
             .select("pandaid", "computingsite", "day", F.unix_seconds(F.greatest("since", day_start)).alias("low"),
                     F.unix_seconds(F.least("until", day_end)).alias("high"), F.coalesce("actualcorecount", F.lit(0)).alias("slots")))
    keys = ["computingsite", "day"]
    total = (spans.groupBy(*keys, "pandaid").agg(F.sum(F.col("high") - F.col("low")).alias("ran"))
             .groupBy(*keys).agg(F.count("*").alias("jobs"), F.sum("ran").alias("ran")))
    changes = (spans.select(*keys, F.inline(F.array(
        F.struct(F.col("low").alias("at"), F.lit(1).alias("job"), F.col("slots").alias("cores")),
        F.struct(F.col("high").alias("at"), F.lit(-1).alias("job"), (-F.col("slots")).alias("cores")))))
        .groupBy(*keys, "at").agg(F.sum("job").alias("job"), F.sum("cores").alias("cores")))
    so_far = Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peaks = (changes.select(*keys, "at", F.sum("job").over(so_far).alias("running"), F.sum("cores").over(so_far).alias("cores"))
             .groupBy(*keys).agg(F.max("running").alias("peak_jobs"), F.max_by("at", F.struct("running", -F.col("at"))).alias("at"),
                                 F.max("cores").alias("peak_slots")))
    return peaks.join(total, keys).select(*keys, "jobs", "peak_jobs", F.timestamp_seconds("at").alias("peak_time"), "peak_slots",
                                          ratio("ran", F.lit(86_400)).alias("mean_jobs"))
