"""Per-queue utilization metrics from state changes inside a period.

Unlike the clipped workload reports, these look at the changes made within each hour
(or a trailing window): which states a job entered, how long it dwelt in them before
its next change in the same period, and the queue ratios built on those counts.

Every report first reduces the log to **one row per period, queue and job** with a
flag and a dwell time per state, then joins the job's volume and aggregates. So a job
that re-enters a state counts once, no aggregate ever multiplies rows, and the only
shuffles are on ``pandaid`` (dedupe, windows, per-job reduction and job lookup share
it) and on the report key.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.exprs import mean_half_up, ratio, round_half_up, seconds
from gridlens.functions.frames import with_scalars
from gridlens.functions.names import is_phys
from gridlens.functions.states import (EXECUTING, FINALIZING, JOB_END, NOT_COMPLETED, WAIT4, WAIT5,
                                       WAIT6, WAIT7)
from gridlens.operators.intervals import dedupe_log, job_order, status_intervals
from gridlens.operators.jobs import consolidate_jobs, job_input_volume

TB = 10 ** 12
# The thirteen states whose entries the volume reports count.
VOLUME_STATES = WAIT5 + EXECUTING + JOB_END
# The ten states whose dwell time the dwell report averages.
DWELL_STATES = WAIT6 + EXECUTING


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("long")


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _fdiv(num: Column, den: Column, digits: int = 4, on_zero: Column | None = None) -> Column:
    """num / den for doubles, half up to ``digits``; ``on_zero`` (default NULL) when den is 0."""
    q = round_half_up(num / den, digits)
    return F.when((den == 0) | den.isNull(), on_zero).otherwise(q)


def hour_rows(log: DataFrame, start: datetime, end: datetime,
              terminal: Iterable[str] = JOB_END) -> DataFrame:
    """Log rows of [start, end), each with its hour and its dwell inside that hour.

    ``next_in_hour`` is the job's next change in the same hour; ``dwell`` runs to it or
    to the end of the hour, and is 0 for end states. Exact repeats are dropped first.
    """
    t = F.col("modificationtime")
    df = dedupe_log(log).filter((t >= F.lit(start)) & (t < F.lit(end))).withColumn(
        "hour", F.date_trunc("hour", t))
    w = Window.partitionBy("pandaid", "hour").orderBy(*job_order())
    hour_end = F.col("hour") + F.expr("INTERVAL 1 HOUR")
    return (df.withColumn("next_in_hour", F.lead("modificationtime").over(w))
            .withColumn("dwell", F.when(F.col("jobstatus").isin(*list(terminal)), F.lit(0))
                        .otherwise(seconds(t, F.coalesce("next_in_hour", hour_end)))))


def _changed(log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Log rows of [start, end): the jobs that a report of those hours looks up."""
    t = F.col("modificationtime")
    return log.filter((t >= F.lit(start)) & (t < F.lit(end)))


def _job_volumes(jobs: DataFrame, files: DataFrame | None, phys: bool, ids: DataFrame) -> DataFrame:
    """User jobs among ``ids`` with their input volume (the files' bytes when the job's own is 0)."""
    j = consolidate_jobs(jobs, ids=ids, columns=("prodsourcelabel", "proddblock", "creationtime", "starttime",
                                       "modificationtime")).filter(F.col("prodsourcelabel") == "user")
    if phys:
        j = j.filter(is_phys("proddblock"))
    if files is not None:
        vol = job_input_volume(j, files).select("pandaid", "input_bytes")
        j = j.join(vol, "pandaid", "left").withColumn(
            "volume", F.coalesce("input_bytes", "inputfilebytes"))
    else:
        j = j.withColumn("volume", F.col("inputfilebytes"))
    return j.select("pandaid", "volume", "outputfilebytes", "creationtime", "starttime",
                    F.col("modificationtime").alias("job_modificationtime"))


def _per_job_states(rows: DataFrame, states: Iterable[str]) -> DataFrame:
    """One row per hour, queue and job: an entry flag and the summed dwell per state."""
    s = F.col("jobstatus")
    aggs = []
    for st in states:
        aggs += [F.max(F.when(s == st, F.lit(1)).otherwise(F.lit(0))).alias(f"e_{st}"),
                 F.sum(F.when(s == st, F.col("dwell")).otherwise(F.lit(0))).alias(f"w_{st}")]
    return rows.groupBy("hour", "computingsite", "pandaid").agg(*aggs)


def _any(states: Iterable[str]) -> Column:
    return F.greatest(*[F.col(f"e_{s}") for s in states])


def _state_counts(states: Iterable[str]) -> list[Column]:
    out = []
    for st in states:
        out += [F.sum(F.col(f"e_{st}")).cast("long").alias(f"{st}_jobs"),
                _sum0(F.when(F.col(f"e_{st}") == 1, F.col("volume"))).alias(f"{st}_volume")]
    return out


def _group_counts(groups: dict[str, Iterable[str]]) -> list[Column]:
    out = []
    for g, states in groups.items():
        flag = _any(states)
        out += [F.sum(flag).cast("long").alias(f"{g}_jobs"),
                _sum0(F.when(flag == 1, F.col("volume"))).alias(f"{g}_volume")]
    return out


def queue_volume_metrics(log: DataFrame, jobs: DataFrame, files: DataFrame | None,
                         start: datetime, end: datetime) -> DataFrame:
    """Per hour and queue, user jobs on physics datasets: jobs and volume entering each
    of thirteen states, queued (five states), executing and completed totals, and the
    three ratios by count and by volume (``_weighted``); fullness divides queued by the
    whole executing total. A zero divisor gives NULL; ratios are half up to 4 decimals.
    """
    per_job = _per_job_states(hour_rows(log, start, end), VOLUME_STATES)
    df = per_job.join(_job_volumes(jobs, files, True, _changed(log, start, end)), "pandaid")
    groups = {"queued": WAIT5, "executing": EXECUTING, "completed": JOB_END}
    out = df.groupBy("hour", "computingsite").agg(*_state_counts(VOLUME_STATES), *_group_counts(groups))
    cols = [c for c in out.columns]
    q, x, c, f = (F.col(f"{g}_jobs") for g in ("queued", "executing", "completed", "finished"))
    qv, xv, cv, fv = (F.col(f"{g}_volume") for g in ("queued", "executing", "completed", "finished"))
    return out.select(
        *cols,
        ratio(q, c, 4, None).alias("utilization"), ratio(q, x, 4, None).alias("fullness"),
        ratio(f, c, 4, None).alias("efficiency"),
        ratio(qv, cv, 4, None).alias("utilization_weighted"),
        ratio(qv, xv, 4, None).alias("fullness_weighted"),
        ratio(fv, cv, 4, None).alias("efficiency_weighted"))


def queue_start_delay_metrics(log: DataFrame, jobs: DataFrame, files: DataFrame | None,
                              start: datetime, end: datetime, phys: bool = False) -> DataFrame:
    """Per hour and queue: jobs and volume entering each of thirteen states, with the
    mean and median start delay (``coalesce(starttime, modificationtime) -
    creationtime`` of the job) per state. ``queued_delay``, ``executing_delay`` and
    ``completed_delay`` are the plain means of their five, four and four per-state
    means, an absent state counting 0. ``phys`` keeps physics datasets only.
    """
    per_job = _per_job_states(hour_rows(log, start, end), VOLUME_STATES)
    jv = _job_volumes(jobs, files, phys, _changed(log, start, end)).withColumn(
        "delay", seconds("creationtime", F.coalesce("starttime", "job_modificationtime")))
    df = per_job.join(jv, "pandaid")
    aggs = _state_counts(VOLUME_STATES)
    for st in VOLUME_STATES:
        d = F.when(F.col(f"e_{st}") == 1, F.col("delay"))
        aggs += [mean_half_up(F.sum(d), F.count(d)).alias(f"{st}_mean_delay"),
                 round_half_up(F.median(d), 0).alias(f"{st}_median_delay")]
    groups = {"queued": WAIT5, "executing": EXECUTING, "completed": JOB_END}
    out = df.groupBy("hour", "computingsite").agg(*aggs, *_group_counts(groups))
    fill = [c for c in out.columns if c.endswith("_delay")]
    out = out.fillna(0.0, subset=fill)
    means = {}
    for g, states in groups.items():
        total = sum((F.col(f"{s}_mean_delay") for s in states), F.lit(0.0))
        means[g] = round_half_up(total / F.lit(float(len(states))), 0).alias(f"{g}_delay")
    return out.select(*out.columns, *means.values())


def _fallback_ratios(q: Column, x: Column, c: Column, f: Column, suffix: str = "",
                     fullness_den: str = "executing") -> list[Column]:
    """Ratios whose zero-divisor value is the numerator (utilization, fullness) or 0
    (efficiency): utilization = q / c, fullness = q / x (or x / c), efficiency = f / c."""
    if fullness_den == "executing":
        full = _fdiv(q, x, 4, q)
    else:
        full = _fdiv(x, c, 4, x)
    return [_fdiv(q, c, 4, q).alias(f"utilization{suffix}"), full.alias(f"fullness{suffix}"),
            _fdiv(f, c, 4, F.lit(0.0)).alias(f"efficiency{suffix}")]


def queue_dwell_metrics(log: DataFrame, jobs: DataFrame, files: DataFrame | None,
                        start: datetime, end: datetime) -> DataFrame:
    """Per hour and queue, all user jobs: jobs and volume entering each state, the job
    total, input and output volume, and the mean per-job seconds spent in ten states
    (six queued and four executing), in the queue and executing, absent states counting
    0 and an open state ending with the hour. Ratios use the six queued states; volumes
    in the weighted ratios are in 10^12 bytes; on a zero divisor utilization and fullness
    give their numerator and efficiency 0.
    """
    states = WAIT6 + EXECUTING + JOB_END
    per_job = _per_job_states(hour_rows(log, start, end), states)
    df = per_job.join(_job_volumes(jobs, files, False, _changed(log, start, end)), "pandaid")
    groups = {"queued": WAIT6, "executing": EXECUTING, "completed": JOB_END}
    aggs = _state_counts(states) + _group_counts(groups)
    aggs += [F.count(F.lit(1)).alias("jobs"), _sum0(F.col("volume")).alias("input_volume"),
             _sum0(F.col("outputfilebytes")).alias("output_volume")]
    for st in DWELL_STATES:
        aggs.append(round_half_up(F.avg(F.col(f"w_{st}")), 0).alias(f"avg_{st}_seconds"))
    in_queue = sum((F.col(f"w_{s}") for s in WAIT6), F.lit(0))
    executing = sum((F.col(f"w_{s}") for s in EXECUTING), F.lit(0))
    aggs += [round_half_up(F.avg(in_queue), 0).alias("avg_queue_seconds"),
             round_half_up(F.avg(executing), 0).alias("avg_executing_seconds")]
    out = df.groupBy("hour", "computingsite").agg(*aggs)
    cnt = [F.col(f"{g}_jobs").cast("double") for g in ("queued", "executing", "completed", "finished")]
    vol = [F.col(f"{g}_volume") / F.lit(float(TB)) for g in ("queued", "executing", "completed", "finished")]
    return out.select(*out.columns, *_fallback_ratios(*cnt), *_fallback_ratios(*vol, suffix="_weighted"))


def queue_phase_metrics(log: DataFrame, jobs: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Per hour and queue, user jobs, changes within the hour.

    Each job's waiting (seven queued states) and executing spans in the hour run from its
    first change in the phase to the end of its last dwell there (0 if absent). A job is
    queued or executing when that span is positive; finished when it finished in the
    hour, failed when it ended otherwise. Counts and volumes (10^12 bytes) per class,
    mean and median spans over all jobs, and ratios: utilization = queued / completed,
    fullness = executing / completed, efficiency = finished / completed, with the
    numerator (0 for efficiency) on a zero divisor.
    """
    rows = hour_rows(log, start, end)
    s = F.col("jobstatus")
    t_end = F.col("modificationtime") + F.make_dt_interval(secs=F.col("dwell"))

    def span(states):
        inside = s.isin(*states)
        return F.coalesce(seconds(F.min(F.when(inside, F.col("modificationtime"))),
                                  F.max(F.when(inside, t_end))), F.lit(0))

    per_job = rows.groupBy("hour", "computingsite", "pandaid").agg(
        span(WAIT7).alias("waiting_span"), span(EXECUTING).alias("executing_span"),
        F.max(F.when(s == "finished", 1).otherwise(0)).alias("fin"),
        F.max(F.when(s.isin(*NOT_COMPLETED), 1).otherwise(0)).alias("fail"))
    per_job = per_job.withColumn("fail", F.when(F.col("fin") == 1, 0).otherwise(F.col("fail")))
    df = per_job.join(_job_volumes(jobs, None, False, _changed(log, start, end)), "pandaid")
    flags = {"queued": F.col("waiting_span") > 0, "executing": F.col("executing_span") > 0,
             "finished": F.col("fin") == 1, "failed": F.col("fail") == 1,
             "completed": (F.col("fin") + F.col("fail")) == 1}
    aggs = []
    for name, cond in flags.items():
        aggs += [_count_if(cond).alias(f"{name}_jobs"),
                 (F.coalesce(F.sum(F.when(cond, F.col("volume"))), F.lit(0)) / F.lit(float(TB)))
                 .alias(f"{name}_volume")]
    for sp in ("waiting_span", "executing_span"):
        aggs += [round_half_up(F.avg(sp), 0).alias(f"avg_{sp}"),
                 round_half_up(F.median(sp), 0).alias(f"median_{sp}")]
    out = df.groupBy("hour", "computingsite").agg(*aggs)
    cnt = [F.col(f"{g}_jobs").cast("double") for g in ("queued", "executing", "completed", "finished")]
    vol = [F.col(f"{g}_volume") for g in ("queued", "executing", "completed", "finished")]
    return out.select(*out.columns, *_fallback_ratios(*cnt, fullness_den="completed"),
                      *_fallback_ratios(*vol, suffix="_weighted", fullness_den="completed"))


# States whose first entry the runtime-weighted report flags; "queued" is any of WAIT6.
FIRST_ENTRY = ("running",) + FINALIZING + JOB_END
WAIT_PARTS = ("activated", "sent", "starting")


def queue_runtime_weighted(log: DataFrame, start: datetime, end: datetime, hours: int = 1) -> DataFrame:
    """Per window end ``tend`` (each hour of [start, end)) and queue, over user jobs with
    a change in ``[tend - hours, tend)``, using each job's whole history before ``tend``.

    Flags the states a job **first** entered in the window (queued = any of six queued
    states). Per queue: flag counts, and the same weighted by the job's running seconds;
    mean, median and quartiles (``low`` = 25th, ``high`` = 75th percentile) of waiting
    (activated + sent + starting), running and each finalizing time; ``capacity`` (jobs)
    and ``capacity_weighted`` (running seconds); utilization, fullness (over executing),
    efficiency and performance (finished / executing; weighted: completed / executing),
    plain and weighted, to 2 decimals, NULL on a zero divisor. A job belongs to the
    queue of its newest change before ``tend``.

    Each job is paired with the window ends it is active in (at most ``hours`` per
    change hour), joined with its own intervals on ``pandaid`` only: the pairs grow with
    the job's own log, never with a queue or a task.
    """
    t = F.col("modificationtime")
    user = log.filter((F.col("prodsourcelabel") == "user") & (t < F.lit(end)))
    # only jobs with a change in some window need their history
    active = user.filter(t >= F.lit(start - timedelta(hours=hours))).select("pandaid").distinct()
    iv = status_intervals(user.join(active, "pandaid", "left_semi"), sized_by=user).select("pandaid", "modificationtime", "jobstatus", "computingsite",
                                       "next_time")
    one_hour = F.expr("INTERVAL 1 HOUR")
    offsets = F.array(*[F.lit(i) for i in range(1, hours + 1)])
    tends = (iv.select("pandaid", F.date_trunc("hour", "modificationtime").alias("h"))
             .distinct()
             .select("pandaid", F.explode(F.transform(
                 offsets, lambda i: F.col("h") + F.make_dt_interval(hours=i))).alias("tend"))
             .filter((F.col("tend") > F.lit(start)) & (F.col("tend") <= F.lit(end)))
             .distinct())
    pairs = tends.join(iv, "pandaid").filter(F.col("modificationtime") < F.col("tend"))
    is_end = F.col("jobstatus").isin(*JOB_END)
    secs = F.when(is_end, F.lit(0)).otherwise(
        seconds("modificationtime", F.least(F.coalesce("next_time", "tend"), F.col("tend"))))
    pairs = pairs.withColumn("secs", secs)
    s = F.col("jobstatus")
    lo = F.col("tend") - F.make_dt_interval(hours=F.lit(hours))

    def first(states):
        return F.min(F.when(s.isin(*states), F.col("modificationtime")))

    per_job = pairs.groupBy("tend", "pandaid").agg(
        F.max_by("computingsite", F.struct("modificationtime", "jobstatus")).alias("computingsite"),
        first(WAIT6).alias("f_queued"),
        *[first((st,)).alias(f"f_{st}") for st in FIRST_ENTRY],
        F.sum(F.when(s == "running", F.col("secs")).otherwise(0)).alias("run"),
        F.sum(F.when(s.isin(*WAIT_PARTS), F.col("secs")).otherwise(0)).alias("wait"),
        *[F.sum(F.when(s == st, F.col("secs")).otherwise(0)).alias(f"secs_{st}") for st in FINALIZING])
    flags = ("queued",) + FIRST_ENTRY
    for fl in flags:
        per_job = per_job.withColumn(fl, F.when(F.col(f"f_{fl}") >= lo, 1).otherwise(0))
    aggs = []
    for fl in flags:
        aggs += [F.sum(fl).cast("long").alias(fl),
                 F.sum(F.col(fl) * F.col("run")).cast("long").alias(f"{fl}_weighted")]
    # seconds per job; the finalizing states' flags carry the state names themselves
    timed = {"wait": "wait", "run": "run", **{st: f"secs_{st}" for st in FINALIZING}}
    for m, c in timed.items():
        aggs += [round_half_up(F.avg(c), 0).alias(f"mean_{m}"),
                 round_half_up(F.percentile(c, 0.5), 0).alias(f"median_{m}"),
                 round_half_up(F.percentile(c, 0.25), 0).alias(f"low_{m}"),
                 round_half_up(F.percentile(c, 0.75), 0).alias(f"high_{m}")]
    aggs += [F.count(F.lit(1)).alias("capacity"), F.sum("run").cast("long").alias("capacity_weighted")]
    out = (per_job.groupBy("tend", "computingsite").agg(*aggs)
           .withColumn("tstart", F.col("tend") - F.make_dt_interval(hours=F.lit(hours))))
    ex = sum((F.col(s_) for s_ in EXECUTING), F.lit(0))
    exw = sum((F.col(f"{s_}_weighted") for s_ in EXECUTING), F.lit(0))
    comp = sum((F.col(s_) for s_ in JOB_END), F.lit(0))
    compw = sum((F.col(f"{s_}_weighted") for s_ in JOB_END), F.lit(0))
    out = out.withColumn("executing", ex.cast("long")).withColumn("completed", comp.cast("long")) \
        .withColumn("executing_weighted", exw.cast("long")).withColumn("completed_weighted", compw.cast("long"))
    q, qw = F.col("queued"), F.col("queued_weighted")
    x, xw = F.col("executing"), F.col("executing_weighted")
    c, cw = F.col("completed"), F.col("completed_weighted")
    f, fw = F.col("finished"), F.col("finished_weighted")
    ratios = [ratio(q, c, 2, None).alias("utilization"), ratio(q, x, 2, None).alias("fullness"),
              ratio(f, c, 2, None).alias("efficiency"), ratio(f, x, 2, None).alias("performance"),
              ratio(qw, cw, 2, None).alias("utilization_weighted"),
              ratio(qw, xw, 2, None).alias("fullness_weighted"),
              ratio(fw, cw, 2, None).alias("efficiency_weighted"),
              ratio(cw, xw, 2, None).alias("performance_weighted")]
    lead = ["tstart", "tend", "computingsite"]
    return out.select(*lead, *[c_ for c_ in out.columns if c_ not in lead], *ratios)


# Name markers of special queue types, in order of precedence.
QUEUE_TYPES = ("_VP", "_TEST", "_LAKE", "_HEP")


def queue_type(name: Column) -> Column:
    """The first special marker found in a queue name (a literal match), else ``normal``."""
    out = F.lit("normal")
    for m in reversed(QUEUE_TYPES):
        out = F.when(F.instr(name, m) > 0, F.lit(m[1:])).otherwise(out)
    return out


def queue_scorecard(jobs: DataFrame, log: DataFrame, at: datetime, hours: int = 24) -> DataFrame:
    """Per queue over ``[at - hours, at)``: a scorecard of user jobs.

    Jobs outside the long archive changed in the window; recent-archive jobs must also
    have started in it. State counts (queued = four states), each queue's share of all
    running, queued, completed, transferring and pending jobs and of their total;
    occupancy as in the occupancy report, to 4 decimals; wait statistics (mean, max, min,
    median) from the log rows of the window, paired within a job; mean and median
    positive run time (end - start) and wall time (end - creation) of finished jobs;
    ``queue_type``. Completed = finished; efficiency = finished / (finished + failed);
    utilization and fullness give ``queued`` on a zero divisor. A queue needs counts,
    waits and run times to appear.
    """
    lo = at - timedelta(hours=hours)
    t = F.col("modificationtime")
    j = (consolidate_jobs(jobs, stores=("defined", "waiting", "active", "recent"),
                          columns=("prodsourcelabel", "jobstatus", "computingsite", "creationtime", "starttime",
                                   "endtime", "modificationtime"))
         .filter((F.col("prodsourcelabel") == "user") & (t >= F.lit(lo)) & (t < F.lit(at)))
         .filter((F.col("store") != "recent") | (F.col("starttime") >= F.lit(lo))))
    s = F.col("jobstatus")
    counts = j.groupBy("computingsite").agg(
        _count_if(s == "running").alias("running"), _count_if(s.isin(*WAIT4)).alias("queued"),
        _count_if(s == "finished").alias("finished"), _count_if(s == "failed").alias("failed"),
        _count_if(s == "transferring").alias("transferring"), _count_if(s == "pending").alias("pending"),
        _count_if(s == "assigned").alias("assigned"), _count_if(s == "activated").alias("activated"))
    counts = counts.withColumn("completed", F.col("finished")).withColumn(
        "total", F.col("running") + F.col("queued") + F.col("completed") + F.col("transferring")
        + F.col("pending"))
    share_cols = ["running", "queued", "completed", "transferring", "pending", "total"]
    counts = with_scalars(counts, counts.agg(*[F.sum(c).alias(f"_t_{c}") for c in share_cols]))
    run1, q10 = F.col("running") + 1, F.col("queued") + 10
    asg, act = F.col("assigned"), F.col("activated")
    num = F.when(asg < act, run1).when(asg > act * 2, run1).otherwise(run1 * act)
    den = F.when(asg < act, q10).when(asg > act * 2, q10 * 2).otherwise(q10 * asg)
    occupancy = F.when(act == 0, F.lit(0.0)).otherwise(ratio(num, den, 4))
    q = F.col("queued")
    scored = counts.select(
        "computingsite", "running", "queued", "finished", "failed", "transferring", "pending",
        "completed", *[ratio(F.col(c), F.col(f"_t_{c}"), 4).alias(f"{c}_share") for c in share_cols],
        occupancy.alias("occupancy"),
        F.when(F.col("completed") == 0, q.cast("double")).otherwise(ratio(q, F.col("completed"))).alias("utilization"),
        F.when(F.col("running") == 0, q.cast("double")).otherwise(ratio(q, F.col("running"))).alias("fullness"),
        ratio(F.col("finished"), F.col("finished") + F.col("failed")).alias("efficiency"))
    ulog = log.filter((F.col("prodsourcelabel") == "user") & (t >= F.lit(lo)) & (t < F.lit(at)))
    waits = (status_intervals(ulog, states=("activated", "running"), keys=("pandaid", "computingsite"))
             .filter((s == "running") & F.col("prev_time").isNotNull()))
    wait = waits.groupBy("computingsite").agg(
        mean_half_up(F.sum("seconds_from_prev"), F.count("seconds_from_prev")).alias("mean_wait"),
        F.max("seconds_from_prev").cast("double").alias("max_wait"),
        F.min("seconds_from_prev").cast("double").alias("min_wait"),
        round_half_up(F.median("seconds_from_prev"), 0).alias("median_wait"))
    fin = j.filter(s == "finished").withColumn("run", seconds("starttime", "endtime")).withColumn(
        "wall", seconds("creationtime", "endtime")).filter(F.col("run") > 0)
    times = fin.groupBy("computingsite").agg(
        mean_half_up(F.sum("run"), F.count("run")).alias("mean_run"),
        round_half_up(F.median("run"), 0).alias("median_run"),
        mean_half_up(F.sum("wall"), F.count("wall")).alias("mean_wall"),
        round_half_up(F.median("wall"), 0).alias("median_wall"))
    out = scored.join(wait, "computingsite").join(times, "computingsite")
    return out.select(F.lit(at).cast("timestamp").alias("datetime"), *out.columns,
                      queue_type(F.col("computingsite")).alias("queue_type"))


def queue_status_by_cpu_periods(log: DataFrame, jobs: DataFrame, start: datetime, end: datetime,
                                grain: str = "hour") -> DataFrame:
    """Per period of [start, end), queue and CPU type: distinct archived jobs by state
    group (queued = four states, running, transferring, each end state), completed and
    the three ratios. The job (recent or long archive, recent winning) gives queue and
    CPU type and must have been archived before the period ends."""
    from gridlens.operators.queues import _counted, _state_group_counts, _with_completed_and_ratios
    t = F.col("modificationtime")
    j = (consolidate_jobs(jobs, stores=("recent", "archive"),
                          columns=("computingsite", "cpuconsumptionunit", "modificationtime"))
         .select("pandaid", "computingsite", "cpuconsumptionunit", F.col("modificationtime").alias("archived")))
    step = F.expr(f"INTERVAL 1 {grain.upper()}")
    rows = (log.filter((t >= F.lit(start)) & (t < F.lit(end)))
            .select("pandaid", "jobstatus", F.date_trunc(grain, t).alias("period"))
            .join(j, "pandaid").filter(F.col("archived") < F.col("period") + step))
    groups = _counted({"transferring": ("transferring",)})
    keys = ["period", "computingsite", "cpuconsumptionunit"]
    counts = _state_group_counts(rows, keys, groups)
    return _with_completed_and_ratios(counts, keys, list(groups))


def queue_utilization_enhanced(utilization: DataFrame, timings: DataFrame, grain: str = "day") -> DataFrame:
    """Roll per-CPU queue utilization up to a day or hour and join the job timings of
    the queue that ended in the period.

    ``utilization`` carries ``period`` and the catalogue's site, cloud, tier and
    resource type; counts are summed and ratios averaged per period, queue, CPU type
    and those attributes. ``timings`` (job timings) give, per period of their end and
    queue: mean waiting, execution, total and transferring time, input and output byte
    totals, distinct tasks and jobs. Periods are half open; the join is inner.
    """
    counts = ["queued", "running", "transferring", "finished", "failed", "closed", "cancelled", "completed"]
    u = utilization.withColumn("period", F.date_trunc(grain, "period"))
    keys = ["period", "computingsite", "cpuconsumptionunit", "site", "cloud", "tier_level", "cric_resource_type"]
    rolled = u.groupBy(*keys).agg(
        *[F.sum(c).cast("long").alias(c) for c in counts],
        *[round_half_up(F.avg(c), 4).alias(c) for c in ("utilization", "fullness", "efficiency")])
    tm = timings.withColumn("period", F.date_trunc(grain, "endtime")).groupBy("period", "computingsite").agg(
        *[round_half_up(F.avg(c), 2).alias(f"avg_{c}") for c in
          ("waiting_time", "execution_time", "total_time", "transferring_time")],
        F.sum("inputfilebytes").cast("long").alias("input_bytes"),
        F.sum("outputfilebytes").cast("long").alias("output_bytes"),
        F.count_distinct("jeditaskid").alias("tasks"), F.count_distinct("pandaid").alias("jobs"))
    return rolled.join(tm, ["period", "computingsite"])
