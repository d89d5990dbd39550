"""Job and task timings: where finished work spent its time.

Job timings join each finished analysis job to the task attempt that contains it and
to its own state log; task timings join the task log to attempts. Attempts are matched
by task and day, so neither a task with thousands of attempts nor one with a large share
of all jobs meets all of its rows in one place.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.exprs import round_half_up, seconds
from gridlens.functions.frames import left_join_null_safe
from gridlens.functions.names import dataset_fields, is_clean, is_human, is_phys
from gridlens.functions.states import TASK_END
from gridlens.operators.intervals import points_in_ranges, status_intervals
from gridlens.operators.jobs import consolidate_jobs
from gridlens.operators.running import running_totals
from gridlens.operators.tasks import primary_inputs, renumber_attempts

# Markers of the job types in a job's special-handling list, in order of precedence.
JOB_TYPES = (("sj", "scout"), ("debug", "debug"), ("express", "express"))
# Resource counters carried by the job timings.
COUNTERS = ("corecount", "actualcorecount", "nevents", "ninputdatafiles", "noutputdatafiles",
            "inputfilebytes", "outputfilebytes", "cpuconsumptiontime", "hs06sec", "avgrss", "avgpss",
            "avgswap", "avgvmem", "raterbytes", "ratewbytes", "totrbytes", "totwbytes")
SOFTWARE = ("homepackage", "atlasrelease", "cmtconfig", "transformation")
# Task states whose first entry and seconds the task timings report.
TASK_TIMED = ("defined", "ready", "scouting", "running", "pending", "throttled", "exhausted")
TASK_ENTRIES = ("defined", "ready", "scouting", "running", "finished")
# End states in the priority order used to pick an attempt's status.
STATUS_PRIORITY = ("finished", "failed", "done", "broken", "aborted")
# States whose earliest entry starts an attempt's total time.
ATTEMPT_OPENERS = ("rerefine", "defined", "ready", "scouting", "running")


def job_type(specialhandling: Column) -> Column:
    """scout / debug / express from the first marker found in the comma list, else other."""
    tokens = F.split(F.coalesce(specialhandling, F.lit("")), ",")
    out = F.lit("other")
    for marker, name in reversed(JOB_TYPES):
        out = F.when(F.array_contains(tokens, marker), F.lit(name)).otherwise(out)
    return out


def job_timings(jobs: DataFrame, log: DataFrame, files: DataFrame, attempts: DataFrame,
                start: datetime, end: datetime) -> DataFrame:
    """Per finished human analysis job changed in [start, end), and per queue it logged.

    Kept jobs are finished user jobs of share ``User Analysis`` on clean physics datasets
    that read a build library (``lib_size``, its largest file) and lie wholly inside a
    task attempt that ended (creation at or after the attempt start, end at or before
    its end). Times in seconds: ``waiting_time`` (start - creation), ``execution_time``
    (end - start), ``total_time`` (last change - creation), first entry to and seconds
    in transferring and merging from the log; ``job_type``; parsed dataset fields;
    resource counters.
    """
    t = F.col("modificationtime")
    lib = (files.filter(F.col("dataset").contains(".lib."))
           .groupBy("pandaid").agg(F.max("fsize").alias("lib_size")))
    j = (consolidate_jobs(jobs, ids=lib, columns=(
            "jeditaskid", "jobstatus", "prodsourcelabel", "gshare", "produsername", "processingtype", "proddblock", "resource_type",
            "cpuconsumptionunit", "specialhandling", "creationtime", "starttime", "endtime", "modificationtime", *SOFTWARE, *COUNTERS))
         .filter((F.col("jobstatus") == "finished") & (F.col("prodsourcelabel") == "user")
                 & (F.col("gshare") == "User Analysis") & is_human("produsername", "processingtype")
                 & is_phys("proddblock") & is_clean("proddblock") & (t >= F.lit(start)) & (t < F.lit(end))))
    a = attempts.filter(F.col("endstatus").isin(*TASK_END)).select(
        "jeditaskid", "attemptnr", F.col("starttime").alias("attempt_start"),
        F.col("endtime").alias("attempt_end"), F.col("endstatus").alias("attempt_status"))
    inside = (points_in_ranges(j.join(lib, "pandaid"), a, "jeditaskid", F.col("creationtime"), F.col("attempt_start"), F.col("attempt_end"))
              .filter(F.col("endtime") <= F.col("attempt_end")))
    iv = status_intervals(log.join(inside.select("pandaid"), "pandaid", "left_semi"), sized_by=log)
    s = F.col("jobstatus")
    prof = iv.groupBy("pandaid", "computingsite").agg(
        *[F.min(F.when(s == st, F.col("modificationtime"))).alias(f"{st}_start") for st in ("transferring", "merging")],
        *[F.coalesce(F.sum(F.when(s == st, F.col("seconds_to_next"))), F.lit(0)).cast("long").alias(f"{st}_time")
          for st in ("transferring", "merging")])
    df = inside.drop("computingsite").join(prof, "pandaid")
    fields = dataset_fields("proddblock")
    return df.select(
        "pandaid", "jeditaskid", "attemptnr", "attempt_status", "computingsite",
        F.col("jobstatus").alias("job_status"), "produsername", "gshare", "resource_type",
        "cpuconsumptionunit", "proddblock", *SOFTWARE,
        "creationtime", "starttime", "endtime", F.col("modificationtime").alias("last_change"),
        seconds("creationtime", "starttime").alias("waiting_time"),
        seconds("starttime", "endtime").alias("execution_time"),
        seconds("creationtime", "modificationtime").alias("total_time"),
        "transferring_start", "transferring_time", "merging_start", "merging_time",
        job_type(F.col("specialhandling")).alias("job_type"),
        *[c.alias(n) for n, c in fields.items() if n in ("input_project", "input_format", "n_dataset",
                                                          "process_desc", "prod_step", "tid")],
        "lib_size", *COUNTERS)


def job_timings_rollup(timings: DataFrame) -> DataFrame:
    """Daily roll-up of job timings by the UTC day the job ended.

    Keys: task, attempt, queue, CPU type, dataset, job status, format, project, the
    catalogue resource type and four software fields. Sums and means of the times,
    first creation and last end, ``cpu_walltime_ratio`` (mean CPU / mean execution, 2
    decimals) and byte-weighted means: waiting, execution, CPU and total time weighted
    by input bytes, transferring and merging by output bytes. The weight total includes
    rows whose time is NULL.
    """
    keys = ["jeditaskid", "attemptnr", "computingsite", "cpuconsumptionunit", "proddblock", "job_status",
            "input_format", "input_project", "cric_resource_type", *SOFTWARE]
    df = timings.withColumn("datetime", F.to_date("endtime"))
    times = ("waiting_time", "execution_time", "total_time", "cpuconsumptiontime",
             "transferring_time", "merging_time")
    weights = {"waiting_time": "inputfilebytes", "execution_time": "inputfilebytes",
               "cpuconsumptiontime": "inputfilebytes", "total_time": "inputfilebytes",
               "transferring_time": "outputfilebytes", "merging_time": "outputfilebytes"}
    aggs = [F.count(F.lit(1)).alias("jobs"), F.count_distinct("pandaid").alias("distinct_jobs"),
            F.min("creationtime").alias("first_creation"), F.max("endtime").alias("last_end"),
            F.sum("inputfilebytes").alias("input_bytes"), F.sum("outputfilebytes").alias("output_bytes")]
    for c in times:
        w = F.coalesce(F.col(weights[c]), F.lit(0)).cast("decimal(19,0)")
        aggs += [F.sum(c).alias(f"sum_{c}"), round_half_up(F.avg(c), 2).alias(f"avg_{c}"),
                 round_half_up(F.try_divide(F.sum(F.col(c).cast("decimal(18,0)") * w).cast("double"), F.sum(w).cast("double")), 2).alias(f"weighted_{c}")]
    ratio = F.try_divide(F.avg("cpuconsumptiontime"), F.avg("execution_time"))
    return df.groupBy("datetime", *keys).agg(*aggs, round_half_up(ratio, 2).alias("cpu_walltime_ratio"))


def _task_rows_profile(timed: Iterable[str], entries: Iterable[str]) -> list[Column]:
    """First entry to each of ``entries`` and total seconds in each of ``timed``."""
    s = F.col("status")
    return ([F.min(F.when(s == st, F.col("modificationtime"))).alias(f"{st}_first") for st in entries]
            + [F.coalesce(F.sum(F.when(s == st, F.col("seconds"))), F.lit(0)).cast("long").alias(f"{st}_seconds")
               for st in timed])


def _task_log_seconds(task_log: DataFrame) -> DataFrame:
    """Task log rows (repeats dropped) with seconds to the task's next row."""
    df = task_log.select("jeditaskid", "modificationtime", "status", "attemptnr").dropDuplicates()
    w = Window.partitionBy("jeditaskid").orderBy("modificationtime", "status",
                                                  F.col("attemptnr").asc_nulls_first())
    return df.withColumn("next_time", F.lead("modificationtime").over(w)).withColumn(
        "seconds", seconds("modificationtime", "next_time"))


def task_timings(tasks: DataFrame, task_datasets: DataFrame, task_log: DataFrame, attempts: DataFrame,
                 start: datetime, end: datetime) -> DataFrame:
    """Per attempt of done human analysis tasks changed in [start, end).

    Tasks not of share ``Test``, with a clean physics primary input and a ``ready`` row
    in logged attempt 0. Log rows run to the task's next row; a row belongs to every
    attempt with ``start <= t <= end + 1 s``. Per attempt: total time, first entry to
    five states, seconds in seven, ``waiting_time`` (first running - first ready) and
    ``time_before_next_attempt`` (seconds in the first present of finished, failed,
    done, broken, aborted). Adds task attributes and the files, events and count of its
    done primary inputs.
    """
    t = F.col("modificationtime")
    tk = tasks.filter((F.col("status") == "done") & (F.col("tasktype") == "anal") & (F.col("gshare") != "Test")
                      & is_human("username", "processingtype") & (t >= F.lit(start)) & (t < F.lit(end)))
    inp = primary_inputs(task_datasets).filter(is_phys("datasetname") & is_clean("datasetname"))
    tk = tk.join(inp.select("jeditaskid").distinct(), "jeditaskid", "left_semi")
    ready0 = task_log.filter((F.col("status") == "ready") & (F.col("attemptnr") == 0)).select("jeditaskid")
    tk = tk.join(ready0, "jeditaskid", "left_semi")
    rows = _task_log_seconds(task_log.join(tk.select("jeditaskid"), "jeditaskid", "left_semi"))
    a = attempts.select("jeditaskid", "attemptnr", F.col("starttime").alias("attempt_start"),
                        F.col("endtime").alias("attempt_end"), "endstatus")
    joined = points_in_ranges(rows.drop("attemptnr"), a, "jeditaskid", t, F.col("attempt_start"),
                              F.col("attempt_end") + F.expr("INTERVAL 1 SECOND"))
    per = joined.groupBy("jeditaskid", "attemptnr", "attempt_start", "attempt_end", "endstatus").agg(
        *_task_rows_profile(TASK_TIMED + STATUS_PRIORITY, TASK_ENTRIES))
    next_secs = F.coalesce(*[F.when(F.col(f"{st}_seconds") > 0, F.col(f"{st}_seconds"))
                             for st in STATUS_PRIORITY], F.lit(0))
    done = (inp.filter(F.col("status") == "done").groupBy("jeditaskid")
            .agg(F.sum("nfiles").alias("input_files"), F.sum("nevents").alias("input_events"),
                 F.count_distinct("datasetid").alias("input_datasets")))
    out = (per.join(tk.select("jeditaskid", "username", "gshare", "workinggroup", "processingtype",
                              "creationdate", F.col("starttime").alias("task_start"),
                              F.col("endtime").alias("task_end")), "jeditaskid")
           .join(done, "jeditaskid", "left"))
    return out.select(
        "jeditaskid", "attemptnr", "username", "gshare", "workinggroup", "processingtype", "creationdate",
        "task_start", "task_end", "attempt_start", "attempt_end", "endstatus",
        seconds("attempt_start", "attempt_end").alias("total_time"),
        *[F.col(f"{st}_first") for st in TASK_ENTRIES],
        *[F.col(f"{st}_seconds") for st in TASK_TIMED],
        seconds("ready_first", "running_first").alias("waiting_time"),
        next_secs.cast("long").alias("time_before_next_attempt"),
        F.coalesce("input_files", F.lit(0)).alias("input_files"),
        F.coalesce("input_events", F.lit(0)).alias("input_events"),
        F.coalesce("input_datasets", F.lit(0)).alias("input_datasets"))


def _attempt_measures(rows: DataFrame, status: Column) -> DataFrame:
    """Per task and attempt from numbered log rows (``attempt``, ``seconds``)."""
    s = F.col("status")
    per = rows.groupBy("jeditaskid", "attempt").agg(
        *[F.min(F.when(s == st, F.col("modificationtime"))).alias(f"{st}_first") for st in ATTEMPT_OPENERS],
        *[F.coalesce(F.sum(F.when(s == st, F.col("seconds"))), F.lit(0)).cast("long").alias(f"{st}_seconds")
          for st in TASK_TIMED],
        F.max(F.when(s.isin(*TASK_END), F.col("modificationtime"))).alias("completion"),
        F.sum(F.when(s.isin(*TASK_END), F.col("seconds"))).cast("long").alias("time_before_next_attempt"),
        *[F.max(F.when(s == st, F.lit(1))).alias(f"_has_{st}") for st in STATUS_PRIORITY])
    per = per.withColumn("attempt_start", F.coalesce("scouting_first", "running_first"))
    per = per.withColumn("queue_time", seconds(F.coalesce("ready_first", "defined_first"), "attempt_start"))
    return per.withColumn("status", status)


def _priority_status() -> Column:
    out = F.lit("not completed")
    for st in reversed(STATUS_PRIORITY):
        out = F.when(F.col(f"_has_{st}") == 1, F.lit(st)).otherwise(out)
    return out


def _ended_analysis(tasks: DataFrame, start: datetime, end: datetime) -> DataFrame:
    t = F.col("modificationtime")
    return tasks.filter(F.col("status").isin(*TASK_END) & (F.col("tasktype") == "anal")
                        & (t >= F.lit(start)) & (t < F.lit(end))).select("jeditaskid")


def _measure_columns(extra: list[Column]) -> list[Column]:
    return ["jeditaskid", F.col("attempt").alias("attemptnr"),
            *[F.col(f"{st}_first") for st in ATTEMPT_OPENERS], "attempt_start", "completion",
            *[F.col(f"{st}_seconds") for st in TASK_TIMED], "queue_time", "time_before_next_attempt", "status",
            *extra]


def rerefined_attempts(tasks: DataFrame, task_log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Per attempt of ended analysis tasks (changed in [start, end)) that were re-refined.

    Attempts are renumbered from the log (each end state closes one). Per attempt:
    first entry to rerefine, defined, ready, scouting and running; ``attempt_start``
    (first scouting, else first running); ``completion`` (the closing end row); seconds
    per state; ``queue_time`` (first ready, else defined, to the attempt start);
    ``time_before_next_attempt`` (seconds from the closing end row to the next row, NULL
    for the last attempt); and the status by priority: finished, failed, done, broken, aborted, else ``not completed``.
    """
    ids = _ended_analysis(tasks, start, end).join(
        task_log.filter(F.col("status") == "rerefine").select("jeditaskid"), "jeditaskid", "left_semi")
    rows = renumber_attempts(task_log, ids)
    per = _attempt_measures(rows, _priority_status())
    return per.select(*_measure_columns([]))


def task_attempt_timings(tasks: DataFrame, task_datasets: DataFrame, task_log: DataFrame,
                         start: datetime, end: datetime) -> DataFrame:
    """Per attempt of ended analysis tasks on physics inputs, changed in [start, end).

    Tasks need a physics primary input and a ``ready`` row in logged attempt 0.
    Re-refined tasks are renumbered from the log; the others keep the logged attempt
    numbers. Measures as for re-refined attempts, but ``status`` is the strictly latest
    end state of the attempt (``unknown`` when there is none or two share the latest
    time), and ``attempt_total_time`` runs from the earliest of rerefine, defined,
    ready, scouting and running to the completion. Attempts lacking either end, or
    whose total time is negative, are dropped.
    """
    ids = _ended_analysis(tasks, start, end)
    phys = primary_inputs(task_datasets).filter(is_phys("datasetname")).select("jeditaskid")
    ready0 = task_log.filter((F.col("status") == "ready") & (F.col("attemptnr") == 0)).select("jeditaskid")
    ids = ids.join(phys, "jeditaskid", "left_semi").join(ready0, "jeditaskid", "left_semi")
    reref = task_log.filter(F.col("status") == "rerefine").select("jeditaskid")
    renumbered = renumber_attempts(task_log, ids.join(reref, "jeditaskid", "left_semi"))
    plain = (_task_log_seconds(task_log.join(ids.join(reref, "jeditaskid", "left_anti"), "jeditaskid", "left_semi"))
             .withColumnRenamed("attemptnr", "attempt"))
    rows = renumbered.select("jeditaskid", "modificationtime", "status", "attempt", "seconds").unionByName(
        plain.select("jeditaskid", "modificationtime", "status", "attempt", "seconds"))
    ends = (rows.filter(F.col("status").isin(*TASK_END))
            .groupBy("jeditaskid", "attempt", "modificationtime")
            .agg(F.count_distinct("status").alias("k"), F.min("status").alias("st")))
    latest = ends.groupBy("jeditaskid", "attempt").agg(
        F.max_by(F.struct("k", "st"), F.col("modificationtime")).alias("_l"))
    per = left_join_null_safe(_attempt_measures(rows, F.lit(None).cast("string")), latest, ["jeditaskid", "attempt"])
    per = per.withColumn("status", F.when(F.col("_l").isNull() | (F.col("_l.k") > 1), F.lit("unknown"))
                         .otherwise(F.col("_l.st")))
    opened = F.least(*[F.col(f"{st}_first") for st in ATTEMPT_OPENERS])
    per = per.withColumn("attempt_total_time", seconds(opened, "completion"))
    per = per.filter(F.col("attempt_start").isNotNull() & F.col("completion").isNotNull()
                     & (F.col("attempt_total_time") >= 0))
    return per.select(*_measure_columns([F.col("attempt_total_time")]))


def long_task_jobs(tasks: DataFrame, jobs: DataFrame, start: datetime, end: datetime,
                   min_seconds: int = 80000) -> DataFrame:
    """Jobs of long analysis tasks in start order, from the point the task span passes
    ``min_seconds``.

    Jobs: recent and long archive, physics inputs, with a read rate and an end time, of
    finished or done analysis tasks changed in [start, end). In order of start time (ties
    by ``pandaid``): ``job_number``, ``duration`` (end - start), ``queue_time`` (start -
    creation), their changes from the previous job and the change in ``raterbytes``, and
    ``offset`` from the task's first start. ``task_span`` runs from the first start to
    the running maximum end; rows are kept from where it reaches ``min_seconds``.
    Numeric NULLs become 0.

    Skew: one task may own a large share of all jobs, so its jobs are dealt to tasks by ranges of
    start time, and running counts and maxima carry over from one range to the next.
    """
    t = F.col("modificationtime")
    tk = tasks.filter((F.col("tasktype") == "anal") & F.col("status").isin("finished", "done")
                      & (t >= F.lit(start)) & (t < F.lit(end))).select("jeditaskid")
    j = (consolidate_jobs(jobs, stores=("recent", "archive"),
                          columns=("jeditaskid", "proddblock", "raterbytes", "endtime", "starttime", "computingsite",
                                   "creationtime"))
         .filter(is_phys("proddblock") & F.col("raterbytes").isNotNull() & F.col("endtime").isNotNull()
                 & F.col("starttime").isNotNull())
         .join(tk, "jeditaskid", "left_semi")
         .select("jeditaskid", "pandaid", "computingsite", "creationtime", "starttime", "endtime", "raterbytes")
         .withColumn("duration", seconds("starttime", "endtime"))
         .withColumn("queue_time", seconds("creationtime", "starttime")))
    long_tasks = (j.groupBy("jeditaskid").agg(F.min("starttime").alias("task_start"), F.max("endtime").alias("last_end"))
                  .filter(seconds("task_start", "last_end") >= min_seconds).drop("last_end"))
    df = (running_totals(j.join(long_tasks, "jeditaskid"), ["jeditaskid"], [F.col("starttime"), F.col("pandaid")],
                         {"job_number": F.lit(1)}, maxima={"task_end": F.col("endtime")},
                         previous={"prev": F.struct("duration", "queue_time", "raterbytes")})
          .withColumn("task_span", seconds("task_start", "task_end"))
          .filter(F.col("task_span") >= min_seconds))
    out = df.select(
        "jeditaskid", "pandaid", "computingsite", "job_number", "starttime", "endtime", "task_start", "task_end",
        "task_span", "duration", "queue_time", "raterbytes",
        (F.col("duration") - F.col("prev.duration")).alias("duration_change"),
        (F.col("queue_time") - F.col("prev.queue_time")).alias("queue_time_change"),
        (F.col("raterbytes") - F.col("prev.raterbytes")).alias("raterbytes_change"),
        seconds("task_start", "starttime").alias("offset"))
    nums = ["task_span", "duration", "queue_time", "raterbytes", "duration_change", "queue_time_change",
            "raterbytes_change", "offset"]
    return out.fillna(0, subset=nums)

