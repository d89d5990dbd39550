"""Task transforms: primary inputs, attempt numbering, state profiles, tails, lineage."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.exprs import ratio, seconds
from gridlens.functions.names import is_clean, is_daod, is_human, is_phys
from gridlens.functions.states import TASK_END
from gridlens.operators.jobs import consolidate_jobs
from gridlens.operators.running import running_totals

NAME_FILTERS = {"PHYS": is_phys, "DAOD": is_daod, "CLEAN": is_clean}


def primary_inputs(task_datasets: DataFrame) -> DataFrame:
    """Primary input rows of tasks: ``type = 'input'`` and no master dataset.

    Rows equal in ``datasetid`` are copies and are kept once.
    """
    return (task_datasets.filter((F.col("type") == "input") & F.col("masterid").isNull())
            .dropDuplicates(["datasetid"]))


def task_inputs(tasks: DataFrame, task_datasets: DataFrame, tasktype: str | None = "anal",
                time_col: str = "creationdate", start: datetime | None = None,
                end: datetime | None = None, states: Iterable[str] | None = None,
                exclude_states: Iterable[str] | None = None, names: Iterable[str] = (),
                human: bool = False) -> DataFrame:
    """Tasks of a time window joined to their primary input datasets.

    ``names`` lists name filters: PHYS (mc or data), DAOD (derived formats of those) and
    CLEAN (none of debug, scout, hlt, calibration). ``human`` drops the test robots.
    Matching is case-sensitive and a NULL field fails any filter on it. Filters are
    applied to each side before the join, so they reach the Parquet scans.
    """
    t = tasks
    if tasktype is not None:
        t = t.filter(F.col("tasktype") == tasktype)
    if start is not None:
        t = t.filter(F.col(time_col) >= F.lit(start))
    if end is not None:
        t = t.filter(F.col(time_col) < F.lit(end))
    if states is not None:
        t = t.filter(F.col("status").isin(*list(states)))
    if exclude_states is not None:
        t = t.filter(~F.col("status").isin(*list(exclude_states)))
    if human:
        t = t.filter(is_human("username", "processingtype"))
    d = primary_inputs(task_datasets)
    for n in names:
        d = d.filter(NAME_FILTERS[n](F.col("datasetname")))
    d = d.drop(*[c for c in d.columns if c in t.columns and c != "jeditaskid"])
    return t.join(d, "jeditaskid")


def renumber_attempts(task_log: DataFrame, task_ids: DataFrame | None = None,
                      end_states: Iterable[str] = TASK_END) -> DataFrame:
    """Rebuild attempt numbers from the task log: each end-state row closes an attempt.

    A row's attempt is the number of the task's end rows strictly earlier than it, so
    a row at the same instant as an end row belongs to the earlier attempt. Rows after
    the task's last end row are dropped. ``next_time`` and ``seconds`` run to the
    task's next row (time, then status). Logged attempt numbers are ignored.

    Both counts are running window aggregates over one task, not self-joins.
    """
    df = task_log.select("jeditaskid", "modificationtime", "status").dropDuplicates()
    if task_ids is not None:
        df = df.join(task_ids.select("jeditaskid").distinct(), "jeditaskid", "left_semi")
    is_end = F.col("status").isin(*list(end_states)).cast("int")
    micros = F.unix_micros("modificationtime")
    before = (Window.partitionBy("jeditaskid").orderBy(micros)
              .rangeBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy("jeditaskid")
    order = Window.partitionBy("jeditaskid").orderBy("modificationtime", "status")
    out = (df.withColumn("attempt", F.coalesce(F.sum(is_end).over(before), F.lit(0)).cast("long"))
           .withColumn("_last_end", F.max(F.when(is_end == 1, F.col("modificationtime"))).over(whole))
           .withColumn("next_time", F.lead("modificationtime").over(order))
           .filter(F.col("modificationtime") <= F.col("_last_end"))
           .withColumn("seconds", seconds("modificationtime", "next_time")))
    return out.select("jeditaskid", "modificationtime", "status", "attempt", "next_time", "seconds")


def task_state_profile(task_log: DataFrame) -> DataFrame:
    """Per task, logged attempt and status: first and last time and seconds spent.

    A row lasts until the task's next row of any attempt (time, status, attempt
    order); the last row lasts 0 seconds. A NULL attempt number is its own group.
    """
    df = task_log.dropDuplicates()
    w = Window.partitionBy("jeditaskid").orderBy("modificationtime", "status",
                                                  F.col("attemptnr").asc_nulls_first())
    df = df.withColumn("_secs", F.coalesce(
        seconds("modificationtime", F.lead("modificationtime").over(w)), F.lit(0)))
    return df.groupBy("jeditaskid", "attemptnr", "status").agg(
        F.min("modificationtime").alias("first_time"),
        F.max("modificationtime").alias("last_time"),
        F.sum("_secs").cast("long").alias("seconds"))


def task_tail_fraction(tasks: DataFrame, jobs: DataFrame, start: datetime, end: datetime,
                       min_span: int = 86400, tail_share: tuple[int, int] = (4, 5)) -> DataFrame:
    """For long analysis tasks, the span of the last fifth of their jobs and its share.

    Jobs (recent and long archive, physics inputs) are numbered 1..n by start time
    (ties by ``pandaid``, unstarted last); the tail is the jobs numbered at least
    ``4/5 * n``. Tasks spanning less than ``min_span`` seconds drop out.

    Skew: a task can own a very large share of all jobs, so its jobs are numbered in ranges of
    start time that are dealt to different tasks.
    """
    num, den = tail_share
    t = tasks.filter((F.col("tasktype") == "anal") & F.col("status").isin("finished", "done")
                     & (F.col("modificationtime") >= F.lit(start)) & (F.col("modificationtime") < F.lit(end)))
    j = (consolidate_jobs(jobs, stores=("recent", "archive"),
                          columns=("jeditaskid", "proddblock", "starttime", "endtime"))
         .filter(is_phys("proddblock"))
         .select("jeditaskid", "pandaid", "starttime", "endtime")
         .join(t.select("jeditaskid"), "jeditaskid", "left_semi"))
    per_task = (j.groupBy("jeditaskid")
                .agg(F.count(F.lit(1)).alias("n"), seconds(F.min("starttime"), F.max("endtime")).alias("span"))
                .filter(F.col("span") >= min_span))
    numbered = running_totals(j.join(per_task, "jeditaskid"), ["jeditaskid"], [F.col("starttime").asc_nulls_last(), F.col("pandaid")],
                              {"k": F.lit(1)})
    out = (numbered.filter(F.col("k") >= F.ceil(F.col("n") * num / F.lit(den))).groupBy("jeditaskid", "n", "span")
           .agg(seconds(F.min_by("starttime", "k"), F.max("endtime")).alias("tail_span"))
           .filter(F.col("tail_span").isNotNull()))
    return out.select(
        "jeditaskid", F.col("span").cast("double").alias("all_jobs_duration"),
        F.col("n").alias("max_job_number"),
        F.col("tail_span").cast("double").alias("last_20percent_jobs_duration"),
        ratio(F.col("tail_span"), F.col("span"), 2).alias("fraction_of_jobs_time"))


def task_io_lineage(tasks: DataFrame, task_datasets: DataFrame, at: datetime,
                    pattern: str = "%", days: int = 90) -> DataFrame:
    """Finished user tasks of the last ``days`` with their greatest input (after the
    scope) and output dataset names, kept when the input name matches ``pattern``."""
    t = tasks.filter((F.col("status") == "finished") & (F.col("prodsourcelabel") == "user")
                     & (F.col("modificationtime") >= F.lit(at - timedelta(days=days)))
                     & (F.col("modificationtime") < F.lit(at)))
    d = task_datasets.filter(F.col("type").isin("input", "output")).select(
        "jeditaskid",
        F.when(F.col("type") == "input", F.substring_index("datasetname", ":", -1)).alias("i"),
        F.when(F.col("type") == "output", F.col("datasetname")).alias("o"))
    names = d.groupBy("jeditaskid").agg(F.max("i").alias("i"), F.max("o").alias("o"))
    out = t.join(names, "jeditaskid", "left").select(
        "jeditaskid", "workinggroup", "username", "parent_tid",
        F.coalesce("i", F.lit("NO_INPUT")).alias("input_name"),
        F.coalesce("o", F.lit("NO_OUTPUT")).alias("output_name"))
    return out.filter(F.col("input_name").like(pattern))
