"""Dataset processing: how and where the jobs of a dataset ran.

The reports join tasks, their primary input datasets, the jobs that read them, the
jobs' input files and state logs. Each join key is a task or a job; the log is
windowed per job after a semi join to the jobs of interest, so the window input is
only the relevant jobs' rows. Per-job file totals are aggregated before they are
joined (see ``job_input_volume``).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.exprs import mean_half_up, ratio, round_half_up, seconds
from gridlens.functions.frames import left_join_null_safe
from gridlens.functions.names import dataset_fields, is_clean, is_phys
from gridlens.functions.states import TASK_END
from gridlens.operators.intervals import status_intervals
from gridlens.operators.jobs import consolidate_jobs, job_input_volume
from gridlens.operators.tasks import task_inputs

PROCESSING_STATES = ("activated", "running", "transferring", "merging", "finished")
DAILY_STATES = ("activated", "running", "finished", "failed")


def _running_rows(log: DataFrame, jobs: DataFrame, states) -> DataFrame:
    """Running rows of the given jobs, with seconds from the previous and to the next
    row among ``states`` (the state filter applies before the window)."""
    iv = status_intervals(log.join(jobs.select("pandaid"), "pandaid", "left_semi"), states=states, sized_by=log)
    return iv.filter(F.col("jobstatus") == "running").select(
        "pandaid", F.col("computingsite").alias("log_queue"), F.col("modificationtime").alias("running_time"),
        F.col("seconds_from_prev").alias("queue_time"), F.col("seconds_to_next").alias("running_seconds"))


def _processed_jobs(jobs: DataFrame, start: datetime, end: datetime) -> DataFrame:
    t = F.col("modificationtime")
    return (consolidate_jobs(jobs, stores=("archive",), columns=(
                "jeditaskid", "jobstatus", "prodsourcelabel", "proddblock", "modificationtime", "computingsite", "cloud", "gshare",
                "produsername", "inputfiletype", "inputfileproject", "creationtime", "starttime", "endtime"))
            .filter((F.col("jobstatus") == "finished") & (F.col("prodsourcelabel") == "user")
                    & is_phys("proddblock") & is_clean("proddblock") & (t >= F.lit(start)) & (t < F.lit(end))))


def dataset_job_processing(jobs: DataFrame, log: DataFrame, files: DataFrame, task_datasets: DataFrame,
                           start: datetime, end: datetime) -> DataFrame:
    """Per running row of finished long-archive user jobs on clean physics datasets
    changed in [start, end).

    The log is read in five states (activated, running, transferring, merging,
    finished). ``queue_time`` runs from the previous such row to the running row,
    ``running_time`` to the next; ``postprocessing_time`` from the job's end to its last
    change. Files and bytes read (the job's own byte count when positive, else its
    input files' bytes), and ``percent_processed``: the files read from the dataset
    over the dataset's file count, half up to 2 decimals.
    """
    j = _processed_jobs(jobs, start, end)
    vol = job_input_volume(j, files)
    rr = _running_rows(log, j, PROCESSING_STATES)
    ds = (task_datasets.filter(F.col("type") == "input").dropDuplicates(["datasetid"])
          .groupBy("jeditaskid", F.col("datasetname").alias("proddblock"))
          .agg(F.max("nfiles").alias("dataset_files")))
    df = j.join(rr, "pandaid").join(vol, "pandaid", "left").join(ds, ["jeditaskid", "proddblock"], "left")
    pct = F.when(F.col("dataset_files") > 0, ratio(F.col("primary_files") * 100, F.col("dataset_files"), 2))
    return df.select(
        "pandaid", "jeditaskid", "log_queue", "computingsite", "cloud", "gshare", "produsername",
        "proddblock", "inputfiletype", "inputfileproject", "creationtime", "starttime", "endtime",
        "modificationtime", "running_time", "queue_time", "running_seconds",
        seconds("endtime", "modificationtime").alias("postprocessing_time"),
        F.coalesce("n_files", F.lit(0)).alias("files_read"),
        F.coalesce("input_bytes", "inputfilebytes").alias("bytes_read"),
        "dataset_files", pct.alias("percent_processed"))


def processing_throughput(jobs: DataFrame, log: DataFrame, files: DataFrame, start: datetime,
                          end: datetime) -> DataFrame:
    """Per UTC day of the running row, queue, cloud, project and file type (digits as
    dashes) for share ``User Analysis``: distinct datasets and jobs, files and bytes
    read (a requeued job counts on the day of its last running row), mean queue and post-processing time, and the mean per-job read rate (bytes
    per running second)."""
    j = _processed_jobs(jobs, start, end).filter(F.col("gshare") == "User Analysis")
    vol = job_input_volume(j, files)
    rr = _running_rows(log, j, PROCESSING_STATES)
    fields = dataset_fields("proddblock", digits="dash")
    df = (j.join(rr, "pandaid").join(vol, "pandaid", "left")
          .withColumn("day", F.to_date("running_time"))
          .withColumn("last", F.row_number().over(Window.partitionBy("pandaid").orderBy(F.desc("running_time"))) == 1)
          .withColumn("input_project", fields["input_project"])
          .withColumn("input_format", fields["input_format"])
          .withColumn("post", seconds("endtime", "modificationtime"))
          .withColumn("bytes_read", F.coalesce("input_bytes", "inputfilebytes"))
          .withColumn("rate", F.try_divide(F.col("bytes_read").cast("double"), F.col("running_seconds"))))
    return df.groupBy("day", "computingsite", "cloud", "input_project", "input_format").agg(
        F.count_distinct("proddblock").alias("datasets"), F.count_distinct("pandaid").alias("jobs"),
        F.sum(F.when(F.col("last"), F.col("n_files"))).cast("long").alias("files"),
        F.sum(F.when(F.col("last"), F.col("bytes_read"))).cast("long").alias("bytes"),
        mean_half_up(F.sum("queue_time"), F.count("queue_time")).alias("avg_queue_time"),
        mean_half_up(F.sum("post"), F.count("post")).alias("avg_postprocessing_time"),
        round_half_up(F.avg("rate"), 2).alias("avg_read_rate"))


def dataset_queue_daily(tasks: DataFrame, task_datasets: DataFrame, jobs: DataFrame, log: DataFrame,
                        start: datetime, end: datetime) -> DataFrame:
    """Per dataset, day and queue: distinct analysis tasks and jobs, and the mean
    seconds before and after running rows.

    Tasks: finished, done or failed analysis tasks with an end time, changed in
    [start, end); the day is the task's last change. Their clean derived-format primary
    inputs, and the jobs (any store, one row per job) of the task on that dataset. The
    log is read in four states (activated, running, finished, failed).
    """
    ti = task_inputs(tasks, task_datasets, "anal", "modificationtime", start, end,
                     states=("finished", "done", "failed"), names=("DAOD", "CLEAN"))
    ti = ti.filter(F.col("endtime").isNotNull()).select(
        "jeditaskid", "datasetname", F.to_date("modificationtime").alias("day")).distinct()
    j = consolidate_jobs(jobs, columns=("jeditaskid", "proddblock")).select(
        "pandaid", "jeditaskid", F.col("proddblock").alias("datasetname"))
    tj = ti.join(j, ["jeditaskid", "datasetname"])
    rr = _running_rows(log, tj, DAILY_STATES)
    df = tj.join(rr, "pandaid")
    return df.groupBy("datasetname", "day", F.col("log_queue").alias("computingsite")).agg(
        F.count_distinct("jeditaskid").alias("tasks"), F.count_distinct("pandaid").alias("jobs"),
        mean_half_up(F.sum("queue_time"), F.count("queue_time")).alias("avg_seconds_before_running"),
        mean_half_up(F.sum("running_seconds"), F.count("running_seconds")).alias("avg_seconds_after_running"))


def _latest_end_status(rows: DataFrame, keys: list[str], none: str) -> DataFrame:
    """Per key: the strictly latest end state (a tie or none gives ``none``)."""
    ends = (rows.filter(F.col("status").isin(*TASK_END))
            .groupBy(*keys, "modificationtime")
            .agg(F.count_distinct("status").alias("k"), F.min("status").alias("st")))
    latest = ends.groupBy(*keys).agg(F.max_by(F.struct("k", "st"), F.col("modificationtime")).alias("_l"))
    return latest.select(*keys, F.when(F.col("_l.k") > 1, F.lit(none)).otherwise(F.col("_l.st")).alias("status"))


def dataset_attempt_history(tasks: DataFrame, task_datasets: DataFrame, jobs: DataFrame, files: DataFrame,
                            task_log: DataFrame, start: datetime, end: datetime,
                            tasktype: str = "anal", created_within: timedelta = timedelta(days=100)) -> DataFrame:
    """Per task, dataset, logged attempt, queue and job state: job counts, spans, wall and
    CPU time, files and bytes (primary and secondary), and attempt timings.

    Tasks of ``tasktype`` that ended, changed in [start, end) and were created within
    ``created_within`` before their last change; physics primary inputs (also clean for analysis).
    Jobs are archived jobs of the task on that dataset that read input files. Attempts
    come from the task log per logged attempt number: start is its first row, finish
    its latest end row, status the strictly latest end state (else ``not completed``).
    A job belongs to each attempt where (its start is at or after the attempt start, or
    its creation at or after the task's first ``ready``) and it ended by the finish.

    A job meets an attempt once, so jobs are counted and not told apart by id: a task with a
    large share of all jobs is reduced to a few rows before its groups are shuffled.
    """
    names = ("PHYS", "CLEAN") if tasktype == "anal" else ("PHYS",)
    ti = task_inputs(tasks, task_datasets, tasktype, "modificationtime", start, end,
                     states=TASK_END, names=names)
    ti = ti.filter(F.col("creationdate") >= F.col("modificationtime") - F.lit(created_within)).select(
        "jeditaskid", "datasetname", "username", "gshare").distinct()
    j = (consolidate_jobs(jobs, stores=("recent", "archive"), columns=(
            "jeditaskid", "proddblock", "computingsite", "jobstatus", "creationtime", "starttime", "endtime",
            "cpuconsumptiontime"))
         .join(ti.select("jeditaskid").distinct(), "jeditaskid", "left_semi"))
    vol = job_input_volume(j, files).filter(F.col("n_files") > 0)
    jv = (j.join(vol, "pandaid")
          .select("pandaid", "jeditaskid", F.col("proddblock").alias("datasetname"), "computingsite", "jobstatus",
                  "creationtime", "starttime", "endtime", "cpuconsumptiontime", "n_files", "input_bytes",
                  "primary_bytes", "secondary_bytes"))
    jobs_on = ti.join(jv, ["jeditaskid", "datasetname"])
    tl = (task_log.join(ti.select("jeditaskid").distinct(), "jeditaskid", "left_semi")
          .select("jeditaskid", "attemptnr", "status", "modificationtime").dropDuplicates())
    att = tl.groupBy("jeditaskid", "attemptnr").agg(
        F.min("modificationtime").alias("attempt_start"),
        F.max(F.when(F.col("status").isin(*TASK_END), F.col("modificationtime"))).alias("attempt_finish"))
    att = left_join_null_safe(att, _latest_end_status(tl, ["jeditaskid", "attemptnr"], "not completed"),
                              ["jeditaskid", "attemptnr"]).withColumn(
        "attempt_status", F.coalesce("status", F.lit("not completed"))).drop("status")
    ready = (tl.filter(F.col("status") == "ready").groupBy("jeditaskid")
             .agg(F.min("modificationtime").alias("first_ready")))
    att = att.join(ready, "jeditaskid", "left")
    cond: Column = (((F.col("starttime") >= F.col("attempt_start")) | (F.col("creationtime") >= F.col("first_ready")))
                    & (F.col("endtime") <= F.col("attempt_finish")))
    df = jobs_on.join(att, "jeditaskid").filter(cond)
    keys = ["jeditaskid", "datasetname", "attemptnr", "computingsite", "jobstatus"]
    out = df.groupBy(*keys, "username", "gshare", "attempt_start", "attempt_finish", "attempt_status").agg(
        F.count("pandaid").alias("jobs"),
        F.min("starttime").alias("first_start"), F.max("endtime").alias("last_end"),
        F.sum(seconds("starttime", "endtime")).cast("long").alias("wall_time"),
        F.sum("cpuconsumptiontime").cast("long").alias("cpu_time"),
        F.sum("n_files").cast("long").alias("files"), F.sum("input_bytes").cast("long").alias("bytes"),
        F.sum("primary_bytes").cast("long").alias("primary_bytes"),
        F.sum("secondary_bytes").cast("long").alias("secondary_bytes"))
    fields = dataset_fields("datasetname", digits="dash")
    return out.select(
        *out.columns, seconds("first_start", "last_end").alias("jobs_span"),
        seconds("attempt_start", "attempt_finish").alias("attempt_duration"),
        *[fields[k].alias(k) for k in ("input_project", "prod_step", "input_format", "input_format_short",
                                       "input_format_desc")])

