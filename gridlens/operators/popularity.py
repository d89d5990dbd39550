"""Dataset popularity: usage per day, lifetimes, weekly grids, sequences and forecast."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.exprs import digits_removed, mean_half_up, seconds
from gridlens.functions.names import dataset_fields, format_short_with_digits, is_clean, is_daod, is_phys
from gridlens.functions.states import JOB_END, TASK_BAD
from gridlens.operators.jobs import consolidate_jobs
from gridlens.operators.tasks import task_inputs
from gridlens.sources.sinks import replace_period

NAME_COLUMNS = ("scope", "input_project", "n_dataset", "process_desc", "prod_step", "input_format",
                "input_format_short", "input_format_desc", "process_tags", "tid")


def dataset_name_catalog(task_datasets: DataFrame, digits: str = "keep") -> DataFrame:
    """One row per distinct dataset name with its parsed fields (see ``dataset_fields``)."""
    names = task_datasets.select("datasetname").filter(F.col("datasetname").isNotNull()).distinct()
    f = dataset_fields(F.col("datasetname"), digits)
    return names.select("datasetname", *[f[c].alias(c) for c in NAME_COLUMNS])


def daily_dataset_usage(tasks: DataFrame, task_datasets: DataFrame, start: date, end: date) -> DataFrame:
    """Analysis tasks and their derived-format primary inputs, per day ``D`` of [start, end).

    Day ``D`` holds the tasks created in ``[D - 1d, D)`` that did not end badly; one
    row per task and input name, with the parsed name fields (``input_format_short``
    keeps its digits). All days come from one pass: the day is a column.
    """
    lo = datetime.combine(start - timedelta(days=1), time.min, timezone.utc)
    hi = datetime.combine(end - timedelta(days=1), time.min, timezone.utc)
    df = task_inputs(tasks, task_datasets, "anal", "creationdate", lo, hi,
                     exclude_states=TASK_BAD, names=("DAOD",))
    f = dataset_fields(F.col("datasetname"), "keep")
    return df.select(
        F.date_add(F.to_date("creationdate"), 1).alias("datetime"), "jeditaskid", "datasetname",
        "creationdate", "gshare", "username", f["input_project"].alias("input_project"),
        f["n_dataset"].alias("n_dataset"), f["process_desc"].alias("process_desc"),
        f["prod_step"].alias("prod_step"),
        format_short_with_digits("datasetname").alias("input_format_short"),
        f["input_format_desc"].alias("input_format_desc"), f["process_tags"].alias("process_tags"),
        f["tid"].alias("tid"),
    ).dropDuplicates(["jeditaskid", "datasetname"])


def group_popularity(tasks: DataFrame, task_datasets: DataFrame, day: date, days: int = 7) -> DataFrame:
    """Distinct analysis tasks and datasets per share, user, format and project over
    ``[D - days, D)`` for human users' physics inputs."""
    return _group_usage(tasks, task_datasets, day - timedelta(days=days), day, F.lit(day))


def daily_group_popularity(tasks: DataFrame, task_datasets: DataFrame, start: date, end: date) -> DataFrame:
    """``group_popularity`` over one day for every day ``D`` of [start, end), in one pass."""
    return _group_usage(tasks, task_datasets, start - timedelta(days=1), end - timedelta(days=1),
                        F.date_add(F.to_date("creationdate"), 1))


def _group_usage(tasks: DataFrame, task_datasets: DataFrame, first: date, last: date, day: Column) -> DataFrame:
    """Group popularity of tasks created in [first, last), reported under ``day``."""
    lo, hi = (datetime.combine(d, time.min, timezone.utc) for d in (first, last))
    df = task_inputs(tasks, task_datasets, "anal", "creationdate", lo, hi,
                     exclude_states=TASK_BAD, names=("PHYS",), human=True)
    f = dataset_fields(F.col("datasetname"), "keep")
    keys = ["gshare", "username", "input_format_short", "input_format_desc", "input_project"]
    df = df.select(day.cast("date").alias("datetime"), "jeditaskid", "datasetname", "gshare", "username",
                   *[f[k].alias(k) for k in keys[2:]])
    return df.groupBy("datetime", *keys).agg(
        F.count_distinct("jeditaskid").alias("n_tasks"),
        F.count_distinct("datasetname").alias("n_datasets"),
    )


LIFETIME_FIELDS = ("input_format_short", "input_format_desc", "input_project", "prod_step",
                   "process_desc", "n_dataset", "tid", "process_tags")


def popularity_lifetime(usage: DataFrame) -> DataFrame:
    """Per dataset over a usage history: distinct tasks, first and last usage day and
    the whole days between them."""
    return usage.groupBy("datasetname").agg(
        *[F.max(c).alias(c) for c in LIFETIME_FIELDS],
        F.count_distinct("jeditaskid").alias("n_tasks"),
        F.min("datetime").alias("start_usage"),
        F.max("datetime").alias("end_usage"),
    ).withColumn("usage_period", F.datediff("end_usage", "start_usage").cast("long"))


UPSERT_COLUMNS = ("datasetname", "input_format_short", "format_desc", "input_project", "n_tasks",
                  "start_usage", "end_usage", "usage_period")


def lifetime_table(lifetime: DataFrame) -> DataFrame:
    """A lifetime table in stored form: format detail without digits."""
    return lifetime.select("datasetname", "input_format_short",
                           digits_removed("input_format_desc").alias("format_desc"), "input_project",
                           "n_tasks", "start_usage", "end_usage", "usage_period")


def apply_week(stored: DataFrame, weeks: str, usage: DataFrame, week: date) -> DataFrame:
    """Merge the usage of ``[week, week + 7d)`` into a stored lifetime table.

    ``weeks`` is a table folder that keeps each week's contribution apart from ``stored``, the
    table before any of them. Applying a week again, also with more usage than before, replaces
    its contribution, so the result equals applying it once in full; a week corrected to no usage
    contributes nothing. Task counts add, the start stays, the end and period follow, and names
    without new usage stay.
    """
    wk = usage.filter((F.col("datetime") >= F.lit(week)) & (F.col("datetime") < F.lit(week + timedelta(days=7))))
    spark = wk.sparkSession
    contribution = lifetime_table(popularity_lifetime(wk)).withColumn("week", F.lit(week))
    replace_period(contribution, weeks, "week", replaced=spark.range(1).select(F.lit(week).alias("week")))
    contributed = spark.read.schema(contribution.schema).parquet(weeks)
    order = F.coalesce("week", F.lit("0001-01-01").cast("date"))
    first = [F.min_by(c, order).alias(c) for c in ("input_format_short", "format_desc", "input_project")]
    return (stored.withColumn("week", F.lit(None).cast("date")).unionByName(contributed).groupBy("datasetname")
            .agg(*first, F.sum("n_tasks").alias("n_tasks"), F.min("start_usage").alias("start_usage"), F.max("end_usage").alias("end_usage"))
            .withColumn("usage_period", F.datediff("end_usage", "start_usage").cast("long")).select(*UPSERT_COLUMNS))


def weekly_usage_grid(usage: DataFrame, format_short: str | None = None, project: str | None = None,
                      desc_prefix: str = "", first: date | None = None, last: date | None = None) -> DataFrame:
    """Every dataset of a cohort crossed with every week (Monday), with distinct tasks
    that week or 0.

    The grid is built per dataset by exploding its week sequence, so no cross join is
    planned; the counts are one aggregate and a left join on (dataset, week). Without
    explicit bounds, the weeks of the least and greatest date of all usage are used (one
    scalar aggregate).
    """
    u = usage
    if format_short is not None:
        u = u.filter(F.col("input_format_short") == format_short)
    if project is not None:
        u = u.filter(F.col("input_project") == project)
    if desc_prefix:
        u = u.filter(F.col("input_format_desc").startswith(desc_prefix))
    u = u.withColumn("week", F.to_date(F.date_trunc("week", "datetime")))
    counts = u.groupBy("datasetname", "week").agg(F.count_distinct("jeditaskid").alias("n_tasks"))
    if first is None or last is None:
        week = F.to_date(F.date_trunc("week", "datetime"))
        b = usage.agg(F.min(week).alias("lo"), F.max(week).alias("hi")).first()
        first = first or b["lo"]
        last = last or b["hi"]
    datasets = u.select("datasetname").distinct()
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    grid = datasets.select("datasetname", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))).alias("week"))
    return (grid.join(counts, ["datasetname", "week"], "left")
            .select("datasetname", "week", F.coalesce("n_tasks", F.lit(0)).cast("long").alias("n_tasks")))


def usage_sequences(grid: DataFrame, at: date) -> DataFrame:
    """Per dataset: weekly counts before ``at`` in week order, the same without the last
    week, and ``label`` = 1 when the last week was used. A dataset's list is one entry
    per week, so its size is bounded by the history's length in weeks."""
    g = grid.filter(F.col("week") < F.lit(at))
    seq = g.groupBy("datasetname").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("week", "n_tasks"))), lambda s: s["n_tasks"])
        .alias("sequence"))
    return seq.select(
        "datasetname", "sequence",
        F.slice("sequence", 1, F.size("sequence") - 1).alias("train_sequence"),
        F.when(F.element_at("sequence", -1) > 0, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("label"),
    )


def datasets_at_queues(jobs: DataFrame, day: date) -> DataFrame:
    """Per dataset, queue, share, file type, project, processing type and user: rounded
    means of ended user jobs changed in ``[D - 1d, D)`` (NULLs skipped by each mean)."""
    d = datetime.combine(day, time.min, timezone.utc)
    t = F.col("modificationtime")
    j = (consolidate_jobs(jobs, columns=(
            "prodsourcelabel", "jobstatus", "proddblock", "computingsite", "gshare", "inputfiletype", "inputfileproject",
            "processingtype", "produsername", "nevents", "cpuconsumptiontime", "creationtime", "starttime", "endtime",
            "modificationtime"))
         .filter((F.col("prodsourcelabel") == "user") & F.col("jobstatus").isin(*JOB_END)
                 & F.col("starttime").isNotNull() & (t >= F.lit(d - timedelta(days=1))) & (t < F.lit(d))
                 & is_phys("proddblock")))
    keys = ["proddblock", "computingsite", "gshare", "inputfiletype", "inputfileproject",
            "processingtype", "produsername"]
    j = j.withColumn("inputfiletype", digits_removed("inputfiletype")).select(
        *keys, "pandaid", "nevents", "inputfilebytes", "cpuconsumptiontime",
        seconds("creationtime", "starttime").alias("wait"), seconds("starttime", "endtime").alias("run"))

    def m(c):
        return mean_half_up(F.sum(c), F.count(c))

    return j.groupBy(*keys).agg(
        F.count_distinct("pandaid").alias("n_jobs"), m("nevents").alias("mean_nevents"),
        m("inputfilebytes").alias("mean_inputfilebytes"), m("wait").alias("mean_wait"),
        m("cpuconsumptiontime").alias("mean_cpu"), m("run").alias("mean_run"),
    ).select(F.lit(day).cast("date").alias("datetime"), *keys, "n_jobs", "mean_nevents",
             "mean_inputfilebytes", "mean_wait", "mean_cpu", "mean_run")


def dataset_task_users(jobs: DataFrame, start: date, end: date) -> DataFrame:
    """Distinct dataset, day, task, queue, project, data type and user of user jobs on
    clean derived datasets, for every day of [start, end), outside the long archive."""
    t = F.col("modificationtime")
    j = (consolidate_jobs(jobs, stores=("defined", "waiting", "active", "recent"), columns=(
            "prodsourcelabel", "proddblock", "jeditaskid", "computingsite", "inputfileproject", "inputfiletype",
            "produsername", "modificationtime"))
         .filter((F.col("prodsourcelabel") == "user")
                 & (t >= F.lit(datetime.combine(start, time.min, timezone.utc)))
                 & (t < F.lit(datetime.combine(end, time.min, timezone.utc)))
                 & is_daod("proddblock") & is_clean("proddblock")))
    return j.select(F.col("proddblock").alias("datasetname"), F.to_date(t).alias("datetime"),
                    "jeditaskid", "computingsite", "inputfileproject", "inputfiletype",
                    "produsername").distinct()
