"""Ready-to-run reports over a folder of input tables.

Each function takes a Spark session and a folder holding ``<table>.parquet`` files and
returns the report as a DataFrame. Periodic reports cover every period of the data in
one job (the period is a column); point-in-time reports run at the end of the data,
``at`` = the hour after the newest log row, which is how a scheduled run sees it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import catalogs, forecast, popularity, queues, ranking, replicas, tasks
from gridlens.operators.catalogs import enrich_queues
from gridlens.operators import jobs as jobops
from gridlens.sources import landing, sinks
from gridlens.plans.periods import day_bounds, first_day, hour_bounds, last_day
from gridlens.sources.sinks import staged
from gridlens.sources.tables import Tables
from gridlens.streaming.refresh import replace_hours


def hourly_queue_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly queue workload for every hour of the log, enriched with the queue catalogue."""
    t = Tables(spark, folder)
    log = t.job_status_log
    start, end = hour_bounds(log, "modificationtime")
    wl = queues.queue_workload(log, t.jobs, start, end)
    return enrich_queues(wl, catalogs.queue_catalog(t.feed_documents), "start_time", end.date())


def job_status_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Every job state change with its previous and next change time."""
    return queues.job_status_intervals(Tables(spark, folder).job_status_log)


def queue_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly distinct user jobs per queue by state over the whole log."""
    log = Tables(spark, folder).job_status_log
    since, _ = hour_bounds(log, "modificationtime")
    return queues.queue_status_counts(log, since, "hour")


def queue_status_trailing(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 1, 3, 6, 12 and 24 hour user job counts per queue at the end of the log."""
    log = Tables(spark, folder).job_status_log
    _, at = hour_bounds(log, "modificationtime")
    return queues.queue_status_trailing(log, at)


def queue_status_by_cpu(spark: SparkSession, folder: str) -> DataFrame:
    """Archived jobs per queue and CPU type over the last hour of the log."""
    t = Tables(spark, folder)
    _, at = hour_bounds(t.job_status_log, "modificationtime")
    return queues.queue_status_by_cpu(t.job_status_log, t.jobs, at, 1)


def queue_wait_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily wait statistics per queue over the whole log."""
    return queues.queue_wait_stats(Tables(spark, folder).job_status_log)


def queue_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily run statistics per queue over the whole log."""
    return queues.queue_run_stats(Tables(spark, folder).job_status_log)


def queue_daily_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Daily queue snapshot for every day of the log."""
    log = Tables(spark, folder).job_status_log
    start, end = day_bounds(log, "modificationtime")
    daily = queues.queue_daily_snapshot(log, start, end)
    return _written(daily, "datetime", daily.columns)


def queue_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy per queue at the end of the job records."""
    jobs = Tables(spark, folder).jobs
    _, at = hour_bounds(jobs, "modificationtime")
    return queues.queue_occupancy(jobs, at)


def queue_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Queue shares of user jobs at the end of the job records."""
    jobs = Tables(spark, folder).jobs
    _, at = hour_bounds(jobs, "modificationtime")
    return queues.queue_shares(jobs, at)


def hourly_transfers_by_nucleus(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly transferring jobs per queue and nucleus for every hour of the log."""
    t = Tables(spark, folder)
    start, end = hour_bounds(t.job_status_log, "modificationtime")
    hourly = queues.transfers_by_nucleus(t.job_status_log, t.jobs, start, end)
    path = sinks.scratch_path(spark, "transfers")
    replace_hours(hourly, path, "start_time", start, end)
    return spark.read.schema(hourly.schema).parquet(path).select(*hourly.columns)


def running_slots_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Running slots per activity over all monitoring samples."""
    s = Tables(spark, folder).slot_samples
    start, end = hour_bounds(s, "timestamp")
    return queues.running_slots_by_activity(s, start, end)


def _written(df: DataFrame, period_col: str, columns: list[str], keys: list[str] | None = None,
             replaced: DataFrame | None = None) -> DataFrame:
    """Write a periodic table through the period sink and read it back."""
    from gridlens.sources.sinks import replace_period, scratch_path
    path = scratch_path(df.sparkSession, "table")
    replace_period(df, path, period_col, keys, replaced=replaced)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*[F.col(c).cast(df.schema[c].dataType).alias(c) for c in columns])


def daily_queue_catalog_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Daily queue catalogue per queue and data endpoint, every day with a document."""
    cat = catalogs.queue_catalog(Tables(spark, folder).feed_documents)
    return _written(cat, "datetime", cat.columns)


def daily_storage_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Daily storage measures per endpoint, every day with a document."""
    st = catalogs.storage_snapshot(Tables(spark, folder).feed_documents)
    return _written(st, "datetime", st.columns)


def queue_architectures(spark: SparkSession, folder: str) -> DataFrame:
    """Daily first architecture per queue."""
    return catalogs.queue_architectures(Tables(spark, folder).feed_documents)


def site_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Daily site positions, tiers and capacities."""
    return catalogs.site_catalog(Tables(spark, folder).feed_documents)


def endpoint_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Daily storage endpoint to first listing site."""
    return catalogs.endpoint_sites(Tables(spark, folder).feed_documents)


def site_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Daily directed site closeness."""
    return catalogs.site_distances(Tables(spark, folder).feed_documents)


def conference_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Papers per conference with conference details."""
    return catalogs.conference_papers(Tables(spark, folder).feed_documents)


def consolidate_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per job, the most advanced store winning, written as a table keyed by job."""
    jobs = jobops.consolidate_jobs(Tables(spark, folder).jobs, columns=jobops.JOB_COLUMNS).select(*jobops.JOB_COLUMNS)
    path = sinks.scratch_path(spark, "jobs")
    jobs.repartition("pandaid").sortWithinPartitions("pandaid").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*jobops.JOB_COLUMNS)


def ingest_job_log(spark: SparkSession, folder: str) -> DataFrame:
    """Land the job log validated, normalized, without exact repeats, by day."""
    raw = Tables(spark, folder).job_status_log
    valid, _ = landing.ingest_job_log(raw, sinks.scratch_path(spark, "job_log"),
                                      sinks.scratch_path(spark, "job_log_quarantine"))
    return valid.select("pandaid", "modificationtime", "jobstatus", "computingsite", "prodsourcelabel",
                        F.col("day").cast("date").alias("day"))


def conform_and_append(spark: SparkSession, folder: str) -> DataFrame:
    """Job CPU figures conformed to declared types and appended to a warehouse table."""
    jobs = Tables(spark, folder).jobs.select("pandaid", "computingsite", "inputfilebytes",
                                             "cpuconsumptiontime", "modificationtime")
    path = sinks.scratch_path(spark, "warehouse")
    sinks.append_table(sinks.conform(jobs, {"cpuconsumptiontime": "double"}), path)
    return spark.read.parquet(path)


def job_input_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: input files and bytes, primary and secondary."""
    t = Tables(spark, folder)
    return jobops.job_input_volume(jobops.consolidate_jobs(t.jobs, columns=("proddblock",)), t.files)


def dataset_name_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed fields of every distinct dataset name."""
    return popularity.dataset_name_catalog(Tables(spark, folder).task_datasets)


def task_primary_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Human analysis tasks of the whole history with their clean physics primary inputs."""
    t = Tables(spark, folder)
    df = tasks.task_inputs(t.tasks, t.task_datasets, "anal", "creationdate", names=("PHYS", "CLEAN"), human=True)
    return df.select("jeditaskid", "datasetid", "datasetname", "username", "gshare", "status",
                     "creationdate", "modificationtime")


def _usage(t: Tables) -> DataFrame:
    first, last = first_day(t.tasks, "creationdate"), last_day(t.tasks, "creationdate")
    return popularity.daily_dataset_usage(t.tasks, t.task_datasets, first + timedelta(days=1),
                                          last + timedelta(days=2))


def daily_dataset_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Daily analysis-task usage of derived datasets, every day, written by day."""
    u = _usage(Tables(spark, folder))
    return _written(u, "datetime", u.columns)


def group_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly group popularity up to the day after the newest task."""
    t = Tables(spark, folder)
    day = last_day(t.tasks, "creationdate") + timedelta(days=1)
    return popularity.group_popularity(t.tasks, t.task_datasets, day, 7)


def popularity_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime popularity per dataset over the whole usage history."""
    df = popularity.popularity_lifetime(_usage(Tables(spark, folder)))
    return df.select("datasetname", *popularity.LIFETIME_FIELDS, "n_tasks", "start_usage", "end_usage",
                     "usage_period")


def weekly_popularity_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the newest usage week into the lifetime table stored from the weeks before."""
    u = _usage(Tables(spark, folder))
    last = last_day(u, "datetime")
    if last is None:
        return popularity.lifetime_table(popularity.popularity_lifetime(u))
    week = last - timedelta(days=last.weekday())
    stored_path = sinks.scratch_path(spark, "lifetime")
    stored = popularity.lifetime_table(popularity.popularity_lifetime(u.filter(F.col("datetime") < F.lit(week))))
    stored.write.mode("overwrite").parquet(stored_path)
    merged = popularity.apply_week(spark.read.parquet(stored_path), sinks.scratch_path(spark, "weeks"), u, week)
    out_path = sinks.scratch_path(spark, "lifetime")
    merged.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).select(*popularity.UPSERT_COLUMNS)


def _grid(t: Tables) -> DataFrame:
    return popularity.weekly_usage_grid(_usage(t), format_short="DAOD")


def weekly_usage_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Derived-format datasets x weeks with their weekly task counts."""
    return _grid(Tables(spark, folder))


def _sequences(t: Tables):
    g = _grid(t)
    last = last_day(g, "week")
    at = (last or datetime(1970, 1, 5).date()) + timedelta(days=7)
    return g, popularity.usage_sequences(g, at), at


def usage_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly usage sequences of derived-format datasets."""
    return _sequences(Tables(spark, folder))[1]


def usage_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-week usage forecast per dataset, upserted into the weekly usage table."""
    grid, seqs, at = _sequences(Tables(spark, folder))
    fc = forecast.forecast_usage(seqs, at, trees=300)
    path = sinks.scratch_path(spark, "forecast")
    fc.write.mode("overwrite").parquet(path)
    fc = spark.read.parquet(path)
    table = sinks.scratch_path(spark, "usage_grid")
    forecast.upsert_forecast_week(grid, fc).write.mode("overwrite").parquet(table)
    return fc


def usage_forecast_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts for every second dataset by a stored model fitted on the others.

    The last whole week is forecast from the weeks before it, so each row also holds the truth.
    """
    usage = _usage(Tables(spark, folder))
    newest = last_day(usage, "datetime") or datetime(1970, 1, 5).date()
    at = newest - timedelta(days=newest.weekday())
    sequences = popularity.usage_sequences(popularity.weekly_usage_grid(usage), at)
    placed = forecast.numbered(sequences, sinks.scratch_path(spark, "sequences"))
    train, held_out = placed.filter("position % 2 = 1"), placed.filter("position % 2 = 0")
    if train.filter(F.size("train_sequence") > 0).isEmpty():
        return held_out.select("datasetname", F.lit(None).cast("double").alias("p_used"),
                               F.lit(None).cast("long").alias("forecast"), F.col("label").alias("used")).limit(0)
    path = sinks.scratch_path(spark, "usage_model")
    forecast.fit_usage(train).write().save(path)
    return forecast.score_last_week(forecast.RandomForestClassificationModel.load(path), held_out)


def datasets_at_queues(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset use per queue for the day before the end of the job records."""
    jobs = Tables(spark, folder).jobs
    return popularity.datasets_at_queues(jobs, last_day(jobs, "modificationtime") + timedelta(days=1))


def _task_users(t: Tables) -> DataFrame:
    jobs = t.jobs
    first, last = first_day(jobs, "modificationtime"), last_day(jobs, "modificationtime")
    return popularity.dataset_task_users(jobs, first, last + timedelta(days=1))


def dataset_task_users(spark: SparkSession, folder: str) -> DataFrame:
    """Daily dataset, task, queue and user rows of every day."""
    return _task_users(Tables(spark, folder))


def dataset_replicas(spark: SparkSession, folder: str) -> DataFrame:
    """Replicas of the datasets used on the newest day of the job records."""
    t = Tables(spark, folder)
    day = last_day(t.jobs, "modificationtime")
    used = _task_users(t).filter(F.col("datetime") == F.lit(day))
    found = replicas.dataset_replicas(used, t.replicas, t.rules, t.dataset_metadata, day)
    names = used.select("datetime", F.substring_index("datasetname", ":", -1).alias("name"))
    return _written(found, "datetime", found.columns, ["name"], replaced=names)


def idle_storage_by_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Space held by unread datasets, with the endpoints' sizes in the newest storage document."""
    t = Tables(spark, folder)
    docs = t.feed_documents.filter(F.col("feed") == "storage")
    newest = catalogs.storage_snapshot(docs).filter(F.col("datetime") == F.lit(last_day(docs, "datetime")))
    return replicas.idle_storage(t.replicas, t.rules, t.task_datasets, newest)


def replica_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Replica summary per dataset with the endpoint sites of the newest site document."""
    t = Tables(spark, folder)
    ep = catalogs.endpoint_sites(t.feed_documents)
    day = last_day(ep, "datetime")
    return replicas.replica_summary(t.replicas, t.dataset_metadata, ep.filter(F.col("datetime") == F.lit(day)))


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    log = Tables(spark, folder).job_status_log
    start, end = day_bounds(log, "modificationtime")
    return queues.queue_daily_snapshot(log, start, end)


def baseline_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Utilization of the newest daily queue snapshot against the week before it."""
    snaps = staged(_snapshots(spark, folder).select("computingsite", "datetime", "utilization"))
    at = last_day(snaps, "datetime")
    current = snaps.filter(F.col("datetime") == F.lit(at))
    return ranking.baseline_deltas(current, snaps, "computingsite", ["utilization"], "datetime", at, 7)


def composite_score(spark: SparkSession, folder: str) -> DataFrame:
    """Composite score of queues on the newest daily snapshot: efficiency up, load down."""
    snaps = staged(_snapshots(spark, folder))
    day = snaps.filter(F.col("datetime") == F.lit(last_day(snaps, "datetime")))
    scored = ranking.composite_score(day, [("efficiency", 1), ("utilization", -1), ("fullness", -1)])
    return scored.select("computingsite", "datetime", "score")


def renumber_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt numbers rebuilt from the whole task log."""
    return tasks.renumber_attempts(Tables(spark, folder).task_status_log)


def task_state_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per task and logged attempt: time in each state."""
    return tasks.task_state_profile(Tables(spark, folder).task_status_log)


def task_tail_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Tail fraction of long analysis tasks over the whole task history."""
    t = Tables(spark, folder)
    start, end = hour_bounds(t.tasks, "modificationtime")
    return tasks.task_tail_fraction(t.tasks, t.jobs, start, end)


def task_io_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Finished user tasks of the last 90 days with their input and output names."""
    t = Tables(spark, folder)
    _, at = hour_bounds(t.tasks, "modificationtime")
    return tasks.task_io_lineage(t.tasks, t.task_datasets, at, "%")
