"""Properties of reports that no reference SQL states: equal to a brute-force form,
to a batch form, or internally consistent."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from gridlens.functions.exprs import seconds
from gridlens.functions.names import is_phys
from gridlens.operators import timings
from gridlens.operators.jobs import consolidate_jobs
from gridlens.operators.intervals import dedupe_log
from gridlens.plans import dataset_reports, queue_reports, ranking_reports, reports, stream_reports, timing_reports
from gridlens.plans.periods import hour_bounds
from gridlens.sources.tables import Tables
from oracle import rows, spark_frame

SF = "sf0.01"


def _same(a, b, cols=None):
    ra, rb = rows(spark_frame(a), cols), rows(spark_frame(b), cols)
    assert len(ra) == len(rb), (len(ra), len(rb))
    assert ra == rb


def test_long_task_jobs_equals_plain_windows(spark):
    """The skew-safe ordering equals windows over each task's jobs."""
    t = Tables(spark, data_dir(SF))
    start, end = hour_bounds(t.tasks, "modificationtime")
    got = timings.long_task_jobs(t.tasks, t.jobs, start, end)
    tk = t.tasks.filter((F.col("tasktype") == "anal") & F.col("status").isin("finished", "done")).select("jeditaskid")
    j = (consolidate_jobs(t.jobs, stores=("recent", "archive"))
         .filter(is_phys("proddblock") & F.col("raterbytes").isNotNull() & F.col("endtime").isNotNull()
                 & F.col("starttime").isNotNull())
         .join(tk, "jeditaskid", "left_semi")
         .withColumn("duration", seconds("starttime", "endtime"))
         .withColumn("queue_time", seconds("creationtime", "starttime")))
    w = Window.partitionBy("jeditaskid").orderBy("starttime", "pandaid")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    exp = (j.withColumn("job_number", F.row_number().over(w).cast("long"))
           .withColumn("task_start", F.min("starttime").over(run))
           .withColumn("task_end", F.max("endtime").over(run))
           .withColumn("task_span", seconds("task_start", "task_end"))
           .withColumn("duration_change", F.coalesce(F.col("duration") - F.lag("duration").over(w), F.lit(0)))
           .withColumn("raterbytes_change", F.coalesce(F.col("raterbytes") - F.lag("raterbytes").over(w), F.lit(0)))
           .filter(F.col("task_span") >= 80000))
    cols = ["jeditaskid", "pandaid", "job_number", "task_end", "task_span", "duration_change", "raterbytes_change"]
    assert got.count() > 0
    _same(got.select(*cols), exp.select(*cols))


def test_backfill_equals_direct_computation(spark):
    folder = data_dir(SF)
    direct = reports.hourly_queue_workload(spark, folder)
    stored = stream_reports.backfill_queue_workload(spark, folder)
    _same(stored.select(*direct.columns), direct)


def test_stream_refresh_equals_batch_for_closed_hours(spark):
    folder = data_dir(SF)
    log = Tables(spark, folder).job_status_log
    newest = log.agg(F.max("modificationtime")).first()[0]
    closed = newest.replace(minute=0, second=0, microsecond=0)
    direct = reports.hourly_queue_workload(spark, folder).filter(F.col("start_time") < F.lit(closed))
    stored = stream_reports.stream_refresh_workload(spark, folder)
    _same(stored.select(*direct.columns), direct)


def test_job_phase_hours_spans_stay_in_the_hour(spark):
    df = queue_reports.job_phase_hours(spark, data_dir(SF))
    assert df.count() > 0
    bad = df.filter((F.col("duration") < 0) | (F.col("duration") > 3600) | ~F.col("phase").isin("waiting", "executing"))
    assert bad.count() == 0
    assert df.groupBy("start_time", "pandaid", "computingsite", "phase").count().filter("count > 1").count() == 0


def test_workload_by_user_gives_each_job_one_outcome(spark):
    df = queue_reports.queue_workload_by_user(spark, data_dir(SF))
    jobs = F.col("finished_jobs") + F.col("failed_jobs") + F.col("not_completed_jobs")
    bad = df.filter((jobs < F.col("waiting_jobs")) | (jobs < F.col("running_jobs")) | (jobs < F.col("finalizing_jobs")))
    assert df.count() > 0 and bad.count() == 0


def test_phase_metrics_completed_is_finished_plus_failed(spark):
    df = queue_reports.queue_phase_metrics(spark, data_dir(SF))
    assert df.count() > 0
    assert df.filter(F.col("completed_jobs") != F.col("finished_jobs") + F.col("failed_jobs")).count() == 0
    assert df.filter((F.col("completed_jobs") == 0) & (F.col("efficiency") != 0)).count() == 0


def test_volume_metrics_totals_bound_the_states(spark):
    df = queue_reports.queue_volume_metrics(spark, data_dir(SF))
    assert df.count() > 0
    wait5 = F.greatest(*[F.col(f"{s}_jobs") for s in ("pending", "defined", "activated", "sent", "starting")])
    assert df.filter(F.col("queued_jobs") < wait5).count() == 0
    assert df.filter((F.col("completed_jobs") == 0) & F.col("utilization").isNotNull()).count() == 0


def test_runtime_weighted_flags_bound_capacity(spark):
    df = queue_reports.queue_runtime_weighted(spark, data_dir(SF))
    assert df.count() > 0
    for c in ("queued", "running", "holding", "transferring", "finished", "failed"):
        assert df.filter(F.col(c) > F.col("capacity")).count() == 0, c
    assert df.filter(F.col("low_run") > F.col("high_run")).count() == 0


def test_attempt_timings_are_consistent(spark):
    df = timing_reports.task_attempt_timings(spark, data_dir(SF))
    assert df.count() > 0
    assert df.filter(F.col("attempt_total_time") < 0).count() == 0
    ok = ("finished", "failed", "done", "broken", "aborted", "unknown")
    assert df.filter(~F.col("status").isin(*ok)).count() == 0
    assert df.groupBy("jeditaskid", "attemptnr").count().filter("count > 1").count() == 0


def test_rerefined_attempts_number_from_zero_without_gaps(spark):
    df = timing_reports.rerefined_attempts(spark, data_dir(SF))
    assert df.count() > 0
    per = df.groupBy("jeditaskid").agg(F.min("attemptnr").alias("lo"), F.max("attemptnr").alias("hi"),
                                       F.count("*").alias("n"))
    assert per.filter((F.col("lo") != 0) | (F.col("hi") + 1 != F.col("n"))).count() == 0


def test_job_timings_lie_inside_their_attempt(spark):
    t = Tables(spark, data_dir(SF))
    df = timing_reports.job_timings(spark, data_dir(SF))
    assert df.count() > 0
    a = t.task_attempts.select("jeditaskid", "attemptnr", "starttime", F.col("endtime").alias("a_end"))
    j = df.select("pandaid", "jeditaskid", "attemptnr", "creationtime", "endtime").join(
        a.withColumnRenamed("starttime", "a_start"), ["jeditaskid", "attemptnr"])
    assert j.filter((F.col("creationtime") < F.col("a_start")) | (F.col("endtime") > F.col("a_end"))).count() == 0


def test_dataset_processing_percent_is_a_share(spark):
    df = dataset_reports.dataset_job_processing(spark, data_dir(SF))
    assert df.count() > 0
    assert df.filter((F.col("percent_processed") < 0) | (F.col("queue_time") < 0)).count() == 0


def test_weights_score_every_row(spark):
    for f in (ranking_reports.queue_weights_daily, ranking_reports.resource_weights,
              ranking_reports.queue_weights_load):
        df = f(spark, data_dir(SF))
        score = [c for c in df.columns if c.endswith("weight")][-1]
        assert df.count() > 0
        assert df.filter(F.col(score).isNull()).count() == 0


def test_queue_classes_are_signs(spark):
    df = ranking_reports.queue_classes(spark, data_dir(SF))
    assert df.count() > 0
    assert df.filter(~F.col("class").isin(-1, 0, 1)).count() == 0


def test_resource_snapshot_rows_share_one_day(spark):
    folder = data_dir(SF)
    df = ranking_reports.resource_snapshot(spark, folder)
    assert df.count() > 0
    assert df.groupBy("datetime", "computingsite", "rse").count().filter("count > 1").count() == 0


def test_placement_candidates_are_distinct(spark):
    df = ranking_reports.placement_candidates(spark, data_dir(SF))
    assert df.count() > 0 and df.distinct().count() == df.count()


def test_trailing_window_of_runtime_weighted_is_one_hour(spark):
    df = queue_reports.queue_runtime_weighted(spark, data_dir(SF))
    assert df.filter(F.col("tend") - F.col("tstart") != F.lit(timedelta(hours=1))).count() == 0


def test_a_task_holds_a_bounded_number_of_log_rows(spark):
    log = spark.range(4_000_000).select(F.floor(F.col("id") / 4).alias("pandaid"), "id")
    sizes = dedupe_log(log).groupBy(F.spark_partition_id()).count()
    assert sizes.agg(F.sum("count"), F.max("count") < 300_000).first() == (4_000_000, True)
