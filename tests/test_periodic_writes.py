"""Writing a period again: nothing is lost, doubled or left over, on paths and URIs."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gridlens.operators.popularity import apply_week, lifetime_table, popularity_lifetime, weekly_usage_grid
from gridlens.operators.timings import SOFTWARE, job_timings_rollup
from gridlens.sources.landing import ingest_job_log
from gridlens.sources.sinks import replace_period, scratch_path
from gridlens.streaming.refresh import replace_hours


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_keys_of_a_period_survive_a_rerun_of_others(spark, scheme):
    path = scheme + scratch_path(spark, "periods").removeprefix("file:")
    rows = lambda *r: spark.createDataFrame([(date(2026, 1, d), k, v) for d, k, v in r], "day date, key string, v int")
    replace_period(rows((1, "a", 1), (1, "b", 1), (2, "a", 1)), path, "day", ["key"])
    replace_period(rows((1, "a", 2)), path, "day", ["key"])
    assert sorted((r.day.day, r.key, r.v) for r in spark.read.parquet(path).collect()) == [(1, "a", 2), (1, "b", 1), (2, "a", 1)]
    replace_period(rows((1, "c", 3)), path, "day")
    assert sorted((r.day.day, r.key, r.v) for r in spark.read.parquet(path).collect()) == [(1, "c", 3), (2, "a", 1)]


def test_stored_periods_can_be_skipped(spark):
    path = scratch_path(spark, "periods")
    rows = lambda *r: spark.createDataFrame([(date(2026, 1, d), v) for d, v in r], "day date, v int")
    replace_period(rows((1, 1)), path, "day", skip_stored=True)
    replace_period(rows((1, 2), (2, 2)), path, "day", skip_stored=True)
    assert sorted((r.day.day, r.v) for r in spark.read.parquet(path).collect()) == [(1, 1), (2, 2)]


def test_an_emptied_day_leaves_no_rows(spark):
    path, start = scratch_path(spark, "hours"), datetime(2026, 1, 1, tzinfo=timezone.utc)
    hours = spark.range(48).select(F.timestamp_seconds(F.lit(start.timestamp()) + F.col("id") * 3600).alias("start_time"), "id")
    replace_hours(hours, path, "start_time", start, start + timedelta(days=2))
    replace_hours(hours.filter("id >= 30"), path, "start_time", start, start + timedelta(days=2))
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == list(range(30, 48))


def test_periods_and_keys_without_new_rows_lose_their_stored_ones(spark):
    path = scratch_path(spark, "periods")
    rows = lambda *r: spark.createDataFrame([(date(2026, 1, d), k, v) for d, k, v in r], "day date, key string, v int")
    stored = lambda: sorted((r.day.day, r.key or "", r.v) for r in spark.read.parquet(path).collect())
    replace_period(rows((1, "a", 1), (1, "b", 1), (2, "a", 1), (2, None, 1), (3, "a", 1)), path, "day")
    replace_period(rows((1, "b", 2)), path, "day", ["key"], replaced=rows((1, "a", 0), (1, "b", 0), (2, None, 0)))
    assert stored() == [(1, "b", 2), (2, "a", 1), (3, "a", 1)]
    replace_period(rows(), path, "day", replaced=rows((2, "a", 0), (9, "a", 0)))
    assert stored() == [(1, "b", 2), (3, "a", 1)]


def usage(spark, *rows):
    text = ", ".join(f"{c} string" for c in ("input_format_short", "input_format_desc", "input_project", "prod_step", "process_desc",
                                             "n_dataset", "tid", "process_tags"))
    return spark.createDataFrame([(date(2026, 1, d), task, name, "DAOD", "PHYS1", project, *[None] * 5) for d, task, name, project in rows],
                                 f"datetime date, jeditaskid long, datasetname string, {text}")


def test_a_grown_week_replaces_its_contribution(spark):
    before = usage(spark, (1, 1, "x", "p"))
    stored, weeks, monday = lifetime_table(popularity_lifetime(before)), scratch_path(spark, "weeks"), date(2026, 1, 5)
    early = usage(spark, (5, 2, "x", "p"), (6, 3, "y", "p"))
    full = early.unionByName(usage(spark, (9, 4, "x", "p")))
    apply_week(stored, weeks, early, monday).count()
    again = {r.datasetname: (r.n_tasks, r.start_usage.day, r.end_usage.day, r.usage_period) for r in apply_week(stored, weeks, full, monday).collect()}
    assert again == {"x": (3, 1, 9, 8), "y": (1, 6, 6, 0)}


def test_a_week_corrected_to_no_usage_contributes_nothing(spark):
    before, monday, weeks = usage(spark, (1, 1, "x", "p")), date(2026, 1, 5), scratch_path(spark, "weeks")
    stored = lifetime_table(popularity_lifetime(before))
    assert apply_week(stored, weeks, usage(spark, (6, 2, "y", "p")), monday).count() == 2
    assert [r.datasetname for r in apply_week(stored, weeks, before, monday).collect()] == ["x"]
    assert apply_week(stored, scratch_path(spark, "weeks"), before, monday).count() == 1


def test_a_narrow_cohort_gets_every_week(spark):
    grid = weekly_usage_grid(usage(spark, (5, 1, "x", "p"), (13, 2, "y", "q"), (20, 3, "x", "p")), project="q")
    assert sorted((r.week.day, r.n_tasks) for r in grid.collect()) == [(5, 0), (12, 1), (19, 0)]


def test_a_second_landing_adds_nothing_to_the_quarantine(spark):
    raw = spark.createDataFrame([(1, datetime(2026, 1, 1), "running", "user", "Q"), (None, None, "x", None, None)],
                                "pandaid long, modificationtime timestamp, jobstatus string, prodsourcelabel string, computingsite string")
    log, bad = scratch_path(spark, "log"), scratch_path(spark, "bad")
    ingest_job_log(raw, log, bad)
    assert [t.count() for t in ingest_job_log(raw, log, bad)] == [1, 1]


def test_day_long_jobs_of_large_files_do_not_overflow(spark):
    day, size = 86_400, 20 * 10**9
    times = {c: F.lit(day).cast("long") for c in ("waiting_time", "execution_time", "total_time", "cpuconsumptiontime", "transferring_time", "merging_time")}
    keys = {c: F.lit("k") for c in ("jeditaskid", "attemptnr", "computingsite", "cpuconsumptionunit", "proddblock", "job_status", "input_format",
                                    "input_project", "cric_resource_type", *SOFTWARE)}
    jobs = spark.range(10_000).withColumnRenamed("id", "pandaid").withColumns(
        {**times, **keys, "creationtime": F.lit(datetime(2026, 1, 1)), "endtime": F.lit(datetime(2026, 1, 2)),
         "inputfilebytes": F.lit(size), "outputfilebytes": F.lit(size)})
    row = job_timings_rollup(jobs).first()
    assert (row.weighted_waiting_time, row.cpu_walltime_ratio, row.jobs) == (day, 1.0, 10_000)
