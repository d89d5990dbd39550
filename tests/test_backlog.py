"""Hourly reports from the backlog equal reports over the whole log without a lookback."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from gridlens.operators import backlog, hourly, queues
from gridlens.sources.sinks import scratch_path, staged
from gridlens.sources.tables import SCHEMAS, Tables, read_table
from oracle import rows, spark_frame

REPORTS = [queues.queue_workload, hourly.queue_state_residency, hourly.queue_workload_by_user, hourly.queue_state_entries]


def test_the_backlog_advances_a_day_at_a_time(spark):
    log = Tables(spark, data_dir("odd")).job_status_log
    first, last = date(2026, 1, 20), date(2026, 1, 23)
    whole = queues.open_jobs_daily(log.filter(F.col("modificationtime") < F.lit(last + timedelta(days=1))), last)
    known = staged(whole.filter(F.col("day") == F.lit(first)))
    for n in range(1, 4):
        day = first + timedelta(days=n)
        known = staged(backlog.advance_backlog(log, known, day))
        expected = whole.filter(F.col("day") == F.lit(day))
        assert rows(spark_frame(known.select(whole.columns))) == rows(spark_frame(expected)) != []


@pytest.mark.parametrize("report", REPORTS)
def test_a_day_from_the_backlog_equals_the_whole_log(spark, report):
    t, day = Tables(spark, data_dir("sf0.001")), date(2026, 1, 25)
    start = datetime(2026, 1, 25, tzinfo=timezone.utc)
    # made-up: some jobs lose their end and stay open for weeks
    log = t.job_status_log.filter("pandaid % 5 > 0 or jobstatus not in ('finished', 'failed', 'closed', 'cancelled')")
    before = queues.open_jobs_daily(log.filter(F.col("modificationtime") < F.lit(start)), day - timedelta(days=1))
    found = backlog.report_day(report, log, t.jobs, staged(before.filter(F.col("day") == F.lit(day - timedelta(days=1)))), day)
    whole = report(log, t.jobs, start, start + timedelta(days=1), backlog.ANY_AGE)
    short = report(log, t.jobs, start, start + timedelta(days=1))
    assert rows(spark_frame(found)) == rows(spark_frame(whole)) != []
    assert report is hourly.queue_state_entries or rows(spark_frame(short)) != rows(spark_frame(whole))


def test_a_job_open_for_a_month_stays_in_every_hour(spark):
    log = spark.createDataFrame([(1, datetime(2026, 1, 1, 5), "running", "user", "Q"), (2, datetime(2026, 1, 31, 3), "running", "user", "Q")],
                                SCHEMAS["job_status_log"])
    jobs = spark.createDataFrame([], SCHEMAS["jobs"])
    day = date(2026, 1, 31)
    before = queues.open_jobs_daily(log.filter("pandaid = 1"), date(2026, 1, 30)).filter("day = '2026-01-30'")
    found = backlog.report_day(queues.queue_workload, log, jobs, before, day)
    assert {r.start_time.hour: r.running_jobs for r in found.collect()} == {h: 1 + (h >= 3) for h in range(24)}


def test_only_the_days_of_a_range_are_read(spark):
    path = scratch_path(spark, "log")
    t = Tables(spark, data_dir("sf0.001")).job_status_log
    t.withColumn("day", F.to_date("modificationtime")).write.partitionBy("day").parquet(path)
    start, end = (datetime(2026, 1, n, 12, tzinfo=timezone.utc) for n in (20, 21))
    found = read_table(spark, path, "job_status_log", "modificationtime", start, end)
    assert found.columns == t.columns
    assert found.count() == t.filter(F.col("modificationtime").between(F.lit(start), F.lit(end - timedelta(microseconds=1)))).count() > 0
    assert {f.rsplit("day=", 1)[1][:10] for f in found.inputFiles()} >= {"2026-01-20"}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
