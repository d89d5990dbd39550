"""Lasting tables of the scheduled reports: by day, together, again, and emptied."""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import functions as F

from conftest import data_dir
from gridlens.plans import reports, scheduled
from gridlens.sources.sinks import scratch_path
from gridlens.sources.tables import Tables
from oracle import rows, spark_frame


def test_days_loaded_singly_equal_the_whole(spark):
    folder = data_dir("sf0.001")
    t, first, last = Tables(spark, folder), date(2026, 1, 20), date(2026, 1, 21)
    singly, together = scratch_path(spark, "singly"), scratch_path(spark, "together")
    for day in (last, first, last):
        scheduled.load_days(t, singly, day, day)
    scheduled.load_days(t, together, first, last)
    scheduled.load_days(t, together, first, last, "skip")
    counts = [{(r.report, r.day): r.n_rows for r in scheduled.stored_days(spark, p, first, last).collect()}
              for p in (singly, together)]
    assert counts[0] == counts[1] and len(counts[0]) == 14
    filled = {name for (name, _), n in counts[0].items() if n}
    assert filled >= {*scheduled.HOURLY, "daily_queue_catalog_snapshot", "daily_storage_snapshot"}
    for name in filled:
        a, b = (spark_frame(spark.read.parquet(os.path.join(p, name))) for p in (singly, together))
        assert rows(a, sorted(a)) == rows(b, sorted(b)), name
    whole = reports.hourly_queue_workload(spark, folder).filter("to_date(start_time) between '2026-01-20' and '2026-01-21'")
    stored = spark.read.parquet(os.path.join(together, "hourly_queue_workload")).select(*whole.columns)
    assert rows(spark_frame(stored)) == rows(spark_frame(whole))


def test_a_day_that_comes_out_empty_is_emptied(spark):
    t, day = Tables(spark, data_dir("sf0.001")), date(2026, 1, 20)
    target = scratch_path(spark, "emptied")
    scheduled.load_days(t, target, day, day + timedelta(days=1))
    full = {(r.report, r.day): r.n_rows for r in scheduled.stored_days(spark, target, day, day + timedelta(days=1)).collect()}
    documents = t.feed_documents
    t.feed_documents = documents.filter("to_date(datetime) <> '2026-01-20'")
    scheduled.load_days(t, target, day, day, "skip")
    kept = {(r.report, r.day): r.n_rows for r in scheduled.stored_days(spark, target, day, day + timedelta(days=1)).collect()}
    assert kept == full
    scheduled.load_days(t, target, day, day)
    now = {(r.report, r.day): r.n_rows for r in scheduled.stored_days(spark, target, day, day + timedelta(days=1)).collect()}
    assert full["daily_storage_snapshot", day] > 0 and now["daily_storage_snapshot", day] == 0
    assert now["daily_storage_snapshot", day + timedelta(days=1)] == full["daily_storage_snapshot", day + timedelta(days=1)]


def test_placement_tables_follow_corrected_inputs(spark):
    t, first, last = Tables(spark, data_dir("sf0.01")), date(2026, 2, 2), date(2026, 2, 4)
    singly, together = scratch_path(spark, "singly"), scratch_path(spark, "together")
    for day in (last, first, first + timedelta(days=1), last):
        scheduled.load_placement_days(t, singly, day, day)
    scheduled.load_placement_days(t, together, first, last)
    for name in scheduled.PLACEMENT:
        a, b = (spark_frame(spark.read.parquet(os.path.join(p, name))) for p in (singly, together))
        assert len(a) and rows(a, sorted(a)) == rows(b, sorted(b)), name
    count = lambda name: dict(spark.read.parquet(os.path.join(together, "dataset_replicas")).filter(F.col("name") == name)
                              .groupBy("datetime").count().collect())
    held = lambda: {(r.report, r.day): r.n_rows
                    for r in scheduled.stored_days(spark, together, first, last, scheduled.PLACEMENT).collect()}
    full, found = held(), spark.read.parquet(os.path.join(together, "dataset_replicas")).first()
    day, lost = found["datetime"], found["name"]
    before = count(lost)
    t.replicas = t.replicas.filter(F.col("name") != lost)
    t.job_status_log = t.job_status_log.filter(F.to_date("modificationtime") != F.lit(day))
    scheduled.load_placement_days(t, together, day, day)
    assert count(lost) == {d: n for d, n in before.items() if d != day}
    now = held()
    assert len(now) == 12 and now["queue_daily_snapshot", day] == now["resource_snapshot", day] == 0
    assert {k: n for k, n in now.items() if k[1] != day} == {k: n for k, n in full.items() if k[1] != day}
