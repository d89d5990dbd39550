"""Worked examples with small tables built here, and one case per semantic choice.

All rows are made up for the tests; times are UTC on an arbitrary day.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from gridlens.functions.exprs import ratio, seconds
from gridlens.functions.names import dataset_fields, is_clean
from gridlens.operators import hourly, popularity, queues, ranking, tasks, timings, utilization
from gridlens.sources.tables import SCHEMAS

DAY = datetime(2026, 1, 20)


def at(hh: int, mm: int = 0, ss: int = 0) -> datetime:
    return DAY + timedelta(hours=hh, minutes=mm, seconds=ss)


def table(spark, name, rows):
    """A table of ``name`` with its declared schema; unnamed columns are NULL."""
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def workload(spark):
    """One queue, label and resource type; the hour is [10:00, 11:00)."""
    log_rows = [
        (1, at(9, 30), "activated"), (1, at(10, 10), "running"), (1, at(10, 40), "transferring"),
        (1, at(10, 50), "finished"),
        (2, at(8, 0), "running"),
        (3, at(10, 20), "defined"), (3, at(10, 30), "activated"),
        (4, at(9, 0), "running"), (4, at(9, 50), "failed"),
        (5, at(10, 55), "activated"), (5, at(10, 56), "cancelled"),
    ]
    log = table(spark, "job_status_log", [dict(pandaid=p, modificationtime=t, jobstatus=s, computingsite="Q1",
                                               prodsourcelabel="user") for p, t, s in log_rows])
    cores = {1: 8, 2: 1, 3: 1, 4: 1, 5: 1}
    jobs = table(spark, "jobs", [dict(pandaid=p, jeditaskid=7, store="archive", jobstatus="finished",
                                      computingsite="Q1", prodsourcelabel="user", resource_type="SCORE",
                                      gshare="User Analysis", produsername="u", transformation="t",
                                      actualcorecount=cores[p], inputfilebytes=100 * p, creationtime=at(7),
                                      modificationtime=at(11)) for p in cores])
    return log, jobs


def test_queue_workload_example(workload):
    log, jobs = workload
    r = queues.queue_workload(log, jobs, at(10), at(11)).collect()
    assert len(r) == 1
    r = r[0]
    assert (r.waiting_jobs, r.waiting_input_volume, r.avg_waiting_duration, r.median_waiting_duration) == (3, 900, 1020, 600)
    assert (r.running_jobs, r.running_input_volume, r.avg_running_duration, r.median_running_duration) == (2, 300, 2700, 2700)
    assert (r.finalizing_jobs, r.finalizing_input_volume, r.avg_finalizing_duration) == (1, 100, 600)
    assert (r.finished_jobs, r.finished_input_volume, r.cancelled_jobs, r.cancelled_input_volume) == (1, 100, 1, 500)
    assert (r.failed_jobs, r.running_slots, r.not_completed_jobs) == (0, 9, 1)


def test_residency_total_running_duration(workload):
    log, jobs = workload
    r = hourly.queue_state_residency(log, jobs, at(10), at(11)).collect()[0]
    assert r.running_jobs == 2 and r.avg_running_total_duration == 6300 and r.running_slots == 9


def test_phase_hours_and_entries_leave_the_open_job_out(workload):
    log, jobs = workload
    ph = hourly.job_phase_hours(log, jobs, at(10), at(11))
    assert {r.pandaid for r in ph.collect()} == {1, 3, 5}
    assert {(r.pandaid, r.phase): r.duration for r in ph.collect()}[(1, "executing")] == 2400
    en = hourly.queue_state_entries(log, jobs, at(10), at(11)).collect()[0]
    assert en.running_jobs == 1 and en.activated_jobs == 2 and en.finished_jobs == 1


def test_workload_by_user_outcomes(workload):
    log, jobs = workload
    r = hourly.queue_workload_by_user(log, jobs, at(10), at(11)).collect()[0]
    assert (r.finished_jobs, r.failed_jobs, r.not_completed_jobs) == (1, 1, 2)
    assert r.median_waiting_duration == 600


def test_dataset_name_fields(spark):
    names = ["mc20_13TeV:mc20_13TeV.123456.Demo_ttbar.deriv.DAOD_HIGG8D1.e1_s2_p3_tid987_00",
             "user.someone.test", None, "data18:data18.1.proc.step.AOD.tag"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    keep = {r.n: r for r in df.select("n", *[c.alias(k) for k, c in dataset_fields("n").items()]).collect()}
    dash = df.select("n", dataset_fields("n", digits="dash")["input_format_desc"].alias("d")).collect()
    r = keep[names[0]]
    assert (r.input_project, r.n_dataset, r.process_desc, r.prod_step) == ("mc20_13TeV", "123456", "Demo_ttbar", "deriv")
    assert (r.input_format, r.input_format_short, r.input_format_desc) == ("DAOD_HIGGD", "DAOD", "HIGGD")
    assert (r.process_tags, r.tid) == ("e1_s2_p3", "tid987_00")
    assert {x.n: x.d for x in dash}[names[0]] == "HIGG-D"
    odd = keep["user.someone.test"]
    assert odd.scope == "user" and odd.input_project is None and odd.input_format is None and odd.tid is None
    assert keep[None].scope is None
    assert keep[names[3]].input_format_short == "AOD" and keep[names[3]].input_format_desc is None


def test_attempt_example(spark):
    """ready 0, running 60, failed 600, rerefine 900, ready 960, running 1080, done 2000."""
    steps = [("ready", 0), ("running", 60), ("failed", 600), ("rerefine", 900), ("ready", 960),
             ("running", 1080), ("done", 2000)]
    log = table(spark, "task_status_log", [dict(jeditaskid=9, modificationtime=at(0, 0, s), status=st, attemptnr=0)
                                           for st, s in steps])
    tk = table(spark, "tasks", [dict(jeditaskid=9, status="done", tasktype="anal", prodsourcelabel="user",
                                     username="u", gshare="User Analysis", creationdate=at(0),
                                     modificationtime=at(1))])
    tds = table(spark, "task_datasets", [dict(jeditaskid=9, datasetid=1, datasetname="mc20:mc20.1.a.b.DAOD_X.t",
                                              type="input", status="done")])
    nums = {(r.modificationtime, r.status): r.attempt for r in tasks.renumber_attempts(log).collect()}
    assert nums[(at(0, 10), "failed")] == 0 and nums[(at(0, 15), "rerefine")] == 1
    for df in (timings.rerefined_attempts(tk, log, at(0), at(2)),
               timings.task_attempt_timings(tk, tds, log, at(0), at(2))):
        got = {r.attemptnr: r for r in df.collect()}
        assert (got[0].status, got[0].queue_time, got[0].running_seconds, got[0].time_before_next_attempt) == \
            ("failed", 60, 540, 300)
        assert (got[1].status, got[1].queue_time, got[1].running_seconds, got[1].time_before_next_attempt) == \
            ("done", 120, 920, None)
    total = {r.attemptnr: r.attempt_total_time for r in timings.task_attempt_timings(tk, tds, log, at(0), at(2)).collect()}
    assert total == {0: 600, 1: 1100}


def test_wait_statistics_formula(spark):
    waits = [60, 60, 120, 360]
    rows = []
    for i, w in enumerate(waits):
        rows += [dict(pandaid=i, modificationtime=at(3), jobstatus="activated", computingsite="Q", prodsourcelabel="user"),
                 dict(pandaid=i, modificationtime=at(3, 0, w), jobstatus="running", computingsite="Q",
                      prodsourcelabel="user")]
    r = queues.queue_wait_stats(table(spark, "job_status_log", rows)).collect()[0]
    assert (r.mean_wait, r.median_wait, r.mode_wait, r.stddev_wait) == (150, 90, 60, 143)


def test_occupancy_formula(spark):
    counts = {"running": 19, "defined": 1, "assigned": 6, "activated": 2, "starting": 1}

    def jobs(activated):
        rows, pid = [], 0
        for st, n in {**counts, "activated": activated}.items():
            for _ in range(n):
                pid += 1
                rows.append(dict(pandaid=pid, jeditaskid=1, store="active", jobstatus=st, computingsite="Q",
                                 creationtime=at(1), modificationtime=at(5)))
        return table(spark, "jobs", rows)

    assert queues.queue_occupancy(jobs(2), at(6)).collect()[0].occupancy == 0.5
    assert queues.queue_occupancy(jobs(0), at(6)).collect()[0].occupancy == 0.0


def test_composite_score_formula(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 4.0, 5.0)], "k int, x double, c double")
    got = {r.k: r.score for r in ranking.composite_score(df, [("x", 1), ("c", 1)]).collect()}
    assert got == {1: -0.444, 2: -0.111, 3: 0.556}


def test_quartile_bands(spark):
    df = spark.createDataFrame([(u, 1.0, 2.0) for u in (0.0, 1.0, 2.0, 3.0)], "u double, q1 double, m double")
    got = [r.c for r in df.orderBy("u").select(ranking.low_band("u", "q1", "m").alias("c")).collect()]
    assert got == [-1, 1, 0, -1]
    hi = [r.c for r in df.orderBy("u").select(ranking.high_band("u", "q1", "m").alias("c")).collect()]
    assert hi == [-1, 0, 1, 1]


def test_usage_sequence_formula(spark):
    weeks = [date(2026, 1, 5) + timedelta(days=7 * i) for i in range(4)]
    grid = spark.createDataFrame([("d", w, n) for w, n in zip(weeks, [2, 0, 0, 3])],
                                 "datasetname string, week date, n_tasks long")
    r = popularity.usage_sequences(grid, weeks[-1] + timedelta(days=7)).collect()[0]
    assert (list(r.sequence), list(r.train_sequence), r.label) == ([2, 0, 0, 3], [2, 0, 0], 1)


def test_seconds_are_exact_across_days(spark):
    """Differences are whole seconds between the two instants, not days or truncated units."""
    df = spark.createDataFrame([(datetime(2026, 1, 1, 23, 59, 59), datetime(2026, 1, 2, 0, 0, 1))], "a timestamp, b timestamp")
    assert df.select(seconds("a", "b").alias("s")).collect()[0].s == 2


def test_ratios_round_half_up_exactly(spark):
    df = spark.createDataFrame([(57, 200), (1, 0), (2, 3)], "n long, d long")
    got = [r.q for r in df.select(ratio("n", "d", 2).alias("q")).collect()]
    assert got == [0.29, 0.0, 0.67]


def test_mode_tie_is_smallest_and_one_value_has_zero_deviation(spark):
    rows = [dict(pandaid=1, modificationtime=at(3), jobstatus="activated", computingsite="Q", prodsourcelabel="user"),
            dict(pandaid=1, modificationtime=at(3, 0, 70), jobstatus="running", computingsite="Q", prodsourcelabel="user"),
            dict(pandaid=2, modificationtime=at(3), jobstatus="activated", computingsite="R", prodsourcelabel="user"),
            dict(pandaid=2, modificationtime=at(3, 0, 50), jobstatus="running", computingsite="R", prodsourcelabel="user"),
            dict(pandaid=3, modificationtime=at(3), jobstatus="activated", computingsite="R", prodsourcelabel="user"),
            dict(pandaid=3, modificationtime=at(3, 0, 30), jobstatus="running", computingsite="R", prodsourcelabel="user")]
    got = {r.computingsite: r for r in queues.queue_wait_stats(table(spark, "job_status_log", rows)).collect()}
    assert got["Q"].stddev_wait == 0 and got["R"].mode_wait == 30


def test_clean_drops_a_name_with_any_marker_word(spark):
    df = spark.createDataFrame([("mc.x.debug",), ("mc.x.hlt",), ("mc.x.ok",)], "n string")
    assert [r.n for r in df.filter(is_clean("n")).collect()] == ["mc.x.ok"]


def test_queue_type_matches_a_literal_underscore(spark):
    df = spark.createDataFrame([("SITE_TEST",), ("SITEXTEST",), ("A_VP_TEST",), ("PLAIN",)], "q string")
    got = {r.q: r.t for r in df.select("q", utilization.queue_type(F.col("q")).alias("t")).collect()}
    assert got == {"SITE_TEST": "TEST", "SITEXTEST": "normal", "A_VP_TEST": "VP", "PLAIN": "normal"}


def test_job_in_two_stores_counts_once(spark):
    rows = [dict(pandaid=1, jeditaskid=1, store=s, jobstatus=st, computingsite="Q", prodsourcelabel="user",
                 creationtime=at(1), modificationtime=m, inputfilebytes=b)
            for s, st, m, b in (("recent", "finished", at(5), 10), ("archive", "finished", at(4), None),
                                ("active", "holding", at(2), 30))]
    from gridlens.operators.jobs import consolidate_jobs
    r = consolidate_jobs(table(spark, "jobs", rows)).collect()
    assert len(r) == 1 and r[0].store == "recent" and r[0].inputfilebytes == 30


def test_periods_are_half_open(spark):
    """A change exactly at an hour boundary belongs to the later hour only."""
    rows = [dict(pandaid=1, modificationtime=at(11), jobstatus="running", computingsite="Q", prodsourcelabel="user")]
    log = table(spark, "job_status_log", rows)
    got = queues.queue_status_counts(log, at(0), "hour").collect()
    assert [r.period for r in got] == [at(11)]


def test_backfill_equals_hours_run_alone(spark, workload, tmp_path):
    from gridlens.streaming.refresh import backfill
    log, jobs = workload
    target = str(tmp_path / "t")

    def report(s, e):
        return queues.queue_workload(log, jobs, s, e)

    backfill(report, at(8), at(12), target)
    stored = spark.read.parquet(target).drop("day")
    alone = None
    for h in range(8, 12):
        one = report(at(h), at(h + 1))
        alone = one if alone is None else alone.unionByName(one)
    cols = sorted(alone.columns)
    assert sorted(map(tuple, stored.select(cols).collect())) == sorted(map(tuple, alone.select(cols).collect()))


def test_rows_still_match_with_made_up_extra_rows(spark):
    """Repeated log rows and a NULL label change nothing for user-job counts."""
    base = [dict(pandaid=1, modificationtime=at(2), jobstatus="running", computingsite="Q", prodsourcelabel="user")]
    extra = base + base + [dict(pandaid=1, modificationtime=at(2, 5), jobstatus="running", computingsite="Q",
                                prodsourcelabel=None)]
    a = queues.queue_status_counts(table(spark, "job_status_log", base), at(0), "hour").collect()
    b = queues.queue_status_counts(table(spark, "job_status_log", extra), at(0), "hour").collect()
    assert a == b


def test_row_helper(spark):
    assert table(spark, "files", [dict(fileid=1)]).collect()[0] == Row(
        fileid=1, pandaid=None, jeditaskid=None, datasetid=None, fsize=None, type=None, dataset=None, proddblock=None)


def test_status_by_cpu_minute_slot(spark):
    rows = [dict(pandaid=p, modificationtime=at(10, m), jobstatus="running", computingsite="Q",
                 prodsourcelabel="user") for p, m in ((1, 10), (2, 20), (3, 31))]
    jobs = table(spark, "jobs", [dict(pandaid=p, jeditaskid=1, store="archive", jobstatus="finished",
                                      computingsite="Q", cpuconsumptionunit="cpu", creationtime=at(9),
                                      modificationtime=at(10, 29)) for p in (1, 2, 3)])
    r = queues.queue_status_by_cpu(table(spark, "job_status_log", rows), jobs, at(10, 37), minutes=15).collect()
    assert len(r) == 1 and r[0].running == 1 and r[0].datetime == at(10, 30)
