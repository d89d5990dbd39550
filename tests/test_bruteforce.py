"""Reports without reference SQL against a plain pandas form, computed job by job."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

from conftest import data_dir
from gridlens.functions.states import JOB_END, JOB_LIFECYCLE, STORE_RANK, WAIT6
from gridlens.plans import queue_reports

EXECUTING = ("running", "holding", "merging", "transferring")


def half_up(x: float) -> float:
    return float(Decimal(repr(float(x))).quantize(Decimal("1"), rounding=ROUND_HALF_UP))


def _user_jobs(folder: str) -> set[int]:
    jobs = pd.read_parquet(os.path.join(folder, "jobs.parquet"))
    jobs["rank"] = jobs["store"].map({s: i for i, s in enumerate(STORE_RANK)})
    win = jobs.sort_values(["pandaid", "rank"]).drop_duplicates("pandaid")
    return set(win.loc[win["prodsourcelabel"] == "user", "pandaid"])


def test_dwell_metrics_equal_a_pandas_form(spark):
    folder = data_dir("sf0.01")
    log = pd.read_parquet(os.path.join(folder, "job_status_log.parquet")).drop_duplicates()
    log["modificationtime"] = log["modificationtime"].dt.tz_localize(None)
    log["hour"] = log["modificationtime"].dt.floor("h")
    log["rank"] = log["jobstatus"].map({s: i for i, s in enumerate(JOB_LIFECYCLE)})
    log["label"] = log["prodsourcelabel"].fillna("")
    users = _user_jobs(folder)
    per_job = {}
    for (pandaid, hour), g in log.groupby(["pandaid", "hour"]):
        g = g.sort_values(["modificationtime", "rank", "computingsite", "label"])
        times = list(g["modificationtime"]) + [hour + pd.Timedelta(hours=1)]
        for i, row in enumerate(g.itertuples()):
            dwell = 0 if row.jobstatus in JOB_END else (times[i + 1] - row.modificationtime).total_seconds()
            rec = per_job.setdefault((hour, row.computingsite, pandaid), {"states": set(), "w": {}})
            rec["states"].add(row.jobstatus)
            rec["w"][row.jobstatus] = rec["w"].get(row.jobstatus, 0) + dwell
    expected = {}
    for (hour, queue, pandaid), rec in per_job.items():
        if pandaid not in users:
            continue
        e = expected.setdefault((hour, queue), {"jobs": 0, "queued": 0, "executing": 0, "running_w": [], "queue_w": []})
        e["jobs"] += 1
        e["queued"] += bool(rec["states"] & set(WAIT6))
        e["executing"] += bool(rec["states"] & set(EXECUTING))
        e["running_w"].append(rec["w"].get("running", 0))
        e["queue_w"].append(sum(rec["w"].get(s, 0) for s in WAIT6))
    got = queue_reports.queue_dwell_metrics(spark, folder).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples():
        e = expected[(r.hour, r.computingsite)]
        assert (r.jobs, r.queued_jobs, r.executing_jobs) == (e["jobs"], e["queued"], e["executing"])
        assert r.avg_running_seconds == half_up(sum(e["running_w"]) / len(e["running_w"]))
        assert r.avg_queue_seconds == half_up(sum(e["queue_w"]) / len(e["queue_w"]))


def _hour_rows(folder: str) -> dict:
    """Per (hour, queue, job): the states entered and each row's time and dwell end."""
    log = pd.read_parquet(os.path.join(folder, "job_status_log.parquet")).drop_duplicates()
    log["modificationtime"] = log["modificationtime"].dt.tz_localize(None)
    log["hour"] = log["modificationtime"].dt.floor("h")
    log["rank"] = log["jobstatus"].map({s: i for i, s in enumerate(JOB_LIFECYCLE)})
    log["label"] = log["prodsourcelabel"].fillna("")
    out = {}
    for (pandaid, hour), g in log.groupby(["pandaid", "hour"]):
        g = g.sort_values(["modificationtime", "rank", "computingsite", "label"])
        times = list(g["modificationtime"]) + [hour + pd.Timedelta(hours=1)]
        for i, row in enumerate(g.itertuples()):
            end = row.modificationtime if row.jobstatus in JOB_END else times[i + 1]
            out.setdefault((hour, row.computingsite, pandaid), []).append((row.jobstatus, row.modificationtime, end))
    return out


def test_phase_metrics_equal_a_pandas_form(spark):
    folder = data_dir("sf0.01")
    users = _user_jobs(folder)
    wait7 = set(WAIT6) | {"throttled"}
    expected = {}
    for (hour, queue, pandaid), rows in _hour_rows(folder).items():
        if pandaid not in users:
            continue

        def span(states):
            sel = [(t, e) for s, t, e in rows if s in states]
            return (max(e for _, e in sel) - min(t for t, _ in sel)).total_seconds() if sel else 0

        st = {s for s, _, _ in rows}
        fin = "finished" in st
        fail = not fin and bool(st & {"failed", "closed", "cancelled"})
        e = expected.setdefault((hour, queue), {"q": 0, "x": 0, "f": 0, "fl": 0, "ws": [], "xs": []})
        ws, xs = span(wait7), span(set(EXECUTING))
        e["q"] += ws > 0
        e["x"] += xs > 0
        e["f"] += fin
        e["fl"] += fail
        e["ws"].append(ws)
        e["xs"].append(xs)
    got = queue_reports.queue_phase_metrics(spark, folder).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples():
        e = expected[(r.hour, r.computingsite)]
        assert (r.queued_jobs, r.executing_jobs, r.finished_jobs, r.failed_jobs) == (e["q"], e["x"], e["f"], e["fl"])
        assert r.avg_waiting_span == half_up(sum(e["ws"]) / len(e["ws"]))
        med = pd.Series(e["xs"]).median()
        assert r.median_executing_span == half_up(med)


def test_volume_metrics_counts_equal_a_pandas_form(spark):
    folder = data_dir("sf0.01")
    jobs = pd.read_parquet(os.path.join(folder, "jobs.parquet"))
    jobs["rank"] = jobs["store"].map({s: i for i, s in enumerate(STORE_RANK)})
    win = jobs.sort_values(["pandaid", "rank"]).drop_duplicates("pandaid")
    phys = win["proddblock"].fillna("").str.startswith(("mc", "data"))
    kept = set(win.loc[(win["prodsourcelabel"] == "user") & phys, "pandaid"])
    wait5 = {"pending", "defined", "activated", "sent", "starting"}
    expected = {}
    for (hour, queue, pandaid), rows in _hour_rows(folder).items():
        if pandaid not in kept:
            continue
        st = {s for s, _, _ in rows}
        e = expected.setdefault((hour, queue), {"running": 0, "queued": 0, "completed": 0, "finished": 0})
        e["running"] += "running" in st
        e["queued"] += bool(st & wait5)
        e["completed"] += bool(st & set(JOB_END))
        e["finished"] += "finished" in st
    got = queue_reports.queue_volume_metrics(spark, folder).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples():
        e = expected[(r.hour, r.computingsite)]
        assert (r.running_jobs, r.queued_jobs, r.completed_jobs, r.finished_jobs) == (
            e["running"], e["queued"], e["completed"], e["finished"])
        if e["completed"]:
            assert r.efficiency == half_up(e["finished"] / e["completed"] * 10000) / 10000
        else:
            assert pd.isna(r.efficiency)
