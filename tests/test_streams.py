"""Streams equal their batch form across a restart.

The job log is landed in its stored order as two files; the stream first sees only the
first, stops, and resumes from its checkpoint once the second has landed.
"""

from __future__ import annotations

import os
from datetime import date, timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from conftest import data_dir
from gridlens.operators import catalogs, queues
from gridlens.operators.catalogs import enrich_queues
from gridlens.plans import queue_reports, reports, scheduled, stream_reports
from gridlens.sources.tables import Tables
from gridlens.streaming import refresh, status_stream
from oracle import rows, spark_frame


def _land(src: str, folder: str, part: int, first: bool) -> None:
    log = pq.read_table(os.path.join(src, "job_status_log.parquet"))
    half = log.num_rows // 2
    piece = log.slice(0, half) if first else log.slice(half)
    pq.write_table(piece, os.path.join(folder, f"log-{part}.parquet"))


def test_stream_refresh_survives_a_restart(spark, tmp_path):
    src = data_dir("sf0.01")
    t = Tables(spark, src)
    catalog = catalogs.queue_catalog(t.feed_documents)

    def report(log, start, end):
        return enrich_queues(queues.queue_workload(log, t.jobs, start, end), catalog, "start_time", end.date())

    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    landed, target, ckpt = str(tmp_path / "landed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for part, first in ((1, True), (2, False)):
        _land(src, landing, part, first)
        stream = status_stream.read_log_stream(spark, landing, "log-*.parquet", max_files=1)
        refresh.stream_refresh(stream, landed, target, ckpt, report)
    stored = spark.read.parquet(target).drop("day")
    newest = t.job_status_log.agg(F.max("modificationtime")).first()[0].replace(minute=0, second=0, microsecond=0)
    start = t.job_status_log.agg(F.min("modificationtime")).first()[0].replace(minute=0, second=0, microsecond=0)
    direct = report(t.job_status_log, start, newest)
    a, b = rows(spark_frame(stored.select(*direct.columns))), rows(spark_frame(direct))
    assert len(a) == len(b) and a == b


def test_stream_refresh_corrects_history_with_late_rows(spark, tmp_path):
    """Made-up arrival order: the second file holds the newest two days and, arriving
    late, the older rows of every seventh job."""
    src = data_dir("sf0.01")
    t = Tables(spark, src)
    catalog = catalogs.queue_catalog(t.feed_documents)

    def report(log, start, end):
        return enrich_queues(queues.queue_workload(log, t.jobs, start, end), catalog, "start_time", end.date())

    log = pq.read_table(os.path.join(src, "job_status_log.parquet")).to_pandas()
    cut = log["modificationtime"].max() - pd.Timedelta(days=2)
    late = (log["pandaid"] % 7 == 0) & (log["modificationtime"] < cut)
    first, second = log[(log["modificationtime"] < cut) & ~late], log[(log["modificationtime"] >= cut) | late]
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    landed, target, ckpt = str(tmp_path / "landed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = pq.read_schema(os.path.join(src, "job_status_log.parquet"))
    for part, piece in ((1, first), (2, second)):
        pq.write_table(pa.Table.from_pandas(piece, schema=schema, preserve_index=False),
                       os.path.join(landing, f"log-{part}.parquet"))
        stream = status_stream.read_log_stream(spark, landing, "log-*.parquet", max_files=1)
        refresh.stream_refresh(stream, landed, target, ckpt, report)
    stored = spark.read.parquet(target).drop("day")
    full = t.job_status_log
    newest = full.agg(F.max("modificationtime")).first()[0].replace(minute=0, second=0, microsecond=0)
    start = full.agg(F.min("modificationtime")).first()[0].replace(minute=0, second=0, microsecond=0)
    direct = report(full, start, newest)
    a, b = rows(spark_frame(stored.select(*direct.columns))), rows(spark_frame(direct))
    assert len(a) == len(b) and a == b


def test_stored_states_survive_a_stop_before_they_are_written(spark, tmp_path, monkeypatch):
    """Made-up arrival order: four files, each with old rows of some jobs among newer ones. The
    third batch fails once after its rows have landed."""
    src = data_dir("sf0.001")
    t = Tables(spark, src)
    landing, landed, ckpt = str(tmp_path / "landing"), str(tmp_path / "landed"), str(tmp_path / "ckpt")
    tables = [str(tmp_path / "residency"), str(tmp_path / "transfers")]
    os.makedirs(landing)
    log = pq.read_table(os.path.join(src, "job_status_log.parquet"))
    frame = log.to_pandas()
    part = pd.qcut(frame["modificationtime"], 4, labels=False).where(frame["pandaid"] % 9 > 0, 3)

    def run(batch: int) -> None:
        stream = status_stream.read_log_stream(spark, landing, "log-*.parquet", max_files=1)
        scheduled.refresh_states(stream, t, landed, ckpt, *tables)

    for i in range(4):
        piece = pa.Table.from_pandas(frame[part == i], schema=log.schema, preserve_index=False)
        pq.write_table(piece, os.path.join(landing, f"log-{i}.parquet"))
        if i == 2:
            with monkeypatch.context() as stop:
                stop.setattr(refresh, "replace_hours", lambda *a: 1 / 0)
                with pytest.raises(StreamingQueryException):
                    run(i)
        run(i)
    for path, whole in zip(tables, (queue_reports.hourly_state_residency(spark, src), reports.hourly_transfers_by_nucleus(spark, src))):
        stored = spark.read.parquet(path).select(*whole.columns)
        assert rows(spark_frame(stored)) == rows(spark_frame(whole))


@pytest.fixture
def log_in_parts(tmp_path):
    """The smallest tables, with the job log stored as a folder of three files."""
    src, folder = data_dir("sf0.001"), tmp_path / "tables"
    parts = folder / "job_status_log.parquet"
    parts.mkdir(parents=True)
    for name in ("jobs", "feed_documents"):
        os.symlink(os.path.join(src, f"{name}.parquet"), folder / f"{name}.parquet")
    log = pq.read_table(os.path.join(src, "job_status_log.parquet"))
    size = -(-log.num_rows // 3)
    for i in range(3):
        pq.write_table(log.slice(i * size, size), parts / f"part-{i}.parquet")
    return str(folder)


def test_states_are_read_from_a_log_stored_in_parts(spark, log_in_parts):
    whole = queue_reports.hourly_state_residency(spark, log_in_parts)
    stored = stream_reports.stream_refresh_states(spark, log_in_parts)
    assert stored.count() == whole.count() > 0
    assert stored.agg(F.sum("running_jobs")).first() == whole.agg(F.sum("running_jobs")).first()
    counts, one_file = (rows(spark_frame(stream_reports.stream_status_counts(spark, d))) for d in (log_in_parts, data_dir("sf0.001")))
    assert counts and counts == one_file


def test_workload_is_read_from_a_log_stored_in_parts(spark, log_in_parts):
    newest = Tables(spark, log_in_parts).job_status_log.agg(F.date_trunc("hour", F.max("modificationtime"))).first()[0]
    closed = reports.hourly_queue_workload(spark, log_in_parts).filter(F.col("start_time") < F.lit(newest))
    stored = stream_reports.stream_refresh_workload(spark, log_in_parts).select(*closed.columns)
    found = rows(spark_frame(stored))
    assert found and found == rows(spark_frame(closed))


def test_only_days_in_reach_of_new_rows_are_recomputed():
    day = lambda n: date(2026, 1, n)
    four = timedelta(days=4)
    assert refresh.affected_days([day(20)], four, None, day(20)) == [(day(20), day(20))]
    assert refresh.affected_days([day(20), day(3)], four, day(19), day(20)) == [(day(3), day(7)), (day(19), day(20))]
    assert refresh.affected_days([day(14)], four, day(19), day(19)) == [(day(14), day(19))]
    assert refresh.affected_days([day(25)], four, day(20), day(25)) == [(day(20), day(25))]
