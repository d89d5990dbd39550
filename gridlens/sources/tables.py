"""Declared input schemas and the table reader.

Every input is read with its declared schema, so a drifting file fails loudly
instead of changing a report's types. Parquet scans keep predicate pushdown and
column pruning: reports select and filter lazily and Catalyst pushes both into
the scan.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

_TYPES = {"bigint": LongType(), "string": StringType(), "double": DoubleType(),
          "timestamp": TimestampType()}


def _schema(columns: str) -> StructType:
    """Schema from ``"name type, name type, ..."`` with flat column types."""
    fields = []
    for item in columns.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "job_status_log": _schema(
        "pandaid bigint, modificationtime timestamp, jobstatus string, "
        "prodsourcelabel string, computingsite string"),
    "jobs": _schema(
        "pandaid bigint, jeditaskid bigint, store string, jobstatus string, computingsite string, "
        "computingelement string, cloud string, nucleus string, prodsourcelabel string, "
        "produsername string, gshare string, resource_type string, proddblock string, "
        "inputfiletype string, inputfileproject string, processingtype string, "
        "transformation string, homepackage string, atlasrelease string, cmtconfig string, "
        "cpuconsumptionunit string, specialhandling string, corecount bigint, "
        "actualcorecount bigint, nevents bigint, ninputdatafiles bigint, noutputdatafiles bigint, "
        "inputfilebytes bigint, outputfilebytes bigint, cpuconsumptiontime bigint, hs06sec bigint, "
        "assignedpriority bigint, currentpriority bigint, avgrss bigint, avgpss bigint, "
        "avgswap bigint, avgvmem bigint, raterbytes bigint, ratewbytes bigint, totrbytes bigint, "
        "totwbytes bigint, creationtime timestamp, starttime timestamp, endtime timestamp, "
        "modificationtime timestamp, statechangetime timestamp"),
    "files": _schema(
        "fileid bigint, pandaid bigint, jeditaskid bigint, datasetid bigint, fsize bigint, "
        "type string, dataset string, proddblock string"),
    "tasks": _schema(
        "jeditaskid bigint, parent_tid bigint, status string, tasktype string, "
        "prodsourcelabel string, username string, workinggroup string, gshare string, "
        "processingtype string, architecture string, transuses string, transhome string, "
        "transpath string, resource_type string, splitrule string, termcondition string, "
        "taskpriority bigint, currentpriority bigint, corecount double, basewalltime double, "
        "ramcount double, outdiskcount double, creationdate timestamp, starttime timestamp, "
        "endtime timestamp, modificationtime timestamp"),
    "task_datasets": _schema(
        "jeditaskid bigint, datasetid bigint, masterid bigint, datasetname string, "
        "containername string, type string, status string, nfiles bigint, nfilestobeused bigint, "
        "nfilesused bigint, nfilesfinished bigint, nfilesfailed bigint, nevents bigint, "
        "neventstobeused bigint, neventsused bigint"),
    "task_status_log": _schema(
        "jeditaskid bigint, modificationtime timestamp, status string, attemptnr bigint"),
    "task_attempts": _schema(
        "jeditaskid bigint, attemptnr bigint, starttime timestamp, endtime timestamp, "
        "startstatus string, endstatus string"),
    "replicas": _schema(
        "scope string, name string, rse string, state string, bytes bigint, length bigint, "
        "available_bytes bigint, available_length bigint, created_at timestamp, "
        "updated_at timestamp, accessed_at timestamp"),
    "rules": _schema(
        "rule_id string, scope string, name string, rse_expression string, account string, "
        "activity string, comments string, did_type string, copies double, expires_at timestamp"),
    "dataset_metadata": _schema(
        "name string, scope string, project string, datatype string, stream_name string, "
        "prod_step string, version string, campaign string, phys_group string, "
        "run_number bigint, events bigint, access_cnt bigint"),
    "slot_samples": _schema(
        "timestamp timestamp, adcactivity string, computingsite string, "
        "wavg_actualcorecount double"),
    "feed_documents": _schema("feed string, url string, datetime timestamp, body string"),
}


def use_utc(spark: SparkSession) -> None:
    """Pin the session to UTC: days and hours of the reports are UTC periods."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, path: str, name: str | None = None,
               time_col: str | None = None, start: datetime | None = None,
               end: datetime | None = None) -> DataFrame:
    """Read a Parquet table with its declared schema, optionally for [start, end).

    The time filter is a plain predicate on the scan, so it is pushed to the Parquet reader
    (row-group statistics). If the table is partitioned by the UTC ``day`` of ``time_col``, only
    the days of the range are read; the partition column is not returned.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(path)
    if time_col is not None:
        if start is not None:
            df = df.filter(F.col(time_col) >= F.lit(start))
        if end is not None:
            df = df.filter(F.col(time_col) < F.lit(end))
        if name in SCHEMAS and "day" in df.columns:
            for bound, within in ((start, F.col("day").__ge__), (end, F.col("day").__le__)):
                if bound is not None:
                    df = df.filter(within(F.to_date(F.lit(bound))))
            df = df.drop("day")
    return df


class Tables:
    """The input tables of one folder, ``<folder>/<name>.parquet``, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.path(name), name)
