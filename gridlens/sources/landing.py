"""Landing raw job state changes into a day-partitioned, validated log table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.states import JOB_LIFECYCLE
from gridlens.sources.sinks import replace_period, table_exists

LOG_COLUMNS = ("pandaid", "modificationtime", "jobstatus", "computingsite", "prodsourcelabel")


def validate_job_log(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw log rows into valid, normalized rows and a quarantine with a reason.

    A row is valid when ``pandaid``, ``modificationtime`` and ``jobstatus`` are set and
    the status, trimmed and lower-cased, is a known job state. Valid rows carry the
    normalized status and their UTC ``day``; exact repeats collapse to one row.
    """
    status = F.lower(F.trim(F.col("jobstatus")))
    reason = (F.when(F.col("pandaid").isNull(), F.lit("missing pandaid"))
              .when(F.col("modificationtime").isNull(), F.lit("missing modificationtime"))
              .when(F.col("jobstatus").isNull(), F.lit("missing jobstatus"))
              .when(~status.isin(*JOB_LIFECYCLE), F.lit("unknown jobstatus")))
    tagged = raw.select(*LOG_COLUMNS).withColumn("reason", reason)
    valid = (tagged.filter(F.col("reason").isNull())
             .select("pandaid", "modificationtime", status.alias("jobstatus"), "computingsite",
                     "prodsourcelabel")
             .dropDuplicates()
             .withColumn("day", F.to_date("modificationtime")))
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return valid, quarantine


def ingest_job_log(raw: DataFrame, target: str, quarantine_target: str) -> tuple[DataFrame, DataFrame]:
    """Validate ``raw`` and write it: valid rows partitioned by ``day`` (a rerun replaces
    the days it writes), invalid rows that the quarantine lacks are appended to it with
    their reason.
    Returns the two tables as read back."""
    valid, quarantine = validate_job_log(raw)
    replace_period(valid, target, "day")
    spark = raw.sparkSession
    if table_exists(spark, quarantine_target):
        quarantine = quarantine.exceptAll(spark.read.parquet(quarantine_target).select(quarantine.columns))
    quarantine.withColumn("landed_at", F.current_timestamp()).write.mode("append").parquet(quarantine_target)
    return spark.read.parquet(target), spark.read.parquet(quarantine_target)
