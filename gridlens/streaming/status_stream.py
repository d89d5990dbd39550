"""Hourly per-queue user job counts kept current from the job log read as a stream.

The stream is the landed log folder read with its declared schema. Rows are reduced
to one per hour window, queue, job and state group (the first stateful step, with the
watermark), then counted per hour and queue (the second). Both steps emit a window only
once the watermark has passed its end, so the sink receives each closed hour once, in
append mode. The checkpoint holds the offsets and both state stores, so a restart
neither loses nor double counts rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.exprs import ratio
from gridlens.functions.states import JOB_END, WAIT4
from gridlens.sources.tables import SCHEMAS

GROUPS = {"queued": WAIT4, "running": ("running",), **{s: (s,) for s in JOB_END}}


def read_log_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                    max_files: int | None = None) -> DataFrame:
    """The job log files of ``folder`` as a stream, in landing order.

    ``file_glob`` names files, or tables stored as folders of files; both are read.
    """
    r = spark.readStream.schema(SCHEMAS["job_status_log"])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(os.path.join(folder, file_glob))


def status_counts_stream(log: DataFrame, watermark: str = "3 days", grain: str = "1 hour") -> DataFrame:
    """Streaming form of the hourly queue status counts (user jobs only)."""
    g = F.lit(None).cast("string")
    for name, states in reversed(list(GROUPS.items())):
        g = F.when(F.col("jobstatus").isin(*states), F.lit(name)).otherwise(g)
    # the watermark follows the greatest time of any row read, counted or not
    rows = (log.withWatermark("modificationtime", watermark)
            .filter(F.col("prodsourcelabel") == "user").withColumn("g", g).filter(F.col("g").isNotNull()))
    per_job = rows.groupBy(F.window("modificationtime", grain).alias("w"), "computingsite", "pandaid", "g").count()
    counts = per_job.groupBy(F.window(F.window_time("w"), grain).alias("w2"), "computingsite").agg(
        *[F.count(F.when(F.col("g") == n, 1)).alias(n) for n in GROUPS])
    completed = sum((F.col(s) for s in JOB_END), F.lit(0)).cast("long")
    out = counts.select("computingsite", F.col("w2.start").alias("period"),
                        *[F.col(n).cast("long").alias(n) for n in GROUPS], completed.alias("completed"))
    return out.select("*", ratio("queued", "completed").alias("utilization"),
                      ratio("queued", "running").alias("fullness"),
                      ratio("finished", "completed").alias("efficiency"))


def run_status_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                      file_glob: str = "*.parquet", watermark: str = "3 days") -> DataFrame:
    """Process every log file available in ``source`` and append closed hours to
    ``target`` (Parquet); returns the target as read back."""
    stream = status_counts_stream(read_log_stream(spark, source, file_glob), watermark)
    q = (stream.writeStream.outputMode("append").format("parquet")
         .option("path", target).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(stream.schema).parquet(target)
