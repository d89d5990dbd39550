"""Job-level transforms: one row per job, and per-job input volume.

A job can be held in up to five stores (defined, waiting, active, recent, archive).
Every report that looks jobs up first reduces them to one row per ``pandaid`` so
that a job found in two stores never counts twice.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.states import store_rank

# Columns of the consolidated job table that most reports need.
JOB_COLUMNS = (
    "pandaid", "jeditaskid", "store", "jobstatus", "computingsite", "prodsourcelabel",
    "produsername", "gshare", "resource_type", "proddblock", "nucleus", "actualcorecount",
    "creationtime", "starttime", "endtime", "modificationtime", "inputfilebytes",
    "outputfilebytes",
)


def consolidate_jobs(jobs: DataFrame, stores: Iterable[str] | None = None,
                     ids: DataFrame | None = None, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per ``pandaid``: the copy in the most advanced store wins.

    Store precedence is recent, archive, active, waiting, defined. Every column is the
    winning copy's value, except ``inputfilebytes`` and ``outputfilebytes``, which are
    the maximum over all copies with NULL counted as 0 (so never NULL).

    ``stores`` restricts the copies considered (reports that read only some stores
    filter first); ``ids`` (a DataFrame with ``pandaid``) restricts the jobs by a
    semi join. ``columns`` names the columns a caller needs: the winning copy is packed
    into one struct, which the optimizer cannot prune, so naming them keeps the scan to
    those columns. The aggregate is partial before its shuffle on ``pandaid``; a job has
    at most five copies, so no group is ever large.
    """
    if columns is not None:
        keep = ["pandaid", "store", *columns, "inputfilebytes", "outputfilebytes"]
        jobs = jobs.select(*dict.fromkeys(keep))
    if stores is not None:
        jobs = jobs.filter(F.col("store").isin(*list(stores)))
    if ids is not None:
        jobs = jobs.join(ids.select("pandaid").distinct(), "pandaid", "left_semi")
    others = [c for c in jobs.columns if c not in ("pandaid", "inputfilebytes", "outputfilebytes")]
    winner = F.max_by(F.struct(*[F.col(c) for c in others]), -store_rank(F.col("store")))
    return (
        jobs.groupBy("pandaid")
        .agg(
            winner.alias("w"),
            F.max(F.coalesce("inputfilebytes", F.lit(0))).alias("inputfilebytes"),
            F.max(F.coalesce("outputfilebytes", F.lit(0))).alias("outputfilebytes"),
        )
        .select("pandaid", *[F.col("w")[c].alias(c) for c in others],
                "inputfilebytes", "outputfilebytes")
    )


def job_input_volume(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Per job: distinct input files and bytes, split into primary and secondary.

    ``jobs`` is one row per job (see :func:`consolidate_jobs`). An input file is
    primary when its dataset is the job's ``proddblock``, secondary when it is not and
    the file's own ``proddblock`` is set; build libraries count in neither. Files are
    distinct by ``fileid`` within a job and NULL sizes count 0. ``input_bytes`` is the
    job's own ``inputfilebytes`` when positive, else the bytes found in the files.

    Both sides are clustered on ``pandaid`` by the join, and the two aggregates that
    follow reuse that partitioning, so there is one shuffle per input.
    """
    f = files.filter(F.col("type") == "input").select(
        "pandaid", "fileid", "fsize", "dataset", F.col("proddblock").alias("file_block"))
    j = jobs.select("pandaid", F.col("proddblock").alias("job_block"),
                    F.col("inputfilebytes").alias("own_bytes"))
    per_file = (
        f.join(j, "pandaid")
        .withColumn("is_primary", (F.col("dataset") == F.col("job_block")) & F.col("job_block").isNotNull())
        .withColumn("is_secondary", ~F.coalesce(F.col("is_primary"), F.lit(False))
                    & F.col("file_block").isNotNull())
        .groupBy("pandaid", "fileid")
        .agg(
            F.max(F.coalesce("fsize", F.lit(0))).alias("fsize"),
            F.max(F.col("is_primary").cast("int")).alias("p"),
            F.max(F.col("is_secondary").cast("int")).alias("s"),
            F.first("own_bytes").alias("own_bytes"),
        )
        .withColumn("s", F.when(F.col("p") == 1, 0).otherwise(F.col("s")))
    )
    out = per_file.groupBy("pandaid").agg(
        F.sum(F.col("p") + F.col("s")).alias("n_files"),
        F.sum(F.when((F.col("p") + F.col("s")) > 0, F.col("fsize")).otherwise(0)).alias("n_bytes"),
        F.sum("p").alias("primary_files"),
        F.sum(F.when(F.col("p") == 1, F.col("fsize")).otherwise(0)).alias("primary_bytes"),
        F.sum("s").alias("secondary_files"),
        F.sum(F.when(F.col("s") == 1, F.col("fsize")).otherwise(0)).alias("secondary_bytes"),
        F.first("own_bytes").alias("own_bytes"),
    )
    cols = ["n_files", "n_bytes", "primary_files", "primary_bytes", "secondary_files", "secondary_bytes"]
    return out.select(
        "pandaid", *[F.col(c).cast("long").alias(c) for c in cols],
        F.when(F.col("own_bytes") > 0, F.col("own_bytes")).otherwise(F.col("n_bytes"))
        .cast("long").alias("input_bytes"),
    )
