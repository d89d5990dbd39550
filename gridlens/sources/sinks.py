"""Sinks: conform types, append, replace whole periods, and upsert by key.

Tables are Parquet folders. Periodic tables are partitioned by their period column
and written with dynamic partition overwrite, so a rerun replaces exactly the
periods it computed and leaves the others alone. Staging for a write that reads
its own target goes to a fresh folder under the session's checkpoint directory,
the shared location the cluster names for such data.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, ShortType

NUMERIC = (LongType, IntegerType, ShortType, DoubleType, FloatType)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the session's checkpoint directory.

    The directory comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only a local session may leave both unset: then one is created and set
    on the session. On a cluster every machine would write to its own disk, so it is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        base = tempfile.mkdtemp(prefix="gridlens-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def staged(df: DataFrame) -> DataFrame:
    """Write a result once to a fresh folder under the checkpoint directory and read it
    back: later steps reuse it without recomputing, and its lineage is cut."""
    path = scratch_path(df.sparkSession, "stage")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds anything, on any file system that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(target) and len(files.listStatus(target)) > 0


def conform(df: DataFrame, types: Mapping[str, str], fill_numeric: bool = False) -> DataFrame:
    """Cast the columns named in ``types`` (name -> Spark type); other columns keep
    type and value. A value that cannot be cast becomes NULL. With ``fill_numeric``
    NULLs in integer and floating columns become 0."""
    cols: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in types:
            c = c.try_cast(types[f.name])
        cols.append(c.alias(f.name))
    out = df.select(*cols)
    if fill_numeric:
        num = [f.name for f in out.schema.fields if isinstance(f.dataType, NUMERIC)]
        out = out.select(*[F.coalesce(F.col(c), F.lit(0).cast(out.schema[c].dataType)).alias(c)
                           if c in num else F.col(c) for c in out.columns])
    return out


def append_table(df: DataFrame, path: str, fmt: str = "parquet",
                 partition_by: Iterable[str] | None = None) -> None:
    """Append rows to a table folder (Parquet by default, or CSV with a header)."""
    w = df.write.mode("append").format(fmt)
    if fmt == "csv":
        w = w.option("header", "true")
    if partition_by:
        w = w.partitionBy(*list(partition_by))
    w.save(path)


def empty_periods(periods: DataFrame, columns: DataFrame, path: str, period_col: str) -> None:
    """Take all rows of some stored periods out of a table partitioned by ``period_col``.

    A dynamic overwrite leaves partitions alone that it has no rows for, so each is overwritten on
    its own with no rows. ``columns`` gives the table's columns.
    """
    nothing = columns.drop(period_col).limit(0)
    for row in periods.select(period_col).distinct().collect():
        nothing.write.mode("overwrite").parquet(os.path.join(path, f"{period_col}={row[period_col]}"))


def replace_period(df: DataFrame, path: str, period_col: str, keys: Iterable[str] | None = None,
                   skip_stored: bool = False, replaced: DataFrame | None = None) -> None:
    """Write ``df`` partitioned by ``period_col``, replacing the periods it holds.

    With ``keys``, only rows of those keys are replaced inside each period; its other stored rows
    are kept. ``replaced`` names the periods (and keys) that this write covers, so that those
    without rows in ``df`` lose their stored ones; without it, they are those found in ``df``.
    With ``skip_stored``, periods that the table already holds stay as they are and only the
    others are written.
    """
    spark = df.sparkSession
    if skip_stored and table_exists(spark, path):
        df = df.join(spark.read.parquet(path).select(period_col).distinct(), period_col, "left_anti")
        (df.write.mode("append").partitionBy(period_col).parquet(path))
        return
    if (keys is not None or replaced is not None) and table_exists(spark, path):
        by = [period_col, *(keys or ())]
        covered = (df if replaced is None else replaced).select(*by).distinct().toDF(*[f"_{c}" for c in by])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
        stored = spark.read.parquet(path)
        touched = stored.join(covered.select(f"_{period_col}").distinct(), same[0], "left_semi")
        kept = touched.join(covered, same, "left_anti")
        staged = scratch_path(spark, "stage")
        df.unionByName(kept.select(*df.columns)).write.mode("overwrite").parquet(staged)
        df = spark.read.schema(df.schema).parquet(staged)
        empty_periods(touched.select(period_col).distinct().join(df.select(period_col), period_col, "left_anti"), df, path, period_col)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(period_col).parquet(path))


def upsert(current: DataFrame, delta: DataFrame, keys: Iterable[str],
           rules: Mapping[str, Column]) -> DataFrame:
    """Merge ``delta`` into ``current`` by ``keys``.

    New keys are inserted as in ``delta``, unmatched stored rows stay, and on a match
    each column follows ``rules`` (an expression over ``cur.<col>`` and ``new.<col>``)
    or, without a rule, takes the new value when it is not NULL. One full outer join
    on the keys; both sides are shuffled once on them.
    """
    keys = list(keys)
    cols = [c for c in current.columns if c not in keys]
    cond = [F.col(f"cur.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]
    matched = F.col("_cur_seen").isNotNull() & F.col("_new_seen").isNotNull()
    out = [F.coalesce(F.col(f"new.{k}"), F.col(f"cur.{k}")).alias(k) for k in keys]
    for col in cols:
        new_c = F.col(f"new.{col}") if col in delta.columns else F.lit(None)
        rule = rules.get(col, F.coalesce(new_c, F.col(f"cur.{col}")))
        out.append(F.when(matched, rule).when(F.col("_new_seen").isNotNull(), new_c)
                   .otherwise(F.col(f"cur.{col}")).alias(col))
    c2 = current.withColumn("_cur_seen", F.lit(1)).alias("cur")
    d2 = delta.withColumn("_new_seen", F.lit(1)).alias("new")
    return c2.join(d2, cond, "full").select(*out)
