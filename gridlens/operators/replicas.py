"""Replica and dataset snapshots: replicas matched to rules, and per-dataset summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIB = 2 ** 40


def dataset_replicas(used: DataFrame, replicas: DataFrame, rules: DataFrame, metadata: DataFrame,
                     day: date) -> DataFrame:
    """Replicas of the datasets used on a day, matched to their replication rules.

    ``used`` holds ``datasetname`` (such as a day of ``dataset_task_users``); a replica
    matches a used dataset by the name after the scope. Each replica pairs with the rules
    of the same scope and name whose ``rse_expression`` is its RSE, or stands alone with
    NULL rule fields. ``replica_type`` is primary (rule never expires), secondary (rule
    expires) or tmp (no rule). Sizes in TiB are rounded half up to 6 decimals; the
    metadata data type splits at its first underscore. Exact repeats count once.
    """
    names = used.select(F.substring_index("datasetname", ":", -1).alias("name")).distinct()
    reps = replicas.dropDuplicates().join(names, "name", "left_semi")
    r = rules.select("rule_id", "scope", "name", F.col("rse_expression").alias("rse"), "expires_at")
    df = reps.join(r, ["scope", "name", "rse"], "left")
    meta = metadata.select("name", "project", "datatype")
    df = df.join(meta, "name", "left")
    dt = F.col("datatype")
    return df.select(
        F.lit(day).cast("date").alias("datetime"), "scope", "name", "rse", "state", "rule_id",
        F.when(F.col("rule_id").isNull(), F.lit("tmp"))
        .when(F.col("expires_at").isNull(), F.lit("primary")).otherwise(F.lit("secondary"))
        .alias("replica_type"),
        F.round(F.col("bytes").cast("decimal(38,0)") / F.lit(TIB), 6).cast("double").alias("size_tb"),
        "length", "accessed_at", "project",
        F.substring_index(dt, "_", 1).alias("data_type"),
        F.when(dt.contains("_"), F.expr("substr(datatype, instr(datatype, '_') + 1)")).alias("data_detail"),
    )


def replica_summary(replicas: DataFrame, metadata: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Per dataset: metadata, replica count and sorted lists of its RSEs, sites and clouds.

    ``endpoints`` maps ``rse`` to ``site`` and ``cloud`` (``endpoint_sites`` of a day).
    The per-dataset lists hold one entry per distinct endpoint, so they are bounded by
    the number of storage endpoints, not by the data.
    """
    reps = replicas.select("scope", "name", "rse").distinct()
    ep = endpoints.select("rse", "site", "cloud").dropDuplicates(["rse"])
    df = reps.join(ep, "rse", "left")

    def joined(c):
        return F.array_join(F.sort_array(F.collect_set(c)), ",")

    agg = df.groupBy("scope", "name").agg(
        F.count_distinct("rse").alias("n_replicas"), joined("rse").alias("rses"),
        joined("site").alias("sites"), joined("cloud").alias("clouds"))
    meta = metadata.select("name", "project", "datatype", "events").dropDuplicates(["name"])
    out = agg.join(meta, "name", "left")
    return out.select("scope", "name", "project", "datatype", "events", "n_replicas", "rses", "sites", "clouds")


def idle_storage(replicas: DataFrame, rules: DataFrame, task_datasets: DataFrame, storage: DataFrame) -> DataFrame:
    """Per storage endpoint: the space held by replicas of datasets that no task reads.

    Idle bytes are split by how a replica is protected: primary (a rule that never expires),
    secondary (only rules that expire) or tmp (no rule). ``storage`` gives each endpoint's
    total and free space. A replica listed twice counts once, with its greatest size.
    """
    place = ["scope", "name", "rse"]
    held = replicas.groupBy(*place).agg(F.coalesce(F.max("bytes"), F.lit(0)).alias("size"))
    kept = (rules.groupBy("scope", "name", F.col("rse_expression").alias("rse"))
            .agg(F.when(F.max(F.col("expires_at").isNull()), "primary").otherwise("secondary").alias("kind")))
    read = (task_datasets.filter(F.col("type").isin("input", "pseudo_input"))
            .select(F.substring_index("datasetname", ":", -1).alias("name"), F.lit(True).alias("read")).distinct())
    df = held.join(kept, place, "left").join(read, "name", "left")
    idle, size, kind = F.col("read").isNull(), F.col("size"), F.coalesce("kind", F.lit("tmp"))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, size).otherwise(0))

    out = df.groupBy("rse").agg(
        F.count("*").alias("replicas"), F.count_if(idle).alias("idle_replicas"), F.sum("size").alias("bytes"),
        total(idle).alias("idle_bytes"),
        *[total(idle & (kind == k)).alias(f"idle_{k}_bytes") for k in ("primary", "secondary", "tmp")])
    share = F.round(F.try_divide(F.col("idle_bytes").cast("decimal(20,0)"), F.col("bytes").cast("decimal(20,0)")), 4)
    return (out.withColumn("idle_share", F.coalesce(share.cast("double"), F.lit(0.0)))
            .join(storage.select("rse", "total_storage", "free_storage"), "rse", "left"))
