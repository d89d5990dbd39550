"""Same-day joins of daily snapshots: queues, catalogue, storage, datasets, replicas.

Every join includes the day, so a snapshot row only meets rows of its own day; the
dimensions (catalogue, storage) are queues or endpoints x days and stay small, while
the fact sides (dataset usage, replicas) are joined on their own keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators.replicas import dataset_replicas


def resource_snapshot(snapshots: DataFrame, catalog: DataFrame, storage: DataFrame) -> DataFrame:
    """One row per day, queue and endpoint: the queue's daily snapshot, its catalogue
    attributes of that day (one row per data endpoint) and the endpoint's storage
    measures of that day. All three joins are inner and include the day."""
    cat = catalog.withColumnRenamed("queue", "computingsite")
    st = storage.drop("storage_timestamp")
    out = snapshots.join(cat, ["datetime", "computingsite"]).join(st, ["datetime", "rse"])
    lead = ["datetime", "computingsite", "rse"]
    return out.select(*lead, *[c for c in out.columns if c not in lead])


def daily_dataset_replicas(task_users: DataFrame, replicas: DataFrame, rules: DataFrame, metadata: DataFrame) -> DataFrame:
    """For each day of ``task_users``, the replicas of the datasets used that day.

    Replicas are matched to rules and metadata once, whatever the number of days.
    """
    used = task_users.select("datetime", F.substring_index("datasetname", ":", -1).alias("name")).distinct()
    found = _replicas_by_day(task_users, replicas, rules, metadata)
    return used.join(found, "name").select("datetime", *found.columns)


def _replicas_by_day(task_users: DataFrame, replicas: DataFrame, rules: DataFrame,
                     metadata: DataFrame) -> DataFrame:
    """Replicas (matched to rules and metadata) of every dataset used, without a day."""
    used = task_users.select("datasetname").distinct()
    return dataset_replicas(used, replicas, rules, metadata, None).drop("datetime")


def dataset_access_snapshot(task_users: DataFrame, catalog: DataFrame, replicas: DataFrame,
                            rules: DataFrame, metadata: DataFrame) -> DataFrame:
    """Daily dataset, task, queue and user rows joined to that day's catalogue of the
    queue, then to the dataset's replicas **accessed** that day (matched on the dataset
    only, not on the endpoint)."""
    cat = catalog.drop("rse").dropDuplicates(["datetime", "queue"]).withColumnRenamed(
        "queue", "computingsite").withColumnRenamed("resource_type", "cric_resource_type")
    rep = _replicas_by_day(task_users, replicas, rules, metadata).filter(F.col("accessed_at").isNotNull())
    rep = (rep.withColumn("datetime", F.to_date("accessed_at")).withColumnRenamed("rse", "replica_rse")
           .withColumnRenamed("state", "replica_state"))
    tu = task_users.withColumn("name", F.substring_index("datasetname", ":", -1))
    out = tu.join(cat, ["datetime", "computingsite"]).join(rep, ["datetime", "name"])
    return out.drop("name")


def replica_usage_snapshot(task_users: DataFrame, catalog: DataFrame, replicas: DataFrame, rules: DataFrame,
                           metadata: DataFrame, usage: DataFrame) -> DataFrame:
    """A day's replicas crossed with the queues attached to their endpoint that day.

    For each day, the replicas of the datasets used that day, paired with every queue
    whose catalogue lists the replica's endpoint; then the per-dataset, per-queue usage
    of that day (``usage``: dataset, day, queue and measures), NULL when idle.
    """
    used = task_users.select("datasetname", "datetime").distinct().withColumn(
        "name", F.substring_index("datasetname", ":", -1))
    rep = _replicas_by_day(task_users, replicas, rules, metadata)
    day_rep = used.join(rep, "name")
    cat = catalog.select("datetime", F.col("queue").alias("computingsite"), "rse", "site", "cloud",
                         F.col("state").alias("queue_state"))
    df = day_rep.join(cat, ["datetime", "rse"])
    u = usage.withColumnRenamed("day", "datetime")
    out = df.join(u, ["datasetname", "datetime", "computingsite"], "left")
    return out.drop("name")
