"""Where datasets should go: demand far from its data, replicas to delete, and copies to make."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.jobs import consolidate_jobs
from gridlens.operators.running import running_totals
from gridlens.sources.sinks import staged


def newest_day(dated: DataFrame) -> DataFrame:
    """The rows of the newest day, without it."""
    return dated.filter(F.col("datetime") == dated.agg(F.max("datetime")).scalar()).drop("datetime")


def dataset_holders(replicas: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Sites that hold an available replica of a dataset, of any scope: (dataset, holder)."""
    return (replicas.filter("state = 'AVAILABLE'").select(F.col("name").alias("dataset"), "rse")
            .join(endpoints.select("rse", F.col("site").alias("holder")), "rse").select("dataset", "holder").distinct())


def remote_input_demand(jobs: DataFrame, catalog: DataFrame, holders: DataFrame, distances: DataFrame) -> DataFrame:
    """For every dataset and site whose jobs read it: the demand, and the closest site with a copy.

    Started jobs count at the site of their queue. ``closeness`` is that of the source to the site,
    0 if the site holds the dataset itself. Demand is summed before it meets the holders, so the
    join grows with datasets and sites, not with jobs.
    """
    sites = catalog.filter("site is not null").select(F.col("queue").alias("computingsite"), "site").distinct()
    read = (consolidate_jobs(jobs, columns=("computingsite", "starttime", "proddblock"))
            .filter("starttime is not null and proddblock is not null")
            .groupBy(F.substring_index("proddblock", ":", -1).alias("dataset"), "computingsite")
            .agg(F.count("*").alias("jobs"), F.sum("inputfilebytes").alias("input_bytes"))
            .join(sites, "computingsite").groupBy("dataset", "site")
            .agg(F.sum("jobs").alias("jobs"), F.sum("input_bytes").alias("input_bytes")))
    edges = distances.select(F.col("src").alias("holder"), F.col("dest").alias("site"), "closeness")
    here = F.col("holder") == F.col("site")
    near = F.when(here, 0.0).otherwise(F.col("closeness"))
    return (read.join(holders, "dataset", "left").join(edges, ["holder", "site"], "left")
            .groupBy("dataset", "site", "jobs", "input_bytes")
            .agg(F.count("holder").alias("holders"), F.coalesce(F.bool_or(here), F.lit(False)).alias("local"),
                 F.min(F.when(near.isNotNull(), F.struct((~here).alias("away"), near.alias("closeness"), "holder"))).alias("best"))
            .select("dataset", "site", "jobs", "input_bytes", "holders", "local", F.col("best.holder").alias("source_site"), "best.closeness"))


def replica_cleanup_plan(replicas: DataFrame, rules: DataFrame, storage: DataFrame, now: Column) -> DataFrame:
    """Replicas that can be deleted, per endpoint in order of their last access.

    A replica stays while a rule protects it. A dataset keeps at least one available replica: if
    none is protected, the last one that was read. ``freed_bytes`` adds up to each position, and
    ``needed`` marks those that must go before the endpoint has its minimum free space.
    """
    held = replicas.groupBy("scope", "name", "rse").agg(
        F.max(F.coalesce("bytes", F.lit(0))).alias("bytes"), F.max("accessed_at").alias("accessed_at"),
        F.coalesce(F.bool_or(F.col("state") == "AVAILABLE"), F.lit(False)).alias("available"))
    in_force = (rules.filter(F.col("expires_at").isNull() | ~F.coalesce(F.col("expires_at") <= now, F.lit(False)))
                .select("scope", "name", F.col("rse_expression").alias("rse"), F.lit(True).alias("rule")).distinct())
    dataset = Window.partitionBy("scope", "name")
    order = F.struct(F.col("accessed_at").isNull(), -F.unix_micros("accessed_at"), "rse")
    free = (held.join(in_force, ["scope", "name", "rse"], "left")
            .withColumn("copies", F.count_if("available").over(dataset))
            .withColumn("safe", F.count_if(F.col("available") & F.col("rule").isNotNull()).over(dataset) > 0)
            .withColumn("last", F.min(F.when(F.col("available"), order)).over(dataset)["rse"])
            .filter((F.col("copies") > 0) & F.col("rule").isNull() & (F.col("safe") | (F.col("rse") != F.col("last"))))
            .select("rse", "scope", "name", "bytes", "accessed_at"))
    placed = running_totals(free, ["rse"], [F.col("accessed_at").asc_nulls_first(), F.col("scope"), F.col("name")],
                            {"position": F.lit(1), "freed_bytes": F.col("bytes")})
    return (placed.join(storage.select("rse", "free_storage", "min_space"), "rse", "left")
            .select("rse", "scope", "name", "position", "bytes", "accessed_at", "freed_bytes",
                    (F.col("free_storage") + F.col("freed_bytes") - F.col("bytes") < F.col("min_space")).alias("needed")))


def placement_plan(demand: DataFrame, holders: DataFrame, targets: DataFrame, distances: DataFrame,
                   choices: int = 5) -> DataFrame:
    """Rank targets for the next copy of every dataset in demand, and choose one that has room.

    ``demand`` gives dataset, jobs and bytes; ``targets`` an endpoint's rse, site, best queue, weight
    and room in bytes. From each site the ``choices`` best targets are kept, by weight less a tenth
    of the distance, so a dataset meets a bounded number of them from each of its holders. Targets at
    sites that hold the dataset are left out; of the others its ``choices`` best are ranked.

    Then each dataset asks for its best target. An endpoint grants the bytes asked for in order of
    demand until its room is used; the others ask for their next target in the next round. So no
    endpoint is given more than it has room for (``chosen``), and a dataset may end without a place.
    """
    score = F.round(F.col("weight") - F.col("closeness") / 10, 6)
    routes = (distances.filter("src <> dest").withColumnRenamed("src", "holder").withColumnRenamed("dest", "site")
              .join(targets, "site").withColumn("score", score)
              .withColumn("nth", F.row_number().over(Window.partitionBy("holder").orderBy(F.desc("score"), "rse")))
              .filter(F.col("nth") <= choices).drop("nth"))
    per_dataset = Window.partitionBy("dataset").orderBy(F.desc("score"), "rse")
    options = (demand.join(holders, "dataset").join(routes, "holder")
               .join(holders.select("dataset", F.col("holder").alias("site")), ["dataset", "site"], "left_anti")
               .groupBy("dataset", "jobs", "bytes", "rse", "site", "queue", "room")
               .agg(F.max(F.struct("score", -F.col("closeness"), "holder")).alias("best"))
               .select("dataset", "jobs", "bytes", "rse", "site", "queue", "room", "best.score", F.col("best.holder").alias("source_site"))
               .withColumn("rank", F.row_number().over(per_dataset)).filter(F.col("rank") <= choices))
    options = staged(options)
    given = staged(options.limit(0).select("dataset", "rse", "bytes"))
    for rank in range(1, choices + 1):
        used = given.groupBy("rse").agg(F.sum("bytes").alias("used"))
        asking = (options.filter(F.col("rank") == rank).join(given.select("dataset"), "dataset", "left_anti").join(used, "rse", "left")
                  .select("dataset", "rse", "bytes", "jobs", (F.col("room") - F.coalesce("used", F.lit(0))).alias("left"))
                  .filter("bytes <= left"))
        granted = (running_totals(asking, ["rse"], [F.desc("jobs"), F.col("dataset")], {"total": F.col("bytes")})
                   .filter("total <= left").select("dataset", "rse", "bytes"))
        given = staged(given.unionByName(granted))
    return (options.join(given.select("dataset", "rse", F.lit(True).alias("chosen")), ["dataset", "rse"], "left")
            .select("dataset", "rank", "queue", "site", "rse", "source_site", "score", "jobs", "bytes", "room",
                    F.coalesce("chosen", F.lit(False)).alias("chosen")))
