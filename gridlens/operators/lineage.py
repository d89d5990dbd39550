"""Chains of any length: families of tasks and transfer routes over several sites.

Both are followed in rounds of joins. Tasks jump to the ancestor of their ancestor, so the reach
doubles each round; routes grow by one hop a round, and only those that have just improved are
extended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators.jobs import consolidate_jobs
from gridlens.sources.sinks import staged


def _climb(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow (id, parent) links to the top: (id, root, depth), and the links that never end.

    Roots have no parent. The second result gives (id, least): the smallest id of the cycle that
    each remaining id leads to.
    """
    start = F.col("parent").isNull()
    nodes = staged(links.select("id", F.when(start, F.col("id")).alias("root"), F.when(start, 0).otherwise(1).cast("long").alias("depth"),
                                F.col("parent").alias("up"), F.col("id").alias("least")))
    left = nodes.filter("root is null").count()
    while left:
        above = nodes.select(F.col("id").alias("up"), F.col("root").alias("up_root"), F.col("depth").alias("more"),
                             F.col("up").alias("further"), F.col("least").alias("up_least"))
        moved = nodes.filter("root is null").join(above, "up").select(
            "id", F.col("up_root").alias("root"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("further").alias("up"), F.least("least", "up_least").alias("least"), (F.col("least") > F.col("up_least")).alias("lower"))
        nodes = staged(nodes.filter("root is not null").withColumn("lower", F.lit(False)).unionByName(moved))
        still, lower = nodes.filter("root is null").agg(F.count("*"), F.count_if("lower")).first()
        # depths have no gaps: once a round ends no chain, all others lead to cycles
        if still == left and not lower:
            break
        left = still
    endless = nodes.filter("root is null")
    cycle = endless.select(F.col("id").alias("up"), F.col("least").alias("cycle"))
    return (nodes.filter("root is not null").select("id", "root", "depth"),
            endless.join(cycle, "up").select("id", F.col("cycle").alias("least")))


def task_families(tasks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per task: the task it descends from, the steps to it, and the size and cost of the family.

    A task whose parent is missing, unknown or itself is a root. In a cycle of parents the smallest
    id is the root; ``cyclic`` marks all tasks that lead to one. ``family_jobs`` and ``family_cpu``
    cover the jobs of all tasks with the same root.
    """
    known = tasks.select(F.col("jeditaskid").alias("parent")).distinct()
    links = staged(tasks.select(F.col("jeditaskid").alias("id"), F.when(F.col("parent_tid") != F.col("jeditaskid"), F.col("parent_tid"))
                                .alias("parent")).join(known.withColumn("known", F.lit(True)), "parent", "left")
                   .select("id", F.when(F.col("known"), F.col("parent")).alias("parent")))
    ended, endless = _climb(links)
    # cut each cycle above its smallest id and follow its tasks once more
    cut = links.join(endless, "id").select("id", F.when(F.col("id") != F.col("least"), F.col("parent")).alias("parent"))
    found = staged(ended.withColumn("cyclic", F.lit(False)).unionByName(_climb(cut)[0].withColumn("cyclic", F.lit(True))))
    work = consolidate_jobs(jobs, columns=("jeditaskid", "cpuconsumptiontime")).groupBy(F.col("jeditaskid").alias("id")).agg(
        F.count("*").alias("jobs"), F.sum("cpuconsumptiontime").alias("cpu"))
    family = found.join(work, "id", "left").groupBy("root").agg(
        F.count("*").alias("family_tasks"), F.coalesce(F.sum("jobs"), F.lit(0)).alias("family_jobs"),
        F.coalesce(F.sum("cpu"), F.lit(0)).alias("family_cpu"))
    return found.join(family, "root").select(F.col("id").alias("jeditaskid"), "root", "depth", "cyclic",
                                             "family_tasks", "family_jobs", "family_cpu")


def transfer_routes(distances: DataFrame, farthest: float = 4.0) -> DataFrame:
    """The cheapest route between every two sites that any chain of hops joins.

    ``distances`` holds one directed closeness per (src, dest), where small is near. Hops longer
    than ``farthest`` are not used. Costs are exact decimal sums. Of equally cheap routes the one
    with the fewest hops counts, and of these the smallest first stop.
    """
    cost = F.col("closeness").cast("decimal(28,12)")
    hops = staged(distances.filter((F.col("src") != F.col("dest")) & (F.col("closeness") > 0) & (F.col("closeness") <= farthest))
                  .groupBy("src", "dest").agg(F.min(cost).alias("hop")))
    best = hops.select("src", "dest", F.struct(F.col("hop").alias("cost"), F.lit(1).cast("long").alias("hops"),
                                               F.col("dest").alias("next_site")).alias("route"))
    best = staged(best.withColumn("new", F.lit(True)))
    while not best.filter("new").isEmpty():
        onward = best.filter("new").select(F.col("src").alias("via"), "dest", F.col("route").alias("rest"))
        longer = (hops.withColumnRenamed("dest", "via").join(onward, "via").filter("src <> dest")
                  .select("src", "dest", F.struct((F.col("hop") + F.col("rest.cost")).cast("decimal(28,12)").alias("cost"),
                                                  (F.col("rest.hops") + 1).alias("hops"), F.col("via").alias("next_site")).alias("route")))
        best = staged(best.drop("new").withColumn("old", F.col("route")).unionByName(longer, allowMissingColumns=True)
                      .groupBy("src", "dest").agg(F.min("route").alias("route"), F.max("old").alias("old"))
                      .select("src", "dest", "route", (F.col("old").isNull() | (F.col("route") < F.col("old"))).alias("new")))
    return best.join(hops, ["src", "dest"], "left").select(
        "src", "dest", F.col("route.cost").cast("double").alias("cost"), "route.hops", "route.next_site",
        F.col("hop").cast("double").alias("direct"))
