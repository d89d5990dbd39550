"""Ranking: baselines, normalized composite scores and the weights built from them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.exprs import round_half_even, round_half_up
from gridlens.functions.frames import scalar, with_scalars


def _with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (a scalar subquery)."""
    return with_scalars(df, one_row)


def baseline_deltas(current: DataFrame, history: DataFrame, key: str, metrics: Sequence[str],
                    time_col: str, at: date, span: int) -> DataFrame:
    """Add each metric's trailing mean per key (``_hist_pq``) and over all keys
    (``_hist``), and ``_diff`` = ``_hist`` - current, rounded half up to 4 decimals.

    History is ``[at - span days, at)``; NULLs are skipped; keys without history drop
    out. The per-key means are one aggregate joined on the key; the global means are a
    one-row aggregate.
    """
    h = history.filter((F.col(time_col) >= F.lit(at - timedelta(days=span))) & (F.col(time_col) < F.lit(at)))
    per_key = h.groupBy(key).agg(*[F.avg(m).alias(f"{m}_hist_pq") for m in metrics])
    overall = h.agg(*[F.avg(m).alias(f"{m}_hist") for m in metrics])
    out = _with_one_row(current.join(per_key, key), overall)
    cols = [F.col(c) for c in current.columns]
    for m in metrics:
        cols += [round_half_up(F.col(f"{m}_hist_pq"), 4).alias(f"{m}_hist_pq"),
                 round_half_up(F.col(f"{m}_hist"), 4).alias(f"{m}_hist"),
                 round_half_up(F.col(f"{m}_hist") - F.col(m), 4).alias(f"{m}_diff")]
    return out.select(*cols)


def composite_score(df: DataFrame, terms: Iterable[tuple[str, int]], name: str = "score",
                    digits: int = 3) -> DataFrame:
    """Normalize each term ``(x - mean) / (max - min)`` over the rows and add the terms
    with their signs; half to even to ``digits`` decimals, a NULL or constant term
    giving 0. The statistics are one one-row aggregate."""
    terms = list(terms)
    stats = df.agg(*[f(c).alias(f"_{f.__name__}_{c}") for c, _ in terms for f in (F.avg, F.min, F.max)])
    out = _with_one_row(df, stats)
    total: Column = F.lit(0.0)
    for c, sign in terms:
        rng = F.col(f"_max_{c}") - F.col(f"_min_{c}")
        n = F.when(F.col(c).isNull() | (rng == 0) | rng.isNull(), F.lit(0.0)).otherwise(
            round_half_even((F.col(c) - F.col(f"_avg_{c}")) / rng, digits))
        total = total + F.lit(float(sign)) * n
    return out.select(*df.columns, round_half_even(total, digits).alias(name))


def baselines(current: DataFrame, history: DataFrame, keys: Sequence[str], metrics: Sequence[str],
              time_col: str, lo, hi) -> DataFrame:
    """Add per-key and global means of ``metrics`` over history rows with ``lo <=
    time_col < hi``: ``{m}_hist_pq`` and ``{m}_hist``, with the differences baseline -
    current ``{m}_diff_pq`` and ``{m}_diff`` (half up to 4 decimals). Keys without
    history drop out. One grouped aggregate joined on the keys and one one-row
    aggregate attached as a scalar subquery.
    """
    keys = list(keys)
    h = history.filter((F.col(time_col) >= F.lit(lo)) & (F.col(time_col) < F.lit(hi)))
    per_key = h.groupBy(*keys).agg(*[F.avg(m).alias(f"{m}_hist_pq") for m in metrics])
    overall = h.agg(*[F.avg(m).alias(f"{m}_hist") for m in metrics])
    out = _with_one_row(current.join(per_key, keys), overall)
    cols = [F.col(c) for c in current.columns]
    for m in metrics:
        cols += [round_half_up(F.col(f"{m}_hist_pq"), 4).alias(f"{m}_hist_pq"),
                 round_half_up(F.col(f"{m}_hist"), 4).alias(f"{m}_hist"),
                 round_half_up(F.col(f"{m}_hist_pq") - F.col(m), 4).alias(f"{m}_diff_pq"),
                 round_half_up(F.col(f"{m}_hist") - F.col(m), 4).alias(f"{m}_diff")]
    return out.select(*cols)


def _day_rows(df: DataFrame, time_col: str, at: date) -> DataFrame:
    """Rows of the day before ``at``: ``[at - 1 day, at)``."""
    return df.filter(F.col(time_col) == F.lit(at - timedelta(days=1)))


def _job_count(extra: Sequence[str] = ()) -> Column:
    return sum((F.col(c) for c in ("queued", "running", "completed", *extra)), F.lit(0)).cast("long")


def queue_weights_daily(snapshots: DataFrame, at: date, span: int = 7) -> DataFrame:
    """Daily queue weight from the queue snapshots of the day before ``at``.

    ``snapshots`` are daily queue snapshots (enriched with the catalogue, so queues
    absent from it are gone). Baselines cover ``[at - span days, at)``. ``queue_weight``
    adds the normalized efficiency, job count (queued + running + completed), the
    per-queue wait difference and the utilization and fullness differences against the
    global baseline.
    """
    snaps = snapshots.withColumn("jobs", _job_count())
    cur = _day_rows(snaps, "datetime", at)
    b = baselines(cur, snaps, ["computingsite"], ["utilization", "fullness", "mean_wait", "jobs"], "datetime",
                  at - timedelta(days=span), at)
    return composite_score(b, [("efficiency", 1), ("jobs", 1), ("mean_wait_diff_pq", 1),
                               ("utilization_diff", 1), ("fullness_diff", 1)], name="queue_weight")


def resource_weights(resources: DataFrame, at: date, span: int = 7) -> DataFrame:
    """Score active online queues and their endpoints from the resource snapshots of
    the day before ``at``; queues with ``TEST`` in the name are left out.

    ``resource_weight`` adds the normalized efficiency, storage ``difference``, core
    power and the per-queue differences of utilization, fullness, wait and job count
    against ``[at - span days, at)``.
    """
    res = resources.withColumn("jobs", _job_count())
    cur = _day_rows(res, "datetime", at).filter(
        (F.col("state") == "ACTIVE") & (F.col("status") == "online") & ~F.col("computingsite").contains("TEST"))
    b = baselines(cur, res, ["computingsite"], ["utilization", "fullness", "mean_wait", "jobs"], "datetime",
                  at - timedelta(days=span), at)
    return composite_score(b, [("efficiency", 1), ("difference", 1), ("corepower", 1),
                               ("utilization_diff_pq", 1), ("fullness_diff_pq", 1), ("mean_wait_diff_pq", 1),
                               ("jobs_diff_pq", 1)], name="resource_weight")


def route_weights(resources: DataFrame, distances: DataFrame, at: date, span: int = 7,
                  min_efficiency: float = 0.75, max_closeness: float = 4.0) -> DataFrame:
    """Score source site -> destination queue and endpoint routes for the day before ``at``.

    Destinations are resource snapshot rows of that day; sources are the sites with an
    edge to the destination's site in the newest distance document before ``at``. Kept
    when the storage ``difference`` is positive, efficiency at least ``min_efficiency``,
    utilization and fullness in (0, global baseline] and closeness in (0,
    ``max_closeness``]. ``rse_weight`` adds the normalized efficiency, ``difference``,
    ``11 - closeness`` and the per-queue utilization, fullness and wait differences.
    """
    cur = _day_rows(resources, "datetime", at)
    b = baselines(cur, resources, ["computingsite"], ["utilization", "fullness", "mean_wait"], "datetime",
                  at - timedelta(days=span), at)
    d = distances.filter(F.col("datetime") < F.lit(at))
    edges = (d.filter(F.col("datetime") == scalar(d.agg(F.max("datetime"))))
             .select("src", F.col("dest").alias("site"), "closeness"))
    df = b.join(edges, "site").filter(
        (F.col("difference") > 0) & (F.col("efficiency") >= min_efficiency)
        & (F.col("utilization") > 0) & (F.col("utilization") <= F.col("utilization_hist"))
        & (F.col("fullness") > 0) & (F.col("fullness") <= F.col("fullness_hist"))
        & (F.col("closeness") > 0) & (F.col("closeness") <= max_closeness))
    df = df.withColumn("proximity", F.lit(11.0) - F.col("closeness"))
    scored = composite_score(df, [("efficiency", 1), ("difference", 1), ("proximity", 1),
                                  ("utilization_diff_pq", 1), ("fullness_diff_pq", 1),
                                  ("mean_wait_diff_pq", 1)], name="rse_weight")
    lead = ["datetime", "src", "site", "computingsite", "rse", "closeness"]
    return scored.select(*lead, *[c for c in scored.columns if c not in lead])


def queue_weights_hourly(enhanced: DataFrame, snapshots: DataFrame, at: datetime,
                         hours: int = 96, span: int = 7) -> DataFrame:
    """Hourly queue weight per queue and CPU type for the hour before ``at``.

    ``enhanced`` are hourly enhanced-utilization rows (``period``); the per-queue
    baseline covers ``[H - hours, H)`` of them, the global baseline a week of daily
    queue snapshots before ``H``'s day. ``job_count`` (queued + running + completed +
    transferring) is added beside the rows' own ``jobs`` (distinct jobs with timings).
    Terms as in the daily weight, the wait being the jobs' mean waiting time.
    """
    top = at.replace(minute=0, second=0, microsecond=0)
    rows = enhanced.withColumn("job_count", _job_count(("transferring",)))
    cur = rows.filter(F.col("period") == F.lit(top - timedelta(hours=1)))
    metrics = ["utilization", "fullness", "avg_waiting_time", "job_count"]
    h = rows.filter((F.col("period") >= F.lit(top - timedelta(hours=hours))) & (F.col("period") < F.lit(top)))
    per_key = h.groupBy("computingsite").agg(*[F.avg(m).alias(f"{m}_hist_pq") for m in metrics])
    day = top.date()
    g = snapshots.filter((F.col("datetime") >= F.lit(day - timedelta(days=span))) & (F.col("datetime") < F.lit(day)))
    overall = g.agg(F.avg("utilization").alias("utilization_hist"), F.avg("fullness").alias("fullness_hist"))
    df = _with_one_row(cur.join(per_key, "computingsite"), overall)
    df = df.select(
        *cur.columns, *[round_half_up(F.col(f"{m}_hist_pq"), 4).alias(f"{m}_hist_pq") for m in metrics],
        round_half_up(F.col("utilization_hist"), 4).alias("utilization_hist"),
        round_half_up(F.col("fullness_hist"), 4).alias("fullness_hist"),
        round_half_up(F.col("avg_waiting_time_hist_pq") - F.col("avg_waiting_time"), 4).alias("wait_diff_pq"),
        round_half_up(F.col("utilization_hist") - F.col("utilization"), 4).alias("utilization_diff"),
        round_half_up(F.col("fullness_hist") - F.col("fullness"), 4).alias("fullness_diff"))
    return composite_score(df, [("efficiency", 1), ("job_count", 1), ("wait_diff_pq", 1),
                                ("utilization_diff", 1), ("fullness_diff", 1)], name="queue_weight")


LOAD_TERMS = (("performance_weighted", 1), ("capacity_weighted", 1), ("utilization_weighted", -1),
              ("fullness_weighted", -1), ("mean_wait", -1))


def queue_weights_load(weighted: DataFrame, at: datetime, current_hours: int = 3, hours: int = 96) -> DataFrame:
    """Current and historical queue weights from running-time weighted utilization.

    Per queue: the mean of its rows with ``tend`` in ``[H - current_hours, H)`` and,
    as the baseline, in ``[H - hours, H)``. NULLs become 0 before normalizing.
    ``current_weight`` = performance + capacity - utilization - fullness - mean wait
    on the weighted measures; ``historical_weight`` the same on the baseline means.
    """
    top = at.replace(minute=0, second=0, microsecond=0)
    cols = [c for c, _ in LOAD_TERMS]
    t = F.col("tend")
    cur = (weighted.filter((t >= F.lit(top - timedelta(hours=current_hours))) & (t < F.lit(top)))
           .groupBy("computingsite").agg(*[F.avg(c).alias(c) for c in cols]).fillna(0.0))
    hist = (weighted.filter((t >= F.lit(top - timedelta(hours=hours))) & (t < F.lit(top)))
            .groupBy("computingsite").agg(*[F.avg(c).alias(f"{c}_hist") for c in cols]).fillna(0.0))
    df = cur.join(hist, "computingsite")
    df = composite_score(df, list(LOAD_TERMS), name="current_weight")
    df = composite_score(df, [(f"{c}_hist", s) for c, s in LOAD_TERMS], name="historical_weight")
    return df.select(F.lit(top).cast("timestamp").alias("datetime"), *df.columns)


def low_band(x: str, q1: str, median: str) -> Column:
    """1 in (0, q1], 0 in (q1, median], else -1: low values are good."""
    v = F.col(x)
    return (F.when((v > 0) & (v <= F.col(q1)), 1)
            .when((v > F.col(q1)) & (v <= F.col(median)), 0).otherwise(-1))


def high_band(x: str, q1: str, median: str) -> Column:
    """1 from the median up, 0 in [q1, median), else -1: high values are good."""
    v = F.col(x)
    return F.when(v >= F.col(median), 1).when(v >= F.col(q1), 0).otherwise(-1)


def queue_classes(weighted: DataFrame, at: datetime, recent_hours: int = 4, days: int = 7) -> DataFrame:
    """Classify grid queues by their recent utilization, wait and capacity.

    ``weighted`` are running-time weighted rows enriched with the catalogue resource
    type; only ``GRID`` queues count. Each queue's mean over ``[H - recent_hours, at)``
    is set against the quartiles of all rows in ``[H - days, at)``: utilization and
    wait give 1 in (0, q1], 0 in (q1, median], else -1; capacity gives 1 from the
    median up, 0 in [q1, median), else -1. ``class`` is the sign of the utilization and
    wait classes added.
    """
    top = at.replace(minute=0, second=0, microsecond=0)
    grid = weighted.filter(F.col("cric_resource_type") == "GRID")
    t = F.col("tend")
    metrics = ("utilization", "mean_wait", "capacity")
    recent = (grid.filter((t >= F.lit(top - timedelta(hours=recent_hours))) & (t < F.lit(at)))
              .groupBy("computingsite").agg(*[F.avg(m).alias(m) for m in metrics]))
    week = grid.filter((t >= F.lit(top - timedelta(days=days))) & (t < F.lit(at)))
    stats = week.agg(*[e for m in metrics for e in (
        F.avg(m).alias(f"{m}_mean"), F.percentile(m, 0.25).alias(f"{m}_q1"),
        F.percentile(m, 0.5).alias(f"{m}_median"), F.percentile(m, 0.75).alias(f"{m}_q3"))])
    df = _with_one_row(recent, stats)
    df = (df.withColumn("utilization_class", low_band("utilization", "utilization_q1", "utilization_median"))
          .withColumn("wait_class", low_band("mean_wait", "mean_wait_q1", "mean_wait_median"))
          .withColumn("capacity_class", high_band("capacity", "capacity_q1", "capacity_median")))
    return df.select(F.lit(top).cast("timestamp").alias("datetime"), *df.columns,
                     F.signum(F.col("utilization_class") + F.col("wait_class")).cast("int").alias("class"))


def placement_candidates(replicas: DataFrame, endpoints: DataFrame, distances: DataFrame,
                         metrics: DataFrame, at: date) -> DataFrame:
    """Candidate destinations of every dataset with a primary replica.

    ``replicas`` are replicas typed by their rules; ``endpoints`` map endpoints to sites
    per day, ``distances`` are directed site edges per day and ``metrics`` daily queue
    snapshots with the queue's ``site``. From the sites holding a primary replica
    (endpoint map of the newest day before ``at``), the newest distance edges lead to
    destination sites, and the queue metrics of the day before ``at`` at each
    destination are attached. Distinct rows.
    """
    def newest(df: DataFrame) -> DataFrame:
        d = df.filter(F.col("datetime") < F.lit(at))
        return d.filter(F.col("datetime") == scalar(d.agg(F.max("datetime")))).drop("datetime")

    prim = replicas.filter(F.col("replica_type") == "primary").select("scope", "name", "rse")
    ep = newest(endpoints).select("rse", F.col("site").alias("src"))
    edges = newest(distances).select("src", F.col("dest").alias("site"), "closeness")
    day = _day_rows(metrics, "datetime", at)
    out = prim.join(ep, "rse").join(edges, "src").join(day, "site")
    lead = ["scope", "name", "rse", "src", "site", "closeness"]
    return out.select(*lead, *[c for c in out.columns if c not in lead]).distinct()
