"""Families, routes, histories and placement against plain Python versions on small invented rows."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from gridlens.operators import lineage, placement
from gridlens.operators.intervals import points_in_ranges
from gridlens.operators.running import running_totals
from gridlens.sources.sinks import scratch_path


def families(parents: dict) -> dict:
    out = {}
    for task in parents:
        path, at = [task], task
        while (up := parents[at]) in parents and up != at:
            if up in path:
                root = min(path[path.index(up):])
                out[task] = (root, path.index(root), True)
                break
            path.append(up)
            at = up
        else:
            out[task] = (at, len(path) - 1, False)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_families_of_chains_trees_and_cycles(spark, seed):
    rnd = random.Random(seed)
    parents = {i: rnd.choice([None, i, 999_999, *range(1, 120)]) for i in range(1, 120)}
    parents |= {i: i - 1 for i in range(1001, 1100)} | {1000: None}
    loop = rnd.sample(range(2000, 2040), 33)
    parents |= dict(zip(loop, loop[1:] + loop[:1])) | {3000: loop[5], 3001: 3000}
    tasks = spark.createDataFrame([(i, p) for i, p in parents.items()], "jeditaskid long, parent_tid long")
    jobs = spark.createDataFrame([(n, rnd.choice(list(parents)), s, c, 0, 0) for n, s, c in
                                  [(n, s, rnd.choice([None, 5, 7])) for n in range(300) for s in rnd.sample(["recent", "archive", "active"], 2)]],
                                 "pandaid long, jeditaskid long, store string, cpuconsumptiontime long, inputfilebytes long, outputfilebytes long")
    found = {r.jeditaskid: r for r in lineage.task_families(tasks, jobs).collect()}
    assert {i: (r.root, r.depth, r.cyclic) for i, r in found.items()} == families(parents)
    assert sum({r.root: r.family_jobs for r in found.values()}.values()) == 300
    assert all(r.family_tasks == sum(o.root == r.root for o in found.values()) for r in found.values())


@pytest.mark.parametrize("seed", range(2))
def test_routes_are_the_cheapest(spark, seed):
    rnd = random.Random(seed)
    sites = [f"S{i}" for i in range(9)]
    edges = {(a, b): rnd.choice([0.1, 0.2, 0.3, 0.7, 1.1, 4.0, 4.1, 0.0, -1.0]) for a in sites for b in sites if rnd.random() < 0.3}
    edges |= {(f"C{i}", f"C{i + 1}"): 0.1 for i in range(6)} | {("C6", "S0"): 0.1}
    sites += [f"C{i}" for i in range(7)]
    usable = {k: Decimal(str(c)) for k, c in edges.items() if k[0] != k[1] and 0 < c <= 4}
    best = {k: (c, 1, k[1]) for k, c in usable.items()}
    for _ in sites:
        for (a, b), c in usable.items():
            for d in sites:
                if d != a and (b, d) in best:
                    best[a, d] = min(best.get((a, d), (Decimal(10**6), 0, "")), (c + best[b, d][0], 1 + best[b, d][1], b))
    frame = spark.createDataFrame([(a, b, c) for (a, b), c in edges.items()], "src string, dest string, closeness double")
    found = {(r.src, r.dest): (r.cost, r.hops, r.next_site, r.direct) for r in lineage.transfer_routes(frame).collect()}
    assert found == {k: (float(c), h, n, edges[k] if k in usable else None) for k, (c, h, n) in best.items()}
    assert any(h > 5 for _, h, _, _ in found.values())


def test_running_totals_of_a_large_group_are_spread(spark):
    rows = [("hot", i, i % 7) for i in range(4000)] + [(f"k{i % 5}", i, 1) for i in range(50)]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "k string, at int, v long")
    found = running_totals(frame, ["k"], [F.desc("at")], {"nth": F.lit(1), "total": F.col("v")})
    got = {(r.k, r["at"]): (r.nth, r.total) for r in found.collect()}
    want, seen = {}, defaultdict(lambda: (0, 0))
    for k, at, v in sorted(rows, key=lambda r: -r[1]):
        want[k, at] = seen[k] = (seen[k][0] + 1, seen[k][1] + v)
    assert got == want


def test_running_maxima_and_previous_rows_cross_ranges(spark):
    rng = random.Random(2)
    rows = [(k, i, rng.choice([None, *range(50)])) for k, n in (("hot", 3000), ("few", 3), ("one", 1)) for i in range(n)]
    frame = spark.createDataFrame(rng.sample(rows, len(rows)), "k string, at int, v long")
    found = running_totals(frame, ["k"], [F.col("at")], {"nth": F.lit(1)}, {"top": F.col("v")}, {"before": F.col("v")})
    want, last, top, nth = {}, {}, {}, defaultdict(int)
    for k, at, v in rows:
        nth[k] += 1
        top[k] = max((x for x in (top.get(k), v) if x is not None), default=None)
        want[k, at] = (nth[k], top[k], last.get(k))
        last[k] = v
    assert {(r.k, r["at"]): (r.nth, r.top, r.before) for r in found.collect()} == want


def test_points_meet_only_ranges_of_their_time(spark):
    rng = random.Random(3)
    day = datetime(2026, 1, 1)
    time = lambda: day + timedelta(seconds=rng.randrange(0, 6 * 86400, 3600))
    ranges = [(rng.choice("ab"), i, time(), rng.choice([None, time(), time()])) for i in range(120)]
    points = [(rng.choice("abc"), i, rng.choice([None, time(), time(), time()])) for i in range(200)]
    found = points_in_ranges(spark.createDataFrame(points, "k string, p int, at timestamp"),
                             spark.createDataFrame(ranges, "k string, r int, low timestamp, high timestamp"),
                             "k", F.col("at"), F.col("low"), F.col("high"))
    want = [(p, r) for k, p, at in points for key, r, low, high in ranges if k == key and at and high and low <= at <= high]
    assert sorted((x.p, x.r) for x in found.collect()) == sorted(want)


def test_no_endpoint_is_given_more_than_it_has_room_for(spark):
    rnd = random.Random(2)
    sites = [f"S{i}" for i in range(8)]
    demand = [(f"d{i}", rnd.randint(1, 50), rnd.randint(1, 40)) for i in range(200)]
    held = [(d, s) for d, _, _ in demand for s in rnd.sample(sites, rnd.randint(0, 3))]
    targets = [(f"E{i}", rnd.choice(sites), f"Q{i}", round(rnd.random(), 3), rnd.randint(50, 600)) for i in range(12)]
    distances = [(a, b, float(rnd.randint(1, 9))) for a, b in itertools.product(sites, sites)]
    plan = placement.placement_plan(
        spark.createDataFrame(demand, "dataset string, jobs long, bytes long"), spark.createDataFrame(held, "dataset string, holder string"),
        spark.createDataFrame(targets, "rse string, site string, queue string, weight double, room long"),
        spark.createDataFrame(distances, "src string, dest string, closeness double"), choices=4).collect()
    ranks, used, chosen = defaultdict(list), defaultdict(int), defaultdict(list)
    for r in plan:
        ranks[r.dataset].append(r["rank"])
        assert (r.dataset, r.site) not in held and (r.dataset, r.source_site) in held
        if r.chosen:
            used[r.rse] += r.bytes
            chosen[r.dataset].append(r["rank"])
    assert all(sorted(x) == list(range(1, len(x) + 1)) and len(x) <= 4 for x in ranks.values())
    assert all(used[e] <= room for e, *_, room in targets) and all(len(x) == 1 for x in chosen.values())
    assert 0 < len(chosen) < len(ranks)
    # the dataset most in demand always gets its first choice
    top = min((d for d in demand if d[0] in ranks), key=lambda d: (-d[1], d[0]))
    assert chosen[top[0]] == [1] or all(r.room < r.bytes for r in plan if r.dataset == top[0] and r["rank"] == 1)


def test_a_dataset_keeps_its_last_copy(spark):
    day = lambda n: datetime(2026, 1, n)
    replicas = [("s", "a", "E1", "AVAILABLE", 5, day(1)), ("s", "a", "E2", "AVAILABLE", 5, day(2)), ("s", "a", "E2", "AVAILABLE", None, None),
                ("s", "b", "E1", "COPYING", 7, None), ("s", "c", "E1", "AVAILABLE", 3, None), ("s", "c", "E2", "AVAILABLE", 3, None),
                ("s", "d", "E1", "BAD", 2, day(3)), ("s", "d", "E2", "AVAILABLE", 2, None)]
    rules = [("s", "d", "E2", None), ("s", "a", "E1", day(4)), ("s", "c", "E1", day(9))]
    found = placement.replica_cleanup_plan(
        spark.createDataFrame(replicas, "scope string, name string, rse string, state string, bytes long, accessed_at timestamp"),
        spark.createDataFrame(rules, "scope string, name string, rse_expression string, expires_at timestamp"),
        spark.createDataFrame([("E1", 10.0, 13.0)], "rse string, free_storage double, min_space double"), F.lit(day(5)))
    assert sorted((r.rse, r.name, r.position, r.freed_bytes, r.needed) for r in found.collect()) == [
        ("E1", "a", 1, 5, True), ("E1", "d", 2, 7, False), ("E2", "c", 1, 3, None)]
