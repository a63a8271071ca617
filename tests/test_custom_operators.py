"""Custom operators against brute-force versions on small made-up inputs."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from strata.operators.asof import point_in_time_totals
from strata.operators.graph import connected_components, path_products, strongly_connected_components
from strata.operators.sampling import stratified_sample
from strata.operators.sliding import sliding_window_counts


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:02d}" for i in range(40)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(30)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = _components(sorted({n for e in edges for n in e}), edges)
    assert got == want


def _reach(adj, start):
    seen, stack = {start}, [start]
    while stack:
        for nxt in adj.get(stack.pop(), ()):
            if nxt not in seen:
                seen.add(nxt)
                stack.append(nxt)
    return seen


def test_strongly_connected_components_match_brute_force(spark):
    rng = random.Random(11)
    nodes = [f"c{i:02d}" for i in range(15)]
    edges = list({(rng.choice(nodes), rng.choice(nodes)) for _ in range(25)})
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    used = sorted({n for e in edges for n in e})
    reach = {n: _reach(adj, n) for n in used}
    want = {n: min(m for m in used if m in reach[n] and n in reach[m]) for n in used}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["scc"] for r in strongly_connected_components(df).collect()}
    assert got == want


def test_path_products_sum_over_simple_paths(spark):
    # p -> A (0.5), p -> B (0.5), A -> B (0.4), B -> A (0.6), A -> C (1.0), B -> C (0.2)
    starts = spark.createDataFrame([("p", "A", 0.5), ("p", "B", 0.5)], "origin string, node string, weight double")
    steps = spark.createDataFrame(
        [("A", "B", 0.4), ("B", "A", 0.6), ("A", "C", 1.0), ("B", "C", 0.2)], "src string, dst string, weight double"
    )
    paths = path_products(starts, steps)
    got = {r["node"]: r for r in paths.groupBy("node").agg(F.sum("weight").alias("w"), F.min("length").alias("l")).collect()}
    # C: p-A-C .5 + p-B-C .1 + p-A-B-C .04 + p-B-A-C .3
    assert abs(got["C"]["w"] - 0.94) < 1e-9 and got["C"]["l"] == 2
    assert abs(got["A"]["w"] - 0.8) < 1e-9


def test_sliding_window_counts_match_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2025, 1, 1)
    rows = [
        (rng.choice(["k1", "k2"]), base + dt.timedelta(seconds=rng.randrange(0, 4 * 86400)), rng.choice("abcd"))
        for _ in range(120)
    ]
    rows.append(("k1", rows[0][1] + dt.timedelta(days=1), "z"))  # exactly 24 hours later
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, c string")
    got = sorted(
        (r["k"], r["t"], r["c"], r["window_count"], r["window_distinct"])
        for r in sliding_window_counts(df, "k", "t", "c", 86400).collect()
    )
    want = []
    for k, t, c in rows:
        inside = [(k2, t2, c2) for k2, t2, c2 in rows if k2 == k and t - dt.timedelta(days=1) < t2 <= t]
        want.append((k, t, c, len(inside), len({x[2] for x in inside})))
    assert got == sorted(want)


def test_point_in_time_totals_match_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2025, 1, 1)
    versions = []
    for item in range(12):
        key = f"d{item % 4}"
        for rev in range(1, rng.randint(1, 4) + 1):
            status = rng.choice(["active", "closed"])
            limit = Decimal(rng.randint(1, 9) * 100) if rng.random() > 0.2 else None
            versions.append((key, f"c{item}", rev, base + dt.timedelta(days=rng.randint(0, 60)), rng.randint(1, 3), status, limit))
    events = [(i, f"d{rng.randint(0, 4)}", base + dt.timedelta(days=rng.randint(0, 70))) for i in range(40)]
    vdf = spark.createDataFrame(versions, "k string, item string, rev int, ts timestamp_ntz, batch int, status string, lim decimal(18,2)")
    edf = spark.createDataFrame(events, "id int, k string, at timestamp_ntz")
    active = F.col("status") == "active"
    got = point_in_time_totals(
        edf, vdf, key="k", event_ts="at", version_ts="ts", item="item",
        order=[("rev", "desc"), ("ts", "desc"), ("batch", "desc")],
        measures={"n": F.when(active, 1).otherwise(0), "lim": F.when(active, F.col("lim"))},
    )
    got = {r["id"]: (r["n"] or 0, r["lim"]) for r in got.collect()}
    for i, k, at in events:
        best = {}
        for v in versions:
            if v[0] == k and v[3] <= at:
                cur = best.get(v[1])
                rank = (v[2], v[3], v[4])
                if cur is None or rank > (cur[2], cur[3], cur[4]):
                    best[v[1]] = v
        taken = [v for v in best.values() if v[5] == "active"]
        limits = [v[6] for v in taken if v[6] is not None]
        want = (len(taken), sum(limits) if limits else None)
        assert got[i][0] == want[0]
        assert (got[i][1] is None) == (want[1] is None)
        if want[1] is not None:
            assert Decimal(got[i][1]) == want[1]


def test_stratified_sample_counts_and_repeatability(spark):
    rows = [("a", i) for i in range(1000)] + [("b", i) for i in range(7)] + [("c", 1)] * 3
    df = spark.createDataFrame(rows, "s string, v int")
    sample = stratified_sample(df, ["s"], 0.01, 5, 42)
    counts = {r["s"]: r["count"] for r in sample.groupBy("s").count().collect()}
    assert counts == {"a": 10, "b": 5, "c": 3}
    again = stratified_sample(df.repartition(3), ["s"], 0.01, 5, 42)
    assert sorted(sample.collect()) == sorted(again.collect())


def test_sample_counts_copies_after_an_even_spread(spark):
    df = spark.range(0, 1000, 1, 1).selectExpr("id % 3 AS s", "id")
    plan = stratified_sample(df, ["s"], 0.01, 5, 42)._jdf.queryExecution().sparkPlan().toString()
    copies = plan[:plan.index("monotonically_increasing_id")]
    assert copies.rindex("Exchange") > copies.rindex("Aggregate")
