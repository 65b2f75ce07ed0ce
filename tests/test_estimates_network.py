from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.functions.parsing import exact_int
from contrail.plans import estimates as E
from contrail.plans import network as N
from contrail.sources import tables
from tests.oracle import assert_same_rows, duck


def test_distinct_tails_within_five_percent(spark, sf_mid):
    facts = tables.flights(spark, sf_mid)
    exact = {(r.Year, r.UniqueCarrier): r.n for r in facts.groupBy("Year", "UniqueCarrier").agg(
        F.count_distinct("TailNum").alias("n")).collect()}
    for r in E.approx_distinct_tails_from_tables(spark, sf_mid).collect():
        true = exact[(r.year, r.UniqueCarrier)]
        assert abs(r.approx_tails - true) <= 0.05 * true


def test_delay_quantiles_within_rank_error(spark, odd_dir):
    facts = tables.flights(spark, odd_dir)
    delays = {}
    for r in facts.select("Year", "UniqueCarrier", exact_int("ArrDelay").alias("d")).collect():
        if r.d is not None:
            delays.setdefault((r.Year, r.UniqueCarrier), []).append(r.d)
    for r in E.arrival_delay_quantiles_from_tables(spark, odd_dir).collect():
        vals = sorted(delays.get((r.year, r.UniqueCarrier), []))
        assert r.n_values == len(vals)
        if not vals:
            assert r.p50 is None
            continue
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            lo = vals.index(got) + 1
            hi = len(vals) - vals[::-1].index(got)
            assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)


def test_sample_rate_within_bound_and_repeatable(spark, sf_mid):
    facts = tables.flights(spark, sf_mid)
    exact = {r.Year: (r.c or 0) / r.n for r in facts.groupBy("Year").agg(
        F.sum("Cancelled").alias("c"), F.count(F.lit(1)).alias("n")).collect()}
    first = sorted(tuple(r) for r in E.sampled_cancel_rate(facts, 0.2, 7).collect())
    assert first == sorted(tuple(r) for r in E.sampled_cancel_rate(facts, 0.2, 7).collect())
    for year, n, est in first:
        p = exact[year]
        assert abs(est - 100 * p) <= 100 * (4 * math.sqrt(p * (1 - p) / n) + 1 / n)


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_heavy_hitters_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(E.route_heavy_hitters_from_tables(spark, d), d, E.ROUTE_HEAVY_HITTERS_SQL)


def _graph(con):
    edges = con.execute("SELECT Origin, Dest, Cancelled FROM flight_raw WHERE Origin IS NOT NULL AND Dest IS NOT NULL").fetchall()
    ends = con.execute("SELECT Origin FROM flight_raw UNION SELECT Dest FROM flight_raw").fetchall()
    nodes = sorted({e[0] for e in ends if e[0] is not None})
    return nodes, edges


def test_hops_components_and_ranks_match_brute_force(spark, odd_dir):
    nodes, edges = _graph(duck(odd_dir))
    idx = {c: i for i, c in enumerate(nodes)}
    # breadth-first search from the busiest origin, flown legs only
    facts = tables.flights(spark, odd_dir)
    src = N.busiest_origin(facts)
    adj = {}
    for o, d, c in edges:
        if c == 0:
            adj.setdefault(o, set()).add(d)
    hops, frontier = {src: 0}, [src]
    while frontier:
        nxt = []
        for a in frontier:
            for b in adj.get(a, ()):
                if b not in hops:
                    hops[b] = hops[a] + 1
                    nxt.append(b)
        frontier = nxt
    got = {r.code: r.hops for r in N.route_hop_distance(facts).collect()}
    assert got == hops
    # components by union-find
    parent = list(range(len(nodes)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for o, d, _ in edges:
        parent[find(idx[o])] = find(idx[d])
    groups = {}
    for c in nodes:
        groups.setdefault(find(idx[c]), []).append(c)
    want = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.code: (r.component, r.component_size) for r in N.route_components(facts).collect()}
    assert got == want
    # ranks by solving the linear system directly
    n = len(nodes)
    w = np.zeros((n, n))
    for o, d, _ in edges:
        if o != d:
            w[idx[o], idx[d]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for a in range(n):
        m[:, a] = w[a] / out[a] if out[a] > 0 else 1.0 / n
    s = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    s = s / s.sum()
    got = {r.code: r.score for r in N.airport_rank_scores(facts).collect()}
    for c in nodes:
        assert abs(got[c] - s[idx[c]]) <= 1e-4 * s[idx[c]]
