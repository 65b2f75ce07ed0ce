"""Iterative graph algorithms on edge DataFrames.

The route network is small next to the flights (airports x airports at
most), so edges are aggregated once from the facts and every iteration joins
node state with that edge table. Each iteration's state is checkpointed to
the shared checkpoint folder, so plans stay flat however many iterations
run and a lost executor recomputes one step, not the whole history. The
driver only sees one number per iteration (how much changed).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import cut_lineage


def shortest_hops(edges: DataFrame, source: str) -> DataFrame:
    """Fewest edges from ``source`` to every reachable node: (code, hops).

    Breadth-first search: each step expands only the current frontier and
    keeps nodes not reached before, so total work is proportional to the
    edges touched.
    """
    e = cut_lineage(edges.select(F.col("src"), F.col("dst")).distinct())
    visited = cut_lineage(e.sparkSession.createDataFrame([(source, 0)], "code string, hops int"))
    frontier = visited
    for step in count(1):
        reached = (
            frontier.select(F.col("code").alias("src"))
            .join(e, on="src", how="inner")
            .select(F.col("dst").alias("code"))
            .distinct()
            .join(visited.select("code"), on="code", how="left_anti")
            .select("code", F.lit(step).alias("hops"))
        )
        frontier = cut_lineage(reached)
        if frontier.isEmpty():
            break
        visited = cut_lineage(visited.unionByName(frontier))
    return visited


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its (undirected) component: (code, component).

    Minimum-label propagation over both edge directions until no label
    changes; the number of steps is at most the largest component's diameter.
    """
    both = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    ).distinct()
    both = cut_lineage(both.where(F.col("a") != F.col("b")))
    labels = cut_lineage(nodes.select("code", F.col("code").alias("component")))
    while True:
        offers = (
            labels.join(both, labels.code == both.a, "inner")
            .select(F.col("b").alias("code"), F.col("component").alias("offer"))
            .groupBy("code")
            .agg(F.min("offer").alias("offer"))
        )
        updated = (
            labels.join(offers, on="code", how="left")
            .select("code", F.least("component", F.coalesce("offer", "component")).alias("component"))
        )
        updated = cut_lineage(updated)
        changed = updated.join(labels.withColumnRenamed("component", "old"), on="code").where(
            F.col("component") != F.col("old")
        )
        labels = updated
        if changed.isEmpty():
            break
    return labels


def weighted_page_rank(
    weights: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_steps: int = 2_000,
    steps_per_checkpoint: int = 10,
) -> DataFrame:
    """Random-walk scores summing to 1, weighted by edge counts: (code, score).

    The scores solve s(b) = (1 - d) / N + d * (sum of s(a) * w(a, b) / W(a)
    over a with out-weight, plus the mass of nodes without out-weight spread
    evenly). That solution is proportional to the solution x of the simpler
    x = 1 / N + d * M x, where the mass of nodes without out-weight is
    dropped; so we iterate x, whose step reads the previous x only once
    (one join with the transition table, one aggregation), and normalise at
    the end. Several steps are chained between checkpoints; the L1 change is
    checked at each checkpoint.
    """
    n = nodes.count()
    out_w = weights.groupBy("src").agg(F.sum("w").alias("out_weight"))
    trans = cut_lineage(weights.join(out_w, on="src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")))
    node_ids = cut_lineage(nodes.select("code"))
    x = cut_lineage(node_ids.select("code", F.lit(1.0 / n).alias("x")))

    def step(cur: DataFrame) -> DataFrame:
        flow = (
            cur.join(trans, cur.code == trans.src, "inner")
            .groupBy(F.col("dst").alias("code"))
            .agg(F.sum(F.col("x") * F.col("p")).alias("inflow"))
        )
        return node_ids.join(flow, on="code", how="left").select(
            "code", (F.lit(1.0 / n) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("x")
        )

    done = 0
    while done < max_steps:
        new = x
        for _ in range(steps_per_checkpoint):
            new = step(new)
        new = cut_lineage(new)
        done += steps_per_checkpoint
        delta = new.join(x.select("code", F.col("x").alias("old")), on="code").agg(
            F.sum(F.abs(F.col("x") - F.col("old")))
        ).collect()[0][0]
        x = new
        if delta is None or delta < tolerance:
            break
    else:
        raise RuntimeError(f"scores still changed by {delta} after {done} steps")
    total = x.agg(F.sum("x")).collect()[0][0]
    return x.select("code", (F.col("x") / F.lit(total)).alias("score"))
