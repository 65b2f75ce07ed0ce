"""The route network: reachability in legs, airport importance, connected groups.

Nodes are the distinct non-NULL airport codes appearing as Origin or Dest
(exact text). Edges are aggregated once from the facts (one row per route),
and the iterative algorithms in ``contrail.operators.graph`` run on that
small edge table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.graph import connected_components, shortest_hops, weighted_page_rank
from contrail.sources import tables


def airport_nodes(facts: DataFrame) -> DataFrame:
    ends = facts.select(F.explode(F.array("Origin", "Dest")).alias("code"))
    return ends.where(F.col("code").isNotNull()).distinct()


def route_edges(facts: DataFrame, flown_only: bool = False) -> DataFrame:
    """Directed routes (src, dst) with their row counts ``w``."""
    rows = facts.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
    if flown_only:
        rows = rows.where(F.col("Cancelled") == 0)
    return rows.groupBy(F.col("Origin").alias("src"), F.col("Dest").alias("dst")).agg(F.count(F.lit(1)).alias("w"))


def busiest_origin(facts: DataFrame) -> str:
    """The Origin carried by the most rows; ties go to the smallest code."""
    top = (
        facts.where(F.col("Origin").isNotNull())
        .groupBy("Origin")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("Origin"))
        .limit(1)
        .collect()
    )
    return top[0].Origin


def route_hop_distance(facts: DataFrame, source: str | None = None) -> DataFrame:
    """Fewest flown legs from ``source`` (default: the busiest origin) to every reachable airport."""
    src = source if source is not None else busiest_origin(facts)
    return shortest_hops(route_edges(facts, flown_only=True), src)


def airport_rank_scores(facts: DataFrame, damping: float = 0.85) -> DataFrame:
    """Random-walk importance of every airport, weighted by flights between different airports."""
    weights = route_edges(facts).where(F.col("src") != F.col("dst"))
    return weighted_page_rank(weights, airport_nodes(facts), damping)


def route_components(facts: DataFrame) -> DataFrame:
    """Each airport's connected group, labelled by its smallest code, with the group size."""
    labels = connected_components(route_edges(facts), airport_nodes(facts))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, on="component").select("code", "component", "component_size")


# ---------------------------------------------------------------- stored-table forms


def route_hop_distance_from_tables(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    return route_hop_distance(tables.flights(spark, data_dir), source)


def airport_rank_scores_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_rank_scores(tables.flights(spark, data_dir))


def route_components_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_components(tables.flights(spark, data_dir))
