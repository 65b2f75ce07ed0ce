"""Approximate answers in bounded memory: distinct counts, quantiles, samples, heavy hitters.

Each estimate is a built-in Spark aggregate with a stated error:

* distinct aircraft: HyperLogLog++ (``approx_count_distinct``), 1% relative
  standard deviation, a few kilobytes of state per group;
* delay quantiles: the Greenwald-Khanna sketch behind ``percentile_approx``,
  rank error at most n / accuracy;
* sampled rates: Bernoulli sampling of rows with a seed, so a rerun on the
  same files draws the same sample;
* busy routes: routes are counted with partial (map-side) aggregation, so
  each task holds one counter per route it has seen, bounded by the route
  network, not the number of flights; the threshold on the share of all
  flights is applied with a window over the per-route counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.parsing import exact_int
from contrail.sources import tables


def approx_distinct_tails(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct aircraft (non-NULL TailNum, exact text) per carrier and year."""
    g = facts.groupBy("Year", "UniqueCarrier").agg(
        F.count(F.lit(1)).alias("nb_fligts"), F.approx_count_distinct("TailNum", rsd).cast("double").alias("approx_tails")
    )
    return g.select(F.col("Year").alias("year"), "UniqueCarrier", "nb_fligts", "approx_tails")


def arrival_delay_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival delay per carrier and year."""
    rows = facts.select("Year", "UniqueCarrier", exact_int("ArrDelay").alias("delay"))
    g = rows.groupBy("Year", "UniqueCarrier").agg(
        F.count("delay").alias("n_values"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select(
        F.col("Year").alias("year"),
        "UniqueCarrier",
        "n_values",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def sampled_cancel_rate(facts: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each year's cancellation rate estimated from a random sample of stored rows.

    A row is chosen by a hash of the seed, its file and its place in the file, so the same seed
    gives the same sample however the scan is split. ``facts`` is a scan of Parquet files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    chosen = F.pmod(place, F.lit(1_000_000)) < F.lit(round(fraction * 1_000_000))
    kept = facts.where(F.col("Year").isNotNull() & chosen).select("Year", "Cancelled")
    g = kept.groupBy("Year").agg(F.count(F.lit(1)).alias("sampled_rows"), F.sum("Cancelled").alias("c"))
    return g.select(
        F.col("Year").alias("year"),
        "sampled_rows",
        (F.lit(100.0) * F.coalesce(F.col("c"), F.lit(0)) / F.col("sampled_rows")).alias("est_percent_cancelled"),
    )


def route_heavy_hitters(facts: DataFrame, phi: float = 0.005) -> DataFrame:
    """Routes carrying more than ``phi`` of all flights with both ends known, with their counts."""
    routes = (
        facts.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
        .groupBy("Origin", "Dest")
        .agg(F.count(F.lit(1)).alias("est_flights"))
    )
    total = routes.agg(F.sum("est_flights")).scalar()
    return routes.where(F.col("est_flights") > F.lit(phi) * total)


ROUTE_HEAVY_HITTERS_SQL = """
WITH r AS (SELECT Origin, Dest, count(*) AS est_flights FROM flight_raw
           WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY Origin, Dest)
SELECT * FROM r WHERE est_flights > 0.005 * (SELECT sum(est_flights) FROM r)
"""


# ---------------------------------------------------------------- stored-table forms


def approx_distinct_tails_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_tails(tables.flights(spark, data_dir))


def arrival_delay_quantiles_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_delay_quantiles(tables.flights(spark, data_dir))


def sampled_cancel_rate_from_tables(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return sampled_cancel_rate(tables.flights(spark, data_dir), fraction, seed)


def route_heavy_hitters_from_tables(spark: SparkSession, data_dir: str, phi: float = 0.005) -> DataFrame:
    return route_heavy_hitters(tables.flights(spark, data_dir), phi)
