"""How long the dashboard's queries take on each stored layout of the facts, to choose the one to query."""

from __future__ import annotations

import statistics
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans import reports
from contrail.plans.storage import FACT_LAYOUTS, Warehouse, store_star_schema
from contrail.sources import tables

TIMINGS = "layout string, query_name string, fact_rows bigint, result_rows bigint, median_seconds double, cores int"


def dashboard_queries(airlines: DataFrame, airports: DataFrame, year: int) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """The dashboard's queries by name, each a function of the facts."""
    return {
        "total_flights": reports.total_flights,
        "flights_in_year": lambda facts: reports.flights_in_year(facts, year),
        "available_years": reports.available_years,
        "worst_carriers": lambda facts: reports.worst_carriers(facts, airlines, year),
        "worst_carriers_by_month": lambda facts: reports.worst_carriers_by_month(facts, airlines, year),
        "worst_airports": lambda facts: reports.worst_airports(facts, airports, year),
    }


def timed(query: Callable[[], DataFrame], runs: int = 3) -> tuple[int, float]:
    """Result rows and median seconds of ``query``, after one run that is not measured.

    Every run plans the query anew, reads the stored files and computes all rows and columns; the results, a few rows each, are
    counted where they arrive.
    """
    seconds, rows = [], 0
    for _ in range(runs + 1):
        start = time.perf_counter()
        rows = len(query().collect())
        seconds.append(time.perf_counter() - start)
    return rows, statistics.median(seconds[1:])


def layout_query_timings(wh: Warehouse, year: int = reports.DEFAULT_YEAR, runs: int = 3) -> DataFrame:
    """One row per layout and dashboard query over the star schema stored in ``wh``."""
    queries = dashboard_queries(wh.table("airlines"), wh.table("airports"), year)
    cores = wh.spark.sparkContext.defaultParallelism
    found = []
    for layout in FACT_LAYOUTS:
        size = wh.table(layout).agg(F.count(F.lit(1))).first()[0]
        found += [(layout, name, size, *timed(lambda query=query: query(wh.table(layout)), runs), cores) for name, query in queries.items()]
    return wh.spark.createDataFrame(found, TIMINGS)


def layout_query_timings_from_tables(spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Store the facts in the four layouts, then time the queries on each."""
    wh = Warehouse(spark, f"flights_layouts_{uuid.uuid4().hex[:8]}")
    store_star_schema(wh, tables.flights(spark, data_dir), tables.airports(spark, data_dir), tables.airlines(spark, data_dir))
    return layout_query_timings(wh, year)
