from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from contrail.operators.layout import compacted, sort_count_for
from contrail.plans import layout_timings
from contrail.sources import tables
from contrail.sources.schema import SOURCE_NAMES
from tests.oracle import plan_text


def tables_like(spark, pairs):
    base = spark.createDataFrame(pairs, "UniqueCarrier string, TailNum string")
    out = base
    from contrail.sources.schema import SOURCE_COLUMNS

    for name, kind in SOURCE_COLUMNS:
        if name not in ("UniqueCarrier", "TailNum"):
            out = out.withColumn(name, F.lit(None).cast(kind))
    return out.select(*SOURCE_NAMES)


def _files_hit(ranges, column, value):
    return sum(1 for r in ranges if r[f"{column}_min"] is not None and r[f"{column}_min"] <= value <= r[f"{column}_max"])


def test_each_dashboard_query_is_timed_on_each_layout(spark, odd_dir):
    timings = layout_timings.layout_query_timings_from_tables(spark, odd_dir).collect()
    assert len({(r.layout, r.query_name) for r in timings}) == len(timings) == 24
    assert {r.fact_rows for r in timings} == {tables.flights(spark, odd_dir).count()}
    assert all(r.median_seconds > 0 for r in timings)
    assert len({(r.query_name, r.result_rows) for r in timings}) == 6


def test_compaction_moves_no_row_between_tasks(spark, scratch):
    spark.range(1000, numPartitions=8).write.parquet(f"{scratch}/many")
    merged = compacted(spark.read.parquet(f"{scratch}/many").coalesce(8), 1)
    assert merged.rdd.getNumPartitions() == 1 and "Exchange" not in plan_text(merged)


def test_layouts_are_sorted_in_memory():
    """Two hundred million rows take few bytes when they are stored, but not in the tasks that sort them."""
    assert sort_count_for(200_000_000) == 200 and sort_count_for(0) == 1
