from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from contrail.plans import refresh as M
from contrail.sources.schema import SOURCE_NAMES, source_schema
from tests.oracle import assert_same_rows


def test_refreshed_summary_matches_sql(spark, odd_dir):
    assert_same_rows(M.refresh_summary_from_landing_from_tables(spark, odd_dir), odd_dir, M.REFRESH_SUMMARY_FROM_LANDING_SQL)


def day(n: int) -> dt.datetime:
    return dt.datetime(2003, 5, n)


@pytest.fixture(scope="module")
def loaded(spark):
    """Made-up flights of three files, one row each, in the months 1 to 3 of 2003."""
    rows = [("a", day(1), 1), ("b", day(1), 2), ("c", day(4), 3)]
    df = spark.createDataFrame(rows, "source_file string, ingested_at timestamp, Month int")
    given = {"Year": F.lit(2003), "Month": F.col("Month"), "Origin": F.lit("AAA"), "UniqueCarrier": F.lit("XX"), "Cancelled": F.lit(0)}
    columns = [given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in source_schema()]
    return df.select(*columns, "source_file", "ingested_at")


def line(month: int, cancelled: int) -> str:
    values = {"Year": "2003", "Month": str(month), "Origin": "AAA", "UniqueCarrier": "XX", "Cancelled": str(cancelled)}
    return ",".join(values.get(name, "1") for name in SOURCE_NAMES)


@pytest.fixture(scope="module")
def landed(spark):
    """Made-up landed lines: a is delivered again for another month, b only with junk, and c was loaded later than it landed."""
    rows = [("a", 1, line(3, 1), day(2)), ("b", 1, "junk", day(1)), ("c", 1, line(1, 1), day(3))]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string, arrived_at timestamp")


def months(df) -> list[tuple]:
    return sorted((r.Month, r.nb_cancelled, r.nb_fligts) for r in df.collect())


def test_refresh_takes_each_delivery_once_and_recomputes_only_its_months(spark, loaded, landed, scratch):
    job = M.SummaryRefresh(spark, scratch)
    assert months(job.run(loaded, landed.limit(0))) == [(1, 0, 1), (2, 0, 1), (3, 0, 1)]
    job.take_in(loaded, landed.where("source_file != 'b'"))
    assert job.follow() == 2
    assert months(job.run(loaded, landed)) == [(3, 1, 2)]
    changed = [(r._commit_version, r._change_type, r.Month) for r in job.changes(2).collect()]
    assert sorted(changed) == [(2, "delete", 1), (2, "delete", 3), (2, "insert", 3), (3, "delete", 2)]
    assert [r.line for r in spark.read.parquet(job.quarantine).collect()] == ["junk"]
    before = job.facts.commits(), job.summary.commits()
    job.run(loaded, landed)
    assert (job.facts.commits(), job.summary.commits()) == before
