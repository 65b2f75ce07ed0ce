"""Deliveries that wait together are handled together, and each still has its own outcome."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from contrail.sources.schema import csv_line_schema, fact_schema
from contrail.streaming import facts, receiver, shards, summary
from contrail.streaming.runner import NOTICE_SCHEMA

DAYS = range(1, 13)


def loaded(day: int) -> dt.datetime:
    return dt.datetime(2001, 2, day)


def rows_of(spark, schema, made: list[dict]):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in made], schema)


def announce(spark, folder: str, schema, deliveries: dict[int, list[dict]]) -> str:
    """Land each delivery in a folder of its own and announce all of them at once."""
    for number, made in deliveries.items():
        rows_of(spark, schema, made).write.parquet(f"{folder}/landing/{number}")
    notices = [(number, f"{folder}/landing/{number}") for number in deliveries]
    spark.createDataFrame(notices, NOTICE_SCHEMA).write.parquet(f"{folder}/notices")
    return f"{folder}/notices"


@pytest.fixture()
def notices(spark, scratch) -> str:
    """Made-up flights: each delivery brings a file with one flight of 1 January, cancelled on even days, and one of its own day."""
    flight = {"Year": 2001, "Month": 1, "UniqueCarrier": "AA", "Origin": "ORD"}

    def delivery(day: int) -> list[dict]:
        own = flight | {"source_file": f"file-{day % 6}", "ingested_at": loaded(day)}
        return [own | {"DayofMonth": 1, "Cancelled": 1 - day % 2}, own | {"Month": 2, "DayofMonth": day, "Cancelled": 0}]

    return announce(spark, scratch, fact_schema(), {day: delivery(day) for day in DAYS})


def steps(folder: str) -> int:
    return len(list(Path(folder).glob("batch_id=*")))


def test_every_waiting_delivery_emits_its_monthly_counts(spark, scratch, notices):
    facts.monthly_counts_stream(spark, notices, f"{scratch}/updates", f"{scratch}/state", f"{scratch}/checkpoint")
    emitted = spark.read.parquet(f"{scratch}/updates").where("Month = 1").orderBy("ingested_at").collect()
    assert [(r.ingested_at, r.nb_cancelled, r.nb_fligts) for r in emitted] == [(loaded(d), d // 2, d) for d in DAYS]
    assert steps(f"{scratch}/updates") == 1


def test_an_alert_names_the_waiting_delivery_that_crossed(spark, scratch, notices):
    facts.cancel_alerts_stream(spark, notices, f"{scratch}/alerts", f"{scratch}/state", f"{scratch}/checkpoint")
    alerts = [(r.flight_date, r.nb_cancelled, r.nb_fligts, r.alert_time) for r in facts.raised_alerts(spark, f"{scratch}/alerts").collect()]
    assert alerts == [(dt.date(2001, 1, 1), 2, 4, loaded(4))]
    assert steps(f"{scratch}/alerts") == 1


def test_small_shard_files_are_ingested_together(spark, scratch):
    for number in DAYS:
        line = {"source_file": f"file-{number}", "line_no": 1, "line": ",".join(["1"] * 31), "arrived_at": loaded(number)}
        rows_of(spark, csv_line_schema(), [line]).write.parquet(f"{scratch}/landing/{number}")
    shards.ingest_shard_stream(spark, f"{scratch}/landing", f"{scratch}/facts", f"{scratch}/bad", f"{scratch}/checkpoint")
    assert sorted(r.arrived_at for r in shards.ingested_facts(spark, f"{scratch}/facts").collect()) == [loaded(d) for d in DAYS]
    assert steps(f"{scratch}/facts") == 1


def test_waiting_change_versions_are_one_commit(spark, scratch):
    made = {n: [{"source_file": f"file-{n}", "Year": n, "_change_type": "insert", "_commit_version": n}] for n in DAYS}
    notices = announce(spark, scratch, receiver.change_schema(), made)
    copy = receiver.receiver_sync_stream(spark, notices, f"{scratch}/copy", f"{scratch}/checkpoint")
    assert sorted(r.Year for r in copy.current().collect()) == list(DAYS)
    assert [c.label for c in copy.table.commits()] == ["0", "12"]


def test_the_summary_after_each_waiting_delivery_can_be_read(spark, scratch, notices):
    store = summary.summary_upsert_stream(spark, notices, scratch, f"{scratch}/checkpoint")
    january = [store.at(loaded(day)).where("Month = 1").collect()[0] for day in (3, 8, 12)]
    # From the seventh delivery on, each replaces an earlier one of the same file.
    assert [(r.nb_cancelled, r.nb_fligts) for r in january] == [(1, 3), (3, 6), (3, 6)]
    assert sorted(store.at(loaded(12)).collect()) == sorted(store.current().collect())
    assert steps(store.versions) == 1


def test_waiting_deliveries_are_compared_for_repeats_at_once(spark, scratch, notices):
    facts.delivery_dedup_stream(spark, notices, f"{scratch}/out", f"{scratch}/checkpoint")
    stored = facts.first_arrivals(spark, f"{scratch}/out").where("Month = 1").collect()
    # The second delivery of a file repeats its flight of 1 January.
    assert sorted(r.ingested_at for r in stored) == [loaded(d) for d in range(1, 7)]
    assert steps(f"{scratch}/out") == 1
    assert not list(Path(scratch).glob("out/*/source_file=*"))


def test_each_waiting_delivery_has_its_own_watermark(spark, scratch, notices):
    facts.late_row_drop_stream(
        spark, notices, f"{scratch}/counts", f"{scratch}/late", f"{scratch}/state", f"{scratch}/checkpoint", lateness_days=34
    )
    # The flight of 1 January is late once an earlier delivery had one of 5 February.
    late = spark.read.parquet(f"{scratch}/late").collect()
    assert sorted(r.ingested_at for r in late) == [loaded(d) for d in range(6, 13)]
    assert steps(f"{scratch}/counts") == 1
