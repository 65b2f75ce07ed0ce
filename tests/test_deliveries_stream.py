from __future__ import annotations

from contrail.session import fresh_path
from contrail.streaming.runner import NOTICE_SCHEMA, run_deliveries


def test_delivery_of_many_files_is_handled_whole_and_in_order(spark):
    landing, notices, checkpoint = (fresh_path(spark, name) for name in ("landing", "notices", "checkpoint"))
    seen = []

    def handle(rows, step):
        seen.append((step, sorted(r.id for r in rows.collect())))

    def announce(*deliveries):
        rows = [(n, f"{landing}/{n}") for n in deliveries]
        spark.createDataFrame(rows, NOTICE_SCHEMA).write.mode("append").parquet(notices)

    for n in (1, 2, 3):
        spark.range(n * 10, n * 10 + 4, numPartitions=3).write.parquet(f"{landing}/{n}")
    schema = spark.range(0).schema
    announce(2, 1, 2)
    run_deliveries(spark, notices, schema, handle, checkpoint, deliveries_per_step=1)
    announce(3)
    run_deliveries(spark, notices, schema, handle, checkpoint, deliveries_per_step=1)
    assert seen == [(1, [10, 11, 12, 13]), (2, [20, 21, 22, 23]), (3, [30, 31, 32, 33])]
