from __future__ import annotations

import tempfile
from datetime import datetime

from contrail.streaming.summary import StreamingSummary

SCHEMA = "source_file string, ingested_at timestamp, Year int, Month int, Origin string, UniqueCarrier string, Cancelled int"


def _batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _summary(store):
    rows = [
        (r.year, r.Month, r.Origin, r.UniqueCarrier, r.nb_cancelled, r.nb_fligts, r.canceled_rank)
        for r in store.current().collect()
    ]
    return sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2]))


def test_replayed_batch_still_drops_months_of_replaced_delivery(spark):
    store = StreamingSummary(spark, tempfile.mkdtemp(prefix="summary-stream-"))
    first = datetime(2020, 1, 1)
    second = datetime(2020, 2, 1)
    store.merge(
        _batch(
            spark,
            [
                ("a.parquet", first, 1999, 1, "ORD", "AA", 1),
                ("a.parquet", first, 1999, 1, "ORD", "AA", 0),
                ("a.parquet", first, 1999, 2, "ORD", "AA", 0),
                ("b.parquet", first, 1999, 2, "SFO", "UA", 1),
                ("b.parquet", first, 1999, None, "SFO", "UA", 1),
            ],
        ),
        0,
    )
    assert _summary(store) == [
        (1999, 1, "ORD", "AA", 1, 2, 1),
        (1999, 2, "ORD", "AA", 0, 1, 2),
        (1999, 2, "SFO", "UA", 1, 1, 1),
        (1999, None, "SFO", "UA", 1, 1, 1),
    ]
    # File a is delivered again with only February rows; the batch runs twice, as
    # after a failure between its writes. January must disappear both times.
    redelivery = _batch(spark, [("a.parquet", second, 1999, 2, "ORD", "AA", 1)])
    want = [
        (1999, 2, "ORD", "AA", 1, 1, 1),
        (1999, 2, "SFO", "UA", 1, 1, 1),
        (1999, None, "SFO", "UA", 1, 1, 1),
    ]
    store.merge(redelivery, 1)
    assert _summary(store) == want
    store.merge(redelivery, 1)
    assert _summary(store) == want
