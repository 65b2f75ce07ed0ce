from __future__ import annotations

import datetime as dt

import pytest
from contrail.sources import tables
from tests.oracle import rows_of_spark


def t(day: int) -> dt.datetime:
    return dt.datetime(2007, 3, day)


def test_change_feed_of_duplicates(spark):
    # old a, a, b; new a, c: delete a once, delete b, insert c
    from contrail.operators.multiset import apply_changes, change_rows

    old = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "x string")
    new = spark.createDataFrame([("a",), ("c",), (None,)], "x string")
    ch = change_rows(old, new, ["x"], 7)
    assert sorted((r.x, r._change_type, r._commit_version) for r in ch.collect()) == [
        ("a", "delete", 7), ("b", "delete", 7), ("c", "insert", 7)]
    assert rows_of_spark(apply_changes(old, ch, ["x"])) == rows_of_spark(new)
