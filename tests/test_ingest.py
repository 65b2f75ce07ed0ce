from __future__ import annotations

import datetime as dt

import pytest
from contrail.sources import tables
from tests.oracle import rows_of_spark


def _lines(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string, arrived_at timestamp")


HEADER = ("Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,FlightNum,TailNum,"
          "ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,TaxiOut,Cancelled,"
          "CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,LateAircraftDelay,IsArrDelayed,"
          "IsDepDelayed")
ROW = "1995,3,{d},5,NA,9O0,NA,1010,AA,12,\"N1\",NA,70,NA,NA,NA,AAA,BBB,300,NA,NA,1,NA,0,NA,NA,NA,NA,NA,NO,NO\r"


def test_parse_types_fields_and_drops_headers(spark):
    t = dt.datetime(1995, 4, 3)
    lines = _lines(spark, [("f1", 1, HEADER, t), ("f1", 2, ROW.format(d=1), t), ("f1", 3, "", t),
                           ("f1", 4, "1995,3,1,5", t)])
    from contrail.sources.shards import malformed_lines, parse_lines

    rows = parse_lines(lines).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.Year, r.CRSDepTime, r.TailNum, r.DepTime, r.IsDepDelayed) == (1995, None, "N1", "NA", "NO")
    assert sorted((m.line_no, m.field_count) for m in malformed_lines(lines).collect()) == [(3, 1), (4, 4)]


def test_parse_can_keep_headers_and_read_na_as_null(spark):
    t = dt.datetime(1995, 4, 3)
    lines = _lines(spark, [("f1", 1, HEADER, t), ("f1", 2, ROW.format(d=1), t)])
    from contrail.sources.shards import parse_lines

    raw = sorted(parse_lines(lines, drop_header=False).collect(), key=lambda r: r.line_no)
    assert [(r.line_no, r.Year, r.UniqueCarrier) for r in raw] == [(1, None, "UniqueCarrier"), (2, 1995, "AA")]
    (r,) = parse_lines(lines, na_as_null=True).collect()
    assert (r.DepTime, r.ArrDelay, r.CancellationCode, r.TailNum) == (None, None, None, "N1")


def test_shard_files_read_by_position_like_their_lines(spark, scratch):
    import os

    from contrail.sources.files import read_shard_files, sample_shard_schema
    from contrail.sources.schema import SOURCE_NAMES
    from contrail.sources.shards import parse_lines

    shard_a = [HEADER, ROW.format(d=1), ROW.format(d=2)]
    shard_b = [ROW.format(d=3), ROW.format(d=3).replace("AA", "NA")]
    folder = os.path.join(scratch, "landed")
    os.makedirs(folder)
    for name, body in (("a.csv", shard_a), ("b.csv", shard_b + ["1995,3,4,5"])):
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("\n".join(body) + "\n")
    got = read_shard_files(spark, folder)
    assert got.columns == SOURCE_NAMES + ["source_file", "ingested_at"]
    t = dt.datetime(1995, 4, 3)
    lines = _lines(spark, [("f", i, text, t) for i, text in enumerate(shard_a + shard_b, start=1)])
    good = got.where("CRSArrTime IS NOT NULL").select(*SOURCE_NAMES)
    assert rows_of_spark(good) == rows_of_spark(parse_lines(lines).select(*SOURCE_NAMES))
    (short,) = got.where("CRSArrTime IS NULL").collect()  # the truncated line: missing fields are NULL
    assert (short.Year, short.Month, short.DayofMonth, short.DayOfWeek, short.UniqueCarrier) == (1995, 3, 4, 5, None)
    assert {r.source_file.rsplit("/", 1)[-1] for r in got.select("source_file").distinct().collect()} == {"a.csv",
                                                                                                         "b.csv"}
    raw = read_shard_files(spark, folder, drop_header=False)
    assert raw.count() == got.count() + 1
    inferred = sample_shard_schema(spark, os.path.join(folder, "a.csv"))
    assert [f.name for f in inferred.fields] == SOURCE_NAMES
    assert inferred["Year"].dataType.simpleString() == "int"


def test_schema_inference_with_a_repeated_header_line(spark):
    from contrail.sources.shards import infer_field_types

    t = dt.datetime(1995, 4, 3)
    lines = _lines(spark, [("f", 1, "Year,Name", t), ("f", 1, "Year,Name", t), ("f", 2, "1995,x", t)])
    got = sorted(tuple(r) for r in infer_field_types(lines).collect())
    assert got == [(1, "Year", "int"), (2, "Name", "string")]


def test_integers_with_a_line_break_are_not_exact(spark):
    from contrail.functions.parsing import exact_int

    texts = spark.createDataFrame([("12",), ("12\n",), ("12\r",), ("-3",)], "s string")
    assert [r[0] for r in texts.select(exact_int("s")).collect()] == [12, None, None, -3]
