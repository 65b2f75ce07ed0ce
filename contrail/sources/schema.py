"""Declared schemas of the flight tables.

The fact table has 31 source columns in the order of the delivered CSV shards.
Numbers that may be missing are delivered as text with an ``NA`` marker, so
they are declared ``string``; ``clean_flight_facts`` turns them into integers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 31 source columns of a flight record, in file order, with their declared types.
SOURCE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Year", "int"),
    ("Month", "int"),
    ("DayofMonth", "int"),
    ("DayOfWeek", "int"),
    ("DepTime", "string"),
    ("CRSDepTime", "int"),
    ("ArrTime", "string"),
    ("CRSArrTime", "int"),
    ("UniqueCarrier", "string"),
    ("FlightNum", "int"),
    ("TailNum", "string"),
    ("ActualElapsedTime", "string"),
    ("CRSElapsedTime", "int"),
    ("AirTime", "string"),
    ("ArrDelay", "string"),
    ("DepDelay", "string"),
    ("Origin", "string"),
    ("Dest", "string"),
    ("Distance", "string"),
    ("TaxiIn", "string"),
    ("TaxiOut", "string"),
    ("Cancelled", "int"),
    ("CancellationCode", "string"),
    ("Diverted", "int"),
    ("CarrierDelay", "string"),
    ("WeatherDelay", "string"),
    ("NASDelay", "string"),
    ("SecurityDelay", "string"),
    ("LateAircraftDelay", "string"),
    ("IsArrDelayed", "string"),
    ("IsDepDelayed", "string"),
)

SOURCE_NAMES: list[str] = [name for name, _ in SOURCE_COLUMNS]

# Source columns plus the load columns of the scanned fact table.
FACT_NAMES: list[str] = SOURCE_NAMES + ["source_file", "ingested_at"]

# Source columns plus the shard-line columns of a parse result.
PARSED_NAMES: list[str] = SOURCE_NAMES + ["source_file", "line_no", "arrived_at"]

# Summary table shared with recipients: grain (year, Month, Origin, UniqueCarrier).
SUMMARY_NAMES: list[str] = [
    "year",
    "Month",
    "Origin",
    "UniqueCarrier",
    "nb_cancelled",
    "nb_fligts",
    "percent_cancelled",
    "canceled_rank",
]

_TYPES = {"int": IntegerType(), "string": StringType()}


def source_schema() -> StructType:
    """The 31-column declared schema of a flight record."""
    return StructType([StructField(n, _TYPES[t], True) for n, t in SOURCE_COLUMNS])


def fact_schema() -> StructType:
    """Declared schema of the scanned fact table (source columns + load columns)."""
    return StructType(
        source_schema().fields
        + [
            StructField("source_file", StringType(), True),
            StructField("ingested_at", TimestampType(), True),
        ]
    )


def csv_line_schema() -> StructType:
    """Schema of landed shard lines: one row per line of a delivered file."""
    return StructType(
        [
            StructField("source_file", StringType(), True),
            StructField("line_no", LongType(), True),
            StructField("line", StringType(), True),
            StructField("arrived_at", TimestampType(), True),
        ]
    )


def summary_schema() -> StructType:
    """Typed schema of the monthly origin-carrier summary table."""
    return StructType(
        [
            StructField("year", IntegerType(), True),
            StructField("Month", IntegerType(), True),
            StructField("Origin", StringType(), True),
            StructField("UniqueCarrier", StringType(), True),
            StructField("nb_cancelled", LongType(), True),
            StructField("nb_fligts", LongType(), True),
            StructField("percent_cancelled", DoubleType(), True),
            StructField("canceled_rank", IntegerType(), True),
        ]
    )


def summary_ddl() -> str:
    """Column list of the summary table as DDL text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in summary_schema().fields)


def source_ddl() -> str:
    """Column list of the 31 source columns as DDL text."""
    return ", ".join(f"`{n}` {t}" for n, t in SOURCE_COLUMNS)
