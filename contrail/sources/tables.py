"""Readers for the stored input tables.

Every table is a Parquet dataset named ``<name>.parquet`` inside a data folder
that callers pass in. Readers are lazy: column pruning and predicate pushdown
happen when a query selects and filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scanned fact table: 31 source columns, source_file, ingested_at."""
    return read_table(spark, data_dir, "flight_raw")


def airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier dimension: UniqueCode, Description."""
    return read_table(spark, data_dir, "airlines")


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport dimension: iata, name, airport, city, state, country, lat, lon."""
    return read_table(spark, data_dir, "airports")


def shard_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of landed CSV shards: source_file, line_no, line, arrived_at."""
    return read_table(spark, data_dir, "flight_csv")


def share_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Administration log of data sharing."""
    return read_table(spark, data_dir, "share_log")


def access_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level access rules: principal, state."""
    return read_table(spark, data_dir, "access_rules")
