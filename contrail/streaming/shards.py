"""Continuous ingestion of landed CSV shard deliveries.

Each landed file holds the lines of one delivery (source_file, line_no,
line, arrived_at) under a declared schema. Every micro-batch is parsed
exactly as the batch loader parses (headers dropped, malformed lines to
quarantine) and both outputs are written to the micro-batch's own folder,
so a replayed micro-batch overwrites itself and each delivery is appended
exactly once across stops and restarts. A re-delivered file is a new
delivery and is appended again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.sources.schema import PARSED_NAMES, csv_line_schema
from contrail.sources.shards import malformed_lines, parse_lines
from contrail.streaming.runner import batch_folder, delivery_stream, run_until_drained


def ingest_shard_stream(
    spark: SparkSession,
    landing: str,
    facts_path: str,
    quarantine_path: str,
    checkpoint: str,
    batch_bytes: int = 1024**3,
) -> None:
    """Ingest every delivery landed so far; resumable from ``checkpoint``."""

    def write(df: DataFrame, batch_id: int) -> None:
        malformed_lines(df).write.mode("overwrite").parquet(batch_folder(quarantine_path, batch_id))
        parse_lines(df).write.mode("overwrite").parquet(batch_folder(facts_path, batch_id))

    stream = delivery_stream(spark, landing, csv_line_schema(), batch_bytes)
    run_until_drained(stream.writeStream.foreachBatch(write), checkpoint)


def ingested_facts(spark: SparkSession, facts_path: str) -> DataFrame:
    """The facts appended by the stream so far."""
    from contrail.plans.ingest import parsed_schema

    return spark.read.schema(parsed_schema()).parquet(facts_path).select(*PARSED_NAMES)
