"""Reading landed deliveries as a stream and running a query until the landing is drained.

Deliveries land as files in a folder; Structured Streaming's file source
picks them up in arrival (modification-time) order, a bounded number of bytes per
micro-batch, so that many small files cost no more than a few large ones. Queries run
with the ``availableNow`` trigger: they process everything landed so far, in as many
micro-batches as the bound allows, then stop. Progress lives in the checkpoint folder, so
the next run (after new files land, or after a crash) continues exactly where the last
committed micro-batch ended.

Jobs whose result depends on whole deliveries, or on their order, read notices instead: one row
(delivery, folder) for each folder, written after all its files have landed. ``delivery`` is a number that grows with
delivery time. A folder may hold several deliveries; the number is then that of its last one. However many files a
delivery has, its rows are handled together. Jobs tell the deliveries of a step apart by their rows.

Sinks that write from ``foreachBatch`` write each micro-batch to a folder
named by its batch id and overwrite it: a micro-batch replayed after a
failure replaces its own earlier output instead of adding to it, which
together with the checkpoint gives exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from contrail.session import path_exists

NOTICE_SCHEMA = "delivery bigint, folder string"


def delivery_stream(spark: SparkSession, landing: str, schema: StructType, batch_bytes: int = 1024**3) -> DataFrame:
    """Stream of rows from Parquet files landing under ``landing`` (any sub-folder), oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def run_until_drained(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Start ``writer`` on everything landed so far and wait until it has been processed."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_deliveries(
    spark: SparkSession,
    notices: str,
    schema: StructType,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    deliveries_per_step: int = 1024,
) -> None:
    """Call ``handle(rows, step)`` on the deliveries announced since the last run, oldest first.

    Each step reads whole deliveries and is numbered by its latest one. After a stop, the steps of the
    unfinished micro-batch are repeated with the same numbers and the same rows. ``rows`` are read from the landed
    files whenever they are used, so a step needs no memory for them.
    """

    def announced(df: DataFrame, batch_id: int) -> None:
        found = sorted({(notice.delivery, notice.folder) for notice in df.collect()})
        for start in range(0, len(found), deliveries_per_step):
            step = found[start : start + deliveries_per_step]
            rows = spark.read.schema(schema).parquet(*[folder for _, folder in step])
            handle(rows, step[-1][0])

    stream = spark.readStream.schema(NOTICE_SCHEMA).parquet(notices)
    run_until_drained(stream.writeStream.foreachBatch(announced), checkpoint)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id:012d}"


def previous_step(spark: SparkSession, root: str, step: int, schema: StructType | str) -> DataFrame:
    """What the last step before ``step`` wrote under ``root``; no rows if there is none."""
    if path_exists(spark, root):
        steps = spark.read.parquet(root).select("batch_id").where(F.col("batch_id") < step)
        last = steps.agg(F.max("batch_id")).collect()[0][0]
        if last is not None:
            return spark.read.schema(schema).parquet(batch_folder(root, last))
    return spark.createDataFrame([], schema)
