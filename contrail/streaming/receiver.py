"""Receiving side of a shared table kept current from a stream of change versions.

Each change version lands as a folder of any number of files and is announced by a notice, possibly
more than once. The versions above the last applied one are applied whole, in order, and the new
version is recorded with the copy. A repeated notice or a restart finds its versions already applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from contrail.plans.sharing import SharedCopy
from contrail.sources.schema import source_schema
from contrail.streaming.runner import run_deliveries

SHARED_COLUMNS = [f.name for f in source_schema().fields] + ["source_file"]


def change_schema() -> StructType:
    return StructType(
        source_schema().fields
        + [
            StructField("source_file", StringType(), True),
            StructField("_change_type", StringType(), True),
            StructField("_commit_version", LongType(), True),
        ]
    )


def receiver_sync_stream(spark: SparkSession, notices: str, copy_folder: str, checkpoint: str) -> SharedCopy:
    """Apply every announced change version once, in order, to the shared copy."""
    copy = SharedCopy(spark, copy_folder, SHARED_COLUMNS)
    copy.bootstrap(spark.createDataFrame([], source_schema().add("source_file", StringType())), version=0)

    def apply(changes: DataFrame, step: int) -> None:
        copy.apply(changes)

    run_deliveries(spark, notices, change_schema(), apply, checkpoint)
    return copy
