"""Reading CSV shard files where they land, without the line table.

``read_shard_files`` is the positional scan of a folder of shards: every file
is read under the declared 31-column schema, without a header, and a field
that does not parse becomes NULL (Spark's permissive mode) while the rest of
its row is kept. Header lines are recognised by their text and dropped unless
the caller keeps them. Each row carries its file path and the file's
modification time, the delivery it came from.

``sample_shard_schema`` infers column names and types from a single shard, so
the schema can be imposed on every shard without a typing pass over all of
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.sources.schema import source_schema

# Reader options for delivered shards: no header, fields kept with their blanks, RFC 4180 quotes.
SHARD_CSV_OPTIONS = {
    "header": "false",
    "mode": "PERMISSIVE",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_shard_files(
    spark: SparkSession, path: str, schema: StructType | None = None, drop_header: bool = True
) -> DataFrame:
    """Rows of every CSV shard under ``path`` by position: 31 columns, source_file, ingested_at."""
    s = schema if schema is not None else source_schema()
    rows = spark.read.schema(s).options(**SHARD_CSV_OPTIONS).csv(path)
    names = [f.name for f in s.fields]
    if drop_header and "UniqueCarrier" in names:
        # A header read by position leaves its text in the text columns.
        rows = rows.where(~F.coalesce(F.col("UniqueCarrier") == F.lit("UniqueCarrier"), F.lit(False)))
    return rows.select(
        *names,
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("ingested_at"),
    )


def sample_shard_schema(spark: SparkSession, shard_path: str) -> StructType:
    """Column names and types inferred from one shard file that starts with a header line."""
    return spark.read.options(header="true", inferSchema="true", escape='"').csv(shard_path).schema

