"""Per-column statistics of a table, computed in one scan.

All aggregates of all columns go into a single ``agg``; the one-row result is
turned into one row per column with ``explode`` on the JVM side, so nothing
but the final rows reaches the driver. Distinct counts use HyperLogLog++ with
1% relative standard deviation; every other figure is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def column_statistics(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """column_name, data_type, row_count, null_count, min/max as text, max_length, distinct_count."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    entries = []
    for i, name in enumerate(columns):
        dtype = df.schema[name].dataType
        c = F.col(name)
        is_text = isinstance(dtype, StringType)
        aggs += [
            F.count_if(c.isNull()).alias(f"__n{i}"),
            F.min(c).cast("string").alias(f"__lo{i}"),
            F.max(c).cast("string").alias(f"__hi{i}"),
            (F.max(F.length(c)) if is_text else F.lit(None).cast("int")).alias(f"__len{i}"),
            F.approx_count_distinct(c, rsd).alias(f"__d{i}"),
        ]
        entries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(dtype.simpleString()).alias("data_type"),
                F.col("__rows").alias("row_count"),
                F.col(f"__n{i}").alias("null_count"),
                F.col(f"__lo{i}").alias("min_value"),
                F.col(f"__hi{i}").alias("max_value"),
                F.col(f"__len{i}").cast("int").alias("max_length"),
                F.col(f"__d{i}").alias("distinct_count"),
            )
        )
    one_row = df.agg(*aggs)
    return one_row.select(F.explode(F.array(*entries)).alias("s")).select("s.*")
