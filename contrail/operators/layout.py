"""Physical layouts of a table: compaction, Z-order and key clustering.

Every layout job rewrites rows without changing their multiset. Rewrites go
to a new location; the caller switches the table to it only after the
written row count has been checked (see ``contrail.plans.storage``).

The number of output files is set before the write: compaction merges neighbouring
partitions of the scan, which moves no row between tasks, and clustered layouts use ``repartitionByRange``, where each task receives one
contiguous key range, so each output file covers a narrow slice of the keys
and Parquet min/max statistics let filters skip it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024
MAX_ROWS_PER_FILE = 60_000
# A task sorts this many rows of the facts in memory (about half a GB); more would go through its disk.
ROWS_PER_SORT = 1_000_000


def stored_bytes(df: DataFrame) -> int:
    """Total size of the distinct files a file-based DataFrame reads."""
    sizes = df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s")).distinct()
    total = sizes.agg(F.sum("s")).collect()[0][0]
    return int(total or 0)


def file_count_for(total_bytes: int, target_bytes: int = DEFAULT_TARGET_BYTES) -> int:
    return max(1, math.ceil(total_bytes / target_bytes))


def sort_count_for(rows: int) -> int:
    """The number of tasks that sort ``rows`` rows in memory."""
    return max(1, math.ceil(rows / ROWS_PER_SORT))


def compacted(df: DataFrame, file_count: int) -> DataFrame:
    """Rows in exactly ``file_count`` write tasks (one file each); they are shuffled only if the scan has fewer partitions."""
    return df.coalesce(file_count) if df.rdd.getNumPartitions() >= file_count else df.repartition(file_count)


def clustered_by_key(df: DataFrame, key: str, file_count: int) -> DataFrame:
    """Rows range-partitioned and sorted on ``key``: file key ranges never overlap."""
    return df.repartitionByRange(file_count, F.col(key).asc_nulls_first()).sortWithinPartitions(
        F.col(key).asc_nulls_first()
    )


def _order_key(df: DataFrame, name: str) -> Column:
    """An order-preserving double for a numeric or string column (NULL stays NULL)."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, NumericType):
        return c.cast("double")
    if isinstance(dtype, StringType):
        # First 7 UTF-8 bytes, right-padded, read as a big-endian number: byte order = code point order.
        head = F.rpad(F.hex(F.substring(F.encode(c, "UTF-8"), 1, 7)), 14, "0")
        return F.conv(head, 16, 10).cast("double")
    return c.cast("double")


def zorder_key(df: DataFrame, columns: Sequence[str], bits: int = 8, relative_error: float = 1e-3) -> DataFrame:
    """``df`` with ``__z``: the bit-interleaved quantile buckets of ``columns``.

    Each column is mapped to an order-preserving bucket number from its
    approximate quantiles (a bounded-memory sketch over all rows), spread over
    ``bits`` bits whatever the number of distinct values, so a column with 20
    values and one with 500 weigh the same in the key. NULLs fall in bucket 0.
    """
    keyed = df.select("*", *[_order_key(df, c).alias(f"__k{i}") for i, c in enumerate(columns)])
    key_cols = [f"__k{i}" for i in range(len(columns))]
    levels = 2**bits
    probs = [i / levels for i in range(1, levels)]
    quantiles = keyed.stat.approxQuantile(key_cols, probs, relative_error)
    splits = []
    for q in quantiles:
        inner = sorted({float(v) for v in q})
        # A column without values has no quantiles; all its rows share the lowest bucket.
        splits.append([-math.inf] + ([v for v in inner if v > -math.inf] or [0.0]) + [math.inf])
    filled = keyed.fillna(-1e308, subset=key_cols)
    bucketed = Bucketizer(
        splitsArray=splits, inputCols=key_cols, outputCols=[f"__b{i}" for i in range(len(columns))]
    ).transform(filled)
    spread = []
    for i, s in enumerate(splits):
        n_buckets = len(s) - 1
        spread.append((F.col(f"__b{i}") * F.lit(levels) / F.lit(n_buckets)).cast("long"))
    ncols = len(columns)
    z = F.lit(0).cast("long")
    for b in range(bits):
        for j, col_bucket in enumerate(spread):
            bit = F.shiftright(col_bucket, b).bitwiseAND(F.lit(1))
            z = z + F.shiftleft(bit, b * ncols + (ncols - 1 - j))
    return bucketed.withColumn("__z", z).drop(*key_cols, *[f"__b{i}" for i in range(len(columns))])


def zorder_clustered(df: DataFrame, columns: Sequence[str], file_count: int, bits: int = 8) -> DataFrame:
    """Rows clustered on several columns at once, in ``file_count`` contiguous Z ranges."""
    keyed = zorder_key(df, columns, bits)
    ordered = keyed.repartitionByRange(file_count, "__z").sortWithinPartitions(
        "__z", *[F.col(c).asc_nulls_first() for c in columns]
    )
    return ordered.drop("__z")


def file_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per data file read by ``df``: min and max of each column (as written)."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"), *aggs)
