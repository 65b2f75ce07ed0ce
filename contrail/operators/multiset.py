"""Multiset operators for tables without a key.

Duplicate rows are legal in the fact table, so differences are taken as
multisets: each distinct row carries a signed count, and NULLs compare equal
(grouping semantics). One shuffle on the row content does the whole diff,
with partial aggregation before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_N = "__n"


def signed_counts(before: DataFrame, after: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per distinct row over ``columns``: occurrences after minus before (non-zero only)."""
    cols = list(columns)
    signed = before.select(*cols, F.lit(-1).alias(_N)).unionByName(after.select(*cols, F.lit(1).alias(_N)))
    return signed.groupBy(*cols).agg(F.sum(_N).alias(_N)).where(F.col(_N) != 0)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Each row repeated ``count_col`` times (a positive count); the column is dropped."""
    reps = F.explode(F.array_repeat(F.lit(1), F.col(count_col).cast("int")))
    return df.select("*", reps.alias("__rep")).drop("__rep", count_col)


def change_rows(
    before: DataFrame, after: DataFrame, columns: Sequence[str], version: int | None = None
) -> DataFrame:
    """Rows to delete from ``before`` and insert into it to obtain ``after``.

    A row occurring a times before and b times after gives b-a ``insert`` rows
    when b > a, and a-b ``delete`` rows when a > b; unchanged rows give none.
    """
    counts = signed_counts(before, after, columns)
    typed = counts.select(
        *columns,
        F.abs(F.col(_N)).alias(_N),
        F.when(F.col(_N) > 0, F.lit("insert")).otherwise(F.lit("delete")).alias("_change_type"),
    )
    out = repeat_rows(typed, _N)
    if version is not None:
        out = out.withColumn("_commit_version", F.lit(version).cast("bigint"))
    return out


def apply_changes(snapshot: DataFrame, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``snapshot`` with one identical occurrence removed per delete row and each insert added.

    A delete with no occurrence left to remove is ignored.
    """
    cols = list(columns)
    base = snapshot.select(*cols, F.lit(1).alias(_N))
    delta = changes.select(
        *cols, F.when(F.col("_change_type") == "delete", F.lit(-1)).otherwise(F.lit(1)).alias(_N)
    )
    counts = base.unionByName(delta).groupBy(*cols).agg(F.sum(_N).alias(_N)).where(F.col(_N) > 0)
    return repeat_rows(counts, _N)


def gathered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with equal rows over ``columns`` in one partition, for an aggregation on these columns or more.

    By itself Spark aggregates each task's rows before it shuffles them. Where few rows are equal, that saves nothing, and
    the wide rows of a large input split do not fit into memory and go through the disk. Gathered first, they are aggregated
    after the shuffle only, in partitions of moderate size.
    """
    return df.repartition(*columns)


def row_copies(df: DataFrame, columns: Sequence[str], alias: str = "copies") -> DataFrame:
    """One row per distinct value of ``columns`` with its number of occurrences."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(alias))
