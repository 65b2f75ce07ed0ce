"""Ranking and top-k operators.

``rank`` semantics everywhere: 1 + the number of rows of the same partition
with a strictly better value; ties share a rank and leave a gap; NULL values
rank below every number. Ranks are always computed on already-aggregated
rows, so a window never sees raw facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(value: str, partition_by: Sequence[str | Column] = ()) -> Column:
    """Rank by ``value`` descending, NULLs last, within ``partition_by``."""
    w = Window.partitionBy(*partition_by).orderBy(F.col(value).desc_nulls_last())
    return F.rank().over(w)


def with_rank(df: DataFrame, value: str, alias: str, partition_by: Sequence[str | Column] = ()) -> DataFrame:
    return df.withColumn(alias, rank_desc(value, partition_by))


def top_k_with_ties(
    df: DataFrame, value: str, k: int, alias: str, partition_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Rows ranked ``<= k`` by ``value`` descending; ties at the cut are all kept.

    Filtering directly on the rank lets Spark plan a ``WindowGroupLimit`` that
    drops rows below the cut before the window's sort-and-shuffle completes.
    """
    return with_rank(df, value, alias, partition_by).where(F.col(alias) <= F.lit(k))
