"""Joins of the fact table to its small dimensions.

A dimension is broadcast only after its row count and estimated size have been
checked against bounds; beyond either bound the join stays a shuffle join, where adaptive
execution splits the partitions of hot keys (one hub airport carries about a
tenth of all flights). Keys compare as exact text: case and blanks matter,
unmatched fact rows drop out and a key with k dimension rows multiplies its
facts k times, as an inner equi-join does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Dimensions up to this many rows, and this many estimated bytes, are shipped whole to every task.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 128 * 1024 * 1024

# Sizes already checked in this process, by (application, plan hash, bound).
_CHECKED: dict[tuple[str, int, int], tuple[int, int]] = {}
_CHECKED_LIMIT = 512


def row_bytes(df: DataFrame) -> Column:
    """An estimate of one row's size: text and binary by their bytes, nested values as JSON, others 8."""
    parts = [F.lit(16)]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (StringType, BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(f.dataType, (ArrayType, MapType, StructType)):
            parts.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("long")


def _measure(dim: DataFrame, max_rows: int) -> tuple[int, int]:
    """Rows and estimated bytes of ``dim``, reading at most ``max_rows + 1`` rows."""
    head = dim.limit(max_rows + 1)
    r = head.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(row_bytes(head)), F.lit(0)).alias("b")).collect()[0]
    return int(r.n), int(r.b)


def _bounded_size(dim: DataFrame, max_rows: int, remember: bool) -> tuple[int, int]:
    if not remember:
        return _measure(dim, max_rows)
    key = (dim.sparkSession.sparkContext.applicationId, dim.semanticHash(), max_rows)
    if key not in _CHECKED:
        if len(_CHECKED) >= _CHECKED_LIMIT:
            _CHECKED.clear()
        _CHECKED[key] = _measure(dim, max_rows)
    return _CHECKED[key]


def bounded_broadcast(
    dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, remember: bool = False, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """``dim`` marked for broadcast if it holds at most ``max_rows`` rows and ``max_bytes`` estimated bytes.

    The check reads at most ``max_rows + 1`` rows. With ``remember`` (reference
    tables that a session reads many times but does not rewrite) the result is
    kept per logical plan, so each dimension is checked once per session.
    """
    return F.broadcast(dim) if fits_broadcast(dim, max_rows, remember, max_bytes) else dim


def fits_broadcast(
    dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, remember: bool = False, max_bytes: int = MAX_BROADCAST_BYTES
) -> bool:
    """True if ``dim`` holds at most ``max_rows`` rows and ``max_bytes`` estimated bytes (see ``bounded_broadcast``)."""
    n, size = _bounded_size(dim, max_rows, remember)
    return n <= max_rows and size <= max_bytes


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Equi-join facts to a dimension on exact key text."""
    d = bounded_broadcast(dim, max_broadcast_rows, remember=True)
    return facts.join(d, facts[fact_key] == d[dim_key], how)


def semi_join_small(
    facts: DataFrame, keys: DataFrame, on: list[str], max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Keep facts whose ``on`` columns occur in ``keys`` (a small, derived key set)."""
    return facts.join(bounded_broadcast(keys, max_broadcast_rows), on=on, how="left_semi")
