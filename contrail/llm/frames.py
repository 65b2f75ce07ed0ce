"""Helpers for operators that add columns to tables whose other columns they don't know."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

PIECE_ROWS = 1_000


def quoted(name: str) -> str:
    """A column reference that holds for any column name."""
    return "`" + name.replace("`", "``") + "`"


def id_text(name: str) -> Column:
    """A doc_id as text, empty for NULL, so that plain joins match it and rows stay dealt by it afterwards."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``PIECE_ROWS`` rows, so that what is made from one at a time stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, PIECE_ROWS):
            yield batch.slice(start, PIECE_ROWS)
        pa.default_memory_pool().release_unused()  # Python workers outlive their tasks


def add_columns(
    df: DataFrame,
    derive: Callable[[pa.RecordBatch], dict[str, pa.Array]],
    fields: Sequence[StructField],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``keep`` columns of ``df`` (by default all) and the columns that ``derive`` makes from each Arrow batch.

    Columns of ``df`` that have the name of a new column are replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    schema = StructType([df.schema[c] for c in kept] + list(fields))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            made = derive(batch)
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in kept] + [made[f.name] for f in fields]
            yield pa.RecordBatch.from_arrays(arrays, names=kept + [f.name for f in fields])

    return df.mapInArrow(each, schema)
