"""Long ordered groups, such as the messages of one conversation, without gathering a group in one task."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import fresh_path

STRIP_BITS = 12  # a strip is at most 4,096 consecutive rows of one group


def placed(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """``rows`` in the given order, with a number ``place`` that ascends with it and has gaps only between files.

    A group that holds a third of all rows is spread over many tasks: they are dealt by ranges of the whole order. The rows
    are stored, so that every later step finds the same numbers, also after executors were lost.
    """
    spark = rows.sparkSession
    path = fresh_path(spark, "placed")
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def strip_of(place: str = "place") -> Column:
    """The number of the strip that a placed row is in."""
    return F.shiftright(place, STRIP_BITS)


def joined_sha256(rows: DataFrame, key: str, order: str, text: str, separator: str) -> DataFrame:
    """(``key``, ``sha256``): digest of each key's texts, by ``order``, with ``separator`` between them.

    A digest needs its texts one after the other, so one task reads those of a key; it holds one batch at a time.
    """
    between = separator.encode()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, digest = None, None
        for batch in batches:
            keys, sums = [], []
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for own, value in zip(batch.column(0).to_pylist(), texts):
                if digest is None or own != open_key:
                    if digest is not None:
                        keys.append(open_key)
                        sums.append(digest.hexdigest())
                    open_key, digest = own, hashlib.sha256(value)
                else:
                    digest.update(between)
                    digest.update(value)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(sums, pa.string())], names=[key, "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([open_key], pa.string()), pa.array([digest.hexdigest()])], names=[key, "sha256"])

    dealt = rows.select(key, text, order).repartition(key).sortWithinPartitions(key, order).select(key, text)
    return dealt.mapInArrow(digests, f"{key} string, sha256 string")
