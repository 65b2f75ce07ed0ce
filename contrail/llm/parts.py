"""Finding what texts share across the whole corpus, in rounds of small keys instead of texts.

Documents are dealt to parts of about equal size. In each round a part sends 64-bit keys of
what it holds, each key once, to the bucket that the key belongs to. The bucket answers with the keys
that some other part holds too. A key that stands in a third of all documents is
therefore sent once per part, and no task ever sees more than its share.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 16 << 20
KEYS = "bucket int, part int, keys binary"
_KEYS = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("keys", pa.binary())])


def deal(documents: DataFrame) -> tuple[DataFrame, int]:
    """(part, doc_id, text) of all documents, and the number of parts; rows of one doc_id share a part."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PART_BYTES) or 1
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")
    return documents.select(part.alias("part"), "doc_id", F.coalesce("text", F.lit("")).alias("text")), parts


def in_order(table: pa.Table) -> pa.Table:
    """A part's documents by doc_id (NULL last) and text, so that every round numbers them alike."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def number_of(table: pa.Table, column: str = "part") -> int:
    return table.column(column)[0].as_py()


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def bucketed(values: np.ndarray, buckets: int) -> Iterable[tuple[int, np.ndarray]]:
    """Positions of ``values`` by the bucket they belong to, in their order."""
    owner = (values % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(buckets + 1))
    return [(b, order[cuts[b] : cuts[b + 1]]) for b in range(buckets) if cuts[b + 1] > cuts[b]]


def ask(part: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """The rows in which a part sends its distinct ``keys``."""
    sent = [(b, keys[at].tobytes()) for b, at in bucketed(keys, buckets)]
    return pa.Table.from_arrays(
        [pa.array([b for b, _ in sent], pa.int32()), pa.array([part] * len(sent), pa.int32()), pa.array([k for _, k in sent], pa.binary())],
        schema=_KEYS,
    )


def _answer(table: pa.Table) -> pa.Table:
    sent = [np.frombuffer(k.as_py(), np.uint64) for k in table.column("keys")]
    keys = np.sort(np.concatenate(sent))
    shared = distinct(keys[1:][keys[1:] == keys[:-1]])
    answers = [own[among(own, shared)].tobytes() for own in sent]
    return pa.Table.from_arrays([table.column("bucket"), table.column("part"), pa.array(answers, pa.binary())], schema=_KEYS)


def held_elsewhere(asked: DataFrame) -> DataFrame:
    """Of the keys that each part sent, those that another part sent too."""
    return asked.groupBy("bucket").applyInArrow(_answer, KEYS).where(F.octet_length("keys") > 0)


def answers(table: pa.Table) -> np.ndarray:
    """All keys in the answers to one part, sorted."""
    return np.sort(np.concatenate([np.zeros(0, np.uint64)] + [np.frombuffer(k.as_py(), np.uint64) for k in table.column("keys")]))


def shared_keys(table: pa.Table, own: np.ndarray) -> np.ndarray:
    """All of a part's ``own`` keys that occur more than once in the corpus, sorted."""
    return np.sort(np.concatenate([answers(table), repeated(own)]))


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def repeated(values: np.ndarray) -> np.ndarray:
    """The values that occur more than once, sorted."""
    values = np.sort(values)
    return distinct(values[1:][values[1:] == values[:-1]])
