"""Benchmark decontamination: documents that hold passages of test items.

A document is searched for every window of ten consecutive words of an item (an item of fewer words is one window).
The documents of a task are indexed in shards. A shard's index holds the runs of words that occur in the items at all, since a window
cannot reach beyond them. All windows are searched backwards in the index, found places are located, and the words inside them are
merged into spans to remove.

Words are runs of digits, letters a to z in either case, and any characters beyond ASCII; case does not count for a to z.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from contrail.llm.blocks import spans
from contrail.llm.fmindex import FMIndex
from contrail.llm.frames import add_columns, free_name, id_text
from contrail.session import cut_lineage
from contrail.sources.tables import read_table

WINDOW = 10
ITEM_BYTES = 32 << 20  # test items are sent to all tasks in blocks of about this size, one after the other
STRETCH_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[65:91] = _IN_WORD[97:123] = _IN_WORD[128:] = True
_NOT_IN_WORD = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in lower case, and the number of the text that each is in."""
    data = _LOWER[np.frombuffer(b"".join(texts), np.uint8)]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    starts, ends, text = spans(data, offsets, _IN_WORD)
    letters = np.ascontiguousarray(data[_IN_WORD[data]])
    bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]), text


@dataclass
class Windows:
    """The distinct windows of some items, as numbers of words in a vocabulary (from 1), and the items each is from."""

    vocabulary: pa.Array
    words: np.ndarray
    lengths: np.ndarray
    first_item: np.ndarray  # items of window w: items[first_item[w] : first_item[w + 1]]
    items: np.ndarray
    names: list[str]

    @classmethod
    def of(cls, names: list[str], texts: list[bytes], size: int) -> Windows:
        found, item = split_words(texts)
        coded = found.dictionary_encode()
        token = coded.indices.to_numpy().astype(np.int64) + 1
        counts = np.bincount(item, minlength=len(texts))
        # A window starts at each word that has enough of its item after it, or at the start of a shorter item.
        first = np.cumsum(counts) - counts
        at = np.arange(len(token)) - first[item]
        start = np.flatnonzero((at == 0) | (at + size <= counts[item]))
        lengths = np.minimum(counts[item[start]], size)
        within = np.arange(size)
        words = np.concatenate([token, np.zeros(size, np.int64)])[start[:, None] + within] * (within < lengths[:, None])
        words, window = np.unique(words, axis=0, return_inverse=True) if len(words) else (words, np.zeros(0, np.int64))
        pairs = np.unique(np.stack([window.ravel(), item[start]], 1), axis=0)
        cuts = np.searchsorted(pairs[:, 0], np.arange(len(words) + 1))
        return cls(coded.dictionary, words, (words > 0).sum(1), cuts, pairs[:, 1], names)


def _stretches(text: bytes) -> Iterator[tuple[int, bytes]]:
    """A text in stretches of bounded size, cut between words, each with the number of its first word.

    Each stretch starts ``WINDOW`` - 1 words before the end of the one before, so that every window lies within one.
    """
    start, first = 0, 0
    while len(text) - start > STRETCH_BYTES:
        words: list[int] = []
        cut = _NOT_IN_WORD.search(text, start + STRETCH_BYTES)
        while cut and len(words := [m.start() for m in _WORD.finditer(text, start, cut.start())]) < WINDOW:
            cut = _NOT_IN_WORD.search(text, cut.end() + STRETCH_BYTES)
        if not cut:
            break
        yield first, text[start : cut.start()]
        first += len(words) - WINDOW + 1
        start = words[1 - WINDOW]
    yield first, text[start:]


def _search(texts: list[bytes], windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text; text, first word and end of each occurrence of a window; and the window."""
    found, text = split_words(texts)
    count = np.bincount(text, minlength=len(texts))
    token = pc.index_in(found, windows.vocabulary).fill_null(-1).to_numpy().astype(np.int64) + 1
    known = token > 0
    before = np.concatenate([[False], known[:-1] & (text[1:] == text[:-1])]) if len(token) else known
    run = np.cumsum(known & ~before) - 1
    shortest = windows.lengths.min(initial=WINDOW)
    kept = np.flatnonzero(known)
    kept = kept[np.bincount(run[kept], minlength=1)[run[kept]] >= shortest] if len(kept) else kept
    if not len(kept):
        none = np.zeros(0, np.int64)
        return count, none, none, none, none
    # The runs one after the other, with a 0 after each.
    number = np.cumsum(np.concatenate([[0], run[kept][1:] != run[kept][:-1]]))
    place = np.arange(len(kept)) + number
    sequence, word = np.zeros(place[-1] + 2, np.int64), np.zeros(place[-1] + 2, np.int64)
    sequence[place], word[place] = token[kept], kept
    index = FMIndex(sequence)
    low, high = index.search(windows.words, windows.lengths)
    times = high - low
    window = np.repeat(np.arange(len(times)), times)
    rows = np.arange(len(window)) - np.repeat(np.cumsum(times) - times, times) + low[window]
    start = word[index.locate(rows)]
    owner = text[start] if len(start) else start
    start = start - (np.cumsum(count) - count)[owner]
    return count, owner, start, start + windows.lengths[window], window


def _merged(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same places as spans that neither overlap nor touch, by row and start."""
    if not len(row):
        return row, start, end
    width = int(end.max()) + 1
    start, end = row * width + start, row * width + end
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    opens = np.concatenate([[True], start[1:] > reach[:-1]])
    first, last = start[opens], reach[np.concatenate([opens[1:], [True]])]
    return first // width, first % width, last - first // width * width


_SPAN = StructType([StructField("first_word", LongType()), StructField("end_word", LongType())])


def _listed(row: np.ndarray, values: pa.Array, rows: int) -> pa.Array:
    """``values``, sorted by ``row``, as one list per row."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), values)


def _scan(batch: pa.RecordBatch, text: str, spans_: str, items: str, n_words: str, windows: Broadcast) -> dict[str, pa.Array]:
    known = windows.value
    texts = pc.fill_null(batch.column(text).cast(pa.large_binary()), b"")
    words = np.zeros(len(texts), np.int64)
    places = [np.zeros((4, 0), np.int64)]
    held: list[tuple[int, int, bytes]] = []

    def search() -> None:
        row, first = (np.array([h[i] for h in held], np.int64) for i in (0, 1))
        count, owner, start, end, window = _search([h[2] for h in held], known)
        np.maximum.at(words, row, first + count)
        places.append(np.stack([row[owner], start + first[owner], end + first[owner], window]))
        held.clear()

    size = 0
    for row in range(len(texts)):
        for first, stretch in _stretches(texts[row].as_py()):
            held.append((row, first, stretch))
            size += len(stretch)
            if size >= STRETCH_BYTES:
                search()
                size = 0
    if held:
        search()
    row, start, end, window = np.concatenate(places, 1)
    times = known.first_item[window + 1] - known.first_item[window]
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    pairs = np.unique(np.stack([np.repeat(row, times), known.items[np.repeat(known.first_item[window], times) + nth]], 1), axis=0)
    names = pa.array(known.names, pa.string()).take(pa.array(pairs[:, 1]))
    if spans_ in batch.schema.names:  # what an earlier block of items found
        earlier = batch.column(spans_)
        at = np.repeat(np.arange(len(texts)), np.asarray(earlier.value_lengths(), np.int64))
        start = np.concatenate([start, earlier.flatten().field("first_word").to_numpy()])
        row, end = np.concatenate([row, at]), np.concatenate([end, earlier.flatten().field("end_word").to_numpy()])
    row, start, end = _merged(row, start, end)
    found = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], names=["first_word", "end_word"])
    return {n_words: pa.array(words), spans_: _listed(row, found, len(texts)), items: _listed(pairs[:, 0], names, len(texts))}


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with their ``n_words``, the ``spans`` of words that stand in ``items``, and the ids of those (``leaked_items``).

    ``items`` has item_id and text. NULL texts and texts without words hold nothing and are found nowhere; a NULL item_id is
    an empty one; items with one id count as one. Columns of ``docs`` that have the name of a new column are replaced.
    """
    texts = items.select(id_text("item_id").alias("id"), F.col("text").cast("binary").alias("text")).where("text IS NOT NULL").distinct()
    size = texts.agg(F.sum(F.octet_length("text") + F.octet_length("id"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    found = free_name(docs, "leaked_items_found")
    names = ("text", "spans", found, "n_words")
    docs = docs.drop("spans", "n_words", "leaked_items")
    fields = [StructField("n_words", LongType()), StructField("spans", ArrayType(_SPAN)), StructField(found, ArrayType(StringType()))]
    leaked = F.array().cast("array<string>")
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toPandas()
        windows = Windows.of(list(part["id"]), [bytes(t) for t in part["text"]], WINDOW)
        sent = docs.sparkSession.sparkContext.broadcast(windows)
        scanned = add_columns(docs, lambda batch, sent=sent: _scan(batch, *names, sent), fields)
        docs = scanned.withColumn("leaked_items", F.sort_array(F.array_union(leaked, found))).drop(found)
        if block < blocks - 1:
            docs = cut_lineage(docs)
        leaked = F.col("leaked_items")
    return docs


def leak_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: its words, those inside passages of ``items``, and how many and which items these are from."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return find_leaks(docs.select("doc_id", "text"), items).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no passage of ``items``."""
    return find_leaks(docs, items).where("size(spans) = 0").select(*docs.columns)


def leak_report_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return leak_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
