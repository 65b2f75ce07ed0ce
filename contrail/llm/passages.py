"""Remove passages that stand anywhere else, found by recompressing texts into shared symbols.

Recompression shortens a word sequence in rounds: each run of one symbol gets a name, then
pairs of neighbouring symbols do. Names follow from what they stand for and pairs from the two names alone,
so equal passages get the same symbols inside, wherever they stand; only near their ends do
the symbols depend on what is around. For every symbol we keep the stretch of words that it depended on.

A first round over the whole corpus tells which phrases (three high-level symbols) are
found once only. No window around such a phrase can repeat. All other windows are verified in a
second round by their own names, which cover exactly their words. Words in a window whose word sequence starts
anywhere else, in the same document too, are removed.

Defined results: a NULL text has no words; texts shorter than the window are left whole; all
copies of a repeated passage go, in equal rows too; the order of rows plays no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.blocks import NOT_WHITESPACE, SpanHashes, blocks, mix, per_document, spans
from contrail.llm.parts import KEYS, among, ask, deal, distinct, held_elsewhere, in_order, number_of, shared_keys
from contrail.sources.tables import read_table

WINDOW = 35
ROUNDS = 3
PHRASE = 3

KEPT = "doc_id long, n_words long, n_removed long, text string"


def recompress(names: np.ndarray, document: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """High-level symbols of a block of documents: name, first and last word it depended on, document.

    A symbol next to a document's end depended on that end, which counts as a word outside.
    """
    low = np.arange(len(names))
    high = low + 1
    for number in range(rounds):
        for by_runs in (True, False):
            if len(names) < 2:
                return names, low, high, document
            left = np.concatenate([[False], document[1:] == document[:-1]])  # has a left neighbour
            right = np.concatenate([left[1:], [False]])
            before = np.where(left, np.concatenate([low[:1], low[:-1]]), low - 1)
            after = np.where(right, np.concatenate([high[1:], high[-1:]]), high + 1)
            if by_runs:
                joined = left & np.concatenate([[False], names[1:] == names[:-1]])
                # That a run is complete, or that a symbol is none, shows from both neighbours.
                low_seen, high_seen = before, after
            else:
                opens = (mix(names + np.uint64(number)) & np.uint64(1)).astype(bool)
                joined = left & ~opens & np.concatenate([[False], opens[:-1]])
                paired = joined | np.concatenate([joined[1:], [False]])
                low_seen = np.where(paired | opens, low, before)
                high_seen = np.where(paired | ~opens, high, after)
            first = np.flatnonzero(~joined)
            length = np.diff(np.append(first, len(names)))
            together = length > 1
            last = first + length - 1
            named = names[first]
            named[together] = mix(
                mix(names[first[together]] + np.uint64(2 * number + by_runs + 1)) * np.uint64(3)
                + (length[together].astype(np.uint64) if by_runs else names[last[together]])
            )
            names, low, high, document = named, low_seen[first], high_seen[last], document[first]
    return names, low, high, document


def phrases(names: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of ``PHRASE`` symbols in a row, and the words they depended on."""
    symbols, low, high, owner = recompress(names, document)
    last = np.arange(PHRASE - 1, len(symbols))
    last = last[owner[last] == owner[last - PHRASE + 1]]
    return SpanHashes(symbols).of(last - PHRASE + 1, last + 1), low[last - PHRASE + 1], high[last]


def windows(names: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and name of every window of a block of documents."""
    starts = np.arange(max(0, len(names) - WINDOW + 1))
    starts = starts[document[starts] == document[starts + WINDOW - 1]]
    return starts, SpanHashes(names).of(starts, starts + WINDOW)


def _words(table: pa.Table) -> Iterator[tuple]:
    for row, data, offsets in blocks(table.column("text")):
        starts, ends, document = spans(data, offsets, NOT_WHITESPACE)
        yield row, data, offsets, starts, ends, document, SpanHashes(data).of(starts, ends)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def without_repeats(documents: DataFrame) -> DataFrame:
    """Each document without repeated passages: doc_id, n_words, n_removed and the kept words as text."""
    dealt, buckets = deal(documents)

    def ask_phrases(table: pa.Table) -> pa.Table:
        keys = _joined([phrases(names, document)[0] for *_, document, names in _words(table)])
        return ask(number_of(table), distinct(keys), buckets)

    def ask_windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        found = [(document, names, *phrases(names, document)) for *_, document, names in _words(table)]
        known = shared_keys(shared, _joined([f[2] for f in found]))
        open_windows = []
        for document, names, keys, low, high in found:
            # A phrase found once rules out the windows that hold all it depended on.
            once = ~among(keys, known) & (high - low <= WINDOW)
            change = np.zeros(len(names) + 2, np.int64)
            np.add.at(change, np.clip(high[once] - WINDOW, 0, len(names)), 1)
            np.add.at(change, np.clip(low[once] + 1, 0, len(names)), -1)
            starts, keys = windows(names, document)
            open_windows.append(keys[np.cumsum(change)[starts] == 0])
        return ask(number_of(table), distinct(_joined(open_windows)), buckets) if len(table) else ask(0, _joined([]), buckets)

    def remove(table: pa.Table, shared: pa.Table) -> pa.Table:
        table = in_order(table)
        found = [(*block, *windows(block[-1], block[-2])) for block in _words(table)]
        known = shared_keys(shared, _joined([f[-1] for f in found]))
        words, removed, texts = [], [], []
        for _, data, offsets, starts, ends, document, _, at, keys in found:
            again = at[among(keys, known)]
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, again, 1)
            np.add.at(change, again + WINDOW, -1)
            kept = np.cumsum(change[:-1]) == 0
            words.append(per_document(np.ones(len(starts)), document, len(offsets) - 1))
            removed.append(per_document(~kept, document, len(offsets) - 1))
            texts.extend(join_words(data, offsets, starts[kept], ends[kept], document[kept]))
        columns = [table.column("doc_id"), np.concatenate(words), np.concatenate(removed), pa.array(texts, pa.string())]
        return pa.Table.from_arrays([c if isinstance(c, pa.ChunkedArray) else pa.array(c) for c in columns], ["doc_id", "n_words", "n_removed", "text"])

    by_part = dealt.groupBy("part")
    shared_phrases = held_elsewhere(by_part.applyInArrow(ask_phrases, KEYS))
    shared_windows = held_elsewhere(by_part.cogroup(shared_phrases.groupBy("part")).applyInArrow(ask_windows, KEYS))
    return by_part.cogroup(shared_windows.groupBy("part")).applyInArrow(remove, KEPT)


def join_words(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, document: np.ndarray) -> list[str]:
    """The given words of each document, joined by single spaces."""
    text = np.append(data, np.uint8(0))
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] += 1
    change[ends] -= 1
    kept = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    later = starts[1:][document[1:] == document[:-1]] - 1  # the byte before a word that follows another
    text[later] = 32
    kept[later] = True
    cuts = np.concatenate([[0], np.cumsum(kept)])[offsets]
    out = text[:-1][kept].tobytes()
    return [out[a:b].decode() for a, b in zip(cuts, cuts[1:], strict=False)]


def passage_removal_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, n_words, n_removed and the digest of the kept words, for every document."""
    kept = without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
