"""Quality rules on repetition: how much of a text stands inside repeated n-grams and lines.

Rolling hashes of word n-grams of several lengths are compared within each document, for a whole
block of documents at once. The share of a text's characters inside n-grams or lines that it has
more than once tells templates and loops from prose.

Defined results: a NULL text is empty: no words, and it fails the base rule as every text under
50 words does. Other columns play no part; equal rows get equal results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from contrail.llm.blocks import NOT_WHITESPACE, SpanHashes, blocks, mix, per_document, spans
from contrail.llm.frames import add_columns
from contrail.sources.tables import read_table

MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Largest share of characters inside repeated n-grams, by n, counting first occurrences too.
MOST_COVERED = {5: 0.30, 7: 0.26, 10: 0.20}
MOST_IN_REPEATED_LINES = 0.40

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
NOT_NEWLINE = np.arange(256) != 10
CHARACTER_STARTS = (np.arange(256) & 0xC0) != 0x80

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = [f"covered_{n}" for n in MOST_COVERED] + ["covered_lines"]
FIELDS = [StructField(c, LongType()) for c in COUNTS] + [StructField(c, DoubleType()) for c in SHARES]
FIELDS += [StructField(c, BooleanType()) for c in ("base_failed", "kept")]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them to skip so that one of each is left."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:]] = same
    more = again.copy()
    more[order[:-1]] |= same
    return more, again


def equal_lines(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, document: np.ndarray, likely: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`repeats` for whole lines, of which only the ``likely`` ones are compared, by their bytes."""
    more, again = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    seen: dict[tuple[int, bytes], int] = {}
    for line in likely.tolist():
        first = seen.setdefault((document[line], data[starts[line] : ends[line]].tobytes()), line)
        if first != line:
            more[first] = more[line] = again[line] = True
    return more, again


def covered(names: np.ndarray, document: np.ndarray, n: int) -> np.ndarray:
    """Words that stand in an ``n``-word window found more than once in their document."""
    m = len(names)
    if m < n:
        return np.zeros(m, bool)
    starts = np.flatnonzero(document[n - 1 :] == document[: m - n + 1])
    keys = mix(SpanHashes(names).of(starts, starts + n) ^ mix(document[starts].astype(np.uint64)))
    more, _ = repeats(keys)
    change = np.zeros(m + 1, np.int32)
    np.add.at(change, starts[more], 1)
    np.add.at(change, starts[more] + n, -1)
    return np.cumsum(change[:-1]) > 0


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """All measures for a block of documents."""
    documents = len(offsets) - 1
    owner = np.repeat(np.arange(documents), np.diff(offsets))
    hashes = SpanHashes(data)
    starts, ends, document = spans(data, offsets, NOT_WHITESPACE)
    names = hashes.of(starts, ends)
    characters = np.concatenate([[0], np.cumsum(CHARACTER_STARTS[data] & NOT_WHITESPACE[data])])
    lengths = characters[ends] - characters[starts]
    out = {
        "n_words": per_document(np.ones(len(starts)), document, documents),
        "word_chars": per_document(lengths, document, documents),
        "n_symbols": np.bincount(owner[SYMBOLS[data]], minlength=documents),
        "n_repeat_words": per_document(covered(names, document, 3), document, documents),
    }
    whole = np.maximum(out["word_chars"], 1)
    for n in MOST_COVERED:
        out[f"covered_{n}"] = per_document(lengths * covered(names, document, n), document, documents) / whole

    line_starts, line_ends, line_document = spans(data, offsets, NOT_NEWLINE)
    chars = characters[line_ends] - characters[line_starts]
    with_word = chars > 0
    line_starts, line_ends, line_document, chars = (x[with_word] for x in (line_starts, line_ends, line_document, chars))
    likely, _ = repeats(mix(hashes.of(line_starts, line_ends) ^ mix(line_document.astype(np.uint64))))
    more, again = equal_lines(data, line_starts, line_ends, line_document, np.flatnonzero(likely))
    out["n_dup_lines"] = per_document(again, line_document, documents)
    out["covered_lines"] = per_document(chars * more, line_document, documents) / whole

    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (
        100 * out["n_repeat_words"] > MOST_REPEATED_PERCENT * out["n_words"]
    )
    repetitive = out["covered_lines"] > MOST_IN_REPEATED_LINES
    for n, most in MOST_COVERED.items():
        repetitive |= out[f"covered_{n}"] > most
    out["kept"] = ~out["base_failed"] & ~repetitive
    return out


def _derive(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    parts = [measure(data, offsets) for _, data, offsets in blocks(batch.column(batch.schema.get_field_index("text")))]
    return {f.name: pa.array(np.concatenate([p[f.name] for p in parts]) if parts else []) for f in FIELDS}


def repetition_rules(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with the repetition measures, ``base_failed`` and the verdict ``kept``."""
    return add_columns(documents, _derive, FIELDS, keep)


def repetition_rules_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, shares covered, base_failed, kept."""
    return repetition_rules(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep=["doc_id"])
