"""Score documents for quality with an additive model of measures of their texts.

The model learns from labelled documents (see ``additive``), from measures of the text alone: how long
its words and lines are, how much of it is symbols, capitals or digits, how much repeats. It is small, so the
driver fits it on at most ``SAMPLE`` labelled documents, chosen by hash, and sends it with the tasks
that score all documents.

Defined results: a NULL text is scored as an empty one. Labels without doc_id or value are ignored. Without labels
every document gets the same score of one half. Equal texts get equal scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from contrail.llm.additive import AdditiveModel, fit
from contrail.llm.blocks import NOT_WHITESPACE, SpanHashes, blocks, mix, per_document, spans
from contrail.llm.frames import add_columns, free_name, quoted
from contrail.llm.repetition import CHARACTER_STARTS, SYMBOLS, measure, repeats
from contrail.sources.tables import read_table

SAMPLE = 20_000
THRESHOLD = 0.3
FOLDS = 5

_CODES = np.arange(256)
_CLASSES = {
    "capitals": (_CODES >= 65) & (_CODES <= 90),
    "digits": (_CODES >= 48) & (_CODES <= 57),
    "stops": np.isin(_CODES, np.frombuffer(b".,;:?", np.uint8)),
    "marks": np.isin(_CODES, np.frombuffer(b"!@^~_=+/\\", np.uint8)),
    "symbols": SYMBOLS,
    "lines": _CODES == 10,
}


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The measures of each document of a block, one row per document."""
    documents = len(offsets) - 1
    owner = np.repeat(np.arange(documents), np.diff(offsets))
    counts = measure(data, offsets)
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    starts, ends, document = spans(data, offsets, NOT_WHITESPACE)
    characters = np.concatenate([[0], np.cumsum(CHARACTER_STARTS[data])])
    lengths = characters[ends] - characters[starts]
    _, again = repeats(mix(SpanHashes(data).of(starts, ends) ^ mix(document.astype(np.uint64))))
    mean = counts["word_chars"] / words
    spread = np.sqrt(np.maximum(per_document(lengths**2, document, documents) / words - mean**2, 0))
    columns = [
        np.log1p(counts["n_words"]),
        mean,
        spread,
        per_document(lengths <= 1, document, documents) / words,
        per_document(lengths > 20, document, documents) / words,
        per_document(again, document, documents) / words,
        counts["n_repeat_words"] / words,
        counts["covered_lines"],
        *(np.bincount(owner[_class[data]], minlength=documents) / chars for _class in _CLASSES.values()),
    ]
    return np.stack(columns, 1)


def _measured(batch: pa.RecordBatch) -> np.ndarray:
    parts = [features(data, offsets) for _, data, offsets in blocks(batch.column(batch.schema.get_field_index("text")))]
    return np.concatenate(parts) if parts else np.zeros((0, 0))


def _features(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return {"features": pa.array(list(_measured(batch)), pa.list_(pa.float64()))}


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents that no model learns from: one in ``FOLDS``, by the checksum of the doc_id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel:
    """Fit the model on at most ``sample`` documents labelled with ``quality`` that are not held out."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out())
    chosen = known.groupBy("doc_id").agg(F.max("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # The sample's size is fixed, so it can go to every task.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    measured = add_columns(rows, _features, [StructField("features", ArrayType(DoubleType()))], ["doc_id", "label"])
    found = sorted((r.doc_id, list(r.features), r.label) for r in measured.collect())
    return fit(np.array([f for _, f, _ in found]).reshape(len(found), -1), np.array([y for *_, y in found], float))


def score(documents: DataFrame, model: AdditiveModel, keep: list[str] | None = None, name: str = "score") -> DataFrame:
    """``documents`` with a column ``name``, the probability of good quality."""

    def derive(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {name: pa.array(model.score(_measured(batch)), pa.float64())}

    return add_columns(documents, derive, [StructField(name, DoubleType())], keep)


def keep_good(documents: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents with a score of at least ``threshold``, with their own columns."""
    name = free_name(documents, "score")
    scored = score(documents, model, name=name)
    return scored.where(F.col(name) >= threshold).select(*[quoted(c) for c in documents.columns])


def quality_scores_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.3) for every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(documents, learn(documents, read_table(spark, data_dir, "labels")), keep=["doc_id"])
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
