"""Byte-level BPE encoding of whole texts, and decoding back to bytes.

A rank file in tiktoken's format (base64 token and rank per line) names the vocabulary. The
driver reads it once and sends it with the tasks: it is a fixed vocabulary of about a megabyte, so
executors need no file of their own.

The library matches a split pattern over the whole text, which fails on very long runs of white
space and is slow to recover from on very long texts. Long texts are therefore cut first, only where
the pattern always ends a match: between a visible character and white space. A long run of white
space is one match except for its last character, which belongs to what follows.

Defined results: a NULL text is encoded as an empty one, to no ids. Special tokens in a text are
ordinary text. Decoding gives the bytes of the text again, whatever characters it holds.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from contrail.llm.frames import add_columns
from contrail.sources.tables import read_table

# The pattern that the rank files' vocabulary was made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
CHUNK_CHARS = 100_000
RUN_CHARS = 5_000

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_RUN = re.compile(f"[{_SPACE}]{{{RUN_CHARS},}}")
_SAFE_CUT = re.compile(r"\S(?=[ \n])")


@cache
def encoder(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    """The encoding of one rank file; a Python worker builds it once."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def _chunks(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > CHUNK_CHARS and (cut := _SAFE_CUT.search(text, start + CHUNK_CHARS)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> array:
    """Token ids of one text of any length."""
    ids = array("I")
    start = 0
    for run in _LONG_RUN.finditer(text) if len(text) >= RUN_CHARS else ():
        for chunk in _chunks(text[start : run.start()]):
            ids.extend(encoding.encode_ordinary(chunk))
        start = run.end() if run.end() == len(text) else run.end() - 1
        ids.extend(encoding._encode_single_piece(text[run.start() : start]))
    for chunk in _chunks(text[start:]) if start else _chunks(text):
        ids.extend(encoding.encode_ordinary(chunk))
    return ids


def encode(documents: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``token_ids``: the ids of ``text`` as little-endian unsigned 32-bit integers."""
    with open(rank_path, "rb") as f:
        ranks = f.read()

    def derive(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        encoding = encoder(ranks, pattern)
        texts = batch.column(batch.schema.get_field_index("text"))
        return {"token_ids": pa.array([encode_text(encoding, t.as_py() or "").tobytes() for t in texts], pa.binary())}

    return add_columns(documents, derive, [StructField("token_ids", BinaryType())], keep)


def decode(encoded: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN, keep: list[str] | None = None) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that ``token_ids`` stand for."""
    with open(rank_path, "rb") as f:
        ranks = f.read()

    def derive(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        encoding = encoder(ranks, pattern)
        ids = batch.column(batch.schema.get_field_index("token_ids"))
        return {"decoded": pa.array([encoding.decode_bytes(array("I", i.as_py() or b"")) for i in ids], pa.binary())}

    return add_columns(encoded, derive, [StructField("decoded", BinaryType())], keep)


def round_trip(documents: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``token_ids`` and what they decode to (``decoded``), both made in one pass over the texts."""
    with open(rank_path, "rb") as f:
        ranks = f.read()

    def derive(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        encoding = encoder(ranks, pattern)
        ids = [encode_text(encoding, t.as_py() or "") for t in batch.column(batch.schema.get_field_index("text"))]
        return {"token_ids": pa.array([i.tobytes() for i in ids], pa.binary()), "decoded": pa.array([encoding.decode_bytes(i) for i in ids], pa.binary())}

    return add_columns(documents, derive, [StructField("token_ids", BinaryType()), StructField("decoded", BinaryType())], keep)


def token_digests_from_tables(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return round_trip(read_table(spark, data_dir, "documents").select("doc_id", "text"), path, keep=["doc_id"]).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
