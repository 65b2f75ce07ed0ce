"""From raw documents to encoded training data, in five stages.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame. Its result is written
as Parquet and read again as the next stage's documents, so a lost executor never sends the
pipeline back further than one stage. All stages but the last return the columns of ``documents``.

NULL texts are empty. Of rows that repeat, one stays; of an empty table, nothing is made but the result's columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import exact, mixing, near, quality, tokens
from contrail.session import fresh_path
from contrail.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = quality.learn(docs, read_table(spark, data_dir, "labels"))
    return quality.keep_good(docs, model)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return near.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids, and whether these decode to the text again (``restored``).

    The rank file lies in the folder TOKENIZER_DIR.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return tokens.round_trip(docs, path).withColumn("restored", F.col("decoded") == text).drop("decoded")


STAGES = [
    ("quality filter", keep_good),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_near_copy),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded documents, after all stages."""
    os.environ["TOKENIZER_DIR"]  # the last stage needs it; a missing one should show before the first
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
