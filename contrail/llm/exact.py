"""Exact de-duplication that no large group of copies can slow down.

Texts are equal when they are identical after every run of white space is replaced by one space.
Equal texts are combined in three steps: inside each input task, then by digest and salt, so
that a huge group is spread over many tasks, then by digest alone, where only one winner per
salt is left. Each step groups by the full text besides the digest, so a digest collision never
merges different texts.

Defined results: a NULL text is empty; the smallest doc_id of a group stays, and a NULL doc_id
only where the group has no other; of rows that repeat a doc_id and text, one stays. An empty
table gives an empty result. Other columns play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.frames import id_text, quoted
from contrail.sources.tables import read_table

SALTS = 64


def normalised(text: str) -> Column:
    """The text with each run of white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def copy_groups(documents: DataFrame, digest=sha256) -> DataFrame:
    """One row per distinct text: digest, content, keep_id, group_size.

    ``digest`` maps the normalised text to a digest; it decides where rows meet, not what is equal.
    """
    content = normalised("text")
    texts = documents.select(
        F.col("doc_id").alias("id"), content.alias("content"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")
    ).withColumn("digest", digest(F.col("content")))
    # Spark combines rows of a task before each exchange, so equal texts of one task travel once.
    salted = texts.groupBy("digest", "salt", "content").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("rows"))
    return salted.groupBy("digest", "content").agg(F.min("id").alias("keep_id"), F.sum("rows").alias("group_size"))


def find_copies(documents: DataFrame) -> DataFrame:
    """Every row's group: doc_id, keep_id, group_size, kept, text_sha256."""
    found = copy_groups(documents).select(sha256(F.col("content")).alias("text_sha256"), "keep_id", "group_size")
    rows = documents.select("doc_id", sha256(normalised("text")).alias("text_sha256"))
    # Rows that agree in doc_id and text are counted and told apart by number, so that one can stay.
    counted = rows.groupBy("doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("rows"))
    numbered = counted.join(found, "text_sha256").withColumn("number", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("number") == 1)
    return numbered.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_copies(documents: DataFrame) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest doc_id, with its own columns."""
    rows = documents.select(
        F.struct(*[quoted(c) for c in documents.columns]).alias("document"),
        id_text("doc_id").alias("id"),
        sha256(normalised("text")).alias("digest"),
    )
    winners = copy_groups(documents).select("digest", id_text("keep_id").alias("id"))
    kept = rows.join(winners, ["digest", "id"], "left_semi")
    return kept.dropDuplicates(["digest", "id"]).select("document.*")


def copy_report_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every document."""
    return find_copies(read_table(spark, data_dir, "documents"))
