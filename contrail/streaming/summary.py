"""Keeping the shared monthly summary current from streamed fact deliveries.

A shard file's latest delivery counts; a new delivery replaces the counts of the earlier ones. Two stores:

* ``contrib``: every delivery's partial counts per summary key, one folder per
  step. Nothing is removed, so the summary as of any delivery can be
  read (``StreamingSummary.at``), also when deliveries came together.
* ``summary``: one version per step. Untouched months are carried over from
  the previous version; the months of the delivered files' old and new counts
  are recomputed from ``contrib`` and re-ranked, so keys left without rows disappear.

A step that is run again writes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.measures import percent_cancelled
from contrail.operators.deliveries import Instant, snapshot
from contrail.operators.joins import bounded_broadcast
from contrail.operators.ranking import rank_desc
from contrail.session import path_exists
from contrail.sources.schema import SUMMARY_NAMES, fact_schema, summary_schema
from contrail.streaming.runner import batch_folder, previous_step, run_deliveries

KEY = ["Year", "Month", "Origin", "UniqueCarrier"]
_CONTRIB = (
    "source_file string, ingested_at timestamp, Month int, Origin string, UniqueCarrier string, c bigint, n bigint, "
    "batch_id bigint, Year int"
)


def _same_month(year, month):
    """Join condition against the touched months; a NULL Month is a month of its own."""
    return (year == F.col("__y")) & month.eqNullSafe(F.col("__m"))


class StreamingSummary:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.contrib = f"{root}/contrib"
        self.versions = f"{root}/summary"

    def _counts(self, upto: int | None = None) -> DataFrame:
        stored = self.spark.read.schema(_CONTRIB).parquet(self.contrib)
        return stored if upto is None else stored.where(F.col("batch_id") <= upto)

    def merge(self, df: DataFrame, step: int) -> None:
        counts = df.groupBy("source_file", "ingested_at", *KEY).agg(F.sum("Cancelled").alias("c"), F.count(F.lit(1)).alias("n"))
        counts.write.mode("overwrite").partitionBy("Year").parquet(batch_folder(self.contrib, step))
        stored = self._counts(step)
        files = stored.where(F.col("batch_id") == step).select("source_file").distinct()
        months = stored.join(bounded_broadcast(files), "source_file", "left_semi").where("Year IS NOT NULL")
        touched = bounded_broadcast(months.select(F.col("Year").alias("__y"), F.col("Month").alias("__m")).distinct())
        changed = snapshot(stored).join(touched, _same_month(F.col("Year"), F.col("Month")), "left_semi")
        previous = previous_step(self.spark, self.versions, step, summary_schema())
        kept = previous.join(touched, _same_month(previous["year"], previous["Month"]), how="left_anti")
        kept.select(*SUMMARY_NAMES).unionByName(_ranked(changed)).write.mode("overwrite").parquet(batch_folder(self.versions, step))

    def current(self) -> DataFrame:
        if not path_exists(self.spark, self.versions):
            return self.spark.createDataFrame([], summary_schema())
        last = self.spark.read.parquet(self.versions).agg(F.max("batch_id")).collect()[0][0]
        return self.spark.read.schema(summary_schema()).parquet(batch_folder(self.versions, last))

    def at(self, time: Instant) -> DataFrame:
        """The summary as it was after the last delivery at or before ``time``."""
        return _ranked(snapshot(self._counts(), time).where("Year IS NOT NULL"))


def _ranked(counts: DataFrame) -> DataFrame:
    """Partial counts as summary rows, ranked within their month."""
    return (
        counts.groupBy(*KEY)
        .agg(F.sum("c").alias("nb_cancelled"), F.sum("n").alias("nb_fligts"))
        .withColumn("percent_cancelled", percent_cancelled())
        .withColumn("canceled_rank", rank_desc("percent_cancelled", ["Year", "Month"]))
        .withColumnRenamed("Year", "year")
        .select(*SUMMARY_NAMES)
    )


def summary_upsert_stream(spark: SparkSession, notices: str, root: str, checkpoint: str) -> StreamingSummary:
    """Merge every announced delivery, whole, into the summary; returns the summary store."""
    store = StreamingSummary(spark, root)
    run_deliveries(spark, notices, fact_schema(), store.merge, checkpoint)
    return store
