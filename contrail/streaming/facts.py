"""Streaming jobs over fact deliveries (flight_raw rows landing delivery by delivery).

* ``monthly_counts_stream``: a running aggregate per (Year, Month, carrier);
  each delivery emits the groups it updated.
* ``late_row_drop_stream``: counts per month and carrier on the flight date,
  dropping rows older than a watermark derived from earlier deliveries.
* ``delivery_dedup_stream``: drops rows that repeat a stored one of the same
  shard file, keeping each row's first arrival.
* ``cancel_alerts_stream``: running totals per (carrier, flight day);
  one alert the first time both thresholds are passed.

All read notices of whole deliveries and order rows by ``ingested_at`` inside a step, so results
do not depend on how many files a delivery has or how deliveries were grouped. Deliveries that wait
together are read together, however many they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.functions.dates import flight_date
from contrail.operators.joins import bounded_broadcast
from contrail.session import path_exists
from contrail.sources.schema import FACT_NAMES, fact_schema
from contrail.streaming.runner import batch_folder, previous_step, run_deliveries

DEDUP_COLUMNS = [c for c in FACT_NAMES if c != "ingested_at"]


# ---------------------------------------------------------------- running monthly counts


def _running_totals(
    spark: SparkSession, counts: DataFrame, group: list[str], measures: list[str], state_path: str, step: int
) -> DataFrame:
    """``counts`` per group and delivery as totals over all deliveries up to that one.

    The totals after the step are its state: the next step goes on from them and reads no earlier counts.
    """
    state = StructType([f for f in counts.schema if f.name != "ingested_at"])
    before = previous_step(spark, state_path, step, state).withColumn("ingested_at", F.lit(None).cast("timestamp"))
    both = before.unionByName(counts)
    both.groupBy(*group).agg(*[F.sum(m).alias(m) for m in measures]).write.mode("overwrite").parquet(batch_folder(state_path, step))
    so_far = Window.partitionBy(*group).orderBy(F.col("ingested_at").asc_nulls_first())
    return both.select(*group, "ingested_at", *[F.sum(m).over(so_far).alias(m) for m in measures]).where("ingested_at IS NOT NULL")


def monthly_counts_stream(spark: SparkSession, notices: str, updates_path: str, state_path: str, checkpoint: str) -> None:
    """Keep (Year, Month, carrier) cancellation counts current; write the groups that each delivery updated."""
    group = ["Year", "Month", "UniqueCarrier"]

    def handle(df: DataFrame, step: int) -> None:
        counts = df.groupBy(*group, "ingested_at").agg(
            F.sum("Cancelled").alias("nb_cancelled"), F.count(F.lit(1)).alias("nb_fligts")
        )
        updated = _running_totals(spark, counts, group, ["nb_cancelled", "nb_fligts"], state_path, step)
        updated.write.mode("overwrite").parquet(batch_folder(updates_path, step))

    run_deliveries(spark, notices, fact_schema(), handle, checkpoint)


def current_monthly_counts(spark: SparkSession, updates_path: str) -> DataFrame:
    """Latest emitted value of every group."""
    updates = spark.read.parquet(updates_path)
    latest = updates.groupBy("Year", "Month", "UniqueCarrier").agg(
        F.max_by(F.struct("nb_cancelled", "nb_fligts"), F.struct("batch_id", "ingested_at")).alias("v")
    )
    return latest.select(
        F.col("Year").alias("year"),
        "Month",
        "UniqueCarrier",
        F.col("v.nb_cancelled").alias("nb_cancelled"),
        F.col("v.nb_fligts").alias("nb_fligts"),
        (F.col("v.nb_cancelled") / F.col("v.nb_fligts") * 100).alias("percent_cancelled"),
    )


# ---------------------------------------------------------------- late rows


def late_row_drop_stream(
    spark: SparkSession,
    notices: str,
    counts_path: str,
    late_path: str,
    state_path: str,
    checkpoint: str,
    lateness_days: int = 45,
) -> None:
    """Count rows per (Year, Month, carrier) on their flight date, dropping late rows.

    A delivery's watermark is the latest flight date among all earlier
    deliveries minus ``lateness_days``; its rows dated before that watermark
    are late, written to the side table and not counted. The only state kept
    across steps is that latest flight date (one value), versioned by
    step; counts are written per step as partial sums, so nothing
    grows with the number of groups between steps.
    """

    state = "max_date date"

    def handle(df: DataFrame, step: int) -> None:
        dated = df.withColumn("event_date", flight_date("Year", "Month", "DayofMonth")).where(
            F.col("event_date").isNotNull()
        )
        found = previous_step(spark, state_path, step, state).collect()
        prev = F.lit(found[0].max_date if found else None).cast("date")
        # One date per delivery, however many rows it has.
        per_delivery = dated.groupBy("ingested_at").agg(F.max("event_date").alias("dmax")).persist()
        earlier = Window.orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, -1)
        marks = per_delivery.select(
            "ingested_at",
            F.date_sub(F.greatest(F.max("dmax").over(earlier), prev), lateness_days).alias("watermark"),
        )
        judged = dated.join(bounded_broadcast(marks), on="ingested_at").withColumn(
            "late", F.coalesce(F.col("event_date") < F.col("watermark"), F.lit(False))
        )
        judged.where("late").select(*FACT_NAMES, "watermark").write.mode("overwrite").parquet(batch_folder(late_path, step))
        judged.where(~F.col("late")).groupBy("Year", "Month", "UniqueCarrier").agg(
            F.count(F.lit(1)).alias("nb_fligts"), F.sum("Cancelled").alias("nb_cancelled")
        ).write.mode("overwrite").parquet(batch_folder(counts_path, step))
        latest = per_delivery.agg(F.greatest(F.max("dmax"), prev).alias("max_date"))
        latest.write.mode("overwrite").parquet(batch_folder(state_path, step))
        per_delivery.unpersist()

    run_deliveries(spark, notices, fact_schema(), handle, checkpoint)


def kept_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Counts of the rows kept so far, summed over micro-batches."""
    parts = spark.read.parquet(counts_path)
    g = parts.groupBy("Year", "Month", "UniqueCarrier").agg(
        F.sum("nb_fligts").alias("nb_fligts"), F.sum("nb_cancelled").alias("nb_cancelled")
    )
    return g.select(F.col("Year").alias("year"), "Month", "UniqueCarrier", "nb_fligts", "nb_cancelled")


# ---------------------------------------------------------------- repeated rows


def delivery_dedup_stream(spark: SparkSession, notices: str, out_path: str, checkpoint: str) -> None:
    """Drop rows repeating an earlier one (all columns but ingested_at); keep first arrivals.

    A repeat names the same shard file, so a step compares its rows with the stored rows of the files that it
    delivers, and no other state is kept.
    """

    def handle(df: DataFrame, step: int) -> None:
        rows = df.withColumn("fresh", F.lit(True))
        if path_exists(spark, out_path):
            files = bounded_broadcast(df.select("source_file").distinct())
            stored = first_arrivals(spark, out_path, before=step).join(files, "source_file", "left_semi")
            rows = rows.unionByName(stored.withColumn("fresh", F.lit(False)))
        first = rows.groupBy(*DEDUP_COLUMNS).agg(F.min("ingested_at").alias("ingested_at"), F.bool_and("fresh").alias("fresh"))
        new = first.where("fresh").select(*FACT_NAMES)
        new.write.mode("overwrite").parquet(batch_folder(out_path, step))

    run_deliveries(spark, notices, fact_schema(), handle, checkpoint)


def first_arrivals(spark: SparkSession, out_path: str, before: int | None = None) -> DataFrame:
    """The distinct rows stored so far, or those of the steps before ``before``."""
    stored = spark.read.schema(fact_schema().add("batch_id", "long")).parquet(out_path)
    return (stored if before is None else stored.where(F.col("batch_id") < before)).select(*FACT_NAMES)


# ---------------------------------------------------------------- alerts

ALERT_SCHEMA = "UniqueCarrier string, flight_date date, nb_cancelled bigint, nb_fligts bigint, alert_time timestamp"


def cancel_alerts_stream(
    spark: SparkSession,
    notices: str,
    alerts_path: str,
    state_path: str,
    checkpoint: str,
    min_cancelled: int = 2,
    min_percent: float = 25.0,
) -> None:
    """Alert once per (carrier, flight day) when cancellations first pass both thresholds.

    Running totals after each delivery tell which one crossed; the alert carries its totals and its time.
    """
    group = ["UniqueCarrier", "flight_date"]

    def handle(df: DataFrame, step: int) -> None:
        dated = df.withColumn("flight_date", flight_date("Year", "Month", "DayofMonth")).where("flight_date is not null")
        counts = dated.groupBy(*group, "ingested_at").agg(
            F.count_if(F.col("Cancelled") == 1).alias("nb_cancelled"), F.count(F.lit(1)).alias("nb_fligts")
        )
        totals = _running_totals(spark, counts, group, ["nb_cancelled", "nb_fligts"], state_path, step)
        passed = totals.where(
            (F.col("nb_cancelled") >= min_cancelled) & (F.col("nb_cancelled") / F.col("nb_fligts") * 100 >= min_percent)
        )
        first = passed.groupBy(*group).agg(
            F.min_by(F.struct("nb_cancelled", "nb_fligts", F.col("ingested_at").alias("alert_time")), "ingested_at").alias("first")
        )
        alerts = first.select(*group, "first.*")
        if path_exists(spark, alerts_path):
            raised = spark.read.schema(ALERT_SCHEMA + ", batch_id bigint").parquet(alerts_path).where(F.col("batch_id") < step)
            earlier = raised.select(F.col("UniqueCarrier").alias("carrier"), F.col("flight_date").alias("day"))
            same = F.col("UniqueCarrier").eqNullSafe(F.col("carrier")) & (F.col("flight_date") == F.col("day"))
            alerts = alerts.join(earlier, same, "left_anti")
        alerts.write.mode("overwrite").parquet(batch_folder(alerts_path, step))

    run_deliveries(spark, notices, fact_schema(), handle, checkpoint)


def raised_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Every alert raised so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts_path).drop("batch_id")
