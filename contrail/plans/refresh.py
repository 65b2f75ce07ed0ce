"""From newly landed shard files to an up-to-date monthly summary.

Landed deliveries and those loaded before stand in one order per shard file: by time, and at equal times the landed one is later. A refresh
takes in each file's latest delivery if it is later than the one that the fact table holds, also if none of its lines
is valid. The summary then follows the fact table: it looks up which files were replaced since the version it
last followed, and recomputes the months of their old and new rows. Both tables change by whole commits, so a refresh can stop
anywhere, and the next one goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from contrail.operators.committed import VERSION, CommittedTable
from contrail.operators.joins import bounded_broadcast
from contrail.plans.ingest import LOAD_FLIGHT_SHARDS_SQL
from contrail.plans.reports import monthly_summary
from contrail.plans.stored_facts import STORED_COLUMNS, fact_table
from contrail.session import fresh_path
from contrail.sources import tables
from contrail.sources.schema import SUMMARY_NAMES, summary_schema
from contrail.sources.shards import malformed_lines, parse_lines

_LOADED, _LANDED = "0", "1"


def _deliveries(rows: DataFrame, time: str, kind: str) -> DataFrame:
    """(source_file, mark, at, kind) of each delivery: a mark is its time and kind as text that sorts like them."""
    each = rows.select("source_file", F.col(time).alias("at")).distinct()
    mark = F.concat(F.lpad(F.unix_micros("at").cast("string"), 20, "0"), F.lit(kind))
    return each.select("source_file", mark.alias("mark"), "at", F.lit(kind).alias("kind"))


class SummaryRefresh:
    """The fact table, its quarantine and the monthly summary under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.facts = fact_table(spark, f"{folder}/facts")
        # A month is replaced whole; ``period`` names it, as text because its number may be missing.
        schema = StructType([*summary_schema().fields, StructField("period", StringType())])
        self.summary = CommittedTable(spark, f"{folder}/summary", schema, "period", ("year", "Month", "Origin"))
        self.quarantine = f"{folder}/quarantine"

    def run(self, loaded: DataFrame, lines: DataFrame) -> DataFrame:
        """Take in ``loaded`` facts and landed ``lines``, each delivery once; returns the summary."""
        self.take_in(loaded, lines)
        self.follow()
        return self.rows()

    def take_in(self, loaded: DataFrame, lines: DataFrame) -> int:
        """Commit the deliveries that are later than what the fact table holds; returns its version."""
        every = _deliveries(loaded, "ingested_at", _LOADED).unionByName(_deliveries(lines, "arrived_at", _LANDED))
        latest = every.groupBy("source_file").agg(F.max(F.struct("mark", "at", "kind")).alias("last")).select("source_file", "last.*")
        held = self.facts.current_parts().select("source_file", F.col("mark").alias("held"))
        new = latest.join(held, "source_file", "left").where("held IS NULL OR mark > held").drop("held").persist()
        version = self.facts.version()
        if not new.isEmpty():
            version += 1

            def taken(rows: DataFrame, time: str, kind: str) -> DataFrame:
                wanted = new.where(F.col("kind") == kind).select("source_file", F.col("at").alias(time))
                return rows.join(bounded_broadcast(wanted), ["source_file", time], "left_semi")

            landed = taken(lines, "arrived_at", _LANDED)
            malformed_lines(landed).write.mode("overwrite").parquet(f"{self.quarantine}/version={version}")
            rows = taken(loaded, "ingested_at", _LOADED).select(*STORED_COLUMNS).unionByName(parse_lines(landed).select(*STORED_COLUMNS))
            self.facts.replace(f"deliveries {version}", new.select("source_file", "mark"), rows, keep_changes=False)
        new.unpersist()
        return version

    def follow(self) -> int:
        """Bring the summary up to the fact table's version; returns how many months were recomputed."""
        followed = max((int(c.label) for c in self.summary.commits()), default=0)
        now = self.facts.version()
        if followed == now:
            return 0
        replaced = self.facts.current_parts().where(F.col(VERSION) > followed)
        touched = self.facts.rows(replaced).select("Year", "Month").unionByName(self.facts.rows(replaced, upto=followed).select("Year", "Month"))
        months = touched.where("Year IS NOT NULL").distinct().select(self._period("Year").alias("period")).persist()
        facts = self.facts.rows().withColumn("period", self._period("Year")).join(bounded_broadcast(months), "period", "left_semi")
        self.summary.replace(str(now), months, monthly_summary(facts).withColumn("period", self._period("year")))
        count = months.count()
        months.unpersist()
        return count

    @staticmethod
    def _period(year: str):
        return F.concat_ws("-", F.col(year).cast("string"), F.coalesce(F.col("Month").cast("string"), F.lit("")))

    def rows(self) -> DataFrame:
        return self.summary.rows().select(*SUMMARY_NAMES)

    def changes(self, first: int = 1) -> DataFrame:
        """The summary's deleted and inserted rows by version, for its recipients."""
        return self.summary.changes(first).drop("period")


def refresh_summary_from_landing_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the facts stored so far, then take in the landed files."""
    job = SummaryRefresh(spark, fresh_path(spark, "refreshed-summary"))
    facts, lines = tables.flights(spark, data_dir), tables.shard_lines(spark, data_dir)
    job.run(facts, lines.limit(0))
    return job.run(facts, lines)


REFRESH_SUMMARY_FROM_LANDING_SQL = f"""
WITH d AS (
  SELECT source_file, max((t, kind)) AS last FROM (
    SELECT source_file, ingested_at AS t, 0 AS kind FROM flight_raw UNION ALL SELECT source_file, arrived_at, 1 FROM flight_csv
  ) GROUP BY source_file
), f AS (
  SELECT Year, Month, Origin, UniqueCarrier, Cancelled FROM flight_raw r JOIN d USING (source_file) WHERE d.last = (r.ingested_at, 0)
  UNION ALL
  SELECT Year, Month, Origin, UniqueCarrier, Cancelled FROM ({LOAD_FLIGHT_SHARDS_SQL}) r JOIN d USING (source_file)
  WHERE d.last = (r.arrived_at, 1)
), g AS (
  SELECT Year AS year, Month, Origin, UniqueCarrier, CAST(sum(Cancelled) AS BIGINT) AS nb_cancelled, count(*) AS nb_fligts,
         sum(Cancelled) / count(*) * 100 AS percent_cancelled
  FROM f WHERE Year IS NOT NULL GROUP BY Year, Month, Origin, UniqueCarrier
)
SELECT *, CAST(rank() OVER (PARTITION BY year, Month ORDER BY percent_cancelled DESC NULLS LAST) AS INTEGER) AS canceled_rank FROM g
"""
