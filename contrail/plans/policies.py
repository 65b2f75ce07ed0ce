"""Row-level access: flights filtered by the reader's state rules.

A principal listed in the rules sees only flights whose origin airport lies
in one of its states; every unlisted principal sees all flights (allow by
default). The rule is a filter, not a security boundary: anyone who can read
the underlying files can bypass it.

The filter is written once as SQL over the joined flights. With
``current_user()`` as the principal it is stored as a view and evaluated for
whoever reads it; with an explicit principal it is an ordinary query. The
rules are tiny, so the planner turns both subqueries into broadcast semi
joins and the facts are scanned once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.joins import fits_broadcast, join_dimension
from contrail.sources import tables
from contrail.sources.schema import FACT_NAMES

# The rule depends only on the airport's state and the reader, so it filters the
# airports before the join; the facts then meet a small, already-filtered dimension.
# {hint} names the airports as the broadcast side once their size has been checked.
_FILTERED = """
SELECT {hint}f.*, a.state, a.airport
FROM {facts} f JOIN (
  SELECT a.iata, a.state, a.airport FROM {airports} a
  WHERE NOT EXISTS (SELECT 1 FROM {rules} r WHERE r.principal = %(p)s)
     OR a.state IN (SELECT r.state FROM {rules} r WHERE r.principal = %(p)s)
) a ON f.Origin = a.iata
"""

# The same filter when unlisted principals are denied: only listed states are visible.
_FILTERED_DENY = """
SELECT {hint}f.*, a.state, a.airport
FROM {facts} f JOIN (
  SELECT a.iata, a.state, a.airport FROM {airports} a
  WHERE a.state IN (SELECT r.state FROM {rules} r WHERE r.principal = %(p)s)
) a ON f.Origin = a.iata
"""


def _filter_sql(allow_unlisted: bool, airports: DataFrame) -> str:
    """The filter's SQL text, broadcasting the airports when they are within the broadcast bound.

    Without the hint the planner compares size estimates only, and a fact
    table below its broadcast threshold could be shipped to every task instead.
    """
    hint = "/*+ BROADCAST(a) */ " if fits_broadcast(airports, remember=True) else ""
    return (_FILTERED if allow_unlisted else _FILTERED_DENY).replace("{hint}", hint)


def secured_flights(
    spark: SparkSession,
    facts: DataFrame,
    airports: DataFrame,
    rules: DataFrame,
    principal: str | None = None,
    allow_unlisted: bool = True,
) -> DataFrame:
    """Flights with origin state and airport name, as ``principal`` (default: the reader) may see them.

    ``allow_unlisted=False`` denies by default: a principal without rules sees no rows.
    """
    p = "current_user()" if principal is None else ":principal"
    args = None if principal is None else {"principal": principal}
    codes = airports.select("iata", "state", "airport")
    out = spark.sql(
        _filter_sql(allow_unlisted, codes) % {"p": p},
        args=args,
        facts=facts.select(*FACT_NAMES),
        airports=codes,
        rules=rules.select("principal", "state"),
    )
    return out.select(*FACT_NAMES, "state", "airport")


def create_secured_view(
    spark: SparkSession, view: str, facts_table: str, airports_table: str, rules_table: str,
    allow_unlisted: bool = True,
) -> None:
    """Store the filter as a view over catalog tables, evaluated for each reader.

    The text holds no join hint, as the tables may grow while the view stays; each read is planned by their sizes then.
    """
    text = (_FILTERED if allow_unlisted else _FILTERED_DENY).replace("{hint}", "")
    body = text.format(facts=facts_table, airports=airports_table, rules=rules_table) % {"p": "current_user()"}
    cols = ", ".join(FACT_NAMES + ["state", "airport"])
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {cols} FROM ({body})")


def secured_flights_preview(
    spark: SparkSession, facts: DataFrame, airports: DataFrame, rules: DataFrame, principal: str | None = None,
    n: int = 10
) -> DataFrame:
    """Any ``n`` rows of the filtered flights (a quick look, not a sample)."""
    return secured_flights(spark, facts, airports, rules, principal).limit(n)


def principal_visible_counts(
    facts: DataFrame, airports: DataFrame, rules: DataFrame, allow_unlisted: bool = True
) -> DataFrame:
    """How many joined flight rows each listed principal can see, plus any unlisted one (NULL).

    The joined flights are counted per state once; each principal's count is
    then a sum over its states, so the facts are scanned a single time
    however many principals there are.
    """
    per_state = (
        join_dimension(facts.select("Origin"), airports.select("iata", "state"), "Origin", "iata")
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    listed = rules.select("principal").distinct()
    allowed = rules.where(F.col("state").isNotNull()).select("principal", "state").distinct()
    visible = (
        listed.join(allowed, on="principal", how="left")
        .join(per_state, on="state", how="left")
        .groupBy("principal")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("visible_rows"))
    )
    unlisted_rows = F.coalesce(F.sum("n"), F.lit(0)) if allow_unlisted else F.lit(0)
    everyone = per_state.agg(unlisted_rows.cast("bigint").alias("visible_rows")).select(
        F.lit(None).cast("string").alias("principal"), "visible_rows"
    )
    return visible.unionByName(everyone)


# ---------------------------------------------------------------- stored-table forms


def secured_flights_from_tables(spark: SparkSession, data_dir: str, principal: str | None = None) -> DataFrame:
    """The secured view over the stored tables, read as ``principal`` (default: the session user)."""
    if principal is not None:
        return secured_flights(spark, tables.flights(spark, data_dir), tables.airports(spark, data_dir),
                               tables.access_rules(spark, data_dir), principal)
    ns = f"flights_secured_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
    for name in ("flight_raw", "airports", "access_rules"):
        path = f"{data_dir.rstrip('/')}/{name}.parquet"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {ns}.{name} USING parquet LOCATION '{path}'")
    create_secured_view(spark, f"{ns}.secured_flights", f"{ns}.flight_raw", f"{ns}.airports", f"{ns}.access_rules")
    return spark.table(f"{ns}.secured_flights")


def secured_flights_preview_from_tables(spark: SparkSession, data_dir: str, principal: str | None = None) -> DataFrame:
    return secured_flights_from_tables(spark, data_dir, principal).limit(10)


def principal_visible_counts_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return principal_visible_counts(
        tables.flights(spark, data_dir), tables.airports(spark, data_dir), tables.access_rules(spark, data_dir)
    )


def secured_flights_sql(principal_sql: str) -> str:
    cols = ", ".join(f"f.{c}" for c in FACT_NAMES)
    return f"""
SELECT {cols}, a.state, a.airport FROM flight_raw f JOIN airports a ON f.Origin = a.iata
WHERE NOT EXISTS (SELECT 1 FROM access_rules r WHERE r.principal = {principal_sql})
   OR a.state IN (SELECT r.state FROM access_rules r WHERE r.principal = {principal_sql})
"""


# The session user of a batch job is not a listed principal, so it sees every joined row.
SECURED_FLIGHTS_SQL = secured_flights_sql("'unlisted reader'")

PRINCIPAL_VISIBLE_COUNTS_SQL = """
WITH j AS (SELECT a.state FROM flight_raw f JOIN airports a ON f.Origin = a.iata),
s AS (SELECT state, count(*) AS n FROM j GROUP BY state),
p AS (SELECT DISTINCT principal FROM access_rules),
ps AS (SELECT DISTINCT principal, state FROM access_rules WHERE state IS NOT NULL)
SELECT p.principal, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS visible_rows
FROM p LEFT JOIN ps ON p.principal = ps.principal LEFT JOIN s ON s.state = ps.state GROUP BY p.principal
UNION ALL
SELECT NULL, (SELECT count(*) FROM j)
"""
