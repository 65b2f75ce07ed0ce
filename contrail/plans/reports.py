"""Cancellation reports behind the flight dashboard and the analysis notebooks.

Every report reads the fact table as scanned (repeated rows and re-deliveries
included) and aggregates before it ranks, so windows only ever see one row per
group. Year parameters are plain filters on the stored ``Year`` column and
reach the Parquet scan as pushed filters. Dimension joins happen before
ranking: a code with no dimension row takes no rank, and a code with k rows
counts its flights k times, as the dashboard's inner joins do.

Each report has a ``*_from_tables(spark, data_dir, ...)`` form that reads the
stored tables, and reference SQL (``*_SQL``) stating its result over tables
registered under their stored names, with the default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.measures import cancellation_aggs, nb_flagged, percent_cancelled, rate
from contrail.operators.joins import join_dimension
from contrail.operators.ranking import top_k_with_ties, with_rank
from contrail.sources import tables

DEFAULT_YEAR = 1991


def _cancel_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*cancellation_aggs()).withColumn("percent_cancelled", percent_cancelled())


# ---------------------------------------------------------------- notebook reports


def worst_carrier_years(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k worst (year, carrier) pairs by cancellation rate, ranked across all years.

    No carrier join, so unknown codes take part. The single global window runs
    over the aggregated pairs only (years x carriers), never over flights.
    """
    g = _cancel_groups(facts.select("Year", "UniqueCarrier", "Cancelled"), ["Year", "UniqueCarrier"])
    top = top_k_with_ties(g, "percent_cancelled", k, "canceled_rank")
    return top.select(
        F.col("Year").alias("year"), "UniqueCarrier", "nb_cancelled", "percent_cancelled", "canceled_rank"
    )


WORST_CARRIER_YEARS_SQL = """
WITH g AS (
  SELECT Year AS year, UniqueCarrier, CAST(sum(Cancelled) AS BIGINT) AS nb_cancelled,
         count(*) AS nb_fligts, sum(Cancelled) / count(*) * 100 AS percent_cancelled
  FROM flight_raw GROUP BY Year, UniqueCarrier
), r AS (
  SELECT *, CAST(rank() OVER (ORDER BY percent_cancelled DESC NULLS LAST) AS INTEGER) AS canceled_rank FROM g
)
SELECT year, UniqueCarrier, nb_cancelled, percent_cancelled, canceled_rank FROM r WHERE canceled_rank <= 10
"""


def monthly_summary(facts: DataFrame) -> DataFrame:
    """Every (year, month, origin, carrier) of ``facts`` with its measures, ranked within the month."""
    rows = facts.select("Year", "Month", "Origin", "UniqueCarrier", "Cancelled")
    g = _cancel_groups(rows, ["Year", "Month", "Origin", "UniqueCarrier"])
    ranked = with_rank(g, "percent_cancelled", "canceled_rank", ["Year", "Month"])
    return ranked.select(
        F.col("Year").alias("year"),
        "Month",
        "Origin",
        "UniqueCarrier",
        "nb_cancelled",
        "nb_fligts",
        "percent_cancelled",
        "canceled_rank",
    )


def monthly_origin_carrier_rank(facts: DataFrame, year: int = 1998) -> DataFrame:
    """Every (month, origin, carrier) of one year with its measures, ranked within the month."""
    return monthly_summary(facts.where(F.col("Year") == F.lit(year)))


def monthly_origin_carrier_rank_sql(year: int) -> str:
    """Reference SQL of the monthly summary rows of one year."""
    return f"""
WITH g AS (
  SELECT Year AS year, Month, Origin, UniqueCarrier, CAST(sum(Cancelled) AS BIGINT) AS nb_cancelled,
         count(*) AS nb_fligts, sum(Cancelled) / count(*) * 100 AS percent_cancelled
  FROM flight_raw WHERE Year = {int(year)} GROUP BY Year, Month, Origin, UniqueCarrier
)
SELECT *, CAST(rank() OVER (PARTITION BY year, Month ORDER BY percent_cancelled DESC NULLS LAST) AS INTEGER)
       AS canceled_rank
FROM g
"""


MONTHLY_ORIGIN_CARRIER_RANK_SQL = monthly_origin_carrier_rank_sql(1998)


def weekday_carrier_report(facts: DataFrame, year: int = 1990) -> DataFrame:
    """Cancellation and arrival-delay rates by weekday and carrier for one year.

    Cancelled flights stay in both denominators; only the exact 'YES' arrival
    flag counts as delayed. The year is cast to text last, after filtering and
    grouping on the stored integer.
    """
    rows = facts.where(F.col("Year") == F.lit(year)).select(
        "Year", "DayOfWeek", "UniqueCarrier", "Cancelled", "IsArrDelayed"
    )
    g = rows.groupBy("Year", "DayOfWeek", "UniqueCarrier").agg(
        *cancellation_aggs(), nb_flagged("IsArrDelayed", "nb_delayed")
    )
    return g.select(
        F.col("Year").cast("string").alias("year"),
        "DayOfWeek",
        "UniqueCarrier",
        "nb_cancelled",
        "nb_delayed",
        "nb_fligts",
        percent_cancelled(),
        rate("nb_delayed", "nb_fligts").alias("percent_delayed"),
    ).orderBy(F.col("DayOfWeek").asc_nulls_first(), F.col("percent_cancelled").desc_nulls_last())


WEEKDAY_CARRIER_REPORT_SQL = """
SELECT CAST(Year AS VARCHAR) AS year, DayOfWeek, UniqueCarrier,
       CAST(sum(Cancelled) AS BIGINT) AS nb_cancelled,
       count(CASE WHEN IsArrDelayed = 'YES' THEN 1 END) AS nb_delayed,
       count(*) AS nb_fligts,
       sum(Cancelled) / count(*) * 100 AS percent_cancelled,
       count(CASE WHEN IsArrDelayed = 'YES' THEN 1 END) / count(*) * 100 AS percent_delayed
FROM flight_raw WHERE Year = 1990
GROUP BY Year, DayOfWeek, UniqueCarrier
ORDER BY DayOfWeek NULLS FIRST, percent_cancelled DESC NULLS LAST
"""


# ---------------------------------------------------------------- dashboard counters


def total_flights(facts: DataFrame) -> DataFrame:
    """One row: the number of fact rows (a header read as data counts too)."""
    return facts.agg(F.count(F.lit(1)).alias("row_count"))


TOTAL_FLIGHTS_SQL = "SELECT count(*) AS row_count FROM flight_raw"


def flights_in_year(facts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row: the number of fact rows of ``year`` (0 when none)."""
    return facts.where(F.col("Year") == F.lit(year)).agg(F.count(F.lit(1)).alias("row_count"))


FLIGHTS_IN_YEAR_SQL = "SELECT count(*) AS row_count FROM flight_raw WHERE Year = 1991"


def available_years(facts: DataFrame) -> DataFrame:
    """Distinct non-NULL years, ascending: the choices of the dashboard's year parameter."""
    return (
        facts.select(F.col("Year").alias("year"))
        .where(F.col("year").isNotNull())
        .distinct()
        .orderBy("year")
    )


AVAILABLE_YEARS_SQL = "SELECT DISTINCT Year AS year FROM flight_raw WHERE Year IS NOT NULL ORDER BY year"


# ---------------------------------------------------------------- dashboard rankings


def _carrier_months(facts: DataFrame, airlines: DataFrame, year: int | None) -> DataFrame:
    """Joined facts aggregated to (Year, Month, UniqueCarrier, Description).

    The monthly grain is fine enough to derive every yearly carrier figure,
    so reports that need both read the facts once.
    """
    rows = facts.select("Year", "Month", "UniqueCarrier", "Cancelled")
    rows = rows.where(F.col("Year") == F.lit(year)) if year is not None else rows.where(F.col("Year").isNotNull())
    joined = join_dimension(rows, airlines.select("UniqueCode", "Description"), "UniqueCarrier", "UniqueCode")
    return joined.groupBy("Year", "Month", "UniqueCarrier", "Description").agg(*cancellation_aggs())


def _carrier_years(carrier_months: DataFrame, keys: list[str]) -> DataFrame:
    return (
        carrier_months.groupBy(*keys)
        .agg(F.sum("nb_cancelled").alias("nb_cancelled"), F.sum("nb_fligts").alias("nb_fligts"))
        .withColumn("percent_cancelled", percent_cancelled())
    )


def _worst_carriers_from_months(carrier_months: DataFrame, k: int) -> DataFrame:
    g = _carrier_years(carrier_months, ["Year", "UniqueCarrier", "Description"])
    top = top_k_with_ties(g, "percent_cancelled", k, "canceled_rank", ["Year"])
    return top.select(
        F.col("Year").alias("year"),
        "UniqueCarrier",
        F.concat(F.col("canceled_rank").cast("string"), F.lit("_"), F.col("UniqueCarrier")).alias("rank_airline"),
        "Description",
        "nb_cancelled",
        "percent_cancelled",
        "canceled_rank",
    )


def worst_carriers(facts: DataFrame, airlines: DataFrame, year: int = DEFAULT_YEAR, k: int = 5) -> DataFrame:
    """A year's k worst carriers by cancellation rate, labelled, sorted by cancellations."""
    top = _worst_carriers_from_months(_carrier_months(facts, airlines, year), k)
    return top.orderBy(F.col("nb_cancelled").desc_nulls_last())


WORST_CARRIERS_SQL = """
WITH g AS (
  SELECT f.Year AS year, f.UniqueCarrier, a.Description, CAST(sum(f.Cancelled) AS BIGINT) AS nb_cancelled,
         count(*) AS nb_fligts, sum(f.Cancelled) / count(*) * 100 AS percent_cancelled
  FROM flight_raw f JOIN airlines a ON f.UniqueCarrier = a.UniqueCode
  WHERE f.Year = 1991 GROUP BY f.Year, f.UniqueCarrier, a.Description
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY percent_cancelled DESC NULLS LAST) AS INTEGER)
         AS canceled_rank FROM g
)
SELECT year, UniqueCarrier, CAST(canceled_rank AS VARCHAR) || '_' || UniqueCarrier AS rank_airline,
       Description, nb_cancelled, percent_cancelled, canceled_rank
FROM r WHERE canceled_rank <= 5 ORDER BY nb_cancelled DESC NULLS LAST
"""


def _worst_carriers_by_month_from_months(carrier_months: DataFrame, k: int) -> DataFrame:
    yearly = _carrier_years(carrier_months, ["Year", "UniqueCarrier"])
    worst = top_k_with_ties(yearly, "percent_cancelled", k, "canceled_rank", ["Year"]).select("Year", "UniqueCarrier")
    monthly = carrier_months.join(worst, on=["Year", "UniqueCarrier"], how="left_semi")
    return monthly.select(
        F.col("Year").alias("year"),
        F.col("Month").alias("month"),
        "UniqueCarrier",
        "Description",
        "nb_cancelled",
        "nb_fligts",
        percent_cancelled(),
    )


def worst_carriers_by_month(
    facts: DataFrame, airlines: DataFrame, year: int = DEFAULT_YEAR, k: int = 5
) -> DataFrame:
    """Monthly figures, within a year, of the k carriers worst over that whole year.

    The yearly ranking is derived from the monthly aggregate, so the facts are
    scanned once; the semi join to the ranked carriers runs on aggregated rows.
    """
    return _worst_carriers_by_month_from_months(_carrier_months(facts, airlines, year), k)


WORST_CARRIERS_BY_MONTH_SQL = """
WITH j AS (
  SELECT f.Year, f.Month, f.UniqueCarrier, a.Description, f.Cancelled
  FROM flight_raw f JOIN airlines a ON f.UniqueCarrier = a.UniqueCode WHERE f.Year = 1991
), y AS (
  SELECT Year, UniqueCarrier,
         rank() OVER (PARTITION BY Year ORDER BY sum(Cancelled) / count(*) * 100 DESC NULLS LAST) AS rk
  FROM j GROUP BY Year, UniqueCarrier
)
SELECT Year AS year, Month AS month, UniqueCarrier, Description, CAST(sum(Cancelled) AS BIGINT) AS nb_cancelled,
       count(*) AS nb_fligts, sum(Cancelled) / count(*) * 100 AS percent_cancelled
FROM j WHERE UniqueCarrier IN (SELECT UniqueCarrier FROM y WHERE rk <= 5)
GROUP BY Year, Month, UniqueCarrier, Description
"""


def _airport_groups(facts: DataFrame, airports: DataFrame, year: int | None) -> DataFrame:
    rows = facts.select("Year", "Origin", "Cancelled")
    rows = rows.where(F.col("Year") == F.lit(year)) if year is not None else rows.where(F.col("Year").isNotNull())
    joined = join_dimension(rows, airports.select("iata", "name", "lat", "lon"), "Origin", "iata")
    return _cancel_groups(joined, ["Year", "Origin", "name", "lat", "lon"])


def _worst_airports_from_groups(groups: DataFrame, k: int) -> DataFrame:
    top = top_k_with_ties(groups, "percent_cancelled", k, "canceled_rank", ["Year"])
    return top.select(
        F.col("Year").alias("year"),
        "Origin",
        "name",
        "lat",
        "lon",
        "nb_cancelled",
        "nb_fligts",
        "percent_cancelled",
        "canceled_rank",
    )


def worst_airports(facts: DataFrame, airports: DataFrame, year: int = DEFAULT_YEAR, k: int = 10) -> DataFrame:
    """A year's k origin airports with the highest cancellation rate, with map coordinates."""
    return _worst_airports_from_groups(_airport_groups(facts, airports, year), k)


def worst_airports_sql(year_filter: str) -> str:
    return f"""
WITH g AS (
  SELECT f.Year AS year, f.Origin, a.name, a.lat, a.lon, CAST(sum(f.Cancelled) AS BIGINT) AS nb_cancelled,
         count(*) AS nb_fligts, sum(f.Cancelled) / count(*) * 100 AS percent_cancelled
  FROM flight_raw f JOIN airports a ON f.Origin = a.iata
  WHERE {year_filter} GROUP BY f.Year, f.Origin, a.name, a.lat, a.lon
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY percent_cancelled DESC NULLS LAST) AS INTEGER)
         AS canceled_rank FROM g
)
SELECT * FROM r WHERE canceled_rank <= 10
"""


WORST_AIRPORTS_SQL = worst_airports_sql("f.Year = 1991")


def worst_airports_every_year(facts: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """The map's k worst origins for every year at once: one scan, one window per year."""
    return _worst_airports_from_groups(_airport_groups(facts, airports, None), k)


WORST_AIRPORTS_EVERY_YEAR_SQL = worst_airports_sql("f.Year IS NOT NULL")


def carrier_year_ranking(facts: DataFrame, airlines: DataFrame) -> DataFrame:
    """Every carrier's measures and rank within every year, with names, no cut."""
    rows = facts.select("Year", "UniqueCarrier", "Cancelled").where(F.col("Year").isNotNull())
    joined = join_dimension(rows, airlines.select("UniqueCode", "Description"), "UniqueCarrier", "UniqueCode")
    g = _cancel_groups(joined, ["Year", "UniqueCarrier", "Description"])
    ranked = with_rank(g, "percent_cancelled", "canceled_rank", ["Year"])
    return ranked.select(
        F.col("Year").alias("year"),
        "UniqueCarrier",
        "Description",
        "nb_cancelled",
        "nb_fligts",
        "percent_cancelled",
        "canceled_rank",
    )


CARRIER_YEAR_RANKING_SQL = """
WITH g AS (
  SELECT f.Year AS year, f.UniqueCarrier, a.Description, CAST(sum(f.Cancelled) AS BIGINT) AS nb_cancelled,
         count(*) AS nb_fligts, sum(f.Cancelled) / count(*) * 100 AS percent_cancelled
  FROM flight_raw f JOIN airlines a ON f.UniqueCarrier = a.UniqueCode
  WHERE f.Year IS NOT NULL GROUP BY f.Year, f.UniqueCarrier, a.Description
)
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY percent_cancelled DESC NULLS LAST) AS INTEGER)
       AS canceled_rank FROM g
"""


# ---------------------------------------------------------------- chart datasets


def heatmap_dataset(facts: DataFrame, airlines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Carrier-by-month cells of the heat map: summed monthly rates of the worst carriers.

    Only existing cells are emitted; missing months are not filled with zero.
    """
    monthly = worst_carriers_by_month(facts, airlines, year)
    return _heatmap_from(monthly)


def _heatmap_from(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("UniqueCarrier", "month").agg(F.sum("percent_cancelled").alias("percent_cancelled"))


HEATMAP_DATASET_SQL = f"""
SELECT UniqueCarrier, month, sum(percent_cancelled) AS percent_cancelled
FROM ({WORST_CARRIERS_BY_MONTH_SQL}) m GROUP BY UniqueCarrier, month
"""


def rank_chart_dataset(facts: DataFrame, airlines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Cancellations and rate per rank label of the year's worst carriers (bar chart)."""
    return _rank_chart_from(_worst_carriers_from_months(_carrier_months(facts, airlines, year), 5))


def _rank_chart_from(worst: DataFrame) -> DataFrame:
    return worst.groupBy("rank_airline").agg(
        F.sum("nb_cancelled").alias("nb_cancelled"), F.sum("percent_cancelled").alias("percent_cancelled")
    )


RANK_CHART_DATASET_SQL = f"""
SELECT rank_airline, CAST(sum(nb_cancelled) AS BIGINT) AS nb_cancelled, sum(percent_cancelled) AS percent_cancelled
FROM ({WORST_CARRIERS_SQL.replace("ORDER BY nb_cancelled DESC NULLS LAST", "")}) w GROUP BY rank_airline
"""


def dashboard_datasets(
    facts: DataFrame, airlines: DataFrame, airports: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """All five data widgets of the dashboard for one year, computed by one job.

    Output: one row per widget row, ``widget`` naming the widget and ``row``
    holding that row as JSON. The carrier-month aggregate feeding the heat map
    and the bar chart is planned once and its exchange reused; the counters
    are plain aggregates over the same pruned scan.
    """
    months = _carrier_months(facts, airlines, year)
    widgets = {
        "total_flights": total_flights(facts),
        "flights_in_year": flights_in_year(facts, year),
        "worst_airports": worst_airports(facts, airports, year),
        "heatmap": _heatmap_from(_worst_carriers_by_month_from_months(months, 5)),
        "rank_chart": _rank_chart_from(_worst_carriers_from_months(months, 5)),
    }
    parts = [
        df.select(F.lit(name).alias("widget"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in widgets.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- stored-table forms


def worst_carrier_years_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return worst_carrier_years(tables.flights(spark, data_dir))


def monthly_origin_carrier_rank_from_tables(spark: SparkSession, data_dir: str, year: int = 1998) -> DataFrame:
    return monthly_origin_carrier_rank(tables.flights(spark, data_dir), year)


def weekday_carrier_report_from_tables(spark: SparkSession, data_dir: str, year: int = 1990) -> DataFrame:
    return weekday_carrier_report(tables.flights(spark, data_dir), year)


def total_flights_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_flights(tables.flights(spark, data_dir))


def flights_in_year_from_tables(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return flights_in_year(tables.flights(spark, data_dir), year)


def available_years_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return available_years(tables.flights(spark, data_dir))


def worst_carriers_from_tables(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return worst_carriers(tables.flights(spark, data_dir), tables.airlines(spark, data_dir), year)


def worst_carriers_by_month_from_tables(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return worst_carriers_by_month(tables.flights(spark, data_dir), tables.airlines(spark, data_dir), year)


def worst_airports_from_tables(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return worst_airports(tables.flights(spark, data_dir), tables.airports(spark, data_dir), year)


def worst_airports_every_year_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return worst_airports_every_year(tables.flights(spark, data_dir), tables.airports(spark, data_dir))


def carrier_year_ranking_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_year_ranking(tables.flights(spark, data_dir), tables.airlines(spark, data_dir))


def heatmap_dataset_from_tables(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return heatmap_dataset(tables.flights(spark, data_dir), tables.airlines(spark, data_dir), year)


def rank_chart_dataset_from_tables(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return rank_chart_dataset(tables.flights(spark, data_dir), tables.airlines(spark, data_dir), year)


def dashboard_datasets_from_tables(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return dashboard_datasets(
        tables.flights(spark, data_dir), tables.airlines(spark, data_dir), tables.airports(spark, data_dir), year
    )
