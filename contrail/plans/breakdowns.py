"""Operational breakdowns of the fact table: routes, causes, hours, trends, traffic.

All of them are one aggregation over the scanned facts, sometimes followed by
a window over the aggregated rows (shares, year-over-year, trailing months,
ranks). Windows that compare neighbouring periods use value ranges on the
period number (``Year - 1``, ``month - 2 .. month``), so a missing period
yields NULL instead of silently pairing with an older one.

Numbers delivered as text count only when they spell an integer exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.dates import month_index
from contrail.functions.measures import cancellation_aggs, nb_flagged, percent_cancelled, rate
from contrail.functions.parsing import exact_int
from contrail.operators.joins import join_dimension
from contrail.operators.ranking import rank_desc, top_k_with_ties
from contrail.sources import tables


def _int_sql(column: str) -> str:
    return f"(CASE WHEN regexp_full_match({column}, '-?[0-9]+') THEN TRY_CAST({column} AS INTEGER) END)"


def route_delay_rates(facts: DataFrame) -> DataFrame:
    """Cancellation and arrival-delay rates of every (year, origin, destination)."""
    g = facts.groupBy("Year", "Origin", "Dest").agg(*cancellation_aggs(), nb_flagged("IsArrDelayed", "nb_delayed"))
    return g.select(
        F.col("Year").alias("year"),
        "Origin",
        "Dest",
        "nb_fligts",
        "nb_cancelled",
        "nb_delayed",
        percent_cancelled(),
        rate("nb_delayed", "nb_fligts").alias("percent_delayed"),
    )


ROUTE_DELAY_RATES_SQL = """
SELECT Year AS year, Origin, Dest, count(*) AS nb_fligts, CAST(sum(Cancelled) AS BIGINT) AS nb_cancelled,
       count(*) FILTER (WHERE IsArrDelayed = 'YES') AS nb_delayed,
       sum(Cancelled) / count(*) * 100 AS percent_cancelled,
       count(*) FILTER (WHERE IsArrDelayed = 'YES') / count(*) * 100 AS percent_delayed
FROM flight_raw GROUP BY Year, Origin, Dest
"""

_CAUSES = (
    ("CarrierDelay", "carrier_minutes"),
    ("WeatherDelay", "weather_minutes"),
    ("NASDelay", "nas_minutes"),
    ("SecurityDelay", "security_minutes"),
    ("LateAircraftDelay", "late_aircraft_minutes"),
)


def delay_cause_totals(facts: DataFrame) -> DataFrame:
    """Minutes of arrival delay by cause per carrier and year."""
    parsed = facts.select("Year", "UniqueCarrier", *[exact_int(c).alias(out) for c, out in _CAUSES])
    has_cause = F.greatest(*[F.col(out).isNotNull().cast("int") for _, out in _CAUSES]) == 1
    g = parsed.groupBy("Year", "UniqueCarrier").agg(
        *[F.sum(out).cast("bigint").alias(out) for _, out in _CAUSES], F.count_if(has_cause).alias("caused_rows")
    )
    return g.select(F.col("Year").alias("year"), "UniqueCarrier", *[out for _, out in _CAUSES], "caused_rows")


DELAY_CAUSE_TOTALS_SQL = f"""
SELECT Year AS year, UniqueCarrier,
       {", ".join(f"CAST(sum({_int_sql(c)}) AS BIGINT) AS {out}" for c, out in _CAUSES)},
       count(*) FILTER (WHERE {" OR ".join(f"{_int_sql(c)} IS NOT NULL" for c, _ in _CAUSES)}) AS caused_rows
FROM flight_raw GROUP BY Year, UniqueCarrier
"""


def cancellation_code_mix(facts: DataFrame) -> DataFrame:
    """How each carrier's cancellations in a year split across cause codes (NULL and 'NA' distinct)."""
    g = (
        facts.where(F.col("Cancelled") == 1)
        .groupBy("Year", "UniqueCarrier", "CancellationCode")
        .agg(F.count(F.lit(1)).alias("cancelled_rows"))
    )
    total = F.sum("cancelled_rows").over(Window.partitionBy("Year", "UniqueCarrier"))
    return g.select(
        F.col("Year").alias("year"),
        "UniqueCarrier",
        "CancellationCode",
        "cancelled_rows",
        rate("cancelled_rows", total).alias("share_pct"),
    )


CANCELLATION_CODE_MIX_SQL = """
SELECT Year AS year, UniqueCarrier, CancellationCode, count(*) AS cancelled_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY Year, UniqueCarrier) * 100 AS share_pct
FROM flight_raw WHERE Cancelled = 1 GROUP BY Year, UniqueCarrier, CancellationCode
"""


def hourly_delay_profile(facts: DataFrame) -> DataFrame:
    """Delay and cancellation rates by scheduled departure hour, per year."""
    rows = facts.select("Year", F.floor(F.col("CRSDepTime") / 100).cast("int").alias("dep_hour"), "Cancelled",
                        "IsDepDelayed", "IsArrDelayed")
    g = rows.groupBy("Year", "dep_hour").agg(
        F.count(F.lit(1)).alias("nb_fligts"),
        nb_flagged("IsDepDelayed", "nb_dep_delayed"),
        nb_flagged("IsArrDelayed", "nb_arr_delayed"),
        F.sum("Cancelled").alias("nb_cancelled"),
    )
    return g.select(
        F.col("Year").alias("year"),
        "dep_hour",
        "nb_fligts",
        "nb_dep_delayed",
        "nb_arr_delayed",
        "nb_cancelled",
        rate("nb_arr_delayed", "nb_fligts").alias("percent_arr_delayed"),
    )


HOURLY_DELAY_PROFILE_SQL = """
SELECT Year AS year, CAST(floor(CRSDepTime / 100) AS INTEGER) AS dep_hour, count(*) AS nb_fligts,
       count(*) FILTER (WHERE IsDepDelayed = 'YES') AS nb_dep_delayed,
       count(*) FILTER (WHERE IsArrDelayed = 'YES') AS nb_arr_delayed,
       CAST(sum(Cancelled) AS BIGINT) AS nb_cancelled,
       count(*) FILTER (WHERE IsArrDelayed = 'YES') / count(*) * 100 AS percent_arr_delayed
FROM flight_raw GROUP BY 1, 2
"""


def average_arrival_delay(facts: DataFrame) -> DataFrame:
    """Mean arrival delay and share of arrivals 15+ minutes late, per origin and year."""
    rows = facts.select("Year", "Origin", exact_int("ArrDelay").alias("delay"))
    g = rows.groupBy("Year", "Origin").agg(
        F.count("delay").alias("n_measured"),
        F.avg("delay").alias("avg_arr_delay"),
        F.count_if(F.col("delay") >= 15).alias("late15"),
    )
    return g.select(
        F.col("Year").alias("year"),
        "Origin",
        "n_measured",
        "avg_arr_delay",
        F.when(F.col("n_measured") > 0, rate("late15", "n_measured")).alias("percent_late15"),
    )


AVERAGE_ARRIVAL_DELAY_SQL = f"""
SELECT Year AS year, Origin, count({_int_sql("ArrDelay")}) AS n_measured, avg({_int_sql("ArrDelay")}) AS avg_arr_delay,
       CASE WHEN count({_int_sql("ArrDelay")}) > 0 THEN
         count(*) FILTER (WHERE {_int_sql("ArrDelay")} >= 15) / count({_int_sql("ArrDelay")}) * 100 END
         AS percent_late15
FROM flight_raw GROUP BY Year, Origin
"""


def carrier_market_share(facts: DataFrame) -> DataFrame:
    """Each carrier's share of its year's flights."""
    g = facts.where(F.col("Year").isNotNull()).groupBy("Year", "UniqueCarrier").agg(F.count(F.lit(1)).alias("nb_fligts"))
    total = F.sum("nb_fligts").over(Window.partitionBy("Year"))
    return g.select(F.col("Year").alias("year"), "UniqueCarrier", "nb_fligts", rate("nb_fligts", total).alias("share_pct"))


CARRIER_MARKET_SHARE_SQL = """
SELECT Year AS year, UniqueCarrier, count(*) AS nb_fligts,
       count(*) / sum(count(*)) OVER (PARTITION BY Year) * 100 AS share_pct
FROM flight_raw WHERE Year IS NOT NULL GROUP BY Year, UniqueCarrier
"""


def monthly_cancel_trend(facts: DataFrame) -> DataFrame:
    """Each carrier's monthly cancellation rate beside the same month a year earlier."""
    g = (
        facts.where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
        .groupBy("UniqueCarrier", "Year", "Month")
        .agg(*cancellation_aggs())
        .withColumn("percent_cancelled", percent_cancelled())
    )
    prev_year = Window.partitionBy("UniqueCarrier", "Month").orderBy("Year").rangeBetween(-1, -1)
    with_prev = g.withColumn("prev_percent", F.first("percent_cancelled").over(prev_year))
    return with_prev.select(
        "UniqueCarrier",
        F.col("Year").alias("year"),
        "Month",
        "nb_cancelled",
        "nb_fligts",
        "percent_cancelled",
        "prev_percent",
        (F.col("percent_cancelled") - F.col("prev_percent")).alias("yoy_change"),
    )


MONTHLY_CANCEL_TREND_SQL = """
WITH g AS (
  SELECT UniqueCarrier, Year, Month, CAST(sum(Cancelled) AS BIGINT) AS nb_cancelled, count(*) AS nb_fligts,
         sum(Cancelled) / count(*) * 100 AS percent_cancelled
  FROM flight_raw WHERE Year IS NOT NULL AND Month IS NOT NULL GROUP BY UniqueCarrier, Year, Month
)
SELECT g.UniqueCarrier, g.Year AS year, g.Month, g.nb_cancelled, g.nb_fligts, g.percent_cancelled,
       p.percent_cancelled AS prev_percent, g.percent_cancelled - p.percent_cancelled AS yoy_change
FROM g LEFT JOIN g p ON p.UniqueCarrier IS NOT DISTINCT FROM g.UniqueCarrier AND p.Month = g.Month
                    AND p.Year = g.Year - 1
"""


def rolling_cancel_rate(facts: DataFrame) -> DataFrame:
    """Each carrier's cancellation rate over the trailing three calendar months."""
    g = (
        facts.where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
        .groupBy("UniqueCarrier", "Year", "Month")
        .agg(*cancellation_aggs())
        .withColumn("m", month_index("Year", "Month"))
    )
    trailing = Window.partitionBy("UniqueCarrier").orderBy("m").rangeBetween(-2, 0)
    rolled = g.select(
        "UniqueCarrier",
        F.col("Year").alias("year"),
        "Month",
        F.sum("nb_fligts").over(trailing).alias("rolling_flights"),
        F.sum("nb_cancelled").over(trailing).alias("rolling_cancelled"),
    )
    return rolled.withColumn("rolling_percent", rate("rolling_cancelled", "rolling_flights"))


ROLLING_CANCEL_RATE_SQL = """
WITH g AS (
  SELECT UniqueCarrier, Year, Month, Year * 12 + Month - 1 AS m, CAST(sum(Cancelled) AS BIGINT) AS c, count(*) AS n
  FROM flight_raw WHERE Year IS NOT NULL AND Month IS NOT NULL GROUP BY UniqueCarrier, Year, Month
)
SELECT g.UniqueCarrier, g.Year AS year, g.Month, sum(p.n) AS rolling_flights,
       CAST(sum(p.c) AS BIGINT) AS rolling_cancelled, sum(p.c) / sum(p.n) * 100 AS rolling_percent
FROM g JOIN g p ON p.UniqueCarrier IS NOT DISTINCT FROM g.UniqueCarrier AND p.m BETWEEN g.m - 2 AND g.m
GROUP BY g.UniqueCarrier, g.Year, g.Month
"""


def carrier_rank_changes(facts: DataFrame) -> DataFrame:
    """Each carrier's cancellation-rate rank per year and its move since the previous year."""
    g = (
        facts.where(F.col("Year").isNotNull())
        .groupBy("Year", "UniqueCarrier")
        .agg(*cancellation_aggs())
        .withColumn("percent_cancelled", percent_cancelled())
        .withColumn("canceled_rank", rank_desc("percent_cancelled", ["Year"]))
    )
    prev_year = Window.partitionBy("UniqueCarrier").orderBy("Year").rangeBetween(-1, -1)
    with_prev = g.withColumn("prev_rank", F.first("canceled_rank").over(prev_year))
    return with_prev.select(
        F.col("Year").alias("year"),
        "UniqueCarrier",
        "nb_fligts",
        "percent_cancelled",
        "canceled_rank",
        "prev_rank",
        (F.col("prev_rank") - F.col("canceled_rank")).alias("rank_change"),
    )


CARRIER_RANK_CHANGES_SQL = """
WITH g AS (
  SELECT Year, UniqueCarrier, count(*) AS nb_fligts, sum(Cancelled) / count(*) * 100 AS percent_cancelled,
         CAST(rank() OVER (PARTITION BY Year ORDER BY sum(Cancelled) / count(*) * 100 DESC NULLS LAST) AS INTEGER)
           AS canceled_rank
  FROM flight_raw WHERE Year IS NOT NULL GROUP BY Year, UniqueCarrier
)
SELECT g.Year AS year, g.UniqueCarrier, g.nb_fligts, g.percent_cancelled, g.canceled_rank,
       p.canceled_rank AS prev_rank, p.canceled_rank - g.canceled_rank AS rank_change
FROM g LEFT JOIN g p ON p.UniqueCarrier IS NOT DISTINCT FROM g.UniqueCarrier AND p.Year = g.Year - 1
"""


def airport_traffic_rank(facts: DataFrame) -> DataFrame:
    """Departures, arrivals and movements of every airport code per year, ranked.

    Each flight is expanded into its two airport ends before one aggregation,
    so the facts are scanned and shuffled once (partially aggregated per task).
    """
    ends = facts.where(F.col("Year").isNotNull()).select(
        "Year",
        F.explode(
            F.array(
                F.struct(F.col("Origin").alias("code"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("Dest").alias("code"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("e"),
    )
    g = (
        ends.select("Year", "e.*")
        .where(F.col("code").isNotNull())
        .groupBy("Year", "code")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
        .withColumn("movements", F.col("departures") + F.col("arrivals"))
    )
    return g.select(
        F.col("Year").alias("year"),
        "code",
        "departures",
        "arrivals",
        "movements",
        rank_desc("movements", ["Year"]).alias("traffic_rank"),
    )


AIRPORT_TRAFFIC_RANK_SQL = """
WITH e AS (
  SELECT Year, Origin AS code, 1 AS dep, 0 AS arr FROM flight_raw WHERE Year IS NOT NULL AND Origin IS NOT NULL
  UNION ALL
  SELECT Year, Dest, 0, 1 FROM flight_raw WHERE Year IS NOT NULL AND Dest IS NOT NULL
), g AS (
  SELECT Year, code, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
         CAST(sum(dep) + sum(arr) AS BIGINT) AS movements
  FROM e GROUP BY Year, code
)
SELECT Year AS year, code, departures, arrivals, movements,
       CAST(rank() OVER (PARTITION BY Year ORDER BY movements DESC) AS INTEGER) AS traffic_rank
FROM g
"""


def top_routes_per_year(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest directed routes of every year, ties included."""
    g = (
        facts.where(F.col("Year").isNotNull() & F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
        .groupBy("Year", "Origin", "Dest")
        .agg(F.count(F.lit(1)).alias("nb_fligts"))
    )
    top = top_k_with_ties(g, "nb_fligts", k, "route_rank", ["Year"])
    return top.select(F.col("Year").alias("year"), "Origin", "Dest", "nb_fligts", "route_rank")


TOP_ROUTES_PER_YEAR_SQL = """
WITH g AS (
  SELECT Year, Origin, Dest, count(*) AS nb_fligts,
         CAST(rank() OVER (PARTITION BY Year ORDER BY count(*) DESC) AS INTEGER) AS route_rank
  FROM flight_raw WHERE Year IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY Year, Origin, Dest
)
SELECT Year AS year, Origin, Dest, nb_fligts, route_rank FROM g WHERE route_rank <= 10
"""


def state_cancel_rates(facts: DataFrame, airports: DataFrame) -> DataFrame:
    """Cancellation measures per origin state and year, through the airport dimension.

    Aggregating to (year, state, origin) first makes the distinct-origin count
    a plain count of the second aggregation, with no row expansion.
    """
    joined = join_dimension(
        facts.select("Year", "Origin", "Cancelled"), airports.select("iata", "state"), "Origin", "iata"
    )
    per_origin = joined.groupBy("Year", "state", "Origin").agg(*cancellation_aggs())
    g = per_origin.groupBy("Year", "state").agg(
        F.count(F.lit(1)).alias("n_origins"),
        F.sum("nb_cancelled").alias("nb_cancelled"),
        F.sum("nb_fligts").alias("nb_fligts"),
    )
    return g.select(F.col("Year").alias("year"), "state", "n_origins", "nb_cancelled", "nb_fligts", percent_cancelled())


STATE_CANCEL_RATES_SQL = """
SELECT f.Year AS year, a.state, count(DISTINCT f.Origin) AS n_origins, CAST(sum(f.Cancelled) AS BIGINT) AS nb_cancelled,
       count(*) AS nb_fligts, sum(f.Cancelled) / count(*) * 100 AS percent_cancelled
FROM flight_raw f JOIN airports a ON f.Origin = a.iata GROUP BY f.Year, a.state
"""

# TailNum values that identify no aircraft.
UNKNOWN_TAILS = ("NA", "0", "UNKNOW")
MAX_TAIL_LENGTH = 10


def tail_day_rotation(facts: DataFrame) -> DataFrame:
    """Per aircraft and day: legs, cancelled legs, and breaks in the chain of legs.

    A break is a flown leg (Cancelled = 0) that does not depart from the
    previous flown leg's destination, legs taken in scheduled order. Flown
    legs sort ahead of the others inside each aircraft-day window, so the
    previous row of a flown leg is always the previous flown leg. The window
    and the aggregation share one shuffle on the aircraft-day key.
    """
    key = ["TailNum", "Year", "Month", "DayofMonth"]
    rows = facts.where(
        F.col("TailNum").isNotNull()
        & ~F.col("TailNum").isin(*UNKNOWN_TAILS)
        & (F.length("TailNum") <= MAX_TAIL_LENGTH)
        & F.col("Year").isNotNull()
        & F.col("Month").isNotNull()
        & F.col("DayofMonth").isNotNull()
        & F.col("CRSDepTime").isNotNull()
    ).select(*key, "CRSDepTime", "FlightNum", "Origin", "Dest", "Cancelled")
    flown = F.coalesce(F.col("Cancelled") == 0, F.lit(False))
    w = Window.partitionBy(*key).orderBy(
        F.when(flown, 0).otherwise(1),
        F.col("CRSDepTime").asc_nulls_last(),
        F.col("FlightNum").asc_nulls_last(),
        F.col("Origin").asc_nulls_last(),
        F.col("Dest").asc_nulls_last(),
    )
    prev_flown = F.lag(flown, 1).over(w)
    prev_dest = F.lag("Dest", 1).over(w)
    linked = F.coalesce(F.col("Origin") == prev_dest, F.lit(False))
    is_break = flown & F.coalesce(prev_flown, F.lit(False)) & ~linked
    marked = rows.select(*key, "Cancelled", is_break.alias("is_break"))
    g = marked.groupBy(*key).agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled_legs"),
        F.count_if("is_break").alias("breaks"),
    )
    return g.select("TailNum", F.col("Year").alias("year"), "Month", "DayofMonth", "legs", "cancelled_legs", "breaks")


TAIL_DAY_ROTATION_SQL = """
WITH r AS (
  SELECT TailNum, Year, Month, DayofMonth, CRSDepTime, FlightNum, Origin, Dest, Cancelled FROM flight_raw
  WHERE TailNum IS NOT NULL AND TailNum NOT IN ('NA', '0', 'UNKNOW') AND length(TailNum) <= 10
    AND Year IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL AND CRSDepTime IS NOT NULL
), a AS (
  SELECT TailNum, Year, Month, DayofMonth, Origin,
         lag(Dest) OVER w AS prev_dest, row_number() OVER w AS rn
  FROM r WHERE Cancelled = 0
  WINDOW w AS (PARTITION BY TailNum, Year, Month, DayofMonth
               ORDER BY CRSDepTime, FlightNum NULLS LAST, Origin NULLS LAST, Dest NULLS LAST)
), b AS (
  SELECT TailNum, Year, Month, DayofMonth,
         count(*) FILTER (WHERE rn > 1 AND (prev_dest IS NULL OR Origin IS NULL OR Origin <> prev_dest)) AS breaks
  FROM a GROUP BY TailNum, Year, Month, DayofMonth
), c AS (
  SELECT TailNum, Year, Month, DayofMonth, count(*) AS legs, count(*) FILTER (WHERE Cancelled = 1) AS cancelled_legs
  FROM r GROUP BY TailNum, Year, Month, DayofMonth
)
SELECT c.TailNum, c.Year AS year, c.Month, c.DayofMonth, c.legs, c.cancelled_legs, coalesce(b.breaks, 0) AS breaks
FROM c LEFT JOIN b ON b.TailNum = c.TailNum AND b.Year = c.Year AND b.Month = c.Month AND b.DayofMonth = c.DayofMonth
"""


def on_time_performance(facts: DataFrame) -> DataFrame:
    """Share of each carrier's flights arriving within 15 minutes of schedule, per month."""
    rows = facts.where(F.col("Year").isNotNull() & F.col("Month").isNotNull()).select(
        "Year", "Month", "UniqueCarrier", exact_int("ArrDelay").alias("delay"), "Cancelled", "Diverted"
    )
    g = rows.groupBy("Year", "Month", "UniqueCarrier").agg(
        F.count(F.lit(1)).alias("nb_fligts"),
        F.count_if(F.col("delay") < 15).alias("on_time"),
        F.count_if(F.col("Cancelled") == 1).alias("nb_cancelled"),
        F.count_if(F.col("Diverted") == 1).alias("nb_diverted"),
    )
    return g.select(
        F.col("Year").alias("year"),
        "Month",
        "UniqueCarrier",
        "nb_fligts",
        "on_time",
        "nb_cancelled",
        "nb_diverted",
        rate("on_time", "nb_fligts").alias("percent_on_time"),
    )


ON_TIME_PERFORMANCE_SQL = f"""
SELECT Year AS year, Month, UniqueCarrier, count(*) AS nb_fligts,
       count(*) FILTER (WHERE {_int_sql("ArrDelay")} < 15) AS on_time,
       count(*) FILTER (WHERE Cancelled = 1) AS nb_cancelled,
       count(*) FILTER (WHERE Diverted = 1) AS nb_diverted,
       count(*) FILTER (WHERE {_int_sql("ArrDelay")} < 15) / count(*) * 100 AS percent_on_time
FROM flight_raw WHERE Year IS NOT NULL AND Month IS NOT NULL GROUP BY Year, Month, UniqueCarrier
"""


def taxi_out_by_airport(facts: DataFrame) -> DataFrame:
    """Average and longest taxi-out time per origin airport and year."""
    rows = facts.select("Year", "Origin", exact_int("TaxiOut").alias("taxi"))
    g = rows.groupBy("Year", "Origin").agg(
        F.count("taxi").alias("n_measured"), F.avg("taxi").alias("avg_taxi_out"), F.max("taxi").alias("max_taxi_out")
    )
    return g.select(F.col("Year").alias("year"), "Origin", "n_measured", "avg_taxi_out", "max_taxi_out")


TAXI_OUT_BY_AIRPORT_SQL = f"""
SELECT Year AS year, Origin, count({_int_sql("TaxiOut")}) AS n_measured, avg({_int_sql("TaxiOut")}) AS avg_taxi_out,
       max({_int_sql("TaxiOut")}) AS max_taxi_out
FROM flight_raw GROUP BY Year, Origin
"""


def diverted_flight_rates(facts: DataFrame) -> DataFrame:
    """Diversion measures per carrier, origin and year: the other disruption the facts record.

    ``percent_diverted`` is diverted rows over all rows of the group, as
    cancellation rates are; ``percent_diverted_flown`` leaves cancelled rows
    out of the denominator, since a cancelled flight cannot divert.
    """
    g = facts.groupBy("Year", "UniqueCarrier", "Origin").agg(
        F.count(F.lit(1)).alias("nb_fligts"),
        F.count_if(F.col("Diverted") == 1).alias("nb_diverted"),
        F.count_if(F.col("Cancelled") == 0).alias("nb_flown"),
    )
    return g.select(
        F.col("Year").alias("year"),
        "UniqueCarrier",
        "Origin",
        "nb_fligts",
        "nb_flown",
        "nb_diverted",
        rate("nb_diverted", "nb_fligts").alias("percent_diverted"),
        F.when(F.col("nb_flown") > 0, rate("nb_diverted", "nb_flown")).alias("percent_diverted_flown"),
    )


DIVERTED_FLIGHT_RATES_SQL = """
SELECT Year AS year, UniqueCarrier, Origin, count(*) AS nb_fligts,
       count(*) FILTER (WHERE Cancelled = 0) AS nb_flown,
       count(*) FILTER (WHERE Diverted = 1) AS nb_diverted,
       count(*) FILTER (WHERE Diverted = 1) / count(*) * 100 AS percent_diverted,
       CASE WHEN count(*) FILTER (WHERE Cancelled = 0) > 0
            THEN count(*) FILTER (WHERE Diverted = 1) / count(*) FILTER (WHERE Cancelled = 0) * 100 END
         AS percent_diverted_flown
FROM flight_raw GROUP BY Year, UniqueCarrier, Origin
"""


# ---------------------------------------------------------------- stored-table forms


def route_delay_rates_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_delay_rates(tables.flights(spark, data_dir))


def delay_cause_totals_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_cause_totals(tables.flights(spark, data_dir))


def cancellation_code_mix_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellation_code_mix(tables.flights(spark, data_dir))


def hourly_delay_profile_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_delay_profile(tables.flights(spark, data_dir))


def average_arrival_delay_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_arrival_delay(tables.flights(spark, data_dir))


def carrier_market_share_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_market_share(tables.flights(spark, data_dir))


def monthly_cancel_trend_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_cancel_trend(tables.flights(spark, data_dir))


def rolling_cancel_rate_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_cancel_rate(tables.flights(spark, data_dir))


def carrier_rank_changes_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_rank_changes(tables.flights(spark, data_dir))


def airport_traffic_rank_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_traffic_rank(tables.flights(spark, data_dir))


def top_routes_per_year_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_routes_per_year(tables.flights(spark, data_dir))


def state_cancel_rates_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_cancel_rates(tables.flights(spark, data_dir), tables.airports(spark, data_dir))


def tail_day_rotation_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return tail_day_rotation(tables.flights(spark, data_dir))


def on_time_performance_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_time_performance(tables.flights(spark, data_dir))


def taxi_out_by_airport_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxi_out_by_airport(tables.flights(spark, data_dir))


def diverted_flight_rates_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return diverted_flight_rates(tables.flights(spark, data_dir))
