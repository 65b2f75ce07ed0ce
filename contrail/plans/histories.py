"""Reports that follow figures, routes, aircraft and passengers through time, and the cube behind the dashboard's filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.dates import flight_date, month_index
from contrail.functions.measures import percent_cancelled, rate
from contrail.operators.committed import part_history
from contrail.operators.joins import bounded_broadcast
from contrail.plans.conformed import minutes_of_day
from contrail.plans.quality import CLEAN_FLIGHT_FACTS_SQL, CURRENT_FACTS_SQL, clean_flight_facts, current_facts
from contrail.session import fresh_path
from contrail.sources import tables

CLEAN_CURRENT_SQL = CLEAN_FLIGHT_FACTS_SQL.replace("flight_raw", f"({CURRENT_FACTS_SQL})")

# ---------------------------------------------------------------- dashboard cube

CUBE_COLUMNS = ("year", "Month", "UniqueCarrier", "Origin")


def dashboard_cube(facts: DataFrame) -> DataFrame:
    """Cancellation and delay figures for every combination of year, month, carrier and origin, subtotals included.

    ``grouped_by`` tells a subtotal from a group whose value is NULL. The facts are counted once at the finest grain, and
    the subtotals add up these counts.
    """
    finest = facts.groupBy(F.col("Year").alias("year"), *CUBE_COLUMNS[1:]).agg(
        F.sum("Cancelled").alias("nb_cancelled"), F.count_if(F.col("IsArrDelayed") == "YES").alias("nb_delayed"), F.count(F.lit(1)).alias("nb_fligts")
    )
    shown = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_COLUMNS])
    sums = [F.sum(c).alias(c) for c in ("nb_cancelled", "nb_delayed", "nb_fligts")]
    cube = finest.cube(*CUBE_COLUMNS).agg(shown.alias("grouped_by"), *sums)
    return cube.select("grouped_by", *CUBE_COLUMNS, "nb_cancelled", "nb_delayed", "nb_fligts", percent_cancelled(), rate("nb_delayed", "nb_fligts").alias("percent_delayed"))


def dashboard_cube_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cube, stored as a table."""
    path = fresh_path(spark, "dashboard-cube")
    cube = dashboard_cube(tables.flights(spark, data_dir))
    cube.write.parquet(path)
    return spark.read.parquet(path).select(*cube.columns)


DASHBOARD_CUBE_SQL = f"""
SELECT concat_ws(',', {', '.join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in CUBE_COLUMNS)}) AS grouped_by, {', '.join(CUBE_COLUMNS)},
       CAST(sum(Cancelled) AS BIGINT) AS nb_cancelled, count(*) FILTER (IsArrDelayed = 'YES') AS nb_delayed, count(*) AS nb_fligts,
       sum(Cancelled) / count(*) * 100 AS percent_cancelled, count(*) FILTER (IsArrDelayed = 'YES') / count(*) * 100 AS percent_delayed
FROM (SELECT Year AS year, Month, UniqueCarrier, Origin, Cancelled, IsArrDelayed FROM flight_raw) GROUP BY CUBE ({', '.join(CUBE_COLUMNS)})
"""

# ---------------------------------------------------------------- revisions


def monthly_figure_revisions(facts: DataFrame) -> DataFrame:
    """How each month's flights and cancellations changed as deliveries came in.

    A delivery adds its counts to its months and takes away those of the delivery that it replaces. The running sums over
    these few changes are the month's figures at every load time.
    """
    dated = facts.where("Year IS NOT NULL AND Month IS NOT NULL")
    counts = dated.groupBy("source_file", "ingested_at", "Year", "Month").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("Cancelled"), F.lit(0)).alias("cancelled"), F.count("Cancelled").alias("flagged")
    )
    deliveries = part_history(facts.select("source_file", "ingested_at").distinct(), "source_file", "ingested_at").drop("previous")
    counts = counts.join(bounded_broadcast(deliveries), ["source_file", "ingested_at"])
    steps = F.array(F.struct(F.col("ingested_at").alias("known_at"), F.lit(1).alias("sign")), F.struct(F.col("next").alias("known_at"), F.lit(-1).alias("sign")))
    changes = counts.select("Year", "Month", "rows", "cancelled", "flagged", F.inline(steps)).where("known_at IS NOT NULL")
    month = Window.partitionBy("Year", "Month")
    by_time = month.orderBy("known_at")
    sums = changes.groupBy("Year", "Month", "known_at").agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in ("rows", "cancelled", "flagged")])
    total = {c: F.sum(c).over(by_time) for c in ("rows", "cancelled", "flagged")}
    figures = sums.select("Year", "Month", "known_at", total["rows"].alias("nb_fligts"), F.when(total["flagged"] > 0, total["cancelled"]).alias("nb_cancelled"))
    before = [F.lag("nb_fligts", 1, 0).over(by_time), F.lag("nb_cancelled").over(by_time)]
    same = before[0].eqNullSafe(F.col("nb_fligts")) & before[1].eqNullSafe(F.col("nb_cancelled"))
    revisions = figures.withColumn("same", same).where("NOT same").withColumn(
        "percent_cancelled", F.when(F.col("nb_fligts") > 0, F.col("nb_cancelled") / F.col("nb_fligts") * 100)
    )
    latest = F.last("percent_cancelled").over(by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return revisions.select(
        F.col("Year").alias("year"), "Month", F.row_number().over(by_time).alias("revision_no"), "known_at", "nb_fligts", "nb_cancelled",
        "percent_cancelled", latest.alias("latest_percent"),
    )


def monthly_figure_revisions_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_figure_revisions(tables.flights(spark, data_dir))


MONTHLY_FIGURE_REVISIONS_SQL = """
WITH t AS (SELECT DISTINCT ingested_at AS known_at FROM flight_raw),
m AS (SELECT DISTINCT Year, Month FROM flight_raw WHERE Year IS NOT NULL AND Month IS NOT NULL),
d AS (SELECT source_file, ingested_at, lead(ingested_at) OVER (PARTITION BY source_file ORDER BY ingested_at) AS next
      FROM (SELECT DISTINCT source_file, ingested_at FROM flight_raw)),
c AS (SELECT t.known_at, Year, Month, count(*) AS n, CAST(sum(Cancelled) AS BIGINT) AS c
      FROM flight_raw JOIN d USING (source_file, ingested_at) JOIN t ON d.ingested_at <= t.known_at AND (d.next IS NULL OR d.next > t.known_at)
      GROUP BY ALL),
f AS (SELECT m.Year, m.Month, t.known_at, coalesce(n, 0) AS nb_fligts, c AS nb_cancelled
      FROM m CROSS JOIN t LEFT JOIN c ON c.Year = m.Year AND c.Month = m.Month AND c.known_at = t.known_at),
r AS (SELECT *, CASE WHEN nb_fligts > 0 THEN nb_cancelled / nb_fligts * 100 END AS percent_cancelled FROM f
      WINDOW w AS (PARTITION BY Year, Month ORDER BY known_at)
      QUALIFY nb_fligts IS DISTINCT FROM lag(nb_fligts, 1, 0) OVER w OR nb_cancelled IS DISTINCT FROM lag(nb_cancelled) OVER w)
SELECT Year AS year, Month, CAST(row_number() OVER w AS INTEGER) AS revision_no, known_at, nb_fligts, nb_cancelled, percent_cancelled,
       last_value(percent_cancelled) OVER (PARTITION BY Year, Month ORDER BY known_at ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS latest_percent
FROM r WINDOW w AS (PARTITION BY Year, Month ORDER BY known_at)
"""

# ---------------------------------------------------------------- service periods


def route_service_periods(facts: DataFrame) -> DataFrame:
    """Unbroken runs of months in which a carrier served a route, and how long it had been away before each."""
    rows = clean_flight_facts(current_facts(facts)).where(
        "Cancelled = 0 AND Year BETWEEN 1 AND 9999 AND Month BETWEEN 1 AND 12"
        " AND UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL"
    )
    route = ["UniqueCarrier", "Origin", "Dest"]
    months = rows.select(*route, month_index("Year", "Month").alias("month"), "DayofMonth", "FlightNum", "CRSDepTime").distinct()
    months = months.groupBy(*route, "month").agg(F.count(F.lit(1)).alias("flights"))
    run = F.col("month") - F.row_number().over(Window.partitionBy(*route).orderBy("month"))
    periods = months.withColumn("run", run).groupBy(*route, "run").agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.sum("flights").alias("nb_fligts")
    )
    away = F.col("first") - F.lag("last").over(Window.partitionBy(*route).orderBy("first")) - 1
    latest = rows.agg(F.max(month_index("Year", "Month"))).scalar()

    def first_day(month: str) -> Column:
        return F.make_date(F.floor(F.col(month) / 12).cast("int"), F.col(month) % 12 + 1, F.lit(1))

    return periods.select(
        *route, first_day("first").alias("first_month"), first_day("last").alias("last_month"), "nb_fligts",
        away.cast("int").alias("months_away"), (F.col("last") == latest).alias("ongoing"),
    )


def route_service_periods_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_service_periods(tables.flights(spark, data_dir))


ROUTE_SERVICE_PERIODS_SQL = f"""
WITH f AS (
  SELECT DISTINCT UniqueCarrier, Origin, Dest, Year * 12 + Month - 1 AS m, DayofMonth, FlightNum, CRSDepTime FROM ({CLEAN_CURRENT_SQL})
  WHERE Cancelled = 0 AND Year BETWEEN 1 AND 9999 AND Month BETWEEN 1 AND 12 AND UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL
), g AS (SELECT UniqueCarrier, Origin, Dest, m, count(*) AS n FROM f GROUP BY ALL),
i AS (SELECT *, m - row_number() OVER (PARTITION BY UniqueCarrier, Origin, Dest ORDER BY m) AS run FROM g),
p AS (SELECT UniqueCarrier, Origin, Dest, min(m) AS a, max(m) AS b, CAST(sum(n) AS BIGINT) AS nb_fligts FROM i GROUP BY UniqueCarrier, Origin, Dest, run)
SELECT UniqueCarrier, Origin, Dest, make_date(a // 12, a % 12 + 1, 1) AS first_month, make_date(b // 12, b % 12 + 1, 1) AS last_month, nb_fligts,
       a - lag(b) OVER (PARTITION BY UniqueCarrier, Origin, Dest ORDER BY a) - 1 AS months_away, b = (SELECT max(m) FROM f) AS ongoing
FROM p
"""

# ---------------------------------------------------------------- knock-on delays

_AIRCRAFT_DAY = ["TailNum", "Year", "Month", "DayofMonth"]
_FLIGHT = ["CRSDepTime", "FlightNum", "Origin", "Dest", "UniqueCarrier"]


def knock_on_delays(facts: DataFrame) -> DataFrame:
    """Chains of late departures in an aircraft's day: the late flight that began each, and the minutes passed on."""
    rows = clean_flight_facts(current_facts(facts)).where(
        "Cancelled = 0 AND CRSDepTime IS NOT NULL AND length(TailNum) <= 10 AND TailNum NOT IN ('NA', '0', 'UNKNOW')"
    )
    flights = rows.groupBy(*_AIRCRAFT_DAY, *_FLIGHT).agg(F.max("DepDelay").alias("out"), F.max("ArrDelay").alias("into"))
    day = Window.partitionBy(*_AIRCRAFT_DAY)
    in_order = day.orderBy(*_FLIGHT)
    before = F.lag("into").over(in_order)
    inherited = flights.withColumn("inherited", F.when((F.col("out") > 0) & (before > 0), F.least("out", before)))
    chained = inherited.withColumn("chain", F.count_if(F.col("inherited").isNull()).over(in_order))
    start = F.when(F.col("inherited").isNull(), F.struct("UniqueCarrier", "FlightNum", "Origin", "Dest", F.col("into").alias("start_delay")))
    chains = chained.groupBy(*_AIRCRAFT_DAY, "chain").agg(
        F.any_value(start, ignoreNulls=True).alias("start"), F.count("inherited").alias("late_flights"), F.sum("inherited").alias("knock_on_minutes")
    ).where("late_flights > 0")
    return chains.select(*_AIRCRAFT_DAY, F.row_number().over(day.orderBy("chain")).alias("chain_no"), "start.*", "late_flights", "knock_on_minutes")


def knock_on_delays_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return knock_on_delays(tables.flights(spark, data_dir))


_DAY_SQL, _FLIGHT_SQL = ", ".join(_AIRCRAFT_DAY), ", ".join(_FLIGHT)
_FLIGHT_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in _FLIGHT)
KNOCK_ON_DELAYS_SQL = f"""
WITH f AS (
  SELECT {_DAY_SQL}, {_FLIGHT_SQL}, max(DepDelay) AS o, max(ArrDelay) AS i FROM ({CLEAN_CURRENT_SQL})
  WHERE Cancelled = 0 AND CRSDepTime IS NOT NULL AND length(TailNum) <= 10 AND TailNum NOT IN ('NA', '0', 'UNKNOW') GROUP BY ALL
), p AS (SELECT *, lag(i) OVER (PARTITION BY {_DAY_SQL} ORDER BY {_FLIGHT_ORDER_SQL}) AS b FROM f),
h AS (SELECT *, CASE WHEN o > 0 AND b > 0 THEN least(o, b) END AS h FROM p),
c AS (SELECT *, count(*) FILTER (h IS NULL) OVER (PARTITION BY {_DAY_SQL} ORDER BY {_FLIGHT_ORDER_SQL}) AS chain FROM h),
g AS (SELECT {_DAY_SQL}, chain, any_value(struct_pack(a := UniqueCarrier, b := FlightNum, c := Origin, d := Dest, e := i)) FILTER (h IS NULL) AS s,
             count(h) AS late_flights, CAST(sum(h) AS BIGINT) AS knock_on_minutes FROM c GROUP BY ALL HAVING count(h) > 0)
SELECT {_DAY_SQL}, CAST(row_number() OVER (PARTITION BY {_DAY_SQL} ORDER BY chain) AS INTEGER) AS chain_no,
       s.a AS UniqueCarrier, s.b AS FlightNum, s.c AS Origin, s.d AS Dest, s.e AS start_delay, late_flights, knock_on_minutes
FROM g
"""

# ---------------------------------------------------------------- rebooking

_BOOKED = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest", "CRSDepTime"]


def _next_flown(flights: DataFrame, keys: list[str], name: str) -> DataFrame:
    """For each departure time of each of ``keys``, the next later one at which a flight flew."""
    times = flights.groupBy(*keys, "at").agg(F.bool_or("flew").alias("flew"))
    later = Window.partitionBy(*keys).orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    return times.select(*keys, "at", F.min(F.when(F.col("flew"), F.col("at"))).over(later).alias(name))


def rebooking_waits(facts: DataFrame) -> DataFrame:
    """Minutes from each cancelled flight to the next one that flew on its route, with its carrier and with any."""
    days = F.datediff(flight_date("Year", "Month", "DayofMonth"), F.lit("1970-01-01").cast("date")).cast("long")
    flew = F.coalesce((F.col("Cancelled") == 0) & (F.col("Diverted") == 0), F.lit(False))
    flights = clean_flight_facts(current_facts(facts)).select(
        *_BOOKED, (days * 1440 + minutes_of_day(F.col("CRSDepTime"))).alias("at"), flew.alias("flew"), (F.col("Cancelled") == 1).alias("lost")
    ).where("at IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL")
    route = ["Origin", "Dest"]
    lost = flights.where("lost").select(*_BOOKED, "at").distinct()
    lost = lost.join(_next_flown(flights, route, "any"), [*route, "at"], "left")
    lost = lost.join(_next_flown(flights, [*route, "UniqueCarrier"], "same"), [*route, "UniqueCarrier", "at"], "left")
    return lost.select(*_BOOKED, (F.col("same") - F.col("at")).alias("wait_same_carrier"), (F.col("any") - F.col("at")).alias("wait_any_carrier"))


def rebooking_waits_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebooking_waits(tables.flights(spark, data_dir))


REBOOKING_WAITS_SQL = f"""
WITH f AS (
  SELECT *, datediff('day', DATE '1970-01-01', TRY_CAST(printf('%04d-%02d-%02d', Year, Month, DayofMonth) AS DATE)) * 1440 + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS t
  FROM ({CLEAN_CURRENT_SQL}) WHERE CRSDepTime BETWEEN 0 AND 2359 AND CRSDepTime % 100 < 60 AND Origin IS NOT NULL AND Dest IS NOT NULL
), g AS (SELECT DISTINCT Origin, Dest, UniqueCarrier, t FROM f WHERE Cancelled = 0 AND Diverted = 0 AND t IS NOT NULL),
c AS (SELECT DISTINCT {', '.join(_BOOKED)}, t FROM f WHERE Cancelled = 1 AND t IS NOT NULL)
SELECT {', '.join(f'c.{b}' for b in _BOOKED)}, min(g.t) FILTER (g.UniqueCarrier = c.UniqueCarrier) - c.t AS wait_same_carrier, min(g.t) - c.t AS wait_any_carrier
FROM c LEFT JOIN g ON g.Origin = c.Origin AND g.Dest = c.Dest AND g.t > c.t GROUP BY {', '.join(f'c.{b}' for b in _BOOKED)}, c.t
"""
