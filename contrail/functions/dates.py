"""Calendar expressions over the integer date parts of a flight record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.functions.parsing import as_column


def flight_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The calendar date of (year, month, day), NULL when any part is NULL or invalid."""
    local = F.try_make_timestamp_ntz(
        as_column(year), as_column(month), as_column(day), F.lit(0), F.lit(0), F.lit(0)
    )
    return local.cast("date")


def iso_weekday(date: Column) -> Column:
    """ISO weekday of a date: 1 = Monday ... 7 = Sunday."""
    return (F.dayofweek(date) + F.lit(5)) % F.lit(7) + F.lit(1)


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so calendar months can be compared and windowed."""
    return as_column(year) * F.lit(12) + as_column(month) - F.lit(1)


def utc_year_month_index(ts: Column | str) -> Column:
    """Month index of an instant, taken in UTC whatever the session time zone."""
    local = F.to_utc_timestamp(as_column(ts), F.current_timezone())
    return F.year(local) * F.lit(12) + F.month(local) - F.lit(1)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(as_column(ts), F.current_timezone()))
