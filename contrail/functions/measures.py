"""Cancellation and delay measures shared by the reports.

Conventions kept from the dashboard the reports feed:

* ``nb_cancelled`` sums the ``Cancelled`` flag; NULL flags are ignored and a
  group whose flags are all NULL has a NULL count.
* ``nb_fligts`` (sic, part of the shared schema) counts rows.
* Rates are ``numerator / rows * 100``, unrounded, computed in that order so
  that equal rates tie exactly when ranked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.functions.parsing import as_column


def nb_cancelled() -> Column:
    return F.sum("Cancelled").alias("nb_cancelled")


def nb_fligts() -> Column:
    return F.count(F.lit(1)).alias("nb_fligts")


def nb_flagged(flag_column: str, alias: str) -> Column:
    """Rows whose flag text is exactly 'YES' (other spellings and NULL do not count)."""
    return F.count_if(F.col(flag_column) == F.lit("YES")).alias(alias)


def rate(numerator: Column | str, rows: Column | str) -> Column:
    """Percentage ``numerator / rows * 100``, unrounded."""
    return as_column(numerator) / as_column(rows) * F.lit(100)


def percent_cancelled() -> Column:
    return rate("nb_cancelled", "nb_fligts").alias("percent_cancelled")


def cancellation_aggs() -> list[Column]:
    """The two aggregates behind every cancellation rate."""
    return [nb_cancelled(), nb_fligts()]
