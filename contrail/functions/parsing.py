"""Column expressions that turn delivered text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Spark's own casts trim blanks and accept signs such as ``+``;
the delivered data needs stricter rules, hence the guards below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# `\z` is the very end; `$` would also match before a final line break.
_INT_TEXT = r"^-?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_int(c: Column | str) -> Column:
    """The int that the text spells exactly (optional minus, digits), else NULL.

    Blanks, ``NA``, decimals and values outside the int range give NULL.
    """
    c = as_column(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("int"))


def exact_long(c: Column | str) -> Column:
    """Like :func:`exact_int`, within the range of a long."""
    c = as_column(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("bigint"))


def is_int_text(c: Column | str) -> Column:
    return as_column(c).rlike(_INT_TEXT)


def is_decimal_text(c: Column | str) -> Column:
    return as_column(c).rlike(_DECIMAL_TEXT)


def trimmed_upper(c: Column | str) -> Column:
    """Code normalisation: trim blanks and upper-case."""
    return F.upper(F.trim(as_column(c)))
