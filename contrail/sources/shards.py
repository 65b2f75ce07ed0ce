"""Parsing landed CSV shard lines under the declared 31-column schema.

Landed shards are recorded one row per line (source_file, line_no, line,
arrived_at). Parsing is a single narrow projection: strip one trailing
carriage return, split on commas, and type each field by position with
built-in expressions, so it runs inside whole-stage code generation and
scales with the number of lines, not the number of files.

* A line whose first field is exactly ``Year`` is a header and is dropped
  (unless the caller asks to keep headers as rows).
* A line without exactly 31 fields is malformed and goes to quarantine.
* An int field holds the integer it spells exactly, else NULL.
* A string field is kept as is, except that an empty field is NULL and a
  field wholly enclosed in double quotes loses them; ``NA`` stays text
  unless the caller asks for it to be read as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.parsing import exact_int, exact_long, is_decimal_text
from contrail.sources.schema import PARSED_NAMES, SOURCE_COLUMNS

FIELD_COUNT = len(SOURCE_COLUMNS)
HEADER_FIRST_FIELD = "Year"


def line_fields(line: Column | str = "line") -> Column:
    """The comma-separated fields of a line, after removing one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(F.regexp_replace(c, "\r\\z", ""), ",", -1)


def _string_field(v: Column, na_as_null: bool = False) -> Column:
    quoted = v.startswith('"') & v.endswith('"') & (F.length(v) >= 2)
    empty = v == F.lit("")
    if na_as_null:
        empty = empty | (v == F.lit("NA"))
    return (
        F.when(empty, F.lit(None).cast("string"))
        .when(quoted, v.substr(F.lit(2), F.length(v) - F.lit(2)))
        .otherwise(v)
    )


def _typed(v: Column, kind: str, na_as_null: bool = False) -> Column:
    return exact_int(v) if kind == "int" else _string_field(v, na_as_null)


def with_fields(lines: DataFrame) -> DataFrame:
    """Lines with their ``fields`` array and ``field_count``."""
    return lines.withColumn("fields", line_fields("line")).withColumn("field_count", F.size("fields"))


def parse_lines(lines: DataFrame, drop_header: bool = True, na_as_null: bool = False) -> DataFrame:
    """Typed flight rows from well-formed shard lines (one row per line).

    ``drop_header=False`` keeps header lines as rows, the way a plain
    positional CSV scan reads them (int columns NULL, text columns holding
    the column names). ``na_as_null=True`` also reads a text field that is
    exactly ``NA`` as NULL; it is off by default because ``NA`` can be a
    real two-letter code.
    """
    f = with_fields(lines)
    good = f.where(F.col("field_count") == FIELD_COUNT)
    if drop_header:
        good = good.where(F.col("fields")[0] != F.lit(HEADER_FIRST_FIELD))
    typed = [
        _typed(F.col("fields")[i], kind, na_as_null).alias(name) for i, (name, kind) in enumerate(SOURCE_COLUMNS)
    ]
    return good.select(*typed, "source_file", "line_no", "arrived_at").select(*PARSED_NAMES)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not split into exactly 31 fields, with their field count."""
    f = with_fields(lines)
    return f.where(F.col("field_count") != FIELD_COUNT).select(
        "source_file", "line_no", "arrived_at", "line", F.col("field_count").cast("int").alias("field_count")
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Column names and types inferred from the first shard that has a header line.

    The first shard is the smallest source_file having a header line; among its
    deliveries with a header, the earliest. Its header gives the names; its
    other lines with as many fields form the sample. Per position, ignoring
    empty fields: 'int', else 'bigint', else 'double', else 'string'; a
    position with no value is 'string'. Only the chosen delivery's lines are
    exploded, and the per-position verdicts are one aggregation.
    """
    f = with_fields(lines)
    headers = f.where(F.col("fields")[0] == F.lit(HEADER_FIRST_FIELD))
    first = (
        headers.groupBy("source_file", "arrived_at")
        .agg(F.min("line_no").alias("header_line_no"))
        .orderBy("source_file", "arrived_at")
        .limit(1)
    )
    shard = f.join(first, on=["source_file", "arrived_at"], how="inner")
    # The header line may be repeated in the delivery; its rows are equal, so any one will do.
    header_row = shard.where(F.col("line_no") == F.col("header_line_no")).limit(1)
    header = header_row.select(F.posexplode("fields").alias("pos", "column_name"))
    width = header_row.select(F.col("field_count").alias("width"))
    sample = shard.where(F.col("line_no") != F.col("header_line_no")).join(
        width, F.col("field_count") == F.col("width"), "left_semi"
    )
    values = sample.select(F.posexplode("fields").alias("pos", "v")).where(F.col("v") != F.lit(""))
    verdicts = values.groupBy("pos").agg(
        F.bool_and(exact_int("v").isNotNull()).alias("all_int"),
        F.bool_and(exact_long("v").isNotNull()).alias("all_long"),
        F.bool_and(is_decimal_text("v")).alias("all_decimal"),
    )
    typed = header.join(verdicts, on="pos", how="left")
    kind = (
        F.when(F.col("all_int").isNull(), "string")
        .when(F.col("all_int"), "int")
        .when(F.col("all_long"), "bigint")
        .when(F.col("all_decimal"), "double")
        .otherwise("string")
    )
    return typed.select((F.col("pos") + 1).cast("int").alias("position"), "column_name", kind.alias("inferred_type"))
