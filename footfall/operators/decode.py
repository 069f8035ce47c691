"""Parse raw log lines into columns."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.agents import device_class
from footfall.functions.layout import DATE_TEXT, FIELDS, tokenize_line
from footfall.functions.urls import without_query
from footfall.schemas import LOG_TABLE_SCHEMA

# Derived column name -> (source field, transform applied to that field).
_DERIVED_COLUMNS = {
    "page": ("path", without_query),
    "device": ("user_agent", device_class),
}


def decode_lines(lines: DataFrame, *column_names: str) -> DataFrame:
    """Parse the ``value`` column into the requested columns, one row per line, valid or not.

    Each name is one of ``layout.FIELDS``, ``page``, ``device`` or a column of ``lines``. Supports
    both batch and streaming DataFrames.
    """
    tokenized = lines.withColumn("words", _evaluate_once(tokenize_line(F.col("value"))))
    with_date = tokenized.withColumn("date", _evaluate_once(F.expr(DATE_TEXT)))
    return with_date.select(*map(_resolve_column, column_names)).toDF(*column_names)


def decode_requests(lines: DataFrame, *column_names: str) -> DataFrame:
    """Like ``decode_lines``, but keep only well-formed lines with a valid timestamp."""
    if "day" in column_names:
        return decode_lines(lines, *column_names).filter("day IS NOT NULL")
    return decode_requests(lines, *column_names, "day").drop("day")


def to_log_rows(lines: DataFrame) -> DataFrame:
    """Parse the valid requests in ``lines`` into the six columns of the log table."""
    return decode_requests(lines, *LOG_TABLE_SCHEMA.names)


def filter_lines_containing(lines: DataFrame, *substrings: str) -> DataFrame:
    """Keep lines containing any of ``substrings``: a cheap prefilter for parsing rare requests."""
    return lines.filter(
        reduce(or_, (F.col("value").contains(substring) for substring in substrings))
    )


def _resolve_column(name: str) -> Column:
    if name in _DERIVED_COLUMNS:
        source_field, transform = _DERIVED_COLUMNS[name]
        return transform(_resolve_column(source_field))
    return F.expr(FIELDS[name]) if name in FIELDS else F.col(name)


def _evaluate_once(expr: Column) -> Column:
    # A single-row generator acts as an optimizer barrier. Without it, Catalyst would inline the
    # expression into every filter on a field and evaluate it several times per line.
    return F.explode(F.array(expr))
