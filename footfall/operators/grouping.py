"""Named aggregations. Spark partially aggregates each task's rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarize(
    df: DataFrame, by: Sequence[Column | str], /, **aggregations: Column | str
) -> DataFrame:
    """Aggregate to one row per group. Each aggregation is a Column or a SQL expression string."""
    agg_columns = (
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in aggregations.items()
    )
    return df.groupBy(*by).agg(*agg_columns)


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row count per key as ``value``. Null keys form their own group."""
    return summarize(df, keys, value="count(*)")
