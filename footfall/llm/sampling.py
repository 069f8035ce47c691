"""Bounded-size sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 52


def bounded_sample(df: DataFrame, max_rows: int, key_col: str) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows by hashing ``key_col``.

    A prefilter keeps about twice ``max_rows``, which bounds how many rows any task sorts or sends.
    """
    key_hash = F.pmod(F.xxhash64(key_col), F.lit(_HASH_RANGE))
    fraction = min(2 * max_rows / max(df.count(), 1), 1)
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )


def limit_to_budget(
    sample: DataFrame, cost: Column, budget: int, key_col: str
) -> DataFrame:
    """Keep rows of a bounded ``sample`` in hash order while cumulative cost fits ``budget``."""
    window = Window.partitionBy(F.lit(0)).orderBy(F.xxhash64(key_col), *sample.columns)
    cumulative_cost = F.sum(cost).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    eligible_df = sample.filter(cost <= budget).withColumn("_spent", cumulative_cost)
    return eligible_df.filter(F.col("_spent") <= budget).drop("_spent")
