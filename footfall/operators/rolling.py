"""Daily and rolling-window counts.

A rolling value exists for every day whose window contains a row, including days with no rows of
their own and days past the end of the data. A window frame would miss those days, so each daily
count is exploded to the windows that include it. Rows are aggregated first, so raw rows never fan out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import parse_iso_date
from footfall.operators.grouping import summarize
from footfall.operators.ordering import top_k

WEEK = 7


def with_valid_day(logs: DataFrame) -> DataFrame:
    """Replace the ``date`` string with a parsed ``day``, dropping rows with a malformed date."""
    return (
        logs.withColumn("day", parse_iso_date("date"))
        .filter("day IS NOT NULL")
        .drop("date")
    )


def with_day_and_address(logs: DataFrame) -> DataFrame:
    """Like ``with_valid_day``, but also drop rows without an IP address, for counting clients."""
    return with_valid_day(logs).filter("ip_address IS NOT NULL")


def explode_rolling_window(df: DataFrame, window_days: int) -> DataFrame:
    """Repeat each row for its ``day`` and the next ``window_days - 1``; ``age`` is the day offset."""
    if window_days < 1:
        raise ValueError(f"a span has at least one day, not {window_days}")
    exploded = df.withColumn(
        "age", F.expr(f"explode(sequence(0, {window_days - 1:d}))")
    )
    return exploded.withColumn("day", F.expr("date_add(day, age)"))


def rolling_counts(daily_counts: DataFrame, entity: str, window_days: int) -> DataFrame:
    """Sum daily counts (``day``, entity, ``value``) over the window ending on each day."""
    # Each entity has one row per day, so there is no skew. Partitioning by entity lets the exploded
    # rows be aggregated locally, without being shuffled.
    return _sum_over_window(daily_counts.repartition(entity), entity, window_days)


def top_k_per_period(
    counts: DataFrame, period: str, entity: str, k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` entities by ``value`` per period, breaking ties by entity, nulls first.

    Each group of ``group_cols`` is ranked separately.
    """
    return top_k(counts, k, [period, *group_cols], [F.desc("value"), entity])


def rolling_top_k(
    daily_counts: DataFrame,
    entity: str,
    k: int,
    window_days: int,
    group_cols: Sequence[str] = (),
    *,
    daily_leaders: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` entities over the ``window_days`` days ending on each day.

    This needs the top ``k`` of each single day. Pass ``daily_leaders`` if already computed.
    """
    if daily_leaders is None:
        daily_leaders = top_k_per_period(daily_counts, "day", entity, k, group_cols)
    if window_days == 1:
        return daily_leaders
    candidates = _filter_top_k_candidates(
        daily_counts, daily_leaders, entity, k, window_days, group_cols
    )
    return top_k_per_period(
        _sum_over_window(candidates, entity, window_days, group_cols),
        "day",
        entity,
        k,
        group_cols,
    )


def _sum_over_window(
    daily_counts: DataFrame,
    entity: str,
    window_days: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    return summarize(
        explode_rolling_window(daily_counts, window_days),
        ["day", *group_cols, entity],
        value="sum(value)",
    )


def _filter_top_k_candidates(
    daily_counts: DataFrame,
    daily_leaders: DataFrame,
    entity: str,
    k: int,
    window_days: int,
    group_cols: Sequence[str],
) -> DataFrame:
    """Prune daily counts that cannot reach the top ``k``, so the long tail is never exploded.

    Any window that includes a day has ``k`` entities with at least that day's k-th count. An entity
    whose counts within ``window_days - 1`` days of it sum to less cannot rank in any such window.
    """
    # Spark builds a much smaller broadcast hash table for integer join keys than for other types.
    day_number = F.unix_date("day").alias("day_number")
    thresholds = daily_leaders.filter(f"rank = {k:d}").select(
        day_number, *group_cols, F.col("value").alias("bar")
    )
    partition_keys = ", ".join(f"`{name}`" for name in (entity, *group_cols))
    upper_bound_sql = f"""sum(value) OVER (PARTITION BY {partition_keys} ORDER BY day
                                 RANGE BETWEEN {window_days - 1:d} PRECEDING AND {window_days - 1:d} FOLLOWING)"""
    # The join infers this filter on the thresholds; repeating it here lets both sides share a scan.
    with_day_number = daily_counts.select("*", day_number).filter(
        "day_number IS NOT NULL"
    )
    with_upper_bound = with_day_number.withColumn("reach", F.expr(upper_bound_sql))
    # There is one threshold per day and group, so the date range bounds the broadcast size.
    joined = with_upper_bound.join(
        F.broadcast(thresholds), ["day_number", *group_cols], "left"
    )
    return joined.filter("bar IS NULL OR reach >= bar").select(*daily_counts.columns)
