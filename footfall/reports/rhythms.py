"""Detection of clients that request a page at regular intervals, such as monitors and beacons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import to_utc_date
from footfall.operators.decode import decode_requests
from footfall.operators.grouping import summarize
from footfall.scratch import materialize
from footfall.sources import datasets

_SERIES_KEYS = ("ip_address", "page")


def detect_periodic_requests(
    lines: DataFrame,
    min_gaps: int = 10,
    jitter_percent: int = 10,
    min_steady_percent: int = 80,
) -> DataFrame:
    """Find the (address, page) pairs whose requests mostly occur at a fixed interval.

    The period is the lower median of the gaps between distinct timestamps, and a gap is steady if
    it is within ``jitter_percent`` of the period. Each series is sorted one day at a time. Windows
    over its full history process only one row per day or per distinct gap length, regardless of
    the client's request volume.
    """
    requests = decode_requests(lines, *_SERIES_KEYS, "instant")
    sorted_seconds_expr = "sort_array(collect_set(unix_seconds(instant)))"
    daily = materialize(
        summarize(
            requests,
            [*_SERIES_KEYS, to_utc_date("instant").alias("day")],
            at=sorted_seconds_expr,
        )
    )
    intraday_gaps = daily.selectExpr(
        *_SERIES_KEYS,
        "explode(transform(slice(at, 2, size(at)), (second, n) -> second - at[n])) AS gap",
    )
    partition_clause = f"PARTITION BY {', '.join(_SERIES_KEYS)}"
    cross_day_gaps = daily.selectExpr(
        *_SERIES_KEYS, "at[0] AS first", "element_at(at, -1) AS last"
    ).selectExpr(
        "*", f"first - lag(last) OVER ({partition_clause} ORDER BY first) AS gap"
    )
    gap_counts = summarize(
        cross_day_gaps.unionByName(intraday_gaps, allowMissingColumns=True),
        [*_SERIES_KEYS, "gap"],
        times="count(gap)",
        first="min(first)",
        last="max(last)",
    )
    at_or_above_median = f"2 * sum(times) OVER ({partition_clause} ORDER BY gap) >= sum(times) OVER ({partition_clause})"
    with_period = gap_counts.withColumn(
        "past_middle", F.expr(at_or_above_median)
    ).selectExpr(
        "*",
        f"min(if(past_middle, gap, NULL)) OVER ({partition_clause}) AS period_seconds",
    )
    is_steady = (
        f"100 * abs(gap - period_seconds) <= {jitter_percent:d} * period_seconds"
    )
    return summarize(
        with_period,
        [*_SERIES_KEYS, "period_seconds"],
        gaps="sum(times)",
        steady_gaps=f"sum(times) FILTER (WHERE {is_steady})",
        first_at="timestamp_seconds(min(first))",
        last_at="timestamp_seconds(max(last))",
    ).filter(
        f"gaps >= {min_gaps:d} AND 100 * steady_gaps >= {min_steady_percent:d} * gaps"
    )


def periodic_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report addresses that request a page at a regular interval, along with that interval."""
    return detect_periodic_requests(datasets.access_lines(spark, data_dir))
