"""Sessionization: group each client's requests into visits using an inactivity timeout.

Time is bucketed into slots as long as the timeout. A client's requests within one slot always
belong to the same visit, so slots are pre-aggregated in parallel and only the slots are sorted.
With the default timeout, the window sees at most 48 rows per client per day, regardless of traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import MINUTE, period_number, seconds_between
from footfall.operators.grouping import summarize

CLIENT_KEYS = ("ip_address", "user_agent")
VISIT_TIMEOUT = 30 * MINUTE


def aggregate_visit_slots(
    requests: DataFrame, timeout_seconds: int, /, **aggregations: Column | str
) -> DataFrame:
    """Compute ``started_at``, ``ended_at`` and the given aggregations per client and time slot."""
    slot = period_number("instant", timeout_seconds).alias("slot")
    time_bounds = {"started_at": "min(instant)", "ended_at": "max(instant)"}
    return summarize(
        requests, [*CLIENT_KEYS, slot], **time_bounds, **aggregations
    ).drop("slot")


def with_visit_start(intervals: DataFrame, timeout_seconds: int) -> DataFrame:
    """Add ``visit_start`` to activity intervals (client, ``started_at``, ``ended_at``).

    Intervals that overlap or are at most ``timeout_seconds`` apart belong to the same visit.
    """
    window = Window.partitionBy(*CLIENT_KEYS).orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = F.coalesce(
        seconds_between(previous_max_end, "started_at") > timeout_seconds, F.lit(True)
    )
    with_starts = intervals.withColumn(
        "visit_start", F.when(is_new_visit, F.col("started_at"))
    )
    return with_starts.withColumn("visit_start", F.max("visit_start").over(window))


def merge_visits(
    intervals: DataFrame, timeout_seconds: int, /, **aggregations: Column | str
) -> DataFrame:
    """Merge intervals into one row per visit: client, ``started_at``, ``ended_at`` and aggregations."""
    time_bounds = {"started_at": "min(started_at)", "ended_at": "max(ended_at)"}
    sessionized = with_visit_start(intervals, timeout_seconds)
    return summarize(
        sessionized, [*CLIENT_KEYS, "visit_start"], **time_bounds, **aggregations
    ).drop("visit_start")
