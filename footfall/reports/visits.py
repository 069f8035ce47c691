"""Visit (session) reports: summaries, funnel conversion and peak concurrency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.agents import device_class
from footfall.functions.statuses import in_status_class
from footfall.functions.times import add_seconds, to_utc_date, make_utc_timestamp
from footfall.operators.decode import decode_requests
from footfall.operators.grouping import summarize
from footfall.operators.visits import (
    CLIENT_KEYS,
    VISIT_TIMEOUT,
    merge_visits,
    aggregate_visit_slots,
    with_visit_start,
)
from footfall.sources import datasets

CHECKOUT_STEPS = ("/", "/cart", "/checkout", "/checkout/done")


def summarize_visits(lines: DataFrame, timeout: int = VISIT_TIMEOUT) -> DataFrame:
    """Return one row per visit with its volume, distinct page count, entry page and exit page.

    Page sets are collected per slot, never per visit. A visit's distinct page count is the sum over
    its slots minus duplicates: pages the client last requested in an earlier slot of that visit.
    """
    requests = decode_requests(
        lines, *CLIENT_KEYS, "instant", "line_id", "page", "bytes"
    )
    page_window = Window.partitionBy(*CLIENT_KEYS, "page").orderBy("started_at")
    previous_use = F.lag("started_at").over(page_window)
    slot_pages = _aggregate_pages_by_slot(requests, timeout).withColumn(
        "previous_use", previous_use
    )
    slot_stats = summarize(
        slot_pages.filter("totals IS NOT NULL OR previous_use IS NOT NULL"),
        [*CLIENT_KEYS, "started_at", "previous_use"],
        totals="any_value(totals, true)",
        repeats="count(previous_use)",
    )
    return merge_visits(
        slot_stats.withColumn("ended_at", F.coalesce("totals.ended_at", "started_at")),
        timeout,
        requests="sum(totals.requests)",
        pages="sum(totals.pages) - sum(if(previous_use >= visit_start, repeats, 0))",
        bytes="coalesce(sum(totals.bytes), 0)",
        entry_page="min_by(totals.entry_page, totals.ended_at)",
        exit_page="max_by(totals.exit_page, totals.ended_at)",
    )


def compute_funnel(
    lines: DataFrame,
    pages: Sequence[str] = CHECKOUT_STEPS,
    timeout: int = VISIT_TIMEOUT,
) -> DataFrame:
    """Count the visits per device class that were served ``pages`` in order, up to each step.

    Each step is matched greedily to the earliest hit after the previous step, which never rules
    out a match for a later step.
    """
    steps = range(1, len(pages) + 1)
    served_at = F.when(in_status_class(2, 3), F.col("instant"))
    step_aggs = {
        f"step_{step}": F.collect_set(F.when(F.col("page") == page, served_at))
        for step, page in zip(steps, pages)
    }
    requests = decode_requests(lines, *CLIENT_KEYS, "instant", "page", "status")
    progress = with_visit_start(
        aggregate_visit_slots(requests, timeout, **step_aggs), timeout
    )
    visit_window = Window.partitionBy(*CLIENT_KEYS, "visit_start")
    for step in steps:
        eligible_hits = (
            "step_1"
            if step == 1
            else f"filter(step_{step}, at -> at > step_{step - 1})"
        )
        reached_at = F.expr(f"min(array_min({eligible_hits}))").over(visit_window)
        progress = progress.withColumn(f"step_{step}", reached_at)

    step_counts = summarize(
        progress.filter("started_at = visit_start"),
        [device_class("user_agent").alias("device")],
        reached=F.array(*(F.count(name) for name in step_aggs)),
    )
    exploded = step_counts.select(
        "*", F.lit(list(pages)).alias("pages"), F.posexplode("reached")
    )
    return exploded.selectExpr(
        "device",
        "pos + 1 AS step",
        "pages[pos] AS page",
        "col AS visits",
        "try_divide(col, reached[0]) AS conversion",
    )


def compute_peak_concurrency(
    lines: DataFrame, timeout: int = VISIT_TIMEOUT
) -> DataFrame:
    """Compute the visits started per UTC day and the peak concurrency at any visit's start.

    Visits that cross midnight are split by day, so the sweep line runs on each day independently,
    over at most one row per second.
    """
    visits = merge_visits(
        aggregate_visit_slots(decode_requests(lines, *CLIENT_KEYS, "instant"), timeout),
        timeout,
    )
    active_days = F.sequence(to_utc_date("started_at"), to_utc_date("ended_at"))
    daily_intervals = visits.withColumn("day", F.explode(active_days)).withColumns(
        {
            "opens": F.greatest("started_at", make_utc_timestamp("day")),
            "closes": F.least(
                add_seconds("ended_at", 1), make_utc_timestamp(F.date_add("day", 1))
            ),
        }
    )
    events = daily_intervals.selectExpr(
        "day",
        "stack(2, opens, 1, opens = started_at, closes, -1, false) AS (at, change, starts)",
    )
    deltas = summarize(
        events, ["day", "at"], change="sum(change)", started="count_if(starts)"
    )
    concurrency = deltas.selectExpr(
        "*", "sum(change) OVER (PARTITION BY day ORDER BY at) AS open"
    )
    return summarize(
        concurrency.filter("started > 0"),
        ["day"],
        started="sum(started)",
        peak="max(open)",
        peak_at="min_by(at, struct(-open, at))",
    )


def build_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests into visits using a 30-minute inactivity timeout."""
    return summarize_visits(datasets.access_lines(spark, data_dir))


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conversion funnel from home page through checkout for each device class."""
    return compute_funnel(datasets.access_lines(spark, data_dir))


def peak_concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's peak number of concurrent visits, for capacity planning."""
    return compute_peak_concurrency(datasets.access_lines(spark, data_dir))


def _aggregate_pages_by_slot(requests: DataFrame, timeout: int) -> DataFrame:
    """Return one row per client, slot and page, with the slot's ``started_at`` timestamp.

    ``totals`` is set only on the row for the slot's entry page, to keep the many other rows small.
    """
    # Addresses contain no spaces, so this collation compares them exactly. It forces sort-based
    # aggregation; Spark's hash aggregate for sets would hold each request's user agent in memory
    # twice.
    slots = aggregate_visit_slots(
        requests.withColumn("ip_address", F.collate("ip_address", "UTF8_BINARY_RTRIM")),
        timeout,
        requests="count(*)",
        used="collect_set(page)",
        bytes="sum(bytes)",
        entry_page="min(struct(instant, line_id, page)).page",
        exit_page="max(struct(instant, line_id, page)).page",
    )
    totals_expr = (
        "struct(ended_at, requests, size(used) AS pages, bytes, entry_page, exit_page)"
    )
    slot_pages = slots.withColumn("totals", F.expr(totals_expr)).withColumn(
        "page", F.explode("used")
    )
    return slot_pages.selectExpr(
        "ip_address COLLATE UTF8_BINARY AS ip_address",
        "user_agent",
        "page",
        "started_at",
        "if(page = entry_page, totals, NULL) AS totals",
    )
