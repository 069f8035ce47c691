"""Abuse reports: rate limit breaches, brute-force logins, scanners, and ban enforcement.

The IP addresses of interest are hot keys. To avoid skew, no window is partitioned by address alone
until its input has been pre-aggregated to a few rows per time bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.statuses import (
    FORBIDDEN_OR_NOT_FOUND_STATUSES,
    is_forbidden_or_not_found,
    is_success,
)
from footfall.functions.times import HOUR, MINUTE, period_number, to_utc_date
from footfall.functions.urls import without_query
from footfall.operators.decode import filter_lines_containing, decode_requests
from footfall.operators.grouping import count_by, summarize
from footfall.operators.lookup import lookup_join
from footfall.operators.ordering import with_range_id, running_totals
from footfall.operators.rolling import with_valid_day
from footfall.operators.sets import find_similar_sets
from footfall.scratch import materialize
from footfall.sources import datasets


def detect_rate_limit_breaches(
    lines: DataFrame, limit: int = 30, window_seconds: int = MINUTE
) -> DataFrame:
    """Count requests made while a sliding window exceeded ``limit``, per IP address and UTC day.

    The window runs over per-second counts partitioned into time blocks. The trailing seconds of
    each block are replicated into the next so that the window can span block boundaries.
    """
    block_seconds = max(HOUR, window_seconds)
    per_second = count_by(
        decode_requests(lines, "ip_address", "instant"), "ip_address", "instant"
    )
    per_second = per_second.withColumn("second", F.unix_seconds("instant"))
    block_ids_expr = f"sequence(floor(second / {block_seconds}), floor((second + {window_seconds - 1}) / {block_seconds}))"
    blocks = per_second.selectExpr("*", f"explode({block_ids_expr}) AS block")
    rolling_counts = blocks.selectExpr(
        "*",
        f"""sum(value) OVER (PARTITION BY ip_address, block ORDER BY second
                             RANGE {window_seconds - 1:d} PRECEDING) AS load""",
    )
    return summarize(
        rolling_counts.filter(
            f"load > {limit:d} AND block = floor(second / {block_seconds})"
        ),
        ["ip_address", to_utc_date("instant").alias("day")],
        over_limit="sum(value)",
        first_at="min(instant)",
        peak_load="max(load)",
    )


def detect_failed_login_runs(
    lines: DataFrame,
    login_page: str = "/login",
    min_failures: int = 5,
    max_gap: int = 10 * MINUTE,
) -> DataFrame:
    """Find runs of consecutive failed logins per IP address, with any success that ended them.

    A gap of more than ``max_gap`` seconds also ends a run.
    """
    segments = _segment_login_attempts(lines, login_page, max_gap)
    # A segment between two successes in one slot is a complete run and gets its own window
    # partition (``lane``). The address's shared partition then has at most two segments per slot.
    segments = segments.selectExpr(
        "*", "if(piece > 0 AND success_at IS NOT NULL, place, NULL) AS lane"
    )
    lane_window = "OVER (PARTITION BY ip_address, lane ORDER BY place)"
    flagged = segments.selectExpr(
        "*",
        f"""lag(success_at) {lane_window} IS NULL
            AND unix_seconds(first_at) - unix_seconds(lag(last_at) {lane_window}) <= {max_gap:d}
            AS continues""",
    )
    runs = summarize(
        flagged.selectExpr(
            "*", f"count_if(continues IS NOT TRUE) {lane_window} AS run"
        ),
        ["ip_address", "lane", "run"],
        first_at="min(first_at)",
        last_at="max(last_at)",
        failures="sum(failures)",
        success_at="max(success_at)",
        user_name="max(user_name)",
    )
    return runs.filter(F.col("failures") >= min_failures).drop("lane", "run")


def detect_scanners(logs: DataFrame, min_pages: int = 10) -> DataFrame:
    """Find the days on which an IP address behaved like a scanner.

    At least half of its requests must have hit forbidden or missing pages, covering at least
    ``min_pages`` distinct pages.
    """
    valid_logs = with_valid_day(logs).filter(
        "ip_address IS NOT NULL AND path IS NOT NULL"
    )
    page = without_query("path")
    missed_page = F.when(is_forbidden_or_not_found(), page).alias("missed")
    counts = materialize(count_by(valid_logs, "ip_address", "day", missed_page))
    served_pages = (
        valid_logs.filter(is_success()).select(page.alias("missed")).distinct()
    )
    served_pages = served_pages.join(
        counts.select("missed").distinct(), "missed", "semi"
    )
    return summarize(
        lookup_join(
            counts, served_pages.withColumn("served", F.lit(True)), ["missed"], "left"
        ),
        ["ip_address", "day"],
        requests="sum(value)",
        misses="sum(value) FILTER (WHERE missed IS NOT NULL)",
        missed_pages="count(missed)",
        never_served="count(missed) - count(served)",
    ).filter(f"missed_pages >= {min_pages:d} AND misses * 2 >= requests")


def count_requests_during_bans(lines: DataFrame, bans: DataFrame) -> DataFrame:
    """Count the requests sent while banned and the bans with any request, per IP address.

    Uses a sweep line: ban start and end events are sorted together with the address's requests,
    and a running total tracks active bans. This avoids a range join, however many bans overlap.
    """
    bans = bans.filter("ends_at IS NULL OR ends_at > starts_at")
    requests = decode_requests(lines, "ip_address", "instant", "status")
    per_second = summarize(
        lookup_join(
            requests, bans.select("ip_address").distinct(), ["ip_address"], "semi"
        ),
        ["ip_address", "instant"],
        hits="count(*)",
        served=F.count_if(is_success()),
    )
    ban_events = bans.selectExpr(
        "ip_address", "ban_id", "stack(2, starts_at, 1, ends_at, -1) AS (instant, open)"
    )
    events = per_second.unionByName(
        ban_events.filter("instant IS NOT NULL"), allowMissingColumns=True
    )
    events = events.fillna(0, ["hits", "open"])
    cumulative = running_totals(
        events, ["hits", "open"], ["ip_address"], ["instant", "hits", "ban_id"]
    )
    # One group per ban, plus one with a null ban_id for the requests sent during any ban.
    per_ban = summarize(
        cumulative.filter("hits = 0 OR open_so_far > 0"),
        ["ip_address", "ban_id"],
        covered="sum(hits)",
        served="sum(served)",
        first_at="min(instant) FILTER (WHERE hits > 0)",
        last_at="max(instant) FILTER (WHERE hits > 0)",
        hits_at_start="max(hits_so_far) FILTER (WHERE open = 1)",
        hits_at_end="coalesce(max(hits_so_far) FILTER (WHERE open = -1), max(hits_in_all))",
    )
    return summarize(
        per_ban,
        ["ip_address"],
        hits="sum(covered)",
        served="sum(served)",
        first_at="min(first_at)",
        last_at="max(last_at)",
        bans="count_if(hits_at_end > hits_at_start)",
    ).filter("hits > 0")


def find_similar_scanners(
    lines: DataFrame, min_similarity: float = 0.6, min_pages: int = 10
) -> DataFrame:
    """Find all pairs of IP addresses that requested similar sets of forbidden or missing pages."""
    requests = decode_requests(
        filter_lines_containing(lines, *FORBIDDEN_OR_NOT_FOUND_STATUSES),
        "ip_address",
        "page",
        "status",
    )
    probes = (
        requests.filter(is_forbidden_or_not_found())
        .selectExpr("ip_address AS owner", "page AS item")
        .distinct()
    )
    pairs = find_similar_sets(probes, min_similarity, min_pages)
    return pairs.toDF("ip_a", "ip_b", "shared", "similarity")


def rate_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP addresses that sent more than 30 requests in any 60-second window."""
    return detect_rate_limit_breaches(datasets.access_lines(spark, data_dir))


def login_failure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of five or more consecutive failed logins and any success that followed."""
    return detect_failed_login_runs(datasets.access_lines(spark, data_dir))


def scanner_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP addresses that probed many missing or forbidden pages in a day."""
    return detect_scanners(datasets.user_logs(spark, data_dir))


def banned_address_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests from banned IP addresses and how many were served despite the ban."""
    lines = datasets.access_lines(spark, data_dir)
    return count_requests_during_bans(lines, datasets.address_bans(spark, data_dir))


def similar_scanners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IP address pairs that probe similar pages, suggesting a shared tool or campaign."""
    return find_similar_scanners(datasets.access_lines(spark, data_dir))


def _segment_login_attempts(
    lines: DataFrame, login_page: str, max_gap: int
) -> DataFrame:
    """Split login attempts into segments of failures followed by at most one success.

    Attempts are bucketed into slots of ``max_gap`` seconds. No gap within a slot can exceed the
    limit, so only a success ends a segment. Slots too large for one task are split further by
    range. ``place`` is the sort key of the segments.
    """
    fields = (
        "ip_address",
        "instant",
        "line_id",
        "user_name",
        "http_verb",
        "page",
        "status",
    )
    requests = decode_requests(filter_lines_containing(lines, "POST"), *fields)
    attempts = requests.filter("http_verb = 'POST' AND status IN ('401', '302')")
    success = F.col("status") == "302"
    attempts = attempts.filter(F.col("page") == login_page).withColumns(
        {"success": success, "user_name": F.when(success, F.col("user_name"))}
    )
    sort_cols = ["instant", "line_id", "success", "user_name"]
    ranged = with_range_id(
        count_by(attempts, "ip_address", *sort_cols), ["ip_address", *sort_cols]
    )
    slot_window = f"OVER (PARTITION BY ip_address, range_id, slot ORDER BY {', '.join(sort_cols)})"
    segmented = ranged.withColumn("slot", period_number("instant", max_gap)).selectExpr(
        "*", f"count_if(success) {slot_window} - int(success) AS piece"
    )
    return summarize(
        segmented,
        ["ip_address", "range_id", "slot", "piece"],
        place="struct(range_id, slot, piece)",
        first_at="min(instant)",
        last_at="max(instant) FILTER (WHERE NOT success)",
        failures="sum(value) FILTER (WHERE NOT success)",
        success_at="max(instant) FILTER (WHERE success)",
        user_name="max(user_name)",
    )
