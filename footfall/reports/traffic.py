"""Reports on traffic volume, composition and anomalies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.agents import DEVICE_KEYWORDS, OTHER_DEVICE
from footfall.functions.statuses import in_status_class
from footfall.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_number,
    period_start,
    to_utc_date,
    make_utc_timestamp,
)
from footfall.operators.decode import decode_requests
from footfall.operators.grouping import count_by, summarize
from footfall.operators.ordering import running_totals
from footfall.operators.rolling import WEEK, with_valid_day
from footfall.sources import datasets

CUBE_DIMENSIONS = ("date", "device", "http_verb", "status")

BILLING_SLOT = 5 * MINUTE
# The busiest 5% of a day's slots, which the 95th percentile excludes.
_EXCLUDED_PEAK_SLOTS = DAY // BILLING_SLOT * 5 // 100


def compute_error_rates(logs: DataFrame) -> DataFrame:
    """Count client and server errors per day and device, with daily and rolling weekly rates."""
    daily = summarize(
        with_valid_day(logs),
        ["day", "device"],
        requests="count(*)",
        client_errors=F.count_if(in_status_class(4)),
        server_errors=F.count_if(in_status_class(5)),
    )
    week_window = f"OVER (PARTITION BY device ORDER BY day RANGE {WEEK - 1} PRECEDING)"
    return daily.selectExpr(
        "*",
        "(client_errors + server_errors) / requests AS error_rate",
        f"sum(requests) {week_window} AS week_requests",
        f"sum(client_errors + server_errors) {week_window} / sum(requests) {week_window} AS week_error_rate",
    )


def build_cube(
    logs: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Count requests and distinct addresses for every subset of the dimensions.

    ``rolled_up`` is a bitmask of the omitted dimensions, with the first dimension as the highest
    bit. Requests are pre-aggregated to one count per address and combination of values, then
    partitioned by address and rolled up within each task. Spark's built-in cube would instead
    shuffle every address once per grouping set.
    """
    counts = count_by(logs, *dimensions, "ip_address").repartition("ip_address")
    grouping_ids = F.explode(F.lit(list(range(2 ** len(dimensions)))))
    masked_dimensions = {
        name: F.expr(f"if(getbit(rolled_up, {bit}) = 0, `{name}`, NULL)")
        for bit, name in enumerate(reversed(dimensions))
    }
    group_keys = ["rolled_up", *dimensions]
    expanded = counts.withColumn("rolled_up", grouping_ids).withColumns(
        masked_dimensions
    )
    per_address = summarize(expanded, [*group_keys, "ip_address"], value="sum(value)")
    return summarize(
        per_address, group_keys, requests="sum(value)", addresses="count(ip_address)"
    )


def compute_device_mix(logs: DataFrame) -> DataFrame:
    """Compute daily row counts per device class, with week-over-week changes."""
    known_devices = list(DEVICE_KEYWORDS.values())
    count_exprs = {device: f"count_if(device = '{device}')" for device in known_devices}
    daily = summarize(with_valid_day(logs), ["day"], **count_exprs, total="count(*)")
    week_ago_window = (
        "OVER (PARTITION BY weekday(day) ORDER BY day "
        f"RANGE BETWEEN {WEEK} PRECEDING AND {WEEK} PRECEDING)"
    )
    return daily.selectExpr(
        "day",
        *known_devices,
        f"total - {' - '.join(known_devices)} AS {OTHER_DEVICE}",
        "mobile / total AS mobile_share",
        f"mobile / total - max(mobile / total) {week_ago_window} AS share_change",
        f"total / max(total) {week_ago_window} AS growth",
    )


def compute_size_percentiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute bytes sent and exact nearest-rank size percentiles per day and device class."""
    group_keys = ["day", "device"]
    responses = decode_requests(lines, *group_keys, "bytes").filter("bytes IS NOT NULL")
    cumulative_counts = running_totals(
        count_by(responses, *group_keys, "bytes"), ["value"], group_keys, ["bytes"]
    )
    percentile_exprs = {
        f"p{percentile}": f"min(bytes) FILTER (WHERE value_so_far * 100 >= value_in_all * {percentile:d})"
        for percentile in percentiles
    }
    return summarize(
        cumulative_counts,
        group_keys,
        responses="sum(value)",
        total_bytes="sum(bytes * value)",
        **percentile_exprs,
        max_bytes="max(bytes)",
    )


def compute_daily_bandwidth(lines: DataFrame) -> DataFrame:
    """Compute total, peak and 95th-percentile bytes over all five-minute slots of each UTC day."""
    slot = period_start("instant", BILLING_SLOT).alias("slot")
    requests = decode_requests(lines, "instant", "bytes")
    slot_totals = summarize(requests, [slot], bytes="coalesce(sum(bytes), 0)")
    # If no bytes were sent, all slots tie and the day's first is the peak, even without requests.
    peak_at = F.when(F.max("bytes") > 0, F.expr("min_by(slot, struct(-bytes, slot))"))
    return summarize(
        slot_totals.withColumn("day", to_utc_date("slot")),
        ["day"],
        total_bytes="sum(bytes)",
        peak_bytes="max(bytes)",
        peak_at=peak_at.otherwise(make_utc_timestamp("day")),
        p95_bytes=f"coalesce(get(sort_array(collect_list(bytes), false), {_EXCLUDED_PEAK_SLOTS}), 0)",
        busy_slots="int(count(*))",
    )


def detect_hourly_anomalies(
    lines: DataFrame, factor: int = 3, min_requests: int = 20
) -> DataFrame:
    """Compare every hour of each UTC day with traffic to that hour's median over the prior week."""
    hour = period_number("instant", HOUR).alias("hour")
    active_hours = count_by(decode_requests(lines, "instant"), hour)
    padded = active_hours.selectExpr(
        "explode(sequence(hour - pmod(hour, 24), hour - pmod(hour, 24) + 23)) AS number",
        "*",
    )
    hourly_counts = summarize(
        padded, ["number"], requests="sum(if(number = hour, value, 0))"
    )
    prior_week_window = (
        "OVER (PARTITION BY pmod(number, 24) ORDER BY number "
        f"RANGE BETWEEN {WEEK * 24} PRECEDING AND 24 PRECEDING)"
    )
    with_history = hourly_counts.selectExpr(
        "*", f"sort_array(collect_list(requests) {prior_week_window}) AS earlier"
    )
    with_baseline = with_history.selectExpr(
        f"timestamp_seconds(number * {HOUR}) AS hour_start",
        "requests",
        f"if(size(earlier) = {WEEK}, get(earlier, {WEEK // 2}), NULL) AS baseline",
    )
    return with_baseline.selectExpr(
        "*",
        f"""CASE WHEN baseline IS NULL THEN 'unknown'
                 WHEN requests >= {min_requests:d} AND requests > {factor:d} * baseline THEN 'spike'
                 WHEN baseline >= {min_requests:d} AND baseline > {factor:d} * requests THEN 'drop'
                 ELSE 'normal' END AS verdict""",
    )


def error_rates_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily and rolling seven-day error rates per device class."""
    return compute_error_rates(datasets.user_logs(spark, data_dir))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and addresses for every combination of date, device, verb and status."""
    return build_cube(datasets.user_logs(spark, data_dir))


def device_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic pivoted by device class, with week-over-week changes."""
    return compute_device_mix(datasets.user_logs(spark, data_dir))


def response_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes sent and p50, p95 and p99 response sizes per day and device class."""
    return compute_size_percentiles(datasets.access_lines(spark, data_dir))


def bandwidth_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily bandwidth metrics for capacity planning and billing."""
    return compute_daily_bandwidth(datasets.access_lines(spark, data_dir))


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours as a spike or a drop when traffic differs from the baseline by more than 3x."""
    return detect_hourly_anomalies(datasets.access_lines(spark, data_dir))
