"""Approximate reports based on fixed-size, mergeable sketches that tasks build independently.

Only sketches are shuffled, so the cost beyond the scan doesn't grow with traffic volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import week_start
from footfall.operators.decode import decode_requests
from footfall.operators.grouping import summarize
from footfall.operators.rolling import (
    WEEK,
    explode_rolling_window,
    with_day_and_address,
)
from footfall.schemas import BINARY, DATE, columns
from footfall.scratch import materialize, scratch_path
from footfall.sources import datasets
from footfall.sources.tables import StoredTable

# 2^14 entries give a standard error of 0.8% for both HyperLogLog and theta sketches.
SKETCH_BITS = 14
DAILY_SKETCHES_SCHEMA = columns(day=DATE, sketch=BINARY)

# Hash the address first, because the sketches ignore empty strings.
_ADDRESS_HASH_EXPR = "xxhash64(ip_address)"


def store_daily_sketches(logs: DataFrame, path: str) -> StoredTable:
    """Write daily HyperLogLog address sketches, overwriting only the days present in ``logs``."""
    table = StoredTable(
        logs.sparkSession, path, DAILY_SKETCHES_SCHEMA, "day", small_partitions=True
    )
    sketch_expr = f"hll_sketch_agg({_ADDRESS_HASH_EXPR}, {SKETCH_BITS})"
    table.replace_partitions(
        summarize(with_day_and_address(logs), ["day"], sketch=sketch_expr)
    )
    return table


def estimate_active_addresses(
    sketches: DataFrame, spans: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Merge daily sketches to estimate distinct addresses per window ending on a sketched day."""
    windowed = explode_rolling_window(sketches, max(spans))
    windowed = windowed.withColumn("span_days", F.explode(F.lit(list(spans))))
    estimates = summarize(
        windowed.filter("age < span_days"),
        ["day", "span_days"],
        addresses="hll_sketch_estimate(hll_union_agg(sketch))",
        has_traffic="min(age) = 0",
    )
    return estimates.filter("has_traffic").drop("has_traffic")


def estimate_heavy_addresses(logs: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Estimate each rolling week's heavy-hitter addresses from daily frequent-item sketches.

    Every address with at least ``min_share`` of the rows is reported, and none below 80% of that
    threshold. An estimate is off by at most 10% of ``min_share`` times the total.
    """
    # A sketch that tracks n items has an error below 3 / n of the total.
    max_items_tracked = math.ceil(30 / min_share)
    max_candidates = math.ceil(1.25 / min_share)
    daily = summarize(
        with_day_and_address(logs),
        ["day"],
        sketch=f"approx_top_k_accumulate(ip_address, {max_items_tracked})",
        total="count(*)",
    )
    weekly = summarize(
        explode_rolling_window(daily, WEEK),
        ["day"],
        top=f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {max_candidates})",
        total="sum(total)",
    )
    candidates = weekly.selectExpr(
        "day", "inline(top) AS (ip_address, estimate)", "total"
    )
    return candidates.filter(F.col("estimate") >= F.col("total") * (0.9 * min_share))


def estimate_size_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate response-size quantiles per status, as observed sizes within 0.05% rank error."""
    quantiles = summarize(
        decode_requests(lines, "status", "bytes").filter("bytes IS NOT NULL"),
        ["status"],
        percents=F.lit(list(percentiles)),
        responses="count(*)",
        sizes=F.percentile_approx(
            "bytes", [percentile / 100 for percentile in percentiles], 2000
        ),
    )
    exploded = quantiles.selectExpr(
        "*", "inline(arrays_zip(percents, sizes)) AS (percent, estimate)"
    )
    return exploded.select("status", "percent", "responses", "estimate")


def estimate_week_overlaps(logs: DataFrame) -> DataFrame:
    """Estimate address union and intersection sizes for each pair of weeks with theta sketches."""
    sketch_expr = f"theta_sketch_agg({_ADDRESS_HASH_EXPR}, {SKETCH_BITS})"
    week = week_start("day").alias("week")
    weekly_sketches = materialize(
        summarize(with_day_and_address(logs), [week], sketch=sketch_expr)
    )
    # Each pair is an output row, and the number of pairs depends only on the number of weeks.
    calendar = summarize(weekly_sketches, [], weeks="sort_array(collect_list(week))")
    pairs = calendar.selectExpr(
        "posexplode(weeks) AS (at, week_a)", "weeks"
    ).selectExpr("week_a", "explode(slice(weeks, at + 2, size(weeks))) AS week_b")
    num_partitions = logs.sparkSession.sparkContext.defaultParallelism
    repartitioned = pairs.repartition(num_partitions, "week_a", "week_b")
    sketch_pairs = repartitioned.join(weekly_sketches.toDF("week_a", "a"), "week_a")
    sketch_pairs = sketch_pairs.join(weekly_sketches.toDF("week_b", "b"), "week_b")
    estimates = sketch_pairs.selectExpr(
        "week_a",
        "week_b",
        f"theta_sketch_estimate(theta_union(a, b, {SKETCH_BITS})) AS in_either",
        "theta_sketch_estimate(theta_intersection(a, b)) AS in_both",
    )
    return estimates.withColumn("in_both", F.least("in_both", "in_either"))


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active addresses from stored daily sketches."""
    logs = datasets.user_logs(spark, data_dir)
    sketch_table = store_daily_sketches(logs, scratch_path(spark, "sketches"))
    return estimate_active_addresses(sketch_table.read())


def approx_heavy_ips_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which addresses account for at least 0.5% of each rolling week's traffic."""
    return estimate_heavy_addresses(datasets.user_logs(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response-size quantiles per status over the whole log."""
    return estimate_size_quantiles(datasets.access_lines(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of addresses that each pair of weeks has in common."""
    return estimate_week_overlaps(datasets.user_logs(spark, data_dir))
