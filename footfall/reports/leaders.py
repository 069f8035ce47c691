"""Reports on the daily top addresses: rank changes, streaks, drilldowns and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.statuses import is_error
from footfall.functions.times import DAY, HOUR, make_utc_timestamp
from footfall.operators.decode import decode_requests
from footfall.operators.grouping import count_by, summarize
from footfall.operators.lookup import lookup_join
from footfall.operators.ordering import top_k
from footfall.operators.rolling import top_k_per_period, with_day_and_address
from footfall.scratch import materialize
from footfall.sources import datasets

_ADDRESS_DAY_KEYS = ["day", "ip_address"]


def compute_rank_changes(logs: DataFrame, k: int = 5) -> DataFrame:
    """Return addresses that entered, stayed in or left the daily top ``k``, with both days' ranks.

    Only a few ranks beyond ``k`` are needed, so each is computed by counting the higher-ranked
    addresses, which avoids sorting a full day.
    """
    counts = materialize(count_by(with_day_and_address(logs), *_ADDRESS_DAY_KEYS))
    keys_to_rank = top_k_per_period(counts, "day", "ip_address", k).selectExpr(
        "explode(array(date_sub(day, 1), day, date_add(day, 1))) AS day", "ip_address"
    )
    peer_counts = counts.toDF("day", "rival", "rival_value")
    ranked_at_or_above = lookup_join(
        peer_counts,
        lookup_join(counts, keys_to_rank, _ADDRESS_DAY_KEYS, "semi"),
        ["day"],
    ).filter("rival_value > value OR rival_value = value AND rival <= ip_address")
    ranks = summarize(
        ranked_at_or_above, [*_ADDRESS_DAY_KEYS, "value"], rank="int(count(*))"
    )
    stacked = ranks.selectExpr(
        "ip_address",
        """stack(2, day, value, rank, 0L, NULL, date_add(day, 1), 0L, NULL, value, rank)
           AS (day, value, rank, previous_value, previous_rank)""",
    )
    rank_pairs = summarize(
        stacked,
        _ADDRESS_DAY_KEYS,
        **{name: F.max(name) for name in stacked.columns[2:]},
    )
    changes = rank_pairs.withColumns(
        {
            "movement": F.expr(
                f"""CASE WHEN rank <= {k:d} AND previous_rank <= {k:d} THEN 'stayed'
                         WHEN rank <= {k:d} THEN 'entered'
                         WHEN previous_rank <= {k:d} THEN 'left' END"""
            ),
            "ranked_that_day": F.expr("count(rank) OVER (PARTITION BY day)"),
        }
    )
    return changes.filter("movement IS NOT NULL AND ranked_that_day > 0").drop(
        "ranked_that_day"
    )


def find_top_k_streaks(logs: DataFrame, k: int = 5) -> DataFrame:
    """Find each address's streaks of consecutive calendar days in the top ``k``."""
    top_addresses = top_k_per_period(
        count_by(with_day_and_address(logs), *_ADDRESS_DAY_KEYS), "day", "ip_address", k
    )
    streak_key = F.expr(
        "date_sub(day, row_number() OVER (PARTITION BY ip_address ORDER BY day))"
    )
    return summarize(
        top_addresses.withColumn("streak", streak_key),
        ["ip_address", "streak"],
        first_day="min(day)",
        last_day="max(day)",
        days="int(count(*))",
        best_rank="min(rank)",
        requests="sum(value)",
    ).drop("streak")


def summarize_top_addresses(logs: DataFrame, k: int = 5) -> DataFrame:
    """Return the daily top ``k`` addresses with traffic share, errors and most requested path."""
    requests = with_day_and_address(logs).select(*_ADDRESS_DAY_KEYS, "path", "status")
    counts = count_by(requests, *_ADDRESS_DAY_KEYS)
    totals = summarize(counts, ["day"], total="sum(value)")
    top_addresses = top_k_per_period(counts, "day", "ip_address", k).join(totals, "day")
    top_addresses = top_addresses.selectExpr(
        "day", "rank", "ip_address", "value", "value / total AS share"
    )
    path_counts = summarize(
        lookup_join(requests, top_addresses, _ADDRESS_DAY_KEYS),
        [*top_addresses.columns, "path"],
        requests="count(path)",
        errors=F.count_if(is_error()),
    )
    return summarize(
        path_counts,
        top_addresses.columns,
        errors="sum(errors)",
        paths="count(path)",
        top_path="min_by(path, struct(-requests, path))",
        top_path_requests="max(requests)",
    )


def find_restatements(
    lines: DataFrame, k: int = 5, publish_delay: int = 12 * HOUR
) -> DataFrame:
    """Find the ranks at which a day's final top ``k`` differs from the first published version.

    The first version covers lines received before ``publish_delay`` seconds into the next UTC day.
    """
    is_on_time = F.col("received_at") < make_utc_timestamp("day", DAY + publish_delay)
    requests = decode_requests(lines, *_ADDRESS_DAY_KEYS, "received_at")
    counts = summarize(
        requests, _ADDRESS_DAY_KEYS, first=F.count_if(is_on_time), final="count(*)"
    )
    versions = counts.unpivot(_ADDRESS_DAY_KEYS, ["first", "final"], "version", "value")
    return summarize(
        top_k(
            versions.filter("value > 0"),
            k,
            ["day", "version"],
            [F.desc("value"), "ip_address"],
        ),
        ["day", "rank"],
        first_ip="max(ip_address) FILTER (WHERE version = 'first')",
        first_value="max(value) FILTER (WHERE version = 'first')",
        final_ip="max(ip_address) FILTER (WHERE version = 'final')",
        final_value="max(value) FILTER (WHERE version = 'final')",
    ).filter("NOT (first_ip <=> final_ip AND first_value <=> final_value)")


def top_ip_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report addresses that entered, stayed in or left the daily top five, with previous ranks."""
    return compute_rank_changes(datasets.user_logs(spark, data_dir))


def top_ip_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top-five streaks, which distinguish persistent heavy clients from one-day bursts."""
    return find_top_k_streaks(datasets.user_logs(spark, data_dir))


def top_ip_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the activity of each day's top five addresses."""
    return summarize_top_addresses(datasets.user_logs(spark, data_dir))


def metric_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where late data changed the daily top five after publication at noon the next day."""
    return find_restatements(datasets.access_lines(spark, data_dir))
