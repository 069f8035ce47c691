"""Full rankings, and top-k lists for any column over any rolling window."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.addresses import ipv4_to_number
from footfall.functions.times import to_utc_date
from footfall.functions.urls import SITE_HOST, extract_host
from footfall.operators.decode import decode_requests
from footfall.operators.grouping import count_by, summarize
from footfall.operators.lookup import lookup_join
from footfall.operators.ordering import number_rows
from footfall.operators.rolling import (
    WEEK,
    top_k_per_period,
    rolling_counts,
    rolling_top_k,
    with_valid_day,
)
from footfall.sources import datasets

UNKNOWN_NETWORK = "unknown"


def compute_daily_ranking(logs: DataFrame, entity_col: str) -> DataFrame:
    """Count rows per entity and date, adding the daily ``rank`` and overall ``position``."""
    return number_rows(
        count_by(logs, "date", entity_col), ["date"], [F.desc("value"), entity_col]
    )


def compute_weekly_ranking(logs: DataFrame, entity_col: str) -> DataFrame:
    """Rank as in ``compute_daily_ranking``, over the seven days ending on each ``timestamp``."""
    weekly = rolling_counts(
        count_by(with_valid_day(logs), "day", entity_col), entity_col, WEEK
    )
    counts = weekly.select(entity_col, F.col("day").alias("timestamp"), "value")
    return number_rows(counts, ["timestamp"], [F.desc("value"), entity_col])


def top_entities(logs: DataFrame, dimension: str, k: int, span: int) -> DataFrame:
    """Return a column's ``k`` most frequent values in the ``span`` days ending on each day."""
    daily = count_by(
        with_valid_day(logs.withColumn("entity", F.col(dimension))), "day", "entity"
    )
    ranked = rolling_top_k(daily, "entity", k, span)
    return ranked.select(
        F.lit(dimension).alias("dimension"), "day", "entity", "value", "rank"
    )


def rank_top_addresses_by_utc_day(lines: DataFrame, k: int = 5) -> DataFrame:
    """Rank the top addresses per UTC day; ``shifted`` counts requests logged under another date."""
    requests = decode_requests(lines, "ip_address", "day", "instant")
    counts = summarize(
        requests.withColumns({"written": F.col("day"), "day": to_utc_date("instant")}),
        ["day", "ip_address"],
        value="count(*)",
        shifted="count_if(written != day)",
    )
    return top_k_per_period(counts, "day", "ip_address", k)


def rank_top_referring_hosts(
    lines: DataFrame, site_host: str = SITE_HOST, k: int = 5
) -> DataFrame:
    """Rank the top external referrer hosts by requests in the seven days ending on each day."""
    hosts = decode_requests(lines, "day", "referrer").select(
        "day", extract_host("referrer").alias("host")
    )
    daily = count_by(hosts.filter(~F.col("host").isin("", site_host)), "day", "host")
    return rolling_top_k(daily, "host", k, WEEK)


def rank_top_networks(logs: DataFrame, ip_blocks: DataFrame, k: int = 5) -> DataFrame:
    """Rank each day's top networks, assigning addresses to CIDR blocks by longest prefix match.

    Each address is looked up once per prefix length in use (at most 33), which turns the range
    join into an equi-join.
    """
    prefixes = ip_blocks.withColumn(
        "host_bits", F.expr("32 - int(substring_index(cidr, '/', -1))")
    )
    prefixes = prefixes.withColumn(
        "number", ipv4_to_number(F.substring_index("cidr", "/", 1))
    )
    distinct_host_bits = [
        row[0] for row in prefixes.select("host_bits").distinct().collect()
    ] or [0]
    prefix_key = F.expr("shiftright(number + 4294967296, host_bits)").alias("prefix")

    daily = count_by(with_valid_day(logs), "day", "ip_address")
    candidates = daily.withColumn("number", ipv4_to_number(F.col("ip_address")))
    candidates = candidates.withColumn(
        "host_bits", F.explode(F.lit(distinct_host_bits))
    ).select("*", prefix_key)
    joined = lookup_join(
        candidates, prefixes.select(prefix_key, "cidr", "network"), ["prefix"], "left"
    )
    address_networks = summarize(
        joined.filter(f"cidr IS NOT NULL OR host_bits = {distinct_host_bits[0]}"),
        daily.columns,
        network="min_by(network, host_bits) FILTER (WHERE cidr IS NOT NULL)",
    ).fillna(UNKNOWN_NETWORK, ["network"])
    network_counts = summarize(
        address_networks,
        ["day", "network"],
        value="sum(value)",
        addresses="count(ip_address)",
    )
    return top_k_per_period(network_counts, "day", "network", k)


def sorted_daily_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every address's daily request count with its daily rank and overall position."""
    return compute_daily_ranking(datasets.user_logs(spark, data_dir), "ip_address")


def sorted_weekly_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every address's rolling seven-day count with its daily rank and overall position."""
    return compute_weekly_ranking(datasets.user_logs(spark, data_dir), "ip_address")


def sorted_daily_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all device values by daily count, including rare values outside the top five."""
    return compute_daily_ranking(datasets.user_logs(spark, data_dir), "device")


def sorted_weekly_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all device values by rolling seven-day count, with no top-k limit."""
    return compute_weekly_ranking(datasets.user_logs(spark, data_dir), "device")


def top_k_any_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the top 10 paths over 30 days, top 3 statuses per day and top 2 verbs over 14 days."""
    logs = datasets.user_logs(spark, data_dir)
    ranking_specs = (("path", 10, 30), ("status", 3, 1), ("http_verb", 2, 14))
    return reduce(
        DataFrame.union, (top_entities(logs, *spec) for spec in ranking_specs)
    )


def top_ips_by_utc_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five busiest addresses per UTC day, regardless of server time zone."""
    return rank_top_addresses_by_utc_day(datasets.access_lines(spark, data_dir))


def top_referrers_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five external referrer hosts by requests in each rolling week."""
    return rank_top_referring_hosts(datasets.access_lines(spark, data_dir))


def top_networks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's five busiest networks."""
    return rank_top_networks(
        datasets.user_logs(spark, data_dir), datasets.ip_blocks(spark, data_dir)
    )
