"""Audience reports: active IP addresses, retention, user agents, and linked accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.agents import device_class, device_keywords
from footfall.functions.times import week_start
from footfall.operators.decode import decode_requests
from footfall.operators.graph import connected_components
from footfall.operators.grouping import count_by, summarize
from footfall.operators.lookup import lookup_join
from footfall.operators.ordering import top_k
from footfall.operators.rolling import explode_rolling_window, with_day_and_address
from footfall.scratch import materialize
from footfall.sources import datasets


def count_active_addresses(
    logs: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return exact rolling distinct and new IP address counts for each day with traffic.

    An address is represented by its latest active day until it is next active. Active days are
    pre-aggregated by that duration, so only the counts, not the individual addresses, are exploded
    across the rolling window.
    """
    max_window = max(window_days)
    active_days = with_day_and_address(logs).select("ip_address", "day").distinct()
    address_window = "OVER (PARTITION BY ip_address ORDER BY day)"
    intervals = active_days.selectExpr(
        "day",
        f"least(datediff(lead(day) {address_window}, day), {max_window:d}) AS stands",
        f"lag(day) {address_window} IS NULL AS is_new",
    )
    exploded = explode_rolling_window(
        count_by(intervals, *intervals.columns), max_window
    ).filter("age < stands")
    counts = summarize(
        exploded,
        ["day"],
        **{
            f"active_{days}": f"sum(value) FILTER (WHERE age < {days:d})"
            for days in window_days
        },
        new_addresses="sum(if(is_new AND age = 0, value, 0))",
        has_traffic="min(age) = 0",
    )
    return counts.filter("has_traffic").drop("has_traffic")


def compute_weekly_retention(logs: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of IP addresses, grouped by the week first seen."""
    valid_logs = with_day_and_address(logs)
    active = valid_logs.select("ip_address", week_start("day").alias("week")).distinct()
    cohorts = active.selectExpr(
        "week", "min(week) OVER (PARTITION BY ip_address) AS cohort_week"
    )
    weeks_later = F.expr("int(datediff(week, cohort_week) div 7) AS weeks_later")
    counts = summarize(cohorts, ["cohort_week", weeks_later], active="count(*)")
    with_size = counts.selectExpr(
        "*", "max(active) OVER (PARTITION BY cohort_week) AS cohort_size"
    )
    return with_size.selectExpr("*", "active / cohort_size AS retention")


def summarize_user_agents(lines: DataFrame) -> DataFrame:
    """Return each user agent's keywords, device class, and share of that class's requests."""
    agents = summarize(
        decode_requests(lines, "user_agent", "ip_address"),
        ["user_agent"],
        keywords=device_keywords("user_agent"),
        device=device_class("user_agent"),
        requests="count(*)",
        addresses="count(DISTINCT ip_address)",
    )
    agents = materialize(agents)
    # Safe to broadcast: one row for each of the four device classes.
    totals = F.broadcast(summarize(agents, ["device"], total="sum(requests)"))
    with_total = agents.join(totals, "device")
    return with_total.selectExpr(*agents.columns, "requests / total AS device_share")


def group_linked_accounts(lines: DataFrame, max_names: int = 10) -> DataFrame:
    """Assign each user name to a connected component of accounts linked by shared IP addresses.

    An address with more than ``max_names`` user names is treated as a gateway and creates no
    links. Detecting one takes only ``max_names + 1`` names, so its full list is never collected.
    """
    authenticated = decode_requests(lines, "ip_address", "user_name").filter(
        "user_name != '-'"
    )
    logins = materialize(authenticated.distinct())
    names_by_address = summarize(
        top_k(logins, max_names + 1, ["ip_address"], ["user_name"]),
        ["ip_address"],
        names="collect_list(user_name)",
    )
    non_gateways = materialize(names_by_address.filter(F.size("names") <= max_names))
    edges = non_gateways.selectExpr(
        "array_min(names) AS source", "explode(names) AS target"
    )

    # Attribute each non-gateway address to its smallest user name so its group counts it once.
    address_counts = non_gateways.selectExpr(
        "array_min(names) AS node", "1 AS addresses"
    )
    users = summarize(
        address_counts.union(logins.selectExpr("user_name", "0")),
        ["node"],
        credited="sum(addresses)",
    )
    grouped = users.join(connected_components(edges), "node", "left")
    grouped = materialize(
        grouped.withColumn("component", F.coalesce("component", "node"))
    )
    group_stats = summarize(
        grouped,
        ["component"],
        group_name="min(node)",
        accounts="count(*)",
        addresses="sum(credited)",
    )
    return lookup_join(grouped, group_stats, ["component"]).selectExpr(
        "node AS user_name", "group_name", "accounts", "addresses"
    )


def active_addresses_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of daily, weekly and monthly active IP addresses, plus new addresses."""
    return count_active_addresses(datasets.user_logs(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each weekly cohort of new IP addresses that is active in later weeks."""
    return compute_weekly_retention(datasets.user_logs(spark, data_dir))


def user_agent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user agents in each device class; multiple keywords mean an ambiguous match."""
    return summarize_user_agents(datasets.access_lines(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of accounts connected through shared client IP addresses."""
    return group_linked_accounts(datasets.access_lines(spark, data_dir))
