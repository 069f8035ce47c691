"""Infer route templates, such as /api/v1/carts/*/lines/*, from request paths.

Pages are grouped by first segment and segment count. Within a group, a segment position with many
distinct values is treated as a path parameter; one with few is a literal part of the route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.urls import without_query
from footfall.operators.grouping import summarize
from footfall.operators.lookup import lookup_join
from footfall.operators.rolling import top_k_per_period, with_valid_day
from footfall.scratch import materialize
from footfall.sources import datasets

WILDCARD = "*"

_SEGMENT_KEYS = ["section", "length", "position", "numeric"]


def infer_page_templates(
    logs: DataFrame, min_distinct: int = 10, min_section_share: float = 0.001
) -> DataFrame:
    """Return each ``page`` with its ``requests`` count and inferred ``template``.

    A first segment with at least ``min_section_share`` of all requests is a site section and stays
    literal; rare ones, mostly probes, are grouped together. A segment becomes a parameter if its
    position has at least ``min_distinct`` distinct values, or two if they are numeric. A non-numeric
    value still stays literal if it accounts for over half of the position's requests (/users/me),
    or for at least 5% of its pages and at least ``min_distinct`` pages (/api/orders/*).
    """
    page_requests = logs.filter("path IS NOT NULL").select(
        without_query("path").alias("page")
    )
    pages = materialize(summarize(page_requests, ["page"], requests="count(*)"))
    total_requests = pages.selectExpr("coalesce(sum(requests), 0)").first()[0]

    pages = pages.withColumn("head", F.substring_index("page", "/", 2))
    prefix_counts = summarize(pages, ["head"], requests="sum(requests)")
    frequent_prefixes = prefix_counts.filter(
        F.col("requests") >= total_requests * min_section_share
    )
    sections = frequent_prefixes.selectExpr("head", "head AS section")
    split_pages = lookup_join(pages, sections, ["head"], "left").withColumn(
        "names", F.split("page", "/")
    )
    segments = split_pages.selectExpr(
        "*", "posexplode(names) AS (position, name)"
    ).selectExpr(
        "page",
        "requests",
        "name",
        f"coalesce(section, '/{WILDCARD}') AS section",
        "size(names) AS length",
        "position",
        "name RLIKE '^[0-9]+$' AS numeric",
    )

    value_stats = materialize(
        summarize(
            segments, [*_SEGMENT_KEYS, "name"], pages="count(*)", hits="sum(requests)"
        )
    )
    position_stats = summarize(
        value_stats,
        _SEGMENT_KEYS,
        names="count(*)",
        all_pages="sum(pages)",
        all_hits="sum(hits)",
    )
    parameter_positions = position_stats.filter(
        f"names >= if(numeric, 2, {min_distinct:d})"
    )
    is_literal_sql = (
        f"hits * 2 > all_hits OR pages >= {min_distinct:d} AND pages * 20 >= all_pages"
    )
    # At most 21 values per position pass these thresholds, so this has one small row per parameter.
    parameters = summarize(
        lookup_join(value_stats, parameter_positions, _SEGMENT_KEYS),
        _SEGMENT_KEYS,
        kept=f"collect_list(name) FILTER (WHERE NOT numeric AND (name = '' OR {is_literal_sql}))",
    )
    segment_sql = f"struct(position, if(NOT array_contains(kept, name), '{WILDCARD}', name) AS text)"
    return summarize(
        lookup_join(segments, parameters, _SEGMENT_KEYS, "left"),
        ["page", "requests"],
        template=f"array_join(sort_array(collect_list({segment_sql})).text, '/')",
    )


def template_totals(logs: DataFrame) -> DataFrame:
    """Return the request count, distinct page count and most requested page for each template."""
    return summarize(
        infer_page_templates(logs),
        ["template"],
        requests="sum(requests)",
        pages="count(*)",
        example="min_by(page, struct(-requests, page))",
    )


def top_templates(logs: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most requested templates per day, inferred from the same logs."""
    dated_logs = with_valid_day(logs)
    daily_counts = summarize(
        dated_logs, ["day", without_query("path").alias("page")], value="count(*)"
    )
    with_templates = daily_counts.join(infer_page_templates(logs), "page")
    return top_k_per_period(
        summarize(with_templates, ["day", "template"], value="sum(value)"),
        "day",
        "template",
        k,
    )


def mine_path_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log table's route templates. Every request with a path maps to exactly one."""
    return template_totals(datasets.user_logs(spark, data_dir))


def top_templates_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes per day, grouped by inferred template rather than a fixed rule."""
    return top_templates(datasets.user_logs(spark, data_dir))
