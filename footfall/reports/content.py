"""Content reports: top routes, folder rollups, query values, broken links, and co-viewed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import urls
from footfall.functions.statuses import is_success
from footfall.operators.decode import decode_requests
from footfall.operators.grouping import count_by, summarize
from footfall.operators.lookup import lookup_join
from footfall.operators.ordering import top_k
from footfall.operators.rolling import top_k_per_period, with_valid_day
from footfall.operators.sets import find_frequent_itemsets
from footfall.scratch import materialize
from footfall.sources import datasets


def rank_top_routes(logs: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` routes per day. A route is a path without its query or numeric IDs."""
    counts = summarize(
        with_valid_day(logs).filter("path IS NOT NULL"),
        ["day", urls.normalize_route("path").alias("route")],
        value="count(*)",
        addresses="count(DISTINCT ip_address)",
    )
    return top_k_per_period(counts, "day", "route", k)


def aggregate_by_folder(logs: DataFrame) -> DataFrame:
    """Roll up request and distinct IP address counts to every path prefix."""
    valid_logs = logs.filter(F.col("path").startswith("/"))
    pages = count_by(valid_logs, urls.without_query("path").alias("page"), "ip_address")
    levels = pages.withColumn("names", urls.split_path_segments("page")).selectExpr(
        "*", "explode(sequence(0, size(names))) AS depth"
    )
    return summarize(
        levels,
        [F.expr("'/' || array_join(slice(names, 1, depth), '/') AS prefix"), "depth"],
        requests="sum(value)",
        own_requests="sum(if(depth = size(names), value, 0))",
        addresses="count(DISTINCT ip_address)",
    )


def rank_top_query_values(logs: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent decoded values of each query parameter."""
    query_params = logs.filter(F.col("path").contains("?")).select(
        "ip_address",
        F.explode(F.split(urls.substring_after("path", "?"), "&")).alias("piece"),
    )
    terms = query_params.select(
        "ip_address",
        F.substring_index("piece", "=", 1).alias("parameter"),
        urls.substring_after("piece", "=").alias("term"),
    ).withColumn("term", urls.decode_query_value(F.col("term")))
    counts = summarize(
        terms.filter("parameter != ''"),
        ["parameter", "term"],
        uses="count(*)",
        addresses="count(DISTINCT ip_address)",
    )
    return top_k(counts, k, ["parameter"], [F.desc("uses"), "term"])


def find_broken_links(lines: DataFrame, site_host: str = urls.SITE_HOST) -> DataFrame:
    """Count 404 and 410 responses per referrer and page, with when the page was last served."""
    is_broken = F.col("status").isin("404", "410") & ~urls.is_direct(F.col("referrer"))
    requests = decode_requests(
        lines, "ip_address", "page", "status", "referrer", "instant"
    )
    # Decode once for both sides of the join: successful requests are grouped under a null source.
    source = F.when(is_broken, urls.without_query("referrer")).alias("source")
    address = F.when(is_broken, F.col("ip_address")).alias("address")
    request_stats = materialize(
        summarize(
            requests.filter(is_broken | is_success()),
            ["page", source, address],
            hits="count(*)",
            first_at="min(instant)",
            last_at="max(instant)",
        )
    )
    links = summarize(
        request_stats.filter("source IS NOT NULL"),
        ["source", "page"],
        internal=F.col("source").startswith(f"https://{site_host}/"),
        hits="sum(hits)",
        addresses="count(*)",
        first_at="min(first_at)",
        last_at="max(last_at)",
    )
    served = request_stats.filter("source IS NULL").selectExpr(
        "page", "last_at AS last_served_at"
    )
    return lookup_join(links, served, ["page"], "left").select(
        *links.columns, "last_served_at"
    )


def find_frequent_page_sets(
    logs: DataFrame, min_support: float = 0.005, min_baskets: int = 3
) -> DataFrame:
    """Find frequent itemsets of two or three pages, with one basket per IP address and date."""
    successful = logs.filter("ip_address IS NOT NULL AND status = '200'")
    pages = successful.select(
        "ip_address", "date", urls.without_query("path").alias("item")
    )
    page_views = pages.filter(urls.is_content(F.col("item"))).distinct()
    basket_items = page_views.selectExpr("struct(ip_address, date) AS owner", "item")
    itemsets = find_frequent_itemsets(basket_items, min_support, min_baskets)
    return itemsets.toDF("page_a", "page_b", "page_c", "baskets", "support")


def top_routes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested routes per day."""
    return rank_top_routes(datasets.user_logs(spark, data_dir))


def path_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic totals at every level of the site's folder tree."""
    return aggregate_by_folder(datasets.user_logs(spark, data_dir))


def top_query_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten values of each query parameter, such as search terms and campaigns."""
    return rank_top_query_values(datasets.user_logs(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links to missing pages, grouped by referring page."""
    return find_broken_links(datasets.access_lines(spark, data_dir))


def pages_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs and triples of pages that clients often view on the same day."""
    return find_frequent_page_sets(datasets.user_logs(spark, data_dir))
