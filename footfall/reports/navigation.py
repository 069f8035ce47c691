"""Site navigation reports based on the graph of observed clicks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.urls import SITE_HOST, is_content, without_query
from footfall.operators.decode import decode_requests
from footfall.operators.graph import page_rank, shortest_paths
from footfall.operators.grouping import summarize
from footfall.operators.ordering import top_k
from footfall.scratch import materialize
from footfall.sources import datasets

_EDGE_KEYS = ["source", "target"]


def extract_clicks(lines: DataFrame, site_host: str = SITE_HOST) -> DataFrame:
    """Return one row (``day``, ``source``, ``target``) per click between different site pages."""
    origin = f"https://{site_host}"
    requests = decode_requests(lines, "day", "http_verb", "page", "status", "referrer")
    successful_gets = requests.filter("http_verb = 'GET' AND status IN ('200', '304')")
    internal_clicks = successful_gets.filter(
        is_content(F.col("page")) & F.col("referrer").startswith(f"{origin}/")
    )
    source = without_query(F.substr("referrer", F.lit(len(origin) + 1)))
    return (
        internal_clicks.select("day", source, "page")
        .toDF("day", *_EDGE_KEYS)
        .filter("source != target")
    )


def compute_page_importance(clicks: DataFrame) -> DataFrame:
    """Compute each page's incoming click count and PageRank, weighting all clicks equally."""
    edges = _links(clicks)
    return (
        _build_page_nodes(edges)
        .join(page_rank(edges), "node")
        .withColumnRenamed("node", "page")
    )


def compute_click_depths(clicks: DataFrame, home_page: str = "/") -> DataFrame:
    """Compute each page's minimum depth from ``home_page`` and predecessor; null if unreachable."""
    edges = _links(clicks)
    nodes = _build_page_nodes(edges).select("node")
    return nodes.join(
        shortest_paths(edges, home_page), "node", "left"
    ).withColumnRenamed("node", "page")


def evaluate_next_page_predictions(
    clicks: DataFrame, split_date: date, k: int = 3
) -> DataFrame:
    """Predict each page's top ``k`` next pages; train before ``split_date``, test on the rest."""
    is_test = F.col("day") >= split_date
    edges = materialize(
        summarize(
            clicks, _EDGE_KEYS, seen=F.count_if(~is_test), test_hits=F.count_if(is_test)
        )
    )
    totals = summarize(
        edges, ["source"], all_seen="sum(seen)", test_clicks="sum(test_hits)"
    )
    predictions = top_k(
        edges.filter("seen > 0"), k, ["source"], [F.desc("seen"), "target"]
    )
    return predictions.join(totals, "source").selectExpr(
        "source AS page",
        "rank",
        "target AS next_page",
        "seen / all_seen AS probability",
        "test_clicks",
        "test_hits",
    )


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank over the click graph."""
    return compute_page_importance(
        extract_clicks(datasets.access_lines(spark, data_dir))
    )


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's distance from the home page in observed clicks."""
    return compute_click_depths(extract_clicks(datasets.access_lines(spark, data_dir)))


def predict_next_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict three prefetch candidates per page, evaluated on clicks from 11 March 2024 onward."""
    return evaluate_next_page_predictions(
        extract_clicks(datasets.access_lines(spark, data_dir)), date(2024, 3, 11)
    )


def _links(clicks: DataFrame) -> DataFrame:
    return materialize(summarize(clicks, _EDGE_KEYS, weight="count(*)"))


def _build_page_nodes(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, target, weight) AS (node, weight)"
    )
    return summarize(endpoints, ["node"], clicks_in="sum(weight)")
