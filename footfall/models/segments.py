"""Unsupervised clustering of IP addresses by behaviour."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.concurrency import run_concurrently
from footfall.functions.statuses import is_error
from footfall.functions.urls import ASSET_PATH_PREFIX, is_direct
from footfall.operators.decode import decode_requests
from footfall.operators.grouping import summarize
from footfall.scratch import materialize
from footfall.sources import datasets

FEATURES = ("volume", "error_share", "static_share", "direct_share")


def build_address_features(lines: DataFrame) -> DataFrame:
    """Compute each address's log-scaled volume and its shares of error, asset and direct requests."""
    request_count = F.count("*")
    return summarize(
        decode_requests(lines, "ip_address", "page", "status", "referrer"),
        ["ip_address"],
        volume=F.log(request_count),
        error_share=F.count_if(is_error()) / request_count,
        static_share=F.count_if(F.col("page").startswith(ASSET_PATH_PREFIX))
        / request_count,
        direct_share=F.count_if(is_direct(F.col("referrer"))) / request_count,
    )


def segment(features: DataFrame, k: int = 6, num_runs: int = 4) -> DataFrame:
    """Add a ``segment`` id in ``[0, k)`` using k-means on features scaled to unit variance.

    k-means can converge to a poor local optimum, so the lowest-cost of ``num_runs`` fits is used.
    """
    features = materialize(features)
    feature_array = F.array(*FEATURES)
    distinct_points = [
        row[0] for row in features.select(feature_array).distinct().take(k + 1)
    ]
    if len(distinct_points) <= k:
        # One segment per distinct point is optimal, and Spark's k-means fails on so few points.
        cases = (
            F.when(feature_array == F.lit(point), n)
            for n, point in enumerate(sorted(distinct_points))
        )
        return features.withColumn("segment", F.coalesce(*cases, F.lit(0)))

    stddevs = features.selectExpr(
        *(f"if(min({name}) < max({name}), stddev_pop({name}), 0)" for name in FEATURES)
    ).first()
    scaled = F.array(
        *(F.col(name) / stddev for name, stddev in zip(FEATURES, stddevs) if stddev)
    )
    points = features.withColumn("features", array_to_vector(scaled))
    estimators = (
        KMeans(k=k, seed=seed, tol=0.01, predictionCol="segment")
        for seed in range(num_runs)
    )
    models = run_concurrently(
        points.sparkSession,
        (partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def cluster_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster client IP addresses into six behavioural segments."""
    return segment(build_address_features(datasets.access_lines(spark, data_dir)))
