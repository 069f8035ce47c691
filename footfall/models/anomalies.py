"""Unsupervised anomaly detection on the daily behaviour of IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.models.behaviour import build_behaviour_features
from footfall.operators.grouping import count_by, summarize
from footfall.operators.lookup import lookup_join
from footfall.scratch import materialize
from footfall.sources import datasets

LEVELS_PER_UNIT = 20


def score_anomalies(features: DataFrame) -> DataFrame:
    """Score each row from ``build_behaviour_features`` by how unusually high its features are.

    The baseline is one histogram per feature. ``score`` sums the features' upper-tail surprisal in
    bits, where 10 bits is about one in a thousand. ``reason`` is the top contributing feature and
    ``reason_score`` its contribution. The method is non-parametric, so the magnitude of outliers
    does not widen the normal range.
    """
    features = materialize(features)
    keys = [name for name in features.columns if name != "traits"]
    unpivoted = features.select(*keys, "traits.*").unpivot(keys, None, "trait", "level")
    binned = unpivoted.selectExpr(
        *keys, "trait", f"ceil(level * {LEVELS_PER_UNIT}) AS level"
    )
    surprisal = count_by(binned, "trait", "level").selectExpr(
        "trait",
        "level",
        """log2(sum(value) OVER (PARTITION BY trait)
                / sum(value) OVER (PARTITION BY trait ORDER BY level DESC)) AS bits""",
    )
    return summarize(
        lookup_join(binned, surprisal, ["trait", "level"]),
        keys,
        score="round(sum(bits), 6)",
        reason="max(struct(bits, trait)).trait",
        reason_score="round(max(bits), 6)",
    )


def unusual_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per IP address and day to surface unknown abuse patterns."""
    return score_anomalies(
        build_behaviour_features(
            datasets.access_lines(spark, data_dir), ["ip_address", "day"]
        )
    )
