"""Bot classification trained on manually labelled IP addresses."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.models.behaviour import build_behaviour_features
from footfall.operators.grouping import summarize
from footfall.scratch import materialize
from footfall.sources import datasets


def score_bots(lines: DataFrame, labels: DataFrame, test_start: datetime) -> DataFrame:
    """Return each IP address with its label, split and logistic regression ``bot_score``.

    Uses the latest non-null label per address. Labels from ``test_start`` onwards are held out.
    Unless the training set has both classes, no model is fitted and all scores are equal.
    """
    valid_labels = labels.filter("is_bot IS NOT NULL")
    latest_labels = summarize(
        valid_labels,
        ["ip_address"],
        verdict="max(struct(labelled_at, label_id, is_bot))",
    )
    split = (
        F.when(F.col("verdict").isNull(), "unlabelled")
        .when(F.col("verdict.labelled_at") < test_start, "train")
        .otherwise("test")
    )
    joined = build_behaviour_features(lines, ["ip_address"]).join(
        latest_labels, "ip_address", "left"
    )
    addresses = materialize(
        joined.select(
            "ip_address", "verdict.is_bot", split, F.expr("array(traits.*)")
        ).toDF("ip_address", "label", "split", "features")
    ).withColumn("features", array_to_vector("features"))

    training = addresses.filter("split = 'train'").selectExpr(
        "features", "double(label) AS label"
    )
    num_examples, num_bots = training.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < num_bots < num_examples:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
        bot_probability = vector_to_array("probability")[1]
        scored = model.transform(addresses).withColumn("bot_score", bot_probability)
    else:
        scored = addresses.withColumn(
            "bot_score", F.lit((num_bots + 1) / (num_examples + 3))
        )
    return scored.selectExpr(
        "ip_address", "label", "split", "bot_score", "bot_score >= 0.5 AS predicted"
    )


def classify_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bot score for every IP address, training on labels from before 8 March 2024."""
    lines = datasets.access_lines(spark, data_dir)
    labels = datasets.address_labels(spark, data_dir)
    return score_bots(lines, labels, datetime(2024, 3, 8, tzinfo=UTC))
