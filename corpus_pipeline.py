"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet on the
cluster's shared storage, so losing an executor never recomputes an earlier stage. Every stage
except the last preserves its input columns, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import datasets
from footfall.llm.packing import training_pieces
from footfall.llm.quality import QUALITY_THRESHOLD, corpus_quality_model, quality_score
from footfall.llm.secrets import (
    build_labelled_samples,
    redact,
    find_secret_spans,
    train_randomness_model,
)
from footfall.llm.simhash import drop_near_duplicates
from footfall.scratch import Snapshot


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the dataset's quality model, which also rejects null and empty text."""
    model = corpus_quality_model(spark, sf_dir)
    return docs.filter(quality_score("text", model) >= QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ``doc_id`` in each group.

    Null and empty texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. Null text stays null."""
    model = train_randomness_model(build_labelled_samples(docs))
    redacted_df = docs.withColumn(
        "text", redact("text", find_secret_spans("text", model))
    )
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents and return each chunk's sequence assignment. Null text counts as empty."""
    return training_pieces(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    docs = datasets.documents(spark, sf_dir)
    snapshot = None
    for _, stage in STAGES:
        previous_snapshot = snapshot
        snapshot = Snapshot(stage(spark, docs, sf_dir))
        docs = snapshot.rows
        if previous_snapshot:
            previous_snapshot.discard()
    return docs
