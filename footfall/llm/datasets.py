"""Readers for the corpus tables, each a ``<name>.parquet`` file or folder in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.datasets import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read human labels for a subset of the documents: ``doc_id`` and ``quality`` (0 or 1)."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read floating-point embedding vectors: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read conversations, one row per message: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "conversations"))
