"""Structured Streaming file sources for log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from footfall.schemas import ACCESS_LINES_SCHEMA
from footfall.sources.datasets import table_path

# Caps the micro-batch size, which limits how much is reprocessed after a restart.
BATCH_BYTES = 256 << 30


def read_delivery_stream(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the collector's Parquet files from ``path``, a directory or a single file."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = _create_stream_reader(spark, batch_bytes).schema(ACCESS_LINES_SCHEMA)
    # Use a glob pattern because a literal path would have to be a directory.
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def read_text_stream(
    spark: SparkSession, directory: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream lines from plain-text and gzip log files as they arrive in ``directory``."""
    lines_df = _create_stream_reader(spark, batch_bytes).text(directory)
    return lines_df.selectExpr("make_valid_utf8(value) AS value")


def read_access_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ``access_lines`` table from the data directory."""
    return read_delivery_stream(spark, table_path(data_dir, "access_lines"))


def _create_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    # By default Spark skips new files that are over a week older than the newest it has seen.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
