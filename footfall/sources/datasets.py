"""Readers for the input tables, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log lines received by the collector, including duplicate deliveries."""
    return _read(spark, data_dir, "access_lines", schemas.ACCESS_LINES_SCHEMA)


def log_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded log files and their binary content."""
    return _read(spark, data_dir, "log_objects", schemas.LOG_OBJECTS_SCHEMA)


def user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the existing log table. Only ``date`` is guaranteed non-null; it may be malformed."""
    return _read(spark, data_dir, "user_logs", schemas.LOG_TABLE_SCHEMA).select(
        *schemas.LOG_TABLE_SCHEMA.names
    )


def address_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual labels indicating whether an IP address is a bot."""
    return _read(spark, data_dir, "address_labels", schemas.ADDRESS_LABELS_SCHEMA)


def address_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ban periods for IP addresses."""
    return _read(spark, data_dir, "address_bans", schemas.ADDRESS_BANS_SCHEMA)


def erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests to delete an IP address's rows within a date range."""
    return _read(spark, data_dir, "erasure_requests", schemas.ERASURE_REQUESTS_SCHEMA)


def ip_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nested IPv4 blocks and the networks that operate them."""
    return _read(spark, data_dir, "ip_blocks", schemas.IP_BLOCKS_SCHEMA)


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
