"""Row-level parsing of raw access log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.decode import decode_lines, to_log_rows, decode_requests
from footfall.sources import datasets

# Fields that servers log as '-' when the value is missing.
_OPTIONAL_COLUMNS = ("identity", "user_name", "referrer", "user_agent")
_TYPED_COLUMNS = (
    "line_id",
    "ip_address",
    "identity",
    "user_name",
    "instant",
    "offset_seconds",
    "http_verb",
    "path",
    "protocol",
    "status",
    "bytes",
    "referrer",
    "user_agent",
)
_RAW_COLUMNS = (
    "ip_address",
    "identity",
    "user_name",
    "time",
    "request_line",
    "status",
    "size",
    "referrer",
    "user_agent",
)


def parse_typed_requests(lines: DataFrame) -> DataFrame:
    """Parse all request fields into typed columns, replacing '-' placeholders with null."""
    nullif_exprs = {name: F.expr(f"nullif({name}, '-')") for name in _OPTIONAL_COLUMNS}
    return decode_requests(lines, *_TYPED_COLUMNS).withColumns(nullif_exprs)


def extract_raw_fields(lines: DataFrame) -> DataFrame:
    """Extract the nine raw fields from lines in the log format; invalid times get date 'other'."""
    fields = decode_lines(lines, "line_id", *_RAW_COLUMNS, "has_layout", "day", "date")
    return fields.filter("has_layout").select(
        "line_id", *_RAW_COLUMNS, F.expr("if(day IS NULL, 'other', date) AS date")
    )


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run cleaning on the delivered lines and return the rows it would write."""
    return to_log_rows(datasets.access_lines(spark, data_dir))


def parse_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every request into typed columns, including the fields that the log table drops."""
    return parse_typed_requests(datasets.access_lines(spark, data_dir))


def line_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw value of each field, for debugging rejected or misparsed lines."""
    return extract_raw_fields(datasets.access_lines(spark, data_dir))
