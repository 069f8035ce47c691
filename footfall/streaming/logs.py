"""Streaming ingestion of access log lines into the log table and the metric tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.times import HOUR, period_number
from footfall.operators.decode import to_log_rows, decode_requests
from footfall.operators.sieve import BitmapFilter
from footfall.plans.loading import refresh_metrics
from footfall.plans.metrics import ENTITIES, MetricTables
from footfall.schemas import BIGINT, BINARY, LOG_TABLE_SCHEMA, STRING, columns
from footfall.scratch import materialize, scratch_path
from footfall.sources.streams import read_access_line_stream
from footfall.sources.tables import StoredTable, log_table
from footfall.streaming.runner import run_available_now, build_foreach_batch_writer
from footfall.streaming.state import read_state_for_batch

UNIQUE_REQUESTS_SCHEMA = columns(
    line_id=BIGINT,
    **dict.fromkeys(LOG_TABLE_SCHEMA.names, STRING),
    digest=BINARY,
    hour=BIGINT,
)


def build_log_table_writer(lines: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Build a writer that appends each incoming request to the log table exactly once.

    Unlike Spark's file sink, this writes a plain table that still supports compaction and deletes.
    """
    return build_foreach_batch_writer(to_log_rows(lines), table.append)


def build_metric_tables_writer(
    lines: DataFrame, tables: MetricTables
) -> DataStreamWriter:
    """Build a writer that updates the four top-five tables, re-ranking only the affected days."""
    requests = decode_requests(lines, "date", *ENTITIES)
    return build_foreach_batch_writer(
        requests, lambda batch_df, load_id: refresh_metrics(tables, batch_df, load_id)
    )


def unique_request_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a log table that also stores each line's ID, hour and text digest."""
    return StoredTable(spark, path, UNIQUE_REQUESTS_SCHEMA, "date")


def build_unique_requests_writer(
    lines: DataFrame, table: StoredTable
) -> DataStreamWriter:
    """Build a writer that appends requests, deduplicated by line ID and text across all history.

    Identical text implies an identical event time, so only a line's own hour needs to be checked.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        table.finish_pending()
        incoming_df = materialize(batch_df.distinct())
        existing_df = BitmapFilter(incoming_df, "line_id", "digest").touched(
            read_state_for_batch(table, incoming_df)
        )
        table.append(
            incoming_df.join(existing_df, ["line_id", "digest"], "anti"), load_id
        )

    hashed_lines = lines.withColumn(
        "digest", F.expr("unhex(left(sha2(value, 256), 32))")
    )
    requests = decode_requests(
        hashed_lines, "line_id", *LOG_TABLE_SCHEMA.names, "digest", "instant"
    )
    return build_foreach_batch_writer(
        requests.withColumn("hour", period_number("instant", HOUR)), process_batch
    )


def stream_clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the access log stream and return the resulting log table."""
    table = log_table(spark, scratch_path(spark, "user_logs"))
    writer = build_log_table_writer(read_access_line_stream(spark, data_dir), table)
    run_available_now(writer, scratch_path(spark, "checkpoint"))
    return table.read()


def stream_metric_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the access log stream and return the union of the four metric tables."""
    tables = MetricTables(spark, scratch_path(spark, "metrics"))
    writer = build_metric_tables_writer(
        read_access_line_stream(spark, data_dir), tables
    )
    run_available_now(writer, scratch_path(spark, "checkpoint"))
    return tables.stacked()


def stream_dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed requests, excluding duplicates redelivered by the log shipper."""
    table = unique_request_table(spark, scratch_path(spark, "unique_requests"))
    writer = build_unique_requests_writer(
        read_access_line_stream(spark, data_dir), table
    )
    run_available_now(writer, scratch_path(spark, "checkpoint"))
    return table.read().drop("digest", "hour")
