"""Alerts for one-hour sliding windows with a high server error rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.statuses import in_status_class
from footfall.functions.times import to_utc_date
from footfall.operators.decode import decode_requests
from footfall.operators.grouping import summarize
from footfall.schemas import BIGINT, DATE, DOUBLE, TIMESTAMP, columns
from footfall.scratch import materialize, scratch_path
from footfall.sources.streams import read_access_line_stream
from footfall.sources.tables import StoredTable, collect_partition_values
from footfall.streaming.runner import run_available_now, build_foreach_batch_writer

ALERTS_SCHEMA = columns(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    requests=BIGINT,
    errors=BIGINT,
    error_rate=DOUBLE,
    day=DATE,
)


def alert_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of active alerts, partitioned by the UTC date of the window start."""
    return StoredTable(spark, path, ALERTS_SCHEMA, "day", small_partitions=True)


def build_error_alerts_writer(
    lines_df: DataFrame, table: StoredTable, min_errors: int = 3, min_rate: float = 0.1
) -> DataStreamWriter:
    """Build a writer that upserts and deletes alerts for one-hour windows sliding every 15 minutes.

    Counts are kept in Spark's state store, which grows by only 96 rows per day. Each micro-batch
    emits the windows it updated, and their alerts are re-evaluated.
    """
    windows_df = summarize(
        decode_requests(lines_df, "instant", "status"),
        [F.window("instant", "1 hour", "15 minutes")],
        requests="count(*)",
        errors=F.count_if(in_status_class(5)),
    ).selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "requests",
        "errors",
        "errors / requests AS error_rate",
    )
    should_alert = (F.col("errors") >= min_errors) & (F.col("error_rate") >= min_rate)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        updated_df = materialize(
            batch_df.withColumn("day", to_utc_date("window_start"))
        )
        days = collect_partition_values(updated_df, F.col("day"))
        table.finish_pending()
        unchanged_df = table.read(days).join(updated_df, "window_start", "anti")
        table.rewrite(
            unchanged_df.unionByName(updated_df.filter(should_alert)), days, load_id
        )

    return build_foreach_batch_writer(windows_df, write_batch).outputMode("update")


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour sliding windows with at least three 5xx errors and a rate of 10% or more."""
    table = alert_table(spark, scratch_path(spark, "alerts"))
    writer = build_error_alerts_writer(read_access_line_stream(spark, data_dir), table)
    run_available_now(writer, scratch_path(spark, "checkpoint"))
    return table.read().drop("day")
