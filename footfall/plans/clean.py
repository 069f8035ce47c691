"""Parse raw log lines and write the valid requests to the log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.decode import to_log_rows, decode_requests
from footfall.plans.steps import step
from footfall.schemas import BIGINT, DATE, INT, STRING, columns
from footfall.scratch import scratch_path
from footfall.sources import datasets
from footfall.sources.tables import StoredTable, log_table
from footfall.sources.text import read_log_folder

TYPED_LOG_SCHEMA = columns(
    ip_address=STRING,
    http_verb=STRING,
    path=STRING,
    date=DATE,
    status=INT,
    bytes=BIGINT,
)


def clean_logs(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    table_format: str = "parquet",
) -> StoredTable:
    """Overwrite the log table at ``output_path`` with the requests in a folder of log files."""
    with step(f"cleaning {input_path} into {output_path}"):
        table = log_table(spark, output_path, table_format)
        table.replace(to_log_rows(read_log_folder(spark, input_path)))
    return table


def write_typed_logs(lines: DataFrame, path: str) -> StoredTable:
    """Overwrite any table at ``path`` with one that has typed date, status and bytes columns."""
    with step(f"writing the typed log table {path}"):
        requests = decode_requests(
            lines, "ip_address", "http_verb", "path", "day", "status", "bytes"
        )
        typed_columns = {"date": F.col("day"), "status": F.col("status").try_cast(INT)}
        table = StoredTable(lines.sparkSession, path, TYPED_LOG_SCHEMA, "date")
        table.replace(requests.withColumns(typed_columns))
    return table


def create_scratch_log_table(spark: SparkSession, data_dir: str) -> StoredTable:
    """Create a date-partitioned scratch copy of the log table that jobs can safely modify."""
    table = log_table(spark, scratch_path(spark, "user_logs"))
    table.replace(datasets.user_logs(spark, data_dir))
    return table


def replace_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the log table with new partitions and a new schema, then read it back by path."""
    path = create_scratch_log_table(spark, data_dir).path
    write_typed_logs(datasets.access_lines(spark, data_dir), path)
    reloaded_df = spark.read.parquet(path)
    return reloaded_df.withColumn("date", F.col("date").cast(DATE)).select(
        *TYPED_LOG_SCHEMA.names
    )
