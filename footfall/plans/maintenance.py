"""File compaction and data retention for the log table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import parse_day
from footfall.operators.grouping import count_by, summarize
from footfall.plans.clean import create_scratch_log_table
from footfall.plans.steps import step
from footfall.schemas import BIGINT, INT, STRING, columns
from footfall.scratch import materialize, scratch_path
from footfall.sources.tables import (
    StoredTable,
    empty_dataframe,
    collect_partition_values,
)

ROWS_PER_FILE = 1_000_000

SUMMARY_KEYS = ("date", "device", "status")
SUMMARY_SCHEMA = columns(
    date=STRING, device=STRING, status=STRING, requests=BIGINT, run=INT
)


def compact(table: StoredTable, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite each partition into the fewest files of at most ``rows_per_file`` rows.

    Already compacted partitions are skipped. Returns row and file counts per partition. The report
    is lazy, so it only scans the compacted table when evaluated.
    """
    partition_col = table.partition_by
    table.finish_pending()
    stats_before = materialize(
        summarize(
            table.files(),
            [partition_col],
            files_before="count(*)",
            files_needed=f"ceil(sum(row_count) / {rows_per_file:d})",
            largest="max(row_count)",
        )
    )
    with step(f"compacting {table.path}"):
        to_compact = stats_before.filter(
            f"files_before > files_needed OR largest > {rows_per_file:d}"
        )
        table.repack(
            collect_partition_values(to_compact, F.col(partition_col)), rows_per_file
        )

    row_frequencies = count_by(table.read(), *table.schema.names)
    row_counts = summarize(
        row_frequencies,
        [partition_col],
        row_count="sum(value)",
        distinct_rows="count(*)",
    )
    stats_after = summarize(table.files(), [partition_col], files_after="count(*)")
    return row_counts.join(
        stats_before.select(partition_col, "files_before"), partition_col
    ).join(stats_after, partition_col)


def summary_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of request counts for expired days, partitioned by ``expire_days`` run."""
    return StoredTable(spark, path, SUMMARY_SCHEMA, "run")


def expire_days(logs: StoredTable, summary: StoredTable, cutoff: date) -> None:
    """Aggregate the days before ``cutoff`` into the summary, then drop them from the log table.

    If a run fails between the two steps, the retry reuses its run number and overwrites its counts.
    Late-arriving rows for an expired day are added to that day's counts by the next run.
    """
    with step(f"expiring the days before {cutoff} of {logs.path}"):
        logs.finish_pending()
        summary.finish_pending()
        expired_dates = [
            value
            for value in logs.partitions()
            if (parse_day(value) or cutoff) < cutoff
        ]
        if not expired_dates:
            return
        run_number = max(map(int, summary.partitions()), default=1)
        if logs.has_applied(f"expiry-{run_number}") or summary.has_applied(
            f"expiry-{run_number}"
        ):
            run_number += 1
        counts = summarize(logs.read(expired_dates), SUMMARY_KEYS, requests="count(*)")
        summary.replace_partitions(counts.withColumn("run", F.lit(run_number)))
        logs.drop_partitions(expired_dates, f"expiry-{run_number}")
        # Record the run in the summary too: overwriting the log table clears its commit history.
        summary.append(
            empty_dataframe(summary.spark, SUMMARY_SCHEMA), f"expiry-{run_number}"
        )


def request_history(logs: StoredTable, summary: StoredTable) -> DataFrame:
    """Count requests per date, device and status in both tables; ``tier`` identifies the source."""
    detail_counts = summarize(
        logs.read(), SUMMARY_KEYS, requests="count(*)", tier="'detail'"
    )
    expired_counts = summarize(
        summary.read(), SUMMARY_KEYS, requests="sum(requests)", tier="'summary'"
    )
    return detail_counts.union(expired_counts)


def expire_old_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request history after rolling up log partitions before 2024 into counts."""
    logs = create_scratch_log_table(spark, data_dir)
    summary = summary_table(spark, scratch_path(spark, "summary"))
    expire_days(logs, summary, date(2024, 1, 1))
    return request_history(logs, summary)
