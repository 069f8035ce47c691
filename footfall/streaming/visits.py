"""Incremental sessionization: new and late-arriving lines extend and merge stored visits."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.statuses import is_error
from footfall.functions.times import add_seconds, to_utc_date
from footfall.operators.decode import decode_requests
from footfall.operators.sieve import BitmapFilter
from footfall.operators.visits import (
    CLIENT_KEYS,
    VISIT_TIMEOUT,
    merge_visits,
    aggregate_visit_slots,
)
from footfall.schemas import BIGINT, DATE, STRING, TIMESTAMP, columns
from footfall.scratch import materialize, scratch_path
from footfall.sources.streams import read_access_line_stream
from footfall.sources.tables import StoredTable, collect_partition_values
from footfall.streaming.runner import run_available_now, build_foreach_batch_writer

VISITS_SCHEMA = columns(
    ip_address=STRING,
    user_agent=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    requests=BIGINT,
    errors=BIGINT,
    first_day=DATE,
    last_day=DATE,
)


def visit_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the visit table, partitioned by UTC end date so open visits are in the latest days."""
    return StoredTable(spark, path, VISITS_SCHEMA, "last_day")


def build_visits_writer(
    lines: DataFrame, table: StoredTable, max_gap: int = VISIT_TIMEOUT
) -> DataStreamWriter:
    """Build a writer that merges each batch into the stored visits for the same clients and days.

    Affected partitions are rewritten to remove superseded visits; the rest are copied unchanged.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        table.finish_pending()
        new_spans = materialize(
            aggregate_visit_slots(
                batch_df, max_gap, requests="count(*)", errors=F.count_if(is_error())
            )
        )
        days = _find_affected_days(table, new_spans, max_gap)
        existing_df = table.read(days)
        client_filter = BitmapFilter(new_spans, *CLIENT_KEYS)
        spans = (
            client_filter.touched(existing_df)
            .select(*new_spans.columns)
            .union(new_spans)
        )
        merged_df = merge_visits(
            spans, max_gap, requests="sum(requests)", errors="sum(errors)"
        )
        day_columns = {
            "first_day": to_utc_date("started_at"),
            "last_day": to_utc_date("ended_at"),
        }
        table.rewrite(
            merged_df.withColumns(day_columns),
            days,
            load_id,
            unchanged=client_filter.untouched(existing_df),
        )

    return build_foreach_batch_writer(
        decode_requests(lines, *CLIENT_KEYS, "instant", "status"), process_batch
    )


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the access log stream and return all visits, including those still open."""
    table = visit_table(spark, scratch_path(spark, "visits"))
    writer = build_visits_writer(read_access_line_stream(spark, data_dir), table)
    run_available_now(writer, scratch_path(spark, "checkpoint"))
    return table.read().drop("first_day", "last_day")


def _find_affected_days(
    table: StoredTable, new_spans: DataFrame, max_gap: int
) -> list[str]:
    """Return days within ``max_gap`` of new activity, plus the end days of visits spanning them."""
    earliest = add_seconds("started_at", -max_gap)
    latest = add_seconds("ended_at", max_gap)
    date_range = F.sequence(to_utc_date(earliest), to_utc_date(latest))
    nearby_days = collect_partition_values(
        new_spans.select(F.explode(date_range).alias("day")), F.col("day")
    )
    stored_days = table.partitions()
    # A visit ending between nearby days spans one only if it began on or before the earlier day.
    # Filtering per range enables data skipping, so a very late line doesn't scan all history.
    spanning_dfs = []
    for day, next_day in pairwise([*nearby_days, None]):
        days_between = [
            end
            for end in stored_days
            if day < end and (next_day is None or end < next_day)
        ]
        if days_between:
            spanning_dfs.append(
                table.read(days_between).filter(
                    F.col("first_day") <= F.lit(day).cast(DATE)
                )
            )
    if not spanning_dfs:
        return nearby_days
    return nearby_days + collect_partition_values(
        reduce(DataFrame.union, spanning_dfs), F.col("last_day")
    )
