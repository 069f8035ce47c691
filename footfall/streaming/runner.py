"""Helpers for building and running Structured Streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.plans.steps import step


def build_foreach_batch_writer(
    df: DataFrame, write_batch: Callable[[DataFrame, str], object]
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch(batch_df, load_id)`` for each micro-batch.

    Spark replays the last batch after a restart. ``load_id`` is stable across replays and unique
    across batches and queries, so tables use it as an idempotency key.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with step(f"batch {batch_id} of stream {query_id}"):
            write_batch(batch_df, f"{query_id}-{batch_id}")

    return df.writeStream.foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all data available since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_path
    ).awaitTermination()


def start_stream(
    writer: DataStreamWriter, checkpoint_path: str, every: str = "5 minutes"
) -> StreamingQuery:
    """Start the query in the background, using ``every`` as the trigger interval."""
    return writer.trigger(processingTime=every).start(
        checkpointLocation=checkpoint_path
    )
