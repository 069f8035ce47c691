"""Match server errors to the same client's successful retry, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.statuses import in_status_class
from footfall.functions.times import (
    HOUR,
    MINUTE,
    period_number,
    seconds_between,
    add_seconds,
    to_utc_date,
)
from footfall.operators.decode import decode_requests
from footfall.operators.lookup import lookup_join
from footfall.operators.sieve import BitmapFilter
from footfall.schemas import BIGINT, BOOLEAN, DATE, STRING, TIMESTAMP, columns
from footfall.scratch import Snapshot, materialize, scratch_path
from footfall.sources.streams import read_access_line_stream
from footfall.sources.tables import StoredTable, collect_partition_values
from footfall.streaming.runner import run_available_now, build_foreach_batch_writer
from footfall.streaming.state import read_state_for_batch

FAILURES_SCHEMA = columns(
    line_id=BIGINT,
    ip_address=STRING,
    path=STRING,
    failed_at=TIMESTAMP,
    recovered_at=TIMESTAMP,
    day=DATE,
)
OUTCOMES_SCHEMA = columns(
    line_id=BIGINT,
    ip_address=STRING,
    user_agent=STRING,
    path=STRING,
    instant=TIMESTAMP,
    failed=BOOLEAN,
    hour=BIGINT,
    day=DATE,
)

_REQUEST_KEYS = ("ip_address", "user_agent", "path")


def match_retries(outcomes: DataFrame, max_retry_delay: int) -> DataFrame:
    """Return failures with ``recovered_at``, the first success 1 to ``max_retry_delay`` s later.

    Time is bucketed into slots of that length. For each request key, distinct failure timestamps
    are sorted together with the successes from the same or the next slot. This avoids join fan-out
    and bounds each window partition by the number of seconds in three slots.
    """
    bucketed_df = outcomes.withColumn("slot", period_number("instant", max_retry_delay))
    slot_keys = [*_REQUEST_KEYS, "slot"]
    failures = Snapshot(
        bucketed_df.filter("failed").select(*slot_keys, "instant", "failed").distinct()
    )
    successes = bucketed_df.filter("NOT failed").selectExpr(
        *_REQUEST_KEYS, "explode(array(slot - 1, slot)) AS slot", "instant", "failed"
    )
    events = failures.rows.union(
        lookup_join(successes, failures, slot_keys, "semi").distinct()
    )

    # Sort newest first, with failures first on ties: a success in the same second is not a retry.
    descending_window = Window.partitionBy(*slot_keys).orderBy(
        F.desc("instant"), F.desc("failed")
    )
    next_success = F.expr("min(if(failed, NULL, instant))").over(descending_window)
    recoveries = events.withColumn("recovered_at", next_success).filter(
        F.col("failed")
        & (seconds_between("instant", "recovered_at") <= max_retry_delay)
    )
    join_keys = [*_REQUEST_KEYS, "instant"]
    matched_df = lookup_join(
        outcomes.filter("failed"), recoveries.drop("slot", "failed"), join_keys, "left"
    )
    return matched_df.withColumnRenamed("instant", "failed_at").drop("failed")


class ErrorRetries:
    """Records each server error and its recovery time in the ``failures`` table under ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, max_retry_delay: int = 5 * MINUTE
    ):
        self.patience = max_retry_delay
        self.failures = StoredTable(spark, f"{path}/failures", FAILURES_SCHEMA, "day")
        self._outcomes = StoredTable(spark, f"{path}/outcomes", OUTCOMES_SCHEMA, "day")

    def feed(self, lines: DataFrame) -> DataStreamWriter:
        """Build a writer that updates the table from a stream of access log lines."""
        requests = decode_requests(
            lines, "line_id", *_REQUEST_KEYS, "instant", "status"
        )
        outcomes = requests.filter(in_status_class(2, 3, 5)).withColumn(
            "failed", in_status_class(5)
        )
        # Replicate a success to each hour whose failures it could match, so hours are independent.
        lookback_start = add_seconds("instant", -self.patience)
        earliest = F.when(F.col("failed"), F.col("instant")).otherwise(lookback_start)
        hours = F.sequence(
            period_number(earliest, HOUR), period_number("instant", HOUR)
        )
        hourly_outcomes = outcomes.withColumn("hour", F.explode(hours))
        day = to_utc_date(F.timestamp_seconds(F.col("hour") * HOUR))
        return build_foreach_batch_writer(
            hourly_outcomes.withColumn("day", day).drop("status"), self._store
        )

    def _store(self, batch_df: DataFrame, load_id: str) -> None:
        """Recompute matches only for the (address, path, hour) keys affected by the batch."""
        incoming_df = materialize(batch_df)
        self._outcomes.append(incoming_df, load_id)
        key_filter = BitmapFilter(incoming_df, "ip_address", "path", "hour")
        outcomes = key_filter.touched(read_state_for_batch(self._outcomes, incoming_df))
        matched_df = materialize(match_retries(outcomes, self.patience))

        self.failures.finish_pending()
        days = collect_partition_values(matched_df, F.col("day"))
        existing_df = self.failures.read(days).withColumn(
            "hour", period_number("failed_at", HOUR)
        )
        self.failures.rewrite(
            matched_df, days, load_id, unchanged=key_filter.untouched(existing_df)
        )


def stream_error_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed server error with any successful client retry within five minutes."""
    retries = ErrorRetries(spark, scratch_path(spark, "retries"))
    run_available_now(
        retries.feed(read_access_line_stream(spark, data_dir)),
        scratch_path(spark, "checkpoint"),
    )
    return retries.failures.read().drop("day")
