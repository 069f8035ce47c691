"""Track when each IP address reaches its daily request quota."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.operators.decode import decode_requests
from footfall.operators.grouping import summarize
from footfall.operators.sieve import BitmapFilter
from footfall.schemas import BIGINT, DATE, STRING, TIMESTAMP, columns
from footfall.scratch import materialize, scratch_path
from footfall.sources.streams import read_access_line_stream
from footfall.sources.tables import StoredTable, collect_partition_values
from footfall.streaming.runner import run_available_now, build_foreach_batch_writer

QUOTA_REACHED_SCHEMA = columns(
    ip_address=STRING, day=DATE, reached_at=TIMESTAMP, requests=BIGINT
)
USAGE_SCHEMA = columns(ip_address=STRING, day=DATE, instant=TIMESTAMP, requests=BIGINT)

_QUOTA_KEYS = ("ip_address", "day")


class DailyQuota:
    """Records when addresses hit ``quota`` daily requests, in table ``reached`` under ``path``."""

    def __init__(self, spark: SparkSession, path: str, quota: int = 50):
        self.quota = quota
        self.reached = StoredTable(
            spark, f"{path}/reached", QUOTA_REACHED_SCHEMA, "day"
        )
        self._usage = StoredTable(spark, f"{path}/usage", USAGE_SCHEMA, "day")

    def feed(self, lines: DataFrame) -> DataStreamWriter:
        """Build the writer. It uses event time, so late data can move ``reached_at`` earlier."""
        return build_foreach_batch_writer(
            decode_requests(lines, *_QUOTA_KEYS, "instant"), self._store
        )

    def _store(self, batch_df: DataFrame, load_id: str) -> None:
        """Update the batch's keys. A key's stored deltas sum to its ``_up_to_quota`` result."""
        self.reached.finish_pending()
        self._usage.finish_pending()
        batch_usage = materialize(
            _aggregate_per_second(batch_df.withColumn("requests", F.lit(1)))
        )
        days = collect_partition_values(batch_usage, F.col("day"))
        key_filter = BitmapFilter(batch_usage, *_QUOTA_KEYS)
        previous_usage = materialize(
            _aggregate_per_second(key_filter.touched(self._usage.read(days)))
        )
        updated_usage = materialize(
            self._up_to_quota(previous_usage.union(batch_usage))
        )

        totals = summarize(
            updated_usage,
            _QUOTA_KEYS,
            reached_at="max(instant)",
            requests="sum(requests)",
        )
        reached_df = totals.filter(F.col("requests") >= self.quota)
        unchanged_df = key_filter.untouched(self.reached.read(days))
        # Write the usage last: once it is stored, a replayed batch would be double-counted.
        self.reached.rewrite(reached_df, days, load_id, unchanged=unchanged_df)
        retractions = previous_usage.withColumn("requests", -F.col("requests"))
        self._usage.append(
            _aggregate_per_second(updated_usage.union(retractions)), load_id
        )

    def _up_to_quota(self, usage: DataFrame) -> DataFrame:
        """Count requests per second, assigning any excess to the second the quota was reached.

        This preserves both the total and the time the quota is reached, even if more data arrives,
        and leaves at most ``quota`` rows per address and day. The window holds one row per second.
        """
        running_window = Window.partitionBy(*_QUOTA_KEYS).orderBy("instant")
        full_day_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        cumulative_usage = _aggregate_per_second(usage).withColumns(
            {
                "before": F.sum("requests").over(running_window) - F.col("requests"),
                "total": F.sum("requests").over(full_day_window),
            }
        )
        return cumulative_usage.filter(F.col("before") < self.quota).selectExpr(
            *_QUOTA_KEYS,
            "instant",
            f"if(before + requests < {self.quota:d}, requests, total - before) AS requests",
        )


def _aggregate_per_second(usage: DataFrame) -> DataFrame:
    return summarize(usage, [*_QUOTA_KEYS, "instant"], requests="sum(requests)").filter(
        "requests != 0"
    )


def stream_daily_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that reached 50 requests in a day, with the timestamp of the 50th."""
    quota = DailyQuota(spark, scratch_path(spark, "quota"))
    run_available_now(
        quota.feed(read_access_line_stream(spark, data_dir)),
        scratch_path(spark, "checkpoint"),
    )
    return quota.reached.read()
