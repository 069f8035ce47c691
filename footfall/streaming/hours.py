"""Hourly request counts per device, with late-arriving lines routed to a separate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.times import (
    HOUR,
    period_number,
    period_start,
    add_seconds,
    to_utc_date,
)
from footfall.operators.decode import decode_requests
from footfall.operators.grouping import summarize
from footfall.operators.sieve import BitmapFilter
from footfall.schemas import (
    ACCESS_LINES_SCHEMA,
    BIGINT,
    DATE,
    STRING,
    TIMESTAMP,
    columns,
)
from footfall.scratch import materialize, scratch_path
from footfall.sources.streams import read_access_line_stream
from footfall.sources.tables import StoredTable, collect_partition_values
from footfall.streaming.runner import run_available_now, build_foreach_batch_writer
from footfall.streaming.state import read_state_for_batch

HOURLY_COUNTS_SCHEMA = columns(
    hour_start=TIMESTAMP,
    device=STRING,
    on_time=BIGINT,
    addresses=BIGINT,
    late=BIGINT,
    day=DATE,
)
ADDRESS_HOURS_SCHEMA = columns(hour=BIGINT, device=STRING, ip_address=STRING, day=DATE)
LATE_LINES_SCHEMA = columns(
    line_id=BIGINT, server=STRING, received_at=TIMESTAMP, value=STRING, day=DATE
)


class HourlyCountTables:
    """Maintains the ``counts`` and ``late_lines`` tables under ``path``.

    An hourly window closes ``grace`` seconds after it ends. Lateness is based on each line's
    arrival time rather than a watermark, so batch boundaries and replays don't affect the result.
    """

    def __init__(self, spark: SparkSession, path: str, grace: int = 2 * HOUR):
        self.grace = grace
        self.counts = StoredTable(
            spark, f"{path}/counts", HOURLY_COUNTS_SCHEMA, "day", small_partitions=True
        )
        self.late_lines = StoredTable(
            spark, f"{path}/late_lines", LATE_LINES_SCHEMA, "day"
        )
        self._addresses = StoredTable(
            spark, f"{path}/address_hours", ADDRESS_HOURS_SCHEMA, "day"
        )

    def feed(self, lines: DataFrame) -> DataStreamWriter:
        """Build a writer that updates both tables from a stream of access log lines."""
        hour_start = period_start("instant", HOUR)
        requests = decode_requests(
            lines, *ACCESS_LINES_SCHEMA.names, "ip_address", "device", "instant"
        )
        flagged_df = requests.withColumns(
            {
                "hour": period_number("instant", HOUR),
                "hour_start": hour_start,
                "day": to_utc_date("instant"),
                "is_late": F.col("received_at")
                >= add_seconds(hour_start, HOUR + self.grace),
            }
        )
        # Only late lines are stored in full, so null out the raw columns of on-time lines.
        late_only_columns = {
            name: F.expr(f"if(is_late, {name}, NULL)")
            for name in ACCESS_LINES_SCHEMA.names
        }
        return build_foreach_batch_writer(
            flagged_df.withColumns(late_only_columns).drop("instant"), self._store
        )

    def _store(self, batch_df: DataFrame, load_id: str) -> None:
        """Merge a batch into the counts, checking only on-time lines against stored addresses."""
        self.counts.finish_pending()
        self._addresses.finish_pending()
        requests = materialize(batch_df)
        self.late_lines.append(requests.filter("is_late"), load_id)

        group_keys = ["day", "hour_start", "device"]
        visitor_keys = ["hour", "device", "ip_address"]
        on_time_df = requests.filter("NOT is_late").select(
            "day", "hour_start", *visitor_keys
        )
        seen_visitors = BitmapFilter(on_time_df, *visitor_keys).touched(
            read_state_for_batch(self._addresses, on_time_df)
        )
        new_visitors = materialize(
            on_time_df.distinct().join(seen_visitors, visitor_keys, "anti")
        )
        days = collect_partition_values(requests, F.col("day"))
        partial_counts = (
            self.counts.read(days)
            .select(*group_keys, "on_time", "late", "addresses")
            .union(
                requests.selectExpr(
                    *group_keys, "if(NOT is_late, 1, 0)", "if(is_late, 1, 0)", "0"
                )
            )
            .union(new_visitors.selectExpr(*group_keys, "0", "0", "1"))
        )
        aggregations = {
            name: f"sum({name})" for name in ("on_time", "late", "addresses")
        }
        # Write the counts first: once the addresses are stored, a replay finds no new visitors.
        self.counts.rewrite(
            summarize(partial_counts, group_keys, **aggregations), days, load_id
        )
        self._addresses.append(new_visitors, load_id)


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late requests per hour and device, with a two-hour grace period."""
    tables = HourlyCountTables(spark, scratch_path(spark, "hours"))
    run_available_now(
        tables.feed(read_access_line_stream(spark, data_dir)),
        scratch_path(spark, "checkpoint"),
    )
    return tables.counts.read().drop("day")
