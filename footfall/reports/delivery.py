"""Data quality reports: duplicate, late and missing deliveries, and log table validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.agents import DEVICES
from footfall.functions.times import (
    HOUR,
    MINUTE,
    period_start,
    parse_iso_date,
    seconds_between,
    to_utc_date,
)
from footfall.operators.decode import decode_lines
from footfall.operators.grouping import count_by, summarize
from footfall.operators.lookup import lookup_join
from footfall.operators.ordering import running_totals
from footfall.schemas import LOG_TABLE_SCHEMA
from footfall.scratch import materialize
from footfall.sources import datasets


def deduplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Keep the earliest delivery per ``line_id``, with the delivery count and last arrival time."""
    deduplicated = summarize(
        lines,
        ["line_id"],
        first="min_by(struct(server, received_at, value), received_at)",
        deliveries="count(*)",
        last_received_at="max(received_at)",
    )
    return deduplicated.select("line_id", "first.*", "deliveries", "last_received_at")


def reconcile_deliveries(lines: DataFrame, late_threshold: int = HOUR) -> DataFrame:
    """Count valid, rejected and late lines per server and UTC arrival day, with the max delay."""
    decoded = decode_lines(lines, "server", "received_at", "has_layout", "instant")
    return summarize(
        decoded.withColumn("delay", seconds_between("instant", "received_at")),
        ["server", to_utc_date("received_at").alias("arrival_day")],
        delivered="count(*)",
        no_match="count_if(NOT has_layout)",
        bad_time="count_if(has_layout AND delay IS NULL)",
        requests="count(delay)",
        late=f"count_if(delay > {late_threshold:d})",
        max_delay_seconds="max(delay)",
    )


def detect_server_gaps(lines: DataFrame, gap_threshold: int = 30 * MINUTE) -> DataFrame:
    """Find per-server gaps over ``gap_threshold`` seconds and count other servers' lines in each.

    The server sends nothing during its own gap, so the count is the difference between the global
    running line counts at the two boundaries. Lines are counted in buckets of up to a minute,
    except in buckets that contain a boundary, where exact timestamps are used.
    """
    arrivals = lines.filter("server IS NOT NULL").select("server", "received_at")
    bucket_seconds = min(MINUTE, gap_threshold)
    arrivals = arrivals.withColumn(
        "period", period_start("received_at", bucket_seconds)
    )
    active_buckets = summarize(
        arrivals,
        ["server", "period"],
        silent_until="min(received_at)",
        last="max(received_at)",
    )
    gap_micros_expr = "unix_micros(silent_until) - unix_micros(silent_from)"
    gaps = active_buckets.selectExpr(
        "server",
        "lag(last) OVER (PARTITION BY server ORDER BY period) AS silent_from",
        "silent_until",
    ).filter(f"{gap_micros_expr} > {gap_threshold * 1_000_000:d}")

    # Gap boundaries are exclusive: ``side`` sorts lines with the same timestamp outside the gap.
    boundaries = materialize(gaps).selectExpr(
        "*", "stack(2, silent_from, 1, silent_until, -1) AS (at, side)", "0L AS value"
    )
    boundary_buckets = boundaries.select(
        period_start("at", bucket_seconds).alias("period")
    ).distinct()
    flagged = lookup_join(
        arrivals, boundary_buckets.withColumn("cut", F.lit(True)), ["period"], "left"
    )
    counts = count_by(flagged, F.expr("if(cut, received_at, period) AS at"))
    events = boundaries.unionByName(
        counts.withColumn("side", F.lit(0)), allowMissingColumns=True
    )
    return summarize(
        running_totals(events, ["value"], [], ["at", "side"]).filter("side != 0"),
        gaps.columns,
        seconds=f"({gap_micros_expr}) div 1000000",
        rows_elsewhere="max(value_so_far) - min(value_so_far)",
    )


def audit_data_quality(logs: DataFrame) -> DataFrame:
    """Count the rows that violate each invariant of cleaned logs, per raw ``date`` string."""
    checks = {
        "with_null": F.expr(
            " OR ".join(f"{name} IS NULL" for name in LOG_TABLE_SCHEMA.names)
        ),
        "bad_address": ~F.col("ip_address").rlike(r"(?U)\A\S++\z"),
        "bad_device": ~F.col("device").isin(*DEVICES),
        "bad_status": ~F.col("status").rlike(r"\A[0-9]{3}\z"),
    }
    return summarize(
        logs.withColumns(checks),
        ["date"],
        valid_date=parse_iso_date().isNotNull(),
        row_count="count(*)",
        **{check: f"count_if({check})" for check in checks},
        clean_rows=f"count_if(NOT ({' OR '.join(checks)}))",
    )


def dedupe_redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate delivered lines so that log shipper retries don't inflate counts."""
    return deduplicate_deliveries(datasets.access_lines(spark, data_dir))


def reconcile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered line counts per server and arrival day."""
    return reconcile_deliveries(datasets.access_lines(spark, data_dir))


def server_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's delivery gaps of over 30 minutes, to help explain missing data."""
    return detect_server_gaps(datasets.access_lines(spark, data_dir))


def audit_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each date in the log table. Run this before computing metrics from it."""
    return audit_data_quality(datasets.user_logs(spark, data_dir))
