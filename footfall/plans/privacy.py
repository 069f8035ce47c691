"""Client data erasure, anonymized exports and sampling for the log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.addresses import ipv4_subnet
from footfall.functions.times import parse_iso_date
from footfall.functions.urls import without_query
from footfall.operators.grouping import summarize
from footfall.operators.lookup import lookup_join
from footfall.plans.clean import create_scratch_log_table
from footfall.plans.loading import restate_metrics
from footfall.plans.metrics import ENTITIES, MetricTables, build_metrics
from footfall.plans.steps import step
from footfall.schemas import STRING, columns
from footfall.scratch import Snapshot, scratch_path
from footfall.sources import datasets
from footfall.sources.tables import StoredTable, log_table, collect_partition_values

EXPORT_SCHEMA = columns(
    subnet=STRING,
    http_verb=STRING,
    page=STRING,
    date=STRING,
    device=STRING,
    status=STRING,
)


def erase(
    table: StoredTable, erasure_requests: DataFrame, metrics: MetricTables | None = None
) -> None:
    """Delete log rows matching an erasure request (``ip_address``, ``first_day``, ``last_day``).

    A null bound is open-ended, and only a fully unbounded request matches a malformed date. Only
    affected partitions are rewritten, which also deletes their old files. ``metrics`` are restated
    first: once the rows are deleted from the log, a retry could no longer find the affected dates.
    """
    with step(f"erasing addresses from {table.path}"):
        table.finish_pending()
        keys_to_erase = Snapshot(
            _find_address_dates_to_erase(table.read(), erasure_requests)
        )
        dates = collect_partition_values(keys_to_erase.rows, F.col("date"))

        def exclude_erased_rows(logs: DataFrame) -> DataFrame:
            return lookup_join(logs, keys_to_erase, ["ip_address", "date"], "anti")

        if metrics:
            restate_metrics(
                metrics,
                exclude_erased_rows(table.read().select("date", *ENTITIES)),
                dates,
            )
        table.rewrite(exclude_erased_rows(table.read(dates)), dates)


def export_anonymized(logs: DataFrame, path: str) -> StoredTable:
    """Export logs with IPv4 addresses masked to /24, omitting other addresses and query strings.

    The output is gzipped JSON Lines, which unlike CSV distinguishes nulls from empty strings.
    """
    with step(f"exporting to {path}"):
        masked_columns = {
            "subnet": ipv4_subnet(F.col("ip_address")),
            "page": without_query("path"),
        }
        export = StoredTable(
            logs.sparkSession,
            path,
            EXPORT_SCHEMA,
            "date",
            "json",
            write_options={"compression": "gzip"},
        )
        export.replace(logs.withColumns(masked_columns))
    return export


def write_address_sample(logs: DataFrame, path: str, fraction: float) -> StoredTable:
    """Sample a ``fraction`` of the IP addresses and write all their rows to a separate log table.

    Sampling depends only on a hash of the address, so it is deterministic across runs and dates.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction lies from 0 to 1, not at {fraction}")
    with step(f"sampling addresses into {path}"):
        normalized_hash = F.shiftrightunsigned(F.xxhash64("ip_address"), 11) / 2**53
        sample = log_table(logs.sparkSession, path)
        sample.replace(
            logs.filter(F.col("ip_address").isNotNull() & (normalized_hash < fraction))
        )
    return sample


def erase_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log table after applying all erasure requests."""
    table = create_scratch_log_table(spark, data_dir)
    erase(table, datasets.erasure_requests(spark, data_dir))
    return table.read()


def metrics_after_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the metric tables after restating them without the erased rows."""
    logs = create_scratch_log_table(spark, data_dir)
    tables = build_metrics(spark, logs.path, scratch_path(spark, "metrics"))
    erase(logs, datasets.erasure_requests(spark, data_dir), tables)
    return tables.stacked()


def anonymized_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log table without full IP addresses or query strings, then read it back."""
    logs = datasets.user_logs(spark, data_dir)
    return export_anonymized(logs, scratch_path(spark, "export")).read()


def sample_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of IPs, then count requests and active days per IP."""
    logs = datasets.user_logs(spark, data_dir)
    sample = write_address_sample(logs, scratch_path(spark, "sample"), 0.1).read()
    return summarize(
        sample, ["ip_address"], requests="count(*)", days="count(DISTINCT date)"
    )


def _find_address_dates_to_erase(
    logs: DataFrame, erasure_requests: DataFrame
) -> DataFrame:
    """Return the (``ip_address``, ``date``) pairs in ``logs`` that match an erasure request."""
    # Only the longest range per address and start date matters. This caps each address's array
    # at one entry per calendar day, however many erasure requests it has.
    longest_ranges = summarize(
        erasure_requests,
        ["ip_address", "first_day"],
        last_day="if(bool_or(last_day IS NULL), NULL, max(last_day))",
    )
    ranges_by_ip = summarize(
        longest_ranges,
        ["ip_address"],
        ranges="collect_list(struct(first_day, last_day))",
    )
    candidates = (
        logs.select("ip_address", "date")
        .distinct()
        .join(ranges_by_ip, "ip_address", "semi")
    )
    in_range = """exists(ranges, demand -> (demand.first_day IS NULL OR demand.first_day <= day)
                                     AND (demand.last_day IS NULL OR demand.last_day >= day))"""
    candidates_with_ranges = candidates.join(ranges_by_ip, "ip_address").withColumn(
        "day", parse_iso_date()
    )
    return candidates_with_ranges.filter(in_range).select("ip_address", "date")
