"""Command-line interface. Each command is a function whose parameters define its arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import catalog, loading, maintenance, privacy
from footfall.plans.archive import Archive
from footfall.plans.chain import run_pipeline
from footfall.plans.clean import clean_logs
from footfall.plans.inbox import Inbox
from footfall.plans.metrics import MetricTables, build_metrics
from footfall.plans.repair import repair_logs, rejected_rows_table
from footfall.plans.warehouse import Warehouse
from footfall.queries import discover_queries
from footfall.schemas import ACCESS_LINES_SCHEMA, ERASURE_REQUESTS_SCHEMA
from footfall.session import get_or_create_session
from footfall.sources.streams import read_text_stream
from footfall.sources.tables import StoredTable, existing_log_table, log_table
from footfall.sources.text import read_gzip_files, read_log_folder
from footfall.streaming import runner
from footfall.streaming.logs import build_log_table_writer

MAX_DISPLAY_ROWS = 50


def clean(
    spark: SparkSession, raw: str, logs: str, *, table_format: str = "parquet"
) -> None:
    """Overwrite the log table with the requests parsed from a directory of log files."""
    clean_logs(spark, raw, logs, table_format=table_format)


def metrics(
    spark: SparkSession, logs: str, output: str, *, table_format: str = "parquet"
) -> None:
    """Rebuild the four metric tables from the log table."""
    build_metrics(spark, logs, output, table_format=table_format)


def chain(
    spark: SparkSession,
    raw: str,
    logs: str,
    output: str,
    *,
    table_format: str = "parquet",
) -> None:
    """Clean the logs and, on success, build the metric tables."""
    run_pipeline(spark, raw, logs, output, table_format=table_format)


def append(
    spark: SparkSession, raw: str, logs: str, load: str, *, restate: str = ""
) -> None:
    """Append a directory of log files to the log table. Idempotent per load name."""
    table = log_table(spark, logs)
    _restate_metrics_if_requested(
        restate, table, loading.append_lines(table, read_log_folder(spark, raw), load)
    )


def backfill(
    spark: SparkSession,
    raw: str,
    logs: str,
    first: date,
    last: date,
    *,
    restate: str = "",
) -> None:
    """Rebuild a date range of the log table from a directory of log files."""
    table = existing_log_table(spark, logs)
    _restate_metrics_if_requested(
        restate,
        table,
        loading.backfill_days(table, read_log_folder(spark, raw), first, last),
    )


def follow(
    spark: SparkSession, raw: str, logs: str, checkpoint: str, *, every: str = ""
) -> None:
    """Stream new log files into the log table, once or at a trigger interval like '5 minutes'."""
    writer = build_log_table_writer(
        read_text_stream(spark, raw), log_table(spark, logs)
    )
    if every:
        runner.start_stream(writer, checkpoint, every).awaitTermination()
    else:
        runner.run_available_now(writer, checkpoint)


def ingest(spark: SparkSession, root: str, prefix: str, logs: str, books: str) -> None:
    """Ingest new gzip uploads under a prefix, storing the ledger and quarantine under 'books'."""
    Inbox(log_table(spark, logs), books, prefix).ingest_folder(root)


def compact(
    spark: SparkSession, logs: str, *, rows_per_file: int = maintenance.ROWS_PER_FILE
) -> None:
    """Compact the log table's fragmented date partitions into fewer files."""
    maintenance.compact(existing_log_table(spark, logs), rows_per_file)


def expire(spark: SparkSession, logs: str, summary: str, cutoff: date) -> None:
    """Aggregate dates before the cutoff into a summary table and delete their log rows."""
    summary_table = maintenance.summary_table(spark, summary)
    maintenance.expire_days(existing_log_table(spark, logs), summary_table, cutoff)


def erase(spark: SparkSession, logs: str, demands: str, *, restate: str = "") -> None:
    """Delete the log rows that match a Parquet table of erasure requests."""
    requests_df = spark.read.schema(ERASURE_REQUESTS_SCHEMA).parquet(demands)
    metric_tables = MetricTables(spark, restate) if restate else None
    privacy.erase(existing_log_table(spark, logs), requests_df, metric_tables)


def repair(spark: SparkSession, logs: str, aside: str, *, restate: str = "") -> None:
    """Repair rows written by legacy loaders; move unrecoverable ones to a rejected-rows table."""
    table = existing_log_table(spark, logs)
    _restate_metrics_if_requested(
        restate, table, repair_logs(table, rejected_rows_table(spark, aside))
    )


def fold(spark: SparkSession, output: str) -> None:
    """Compact the daily counts that incremental loads wrote alongside the metric tables."""
    loading.compact_counts(MetricTables(spark, output))


def archive(spark: SparkSession, lines: str, output: str) -> None:
    """Overwrite an archive with the collector's Parquet lines, as gzip files with a manifest."""
    Archive(spark, output).replace(
        spark.read.schema(ACCESS_LINES_SCHEMA).parquet(lines)
    )


def verify(spark: SparkSession, archived: str) -> None:
    """Verify every file in an archive against its manifest."""
    Archive(spark, archived).verify()


def warehouse(spark: SparkSession, lines: str, output: str, load: str) -> None:
    """Load the collector's Parquet lines into a star schema. Idempotent per load name."""
    Warehouse(spark, output).load(
        spark.read.schema(ACCESS_LINES_SCHEMA).parquet(lines), load
    )


def export(spark: SparkSession, logs: str, output: str) -> None:
    """Export an anonymized copy of the log table, without full IP addresses or query strings."""
    privacy.export_anonymized(existing_log_table(spark, logs).read(), output)


def publish(spark: SparkSession, logs: str, output: str, database: str) -> None:
    """Build the metric tables and register them in a catalog database."""
    logs_df = existing_log_table(spark, logs).read()
    catalog.publish_metrics(logs_df, MetricTables(spark, output), database)


def unpack(spark: SparkSession, root: str, prefix: str, *, output: str = "") -> None:
    """Read the lines of all gzip files under a prefix."""
    _write_or_show(read_gzip_files(spark, root, prefix), output)


def sql(spark: SparkSession, logs: str, statement: str, *, output: str = "") -> None:
    """Run a SQL statement with the log table available as user_logs."""
    _write_or_show(
        catalog.query_log_table(existing_log_table(spark, logs), statement), output
    )


def query(spark: SparkSession, name: str, data_dir: str, *, output: str = "") -> None:
    """Run a predefined query on a directory of input tables."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"there is no query {name}; choose from {', '.join(queries)}")
    _write_or_show(queries[name](spark, data_dir), output)


COMMANDS = (
    clean,
    metrics,
    chain,
    append,
    backfill,
    follow,
    ingest,
    compact,
    expire,
    erase,
    repair,
    fold,
    archive,
    verify,
    warehouse,
    export,
    publish,
    unpack,
    sql,
    query,
)

_CONVERTERS = {"str": str, "int": int, "date": date.fromisoformat}
_OPTION_HELP = {
    "table_format": "parquet, or delta where that connector is installed",
    "restate": "also bring the metric tables under this path in line",
    "every": "keep running, and look for new files at this interval",
    "rows_per_file": "the most rows that a file may hold",
    "output": "write the whole result to this new Parquet folder instead of showing its start",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if the job fails and 2 for invalid arguments."""
    parser = argparse.ArgumentParser(
        prog="footfall", description="Access-log analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        help_kwargs = {"help": command.__doc__, "description": command.__doc__}
        _configure_command_parser(
            subparsers.add_parser(command.__name__, **help_kwargs), command
        )
    args = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    command = args.pop("command")
    try:
        command(get_or_create_session(), **args)
    except Exception as error:
        print(f"footfall {command.__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _configure_command_parser(
    parser: argparse.ArgumentParser, command: Callable[..., None]
) -> None:
    _session, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        name = parameter.name
        converter = _CONVERTERS[parameter.annotation]
        if parameter.kind is parameter.KEYWORD_ONLY:
            flag = f"--{name.replace('_', '-')}"
            help_text = _OPTION_HELP[name]
            parser.add_argument(
                flag, type=converter, default=parameter.default, help=help_text
            )
        else:
            parser.add_argument(name, type=converter)
    parser.set_defaults(command=command)


def _restate_metrics_if_requested(
    metrics_path: str, logs: StoredTable, dates: list[str]
) -> None:
    if metrics_path:
        loading.restate_metrics(
            MetricTables(logs.spark, metrics_path), logs.read(), dates
        )


def _write_or_show(df: DataFrame, output: str) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
