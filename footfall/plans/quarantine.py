"""Quarantine lines rejected during cleaning, classify their errors, and reload them when safe."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.faults import classify_parse_error, repair_line
from footfall.operators.decode import decode_lines, to_log_rows
from footfall.operators.grouping import summarize
from footfall.plans.steps import step
from footfall.schemas import ACCESS_LINES_SCHEMA, INT, STRING, columns
from footfall.scratch import scratch_path
from footfall.sources import datasets
from footfall.sources.tables import StoredTable, log_table

_DELIVERY_COLUMNS = {field.name: field.dataType for field in ACCESS_LINES_SCHEMA}
QUARANTINE_SCHEMA = columns(**_DELIVERY_COLUMNS, reason=STRING)
RECOVERY_LEDGER_SCHEMA = columns(**_DELIVERY_COLUMNS, reason=STRING, run=INT)


def quarantine_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the quarantine table at ``path``, partitioned by rejection reason."""
    return StoredTable(spark, path, QUARANTINE_SCHEMA, "reason")


def quarantine_lines(lines: DataFrame, path: str) -> StoredTable:
    """Overwrite the table at ``path`` with the raw lines that fail parsing, tagged with a reason.

    The reason is 'no_match' for a log format mismatch and 'bad_time' for an invalid timestamp.
    """
    with step(f"quarantining bad lines in {path}"):
        decoded = decode_lines(lines, *lines.columns, "has_layout", "day")
        reason = F.expr("if(has_layout, 'bad_time', 'no_match')")
        table = quarantine_table(lines.sparkSession, path)
        table.replace(decoded.filter("day IS NULL").withColumn("reason", reason))
    return table


def summarize_faults_by_server(rejected: DataFrame) -> DataFrame:
    """Return the line count, first and last arrival, and a sample line ID per server and fault."""
    return summarize(
        _with_fault(rejected),
        ["server", "fault"],
        lines="count(*)",
        first_received_at="min(received_at)",
        last_received_at="max(received_at)",
        example_line_id="min(line_id)",
    )


def recover_lines(quarantine: StoredTable, logs: StoredTable) -> list[str]:
    """Move repairable lines from the quarantine table to the log table.

    Each recovered delivery is first recorded in a ledger next to the quarantine table. This makes
    recovery idempotent: a delivery is loaded once even if it is quarantined again, and the next
    run completes an interrupted one. Returns the dates to which rows were appended.
    """
    ledger = StoredTable(
        logs.spark, f"{quarantine.path}_recovered", RECOVERY_LEDGER_SCHEMA, "run"
    )
    with step(f"recovering lines from {quarantine.path}"):
        for table in (quarantine, ledger, logs):
            table.finish_pending()
        unrecovered = quarantine.read().exceptAll(ledger.read().drop("run"))
        repairable = decode_lines(_repair_lines(unrecovered), "was", "day").filter(
            "day IS NOT NULL"
        )
        run_id = max(map(int, ledger.partitions()), default=0) + 1
        ledger.append(
            repairable.select("was.*", F.lit(run_id).alias("run")), uuid.uuid4().hex
        )

        dates: set[str] = set()
        for partition in ledger.partitions():
            load_id = f"{ledger.path.rpartition('/')[2]}-{partition}"
            if not logs.has_applied(load_id):
                dates.update(
                    logs.append(
                        to_log_rows(_repair_lines(ledger.read([partition]))), load_id
                    )
                )
        remaining = quarantine.read().exceptAll(ledger.read().drop("run"))
        quarantine.rewrite(remaining, quarantine.partitions())
    return sorted(dates)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable lines and return them with their rejection reason."""
    return _create_scratch_quarantine(spark, data_dir).read().drop("received_at")


def rejected_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by server and fault so that errors can be fixed upstream."""
    return summarize_faults_by_server(
        _create_scratch_quarantine(spark, data_dir).read()
    )


def recover_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows recovered from quarantined lines that only used a different format."""
    logs = log_table(spark, scratch_path(spark, "user_logs"))
    recover_lines(_create_scratch_quarantine(spark, data_dir), logs)
    return logs.read()


def _with_fault(rejected: DataFrame) -> DataFrame:
    decoded = decode_lines(rejected, *QUARANTINE_SCHEMA.names, "has_layout", "time")
    fault = classify_parse_error(*map(F.col, ("value", "has_layout", "time")))
    return decoded.select(*QUARANTINE_SCHEMA.names, fault.alias("fault"))


def _repair_lines(rejected: DataFrame) -> DataFrame:
    """Return each line's repaired ``value``, if any, with the original row in ``was``."""
    value = repair_line(F.col("value"), F.col("fault"))
    return (
        _with_fault(rejected)
        .select(F.struct(*QUARANTINE_SCHEMA.names), value)
        .toDF("was", "value")
    )


def _create_scratch_quarantine(spark: SparkSession, data_dir: str) -> StoredTable:
    lines = datasets.access_lines(spark, data_dir)
    return quarantine_lines(lines, scratch_path(spark, "quarantine"))
