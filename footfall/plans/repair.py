"""Repair a log table written by legacy loaders: fix unambiguous errors and reject the rest."""

from __future__ import annotations

from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.agents import DEVICES
from footfall.functions.times import parse_iso_date
from footfall.plans.clean import create_scratch_log_table
from footfall.plans.steps import step
from footfall.schemas import INT, LOG_TABLE_SCHEMA, STRING, columns
from footfall.scratch import scratch_path
from footfall.sources import datasets
from footfall.sources.tables import (
    StoredTable,
    existing_log_table,
    empty_dataframe,
    collect_partition_values,
)

REJECTED_ROWS_SCHEMA = columns(
    **dict.fromkeys(LOG_TABLE_SCHEMA.names, STRING), fault=STRING, run=INT
)


def rejected_rows_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of unrepairable rows, with one partition per ``repair_logs`` run."""
    return StoredTable(spark, path, REJECTED_ROWS_SCHEMA, "run")


def repair_and_validate_rows(logs: DataFrame) -> DataFrame:
    """Normalize each row, keeping the original in ``was`` and any remaining error in ``fault``.

    Trims IP addresses, lowercases devices, and expands two-digit years to four digits.
    """
    repaired = logs.withColumns(
        {
            "was": F.struct(*LOG_TABLE_SCHEMA.names),
            "ip_address": F.regexp_replace(
                "ip_address", r"(?U)\A\s+|(?<!\s)\s++\z", ""
            ),
            "device": F.translate("device", ascii_uppercase, ascii_lowercase),
            "date": F.regexp_replace("date", r"\A[0-9]{2}-[0-9]{2}-[0-9]{2}\z", "20$0"),
        }
    )
    return repaired.withColumn(
        "fault",
        F.when(F.greatest(*map(F.isnull, LOG_TABLE_SCHEMA.names)), "missing")
        .when(parse_iso_date().isNull(), "date")
        .when(~F.col("ip_address").rlike(r"(?U)\A\S++\z"), "address")
        .when(~F.col("device").isin(*DEVICES), "device")
        .when(~F.col("status").rlike(r"(?U)\A\d{3}\z"), "status"),
    )


def repair_logs(logs: StoredTable, rejects: StoredTable) -> list[str]:
    """Repair the log table and move rows that are still invalid, unmodified, to ``rejects``.

    Returns the dates with inserted, deleted or updated rows; only those partitions are rewritten.
    A run interrupted between the two table writes is retried with the same run ID and overwrites
    its own partition in ``rejects``.
    """
    with step(f"repairing {logs.path}"):
        logs.check_columns()
        logs.finish_pending()
        rejects.finish_pending()
        is_valid = F.col("fault").isNull()
        affected = repair_and_validate_rows(logs.read()).filter(
            ~is_valid | (F.col("was") != F.struct(*LOG_TABLE_SCHEMA.names))
        )
        dates_df = affected.select(
            F.explode(F.array("was.date", F.when(is_valid, F.col("date"))))
        )
        dates = collect_partition_values(dates_df.dropna(), dates_df[0])
        if not dates:
            return dates
        tables = (logs, rejects)
        run_id = next(
            n for n in count(1) if not any(t.has_applied(f"repair-{n}") for t in tables)
        )
        validated = repair_and_validate_rows(logs.read(dates))
        invalid = validated.filter(~is_valid).select(
            "was.*", "fault", F.lit(run_id).alias("run")
        )
        rejects.replace_partitions(invalid, superseded=[str(run_id)])
        logs.rewrite(validated.filter(is_valid), dates, f"repair-{run_id}")
        # Record the run in the rejects table too: replacing the log table resets its history.
        rejects.append(
            empty_dataframe(rejects.spark, REJECTED_ROWS_SCHEMA), f"repair-{run_id}"
        )
    return dates


def repair_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired log table unioned with the rejected rows and their ``fault``."""
    existing_log_table(spark, datasets.table_path(data_dir, "user_logs"))
    logs = create_scratch_log_table(spark, data_dir)
    rejects = rejected_rows_table(spark, scratch_path(spark, "set_aside"))
    repair_logs(logs, rejects)
    return logs.read().unionByName(rejects.read().drop("run"), allowMissingColumns=True)
