"""Expose stored tables to SQL clients as temporary views and catalog tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.times import parse_iso_date
from footfall.operators.rolling import with_valid_day
from footfall.plans import metrics
from footfall.plans.clean import create_scratch_log_table
from footfall.plans.metrics import Metric, MetricTables
from footfall.plans.steps import step
from footfall.scratch import materialize, scratch_path
from footfall.sources import datasets
from footfall.sources.tables import StoredTable
from footfall.storage import Storage

LOG_VIEW = "user_logs"

TRAFFIC_BY_VERB_AND_STATUS = """
    SELECT date, http_verb, status, count(*) AS requests, count(DISTINCT ip_address) AS addresses
    FROM user_logs
    WHERE date >= :first_date AND date <= :last_date
    GROUP BY date, http_verb, status
"""


def query_log_table(
    table: StoredTable, sql: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL against the log table, exposed as ``user_logs``. Date filters prune partitions.

    ``:name`` markers are bound to ``parameters`` and are never interpolated into the query text.
    """
    table.read().createOrReplaceTempView(LOG_VIEW)
    return table.spark.sql(sql, dict(parameters or {}))


def publish_metrics(logs: DataFrame, tables: MetricTables, database: str) -> None:
    """Write the four metric tables and register each as ``<database>.<metric name>``.

    The tables are external and are registered only after the data is written. Republishing replaces
    the data and schema under the same names, and a failed write leaves existing tables queryable.
    """
    metrics.write_metrics(logs, tables)
    spark = tables.spark
    with step(f"registering the metric tables in {database}"):
        location = Storage(spark, tables.path).qualified(tables.path)
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [database, location],
        )
        for metric in metrics.METRICS:
            _register_table(tables.table(metric), f"{database}.{metric.name}")


def compare_daily_and_weekly_ranks(spark: SparkSession, database: str) -> DataFrame:
    """Return each day's top entities with their weekly rank, null outside the weekly top five."""

    def join_ranks(kind: str, daily_metric: Metric, weekly_metric: Metric) -> DataFrame:
        daily_df = with_valid_day(
            spark.table(f"{database}.{daily_metric.name}")
        ).selectExpr(
            "day",
            f"{daily_metric.entity} AS entity",
            "value AS daily_value",
            "rank AS daily_rank",
        )
        weekly_df = spark.table(f"{database}.{weekly_metric.name}")
        same_day = daily_df.day == weekly_df[weekly_metric.period]
        same_entity = daily_df.entity.eqNullSafe(weekly_df[weekly_metric.entity])
        return daily_df.join(weekly_df, [same_day, same_entity], "left").selectExpr(
            f"'{kind}' AS kind",
            *daily_df.columns,
            "value AS weekly_value",
            "rank AS weekly_rank",
        )

    ip_ranks = join_ranks("ip", metrics.IPS_DAILY, metrics.IPS_WEEKLY)
    return ip_ranks.union(
        join_ranks("device", metrics.DEVICES_DAILY, metrics.DEVICES_WEEKLY)
    )


def sql_over_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and distinct IPs per date, verb and status over two weeks, using SQL."""
    date_range = {"first_date": "2024-01-08", "last_date": "2024-01-21"}
    return query_log_table(
        create_scratch_log_table(spark, data_dir),
        TRAFFIC_BY_VERB_AND_STATUS,
        date_range,
    )


def catalog_metric_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily and weekly ranks by querying the metric tables through the catalog.

    The tables are in scratch storage, so they use a temporary database that is dropped afterwards.
    """
    database = f"footfall_{uuid.uuid4().hex}"
    logs = datasets.user_logs(spark, data_dir).filter(parse_iso_date().isNotNull())
    try:
        publish_metrics(
            logs, MetricTables(spark, scratch_path(spark, "metrics")), database
        )
        return materialize(compare_daily_and_weekly_ranks(spark, database))
    finally:
        spark.sql("DROP DATABASE IF EXISTS IDENTIFIER(?) CASCADE", [database])


def _register_table(table: StoredTable, name: str) -> None:
    """Register an external table, only syncing partitions if its schema and location are unchanged.

    Otherwise, create a staging table, recover its partitions and swap it in.
    """
    spark = table.spark
    location = Storage(table.spark, table.path).qualified(table.path)
    description = f"{table.schema.toDDL()} at {location}"
    if spark.catalog.tableExists(name):
        existing_table = spark.catalog.getTable(name)
        if existing_table.tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; replacing it would delete its data"
            )
        if existing_table.description == description:
            spark.sql("REPAIR TABLE IDENTIFIER(?) SYNC PARTITIONS", [name])
            return
    staging_name = f"{name}_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE IDENTIFIER(?) ({table.schema.toDDL()}) USING {table.file_format} "
        f"PARTITIONED BY (`{table.partition_by}`) COMMENT ? LOCATION ?",
        [staging_name, description, location],
    )
    spark.catalog.recoverPartitions(staging_name)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [name])
    spark.sql("ALTER TABLE IDENTIFIER(?) RENAME TO IDENTIFIER(?)", [staging_name, name])
