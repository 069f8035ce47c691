"""End-to-end pipeline from raw log files to the metric tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from footfall.plans.clean import clean_logs
from footfall.plans.metrics import MetricTables, build_metrics


def run_pipeline(
    spark: SparkSession,
    raw_path: str,
    logs_path: str,
    metrics_path: str,
    *,
    table_format: str = "parquet",
) -> MetricTables:
    """Clean the log files, then build the metrics from the stored log table.

    A failed step stops the pipeline. Both steps fully overwrite their output and share only the
    log table, so after a failure it is safe to rerun the pipeline or just ``build_metrics``.
    """
    clean_logs(spark, raw_path, logs_path, table_format=table_format)
    return build_metrics(spark, logs_path, metrics_path, table_format=table_format)
