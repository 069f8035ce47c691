"""Measure shuffle and input metrics from Spark event logs."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path


def capture_spark_events(
    spark, action: Callable[[], object], log_dir: Path
) -> list[dict]:
    """Return the Spark events emitted while ``action`` runs, logging them to a new ``log_dir``."""
    log_dir.mkdir()
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    return list(map(json.loads, (log_dir / "events").read_bytes().splitlines()))


def count_shuffled_rows(spark, action: Callable[[], object], log_dir: Path) -> int:
    events = capture_spark_events(spark, action, log_dir)
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


def count_input_rows(spark, action: Callable[[], object], log_dir: Path) -> int:
    events = capture_spark_events(spark, action, log_dir)
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)
