"""Simulate executor loss by dropping shuffle output while a stage is reading it."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Event, Thread

from pyspark.sql import DataFrame, SparkSession

from tests.costs import capture_spark_events
from tests.samples import collect_sorted_rows, settings

# Several times the session's core count, so some tasks in a stage finish before others start.
NUM_TASKS = 16


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, job: Callable[[], DataFrame], work_dir: Path
) -> None:
    """Assert that the job's output is unchanged when shuffle loss forces stage retries."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        expected, actual = collect_sorted_rows(job()), []
        with _simulate_shuffle_loss(spark):
            events = capture_spark_events(
                spark,
                lambda: actual.extend(collect_sorted_rows(job())),
                work_dir / "log",
            )
    end_reasons = {
        event["Task End Reason"]["Reason"]
        for event in events
        if "Task End Reason" in event
    }
    assert "FetchFailed" in end_reasons
    assert actual == expected


@contextmanager
def _simulate_shuffle_loss(spark: SparkSession) -> Iterator[None]:
    """Drop all map outputs once per stage of ``NUM_TASKS`` or more tasks, after one completes."""
    spark_env = spark.sparkContext._jsc.sc().env()
    output_tracker = spark_env.mapOutputTracker()
    host = spark_env.blockManager().blockManagerId().host()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    injected_stages = set()

    def drop_map_outputs() -> None:
        while not stop_event.wait(0.002):
            for stage in map(
                status_tracker.getStageInfo,
                set(status_tracker.getActiveStageIds()) - injected_stages,
            ):
                if stage and stage.numTasks >= NUM_TASKS and stage.numCompletedTasks:
                    injected_stages.add(stage.stageId)
                    output_tracker.removeOutputsOnHost(host)

    injector_thread = Thread(target=drop_map_outputs)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
