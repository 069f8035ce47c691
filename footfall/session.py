"""SparkSession setup: a tuned session in local mode, or the submitted session on a cluster.

Every job takes its session as an argument and returns the same rows under any time zone or ANSI
setting, so on a cluster the ``spark-submit`` session is used unchanged.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.shuffle.partitions": "8",
    # Decoding is CPU-bound, so even small files are worth splitting across cores.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Split small shuffles too, because their tasks usually write many day partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Listing a few thousand day partitions on local disk is faster than starting a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Skip the .crc sidecar files; Parquet and gzip have built-in checksums.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # Recording the Python call site of each expression costs ten calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Batch jobs need JVM throughput rather than short GC pauses.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def create_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start Spark in local mode; ``settings`` extend or override ``LOCAL_SETTINGS``."""
    builder = SparkSession.builder.appName("footfall").master(f"local[{cores}]")
    return builder.config(map={**LOCAL_SETTINGS, **(settings or {})}).getOrCreate()


def get_or_create_session() -> SparkSession:
    """Return the active or ``spark-submit`` session, falling back to a local one."""
    if SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return create_local_session()
