"""Working storage in the cluster's shared folder, ``spark.checkpoint.dir``.

Rows that a job uses more than once, or iterates on, are written there as Parquet. That cuts
their lineage, survives the loss of any executor, holds no memory and tells their true size.
Each application makes one folder of its own, which goes away when the application ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from footfall.storage import Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scoped_snapshots: ContextVar[list[Snapshot]] = ContextVar("scoped_snapshots")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, valid for the lifetime of the application."""
    root = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        storage = Storage(spark, root)
        folder = storage.qualified(f"{root}/footfall-{uuid.uuid4().hex}")
        storage.make_temporary_folder(folder)
        _application_folders[cache_key] = folder
    return f"{_application_folders[cache_key]}/{prefix}-{uuid.uuid4().hex[:12]}"


class Snapshot:
    """A DataFrame eagerly materialized in the shared folder; ``rows`` reads it back."""

    def __init__(self, df: DataFrame):
        self._spark = df.sparkSession
        self._path = scratch_path(self._spark, "rows")
        _scoped_snapshots.get([]).append(self)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the stored bytes are within ``spark.sql.autoBroadcastJoinThreshold``."""
        threshold = (
            self._spark._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
        return Storage(self._spark, self._path).size(self._path) <= threshold

    def discard(self) -> None:
        """Delete the snapshot's files early. ``rows`` must not be read afterwards."""
        Storage(self._spark, self._path).remove_working_copy(self._path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, so that every later use reads the stored result."""
    return Snapshot(df).rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Discard this scope's snapshots on exit, so they don't accumulate in a long-running job.

    Use it for work that ends in a write, not work returning a DataFrame that still depends on them.
    """
    snapshots: list[Snapshot] = []
    token = _scoped_snapshots.set(snapshots)
    try:
        yield
    finally:
        _scoped_snapshots.reset(token)
        for snapshot in snapshots:
            snapshot.discard()
