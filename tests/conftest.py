"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from footfall.session import create_local_session
from tests.awkward import write_edge_case_tables
from tests.samples import NO_BROADCAST, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    session = create_local_session(
        4,
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            # Some tests monitor each stage's progress and remove its input mid-stage.
            "spark.ui.liveUpdate.period": "0",
            "spark.stage.maxConsecutiveAttempts": "100",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins and partition coalescing so small inputs run like large ones."""
    no_coalesce = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, NO_BROADCAST | no_coalesce):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to about 20,000 lines of realistic traffic and their related tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to small tables dominated by ties, boundaries, nulls and malformed values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)
