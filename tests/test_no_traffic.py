"""Tests that every query handles the empty tables of a site with no traffic yet."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from footfall.queries import discover_queries

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def empty_dir(awkward_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(awkward_dir).iterdir():
        pq.write_table(
            pq.read_schema(table_path).empty_table(), data_dir / table_path.name
        )
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    expected_count = 56 if name == "forecast_device_traffic" else 0
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_count
