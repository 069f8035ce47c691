"""Compare Spark results with reference SQL by column names, types and rows, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.definitions import with_common_views


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return pa.table(connection.sql(query))


def fetch_sql_rows(query: str, data_dir: str | Path) -> list[tuple]:
    """Return the rows of a DuckDB query, which may use common views such as ``requests``."""
    table = run_sql(with_common_views(query), data_dir)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_equals_sql(result_df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that ``result_df`` matches the query's columns and rows, with doubles within 1e-12."""
    assert_tables_equal(result_df.toArrow(), run_sql(query, data_dir))


def assert_tables_equal(found: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same schema and rows."""
    found = _normalize_table(found)
    expected = _normalize_table(expected)
    assert found.schema.names == expected.schema.names
    assert found.schema.types == expected.schema.types
    if found.equals(expected):
        return
    for row, expected_row in zip(found.to_pylist(), expected.to_pylist()):
        assert all(
            map(_values_equal, row.values(), expected_row.values())
        ), f"{row} is not {expected_row}"
    assert found.num_rows == expected.num_rows


def _normalize_table(table: pa.Table) -> pa.Table:
    """Sort the rows, make every column nullable and cast timestamps to timezone-naive UTC."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    return table.cast(pa.schema(zip(table.schema.names, types))).sort_by(sort_keys)


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return found == wanted
