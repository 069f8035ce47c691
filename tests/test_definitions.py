"""Test that every query with a SQL definition returns exactly the same rows as that SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

from footfall.definitions import list_definition_names, load_definition
from footfall.queries import discover_queries
from tests.compare import assert_equals_sql, assert_tables_equal, run_sql
from tests.samples import settings

QUERIES = discover_queries()

NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


@pytest.mark.parametrize("name", list_definition_names())
def test_matches_sql_on_realistic_traffic(spark, sample_dir, name):
    assert_equals_sql(
        QUERIES[name](spark, sample_dir), load_definition(name), sample_dir
    )


@pytest.mark.parametrize("name", list_definition_names())
def test_matches_sql_on_edge_cases_with_non_default_settings(
    spark, awkward_dir, as_on_a_cluster, name
):
    expected = run_sql(load_definition(name), awkward_dir)
    assert (
        expected.num_rows
    ), "the awkward rows should give every query something to find"
    with settings(spark, NON_DEFAULT_SETTINGS):
        assert_tables_equal(QUERIES[name](spark, awkward_dir).toArrow(), expected)


def test_every_query_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []
    assert all(query.__doc__ for query in QUERIES.values())
