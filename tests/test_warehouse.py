"""Tests for the star schema: one fact row per request and stable surrogate keys."""

from __future__ import annotations

import pytest

from footfall.definitions import with_common_views
from footfall.plans.warehouse import DIMENSIONS, Warehouse, load_star_schema
from footfall.sources.journal import Journal
from tests.compare import assert_equals_sql
from tests.samples import make_access_lines_df, line, collect_sorted_rows
from tests.stops import stopping_at


def test_facts_and_dimensions_reconstruct_all_requests(
    spark, awkward_dir, as_on_a_cluster
):
    requests_df = load_star_schema(spark, awkward_dir)
    expected_sql = """SELECT line_id, date, instant, http_verb, status, bytes, ip_address, page,
                       user_agent, device FROM requests"""
    surrogate_keys = [columns[0] for columns in DIMENSIONS.values()]
    assert_equals_sql(
        requests_df.drop(*surrogate_keys), with_common_views(expected_sql), awkward_dir
    )
    for surrogate_key, natural_key, *_ in DIMENSIONS.values():
        ids, values = zip(
            *collect_sorted_rows(
                requests_df.select(surrogate_key, natural_key).distinct()
            )
        )
        assert len(set(ids)) == len(set(values)) == len(ids)


@pytest.mark.parametrize("point", [("begin", 2), ("end", 4)])
def test_retried_load_is_idempotent_and_preserves_surrogate_keys(
    spark, tmp_path, point
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(make_access_lines_df(spark, [line(address="m")]), "first")
    second_batch_df = make_access_lines_df(
        spark, [line(address=address, agent="") for address in "amzz"]
    )
    with stopping_at(Journal, *point):
        warehouse.load(second_batch_df, "second")
    assert warehouse.requests().count() == warehouse.facts.read().count()
    for _ in range(2):
        warehouse.load(second_batch_df, "second")
    addresses = collect_sorted_rows(
        warehouse.requests().select("address_id", "ip_address")
    )
    assert addresses == [(1, "m"), (1, "m"), (2, "a"), (3, "z"), (3, "z")]
    assert [table.read().count() for table in warehouse.dimensions.values()] == [
        3,
        1,
        2,
    ]
