"""Test the cache simulation, which carries state across Arrow batches within a task."""

from __future__ import annotations

import pytest

from footfall.definitions import load_definition
from footfall.reports.caching import cache_savings, compute_cache_savings
from tests.compare import assert_equals_sql
from tests.samples import at, make_access_lines_df, line, collect_sorted_rows, settings


def test_ttl_is_not_extended_by_hits_or_cut_off_at_midnight(spark):
    midnight = 43_200
    size_by_offset = {-5: 1, 0: 10, 4: 100, 5: 1000}
    lines_df = make_access_lines_df(
        spark,
        [line(at(midnight + offset), size=n) for offset, n in size_by_offset.items()],
    )
    assert collect_sorted_rows(compute_cache_savings(lines_df, [10])) == [
        (10, at(0).date(), 1, 1, 0, 0),
        (10, at(midnight).date(), 3, 1110, 2, 110),
    ]


def test_small_arrow_batches_do_not_change_results(spark, awkward_dir):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual_df = cache_savings(spark, awkward_dir)
        assert_equals_sql(actual_df, load_definition("cache_savings"), awkward_dir)


def test_ttl_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        compute_cache_savings(make_access_lines_df(spark, []), [0])
