"""Test that table writes, row numbering and salted joins recover from repeated shuffle loss."""

from __future__ import annotations

import pytest

from footfall.operators.lookup import lookup_join
from footfall.plans.metrics import build_metric_tables
from footfall.reports.rankings import sorted_daily_ip_counts
from footfall.reports.visits import build_visits
from tests.losses import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize(
    "query", [build_metric_tables, sorted_daily_ip_counts, build_visits]
)
def test_job_output_is_unchanged_after_shuffle_loss(spark, sample_dir, tmp_path, query):
    assert_recovers_from_shuffle_loss(spark, lambda: query(spark, sample_dir), tmp_path)


def test_salted_join_does_not_drop_or_duplicate_rows(spark, as_on_a_cluster, tmp_path):
    skewed_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id % 7 AS payload"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS found")
    assert_recovers_from_shuffle_loss(
        spark, lambda: lookup_join(skewed_df, lookup_df, ["key"]), tmp_path
    )
