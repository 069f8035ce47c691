"""Test job execution: physical plans and use of the shared scratch folder."""

from __future__ import annotations

from pathlib import Path
from threading import Barrier
from urllib.parse import urlsplit

import pytest

from footfall.concurrency import run_concurrently
from footfall.operators.decode import to_log_rows, decode_requests
from footfall.operators.grouping import count_by
from footfall.operators.lookup import lookup_join
from footfall.plans import metrics
from footfall.plans.catalog import sql_over_log_table
from footfall.reports.rankings import top_entities, top_referrers_weekly
from footfall.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from footfall.sources import datasets
from tests.samples import settings


@pytest.fixture
def plan_of(capsys):
    def get_executed_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_executed_plan


def list_input_files(df):
    return [Path(urlsplit(uri).path) for uri in df.inputFiles()]


def test_parsing_matches_regex_once_without_python_udf_or_shuffle(
    spark, awkward_dir, plan_of
):
    lines_df = datasets.access_lines(spark, awkward_dir)
    for df in (
        to_log_rows(lines_df),
        decode_requests(lines_df, "page", "status").filter("status = '404'"),
    ):
        plan = plan_of(df)
        assert plan.count("regexp_replace(") == plan.count("RLIKE(") == 1
        assert "ReadSchema: struct<value:string>" in plan
        assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "metric", [metrics.IPS_DAILY, metrics.IPS_WEEKLY], ids=["day", "week"]
)
def test_top_k_scans_two_columns_once_and_avoids_full_sort(
    spark, awkward_dir, plan_of, metric
):
    logs_df = datasets.user_logs(spark, awkward_dir)
    plan = plan_of(metric.ranked(count_by(logs_df, "date", metric.entity)))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<ip_address:string,date:string>" in plan
    assert "row_number(), 5, Partial" in plan
    assert "rangepartitioning" not in plan and "SinglePartition" not in plan


def test_rolling_path_and_referrer_rankings_scan_input_once(spark, sample_dir, plan_of):
    top_paths_df = top_entities(
        datasets.user_logs(spark, sample_dir), "path", k=3, span=30
    )
    for df in (top_paths_df, top_referrers_weekly(spark, sample_dir)):
        assert plan_of(df).count("FileScan") == 1


def test_sql_date_range_filter_prunes_partitions(spark, awkward_dir, plan_of):
    plan = plan_of(sql_over_log_table(spark, awkward_dir))
    assert "2024-01-08" in plan.partition("PartitionFilters: [")[2].partition("]")[0]


def test_lookup_table_is_broadcast_only_within_threshold(spark, plan_of):
    df = spark.range(10**5)
    small_df = spark.range(10, numPartitions=1)
    large_df = spark.range(10**4)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        assert "Broadcast" in plan_of(lookup_join(df, small_df, ["id"]))
        assert "Broadcast" not in plan_of(lookup_join(df, large_df, ["id"]))


def test_materialized_data_stays_in_shared_folder_until_scope_exits(spark):
    with scratch_scope():
        materialized_dfs = run_concurrently(
            spark, [lambda: materialize(spark.range(5))] * 2
        )
        files = [file for df in materialized_dfs for file in list_input_files(df)]
        assert files and all(file.exists() for file in files)
    assert all(
        file.is_relative_to(spark.conf.get(SHARED_FOLDER_SETTING)) for file in files
    )
    assert not any(file.exists() for file in files)


def test_cluster_requires_shared_folder_setting(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(spark)


def test_jobs_run_concurrently_and_errors_propagate(spark):
    barrier = Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, [barrier.wait, barrier.wait])) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
