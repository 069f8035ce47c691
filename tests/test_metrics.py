"""Tests for building the four metric tables from log files and publishing them to the catalog."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest

from footfall.operators.rolling import rolling_top_k
from footfall.plans import chain, metrics
from footfall.plans.catalog import (
    query_log_table,
    catalog_metric_tables,
    publish_metrics,
)
from footfall.plans.chain import run_pipeline
from footfall.plans.metrics import METRICS, MetricTables, build_metrics, write_metrics
from footfall.sources.tables import log_table
from tests.costs import count_input_rows
from tests.samples import (
    make_df,
    in_order,
    line,
    make_logs_df,
    log_row,
    collect_sorted_rows,
    write_files,
)
from tests.stops import INJECTED_FAILURE_MESSAGE, inject_task_failure, stopping_at


def march_date(day):
    return date(2024, 3, 1) + timedelta(day - 1)


@pytest.fixture
def tables(spark, tmp_path):
    return MetricTables(spark, str(tmp_path / "metrics"))


@pytest.fixture
def paths(tmp_path):
    raw_path = write_files(
        tmp_path / "raw", {"a.log": [line(), "junk", line(), line(agent="Mobile")]}
    )
    return raw_path, str(tmp_path / "logs"), str(tmp_path / "metrics")


def test_pipeline_writes_four_tables_partitioned_by_day(spark, paths, tmp_path):
    tables = run_pipeline(spark, *paths)
    schemas = {metric.name: tables.table(metric).read().schema for metric in METRICS}
    assert {name: schema.simpleString() for name, schema in schemas.items()} == {
        "top_ips_daily": "struct<date:string,ip_address:string,value:bigint,rank:int>",
        "top_ips_weekly": "struct<ip_address:string,timestamp:date,value:bigint,rank:int>",
        "top_devices_daily": "struct<date:string,device:string,value:bigint,rank:int>",
        "top_devices_weekly": "struct<device:string,timestamp:date,value:bigint,rank:int>",
    }
    assert collect_sorted_rows(tables.table(metrics.DEVICES_DAILY).read()) == [
        ("2024-03-07", "desktop", 2, 1),
        ("2024-03-07", "mobile", 1, 2),
    ]
    assert (tmp_path / "logs/date=2024-03-07").is_dir()
    assert (tmp_path / "metrics/top_ips_weekly/timestamp=2024-03-13").is_dir()


def test_interrupted_pipeline_recovers_via_metrics_step_or_rerun(spark, paths):
    with stopping_at(chain, "build_metrics"):
        run_pipeline(spark, *paths)
    metric_rows = collect_sorted_rows(build_metrics(spark, *paths[1:]).stacked())
    assert len(metric_rows) == 1 + 7 + 2 + 14
    assert collect_sorted_rows(run_pipeline(spark, *paths).stacked()) == metric_rows


def test_cleaning_failure_is_logged_and_aborts_pipeline(spark, paths, tmp_path, caplog):
    write_files(tmp_path / "raw", {"b.gz": b"not gzip"})
    with pytest.raises(Exception, match="b.gz"):
        run_pipeline(spark, *paths)
    assert "cleaning" in caplog.text and "failed" in caplog.text
    assert not (tmp_path / "metrics").exists()


def test_input_without_valid_requests_produces_empty_tables(spark, paths, tmp_path):
    run_pipeline(spark, *paths)
    malformed_path = write_files(tmp_path / "junk", {"a.log": ["junk"]})
    assert (
        collect_sorted_rows(run_pipeline(spark, malformed_path, *paths[1:]).stacked())
        == []
    )
    assert spark.read.parquet(paths[1]).count() == 0


def test_failed_build_preserves_existing_tables(spark, tables):
    write_metrics(make_logs_df(spark, [log_row()]), tables)
    rows_before = collect_sorted_rows(tables.stacked())
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        write_metrics(
            inject_task_failure(make_logs_df(spark, [log_row("2024-01-01")]), "device"),
            tables,
        )
    assert collect_sorted_rows(tables.stacked()) == rows_before


@pytest.mark.parametrize("fault", ["device", "date", "_delta_log"])
def test_invalid_log_table_fails_before_modifying_any_table(
    spark, tables, tmp_path, fault
):
    write_metrics(make_logs_df(spark, [log_row()]), tables)
    rows_before = collect_sorted_rows(tables.stacked())
    invalid_path = tmp_path / "unfit"
    logs_df = make_logs_df(spark, [log_row("2024-01-01")]).drop(fault)
    logs_df.write.partitionBy(*{"date"} - {fault}).parquet(str(invalid_path))
    if fault == "_delta_log":
        (invalid_path / fault).mkdir()
    with pytest.raises(ValueError, match=f"(columns|:) {fault}"):
        build_metrics(spark, str(invalid_path), tables.path)
    assert collect_sorted_rows(tables.stacked()) == rows_before


def test_build_scans_logs_once_and_rereads_only_rankings(spark, tables, tmp_path):
    rows = [
        log_row(f"2024-03-0{day}", f"client{n}") for day in (1, 2) for n in range(1000)
    ]
    logs_table = log_table(spark, str(tmp_path / "logs"))
    logs_table.replace(make_logs_df(spark, rows))
    rows_read = count_input_rows(
        spark,
        lambda: build_metrics(spark, logs_table.path, tables.path),
        tmp_path / "e",
    )
    assert len(rows) <= rows_read <= len(rows) + len(METRICS) * tables.stacked().count()


@pytest.mark.parametrize("keep_counts", [False, True])
def test_combined_ranking_separates_entity_types_nulls_and_invalid_dates(
    spark, tables, keep_counts
):
    rows = [log_row("2024-03-01", "mobile", device=None)] * 2
    rows += [log_row("2024-03-01", None, device="mobile")]
    rows += [log_row("2024-02-30", "", device=""), log_row("", "a", device="b")]
    write_metrics(make_logs_df(spark, rows), tables, keep_counts=keep_counts)
    rankings = {
        "ips": [("mobile", 2, 1), (None, 1, 2)],
        "devices": [(None, 2, 1), ("mobile", 1, 2)],
    }
    periods = [("daily", 1), *(("weekly", day) for day in range(1, 8))]
    valid_date_rows = [
        (f"top_{entity_type}_{period}", str(march_date(day)), *row)
        for entity_type, ranking in rankings.items()
        for period, day in periods
        for row in ranking
    ]
    invalid_date_rows = [
        ("top_ips_daily", "2024-02-30", "", 1, 1),
        ("top_ips_daily", "", "a", 1, 1),
        ("top_devices_daily", "2024-02-30", "", 1, 1),
        ("top_devices_daily", "", "b", 1, 1),
    ]
    assert collect_sorted_rows(tables.stacked()) == in_order(
        valid_date_rows + invalid_date_rows
    )


def test_high_traffic_addresses_do_not_displace_rare_devices(spark, tables):
    rows = [log_row(address=f"client{n}") for n in range(6)] * 3 + [
        log_row(device="tablet")
    ]
    write_metrics(make_logs_df(spark, rows), tables)
    weekly_df = (
        tables.table(metrics.DEVICES_WEEKLY).read().select("device", "value", "rank")
    )
    assert (
        collect_sorted_rows(weekly_df)
        == [("desktop", 18, 1)] * 7 + [("tablet", 1, 2)] * 7
    )


def test_weekly_window_spans_empty_days_and_extends_past_last_date(spark):
    logs_df = make_logs_df(
        spark, [log_row("2024-03-01"), log_row("2024-03-04"), log_row("24-03-02")]
    )
    weekly_df = metrics.IPS_WEEKLY.rows(metrics.daily_counts(logs_df)).select(
        "timestamp", "value"
    )
    values = [1, 1, 1, 2, 2, 2, 2, 1, 1, 1]
    assert collect_sorted_rows(weekly_df) == [
        (march_date(day), value) for day, value in enumerate(values, 1)
    ]


def test_ties_are_broken_by_byte_order_with_nulls_first(spark):
    addresses = [None, "10", "9", "B", "a", "b"]
    logs_df = make_logs_df(
        spark, [log_row(address=address) for address in reversed(addresses)]
    )
    top_df = metrics.IPS_DAILY.rows(metrics.daily_counts(logs_df)).select(
        "rank", "ip_address"
    )
    assert collect_sorted_rows(top_df) == list(enumerate(addresses[:5], 1))


@pytest.mark.parametrize(("k", "span"), [(1, 2), (3, 7), (5, 30)])
def test_rolling_top_k_matches_brute_force(spark, k, span):
    rng = Random(k)
    # Steady low-volume entities never lead a single day, but outrank the bursts over a window.
    daily_counts = [
        (march_date(day), f"steady{n}", n + 1) for day in range(1, 25) for n in range(4)
    ]
    for burst_id in range(200):
        daily_counts.append(
            (march_date(rng.randint(1, 70)), f"burst{burst_id}", rng.randint(1, 12))
        )
    window_totals = {}
    for day, entity, value in daily_counts:
        for offset in range(span):
            window_totals.setdefault(day + timedelta(offset), Counter())[
                entity
            ] += value
    expected = [
        (day, entity, counts[entity], rank)
        for day, counts in window_totals.items()
        for rank, entity in enumerate(
            sorted(sorted(counts), key=counts.get, reverse=True)[:k], 1
        )
    ]
    daily_df = make_df(spark, daily_counts, "day date, entity string, value bigint")
    assert collect_sorted_rows(rolling_top_k(daily_df, "entity", k, span)) == in_order(
        expected
    )


def test_rolling_top_k_ignores_null_days(spark):
    daily_counts = [(None, "a", 9), (march_date(1), None, 1)]
    daily_df = make_df(spark, daily_counts, "day date, entity string, value bigint")
    expected = [(march_date(1), None, 1, 1), (march_date(2), None, 1, 1)]
    assert collect_sorted_rows(rolling_top_k(daily_df, "entity", 5, 2)) == expected


def test_republishing_overwrites_catalog_tables(spark, tables):
    publish_metrics(make_logs_df(spark, [log_row("2024-03-01")]), tables, "published")
    publish_metrics(
        make_logs_df(spark, [log_row("2024-03-02", "::1")]), tables, "published"
    )
    names = {
        table.name
        for table in spark.catalog.listTables("published")
        if not table.isTemporary
    }
    assert names == {metric.name for metric in METRICS}
    daily_df = spark.sql(
        "SELECT date, ip_address, value, rank FROM published.top_ips_daily"
    )
    assert collect_sorted_rows(daily_df) == [("2024-03-02", "::1", 1, 1)]
    assert spark.sql("SHOW PARTITIONS published.top_ips_weekly").count() == 7


def test_parameter_binding_prevents_sql_injection(spark, tmp_path):
    table = log_table(spark, str(tmp_path / "logs"))
    table.replace(make_logs_df(spark, [log_row()]))
    query = "SELECT count(*) FROM user_logs WHERE date = :date"
    assert collect_sorted_rows(
        query_log_table(table, query, {"date": "2024-03-07"})
    ) == [(1,)]
    assert collect_sorted_rows(
        query_log_table(table, query, {"date": "' OR '' = '"})
    ) == [(0,)]


def test_catalog_query_drops_its_temporary_database(spark, awkward_dir):
    databases_before = spark.catalog.listDatabases()
    result_df = catalog_metric_tables(spark, awkward_dir)
    assert spark.catalog.listDatabases() == databases_before
    assert result_df.count() > 0
