"""Test incremental loads into existing tables."""

from __future__ import annotations

from datetime import date

import pytest

from footfall.plans.loading import (
    split_by_arrival,
    backfill_days,
    compact_counts,
    refresh_metrics,
    restate_metrics,
)
from footfall.plans.metrics import MetricTables, write_metrics
from footfall.plans.profiles import (
    upsert_profiles,
    profile_table,
    read_profiles_with_changes,
)
from footfall.schemas import ACCESS_LINES_SCHEMA
from footfall.sources.journal import Journal
from footfall.sources.tables import StoredTable, log_table
from tests.samples import (
    at,
    list_data_files,
    make_access_lines_df,
    make_df,
    line,
    make_logs_df,
    log_row,
    collect_sorted_rows,
)
from tests.stops import stopping_at

HISTORICAL_ROWS = [
    log_row(f"2024-03-{day:02}", f"10.0.0.{n}") for day in (1, 5, 20) for n in range(6)
]
LATE_ROWS = [
    log_row("2024-03-05", "10.0.0.5"),
    log_row("2024-03-05", "10.0.0.9", device="mobile"),
]


@pytest.fixture
def tables(spark, tmp_path):
    """Return metric tables with ``HISTORICAL_ROWS`` as their initial load."""
    metric_tables = MetricTables(spark, str(tmp_path / "metrics"))
    refresh_metrics(metric_tables, make_logs_df(spark, HISTORICAL_ROWS), "history")
    return metric_tables


@pytest.fixture
def rebuilt(spark, tmp_path):
    def rebuild_and_collect(log_rows):
        metric_tables = MetricTables(spark, str(tmp_path / "rebuilt"))
        write_metrics(make_logs_df(spark, log_rows), metric_tables)
        return collect_sorted_rows(metric_tables.stacked())

    return rebuild_and_collect


def test_arrival_batches_contain_each_line_once_in_order(spark):
    rows = [
        (n, None, at(seconds), "") for n, seconds in enumerate([0.5, 3, 3.9, 4, 8, 9.9])
    ]
    batches = dict(split_by_arrival(make_df(spark, rows, ACCESS_LINES_SCHEMA), 3))
    assert len(batches) == 3
    assert [
        row for batch_df in batches.values() for row in collect_sorted_rows(batch_df)
    ] == rows


def test_backfill_overwrites_only_in_range_partitions_with_requests(spark, tmp_path):
    table = log_table(spark, str(tmp_path / "logs"))
    table.replace(
        make_logs_df(spark, [log_row(f"2024-03-0{day}", "old") for day in (6, 7, 8)])
    )
    files_before = list_data_files(table.path)
    lines_df = make_access_lines_df(spark, [line(), line(), line(at(86400))])
    for _ in range(2):
        dates = backfill_days(table, lines_df, date(2024, 3, 6), date(2024, 3, 7))
    unchanged_rows = [log_row("2024-03-06", "old"), log_row("2024-03-08", "old")]
    assert collect_sorted_rows(table.read()) == [log_row(), log_row(), *unchanged_rows]
    replaced_partitions = [
        file.partition("/")[0] for file in files_before - list_data_files(table.path)
    ]
    assert replaced_partitions == ["date=2024-03-07"]
    assert dates == ["2024-03-06", "2024-03-07"]


def test_late_load_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tables, rebuilt
):
    files_before = list_data_files(tables.path)
    with stopping_at(StoredTable, "replace_partitions", 3):
        refresh_metrics(tables, make_logs_df(spark, LATE_ROWS), "late")
    for _ in range(2):
        refresh_metrics(tables, make_logs_df(spark, LATE_ROWS), "late")

    assert collect_sorted_rows(tables.stacked()) == rebuilt(HISTORICAL_ROWS + LATE_ROWS)
    replaced_partitions = {
        file.split("/")[1] for file in files_before - list_data_files(tables.path)
    }
    assert replaced_partitions == {
        "date=2024-03-05",
        *(f"timestamp=2024-03-{n:02}" for n in range(5, 12)),
    }


def test_compacting_counts_preserves_rankings(spark, tables, rebuilt):
    refresh_metrics(tables, make_logs_df(spark, LATE_ROWS), "late")
    compact_counts(tables)
    counts_df = tables.kept_counts().read().drop("value")
    assert counts_df.count() == counts_df.distinct().count()
    refresh_metrics(tables, make_logs_df(spark, LATE_ROWS[1:]), "later")
    assert collect_sorted_rows(tables.stacked()) == rebuilt(
        HISTORICAL_ROWS + LATE_ROWS + LATE_ROWS[1:]
    )


def test_full_rebuild_replaces_stored_counts(spark, tables, rebuilt):
    filtered_rows = [row for row in HISTORICAL_ROWS if row[0] != "10.0.0.0"]
    write_metrics(make_logs_df(spark, filtered_rows), tables)
    refresh_metrics(tables, make_logs_df(spark, LATE_ROWS), "late")
    assert collect_sorted_rows(tables.stacked()) == rebuilt(filtered_rows + LATE_ROWS)


def test_incremental_load_after_full_build_requires_stored_counts(
    spark, tmp_path, rebuilt
):
    metric_tables = MetricTables(spark, str(tmp_path / "metrics"))
    write_metrics(make_logs_df(spark, LATE_ROWS), metric_tables)
    with pytest.raises(ValueError, match="built whole"):
        refresh_metrics(metric_tables, make_logs_df(spark, LATE_ROWS), "late")

    write_metrics(make_logs_df(spark, HISTORICAL_ROWS), metric_tables, keep_counts=True)
    refresh_metrics(metric_tables, make_logs_df(spark, LATE_ROWS), "late")
    assert collect_sorted_rows(metric_tables.stacked()) == rebuilt(
        HISTORICAL_ROWS + LATE_ROWS
    )


def test_restate_handles_day_with_all_rows_deleted(spark, tables, rebuilt):
    remaining_rows = [row for row in HISTORICAL_ROWS if row[3] != "2024-03-05"]
    restate_metrics(tables, make_logs_df(spark, remaining_rows), ["2024-03-05"])
    assert collect_sorted_rows(tables.stacked()) == rebuilt(remaining_rows)
    assert tables.kept_counts().partitions() == ["2024-03-01", "2024-03-20"]


@pytest.mark.parametrize("max_layers", [1, 2])
def test_profile_upsert_is_idempotent(spark, tmp_path, monkeypatch, max_layers):
    monkeypatch.setattr("footfall.plans.profiles.MAX_LAYERS", max_layers)
    day1, day2, day3 = (date(2024, 3, day) for day in (1, 2, 3))
    schema = "ip_address string, day date, status string"
    existing_rows = [("both", day2, "404"), ("old", day2, None), (None, day1, "200")]
    incoming_rows = [("both", day1, "500"), ("both", day3, "200"), ("new", day3, "200")]
    incoming_df = make_df(spark, incoming_rows, schema)
    table = profile_table(spark, str(tmp_path / "profiles"))
    upsert_profiles(table, make_df(spark, existing_rows, schema), "old")
    files_before = list_data_files(table.path)
    with stopping_at(Journal, "end"):
        upsert_profiles(table, incoming_df, "new")
    for _ in range(2):
        upsert_profiles(table, incoming_df, "new")
    assert (files_before < list_data_files(table.path)) == (max_layers > 1)
    assert collect_sorted_rows(read_profiles_with_changes(table, "new")) == [
        ("both", day1, day3, 3, 2, "updated"),
        ("new", day3, day3, 1, 0, "inserted"),
        ("old", day2, day2, 1, 0, "unchanged"),
    ]
