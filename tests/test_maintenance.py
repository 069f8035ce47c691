"""Tests for compaction and retention."""

from __future__ import annotations

from datetime import date

import pytest

from footfall.plans.maintenance import (
    compact,
    expire_days,
    request_history,
    summary_table,
)
from footfall.sources.journal import Journal
from footfall.sources.tables import StoredTable, log_table
from tests.samples import (
    list_data_files,
    in_order,
    make_logs_df,
    log_row,
    collect_sorted_rows,
)
from tests.stops import stopping_at

BATCH_ROWS = [log_row("2024-03-01", f"10.0.0.{n}") for n in range(7)] + [
    log_row("24-03-02", None)
]
COMPACTED_DAY_ROWS = [log_row("2024-03-03")]
CUTOFF = date(2024, 3, 3)


@pytest.fixture
def table(spark, tmp_path):
    """A log table with ``BATCH_ROWS`` appended three times, plus one single-file partition."""
    logs_table = log_table(spark, str(tmp_path / "logs"))
    for batch_id, rows in enumerate(
        [BATCH_ROWS + COMPACTED_DAY_ROWS, BATCH_ROWS, BATCH_ROWS]
    ):
        logs_table.append(make_logs_df(spark, rows), str(batch_id))
    return logs_table


@pytest.fixture
def summary(spark, tmp_path):
    return summary_table(spark, str(tmp_path / "summary"))


def history(expired_count):
    return [
        ("2024-03-01", "desktop", "200", expired_count, "summary"),
        ("2024-03-03", "desktop", "200", 1, "detail"),
        ("24-03-02", "desktop", "200", 3, "detail"),
    ]


def test_compaction_minimizes_file_count_and_preserves_rows(table, as_on_a_cluster):
    files_before = list_data_files(table.path)
    assert collect_sorted_rows(compact(table, rows_per_file=10)) == [
        ("2024-03-01", 21, 7, 3, 3),
        ("2024-03-03", 1, 1, 1, 1),
        ("24-03-02", 3, 1, 3, 1),
    ]
    assert len(files_before & list_data_files(table.path)) == 4

    compact(table, rows_per_file=5)
    sizes = [
        size
        for day, _, size in collect_sorted_rows(table.files())
        if day == "2024-03-01"
    ]
    assert sorted(sizes) == [1, 5, 5, 5, 5]
    assert collect_sorted_rows(table.read()) == in_order(
        BATCH_ROWS * 3 + COMPACTED_DAY_ROWS
    )


@pytest.mark.parametrize(
    "point", [(Journal, "begin"), (StoredTable, "_move_in"), (Journal, "end")]
)
def test_interrupted_compaction_loses_no_rows(table, point):
    with stopping_at(*point):
        compact(table)
    assert collect_sorted_rows(table.read()) == in_order(
        BATCH_ROWS * 3 + COMPACTED_DAY_ROWS
    )
    assert collect_sorted_rows(compact(table).select("row_count", "files_after")) == [
        (1, 1),
        (3, 1),
        (21, 1),
    ]


def test_expiry_drops_only_valid_dates_before_cutoff(spark, table, summary):
    retained_files = {
        file for file in list_data_files(table.path) if "2024-03-01" not in file
    }
    for _ in range(2):
        expire_days(table, summary, CUTOFF)
    assert collect_sorted_rows(request_history(table, summary)) == history(21)
    assert list_data_files(table.path) == retained_files

    table.append(make_logs_df(spark, BATCH_ROWS[:2]), "late")
    expire_days(table, summary, CUTOFF)
    assert collect_sorted_rows(request_history(table, summary)) == history(23)


@pytest.mark.parametrize(
    "method", ["replace_partitions", "drop_partitions", "_keep_readable", "append"]
)
def test_retried_expiry_counts_each_row_once(table, summary, method):
    with stopping_at(StoredTable, method):
        expire_days(table, summary, CUTOFF)
    expire_days(table, summary, CUTOFF)
    assert collect_sorted_rows(request_history(table, summary)) == history(21)
