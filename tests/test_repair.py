"""Tests for repairing a legacy log table. The invalid rows are synthetic."""

from __future__ import annotations

import pytest

from footfall.plans.repair import repair_logs, rejected_rows_table
from footfall.sources.tables import StoredTable, log_table
from tests.samples import list_data_files, make_logs_df, log_row, collect_sorted_rows
from tests.stops import stopping_at

VALID_ROWS = [log_row("2024-03-01"), log_row("2024-03-02")]
REPAIRABLE_ROW = log_row("24-03-02", " 10.0.0.1\N{EM SPACE}", device="DeskTop")
UNREPAIRABLE_ROW = log_row("24-03-03", status="20")


@pytest.fixture
def tables(spark, tmp_path):
    logs_table = log_table(spark, str(tmp_path / "logs"))
    logs_table.replace(
        make_logs_df(spark, [*VALID_ROWS, REPAIRABLE_ROW, UNREPAIRABLE_ROW])
    )
    return logs_table, rejected_rows_table(spark, str(tmp_path / "aside"))


@pytest.mark.parametrize("method", ["rewrite", "_move_in", "append"])
def test_retried_repair_does_not_lose_or_duplicate_rows(spark, tables, method):
    logs_table, rejected_table = tables
    untouched_files = {
        file for file in list_data_files(logs_table.path) if "2024-03-01" in file
    }
    with stopping_at(StoredTable, method):
        repair_logs(logs_table, rejected_table)
    repair_logs(logs_table, rejected_table)
    assert repair_logs(logs_table, rejected_table) == []
    assert collect_sorted_rows(logs_table.read()) == [*VALID_ROWS, VALID_ROWS[1]]
    assert logs_table.partitions() == [
        "2024-03-01",
        "2024-03-02",
    ] and untouched_files < list_data_files(logs_table.path)

    logs_table.append(make_logs_df(spark, [UNREPAIRABLE_ROW]), "later")
    repair_logs(logs_table, rejected_table)
    assert (
        collect_sorted_rows(rejected_table.read().drop("run"))
        == [(*UNREPAIRABLE_ROW, "status")] * 2
    )


def test_repair_rejects_table_with_transaction_log(tables, tmp_path):
    (tmp_path / "logs" / "_delta_log").mkdir()
    files_before = list_data_files(tmp_path)
    with pytest.raises(ValueError, match="transaction log"):
        repair_logs(*tables)
    assert list_data_files(tmp_path) == files_before
