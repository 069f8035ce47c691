"""Tests for classifying and recovering rejected lines. The malformed lines are synthetic."""

from __future__ import annotations

import pytest

from footfall.plans import quarantine
from footfall.sources.tables import StoredTable, log_table
from tests.samples import (
    make_access_lines_df,
    in_order,
    line,
    log_row,
    collect_sorted_rows,
)
from tests.stops import stopping_at

# Fault -> (example line, recovered log row or None if unrecoverable).
CASES = {
    "blank": (None, None),
    "leading_space": (f" \t{line()}", log_row()),
    "escaped_quote": (line(request=r"GET /\"x\" HTTP/1.1"), log_row(path="/%22x%22")),
    "iso_time": (line("2023-12-31T23:00:00-05:00"), log_row("2023-12-31")),
    "long_month": (line("9/September/2023:00:00:00 +0000"), log_row("2023-09-09")),
    "no_offset": (line("07/Mar/2024:12:00:00"), None),
    "no_agent": (line().removesuffix(' "-" "WebView"'), None),
    "bad_status": (line(status=20), None),
    "impossible_time": (line("30/Feb/2024:12:00:00 +0000"), None),
    "cut_off": (line()[:-3], None),
    "server_message": ("[warn] upstream timed out", None),
    "address_list": (line(address="10.0.0.1, 10.9.9.9"), None),
    "extra_field": (line(user="ann lee"), None),
    "other": ("10.0.0.1 -", None),
}
LINES = [text for text, _ in CASES.values()]


def test_classifies_each_fault(spark, tmp_path):
    rejected_table = quarantine.quarantine_lines(
        make_access_lines_df(spark, [*LINES, line()]), str(tmp_path)
    )
    faults_df = quarantine.summarize_faults_by_server(rejected_table.read())
    assert collect_sorted_rows(faults_df.select("example_line_id", "fault")) == list(
        enumerate(CASES)
    )


def test_classifies_invalid_timestamp_despite_tabs_or_escaped_quotes(spark, tmp_path):
    invalid_time_line = CASES["impossible_time"][0]
    variants = [
        invalid_time_line.replace(" ", "\t"),
        invalid_time_line.replace("WebView", r"Web\"View"),
    ]
    rejected_table = quarantine.quarantine_lines(
        make_access_lines_df(spark, variants), str(tmp_path)
    )
    faults_df = quarantine.summarize_faults_by_server(rejected_table.read())
    assert collect_sorted_rows(faults_df.select("fault", "lines")) == [
        ("impossible_time", 2)
    ]


def test_repeatedly_quarantined_records_are_loaded_once(spark, tmp_path):
    logs_table = log_table(spark, str(tmp_path / "logs"))
    lines = []
    for address in ("first", "second"):
        lines.append(f" {line(address=address)}")
        duplicated_df = make_access_lines_df(spark, lines).union(
            make_access_lines_df(spark, lines)
        )
        rejected_table = quarantine.quarantine_lines(
            duplicated_df, str(tmp_path / "rejected")
        )
        quarantine.recover_lines(rejected_table, logs_table)
        assert collect_sorted_rows(rejected_table.read()) == []
    assert (
        collect_sorted_rows(logs_table.read())
        == [log_row(address="first")] * 2 + [log_row(address="second")] * 2
    )


@pytest.mark.parametrize("point", [("append", 2), ("rewrite", 1)])
def test_retried_recovery_loads_recoverable_lines_and_leaves_others_unchanged(
    spark, tmp_path, point
):
    invalid_iso_line = line("2024-02-30T00:00:00Z")
    lines_df = make_access_lines_df(spark, [*LINES, invalid_iso_line])
    rejected_table = quarantine.quarantine_lines(lines_df, str(tmp_path / "rejected"))
    logs_table = log_table(spark, str(tmp_path / "logs"))
    with stopping_at(StoredTable, *point):
        quarantine.recover_lines(rejected_table, logs_table)
    quarantine.recover_lines(rejected_table, logs_table)
    assert quarantine.recover_lines(rejected_table, logs_table) == []

    assert collect_sorted_rows(logs_table.read()) == in_order(
        row for _, row in CASES.values() if row
    )
    unrecoverable_lines = [text for text, row in CASES.values() if not row] + [
        invalid_iso_line
    ]
    assert collect_sorted_rows(rejected_table.read().select("value")) == in_order(
        [text] for text in unrecoverable_lines
    )


def test_recovers_sample_lines_in_alternate_formats(spark, sample_dir):
    faults_pdf = quarantine.rejected_line_faults(spark, sample_dir).toPandas()
    recoverable_pdf = faults_pdf[
        faults_pdf.fault.isin([fault for fault, (_, row) in CASES.items() if row])
    ]
    assert (
        quarantine.recover_quarantined_lines(spark, sample_dir).count()
        == recoverable_pdf.lines.sum()
    )
