"""Test the command-line interface."""

from __future__ import annotations

import gzip

import pytest

from footfall.cli import main
from footfall.plans.metrics import IPS_DAILY, MetricTables
from footfall.schemas import ERASURE_REQUESTS_SCHEMA
from footfall.sources.tables import log_table
from tests.samples import (
    at,
    list_data_files,
    line,
    log_row,
    collect_sorted_rows,
    write_files,
    write_parquet,
)


def run(*args):
    assert main([str(arg) for arg in args]) == 0


@pytest.mark.parametrize("command", ["clean", "metrics"])
@pytest.mark.parametrize("paths", [[], ["in"], ["in", "out", "more"]])
def test_clean_and_metrics_require_exactly_two_paths(command, paths, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, *paths])
    assert exc_info.value.code == 2
    assert "usage" in capsys.readouterr().err


@pytest.mark.parametrize("command", ["clean", "metrics", "export", "query"])
def test_reports_error_and_returns_nonzero_exit_code(spark, tmp_path, command, capsys):
    assert main([command, str(tmp_path / "absent"), str(tmp_path / "out")]) == 1
    assert "absent" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_log_table_lifecycle(spark, tmp_path):
    logs_dir = tmp_path / "logs"
    metrics_dir = tmp_path / "metrics"
    first_input = write_files(
        tmp_path / "first", {"a.log": [line(at(-86400)), line(address="gone")]}
    )
    second_input = write_files(tmp_path / "second", {"a.log": [line(), line()]})
    write_parquet(
        tmp_path / "demands", [(1, "gone", None, None)], ERASURE_REQUESTS_SCHEMA
    )

    run("chain", first_input, logs_dir, metrics_dir)
    run("append", second_input, logs_dir, "second", "--restate", metrics_dir)
    run("erase", logs_dir, tmp_path / "demands", "--restate", metrics_dir)
    assert collect_sorted_rows(
        MetricTables(spark, str(metrics_dir)).table(IPS_DAILY).read()
    ) == [
        ("2024-03-06", "10.0.0.1", 1, 1),
        ("2024-03-07", "10.0.0.1", 2, 1),
    ]

    run("backfill", second_input, logs_dir, "2024-03-01", "2024-03-31")
    run("follow", second_input, logs_dir, tmp_path / "checkpoint")
    run("expire", logs_dir, tmp_path / "summary", "2024-03-07")
    run("compact", logs_dir, "--rows-per-file", 10)
    assert (
        collect_sorted_rows(log_table(spark, str(logs_dir)).read()) == [log_row()] * 4
    )
    assert len(list_data_files(logs_dir)) == 1


def test_ingest_loads_uploads_exactly_once(spark, tmp_path):
    gzipped = gzip.compress(line().encode())
    write_files(
        tmp_path,
        {"up/a.gz": gzipped, "up/later/b.gz": gzipped, "up/cut.gz": gzipped[:-1]},
    )
    for _ in range(2):
        run("ingest", tmp_path, "up/", tmp_path / "logs", tmp_path / "books")
    assert collect_sorted_rows(log_table(spark, str(tmp_path / "logs")).read()) == [
        log_row()
    ]
    ledger_df = spark.read.parquet(str(tmp_path / "books/ledger"))
    assert collect_sorted_rows(ledger_df.select("outcome")) == [
        ("damaged",),
        ("duplicate",),
        ("loaded",),
    ]


def test_results_are_printed_or_written_to_parquet(
    spark, awkward_dir, tmp_path, capsys
):
    write_files(tmp_path, {"raw/a.gz": gzip.compress(line().encode())})
    run("clean", tmp_path / "raw", tmp_path / "logs")
    run("sql", tmp_path / "logs", "SELECT upper(device) FROM user_logs")
    run("unpack", tmp_path, "raw/")
    stdout = capsys.readouterr().out
    assert "DESKTOP" in stdout and line() in stdout

    run("query", "device_share_trend", awkward_dir, "--output", tmp_path / "trend")
    assert "mobile_share" in spark.read.parquet(str(tmp_path / "trend")).columns
