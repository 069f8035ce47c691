"""Tests for erasure, anonymized export and address sampling."""

from __future__ import annotations

import gzip
import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from footfall.plans.metrics import build_metrics
from footfall.plans.privacy import (
    erase,
    export_anonymized,
    sample_addresses,
    write_address_sample,
)
from footfall.schemas import ERASURE_REQUESTS_SCHEMA
from footfall.sources.journal import Journal
from footfall.sources.tables import StoredTable, log_table
from tests.compare import fetch_sql_rows
from tests.samples import (
    list_data_files,
    make_df,
    make_logs_df,
    log_row,
    collect_sorted_rows,
)
from tests.stops import stopping_at


def test_erasure_removes_rows_from_all_data_files(spark, tmp_path):
    retained_rows = [log_row("2024-03-03", "gone"), log_row("2024-03-02", "stays")]
    table = log_table(spark, str(tmp_path))
    erased_rows = [log_row("2024-03-01", "gone"), log_row("2024-03-02", "gone")]
    table.replace(make_logs_df(spark, retained_rows + erased_rows))
    untouched_files = {
        file for file in list_data_files(tmp_path) if "2024-03-03" in file
    }
    erasure_requests_df = make_df(
        spark, [(1, "gone", None, date(2024, 3, 2))], ERASURE_REQUESTS_SCHEMA
    )

    erase(table, erasure_requests_df)
    files = list_data_files(tmp_path)
    assert collect_sorted_rows(table.read()) == retained_rows
    assert table.partitions() == ["2024-03-02", "2024-03-03"]
    assert sum(pq.read_metadata(tmp_path / file).num_rows for file in files) == len(
        retained_rows
    )
    assert untouched_files < files

    erase(table, erasure_requests_df)
    assert list_data_files(tmp_path) == files


@pytest.mark.parametrize("point", ["begin", "end"])
def test_erasure_removes_rows_from_interrupted_append(spark, tmp_path, point):
    table = log_table(spark, str(tmp_path / "logs"))
    table.replace(make_logs_df(spark, [log_row(address="stays")]))
    with stopping_at(Journal, point):
        table.append(make_logs_df(spark, [log_row(address="gone")]), "load")
    erase(table, make_df(spark, [(1, "gone", None, None)], ERASURE_REQUESTS_SCHEMA))
    address_columns = [
        pq.read_table(tmp_path / file)["ip_address"]
        for file in list_data_files(tmp_path)
    ]
    assert [
        address for column in address_columns for address in column.to_pylist()
    ] == ["stays"]


@pytest.mark.parametrize(
    "point", [(StoredTable, "replace_partitions"), (Journal, "end")]
)
def test_retried_erasure_propagates_to_metric_tables(spark, tmp_path, point):
    table = log_table(spark, str(tmp_path / "logs"))
    table.replace(
        make_logs_df(
            spark, [log_row("2024-03-01", "gone"), log_row("2024-03-02", "stays")]
        )
    )
    metrics = build_metrics(spark, table.path, str(tmp_path / "metrics"))
    erasure_requests_df = make_df(
        spark, [(1, "gone", None, None)], ERASURE_REQUESTS_SCHEMA
    )
    with stopping_at(*point):
        erase(table, erasure_requests_df, metrics)
    erase(table, erasure_requests_df, metrics)
    metric_rows = collect_sorted_rows(metrics.stacked().select("entity", "value"))
    assert metric_rows == [("desktop", 1)] * 8 + [("stays", 1)] * 8


def test_export_masks_addresses_and_strips_query_strings(spark, tmp_path):
    rows = [log_row(address="10.1.2.99", path="/a?who=me"), log_row(address="::7")]
    export_anonymized(make_logs_df(spark, rows), str(tmp_path))
    files = list(tmp_path.glob("date=2024-03-07/*.json.gz"))
    text = "".join(gzip.decompress(file.read_bytes()).decode() for file in files)
    assert text.count("\n") == 2 and "10.1.2.0" in text
    assert not any(pii in text for pii in ("10.1.2.99", "who=me", "::7"))


def test_sample_keeps_all_rows_for_a_tenth_of_addresses(spark, sample_dir):
    population = fetch_sql_rows(
        """SELECT ip_address, count(*), count(DISTINCT date) FROM user_logs
           WHERE ip_address IS NOT NULL GROUP BY ALL""",
        sample_dir,
    )
    sample = collect_sorted_rows(sample_addresses(spark, sample_dir))
    assert set(sample) <= set(population)
    assert (
        abs(len(sample) - len(population) / 10) <= 1.2 * math.sqrt(len(population)) + 1
    )


def test_sampling_is_stable_when_rows_are_added(spark, tmp_path):
    def get_sampled_addresses(name, addresses):
        logs_df = make_logs_df(
            spark, [log_row(name, str(address)) for address in addresses]
        )
        sample_table = write_address_sample(logs_df, str(tmp_path / name), 0.3)
        return {int(row[0]) for row in collect_sorted_rows(sample_table.read())}

    assert get_sampled_addresses("few", range(100)) == get_sampled_addresses(
        "many", range(300, -1, -1)
    ) & set(range(100))
