"""Tests for partitioned table state after successful, failed and interrupted writes."""

from __future__ import annotations

import pytest

from footfall.schemas import BIGINT, DATE, STRING, columns
from footfall.sources.journal import Journal
from footfall.sources.tables import StoredTable, existing_log_table, log_table
from footfall.storage import Storage
from tests.samples import (
    list_data_files,
    make_df,
    in_order,
    make_logs_df,
    log_row,
    collect_sorted_rows,
    settings,
)
from tests.stops import INJECTED_FAILURE_MESSAGE, inject_task_failure, stopping_at

FIRST, SECOND, THIRD = (log_row(f"2024-03-0{day}") for day in (1, 2, 3))


@pytest.fixture
def table(spark, tmp_path):
    """A log table with two date partitions of one row each."""
    stored_table = log_table(spark, str(tmp_path / "logs"))
    stored_table.replace(make_logs_df(spark, [FIRST, SECOND]))
    return stored_table


def test_arbitrary_date_strings_round_trip_as_partition_values(spark, table):
    dates = [
        "",
        " ",
        "007",
        "1e3",
        "24-01-09",
        "a/b=%41",
        "null",
        "é",
        "[*]{?}",
        "it's",
        "A",
        "a",
    ]
    rows = [log_row(date, None, "", None) for date in dates]
    table.replace(make_logs_df(spark, rows))
    assert collect_sorted_rows(table.read()) == in_order(rows)
    assert table.partitions() == sorted(dates)
    assert collect_sorted_rows(table.read(dates)) == in_order(rows)

    table.drop_partitions(dates[:-1])
    assert collect_sorted_rows(table.read()) == rows[-1:]


def test_replace_removes_old_partitions(spark, table, tmp_path):
    table.replace(make_logs_df(spark, [SECOND, SECOND, THIRD]))
    assert collect_sorted_rows(table.read()) == [SECOND, SECOND, THIRD]
    assert not (tmp_path / "logs" / "date=2024-03-01").exists()


@pytest.mark.parametrize("partition_by", ["date", "name"])
def test_replace_removes_old_columns(spark, table, partition_by):
    schema = columns(number=BIGINT, name=STRING, date=STRING)
    new_table = StoredTable(spark, table.path, schema, partition_by)
    new_table.replace(make_df(spark, [(1, "a", "x")], schema))
    parquet_df = spark.read.option("mergeSchema", True).parquet(table.path)
    assert [row.asDict() for row in parquet_df.collect()] == [
        {"number": 1, "name": "a", "date": "x"}
    ]


def test_empty_table_is_readable_without_explicit_schema(spark, table):
    table.replace(make_logs_df(spark, []))
    assert collect_sorted_rows(table.read()) == []
    assert set(spark.read.parquet(table.path).columns) == set(table.schema.names)

    table.append(make_logs_df(spark, [FIRST]), "first")
    assert collect_sorted_rows(table.read()) == [FIRST]


@pytest.mark.parametrize(
    "change", ["replace", "replace_partitions", "append", "rewrite"]
)
def test_failed_write_leaves_table_unchanged(spark, table, change):
    extra_args = {"append": ["load"], "rewrite": [["2024-03-01"]]}.get(change, [])
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        getattr(table, change)(
            inject_task_failure(make_logs_df(spark, [FIRST, THIRD]), "path"),
            *extra_args,
        )
    assert collect_sorted_rows(table.read()) == [FIRST, SECOND]


def test_failed_schema_change_leaves_table_unchanged(spark, table):
    schema = columns(name=STRING, date=DATE)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        failing_df = inject_task_failure(make_df(spark, [("a", None)], schema), "name")
        StoredTable(spark, table.path, schema, "date").replace(failing_df)
    assert collect_sorted_rows(table.read()) == [FIRST, SECOND]


@pytest.mark.parametrize("name", ["notes.txt", "part-00000.txt", "_delta_log"])
def test_replace_rejects_non_table_folder(spark, tmp_path, name):
    (tmp_path / name).write_text("keep me")
    with pytest.raises(ValueError, match="refusing"):
        log_table(spark, str(tmp_path)).replace(make_logs_df(spark, [FIRST]))
    assert (tmp_path / name).exists()


PUBLISH_FAILURE_POINTS = [
    (StoredTable, "_clear", 1),
    (Journal, "mark_cleared", 1),
    (Storage, "move", 3),
    (Storage, "move", 4),
    (Journal, "end", 1),
]


@pytest.mark.parametrize("columns_change", [False, True])
@pytest.mark.parametrize(
    "point", [(Journal, "begin", 1), (Storage, "move", 1), *PUBLISH_FAILURE_POINTS]
)
def test_interrupted_replace_is_atomic(spark, table, point, columns_change):
    new_df = make_logs_df(spark, [SECOND, SECOND, THIRD]).drop(
        "device" if columns_change else ""
    )
    new_table = StoredTable(spark, table.path, new_df.schema, "date")
    with stopping_at(*point):
        new_table.replace(new_df)
    committed = point in PUBLISH_FAILURE_POINTS
    visible_table, expected = (
        (new_table, collect_sorted_rows(new_df))
        if committed
        else (table, [FIRST, SECOND])
    )
    assert collect_sorted_rows(visible_table.read()) == expected

    new_table.finish_pending()
    parquet_df = spark.read.option("mergeSchema", True).parquet(table.path)
    assert (parquet_df.count(), set(parquet_df.columns)) == (
        len(expected),
        set(visible_table.schema.names),
    )


@pytest.mark.parametrize("change", ["replace", "rewrite"])
def test_staged_files_are_published_unchanged(spark, table, tmp_path, change):
    extra_args = {"rewrite": [table.partitions()]}.get(change, [])
    with stopping_at(StoredTable, "_clear"):
        getattr(table, change)(make_logs_df(spark, [SECOND, THIRD]), *extra_args)
    staged_files = list_data_files(tmp_path / "_logs.pending")
    table.finish_pending()
    assert list_data_files(table.path) == staged_files


def test_distinguishes_missing_table_from_empty_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        existing_log_table(spark, str(tmp_path / "absent"))
    log_table(spark, str(tmp_path / "empty")).append(make_logs_df(spark, []), "nothing")
    assert (
        collect_sorted_rows(existing_log_table(spark, str(tmp_path / "empty")).read())
        == []
    )


def test_append_is_idempotent_and_preserves_existing_files(spark, table):
    files_before = list_data_files(table.path)
    for _ in range(2):
        dates = table.append(make_logs_df(spark, [SECOND, THIRD]), "in/1")
        assert dates == ["2024-03-02", "2024-03-03"]
    assert collect_sorted_rows(table.read()) == [FIRST, SECOND, SECOND, THIRD]
    assert files_before < list_data_files(table.path)


def test_earlier_load_can_be_reapplied_after_replace(spark, table):
    table.append(make_logs_df(spark, [THIRD]), "load")
    table.replace(make_logs_df(spark, [FIRST]))
    table.append(make_logs_df(spark, [THIRD]), "load")
    assert collect_sorted_rows(table.read()) == [FIRST, THIRD]


@pytest.mark.parametrize("move", [1, 2, 3, 4])
def test_retrying_interrupted_append_writes_rows_exactly_once(spark, table, move):
    new_df = make_logs_df(spark, [SECOND, THIRD])
    with stopping_at(Storage, "move", move):
        table.append(new_df, "load")
    table.append(new_df, "load")
    assert collect_sorted_rows(table.read()) == [FIRST, SECOND, SECOND, THIRD]


@pytest.mark.parametrize(
    "point", [(StoredTable, "_clear"), (StoredTable, "_drop"), (Journal, "end")]
)
def test_interrupted_rewrite_recovers_from_staged_rows(table, point):
    duplicated_df = table.read(["2024-03-01"]).union(table.read(["2024-03-01"]))
    with stopping_at(*point):
        table.rewrite(duplicated_df, ["2024-03-01", "2024-03-02"], "doubling")
    with pytest.raises(RuntimeError, match="unfinished"):
        table.rewrite(duplicated_df, ["2024-03-01"])

    table.finish_pending()
    assert table.has_applied("doubling")
    assert collect_sorted_rows(table.read()) == [FIRST, FIRST]


def test_drop_partitions_leaves_catalog_unchanged(spark, table):
    tables_before = spark.catalog.listTables()
    table.drop_partitions(["2024-03-01"])
    assert table.partitions() == ["2024-03-02"]
    assert spark.catalog.listTables() == tables_before


def test_drop_partitions_works_without_catalog_permissions(table, monkeypatch):
    monkeypatch.setattr("footfall.sources.tables._SCRATCH_DATABASE", "forbidden")
    table.drop_partitions(["2024-03-01"])
    assert collect_sorted_rows(table.read()) == [SECOND]
    assert len(list_data_files(table.path)) == 1


def test_large_partition_is_written_by_multiple_tasks(spark, table):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "sha1(string(id))",
        "'GET'",
        "'/'",
        "if(id < 50, 'small', 'large')",
        "'other'",
        "'200'",
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        table.replace(skewed_df.toDF(*table.schema.names))
    file_partitions = [date for date, _, _ in collect_sorted_rows(table.files())]
    assert file_partitions.count("small") == 1
    assert file_partitions.count("large") > 3
