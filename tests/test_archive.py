"""Test the raw log archive. All server names and file corruption are synthetic."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest

from footfall.plans import archive as archiving
from footfall.plans.archive import Archive, archive_raw_lines
from footfall.schemas import ACCESS_LINES_SCHEMA
from tests.compare import fetch_sql_rows
from tests.samples import at, make_df, in_order, collect_sorted_rows, write_files
from tests.stops import stopping_at

SERVERS = [None, "", "none", "a/../b=%", "A" * 500, "é", "è"]


def read_archive_files(archive_dir: Path) -> dict[str, bytes]:
    gzip_files = archive_dir.rglob("*.gz")
    return {
        str(file.relative_to(archive_dir)): gzip.decompress(file.read_bytes())
        for file in gzip_files
    }


@pytest.fixture
def archive(spark, tmp_path):
    lines = [
        (2, at(1), "last"),
        (9, at(0), ""),
        (1, at(0), "\N{ZERO WIDTH NO-BREAK SPACE}é"),
    ]
    lines += [(2, at(1), "last"), (3, at(86400), None)]
    rows = [
        (line_id, server, received_at, text)
        for line_id, received_at, text in lines
        for server in SERVERS
    ]
    log_archive = Archive(spark, str(tmp_path))
    log_archive.replace(make_df(spark, rows, ACCESS_LINES_SCHEMA))
    return log_archive


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_manifest_summarizes_lines_per_server_and_day(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = fetch_sql_rows(
        """SELECT server, day, lines, strlen(text), sha256(text) FROM (
               SELECT server, received_at::date AS day, count(*) AS lines,
                   string_agg(value || chr(10), '' ORDER BY received_at, line_id) AS text
               FROM decoded_lines WHERE value IS NOT NULL GROUP BY 1, 2)""",
        data_dir,
    )
    assert collect_sorted_rows(
        archive_raw_lines(spark, data_dir).drop("object_key")
    ) == in_order(expected)


def test_writes_separate_file_for_each_server_name(archive, tmp_path):
    keys = [
        key
        for (key,) in collect_sorted_rows(archive.manifest.read().select("object_key"))
    ]
    content = "\N{ZERO WIDTH NO-BREAK SPACE}é\n\nlast\nlast\n".encode()
    assert read_archive_files(tmp_path) == dict.fromkeys(keys, content) and len(
        set(keys)
    ) == len(SERVERS)


def test_failed_replace_leaves_empty_manifest_and_retry_leaves_no_stale_files(
    archive, tmp_path
):
    lines_df = make_df(
        archive.manifest.spark, [(1, "new", at(9 * 86400), "only")], ACCESS_LINES_SCHEMA
    )
    with stopping_at(archiving, "_require_match"):
        archive.replace(lines_df)
    assert collect_sorted_rows(archive.manifest.read()) == []
    archive.replace(lines_df)
    assert read_archive_files(tmp_path) == {
        archive.manifest.read().first().object_key: b"only\n"
    }


def test_replace_rejects_non_archive_directory(spark, tmp_path):
    write_files(tmp_path, {"lines/0.parquet": b"keep me"})
    with pytest.raises(ValueError, match="refusing"):
        Archive(spark, str(tmp_path)).replace(make_df(spark, [], ACCESS_LINES_SCHEMA))
    assert (tmp_path / "lines/0.parquet").exists()


def test_verify_detects_modified_or_missing_file(archive, tmp_path):
    archive.verify()
    target_file = next(tmp_path.rglob("*.gz"))
    for corrupt in (
        lambda: target_file.write_bytes(gzip.compress(b"other\n")),
        target_file.unlink,
    ):
        corrupt()
        with pytest.raises(ValueError, match="doesn't match"):
            archive.verify()
