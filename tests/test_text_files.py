"""Tests for reading log files. All test data, including the corrupt files, is synthetic."""

from __future__ import annotations

import bz2
import gzip
import zlib

import pytest

from footfall.sources.text import read_gzip_files, read_log_folder
from tests.samples import collect_sorted_rows, write_files

GZIP_CONTENT = gzip.compress(b"".join(b"line %d\n" % number for number in range(500)))
CORRUPT_GZIP_PAYLOADS = {
    "cut off": GZIP_CONTENT[: len(GZIP_CONTENT) // 2],
    "cut in the trailer": GZIP_CONTENT[:-3],
    "wrong checksum": GZIP_CONTENT[:-8] + bytes(4) + GZIP_CONTENT[-4:],
    "not gzip": b"plain text\n",
    "no bytes": b"",
}


def values(lines_df):
    return [row[-1] for row in collect_sorted_rows(lines_df)]


@pytest.mark.parametrize("large_gzip_bytes", [1, 10**9])
def test_reads_lines_from_visible_top_level_files(spark, tmp_path, large_gzip_bytes):
    files = {
        "a.log": b"1\n2\r\n3\r4\n\n",
        "b": b"5",
        "c.log.gz": gzip.compress(b"6\n7") + gzip.compress(b"7\n6\n"),
        "empty.log": b"",
        "empty.gz": gzip.compress(b""),
        "_hidden": b"x",
        ".hidden.gz": b"x",
        "below/d.log": b"x",
    }
    lines_df = read_log_folder(spark, write_files(tmp_path, files), large_gzip_bytes)
    assert values(lines_df) == ["", "1", "2", "3", "4", "5", "6", "6", "77"]


def test_unusual_extension_is_decompressed_only_if_content_matches(spark, tmp_path):
    file_codecs = {
        "a.GZ": gzip,
        "b.bz2": bz2,
        "c.BZ2": bz2,
        "d +%41.deflate": zlib,
        "_e.bz2": bz2,
    }
    files = {
        name: codec.compress(b"pac") + codec.compress(b"ked")
        for name, codec in file_codecs.items()
    }
    plain_names = [
        "f.GZ",
        "g.bz2",
        "h.Deflate",
        "i._COPYING_",
        "j.zst",
        "k.snappy",
        "l.lz4",
        "m.gzip",
    ]
    folder = write_files(
        tmp_path, files | dict.fromkeys(plain_names, b"plain\r\n") | {"n.bz2": b""}
    )
    assert values(read_log_folder(spark, folder)) == ["packed"] * 4 + ["plain"] * len(
        plain_names
    )


@pytest.mark.parametrize(
    ("name", "packer"), [("a.GZ", gzip), ("a.bz2", bz2), ("a.deflate", zlib)]
)
def test_read_fails_on_truncated_compressed_file(spark, tmp_path, name, packer):
    folder = write_files(tmp_path, {name: packer.compress(b"line")[:-3]})
    with pytest.raises(Exception, match="damaged"):
        collect_sorted_rows(read_log_folder(spark, folder))


def test_gzip_reader_preserves_byte_order_mark_regardless_of_filename(spark, tmp_path):
    bom_text = "\N{ZERO WIDTH NO-BREAK SPACE}x"
    texts = {"logs/_a.gz": bom_text, "logs/b.gz": bom_text, "logs/c.gz": "x"}
    root = write_files(
        tmp_path, {key: gzip.compress(text.encode()) for key, text in texts.items()}
    )
    assert collect_sorted_rows(read_gzip_files(spark, root, "logs/")) == list(
        texts.items()
    )


def test_invalid_utf8_decodes_to_replacement_characters(spark, tmp_path):
    body = b"a\xff\xfe b\xe2\x82 c\xed\xa0\x80 d\xf0\x9f\x98"
    folder = write_files(tmp_path, {"a.log": body, "a.gz": gzip.compress(body)})
    assert values(read_log_folder(spark, folder)) == [body.decode(errors="replace")] * 2


def test_reads_all_gzip_files_under_prefix_recursively(spark, tmp_path):
    included_keys = [
        "logs/a.gz",
        "logs/2024/01/b.log.gz",
        "logs/_c.gz",
        "logs/.d/e.gz",
        "logs/f +%41.gz",
    ]
    excluded_keys = [
        "logs/g.log",
        "logs/h.GZ",
        "logs/i.gz.tmp",
        "logs-old/j.gz",
        "logs/k.gz/l",
    ]
    root = write_files(
        tmp_path,
        dict.fromkeys(included_keys + excluded_keys, gzip.compress(b"x\r\n\nx")),
    )
    expected = sorted((key, value) for key in included_keys for value in ("x", "", "x"))
    assert collect_sorted_rows(read_gzip_files(spark, root, "logs/")) == expected


@pytest.mark.parametrize("further_folders", [0, 2])
def test_distributed_listing_finds_all_nested_files(
    spark, tmp_path, monkeypatch, further_folders
):
    monkeypatch.setattr("footfall.sources.objects.FURTHER_FOLDERS", further_folders)
    keys = ["logs/a.gz", *(f"logs/web/2024/{n % 3}/{n}/b.gz" for n in range(12))]
    root = write_files(tmp_path, dict.fromkeys(keys, gzip.compress(b"x")))
    (tmp_path / "logs/web/empty").mkdir()
    assert collect_sorted_rows(read_gzip_files(spark, root, "logs/")) == sorted(
        (key, "x") for key in keys
    )


@pytest.mark.parametrize("prefix", ["absent/", "plain/"])
def test_prefix_without_gzip_files_returns_no_rows(spark, tmp_path, prefix):
    lines_df = read_gzip_files(
        spark, write_files(tmp_path, {"plain/a.log": b"x"}), prefix
    )
    assert lines_df.columns == ["object_key", "value"]
    assert collect_sorted_rows(lines_df) == []


@pytest.mark.parametrize("damage", CORRUPT_GZIP_PAYLOADS)
def test_read_fails_on_corrupt_gzip_file(spark, tmp_path, damage):
    root = write_files(
        tmp_path,
        {"logs/good.gz": GZIP_CONTENT, "logs/bad.gz": CORRUPT_GZIP_PAYLOADS[damage]},
    )
    with pytest.raises(Exception, match="bad.gz|damaged"):
        collect_sorted_rows(read_log_folder(spark, f"{root}/logs"))
    with pytest.raises(Exception, match="bad.gz|damaged"):
        collect_sorted_rows(read_gzip_files(spark, root, "logs/"))
