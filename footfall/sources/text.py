"""Batch readers that load log files as lines.

Lines end at LF, CRLF or CR, and invalid UTF-8 is replaced with U+FFFD. A corrupt gzip file fails
the read, because silently loading part of a file would make every downstream count wrong.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from itertools import chain, islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.lookup import lookup_join
from footfall.schemas import BOOLEAN, STRING, columns
from footfall.scratch import Snapshot
from footfall.sources.objects import ObjectStore, read_file_chunks
from footfall.sources.tables import empty_dataframe
from footfall.storage import Storage

LARGE_GZIP_BYTES = 32 << 20

_FILES_PER_TASK = 1000
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false"}
# Names that Spark's readers skip, anywhere in a path.
_HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_/"
# Extensions other than .gz that make Spark skip a file or decompress it regardless of its content.
_CODECS = ("bz2", "deflate", "gzip", "lz4", "passthrough", "snappy", "zst", "zstd")
_CASE_INSENSITIVE_CODEC_GLOBS = (
    "".join(f"[{letter}{letter.upper()}]" for letter in name) for name in _CODECS
)
_MISREAD_FILES_GLOB = (
    f"[!_.]*.{{GZ,Gz,gZ,_COPYING_,{','.join(_CASE_INSENSITIVE_CODEC_GLOBS)}}}"
)


def read_log_folder(
    spark: SparkSession, directory: str, large_gzip_bytes: int = LARGE_GZIP_BYTES
) -> DataFrame:
    """Read lines (``value``) from a directory's plain and compressed files, skipping _* and .*.

    A lowercase .gz extension always means gzip. Otherwise, .gz, .bz2 and .deflate files
    (case-insensitive) are decompressed if the header matches, and all other files are plain text.
    Only files with extensions that Spark could mishandle fall back to the Python reader.

    Gzip is not splittable, so a single task has to decompress each file. Lines from large files are
    rebalanced immediately to spread the far more expensive decoding across the cluster.
    """
    _check_no_empty_gzip(spark, directory)
    storage = Storage(spark, directory)
    fallback_names = [
        path.rpartition("/")[2]
        for path in storage.glob(f"{directory}/{_MISREAD_FILES_GLOB}")
    ]
    file_name = F.col("_metadata.file_name")
    lines_df = (
        spark.read.options(**_STRICT_READ_OPTIONS)
        .text(directory)
        .filter(~_url_decode_path(file_name).isin(fallback_names))
    )
    is_large_gzip = file_name.endswith(".gz") & (
        F.col("_metadata.file_size") > large_gzip_bytes
    )
    unsplit_df = lines_df.filter(is_large_gzip).select("value")
    if fallback_names:
        key_rows = [
            (key,) for key in fallback_names if storage.is_file(f"{directory}/{key}")
        ]
        keys_df = spark.createDataFrame(key_rows, columns(object_key=STRING))
        unsplit_df = unsplit_df.union(
            ObjectStore(storage.qualified(directory)).lines(keys_df).select("value")
        )
    rebalanced_df = unsplit_df.hint("rebalance", "value")
    return (
        lines_df.filter(~is_large_gzip)
        .select("value")
        .union(rebalanced_df)
        .select(_sanitize_utf8())
    )


def read_gzip_files(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Recursively read lines from all *.gz files in the ``prefix`` directory under ``root``.

    Returns ``object_key`` (the path relative to ``root``) and ``value``, with no rows if no files
    match. Executors list the files and inspect their first bytes. Files that Spark would skip, or
    whose byte-order mark (BOM) it would strip, are read in Python; the rest are read in the JVM.
    """
    storage = Storage(spark, root)
    root = storage.qualified(root).rstrip("/")
    directory = storage.qualified(f"{root}/{prefix}")
    if not storage.exists(directory):
        return empty_dataframe(spark, columns(object_key=STRING, value=STRING))

    def has_bom(file: pa.NativeFile, key: str) -> bool:
        return (
            bytes(islice(chain.from_iterable(read_file_chunks(file, key)), 3))
            == BOM_UTF8
        )

    store = ObjectStore(root)
    files_df = store.files(spark, directory[len(root) :]).filter(
        F.col("object_key").endswith(".gz")
    )
    files_df = files_df.repartition(files_df.count() // _FILES_PER_TASK + 1)
    is_hidden = F.substr("object_key", F.lit(len(directory) - len(root) + 1)).rlike(
        _HIDDEN_PATH_PATTERN
    )
    fallback_keys = Snapshot(
        files_df.filter(is_hidden | store.examine(has_bom, BOOLEAN)).select(
            "object_key"
        )
    )

    reader = spark.read.options(
        **_STRICT_READ_OPTIONS, pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    lines_df = reader.text(directory).select(
        _relative_file_path(root).alias("object_key"), _sanitize_utf8()
    )
    if fallback_keys.rows.isEmpty():
        return lines_df
    return lookup_join(lines_df, fallback_keys, ["object_key"], "anti").union(
        store.lines(fallback_keys.rows)
    )


def _sanitize_utf8() -> Column:
    return F.expr("make_valid_utf8(value) AS value")


def _relative_file_path(root: str) -> Column:
    """Return each row's file path relative to ``root``. Spark reports it as an encoded URI."""
    slash_count = (
        root.count("/")
        if urlsplit(root).netloc
        else root.replace("///", "/").count("/")
    )
    file_path = F.col("_metadata.file_path")
    relative_path = F.substr(
        file_path, F.length(F.substring_index(file_path, "/", slash_count + 1)) + 2
    )
    return _url_decode_path(relative_path)


def _url_decode_path(path: Column) -> Column:
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(path.contains("%"), decoded).otherwise(path)


def _check_no_empty_gzip(spark: SparkSession, directory: str) -> None:
    """Reject zero-byte gzip files. Spark lists but never opens them, so it misses the corruption."""
    files_df = (
        spark.read.format("binaryFile")
        .load(directory, pathGlobFilter="*.gz")
        .select("length")
    )
    file_count = len(files_df._jdf.inputFiles())
    empty_count = file_count and file_count - files_df.filter("length > 0").count()
    if empty_count:
        raise ValueError(
            f"damaged gzip files in {directory}: {empty_count} of {file_count} have no bytes"
        )
