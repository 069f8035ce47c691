"""Readers for files that Spark skips or misreads, and for gzip data in binary columns.

Spark skips hidden and empty files, selects a codec by extension alone, and either fails on a
corrupt file or keeps its readable prefix. These Arrow functions list, validate and decompress files
on the executors, in bounded chunks.
"""

from __future__ import annotations

import bz2
import codecs
import io
import sys
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from footfall.scratch import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum directories a task lists beyond its input batch. The rest are deferred to the next round.
FURTHER_FOLDERS = 64
_COMPRESSED_CHUNK_BYTES = 1 << 15
_DECOMPRESSED_CHUNK_BYTES = 1 << 20
_GZIP, _ZLIB = 31, 15


class ObjectStore:
    """Lists and reads files under the qualified path ``root``. Object keys are relative to it."""

    def __init__(self, root: str):
        self._uri = quote(root.rstrip("/").replace("s3a://", "s3://", 1), safe="/:@")

    def files(self, spark: SparkSession, prefix: str) -> DataFrame:
        """Recursively list the files under ``prefix`` (``object_key``, ``size``, ``modified_at``).

        The listing is materialized eagerly. A small tree needs only one task. Directories that a
        task doesn't reach are repartitioned, so large subtrees are listed in parallel at any depth.
        """
        dirs_df = spark.range(1, numPartitions=1).select(
            F.lit(prefix.strip("/")).alias("object_key"),
            F.lit(None).cast("long").alias("size"),
            F.lit(None).cast("timestamp").alias("modified_at"),
        )
        file_dfs = []
        while True:
            entries_df = materialize(
                dirs_df.mapInArrow(self._open_folders, dirs_df.schema)
            )
            file_dfs.append(entries_df.where("size IS NOT NULL"))
            pending_dirs_df = entries_df.where("size IS NULL")
            num_tasks = min(
                pending_dirs_df.count(), spark.sparkContext.defaultParallelism
            )
            if not num_tasks:
                return reduce(DataFrame.union, file_dfs)
            dirs_df = pending_dirs_df.repartition(num_tasks)

    def examine(
        self, func: Callable[[pa.NativeFile, str], object], return_type: DataType
    ) -> Column:
        """Return a column that applies ``func(file, key)`` to the file at each ``object_key``."""
        arrow_type = to_arrow_type(return_type)

        def apply_to_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for keys in batches:
                for key, file in self._opened(keys):
                    yield pa.array([func(file, key)], arrow_type)

        return F.arrow_udf(apply_to_files, return_type)("object_key")

    def lines(self, files_df: DataFrame) -> DataFrame:
        """Read one row (``object_key``, ``value``) per line of each file. Fail on corrupt files."""

        def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key, file in self._opened(batch["object_key"]):
                    yield from _iter_line_batches(key, read_file_chunks(file, key))

        return files_df.select("object_key").mapInArrow(
            read_lines, "object_key string, value string"
        )

    def _opened(self, keys: pa.Array) -> Iterator[tuple[str, pa.NativeFile]]:
        filesystem, base_path = pa.fs.FileSystem.from_uri(self._uri)
        for key in keys.to_pylist():
            with filesystem.open_input_file(f"{base_path}/{key}") as file:
                yield key, file

    def _open_folders(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield files breadth-first, followed by any unvisited directories with a null size."""
        filesystem, base_path = pa.fs.FileSystem.from_uri(self._uri)

        def to_object_key(entry: pa.fs.FileInfo) -> str:
            return entry.path[len(base_path) + 1 :]

        for batch in batches:
            pending_dirs = deque(batch["object_key"].to_pylist())
            for _ in range(len(batch) + FURTHER_FOLDERS):
                if not pending_dirs:
                    break
                path = f"{base_path}/{pending_dirs.popleft()}".rstrip("/")
                entries = filesystem.get_file_info(
                    pa.fs.FileSelector(path, allow_not_found=True)
                )
                pending_dirs.extend(
                    to_object_key(e)
                    for e in entries
                    if e.type == pa.fs.FileType.Directory
                )
                if rows := [
                    (to_object_key(e), e.size, e.mtime) for e in entries if e.is_file
                ]:
                    yield pa.record_batch(list(zip(*rows)), batch.schema)
            nulls = [None] * len(pending_dirs)
            yield pa.record_batch([list(pending_dirs), nulls, nulls], batch.schema)


def read_file_chunks(file: pa.NativeFile, name: str) -> Iterator[bytes]:
    """Yield a file's content in chunks, decompressing it if needed.

    A lowercase .gz extension always means gzip. Otherwise, .gz, .bz2 and .deflate files
    (case-insensitive) are decompressed only if the header matches the extension. Raises ValueError
    if the file is corrupt or unreadable.
    """
    header, lower_name = file.read(4), name.lower()
    file.seek(0)
    try:
        if (
            name.endswith(".gz")
            or lower_name.endswith(".gz")
            and header.startswith(b"\x1f\x8b")
        ):
            yield from _decompress_chunks(file, _GZIP)
        elif lower_name.endswith(".deflate") and _has_zlib_header(header):
            yield from _decompress_chunks(file, _ZLIB)
        elif (
            lower_name.endswith(".bz2")
            and header.startswith(b"BZh")
            and header[3:].isdigit()
        ):
            yield from iter(
                partial(bz2.open(file).read, _DECOMPRESSED_CHUNK_BYTES), b""
            )
        else:
            yield from iter(partial(file.read, _DECOMPRESSED_CHUNK_BYTES), b"")
    except (zlib.error, EOFError, OSError) as error:
        raise ValueError(f"damaged or unreadable file {name}: {error}") from error


def is_valid_gzip(body: Column | str) -> Column:
    """Check that ``body`` consists of one or more complete gzip members with valid checksums."""

    def validate_bodies(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_is_valid_gzip_body(body.as_buffer()) for body in bodies], pa.bool_()
        )

    return F.arrow_udf(validate_bodies, "boolean")(body)


def extract_gzip_lines(objects_df: DataFrame) -> DataFrame:
    """Return one row (``object_key``, ``value``) per line. Each ``body`` must be valid gzip."""

    def decompress_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, body in zip(*batch.columns):
                yield from _iter_line_batches(
                    key.as_py(),
                    _decompress_chunks(pa.BufferReader(body.as_buffer()), _GZIP),
                )

    bodies_df = objects_df.select("object_key", "body")
    return bodies_df.mapInArrow(decompress_lines, "object_key string, value string")


def _has_zlib_header(header_bytes: bytes) -> bool:
    """Check for the deflate method, no preset dictionary and a header value divisible by 31."""
    header = int.from_bytes(header_bytes[:2])
    return header & 0x8F20 == 0x0800 and header % 31 == 0


def _is_valid_gzip_body(body: pa.Buffer) -> bool:
    try:
        deque(_decompress_chunks(pa.BufferReader(body), _GZIP), maxlen=0)
    except (zlib.error, EOFError):
        return False
    return True


def _decompress_chunks(file: pa.NativeFile, wbits: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(wbits)
    while compressed := decompressor.unused_data or file.read(_COMPRESSED_CHUNK_BYTES):
        if decompressor.eof:
            decompressor = zlib.decompressobj(wbits)
        yield decompressor.decompress(compressed)
    if not decompressor.eof:
        raise EOFError("it ends too early")


def _iter_line_batches(key: str, chunks: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    def build_batch(values: list[str]) -> pa.RecordBatch:
        return pa.record_batch(
            {"object_key": pa.repeat(key, len(values)), "value": values}
        )

    decoder = io.IncrementalNewlineDecoder(
        codecs.getincrementaldecoder("utf-8")("replace"), True
    )
    partial_line = ""
    for chunk in chunks:
        *lines, partial_line = (partial_line + decoder.decode(chunk)).split("\n")
        if lines:
            yield build_batch(lines)
    if remainder := partial_line + decoder.decode(b"", True):
        yield build_batch(remainder.removesuffix("\n").split("\n"))
