"""Archive the collector's raw lines as gzip files, with a manifest for integrity checks."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from footfall.functions.times import to_utc_date
from footfall.plans.steps import step
from footfall.schemas import BIGINT, DATE, STRING, columns
from footfall.scratch import materialize, scratch_path
from footfall.sources import datasets
from footfall.sources.objects import ObjectStore, read_file_chunks
from footfall.sources.tables import StoredTable, empty_dataframe
from footfall.storage import Storage

# Pickle the task functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MEASURES = {"line_count": BIGINT, "text_bytes": BIGINT, "sha256": STRING}
MANIFEST_SCHEMA = columns(
    server=STRING, arrival_day=DATE, object_key=STRING, **_MEASURES
)

_FILE_KEYS = ("arrival_day", "origin")


class Archive:
    """The gzip files under ``path``/lines, one per server and arrival day, and their ``manifest``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = Storage(spark, path).qualified(path)
        self.manifest = StoredTable(
            spark,
            f"{path}/manifest",
            MANIFEST_SCHEMA,
            "arrival_day",
            small_partitions=True,
        )

    def replace(self, lines: DataFrame) -> None:
        """Overwrite the archive with the non-null ``lines``, in arrival order.

        The manifest is cleared before any file changes and stays empty until all files are
        verified. Each file is a single stream, so one task writes it, holding one batch at a time.
        Raises ``ValueError`` if the ``lines`` directory contains unrelated content.
        """
        for name in Storage(self._spark, self._path).names(f"{self._path}/lines"):
            if not name.startswith(("arrival_day=", "_", ".")):
                raise ValueError(
                    f"refusing to replace {self._path}/lines: it holds {name}"
                )
        with step(f"archiving lines in {self._path}"):
            sorted_lines = _partition_by_file(lines)
            expected_stats = materialize(_compute_expected_file_stats(sorted_lines))
            if self.manifest.exists():
                self.manifest.replace(empty_dataframe(self._spark, MANIFEST_SCHEMA))
            writer = (
                sorted_lines.select(*_FILE_KEYS, "value")
                .write.partitionBy(*_FILE_KEYS)
                .mode("overwrite")
            )
            writer.option("partitionOverwriteMode", "static").text(
                f"{self._path}/lines", "gzip"
            )

            actual_stats = materialize(self._stored_files())
            folder = F.substring_index("object_key", "/", 3)
            object_keys = actual_stats.select("object_key", folder.alias("folder"))
            manifest_entries = materialize(
                expected_stats.join(object_keys, "folder", "left")
            )
            _require_match(manifest_entries, actual_stats)
            self.manifest.replace(manifest_entries)

    def verify(self) -> None:
        """Raise unless the stored files and their contents match the manifest exactly."""
        with step(f"verifying the archive {self._path}"):
            _require_match(self.manifest.read(), self._stored_files())

    def _stored_files(self) -> DataFrame:
        store = ObjectStore(self._path)
        num_partitions = self._spark.sparkContext.defaultParallelism
        files = store.files(self._spark, "lines").where(
            F.col("object_key").endswith(".gz")
        )
        stats_col = store.examine(
            lambda *file_args: _compute_file_stats(read_file_chunks(*file_args)),
            columns(**_MEASURES),
        )
        with_stats = files.repartition(num_partitions, "object_key").withColumn(
            "measures", stats_col
        )
        return with_stats.select("object_key", "measures.*")


def archive_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw lines as one gzip file per server and arrival day, and return the manifest."""
    archive = Archive(spark, scratch_path(spark, "archive"))
    archive.replace(datasets.access_lines(spark, data_dir))
    return archive.manifest.read()


def _partition_by_file(lines: DataFrame) -> DataFrame:
    """Partition the non-null lines by output file and sort each file's lines by arrival."""
    # Server names are arbitrary text, so sanitize the folder name and add a hash to keep it unique.
    origin_sql = (
        "left(regexp_replace(server, '[^A-Za-z0-9-]', '_'), 40) || '-' || sha(server)"
    )
    with_file_keys = lines.where("value IS NOT NULL").withColumns(
        {
            "arrival_day": to_utc_date("received_at"),
            "origin": F.expr(f"coalesce({origin_sql}, 'none')"),
        }
    )
    return with_file_keys.repartition(*_FILE_KEYS).sortWithinPartitions(
        *_FILE_KEYS, "received_at", "line_id"
    )


def _compute_expected_file_stats(sorted_lines: DataFrame) -> DataFrame:
    """Compute each file's line count, size and checksum from its lines, before writing."""
    schema = columns(folder=STRING, server=STRING, arrival_day=DATE, **_MEASURES)
    arrow_schema = to_arrow_schema(schema)

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, bytes]]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["folder"]).run_ends.to_pylist()
            for start, end in zip([0, *run_ends], run_ends):
                (file_info,) = batch[start : start + 1].drop_columns("text").to_pylist()
                yield file_info, b"".join(batch["text"][start:end].to_pylist())

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_info, chunks in groupby(iter_file_chunks(batches), itemgetter(0)):
            row = file_info | _compute_file_stats(chunk for _, chunk in chunks)
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    return sorted_lines.selectExpr(
        "concat('lines/arrival_day=', string(arrival_day), '/origin=', origin) AS folder",
        "server",
        "arrival_day",
        r"binary(value || '\n') AS text",
    ).mapInArrow(compute_stats, schema)


def _compute_file_stats(text: Iterable[bytes]) -> dict:
    line_count, byte_count, digest = 0, 0, sha256()
    for chunk in text:
        line_count = line_count + chunk.count(b"\n")
        byte_count = byte_count + len(chunk)
        digest.update(chunk)
    return {
        "line_count": line_count,
        "text_bytes": byte_count,
        "sha256": digest.hexdigest(),
    }


def _require_match(manifest_entries: DataFrame, file_stats: DataFrame) -> None:
    expected, actual = (
        df.select("object_key", F.struct(*_MEASURES).alias(name))
        for name, df in {"stated": manifest_entries, "found": file_stats}.items()
    )
    mismatch = (
        expected.join(actual, "object_key", "full")
        .where("NOT stated <=> found")
        .first()
    )
    if mismatch:
        raise ValueError(
            f"the archive doesn't match its manifest: {mismatch.asDict(True)}"
        )
