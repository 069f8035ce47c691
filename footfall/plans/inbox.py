"""Ingest unvalidated gzip uploads, deduplicating by content and quarantining corrupt files.

A run first records each new file's outcome under a load number, then applies the recorded
outcomes. The next run therefore resumes an interrupted load with the same files and outcomes, even
if more files have arrived since. New files are detected by key alone, and a load has few enough
keys to broadcast, so known files are never opened and file contents are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.decode import decode_lines
from footfall.operators.grouping import summarize
from footfall.operators.lookup import lookup_join, get_num_shuffle_partitions
from footfall.plans.steps import step
from footfall.schemas import (
    BIGINT,
    BINARY,
    INT,
    LOG_TABLE_SCHEMA,
    STRING,
    TIMESTAMP,
    columns,
)
from footfall.scratch import materialize, scratch_path, scratch_scope
from footfall.sources import datasets
from footfall.sources.objects import ObjectStore, extract_gzip_lines, is_valid_gzip
from footfall.sources.tables import StoredTable, log_table
from footfall.sources.text import LARGE_GZIP_BYTES
from footfall.storage import Storage

FILES_PER_LOAD = 50_000

FILE_OUTCOMES_SCHEMA = columns(
    object_key=STRING, size=INT, digest=BINARY, outcome=STRING, copy_of=STRING, load=INT
)
LEDGER_SCHEMA = columns(
    object_key=STRING,
    outcome=STRING,
    copy_of=STRING,
    line_count=BIGINT,
    requests=BIGINT,
    load=INT,
)
DAMAGED_FILES_SCHEMA = columns(
    object_key=STRING, modified_at=TIMESTAMP, body=BINARY, load=INT
)


@dataclass(frozen=True)
class _Uploads:
    """The uploaded ``files`` and the ``body`` expression that reads a file's contents."""

    files: DataFrame
    body: Column

    def opened(self, keys: DataFrame) -> DataFrame:
        """Return the files matching ``keys`` (at most ``FILES_PER_LOAD``) with their contents."""
        matched_files = self.files.join(
            F.broadcast(keys.select("object_key")), "object_key", "semi"
        )
        return matched_files.withColumn("body", self.body)


class Inbox:
    """Loads uploads under ``prefix`` into a log table, storing ingestion state under ``path``."""

    def __init__(self, logs: StoredTable, path: str, prefix: str = "inbox/"):
        self.logs = logs
        self.prefix = prefix
        self.ledger = StoredTable(logs.spark, f"{path}/ledger", LEDGER_SCHEMA, "load")
        self.quarantine = StoredTable(
            logs.spark, f"{path}/quarantine", DAMAGED_FILES_SCHEMA, "load"
        )
        self._verdicts = StoredTable(
            logs.spark, f"{path}/verdicts", FILE_OUTCOMES_SCHEMA, "load"
        )

    def ingest(self, objects: DataFrame) -> None:
        """Ingest the gzip files in ``objects`` whose keys no previous run has processed."""
        self._ingest(objects, F.col("body"))

    def ingest_folder(self, root: str) -> None:
        """Ingest the files under ``root``, including hidden and empty files."""
        store = ObjectStore(Storage(self.logs.spark, root).qualified(root))
        with scratch_scope():
            listing = store.files(self.logs.spark, self.prefix)
            # The listing is small, so without repartitioning a single task would read every file.
            files = listing.repartition(
                get_num_shuffle_partitions(listing), "object_key"
            )
            self._ingest(files, store.examine(lambda file, _: file.read(), BINARY))

    def _ingest(self, objects: DataFrame, body: Column) -> None:
        with step(f"loading {self.prefix} into {self.logs.path}"):
            key = F.col("object_key")
            gzip_files = objects.filter(
                key.startswith(self.prefix) & key.endswith(".gz")
            )
            uploads = _Uploads(gzip_files, body)
            self._verdicts.finish_pending()
            load_number = max(map(int, self._verdicts.partitions()), default=0)
            if load_number and not self.ledger.has_applied(self._name(load_number)):
                self._carry_out(uploads, load_number)
            while self._decide(uploads, load_number := load_number + 1):
                self._carry_out(uploads, load_number)

    def _decide(self, uploads: _Uploads, load_number: int) -> bool:
        """Record outcomes for the oldest batch of new files. Return whether there were any."""
        known_files = self._verdicts.read()
        new_files = uploads.files.select("modified_at", "object_key").join(
            known_files, "object_key", "anti"
        )
        batch = materialize(
            new_files.orderBy("modified_at", "object_key").limit(FILES_PER_LOAD)
        )
        if batch.isEmpty():
            return False
        digest = F.when(is_valid_gzip("body"), F.unhex(F.sha2("body", 256))).alias(
            "digest"
        )
        size = F.octet_length("body").alias("size")
        files = uploads.opened(batch)
        file_digests = materialize(
            files.select("object_key", "modified_at", size, digest)
        )
        # Previously loaded files get a null modified_at, so they sort before any new duplicate.
        loaded_files = known_files.filter("outcome = 'loaded'").select(
            "object_key", "digest"
        )
        originals = summarize(
            file_digests.filter("digest IS NOT NULL").unionByName(
                loaded_files, allowMissingColumns=True
            ),
            ["digest"],
            original="min(struct(modified_at, object_key)).object_key",
        )
        outcomes = lookup_join(file_digests, originals, ["digest"], "left").selectExpr(
            "object_key",
            "size",
            "digest",
            """CASE WHEN digest IS NULL THEN 'damaged' WHEN original = object_key THEN 'loaded'
                    ELSE 'duplicate' END AS outcome""",
            "nullif(original, object_key) AS copy_of",
            f"{load_number} AS load",
        )
        self._verdicts.append(outcomes, self._name(load_number))
        return True

    def _carry_out(self, uploads: _Uploads, load_number: int) -> None:
        """Apply a load's recorded outcomes. The ledger is written last, as the commit marker."""
        load_id = self._name(load_number)
        outcomes = self._verdicts.read([str(load_number)])
        lines = extract_gzip_lines(
            uploads.opened(outcomes.filter("outcome = 'loaded'"))
        )
        if not outcomes.filter(F.col("size") > LARGE_GZIP_BYTES).isEmpty():
            # Gzip is not splittable, so rebalance after decompression to parse in parallel.
            lines = lines.hint("rebalance", "value")
        decoded = materialize(
            decode_lines(lines, "object_key", "day", *LOG_TABLE_SCHEMA.names)
        )
        self.logs.append(decoded.filter("day IS NOT NULL"), load_id)
        damaged_files = uploads.opened(outcomes.filter("outcome = 'damaged'"))
        self.quarantine.append(
            damaged_files.withColumn("load", F.lit(load_number)), load_id, shuffle=False
        )
        counts = summarize(
            decoded, ["object_key"], line_count="count(*)", requests="count(day)"
        )
        self.ledger.append(
            outcomes.join(counts, "object_key", "left").fillna(0), load_id
        )

    def _name(self, load_number: int) -> str:
        return f"{self.prefix}{load_number}"


def ingest_inbox_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploads under inbox/ and return the ledger of file outcomes and line counts."""
    path = scratch_path(spark, "inbox")
    inbox = Inbox(log_table(spark, f"{path}/user_logs"), path)
    inbox.ingest(datasets.log_objects(spark, data_dir))
    return inbox.ledger.read().drop("load")
