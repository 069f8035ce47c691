"""Partitioned tables in the Hive-style ``column=value`` layout, readable by any Spark reader.

Each change writes its data files once, to a staging directory, so a failed write leaves the table
unchanged. Publishing only renames files, and if it is interrupted ``read`` still returns the
complete new table. Rows are deleted only through a Spark overwrite of their directory. Concurrent
writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from fnmatch import fnmatch
from functools import partial, reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.concurrency import run_concurrently
from footfall.operators.grouping import summarize
from footfall.operators.lookup import lookup_join
from footfall.schemas import LOG_TABLE_SCHEMA, STRING, columns
from footfall.sources.journal import NOTHING, PARTITIONS, TABLE, Change, Journal
from footfall.storage import Storage

DELTA = "delta"

# Spark's directory name for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Metadata directories where Delta, Hudi, Iceberg and Spark's file sink track the active files.
_TRANSACTION_LOGS = frozenset({"_delta_log", ".hoodie", "metadata", "_spark_metadata"})
_SCRATCH_DATABASE = "spark_catalog.default"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def collect_partition_values(df: DataFrame, partition_col: Column) -> list[str]:
    """Collect the distinct values as sorted strings. The partition count bounds the result size."""
    return sorted(
        row[0] for row in df.select(partition_col.cast("string")).distinct().collect()
    )


class StoredTable:
    """A table at ``path``, partitioned by a non-null column.

    Partitions are identified by their string value. Set ``small_partitions`` if partitions have few
    rows regardless of traffic, as in a top-N report. The 'delta' format requires the Delta
    connector and supports only reads and full replacement; use Delta SQL for other changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str,
        file_format: str = "parquet",
        *,
        write_options: Mapping[str, str] | None = None,
        small_partitions: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.file_format = file_format
        self._write_options = dict(write_options or {})
        self._small_partitions = small_partitions
        self._storage = Storage(spark, self.path)
        self._journal = Journal(self._storage, self.path)

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return self._storage.exists(self.path)

    def partitions(self) -> list[str]:
        """Return the sorted partition values that have a directory."""
        return sorted(self._folders(self.path))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in any others."""
        if self.file_format == DELTA and partitions is None:
            return (
                self.spark.read.format(DELTA).load(self.path).select(*self.schema.names)
            )
        return self._scan(partitions, {})

    def files(self) -> DataFrame:
        """Return one row per data file with its partition value, ``file`` and ``row_count``."""
        df = self._scan(None, {"file": "_metadata.file_path"})
        return summarize(df, [self.partition_by, "file"], row_count="count(*)")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, discarding all previous partitions and columns.

        Raises ValueError if the directory contains anything other than table files.
        """
        if self.file_format == DELTA:
            self._writer(self._clustered(df)).option("overwriteSchema", True).save(
                self.path
            )
            return
        self._refuse_foreign_content()
        self.finish_pending()
        self._commit(Change(uuid.uuid4().hex, self._stage(self._clustered(df)), TABLE))

    def replace_partitions(
        self, df: DataFrame, superseded: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``superseded``.

        This is idempotent. Use it for data that can be recomputed without reading this table;
        otherwise use ``rewrite``.
        """
        self.finish_pending()
        old_files = self._contents(superseded)
        self._writer(self._clustered(df), "dynamic").save(self.path)
        # Every write generates new file names, so unchanged names mean a partition wasn't written.
        self._drop(
            [
                value
                for value, files in self._contents(old_files).items()
                if files == old_files[value]
            ]
        )

    def append(self, df: DataFrame, load_id: str, *, shuffle: bool = True) -> list[str]:
        """Append ``df`` unless ``load_id`` was already applied, and return the load's partitions.

        With ``shuffle=False`` each task writes its own rows, which suits very large rows.
        """
        self.finish_pending()
        change = self._journal.applied(load_id)
        if change is None:
            output_df = (
                self._clustered(df) if shuffle else df.select(*self.schema.names)
            )
            change = Change(load_id, self._stage(output_df), NOTHING)
            self._commit(change)
        return change.partitions

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[str],
        change_name: str | None = None,
        *,
        unchanged: DataFrame | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, dropping any that receive no rows.

        ``df`` may be derived from this table if it was read after ``finish_pending``. No data is
        lost on interruption, and a change with a ``change_name`` is applied only once. The
        ``unchanged`` rows of those partitions are copied without a shuffle.
        """
        if self._journal.pending():
            raise RuntimeError(
                f"{self.path} was read while a change to it was unfinished"
            )
        if not partitions or (change_name and self.has_applied(change_name)):
            return
        output_df = self._clustered(df)
        if unchanged is not None:
            output_df = output_df.union(unchanged.select(*self.schema.names))
        self._stage(output_df)
        self._commit(
            Change(change_name or uuid.uuid4().hex, sorted(partitions), PARTITIONS)
        )

    def repack(self, partitions: Collection[str], rows_per_file: int) -> None:
        """Compact each given partition into the fewest files of at most ``rows_per_file`` rows."""
        self.finish_pending()
        if partitions:
            self._stage(self._packed(partitions, rows_per_file), rows_per_file)
            self._commit(Change(uuid.uuid4().hex, sorted(partitions), PARTITIONS))

    def drop_partitions(
        self, partitions: Collection[str], change_name: str | None = None
    ) -> None:
        """Drop the given partitions, leaving all others untouched."""
        self.finish_pending()
        self.rewrite(empty_dataframe(self.spark, self.schema), partitions, change_name)

    def has_applied(self, change_name: str) -> bool:
        """Return whether the named load or change has been fully applied."""
        return self._journal.applied(change_name) is not None

    def finish_pending(self) -> None:
        """Roll forward any change committed by an interrupted run and clear leftover staged files."""
        if self.file_format == DELTA:
            raise ValueError("a Delta table can only be read or replaced here")
        change = self._journal.pending()
        if change:
            self._publish(change)
        self._blank(self._journal.pending_rows)

    def check_columns(self) -> None:
        """Refuse stored files that lack a column, or that only a transaction log makes a table."""
        transaction_logs = _TRANSACTION_LOGS.intersection(
            self._storage.names(self.path)
        )
        if transaction_logs and self.file_format != DELTA:
            raise ValueError(
                f"{self.path} is no plain table: {min(transaction_logs)} is a transaction log"
            )
        stored_cols = [] if self._journal.pending() else self._stored_columns()
        missing_cols = [
            name
            for name in self.schema.names
            if stored_cols and name not in stored_cols
        ]
        if missing_cols:
            raise ValueError(
                f"the table {self.path} lacks the columns {', '.join(missing_cols)}"
            )

    def _stored_columns(self) -> list[str]:
        """Infer column names from one partition to avoid a full listing. Empty if no files exist."""
        if self.file_format == DELTA:
            return self.spark.read.load(self.path, DELTA).columns
        partition_paths = [
            f"{self.path}/{name}" for name in sorted(self._folders(self.path).values())
        ]
        for path in partition_paths or [self.path]:
            if not all(
                name.startswith(("_", ".")) for name in self._storage.names(path)
            ):
                file_cols = self.spark.read.load(path, self.file_format).columns
                return [*file_cols, self.partition_by] if partition_paths else file_cols
        return []

    def _stage(self, df: DataFrame, rows_per_file: int = 0) -> list[str]:
        """Write the data files to the staging directory and return their partition values."""
        writer = self._writer(df).option("maxRecordsPerFile", rows_per_file)
        writer.save(self._journal.pending_rows)
        return sorted(self._folders(self._journal.pending_rows))

    def _commit(self, change: Change) -> None:
        self._journal.begin(change)
        self._publish(change)
        self._storage.remove_working_copy(self._journal.pending_rows)

    def _publish(self, change: Change) -> None:
        """Move the staged files into the table. Safe to retry after a failure at any step."""
        if change.replaces != NOTHING and not self._journal.is_cleared():
            self._clear(change)
            self._journal.mark_cleared()
        self._move_in()
        if change.replaces != NOTHING:
            self._keep_readable()
        self._journal.end(change)

    def _clear(self, change: Change) -> None:
        if change.replaces == TABLE:
            self._blank(self.path)
            return
        partition_dirs = self._folders(self.path)
        staged_dirs = self._folders(self._journal.pending_rows)
        to_clear = partition_dirs.keys() & set(change.partitions)
        paths = (
            f"{self.path}/{partition_dirs[value]}"
            for value in to_clear & staged_dirs.keys()
        )
        run_concurrently(self.spark, (partial(self._blank, path) for path in paths))
        self._drop(sorted(to_clear - staged_dirs.keys()))

    def _move_in(self) -> None:
        self._storage.make_folder(self.path)
        existing_names = set(self._storage.names(self.path))
        for dir_name in self._storage.names(self._journal.pending_rows):
            source = f"{self._journal.pending_rows}/{dir_name}"
            target = f"{self.path}/{dir_name}"
            if "=" not in dir_name:
                continue
            if dir_name not in existing_names:
                self._storage.move(source, target)
                continue
            for file_name in self._storage.names(source):
                self._storage.move(f"{source}/{file_name}", f"{target}/{file_name}")

    def _blank(self, directory: str) -> None:
        """Delete a directory's files by overwriting it with an empty DataFrame."""
        if self._storage.names(directory):
            self._writer(empty_dataframe(self.spark, self.schema)).option(
                _SUCCESS_MARKER_SETTING, False
            ).save(directory)

    def _drop(self, partitions: list[str]) -> None:
        """Overwrite each partition with an empty result so that Spark removes its directory."""
        if not partitions:
            return
        # Only SQL can target a partition that receives no rows. Use a temporary external table
        # with just these partitions registered, so the others are never listed.
        temp_table = f"{_SCRATCH_DATABASE}.footfall_{uuid.uuid4().hex}"
        partition_spec = f" PARTITION (`{self.partition_by}` = ?)"
        values = [value or _HIVE_DEFAULT_PARTITION for value in partitions]
        try:
            self.spark.sql(
                f"""CREATE EXTERNAL TABLE {temp_table} (nothing INT) USING parquet
                    OPTIONS (partitionOverwriteMode 'static')
                    PARTITIONED BY (`{self.partition_by}` STRING) LOCATION ?""",
                [self._storage.qualified(self.path)],
            )
        except (AnalysisException, Py4JJavaError):
            # Without CREATE TABLE permission, still delete the rows but leave empty directories.
            partition_dirs = self._folders(self.path)
            clear_tasks = (
                partial(self._blank, f"{self.path}/{partition_dirs[value]}")
                for value in partitions
            )
            run_concurrently(self.spark, clear_tasks)
            return
        try:
            self.spark.sql(
                f"ALTER TABLE {temp_table} ADD{partition_spec * len(values)}", values
            )
            for value in values:
                self.spark.sql(
                    f"INSERT OVERWRITE {temp_table}{partition_spec} SELECT 0 WHERE false",
                    [value],
                )
        finally:
            self.spark.sql(f"DROP TABLE {temp_table}")

    def _keep_readable(self) -> None:
        """Write a zero-row file to an empty table so other readers can infer its schema."""
        if not any("=" in name for name in self._storage.names(self.path)):
            empty_df = empty_dataframe(self.spark, self.schema).drop(self.partition_by)
            writer = empty_df.write.format(self.file_format).options(
                **self._write_options
            )
            writer.save(f"{self.path}/{self.partition_by}={_HIVE_DEFAULT_PARTITION}")

    def _refuse_foreign_content(self) -> None:
        for name in self._storage.names(self.path):
            is_data = "=" in name or fnmatch(name, f"part-*.{self.file_format}*")
            if name in _TRANSACTION_LOGS or not (
                is_data or name.startswith(("_", "."))
            ):
                raise ValueError(
                    f"refusing to replace {self.path}: {name} is not a table's file"
                )

    def _scan(
        self, partitions: Collection[str] | None, extra_cols: Mapping[str, str]
    ) -> DataFrame:
        select_exprs = {name: f"`{name}`" for name in self.schema.names} | dict(
            extra_cols
        )
        if self.schema[self.partition_by].dataType == STRING:
            # Spark reads an empty-string partition value back as null.
            select_exprs[self.partition_by] = f"coalesce(`{self.partition_by}`, '')"
        scan_dfs = [
            self.spark.read.load(
                paths, self.file_format, self.schema, **options
            ).selectExpr(*(f"{sql} AS `{name}`" for name, sql in select_exprs.items()))
            for paths, options in self._places(partitions)
            if paths
        ]
        if scan_dfs:
            return reduce(DataFrame.union, scan_dfs)
        extra_schema = columns(**dict.fromkeys(extra_cols, STRING))
        return empty_dataframe(
            self.spark, StructType(self.schema.fields + extra_schema.fields)
        )

    def _places(
        self, partitions: Collection[str] | None
    ) -> list[tuple[list[str], dict[str, str]]]:
        """Return the paths that hold committed data, grouped by their reader options."""

        def resolve_paths(
            root: str, exclude: Collection[str] = ()
        ) -> tuple[list[str], dict[str, str]]:
            partition_dirs = self._folders(root)
            selected = (
                partition_dirs.keys()
                if partitions is None
                else partition_dirs.keys() & set(partitions)
            )
            return [f"{root}/{partition_dirs[v]}" for v in selected - set(exclude)], {
                "basePath": root
            }

        change = self._journal.pending()
        if change is None:
            is_full_scan = partitions is None and self.exists()
            return [([self.path], {}) if is_full_scan else resolve_paths(self.path)]
        staged = resolve_paths(self._journal.pending_rows)
        if change.replaces == NOTHING or self._journal.is_cleared():
            return [staged, resolve_paths(self.path)]
        if change.replaces == PARTITIONS:
            return [staged, resolve_paths(self.path, exclude=change.partitions)]
        return [staged]

    def _contents(self, partitions: Collection[str]) -> dict[str, set[str]]:
        """Map each given partition to its file names, skipping those without a directory."""
        partition_dirs = self._folders(self.path)
        paths = {
            value: f"{self.path}/{partition_dirs[value]}"
            for value in partitions
            if value in partition_dirs
        }
        return {value: set(self._storage.names(path)) for value, path in paths.items()}

    def _folders(self, parent: str) -> dict[str, str]:
        """Map each partition value under ``parent`` to its directory name."""
        prefix = f"{self.partition_by}="
        names = (
            name for name in self._storage.names(parent) if name.startswith(prefix)
        )
        escaped = {name.removeprefix(prefix): name for name in names}
        return {
            "" if value == _HIVE_DEFAULT_PARTITION else unquote(value): name
            for value, name in escaped.items()
        }

    def _writer(self, df: DataFrame, overwrite_mode: str = "static") -> DataFrameWriter:
        writer = df.write.format(self.file_format).partitionBy(self.partition_by)
        options = {"partitionOverwriteMode": overwrite_mode, **self._write_options}
        return writer.mode("overwrite").options(**options)

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows to limit the file count, coalescing small partitions and splitting large ones."""
        df = df.select(*self.schema.names)
        if self._small_partitions:
            # Rebalancing by size would leave a single task writing every file. Hashing the column
            # stops Spark from reusing an earlier shuffle on the same column instead of this one.
            parallelism = self.spark.sparkContext.defaultParallelism
            return df.repartition(parallelism, F.xxhash64(self.partition_by))
        aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        return df.hint("rebalance", self.partition_by) if aqe_enabled else df

    def _packed(self, partitions: Collection[str], rows_per_file: int) -> DataFrame:
        """Assign each partition's rows to full output files by their position in the stored files."""
        partition_col = self.partition_by
        position_cols = {"_file": "_metadata.file_path", "_at": "_metadata.row_index"}
        indexed_df = self._scan(partitions, position_cols)
        offsets_df = summarize(
            indexed_df, [partition_col, "_file"], size="count(*)"
        ).selectExpr(
            "_file",
            f"sum(size) OVER (PARTITION BY `{partition_col}` ORDER BY _file) - size AS _shift",
        )
        file_number = F.expr(f"(_at + _shift) div {rows_per_file:d}")
        numbered_df = lookup_join(indexed_df, offsets_df, ["_file"]).withColumn(
            "_number", file_number
        )
        return numbered_df.repartition(partition_col, "_number").select(
            *self.schema.names
        )


def log_table(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> StoredTable:
    """Return the six-column log table at ``path``, partitioned by date."""
    return StoredTable(spark, path, LOG_TABLE_SCHEMA, "date", file_format)


def existing_log_table(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> StoredTable:
    """Like ``log_table``, but raise if the path is missing or holds an incompatible table."""
    table = log_table(spark, path, file_format)
    if not table.exists():
        raise FileNotFoundError(f"there is no log table at {path}")
    table.check_columns()
    return table
