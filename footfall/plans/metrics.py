"""The four metric tables: the top five IP addresses and devices, per day and per rolling week."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.concurrency import run_concurrently
from footfall.operators.grouping import count_by
from footfall.operators.rolling import (
    WEEK,
    top_k_per_period,
    rolling_top_k,
    with_valid_day,
)
from footfall.plans.steps import step
from footfall.schemas import BIGINT, DATE, INT, STRING, columns
from footfall.scratch import materialize, scratch_path
from footfall.sources import datasets
from footfall.sources.tables import StoredTable, existing_log_table

TOP_K = 5
ENTITIES = ("ip_address", "device")
DAILY_COUNTS_SCHEMA = columns(date=STRING, kind=STRING, entity=STRING, value=BIGINT)


@dataclass(frozen=True)
class Metric:
    """A top-k ranking. Daily rankings use dates as stored; weekly rankings need valid dates."""

    name: str
    entity: str
    weekly: bool

    @property
    def period(self) -> str:
        """The partition column. A weekly table's ``timestamp`` is the window's end date."""
        return "timestamp" if self.weekly else "date"

    @property
    def schema(self) -> StructType:
        """The table schema, with columns in their published order."""
        entity_field = {self.entity: STRING}
        if self.weekly:
            return columns(**entity_field, timestamp=DATE, value=BIGINT, rank=INT)
        return columns(date=STRING, **entity_field, value=BIGINT, rank=INT)

    def rows(self, counts: DataFrame) -> DataFrame:
        """Build this metric's rows from the output of ``daily_counts`` or ``rank_top_entities``."""
        entity_counts = counts.filter(f"kind = '{self.entity}'").withColumnRenamed(
            "entity", self.entity
        )
        if "rank" in entity_counts.columns:
            return entity_counts.filter(F.col("weekly") == self.weekly).select(
                *self.schema.names
            )
        return self.ranked(entity_counts.select("date", self.entity, "value"))

    def ranked(self, counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Rank this metric's entities from their daily counts (``date``, entity, ``value``).

        Each group defined by the ``within`` columns is ranked separately.
        """
        daily_top_k = top_k_per_period(counts, "date", self.entity, TOP_K, within)
        if not self.weekly:
            return daily_top_k
        weekly_top_k = rolling_top_k(
            _filter_valid_dates(counts),
            self.entity,
            TOP_K,
            WEEK,
            within,
            daily_leaders=_filter_valid_dates(daily_top_k),
        )
        return weekly_top_k.withColumnRenamed("day", self.period)


IPS_DAILY = Metric("top_ips_daily", "ip_address", weekly=False)
IPS_WEEKLY = Metric("top_ips_weekly", "ip_address", weekly=True)
DEVICES_DAILY = Metric("top_devices_daily", "device", weekly=False)
DEVICES_WEEKLY = Metric("top_devices_weekly", "device", weekly=True)
METRICS = (IPS_DAILY, IPS_WEEKLY, DEVICES_DAILY, DEVICES_WEEKLY)


@dataclass(frozen=True)
class MetricTables:
    """The metric tables under a base path, each in a subdirectory named after its metric."""

    spark: SparkSession
    path: str
    table_format: str = "parquet"

    def table(self, metric: Metric) -> StoredTable:
        """Return the stored table for ``metric``."""
        path = f"{self.path}/{metric.name}"
        return StoredTable(
            self.spark,
            path,
            metric.schema,
            metric.period,
            self.table_format,
            small_partitions=True,
        )

    def kept_counts(self) -> StoredTable:
        """Return the table of daily counts for all entities, stored only for incremental loads."""
        return StoredTable(
            self.spark, f"{self.path}/daily_counts", DAILY_COUNTS_SCHEMA, "date"
        )

    def stacked(self) -> DataFrame:
        """Union all four tables as ``metric``, ``day``, ``entity``, ``value`` and ``rank``."""
        return reduce(DataFrame.union, map(self._labelled, METRICS))

    def _labelled(self, metric: Metric) -> DataFrame:
        df = self.table(metric).read()
        return df.selectExpr(
            f"'{metric.name}' AS metric",
            f"string(`{metric.period}`) AS day",
            f"{metric.entity} AS entity",
            "value",
            "rank",
        )


def daily_counts(logs: DataFrame) -> DataFrame:
    """Count rows per date and entity; ``kind`` is the name of the entity's source column."""
    # Without the alias, a query that uses these counts twice would scan the log twice.
    unpivoted = logs.unpivot(
        F.col("date").alias("date"), list(ENTITIES), "kind", "entity"
    )
    return count_by(unpivoted, "date", "kind", "entity")


def rank_top_entities(counts: DataFrame) -> DataFrame:
    """Compute all four rankings from ``daily_counts``, labelled by ``kind`` and ``weekly``."""
    # Encode the kind as an integer to shrink the rows being sorted.
    kinds = F.lit(list(ENTITIES))
    encoded_counts = counts.withColumn(
        "kind", F.array_position(kinds, F.col("kind")).cast(INT)
    )

    def rank_by_kind(weekly: bool) -> DataFrame:
        top_k = Metric("top_entities", "entity", weekly).ranked(
            encoded_counts, within=["kind"]
        )
        return top_k.withColumn("weekly", F.lit(weekly))

    daily_top_k = rank_by_kind(weekly=False)
    weekly_top_k = rank_by_kind(weekly=True)
    rankings = daily_top_k.unionByName(weekly_top_k, allowMissingColumns=True)
    return rankings.withColumn("kind", F.element_at(kinds, F.col("kind")))


def write_metrics(
    logs: DataFrame, tables: MetricTables, *, keep_counts: bool = False
) -> None:
    """Overwrite all four tables, aggregating the log once and ranking the counts in one query.

    ``keep_counts`` also stores the daily counts, so later loads or a stream can add to them.
    """
    with step(f"writing the metric tables in {tables.path}"):
        counts, outputs = daily_counts(logs), []
        if keep_counts or tables.kept_counts().exists():
            counts = materialize(counts)
            outputs.append((tables.kept_counts(), counts))
        else:
            # The weekly rankings need this shuffle anyway, and the daily rankings reuse it.
            counts = counts.repartition("entity")
        rankings = materialize(rank_top_entities(counts))
        outputs += [(tables.table(metric), metric.rows(rankings)) for metric in METRICS]
        run_concurrently(
            tables.spark, (partial(table.replace, df) for table, df in outputs)
        )


def build_metrics(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    table_format: str = "parquet",
) -> MetricTables:
    """Rebuild the metric tables under ``output_path`` from the log table at ``input_path``."""
    with step(f"opening the log table {input_path}"):
        logs = existing_log_table(spark, input_path, table_format).read()
    tables = MetricTables(spark, output_path, table_format)
    write_metrics(logs, tables)
    return tables


def build_metric_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four metric tables from the log table, then read back their union."""
    logs_path = datasets.table_path(data_dir, "user_logs")
    return build_metrics(spark, logs_path, scratch_path(spark, "metrics")).stacked()


def top_ips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five client IPs by request count for each day."""
    return _publish(spark, data_dir, IPS_DAILY)


def top_ips_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five client IPs by request count for each trailing seven-day window."""
    return _publish(spark, data_dir, IPS_WEEKLY)


def top_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five device classes by request count for each day."""
    return _publish(spark, data_dir, DEVICES_DAILY)


def top_devices_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five device classes by request count for each trailing seven-day window."""
    return _publish(spark, data_dir, DEVICES_WEEKLY)


def _filter_valid_dates(counts: DataFrame) -> DataFrame:
    # The explode blocks predicate pushdown, so dates are validated per count, not per log row.
    return with_valid_day(counts.withColumn("date", F.explode(F.array("date"))))


def _publish(spark: SparkSession, data_dir: str, metric: Metric) -> DataFrame:
    table = MetricTables(spark, scratch_path(spark, "metrics")).table(metric)
    with step(f"writing {table.path}"):
        logs = datasets.user_logs(spark, data_dir)
        table.replace(metric.ranked(count_by(logs, "date", metric.entity)))
    return table.read()
