"""A star schema for SQL clients: a narrow fact table and dimensions with stable surrogate keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.concurrency import run_concurrently
from footfall.operators.decode import decode_requests
from footfall.operators.lookup import lookup_join
from footfall.operators.ordering import number_rows
from footfall.operators.sieve import BitmapFilter
from footfall.plans.loading import split_by_arrival
from footfall.plans.steps import step
from footfall.schemas import BIGINT, STRING, TIMESTAMP, columns
from footfall.scratch import Snapshot, materialize, scratch_path
from footfall.sources import datasets
from footfall.sources.tables import StoredTable

# Each dimension's surrogate key, natural key, and any derived attributes.
DIMENSIONS = {
    "addresses": ("address_id", "ip_address"),
    "pages": ("page_id", "page"),
    "agents": ("agent_id", "user_agent", "device"),
}
_BASE_FACT_COLUMNS = dict(
    line_id=BIGINT,
    date=STRING,
    instant=TIMESTAMP,
    http_verb=STRING,
    status=STRING,
    bytes=BIGINT,
)
FACTS_SCHEMA = columns(
    **_BASE_FACT_COLUMNS, **{names[0]: BIGINT for names in DIMENSIONS.values()}
)


class Warehouse:
    """A star schema at ``path``, with ``facts`` partitioned by date and ``dimensions`` by load."""

    def __init__(self, spark: SparkSession, path: str):
        self.facts = StoredTable(spark, f"{path}/facts", FACTS_SCHEMA, "date")
        self.dimensions = {}
        for name, (id_col, *value_cols) in DIMENSIONS.items():
            schema = columns(
                **{id_col: BIGINT}, **dict.fromkeys(value_cols, STRING), load=STRING
            )
            self.dimensions[name] = StoredTable(spark, f"{path}/{name}", schema, "load")

    def load(self, lines: DataFrame, load: str) -> None:
        """Append the requests parsed from ``lines``. Idempotent per ``load`` ID.

        Dimensions are written before facts to preserve referential integrity.
        """
        with step(f"loading {load} into {self.facts.path}"):
            self.facts.finish_pending()
            if self.facts.has_applied(load):
                return
            value_cols = (
                column for names in DIMENSIONS.values() for column in names[1:]
            )
            requests = materialize(
                decode_requests(lines, *_BASE_FACT_COLUMNS, *value_cols)
            )
            jobs = (partial(self._ids_for, requests, name, load) for name in DIMENSIONS)
            key_lookups = run_concurrently(self.facts.spark, jobs)
            self.facts.append(_join_dimensions(requests, key_lookups, place=1), load)

    def requests(self) -> DataFrame:
        """Return the fact table joined to all of its dimensions."""
        snapshots = [
            Snapshot(table.read().drop("load")) for table in self.dimensions.values()
        ]
        dim_cols = (name for names in DIMENSIONS.values() for name in names)
        return _join_dimensions(self.facts.read(), snapshots, place=0).select(
            *_BASE_FACT_COLUMNS, *dim_cols
        )

    def _ids_for(self, requests: DataFrame, dimension: str, load: str) -> Snapshot:
        """Insert new dimension values with surrogate keys that continue from the current maximum.

        Returns a key lookup that covers at least the values in this load.
        """
        table, (id_col, *value_cols) = self.dimensions[dimension], DIMENSIONS[dimension]
        table.finish_pending()
        key_filter = BitmapFilter(requests, value_cols[0])
        existing = table.read()
        max_id = existing.agg(F.max(id_col)).first()[0] or 0
        new_values = (
            requests.select(value_cols)
            .distinct()
            .join(key_filter.touched(existing), value_cols[0], "anti")
        )
        numbered = number_rows(
            new_values.withColumn("load", F.lit(load)), ["load"], value_cols[:1]
        )
        table.append(numbered.withColumn(id_col, F.col("position") + max_id), load)
        return Snapshot(key_filter.touched(table.read()).select(id_col, value_cols[0]))


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse in three batches and return the facts joined to their dimensions."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    for load, lines in split_by_arrival(datasets.access_lines(spark, data_dir), 3):
        warehouse.load(lines, load)
    return warehouse.requests()


def _join_dimensions(
    df: DataFrame, dimensions: list[Snapshot], place: int
) -> DataFrame:
    """Join each dimension on its column at index ``place`` (0: surrogate key, 1: natural key)."""
    for index, dimension in enumerate(dimensions):
        if index and not dimension.fits_broadcast:
            # A salted join reads its input twice, so materialize to avoid recomputing prior joins.
            df = materialize(df)
        df = lookup_join(df, dimension, [dimension.rows.columns[place]])
    return df
