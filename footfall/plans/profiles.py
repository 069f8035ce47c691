"""Incrementally maintain a lifetime profile per client IP without rescanning old logs.

Each load appends the profiles of its own requests as a delta layer, so its cost scales with the
load size. Layers are merged on read and compacted into one when they would exceed ``MAX_LAYERS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.statuses import is_error
from footfall.operators.decode import decode_requests
from footfall.operators.grouping import summarize
from footfall.operators.rolling import with_valid_day
from footfall.plans.steps import step
from footfall.schemas import BIGINT, DATE, INT, STRING, columns
from footfall.scratch import scratch_path
from footfall.sources import datasets
from footfall.sources.tables import StoredTable

MAX_LAYERS = 32

PROFILES_SCHEMA = columns(
    ip_address=STRING,
    first_day=DATE,
    last_day=DATE,
    requests=BIGINT,
    errors=BIGINT,
    first_load=STRING,
    last_load=STRING,
    layer=INT,
)


def profile_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the profile table, partitioned by layer. Read it with ``read_current_profiles``."""
    return StoredTable(spark, path, PROFILES_SCHEMA, "layer")


def upsert_profiles(table: StoredTable, requests: DataFrame, load_id: str) -> None:
    """Upsert profiles from rows of ``ip_address``, ``day`` and ``status``.

    Idempotent per ``load_id``.
    """
    with step(f"merging {load_id} into {table.path}"):
        table.finish_pending()
        if table.has_applied(load_id):
            return
        layers = [layer for layer in table.partitions() if layer]
        next_layer = F.lit(max(map(int, layers), default=0) + 1)
        updates = _build_profiles(requests, load_id).withColumn("layer", next_layer)
        if len(layers) < MAX_LAYERS:
            table.append(updates, load_id)
        else:
            merged_profiles = _merge_layers(table.read().unionByName(updates))
            table.rewrite(
                merged_profiles.withColumn("layer", next_layer), layers, load_id
            )


def read_current_profiles(table: StoredTable) -> DataFrame:
    """Return one profile per IP address, including the first and last load it appeared in."""
    return _merge_layers(table.read())


def read_profiles_with_changes(table: StoredTable, load_id: str) -> DataFrame:
    """Return all profiles with the ``change`` made by ``load_id``, which must be the latest load."""
    change_type = (
        F.when(F.col("first_load") == load_id, "inserted")
        .when(F.col("last_load") == load_id, "updated")
        .otherwise("unchanged")
    )
    return (
        read_current_profiles(table)
        .withColumn("change", change_type)
        .drop("first_load", "last_load")
    )


def upsert_address_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build IP profiles from the log table, upsert the incoming lines and return the result."""
    table = profile_table(spark, scratch_path(spark, "profiles"))
    upsert_profiles(
        table, with_valid_day(datasets.user_logs(spark, data_dir)), "history"
    )
    new_requests = decode_requests(
        datasets.access_lines(spark, data_dir), "ip_address", "day", "status"
    )
    upsert_profiles(table, new_requests, "arrivals")
    return read_profiles_with_changes(table, "arrivals")


def _build_profiles(requests: DataFrame, load_id: str) -> DataFrame:
    profiles = summarize(
        requests.filter("ip_address IS NOT NULL"),
        ["ip_address"],
        first_day="min(day)",
        last_day="max(day)",
        requests="count(*)",
        errors=F.count_if(is_error()),
    )
    return profiles.withColumns(
        {"first_load": F.lit(load_id), "last_load": F.lit(load_id)}
    )


def _merge_layers(layers: DataFrame) -> DataFrame:
    return summarize(
        layers,
        ["ip_address"],
        first_day="min(first_day)",
        last_day="max(last_day)",
        requests="sum(requests)",
        errors="sum(errors)",
        first_load="min_by(first_load, layer)",
        last_load="max_by(last_load, layer)",
    )
