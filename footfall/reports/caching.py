"""Estimate the savings from a TTL cache in front of the site."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from footfall.functions.times import DAY, HOUR, MINUTE, to_utc_date
from footfall.operators.decode import decode_requests
from footfall.operators.grouping import summarize
from footfall.sources import datasets

# Larger than the difference between any two timestamps plus a TTL.
_EPOCH_OFFSET_SECONDS = 1 << 39
_MEASURE_COLUMNS = ("requests", "total_bytes", "hits", "saved_bytes")


def compute_cache_savings(lines: DataFrame, ttls: Sequence[int]) -> DataFrame:
    """Return successful GETs, total bytes, cache hits and bytes saved per TTL and UTC day.

    A response expires one TTL after the cache miss that fetched it. Each miss depends on the
    previous one, so each path's requests are replayed in time order. They are pre-aggregated per
    second and then streamed, so even the hottest path costs a task at most 86,400 rows per day.
    """
    if not all(0 < ttl < 2**31 for ttl in ttls):
        raise ValueError(f"lifetimes are positive numbers of seconds, not {ttls}")

    def simulate_cache(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_path, expiries = None, {}
        for batch in filter(len, batches):
            paths = batch["path"]
            seconds, requests, total_bytes, first_bytes = map(
                np.asarray, batch.columns[2:]
            )
            # Offset each path into its own time range so the whole batch has one sorted timeline.
            path_ids = np.cumsum(
                np.append(False, pc.not_equal(paths[1:], paths[:-1])), dtype=np.int64
            )
            timeline = seconds + path_ids * _EPOCH_OFFSET_SECONDS
            for ttl in set(ttls):
                next_miss = np.searchsorted(timeline, timeline + ttl).tolist()
                index = (
                    np.searchsorted(timeline, expiries[ttl])
                    if paths[0] == last_path
                    else 0
                )
                misses = np.zeros(len(batch), np.int64)
                while index < len(next_miss):
                    misses[index], expiries[ttl] = 1, seconds[index] + ttl
                    index = next_miss[index]
                measures = [
                    requests,
                    total_bytes,
                    requests - misses,
                    total_bytes - misses * first_bytes,
                ]
                keys = [np.full(len(batch), ttl, np.int32), batch["day"]]
                yield pa.record_batch(
                    keys + measures, ["ttl_seconds", "day", *_MEASURE_COLUMNS]
                )
            last_path = paths[-1]

    requests = decode_requests(
        lines, "line_id", "http_verb", "path", "status", "instant", "bytes"
    )
    per_second = summarize(
        requests.filter("http_verb = 'GET' AND status = '200'").fillna(0, ["bytes"]),
        ["path", to_utc_date("instant").alias("day"), "instant"],
        second="unix_seconds(instant)",
        requests="count(*)",
        sent="sum(bytes)",
        first_sent="min(struct(line_id, bytes)).bytes",
    )
    ordered = (
        per_second.drop("instant")
        .repartition("path")
        .sortWithinPartitions("path", "second")
    )
    schema = ", ".join(
        ["ttl_seconds int", "day date", *(f"{name} long" for name in _MEASURE_COLUMNS)]
    )
    sums = {name: f"sum({name})" for name in _MEASURE_COLUMNS}
    return summarize(
        ordered.mapInArrow(simulate_cache, schema), ["ttl_seconds", "day"], **sums
    )


def cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily requests and bytes saved with cache TTLs of a minute, an hour and a day."""
    return compute_cache_savings(
        datasets.access_lines(spark, data_dir), (MINUTE, HOUR, DAY)
    )
