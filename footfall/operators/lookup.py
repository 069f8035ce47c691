"""A skew-tolerant many-to-one join."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.grouping import count_by
from footfall.scratch import Snapshot

# Number of hash buckets in the key histogram, regardless of key cardinality.
BUCKETS = 1 << 16
# Each task gets several splits of a hot key, so that random assignment balances the load.
SPLITS_PER_TASK = 16


def lookup_join(
    df: DataFrame, table: DataFrame | Snapshot, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` that has at most a few rows per join key.

    ``how`` is 'inner', 'left', 'semi' or 'anti'. The table is materialized first to get its size.
    If it fits ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast and ``df`` is not shuffled.
    Otherwise the join is salted, which scans ``df`` twice, so ``df`` should be cheap to read.
    """
    snapshot = table if isinstance(table, Snapshot) else Snapshot(table)
    if snapshot.fits_broadcast:
        return df.join(F.broadcast(snapshot.rows), list(on), how)
    salting = HotKeySalting(df, on)
    return salting.rows.join(salting.copies(snapshot.rows), [*on, "_salt"], how).drop(
        "_salt"
    )


def get_num_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, preferring AQE's initial count if set."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


class HotKeySalting:
    """Add a ``_salt`` column that divides each hot key into splits much smaller than a partition.

    Hot keys are detected in one pass that shuffles only a histogram. All other keys get salt 0,
    so replication grows the other side of the join only slightly.
    """

    def __init__(self, df: DataFrame, on: Sequence[str]):
        # Cast to the key types of df: equal numbers of different types would hash differently.
        join_keys = (
            F.col(key).try_cast(df.schema[key].dataType.simpleString()) for key in on
        )
        self._bucket = F.pmod(F.xxhash64(*join_keys), BUCKETS)
        self._hot = self._hot_buckets(df)
        # Include the partition ID so that even exact duplicate rows can get different salts.
        row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
        salted = self._with_pieces(df).withColumn(
            "_salt", F.pmod(row_hash, F.col("_pieces"))
        )
        self.rows = salted.drop("_pieces")

    def copies(self, table: DataFrame) -> DataFrame:
        """Replicate each row of ``table`` once for every possible ``_salt`` of its key."""
        salts = F.expr("explode(sequence(0, _pieces - 1))")
        return self._with_pieces(table).withColumn("_salt", salts).drop("_pieces")

    def _hot_buckets(self, df: DataFrame) -> DataFrame:
        bucket_sizes = dict(count_by(df, self._bucket).collect())
        split_size = sum(bucket_sizes.values()) / min(
            get_num_shuffle_partitions(df) * SPLITS_PER_TASK, BUCKETS // 8
        )
        split_counts = {
            bucket: math.ceil(size / split_size)
            for bucket, size in bucket_sizes.items()
            if size > split_size
        }
        # A VALUES clause can't be empty, so start with a sentinel row and filter it out afterwards.
        values_sql = ", ".join(
            f"({bucket}L, {num_splits}L)"
            for bucket, num_splits in {-1: 1, **split_counts}.items()
        )
        hot_buckets = df.sparkSession.sql(
            f"VALUES {values_sql} AS hot(_bucket, _pieces)"
        )
        return hot_buckets.filter("_bucket >= 0")

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        bucketed = df.withColumn("_bucket", self._bucket)
        joined = bucketed.join(F.broadcast(self._hot), "_bucket", "left")
        return joined.fillna(1, ["_pieces"]).drop("_bucket")
