"""Ranks and running totals over groups of any size.

A plain window function sends each group to a single task. These operators instead range-partition
the rows evenly by sort key and process each partition independently. A small offset table, with
one row per group and partition, supplies the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.grouping import summarize
from footfall.operators.lookup import lookup_join
from footfall.scratch import materialize

Order = Sequence[Column | str]


def top_k(
    df: DataFrame, k: int, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` column.

    Spark's window group limit keeps ``k`` rows per group in each task before the shuffle, but only
    up to a configured threshold. A larger ``k`` falls back to range-partitioned ranking.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = number_rows(df, group_cols, order_by).drop("position")
    else:
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        ranked = df.withColumn("rank", F.row_number().over(window))
    return ranked.filter(f"rank <= {k:d}")


def with_range_id(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition by ``order_by`` and add ``range_id``, the partition ID in that order."""
    return df.repartitionByRange(*order_by).withColumn(
        "range_id", F.spark_partition_id()
    )


def number_rows(df: DataFrame, group_cols: Sequence[str], order_by: Order) -> DataFrame:
    """Add 1-based row numbers: ``rank`` within each group and ``position`` across all groups.

    Intended for a few large groups, such as days. ``order_by`` must have no ties within a group.
    """
    sort_keys = [*group_cols, *order_by]
    indexed = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"range_id": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    ).withColumn("_group", F.struct(*group_cols))
    partition_stats = summarize(
        indexed, ["_group", "range_id"], first_id="min(_id)", size="count(*)"
    )
    offsets = partition_stats.selectExpr(
        "_group",
        "range_id",
        "sum(size) OVER (PARTITION BY _group ORDER BY first_id) - size - first_id + 1 AS _to_rank",
        "sum(size) OVER (ORDER BY first_id) - size - first_id + 1 AS _to_position",
    )
    return lookup_join(indexed, offsets, ["_group", "range_id"]).select(
        *df.columns,
        F.expr("int(_id + _to_rank) AS rank"),
        F.expr("_id + _to_position AS position"),
    )


def running_totals(
    df: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Add a per-group running total ``<col>_so_far`` and total ``<col>_in_all`` per value column.

    The running total includes the current row and all rows that tie with it. If ``group_cols`` is
    empty, all rows form one group.
    """
    partitioned = materialize(with_range_id(df, [*group_cols, *order_by]))
    partitioned = partitioned.withColumn("_group", F.struct(F.lit(0), *group_cols))
    partition_totals = summarize(
        partitioned,
        ["_group", "range_id"],
        **{name: F.sum(name) for name in value_cols},
    )
    offsets = partition_totals.selectExpr(
        "_group",
        "range_id",
        *(
            f"sum({name}) OVER (PARTITION BY _group) AS {name}_in_all"
            for name in value_cols
        ),
        *(
            f"sum({name}) OVER (PARTITION BY _group ORDER BY range_id) - {name} AS {name}_so_far"
            for name in value_cols
        ),
    )
    window = Window.partitionBy(*group_cols, "range_id").orderBy(*order_by)
    totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(window)
        for name in value_cols
    }
    joined = lookup_join(partitioned, offsets, ["_group", "range_id"])
    return joined.withColumns(totals).drop("_group", "range_id")
