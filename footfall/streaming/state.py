"""Read only the stored state that is relevant to a micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.sources.tables import StoredTable


def read_state_for_batch(table: StoredTable, batch_df: DataFrame) -> DataFrame:
    """Read the stored rows for the partitions and numeric ``hour`` values in ``batch_df``.

    A batch's files usually cover one hour, so file statistics let the scan skip the other hours.
    """
    # The collect is bounded by the time range: one row per partition and hour.
    partition_hours = (
        batch_df.selectExpr(f"string(`{table.partition_by}`)", "hour")
        .distinct()
        .collect()
    )
    hours_sql = ", ".join(sorted({str(hour) for _, hour in partition_hours})) or "NULL"
    return table.read({partition for partition, _ in partition_hours}).filter(
        f"hour IN ({hours_sql})"
    )
