"""Incrementally load new and late-arriving lines, processing only the affected dates."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from datetime import date
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.concurrency import run_concurrently
from footfall.functions.times import parse_day, parse_iso_date
from footfall.operators.decode import to_log_rows
from footfall.operators.grouping import summarize
from footfall.operators.rolling import WEEK
from footfall.operators.sieve import BitmapFilter
from footfall.plans.clean import create_scratch_log_table
from footfall.plans.metrics import METRICS, Metric, MetricTables, daily_counts
from footfall.plans.steps import step
from footfall.scratch import materialize, scratch_path
from footfall.sources import datasets
from footfall.sources.tables import StoredTable, collect_partition_values


def split_by_arrival(
    lines: DataFrame, num_batches: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split a complete backlog into ``num_batches`` equal arrival-time intervals, earliest first.

    Each load ID is derived from its interval, so the same backlog always yields the same loads.
    """
    min_seconds, max_seconds = lines.selectExpr(
        "unix_seconds(min(received_at))", "unix_seconds(max(received_at))"
    ).first()
    if min_seconds is None:
        return
    interval = (max_seconds - min_seconds) // num_batches + 1
    for start, end in pairwise(
        min_seconds + interval * i for i in range(num_batches + 1)
    ):
        lines_since_start = lines.filter(f"received_at >= timestamp_seconds({start})")
        yield f"arrivals-{start}-{end}", lines_since_start.filter(
            f"received_at < timestamp_seconds({end})"
        )


def append_lines(table: StoredTable, lines: DataFrame, load_id: str) -> list[str]:
    """Append the requests in ``lines`` to the log table. Idempotent per ``load_id``.

    Requests are partitioned by event date, however late they arrive. Existing files are unchanged.
    Returns the dates in the load.
    """
    with step(f"appending {load_id} to {table.path}"):
        return table.append(to_log_rows(lines), load_id)


def backfill_days(
    table: StoredTable, lines: DataFrame, first_day: date, last_day: date
) -> list[str]:
    """Overwrite the partitions in the date range for which ``lines`` contains requests.

    Returns every date in the range, whether or not it was overwritten.
    """
    with step(f"rebuilding {first_day} to {last_day} of {table.path}"):
        in_range = F.col("date").between(first_day.isoformat(), last_day.isoformat())
        table.replace_partitions(to_log_rows(lines).filter(in_range))
    return _offset_dates(
        [first_day.isoformat()], range((last_day - first_day).days + 1)
    )


def refresh_metrics(tables: MetricTables, logs: DataFrame, load_id: str) -> None:
    """Incrementally update the metric tables with new log rows. Idempotent per ``load_id``.

    A top five cannot be updated from its own rows alone, since late data may move any entity into
    it. Daily counts for all entities are therefore stored alongside the tables. A load appends its
    counts, then re-ranks its dates and, in the weekly tables, the six days after each. Counts only
    increase, so the only candidates are previously ranked entities and those in the load. The
    tables must either not exist yet or have stored counts (``write_metrics`` with ``keep_counts``).
    """
    with step(f"counting {load_id} into {tables.path}"):
        counts_table = tables.kept_counts()
        if not counts_table.exists() and any(
            tables.table(metric).exists() for metric in METRICS
        ):
            raise ValueError(
                f"{tables.path} was built whole and has no daily counts to add to"
            )
        counts_table.finish_pending()
        # An interrupted run of this load may have left partial rankings, which can't be reused.
        can_reuse_rankings = counts_table.exists() and not counts_table.has_applied(
            load_id
        )
        new_counts = (
            materialize(daily_counts(logs))
            if can_reuse_rankings
            else daily_counts(logs)
        )
        dates = counts_table.append(new_counts, load_id)
        partial_counts = counts_table.read(_get_weekly_window_dates(dates))
        if can_reuse_rankings:
            candidates = new_counts.select("kind", "entity").union(
                _read_ranked_entities(tables, dates)
            )
            partial_counts = BitmapFilter(candidates, "kind", "entity").touched(
                partial_counts
            )
        _recompute_rankings(tables, _sum_counts(partial_counts), dates)


def compact_counts(tables: MetricTables) -> None:
    """Merge the partial counts from multiple loads into one row per date and entity.

    Rankings are unchanged, but later loads scan less data. Run this periodically, between loads.
    """
    with step(f"folding the counts of {tables.path}"):
        counts_table = tables.kept_counts()
        counts_table.finish_pending()
        rows_per_key = summarize(
            counts_table.read(), ["date", "kind", "entity"], parts="count(*)"
        )
        dates = collect_partition_values(
            rows_per_key.filter("parts > 1"), F.col("date")
        )
        counts_table.rewrite(_sum_counts(counts_table.read(dates)), dates)


def restate_metrics(
    tables: MetricTables, logs: DataFrame, dates: Collection[str]
) -> None:
    """Recompute the metrics affected by any change to ``dates``, given the full log.

    Unlike ``refresh_metrics``, this also handles rows removed by erasure or backfill. It is
    idempotent and reads only the log partitions within a week of ``dates``.
    """
    with step(f"restating {len(dates)} days of {tables.path}"):
        window_logs = logs.filter(F.col("date").isin(_get_weekly_window_dates(dates)))
        if tables.kept_counts().exists():
            changed_logs = window_logs.filter(F.col("date").isin(*dates))
            tables.kept_counts().replace_partitions(
                daily_counts(changed_logs), superseded=dates
            )
        _recompute_rankings(tables, daily_counts(window_logs), dates)


def append_arriving_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log table after appending the incoming lines in three batches."""
    table = create_scratch_log_table(spark, data_dir)
    for load_id, lines in split_by_arrival(datasets.access_lines(spark, data_dir), 3):
        append_lines(table, lines, load_id)
    return table.read()


def backfill_log_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log table after backfilling 11 to 25 February 2024 from the incoming lines."""
    table = create_scratch_log_table(spark, data_dir)
    lines = datasets.access_lines(spark, data_dir)
    backfill_days(table, lines, date(2024, 2, 11), date(2024, 2, 25))
    return table.read()


def refresh_metrics_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the metric tables after loading the log history and three new batches."""
    tables = MetricTables(spark, scratch_path(spark, "metrics"))
    history = datasets.user_logs(spark, data_dir).filter(parse_iso_date().isNotNull())
    refresh_metrics(tables, history, "history")
    for load_id, lines in split_by_arrival(datasets.access_lines(spark, data_dir), 3):
        refresh_metrics(tables, to_log_rows(lines), load_id)
    return tables.stacked()


def _recompute_rankings(
    tables: MetricTables, counts: DataFrame, dates: Collection[str]
) -> None:
    """Overwrite the metric partitions affected by ``dates``.

    ``counts`` must cover every day that shares a weekly window with those dates.
    """
    if not dates:
        return
    counts = materialize(counts)

    def overwrite_partitions(metric: Metric) -> None:
        affected_dates = _get_affected_dates(metric, dates)
        rankings = metric.rows(counts).filter(
            F.col(metric.period).cast("string").isin(affected_dates)
        )
        tables.table(metric).replace_partitions(rankings, superseded=affected_dates)

    run_concurrently(
        tables.spark, (partial(overwrite_partitions, metric) for metric in METRICS)
    )


def _read_ranked_entities(tables: MetricTables, dates: Collection[str]) -> DataFrame:
    """Return the ``kind`` and ``entity`` of every row in the rankings affected by ``dates``."""

    def read_entities(metric: Metric) -> DataFrame:
        rankings = tables.table(metric).read(_get_affected_dates(metric, dates))
        return rankings.selectExpr(
            f"'{metric.entity}' AS kind", f"{metric.entity} AS entity"
        )

    return reduce(DataFrame.union, map(read_entities, METRICS))


def _sum_counts(partial_counts: DataFrame) -> DataFrame:
    return summarize(partial_counts, ["date", "kind", "entity"], value="sum(value)")


def _get_affected_dates(metric: Metric, dates: Collection[str]) -> list[str]:
    return _offset_dates(dates, range(WEEK)) if metric.weekly else list(dates)


def _get_weekly_window_dates(dates: Collection[str]) -> set[str]:
    return {*dates, *_offset_dates(dates, range(1 - WEEK, WEEK))}


def _offset_dates(dates: Iterable[str], offsets: range) -> list[str]:
    days = filter(None, map(parse_day, dates))
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    valid_ordinals = (
        ordinal for ordinal in sorted(ordinals) if 1 <= ordinal <= date.max.toordinal()
    )
    return [date.fromordinal(ordinal).isoformat() for ordinal in valid_ordinals]
