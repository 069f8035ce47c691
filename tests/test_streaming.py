"""Each streaming job produces the expected rows regardless of batching, arrival order and restarts."""

from __future__ import annotations

import gzip
import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from footfall.plans.metrics import MetricTables
from footfall.schemas import ACCESS_LINES_SCHEMA
from footfall.sources.streams import read_delivery_stream, read_text_stream
from footfall.sources.tables import log_table
from footfall.streaming import alerts, hours, logs, quota, retries, visits
from footfall.streaming.runner import run_available_now, start_stream
from tests.samples import (
    at,
    deliveries,
    line,
    log_row,
    collect_sorted_rows,
    write_files,
    write_parquet,
)


def clean_logs(lines, path):
    table = log_table(lines.sparkSession, path)
    return logs.build_log_table_writer(lines, table), table.read


def metric_tables(lines, path):
    tables = MetricTables(lines.sparkSession, path)
    return logs.build_metric_tables_writer(lines, tables), tables.stacked


def dedupe_lines(lines, path):
    table = logs.unique_request_table(lines.sparkSession, path)
    return logs.build_unique_requests_writer(lines, table), lambda: table.read().drop(
        "digest", "hour"
    )


def error_alerts(lines, path):
    table = alerts.alert_table(lines.sparkSession, path)
    return alerts.build_error_alerts_writer(lines, table), lambda: table.read().drop(
        "day"
    )


def closed_hours(lines, path):
    job = hours.HourlyCountTables(lines.sparkSession, path)
    return job.feed(lines), lambda: job.counts.read().drop("day")


def open_visits(lines, path):
    table = visits.visit_table(lines.sparkSession, path)
    return visits.build_visits_writer(lines, table), lambda: table.read().drop(
        "first_day", "last_day"
    )


def daily_quota(lines, path):
    job = quota.DailyQuota(lines.sparkSession, path)
    return job.feed(lines), job.reached.read


def error_retries(lines, path):
    job = retries.ErrorRetries(lines.sparkSession, path)
    return job.feed(lines), lambda: job.failures.read().drop("day")


JOBS = {
    "stream_clean_logs": clean_logs,
    "stream_metric_tables": metric_tables,
    "stream_dedupe_lines": dedupe_lines,
    "stream_error_alerts": error_alerts,
    "stream_closed_hours": closed_hours,
    "stream_visits": open_visits,
    "stream_daily_quota": daily_quota,
    "stream_error_retries": error_retries,
}


class StreamHarness:
    """Run a streaming job on a landing folder, rebuilding it on each run to simulate a restart."""

    def __init__(self, spark, folder: Path, job):
        self._spark = spark
        self._folder = folder
        self._job = job
        self._numbers = count()

    def deliver(self, rows) -> StreamHarness:
        write_parquet(
            self._folder / "lines" / f"{next(self._numbers)}.parquet",
            rows,
            ACCESS_LINES_SCHEMA,
        )
        return self

    def run(self):
        lines = read_delivery_stream(self._spark, str(self._folder / "lines"))
        writer, read_result = self._job(lines, str(self._folder / "tables"))
        run_available_now(writer, str(self._folder / "checkpoint"))
        return read_result()

    def after(self, *lines: str) -> list[tuple]:
        return collect_sorted_rows(self.deliver(deliveries(lines)).run())


def test_late_lines_retract_alert(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, error_alerts)
    raised_alerts = stream.after(*[line(status=500)] * 3, *[line()] * 27)
    assert raised_alerts == [
        (at(start), at(start + 3600), 30, 3, 0.1) for start in range(-2700, 1, 900)
    ]
    assert stream.after(line()) == []


def test_late_request_merges_visits_across_days(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, open_visits)
    three_day_lines = [
        line(at(seconds)) for seconds in range(3600, 3 * 86400 + 1, 1800)
    ]
    assert len(stream.after(line(at(0)), *three_day_lines)) == 2
    merged_visit = (
        "10.0.0.1",
        "WebView",
        at(0),
        at(3 * 86400),
        len(three_day_lines) + 2,
        1,
    )
    assert stream.after(line(at(1800), status=404)) == [merged_visit]

    past_time = at(-400 * 86400)
    future_time = at(9 * 86400)
    visit_rows = stream.after(line(past_time), line(at(86400)), line(future_time))
    assert [visit[2:5] for visit in visit_rows] == [
        (past_time, past_time, 1),
        (at(0), at(3 * 86400), len(three_day_lines) + 3),
        (future_time, future_time, 1),
    ]


def test_late_request_moves_quota_reached_time_earlier(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, daily_quota)
    assert stream.after(*(line(at(second)) for second in range(1, 50))) == []
    assert stream.after(line(at(50)), line(at(51))) == [
        ("10.0.0.1", at(0).date(), at(50), 51)
    ]
    assert stream.after(line(at(0))) == [("10.0.0.1", at(0).date(), at(49), 52)]


def test_retry_after_midnight_matches_late_arriving_failure(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, error_retries)
    failure_time, retry_time = at(43_100), at(43_400)
    assert stream.after(line(retry_time)) == []
    assert stream.after(line(failure_time, status=503)) == [
        (0, "10.0.0.1", "/a", failure_time, retry_time)
    ]


def test_late_lines_for_closed_hour_are_stored_unchanged(spark, tmp_path):
    late_rows = deliveries([line()], at(3 * 3600))
    stream = StreamHarness(spark, tmp_path, closed_hours)
    counts_df = stream.deliver(
        late_rows + deliveries([line()], at(3 * 3600 - 0.001))
    ).run()
    assert collect_sorted_rows(counts_df) == [(at(0), "desktop", 1, 1, 1)]
    late_lines_table = hours.HourlyCountTables(
        spark, str(tmp_path / "tables")
    ).late_lines
    assert collect_sorted_rows(late_lines_table.read().drop("day")) == late_rows


def test_reads_new_file_with_old_modification_time(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, clean_logs)
    assert stream.after(line()) == [log_row()]
    stream.deliver(deliveries([line()]))
    old_mtime = at(0).timestamp()
    os.utime(tmp_path / "lines" / "1.parquet", (old_mtime, old_mtime))
    assert collect_sorted_rows(stream.run()) == [log_row()] * 2


def test_running_query_ingests_new_log_files(spark, tmp_path):
    folder = write_files(tmp_path / "raw", {"a.log": [line(), "junk"]})
    table = log_table(spark, str(tmp_path / "logs"))
    writer = logs.build_log_table_writer(read_text_stream(spark, folder), table)
    query = start_stream(writer, str(tmp_path / "checkpoint"), every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_files(tmp_path / "raw", {"_upload": gzip.compress(line().encode())})
        (tmp_path / "raw/_upload").rename(tmp_path / "raw/b.gz")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(table.read()) == [log_row()] * 2
