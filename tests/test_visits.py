"""Tests for visit sessionization: edge cases, data skew and shuffle cost. All log lines are synthetic."""

from __future__ import annotations

import pytest

from footfall.reports.visits import summarize_visits
from footfall.schemas import ACCESS_LINES_SCHEMA
from tests.costs import capture_spark_events, count_shuffled_rows
from tests.samples import (
    NOON,
    at,
    make_access_lines_df,
    make_df,
    line,
    collect_sorted_rows,
)

IP_ADDRESS = "10.0.0.1"
CLIENT = (IP_ADDRESS, "WebView")


def get(seconds, path, **fields):
    return line(at(seconds), request=f"GET {path} HTTP/1.1", **fields)


def test_page_requested_once_is_shuffled_as_a_row_only_once(
    spark, as_on_a_cluster, tmp_path
):
    lines = [
        get(n, f"/{n}", address=f"10.0.0.{client}")
        for client in range(20)
        for n in range(30)
    ]
    visits_df = summarize_visits(make_access_lines_df(spark, lines))
    assert count_shuffled_rows(spark, visits_df.collect, tmp_path / "log") < 1.5 * len(
        lines
    )


def test_plan_avoids_object_hash_aggregate(spark, capsys):
    summarize_visits(make_access_lines_df(spark, [line()])).explain()
    assert "ObjectHashAggregate" not in capsys.readouterr().out


@pytest.mark.parametrize("pages", [1, 2000], ids=["flood", "crawl"])
def test_high_volume_client_does_not_cause_task_skew(
    spark, as_on_a_cluster, tmp_path, pages
):
    visits_df = summarize_visits(
        make_access_lines_df(spark, [get(9 * n, f"/{n % pages}") for n in range(2000)])
    )
    events = capture_spark_events(spark, visits_df.collect, tmp_path / "log")
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    assert (
        max(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for metrics in task_metrics
        )
        < 1000
    )
    expected_visit = (
        *CLIENT,
        at(0),
        at(9 * 1999),
        2000,
        pages,
        24000,
        "/0",
        f"/{pages - 1}",
    )
    assert collect_sorted_rows(visits_df) == [expected_visit]


@pytest.mark.parametrize("pause", [60, 1800])
def test_counts_distinct_pages_per_visit(spark, as_on_a_cluster, pause):
    pages_by_bucket = {0: "abc", 1: "dba", 2: "ca", 5: "ead", 6: "da"}
    lines = [
        get(bucket * pause + second, f"/{page}")
        for bucket, pages in pages_by_bucket.items()
        for second, page in enumerate(pages)
    ]
    assert collect_sorted_rows(
        summarize_visits(make_access_lines_df(spark, lines), pause)
    ) == [
        (*CLIENT, at(0), at(2 * pause + 1), 8, 4, 96, "/a", "/a"),
        (*CLIENT, at(5 * pause), at(6 * pause + 1), 5, 3, 60, "/e", "/a"),
    ]


def test_counts_duplicate_rows_and_breaks_ties_by_line_id_then_page(spark):
    requests = [(2, "/c"), (2, "/b"), (2, "/b"), (1, "/a"), (None, "/z"), (None, "/y")]
    lines_df = make_df(
        spark,
        [(line_id, None, NOON, get(0, page)) for line_id, page in requests],
        ACCESS_LINES_SCHEMA,
    )
    assert collect_sorted_rows(summarize_visits(lines_df)) == [
        (*CLIENT, at(0), at(0), 6, 5, 72, "/y", "/c")
    ]


def test_matches_client_keys_exactly_and_preserves_empty_fields(spark):
    lines = [
        None,
        "",
        "junk",
        get(0, "?x", agent="", size="-"),
        line(request="", agent=" "),
    ]
    lines += [line(address="Host"), line(address="host")]
    assert collect_sorted_rows(
        summarize_visits(make_access_lines_df(spark, lines))
    ) == [
        (IP_ADDRESS, "", at(0), at(0), 1, 1, 0, "", ""),
        (IP_ADDRESS, " ", at(0), at(0), 1, 1, 12, "other", "other"),
        ("Host", "WebView", at(0), at(0), 1, 1, 12, "/a", "/a"),
        ("host", "WebView", at(0), at(0), 1, 1, 12, "/a", "/a"),
    ]


def test_unparseable_lines_return_empty_result_with_expected_schema(spark):
    visits_df = summarize_visits(make_access_lines_df(spark, [None, "", "junk"]))
    assert collect_sorted_rows(visits_df) == []
    assert visits_df.schema.simpleString() == (
        "struct<ip_address:string,user_agent:string,started_at:timestamp,ended_at:timestamp,"
        "requests:bigint,pages:bigint,bytes:bigint,entry_page:string,exit_page:string>"
    )
