"""Boundary tests for the reports, with hand-computed results. The logins are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from footfall.reports import (
    abuse,
    audience,
    content,
    delivery,
    navigation,
    traffic,
    visits,
)
from footfall.reports.campaigns import attribute_orders
from footfall.reports.leaders import compute_rank_changes
from footfall.reports.rankings import rank_top_networks
from footfall.schemas import ACCESS_LINES_SCHEMA, ADDRESS_BANS_SCHEMA, IP_BLOCKS_SCHEMA
from tests.samples import (
    at,
    make_access_lines_df,
    make_df,
    line,
    make_logs_df,
    log_row,
    collect_sorted_rows,
)

CLIENT = ("10.0.0.1", "WebView")
TODAY = date(2024, 3, 7)
TOMORROW = date(2024, 3, 8)
SECONDS_TO_MIDNIGHT = 12 * 3600


def get(seconds, path, **fields):
    return line(at(seconds), request=f"GET {path} HTTP/1.1", **fields)


def test_visit_ends_when_inactivity_exceeds_1800_seconds(spark):
    lines = [
        get(0, "/a?x"),
        get(1800, "/b", size="-"),
        get(3600, "/a"),
        get(5401, "/a"),
    ]
    assert collect_sorted_rows(
        visits.summarize_visits(make_access_lines_df(spark, lines))
    ) == [
        (*CLIENT, at(0), at(3600), 3, 2, 24, "/a", "/a"),
        (*CLIENT, at(5401), at(5401), 1, 1, 12, "/a", "/a"),
    ]


def test_funnel_requires_successful_steps_with_increasing_timestamps(spark):
    lines = [get(0, "/b"), get(1, "/a"), get(1801, "/b")]
    lines += [get(9000, "/a"), get(9000, "/b"), get(9001, "/b", status=500)]
    assert collect_sorted_rows(
        visits.compute_funnel(make_access_lines_df(spark, lines), ["/a", "/b"])
    ) == [
        ("desktop", 1, "/a", 2, 1.0),
        ("desktop", 2, "/b", 1, 0.5),
    ]


def test_visit_spanning_midnight_is_active_through_its_last_second(spark):
    lines = [line(at(SECONDS_TO_MIDNIGHT - 5)), line(at(SECONDS_TO_MIDNIGHT + 5))]
    lines += [
        line(at(SECONDS_TO_MIDNIGHT + 5), "second"),
        line(at(SECONDS_TO_MIDNIGHT + 6), "third"),
    ]
    assert collect_sorted_rows(
        visits.compute_peak_concurrency(make_access_lines_df(spark, lines))
    ) == [
        (TODAY, 1, 1, at(SECONDS_TO_MIDNIGHT - 5)),
        (TOMORROW, 2, 2, at(SECONDS_TO_MIDNIGHT + 5)),
    ]


def test_rate_limit_window_looks_back_59_seconds_across_midnight(spark):
    lines = [line(at(SECONDS_TO_MIDNIGHT - 1))] * 30 + [
        line(at(SECONDS_TO_MIDNIGHT + 58)),
        line(at(SECONDS_TO_MIDNIGHT + 59)),
    ]
    breach = ("10.0.0.1", TOMORROW, 1, at(SECONDS_TO_MIDNIGHT + 58), 31)
    assert collect_sorted_rows(
        abuse.detect_rate_limit_breaches(make_access_lines_df(spark, lines))
    ) == [breach]


def test_failed_login_run_ends_on_success_or_timeout(spark, as_on_a_cluster):
    def make_login_line(seconds, status):
        return line(
            at(seconds), request="POST /login HTTP/1.1", status=status, user="ann"
        )

    lines = [make_login_line(600 * n, 401) for n in range(5)] + [
        make_login_line(3000, 302)
    ]
    lines += (
        [make_login_line(3001, 401)] * 4
        + [make_login_line(3602, 401)] * 6
        + [make_login_line(4203, 302)]
    )
    assert collect_sorted_rows(
        abuse.detect_failed_login_runs(make_access_lines_df(spark, lines))
    ) == [
        ("10.0.0.1", at(0), at(2400), 5, at(3000), "ann"),
        ("10.0.0.1", at(3602), at(3602), 6, None, None),
    ]


def test_overlapping_bans_count_requests_once_and_are_end_exclusive(spark):
    periods = [
        (at(0), at(10)),
        (at(0), at(1)),
        (at(6), at(9)),
        (at(5), at(5)),
        (at(11), None),
    ]
    bans_df = make_df(
        spark,
        [(n, "10.0.0.1", *bounds) for n, bounds in enumerate(periods)],
        ADDRESS_BANS_SCHEMA,
    )
    lines_df = make_access_lines_df(
        spark, [line(at(-1)), line(at(0)), line(at(5), status=403), line(at(10))]
    )
    assert collect_sorted_rows(abuse.count_requests_during_bans(lines_df, bans_df)) == [
        ("10.0.0.1", 2, 1, at(0), at(5), 2)
    ]


def test_server_gap_counts_lines_from_other_servers_with_exclusive_bounds(spark):
    arrivals = [("quiet", 0), ("quiet", 1800), ("quiet", 3600.5), (None, 2000)]
    arrivals += [("busy", seconds) for seconds in (1800, 1800.1, 3000, 3000, 3600.5)]
    lines_df = make_df(
        spark, [(0, server, at(t), None) for server, t in arrivals], ACCESS_LINES_SCHEMA
    )
    assert collect_sorted_rows(delivery.detect_server_gaps(lines_df)) == [
        ("quiet", at(1800), at(3600.5), 1800, 3)
    ]


def test_billing_percentile_excludes_fourteen_busiest_slots(spark):
    lines = [line(at(300 * slot + 299), size=slot + 1) for slot in range(20)]
    lines += [line(at(SECONDS_TO_MIDNIGHT + 600), size="-")]
    assert collect_sorted_rows(
        traffic.compute_daily_bandwidth(make_access_lines_df(spark, lines))
    ) == [
        (TODAY, 210, 20, at(300 * 19), 6, 20),
        (TOMORROW, 0, 0, at(SECONDS_TO_MIDNIGHT), 0, 1),
    ]


def test_size_percentiles_are_not_interpolated(spark, as_on_a_cluster):
    lines_df = make_access_lines_df(
        spark, [line(size=size * 10) for size in range(1, 22)]
    )
    expected = (TODAY, "desktop", 21, 2310, 110, 200, 210, 210)
    assert collect_sorted_rows(traffic.compute_size_percentiles(lines_df)) == [expected]


def test_query_terms_are_url_decoded_once_unless_malformed(spark):
    terms = {
        "a+b%2B": "a b+",
        "%C3%A9": "é",
        "%2541": "%41",
        "a+%4": "a+%4",
        "%FF+": "%FF+",
    }
    logs_df = make_logs_df(
        spark, [log_row(path=f"/?=skipped&q={term}") for term in terms]
    )
    actual = collect_sorted_rows(
        content.rank_top_query_values(logs_df).select("parameter", "term")
    )
    assert actual == sorted(("q", term) for term in terms.values())


def test_network_lookup_uses_longest_prefix_match(spark):
    blocks = [("10.0.0.0/8", "wide"), ("10.1.0.0/16", None), ("10.1.2.0/24", "narrow")]
    addresses = [
        "10.255.255.255",
        "10.1.2.3",
        "10.1.3.0",
        "11.0.0.0",
        "10.01.2.3",
        None,
    ]
    logs_df = make_logs_df(spark, [log_row(address=address) for address in addresses])
    assert collect_sorted_rows(
        rank_top_networks(logs_df, make_df(spark, blocks, IP_BLOCKS_SCHEMA))
    ) == [
        (TODAY, "narrow", 1, 1, 2),
        (TODAY, "unknown", 4, 3, 1),
        (TODAY, "wide", 1, 1, 3),
    ]


def test_rank_changes_include_ranks_outside_top_k(spark):
    addresses_by_day = {"2024-03-07": "aaabbc", "2024-03-08": "ccb"}
    logs_df = make_logs_df(
        spark,
        [
            log_row(day, address)
            for day in addresses_by_day
            for address in addresses_by_day[day]
        ],
    )
    assert collect_sorted_rows(compute_rank_changes(logs_df, k=1)) == [
        (TODAY, "a", 3, 1, 0, None, "entered"),
        (TOMORROW, "a", 0, None, 3, 1, "left"),
        (TOMORROW, "c", 2, 1, 1, 3, "entered"),
    ]


def test_accounts_are_linked_transitively_but_not_through_gateways(spark):
    users = {"home": "ab", "office": "bc", "gateway": "cde"}
    lines = [
        line(address=address, user=user) for address in users for user in users[address]
    ]
    assert collect_sorted_rows(
        audience.group_linked_accounts(make_access_lines_df(spark, lines), max_names=2)
    ) == [
        *((user, "a", 3, 2) for user in "abc"),
        ("d", "d", 1, 0),
        ("e", "e", 1, 0),
    ]


def test_page_importance_counts_only_clicks_between_internal_pages(spark):
    home_url = "https://www.site.example/?from=mail"
    lines = [
        get(0, path, referrer=home_url) for path in ("/a", "/a?x", "/", "/static/a.css")
    ]
    lines += [
        get(0, "/b", referrer=home_url, status=404),
        get(0, "/b", referrer="https://x.example/"),
    ]
    assert collect_sorted_rows(
        navigation.compute_page_importance(
            navigation.extract_clicks(make_access_lines_df(spark, lines))
        )
    ) == [
        ("/", 0, pytest.approx(1 / 2.85, rel=0.001)),
        ("/a", 2, pytest.approx(1.85 / 2.85, rel=0.001)),
    ]


def test_order_is_attributed_to_last_campaign_in_lookback_window(spark):
    lines = [get(0, "/?utm_campaign=first"), get(10, "/?a=1&utm_campaign=second")]
    lines += [get(seconds, "/checkout/done") for seconds in (-1, 9, 10, 86410, 86411)]
    assert collect_sorted_rows(
        attribute_orders(make_access_lines_df(spark, lines), days=1)
    ) == [
        (None, 0, 2, None),
        ("first", 1, 1, 1.0),
        ("second", 1, 2, 2.0),
    ]
