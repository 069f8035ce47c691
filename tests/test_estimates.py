"""Test sketch estimates against exact counts, at cardinalities above any sketch's capacity."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from random import Random

import pytest

from footfall.reports import estimates
from footfall.schemas import LOG_TABLE_SCHEMA
from tests.samples import (
    make_access_lines_df,
    line,
    log_row,
    collect_sorted_rows,
    write_parquet,
)

DAYS = [date(2024, 1, 1) + timedelta(n) for n in (0, 1, 6, 7, 9, 29, 30, 60)]


@pytest.fixture(scope="module")
def traffic():
    """Return daily row counts per IP: a changing long tail, plus frequent IPs either side of 0.5%."""
    rng = Random(5)
    counts_by_day = {DAYS[-1]: Counter({"": 2, "lonely": 1})}
    for day_index, day in enumerate(DAYS[:-1]):
        long_tail = Counter(
            str(rng.randrange(60_000) + 9000 * day_index) for _ in range(30_000)
        )
        counts_by_day[day] = long_tail + Counter(
            {f"regular{n}": 100 + 8 * n for n in range(15)}
        )
    return counts_by_day


@pytest.fixture(scope="module")
def data_dir(traffic, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("crowd")
    rows = [
        log_row(str(day), ip)
        for day, counts in traffic.items()
        for ip in counts.elements()
    ]
    rows += [log_row("24-01-01"), log_row(str(DAYS[0]), None)] * 500
    for part in range(3):
        write_parquet(
            base_dir / f"user_logs.parquet/{part}.parquet",
            rows[part::3],
            LOG_TABLE_SCHEMA,
        )
    return str(base_dir)


def sum_window_counts(traffic, end_date, window_days):
    return sum(
        (traffic.get(end_date - timedelta(n), Counter()) for n in range(window_days)),
        Counter(),
    )


def test_active_address_estimates_are_within_three_percent(spark, traffic, data_dir):
    actual = collect_sorted_rows(estimates.approx_active_addresses(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (day, window_days) for day in DAYS for window_days in (1, 7, 30)
    ]
    for day, window_days, estimate in actual:
        assert estimate == pytest.approx(
            len(sum_window_counts(traffic, day, window_days)), rel=0.03
        )


def test_reports_all_heavy_hitters_and_excludes_infrequent_ips(
    spark, traffic, data_dir
):
    actual = collect_sorted_rows(estimates.approx_heavy_ips_weekly(spark, data_dir))
    window_ends = {day + timedelta(n) for day in DAYS for n in range(7)}
    assert {row[0] for row in actual} == window_ends
    for day in window_ends:
        counts = sum_window_counts(traffic, day, 7)
        total = counts.total()
        reported = {row[1]: row[2:] for row in actual if row[0] == day}
        assert {
            address for address, n in counts.items() if n >= 0.005 * total
        } <= reported.keys()
        for address, (estimate, reported_total) in reported.items():
            assert reported_total == total
            assert counts[address] >= 0.004 * total
            assert abs(estimate - counts[address]) <= 0.001 * total


def test_overlap_error_is_within_five_percent_of_union_size(spark, traffic, data_dir):
    mondays = sorted({day - timedelta(day.weekday()) for day in DAYS})
    ips_by_week = {
        monday: set(sum_window_counts(traffic, monday + timedelta(6), 7))
        for monday in mondays
    }
    actual = collect_sorted_rows(estimates.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == list(combinations(mondays, 2))
    for a, b, approx_union, approx_overlap in actual:
        union_size = len(ips_by_week[a] | ips_by_week[b])
        overlap_size = len(ips_by_week[a] & ips_by_week[b])
        assert (approx_union, approx_overlap) == pytest.approx(
            (union_size, overlap_size), abs=0.05 * union_size
        )


def test_size_quantiles_are_observed_values_within_rank_error(spark):
    rng = Random(6)
    sizes = {"200": [int(rng.lognormvariate(9, 4)) for _ in range(50_000)], "304": [0]}
    sizes |= {str(400 + count): list(range(count)) for count in (2, 3, 10, 20, 101)}
    lines = [
        line(status=status, size=size)
        for status in sizes
        for size in [*sizes[status], "-"]
    ]
    actual = collect_sorted_rows(
        estimates.estimate_size_quantiles(make_access_lines_df(spark, lines))
    )
    assert len(actual) == 4 * len(sizes)
    for status, percentile, response_count, estimate in actual:
        sorted_sizes = sorted(sizes[status])
        min_rank = max(math.floor(response_count * (percentile - 0.5) / 100), 1)
        max_rank = math.ceil(response_count * (percentile + 0.5) / 100)
        assert response_count == len(sorted_sizes)
        assert estimate in sorted_sizes[min_rank - 1 : max_rank]
