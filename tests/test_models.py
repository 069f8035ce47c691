"""Tests that evaluate the models on held-out data or synthetic behaviour."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.models import anomalies, bots, forecast, segments, templates
from footfall.models.behaviour import build_behaviour_features
from footfall.sources import datasets
from tests.compare import fetch_sql_rows
from tests.samples import (
    at,
    make_access_lines_df,
    in_order,
    line,
    make_logs_df,
    log_row,
    collect_sorted_rows,
)

TEST_FROM = datetime(2024, 3, 8, tzinfo=UTC)


def test_bots_outscore_humans_on_test_split(spark, sample_dir):
    scores_pdf = bots.classify_bots(spark, sample_dir).toPandas()
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    human_scores, bot_scores = (
        group.to_numpy() for _, group in test_pdf.groupby("label").bot_score
    )
    assert min(len(human_scores), len(bot_scores)) >= 20
    assert (np.sign(np.subtract.outer(bot_scores, human_scores)).mean() + 1) / 2 >= 0.85
    assert scores_pdf.bot_score.between(0, 1).all()
    assert scores_pdf.predicted.equals(scores_pdf.bot_score >= 0.5)


def test_scoring_uses_latest_non_null_label_without_test_leakage(spark, awkward_dir):
    lines_df = datasets.access_lines(spark, awkward_dir)
    labels_df = datasets.address_labels(spark, awkward_dir)
    scored_rows = collect_sorted_rows(bots.score_bots(lines_df, labels_df, TEST_FROM))
    expected = fetch_sql_rows(
        """SELECT ip_address, is_bot, CASE WHEN is_bot IS NULL THEN 'unlabelled'
               WHEN labelled_at < '2024-03-08 00:00:00+00' THEN 'train' ELSE 'test' END
           FROM (SELECT DISTINCT ip_address FROM requests)
           LEFT JOIN (FROM address_labels WHERE is_bot IS NOT NULL) USING (ip_address)
           QUALIFY row_number()
               OVER (PARTITION BY ip_address ORDER BY labelled_at DESC, label_id DESC) = 1""",
        awkward_dir,
    )
    assert [row[:3] for row in scored_rows] == in_order(expected)

    flipped_df = labels_df.withColumn(
        "is_bot", F.col("is_bot") != (F.col("labelled_at") >= TEST_FROM)
    )
    rescored_rows = collect_sorted_rows(
        bots.score_bots(lines_df, flipped_df, TEST_FROM)
    )
    assert [row[3] for row in rescored_rows] == pytest.approx(
        [row[3] for row in scored_rows]
    )


def spread(points, labels):
    return sum(
        points[labels == n].var(axis=0).sum() * (labels == n).sum() for n in set(labels)
    )


def reference_k_means(points, rng):
    centroids = points[rng.choice(len(points), 6, replace=False)]
    for _ in range(25):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([points[labels == n].mean(axis=0) for n in set(labels)])
    return labels


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_segment_inertia_is_close_to_best_reference_k_means(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    segments_pdf = (
        segments.cluster_addresses(spark, data_dir).toPandas().sort_values("ip_address")
    )
    expected = fetch_sql_rows(
        """SELECT ip_address, ln(count(*)), avg((status[1] IN ('4', '5'))::int),
               avg((page LIKE '/static/%')::int), avg((referrer IN ('', '-'))::int)
           FROM requests GROUP BY ALL""",
        data_dir,
    )
    features = segments_pdf[list(segments.FEATURES)].to_numpy()
    assert features == pytest.approx(np.array([row[1:] for row in sorted(expected)]))

    points = features / features.std(axis=0)
    rng = np.random.default_rng(0)
    best_inertia = min(
        spread(points, reference_k_means(points, rng)) for _ in range(100)
    )
    assert set(segments_pdf.segment) == set(range(6))
    assert spread(points, segments_pdf.segment.to_numpy()) <= 1.25 * best_inertia


def test_distinct_behaviours_get_separate_segments_when_fewer_than_k(spark):
    lines = [line(address="a"), line(address="b"), line(address="c", status=404)]
    segments_df = segments.segment(
        segments.build_address_features(make_access_lines_df(spark, lines))
    )
    a, b, c = (row[-1] for row in collect_sorted_rows(segments_df))
    assert a == b != c


def test_forecast_is_competitive_with_seasonal_naive_baseline(spark, sample_dir):
    forecast_rows = collect_sorted_rows(
        forecast.forecast_device_traffic(spark, sample_dir)
    )
    daily_rows = fetch_sql_rows(
        "SELECT day, device, count(*) FROM dated_logs GROUP BY ALL", sample_dir
    )
    counts = {(day, device): count for day, device, count in daily_rows}
    assert len(forecast_rows) == 56
    for day, device, actual, naive, _ in forecast_rows:
        assert actual == counts.get((day, device), 0)
        assert naive == counts.get(
            (date(2024, 1, 22) + timedelta(day.weekday()), device), 0
        )
    actual, naive, predicted = np.array([row[2:] for row in forecast_rows]).T
    assert (predicted >= 0).all()
    assert abs(predicted - actual).sum() <= 1.1 * abs(naive - actual).sum()


def test_forecast_fits_trend_and_seasonality_but_ignores_spikes_and_future_data(spark):
    train_end = date(2024, 1, 28)

    def expected_count(day):
        return round(
            (200 + (day - train_end).days) * (0.5 if day.weekday() >= 5 else 1)
        )

    def run_forecast(future_count):
        days = [train_end - timedelta(n) for n in range(56)]
        counts = {day: expected_count(day) for day in days} | {
            train_end + timedelta(1): future_count
        }
        counts[days[3]] *= 3
        logs_df = make_logs_df(
            spark, [log_row(str(day)) for day, n in counts.items() for _ in range(n)]
        )
        forecast_df = forecast.forecast_requests(logs_df, train_end).where(
            "device = 'desktop'"
        )
        return dict(collect_sorted_rows(forecast_df.select("day", "forecast")))

    predictions = run_forecast(0)
    assert predictions == pytest.approx(
        {day: expected_count(day) for day in predictions}, rel=0.07
    )
    assert run_forecast(5000) == pytest.approx(predictions)


def test_forecast_uses_full_history_but_ignores_clock_reset_dates(spark):
    train_end = date(2024, 1, 28)

    def mean_forecast(days):
        logs_df = make_logs_df(spark, [log_row(str(day)) for day in days])
        forecast_df = forecast.forecast_requests(logs_df, train_end).where(
            "device = 'desktop'"
        )
        return forecast_df.agg(F.avg("forecast")).first()[0]

    recent_days = [train_end - timedelta(age) for age in range(14)] * 20
    old_days = [train_end - timedelta(age) for age in range(90, 120)] * 24
    clock_reset_days = [
        date(1970, 1, 1) + timedelta(offset) for offset in range(60)
    ] + [date(1, 1, 1)]
    assert mean_forecast(recent_days + clock_reset_days) == pytest.approx(20)
    assert mean_forecast(recent_days + old_days) != pytest.approx(20, abs=0.1)
    assert mean_forecast(old_days) == pytest.approx(24)


def test_templates_wildcard_ids_and_names_but_keep_literal_segments(spark):
    paths = [f"/items/{n}?from=mail" for n in range(30)] + [
        f"/items/{n}/photos" for n in range(9)
    ]
    paths += [f"/users/name{n}" for n in range(30)] + ["/users/me"] * 40
    paths += ["/help/faq", "/help/terms", "/", None]
    logs_df = make_logs_df(spark, [log_row(path=path) for path in paths])
    expected = [
        ("/", 1),
        ("/help/faq", 1),
        ("/help/terms", 1),
        ("/items/*", 30),
        ("/items/*/photos", 9),
        ("/users/*", 30),
        ("/users/me", 40),
    ]
    assert (
        collect_sorted_rows(
            templates.template_totals(logs_df).select("template", "requests")
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            templates.top_templates(logs_df).select("template", "value")
        )
        == expected
    )


def test_few_templates_cover_all_sample_requests(spark, sample_dir):
    templates_pdf = templates.mine_path_templates(spark, sample_dir).toPandas()
    [(request_count, page_count)] = fetch_sql_rows(
        "SELECT count(path), count(DISTINCT split_part(path, '?', 1)) FROM user_logs",
        sample_dir,
    )
    assert (templates_pdf.requests.sum(), templates_pdf.pages.sum()) == (
        request_count,
        page_count,
    )
    assert len(templates_pdf) < page_count / 20


def test_synthetic_attackers_have_highest_anomaly_scores(spark):
    rng = Random(8)
    lines = [
        line(
            at(rng.randrange(900)),
            f"person{n}",
            f"GET /{rng.randrange(5)}",
            referrer="x",
        )
        for n in range(300)
        for _ in range(rng.randint(1, 12))
    ]
    # The scanner probes and brute-force logins are synthetic test data.
    lines += [line(at(n), "scanner", f"GET /{n}.php", 404) for n in range(40)]
    lines += [
        line(at(n * 60), "guesser", "POST /login", 401, f"user{n}") for n in range(10)
    ]
    scores_df = anomalies.score_anomalies(
        build_behaviour_features(
            make_access_lines_df(spark, lines), ["ip_address", "day"]
        )
    )
    ranking = [
        address
        for _, address in collect_sorted_rows(scores_df.select("score", "ip_address"))
    ]
    assert len(ranking) == 302
    assert set(ranking[-2:]) == {"scanner", "guesser"}
