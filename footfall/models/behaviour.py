"""Numeric behavioural features derived from client requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.agents import OTHER_DEVICE
from footfall.functions.statuses import is_forbidden_or_not_found
from footfall.functions.times import HOUR, MINUTE, period_number
from footfall.functions.urls import API_PATH_PREFIX, ASSET_PATH_PREFIX, is_direct
from footfall.operators.decode import decode_requests
from footfall.operators.grouping import summarize

# Pseudocount added to each client's requests, so that a single failure does not give a 100% rate.
PRIOR_REQUESTS = 3

_FIELDS = (
    "instant",
    "user_name",
    "http_verb",
    "page",
    "status",
    "bytes",
    "referrer",
    "device",
)


def build_behaviour_features(lines: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``requests`` and a ``traits`` struct of log-scaled metrics and rates for each group.

    Most features are normalized by request count, so a busy but ordinary client, such as a gateway,
    is an outlier in few of them. Approximate distinct counts keep this to a single aggregation
    with fixed-size state.
    """
    request_count = F.count("*")

    def approx_distinct(value: Column | str) -> Column:
        return F.approx_count_distinct(value, 0.15)

    def per_request(amount: Column) -> Column:
        return amount / (request_count + PRIOR_REQUESTS)

    def smoothed_rate(condition: Column) -> Column:
        return per_request(F.count_if(condition))

    page = F.col("page")
    features = {
        "volume": F.log(request_count),
        "pace": F.log(
            request_count / approx_distinct(period_number("instant", MINUTE))
        ),
        "hours": F.log(approx_distinct(period_number("instant", HOUR))),
        "variety": per_request(approx_distinct("page")),
        "accounts": per_request(approx_distinct(F.expr("nullif(user_name, '-')"))),
        "response_size": F.expr("log1p(coalesce(avg(bytes), 0))"),
        "misses": smoothed_rate(is_forbidden_or_not_found()),
        "failed_logins": smoothed_rate(F.expr("status = '401'")),
        "throttled": smoothed_rate(F.expr("status = '429'")),
        "other_verbs": smoothed_rate(F.expr("http_verb != 'GET'")),
        "no_assets": smoothed_rate(~page.startswith(ASSET_PATH_PREFIX)),
        "api_calls": smoothed_rate(page.startswith(API_PATH_PREFIX)),
        "robots_file": smoothed_rate(page == "/robots.txt"),
        "no_referrer": smoothed_rate(is_direct(F.col("referrer"))),
        "unknown_device": smoothed_rate(F.col("device") == OTHER_DEVICE),
    }
    feature_struct = F.struct(
        *(feature.alias(name) for name, feature in features.items())
    )
    return summarize(
        decode_requests(lines, *group_cols, *_FIELDS),
        group_cols,
        requests=request_count,
        traits=feature_struct,
    )
