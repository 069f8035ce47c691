"""Last-touch attribution of orders to campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.statuses import is_success
from footfall.functions.times import DAY, seconds_between, to_utc_date
from footfall.functions.urls import substring_after
from footfall.operators.decode import filter_lines_containing, decode_requests
from footfall.operators.grouping import summarize
from footfall.operators.rolling import WEEK, explode_rolling_window
from footfall.operators.visits import CLIENT_KEYS
from footfall.scratch import materialize
from footfall.sources import datasets

CAMPAIGN_TAG = "utm_campaign="


def attribute_orders(
    lines: DataFrame, conversion_page: str = "/checkout/done", days: int = WEEK
) -> DataFrame:
    """Count each campaign's tagged requests and the orders that followed within ``days``.

    An order is a successful request for ``conversion_page``. It is attributed to the client's
    latest campaign landing at or before the same second. Unattributed orders have a null campaign.
    """
    requests = decode_requests(
        filter_lines_containing(lines, CAMPAIGN_TAG, conversion_page),
        *CLIENT_KEYS,
        "instant",
        "path",
        "page",
        "status",
    )
    tag = F.regexp_extract(
        substring_after("path", "?"), f"(?:^|&){CAMPAIGN_TAG}([^&]*)", 1
    )
    events = summarize(
        requests.withColumn("campaign", F.nullif(tag, F.lit(""))),
        [*CLIENT_KEYS, "instant", "campaign"],
        landings="count(campaign)",
        orders=F.count_if((F.col("page") == conversion_page) & is_success()),
    )
    events = materialize(events.filter("landings > 0 OR orders > 0"))
    landings = events.filter("landings > 0").select("campaign", "landings")
    totals = summarize(
        landings.unionByName(
            _join_orders_to_campaigns(events, days), allowMissingColumns=True
        ).fillna(0),
        ["campaign"],
        landings="sum(landings)",
        orders="sum(orders)",
    )
    return totals.selectExpr("*", "try_divide(orders, landings) AS orders_per_landing")


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute completed checkouts to the client's last campaign, with a one-week lookback."""
    return attribute_orders(datasets.access_lines(spark, data_dir))


def _join_orders_to_campaigns(events: DataFrame, days: int) -> DataFrame:
    """As-of join orders to landings, using a window over per-second rows for each client and day.

    Each day's last landing is carried forward to the later days in its attribution window.
    """
    per_second = summarize(
        events.withColumn("day", to_utc_date("instant")),
        [*CLIENT_KEYS, "day", "instant"],
        campaign="min(campaign)",
        orders="sum(orders)",
    )
    last_daily_landings = summarize(
        per_second.filter("campaign IS NOT NULL"),
        [*CLIENT_KEYS, "day"],
        campaign="max_by(campaign, instant)",
        instant="max(instant)",
    )
    carried_forward = explode_rolling_window(last_daily_landings, days + 1).filter(
        "age > 0"
    )
    window = Window.partitionBy(*CLIENT_KEYS, "day").orderBy("instant")
    last_landing = F.expr(
        "max(if(campaign IS NULL, NULL, struct(instant, campaign)))"
    ).over(window)
    joined = per_second.unionByName(
        carried_forward, allowMissingColumns=True
    ).withColumn("landing", last_landing)
    within_lookback = seconds_between("landing.instant", "instant") <= days * DAY
    attributed_campaign = F.when(within_lookback, F.col("landing.campaign")).alias(
        "campaign"
    )
    return joined.filter("orders > 0").select(attributed_campaign, "orders")
