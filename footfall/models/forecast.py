"""Daily request forecasts per device class: linear trend with multiplicative weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.agents import DEVICES
from footfall.operators.grouping import count_by, summarize
from footfall.operators.rolling import WEEK, with_valid_day
from footfall.sources import datasets

# Cap daily counts at about this multiple of the weekday median, so spikes don't skew the trend.
SPIKE_FACTOR = 1.3
# Slope shrinkage, since a short history's slope is mostly noise. The slope is halved at about this
# many days of history, and shrinks less as the history grows.
TREND_DAYS = 3 * WEEK


def forecast_requests(
    logs: DataFrame, cutoff_date: date, horizon: int = 14, half_life: float = 6 * WEEK
) -> DataFrame:
    """Return actual, naive and forecast requests for the ``horizon`` days after ``cutoff_date``.

    The model is fitted on every day up to ``cutoff_date`` that has logged requests. Weights halve
    every ``half_life`` days, so spurious old dates caused by a clock reset have negligible effect.
    ``naive`` is a seasonal baseline that repeats the last week of history.
    """
    series = _build_daily_series(logs, cutoff_date, horizon)
    device_window = "OVER (PARTITION BY device)"
    weekday_window = f"OVER (PARTITION BY device, pmod(t, {WEEK}))"

    def weighted_mean(value: str, window: str) -> str:
        total_weight = f"sum(if({value} IS NULL, 0, weight)) {window}"
        return f"try_divide(sum(weight * {value}) {window}, {total_weight})"

    column_exprs = {
        "naive": f"max(if(t BETWEEN {1 - WEEK} AND 0, actual, NULL)) {weekday_window}",
        "known": "if(t <= 0 AND sum(actual) OVER (PARTITION BY t) > 0, actual, NULL)",
        "age": f"max(if(known IS NULL, NULL, t)) {device_window} - t",
        "weight": f"if(known IS NULL, 0, pow(0.5D, age / {half_life}D))",
        "usual": f"percentile(known, 0.5, ceil(1e6 * weight)) {weekday_window}",
        "rush": f"{SPIKE_FACTOR} * usual + 2 * sqrt(usual + 1)",
        "calm": "if(known > rush, rush, known)",
        "pattern": f"try_divide({weighted_mean('calm', weekday_window)}, {weighted_mean('calm', device_window)})",
        "level": "try_divide(calm, pattern)",
        "lag": f"t - {weighted_mean('if(level IS NULL, NULL, t)', device_window)}",
        "spread": f"sum(if(level IS NULL, 0, weight * lag * lag)) {device_window}",
        "slope": f"sum(weight * lag * level) {device_window} / (spread + {TREND_DAYS**3 / 12}D)",
        "forecast": f"greatest(0, coalesce(pattern, 1) * ({weighted_mean('level', device_window)} + slope * lag))",
    }
    for name, expr in column_exprs.items():
        series = series.withColumn(name, F.expr(expr))
    day = F.date_add(F.lit(cutoff_date), "t").alias("day")
    return series.filter("t > 0").select(day, "device", "actual", "naive", "forecast")


def forecast_device_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the two weeks after 28 January 2024 per device class, alongside the actuals."""
    return forecast_requests(datasets.user_logs(spark, data_dir), date(2024, 1, 28))


def _build_daily_series(logs: DataFrame, origin: date, horizon: int) -> DataFrame:
    """Count ``actual`` requests per ``device`` and day offset ``t`` from ``origin``.

    Covers days with data, the last week of history and the horizon, filling missing counts with 0.
    """
    daily = with_valid_day(
        count_by(logs.filter(F.col("device").isin(*DEVICES)), "date", "device")
    )
    counts = daily.select(
        F.datediff("day", F.lit(origin)).alias("t"), "device", "value"
    )
    required_days = logs.sparkSession.range(
        1 - WEEK, horizon + 1, numPartitions=1
    ).selectExpr("int(id)")
    zeros = (
        counts.select("t")
        .union(required_days)
        .select("t", F.explode(F.lit(list(DEVICES))), F.lit(0))
    )
    padded = counts.union(zeros).filter(F.col("t") <= horizon)
    return summarize(padded, ["device", "t"], actual="sum(value)")
