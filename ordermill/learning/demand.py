"""Forecast daily completed orders per region.

Regional daily counts are too noisy to extrapolate, so the forecast is top-down: a shop-wide weekday
baseline from recent weeks, multiplied by the region's recent share of all orders. The baseline is a
median, which makes it robust to outliers such as sale days and outages.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.learning.evaluation import Split
from ordermill.models.dimensions import build_date_dimension
from ordermill.models.fact import completed
from ordermill.operators.joins import lookup
from ordermill.sources.scratch import checkpoint

FOUR_WEEK_HOLDOUT = Split(date(2022, 1, 1), date(2023, 12, 3), date(2023, 12, 31))

RECENT_WEEKS = 6
SHARE_HALF_LIFE_IN_DAYS = 45


def _compute_weekday_baseline(history: DataFrame, split: Split) -> DataFrame:
    """Compute the median order count per weekday over recent weeks. Days without orders count as 0."""
    first_day = max(split.cutoff - timedelta(weeks=RECENT_WEEKS, days=-1), split.start)
    recent_days = build_date_dimension(
        history.sparkSession, first_day, split.cutoff
    ).selectExpr("full_date AS day")
    totals = (
        history.filter(F.col("day") >= first_day)
        .groupBy("day")
        .agg(F.expr("sum(orders) AS orders"))
    )
    return (
        lookup(recent_days, totals, "day")
        .groupBy(F.weekday("day").alias("weekday"))
        .agg(F.expr("median(coalesce(orders, 0)) AS usual_orders"))
    )


def _compute_region_shares(history: DataFrame, cutoff: date) -> DataFrame:
    decay = F.pow(0.5, F.datediff(F.lit(cutoff), "day") / SHARE_HALF_LIFE_IN_DAYS)
    weights = history.groupBy("region").agg(
        F.sum(F.col("orders") * decay).alias("weight")
    )
    return weights.select(
        "region",
        F.try_divide("weight", weights.agg(F.sum("weight")).scalar()).alias("share"),
    )


def forecast_orders(fact: DataFrame, split: Split = FOUR_WEEK_HOLDOUT) -> DataFrame:
    """Return ``actual_orders`` and ``predicted_orders`` per holdout day for each region with order history."""
    daily_orders = checkpoint(
        completed(fact, "region")
        .groupBy("region", F.to_date("order_date").alias("day"))
        .agg(F.expr("count(*) AS orders"))
    )
    history = daily_orders.filter(split.is_past("day"))
    horizon = F.sequence(F.lit(split.cutoff + timedelta(days=1)), F.lit(split.end))
    region_days = _compute_region_shares(history, split.cutoff).withColumn(
        "day", F.explode(horizon)
    )
    baseline = _compute_weekday_baseline(history, split)
    forecast_inputs = lookup(
        region_days.withColumn("weekday", F.weekday("day")), baseline, "weekday"
    )
    return lookup(
        forecast_inputs, daily_orders.filter(split.is_held_out("day")), "region", "day"
    ).selectExpr(
        "region",
        "day AS forecast_date",
        "coalesce(orders, 0) AS actual_orders",
        "coalesce(share * usual_orders, 0D) AS predicted_orders",
    )


def evaluate(forecast: DataFrame) -> dict:
    """Compute error metrics over region-days, and the ratio of total predicted to total actual orders."""
    metrics = forecast.selectExpr(
        "sum(pow(predicted_orders - actual_orders, 2)) AS squared_error",
        "avg(abs(predicted_orders - actual_orders)) AS mean_absolute_error",
        "try_divide(sum(predicted_orders), sum(actual_orders)) AS predicted_over_actual",
    )
    return metrics.first().asDict()
