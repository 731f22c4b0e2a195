"""Forecast each customer's future spend.

To account for churn, an order's weight decays exponentially with age. Predicted spend is the product of
the customer's decayed order count, the subsequent orders per unit of that count in a backtest one year
earlier, and the customer's smoothed average order value. The same backtest selects the decay half-life.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import money_sum
from ordermill.learning.evaluation import Split, rank_correlation
from ordermill.models.fact import completed
from ordermill.operators.joins import semi_join
from ordermill.sources.scratch import materialize

HALF_LIVES_IN_DAYS = (15, 30, 60, 120)

# Prior weight, in orders, for shrinking a customer's average order value towards the global mean.
PRIOR_ORDERS = 10


def _decayed_order_count(cutoff: date, half_life: int) -> Column:
    age_days = f"datediff(DATE '{cutoff}', order_date)"
    return F.expr(
        f"sum(if({age_days} >= 0, exp(ln(0.5) * {age_days} / {half_life}), 0))"
    )


def _aggregate_customer_histories(fact: DataFrame, split: Split) -> DataFrame:
    backtest_split = split.rehearsal()
    orders = (
        completed(fact, "customer_id")
        .filter(split.covers())
        .withColumn("is_past", split.is_past())
    )
    has_finite_past_revenue = "is_past AND abs(net_revenue) < double('inf')"
    return (
        orders.groupBy("customer_id")
        .agg(
            F.count_if("is_past").alias("past_orders"),
            F.bool_or(backtest_split.is_past()).alias("in_rehearsal"),
            F.count_if(backtest_split.is_held_out()).alias("rehearsal_orders"),
            F.expr(f"count_if({has_finite_past_revenue}) AS valued_orders"),
            money_sum(
                f"if({has_finite_past_revenue}, greatest(net_revenue, 0), NULL)"
            ).alias("value"),
            money_sum("if(is_past, net_revenue, NULL)").alias("past_spent"),
            money_sum("if(is_past, NULL, net_revenue)").alias("actual_spent"),
            *(
                _decayed_order_count(split.cutoff, days).alias(f"now_{days}")
                for days in HALF_LIVES_IN_DAYS
            ),
            *(
                _decayed_order_count(backtest_split.cutoff, days).alias(f"then_{days}")
                for days in HALF_LIVES_IN_DAYS
            ),
        )
        .filter("past_orders > 0")
    )


def _calibrate(histories: DataFrame) -> tuple[int, float]:
    """Return the best half-life in the backtest and its ratio of subsequent orders to decayed order count.

    Correlation is measured on a log scale so that an outlier such as a guest account cannot dominate it.
    """

    def build_score_expr(days: int) -> str:
        log_activity = f"log1p(then_{days})"
        log_orders = "log1p(rehearsal_orders)"
        corr = f"try_divide(covar_pop({log_activity}, {log_orders}), stddev_pop({log_activity}) * stddev_pop({log_orders}))"
        return f"struct(coalesce({corr}, 0D), {days}, coalesce(try_divide(sum(rehearsal_orders), sum(then_{days})), 1D))"

    backtest_histories = histories.filter("in_rehearsal")
    _, half_life, orders_per_activity = max(
        backtest_histories.selectExpr(
            *map(build_score_expr, HALF_LIVES_IN_DAYS)
        ).first()
    )
    return half_life, orders_per_activity


def forecast_spend(
    fact: DataFrame, customers: DataFrame, split: Split = Split()
) -> DataFrame:
    """Return ``past_spent``, ``actual_spent`` and ``predicted_spent`` for known customers who bought before the cutoff.

    Orders after the cutoff do not leak into the prediction.
    """
    histories = materialize(
        semi_join(_aggregate_customer_histories(fact, split), customers, "customer_id")
    )
    half_life, orders_per_activity = _calibrate(histories)
    global_mean = histories.selectExpr(
        "coalesce(try_divide(sum(value), sum(valued_orders)), 0D)"
    ).first()[0]
    smoothed_order_value = (F.col("value") + PRIOR_ORDERS * global_mean) / (
        F.col("valued_orders") + PRIOR_ORDERS
    )
    predicted_spend = (
        F.col(f"now_{half_life}") * orders_per_activity * smoothed_order_value
    )
    return histories.select(
        "customer_id",
        "past_spent",
        "actual_spent",
        predicted_spend.alias("predicted_spent"),
    )


def evaluate(forecast: DataFrame) -> dict:
    """Return the rank correlation, mean absolute error and ratio of total predicted to total actual spend."""
    metrics = forecast.selectExpr(
        "count(*) AS customers",
        "avg(abs(predicted_spent - actual_spent)) AS mean_absolute_error",
        "try_divide(sum(predicted_spent), sum(actual_spent)) AS predicted_over_actual",
    )
    correlation = rank_correlation(
        forecast, "customer_id", "predicted_spent", "actual_spent"
    )
    return metrics.first().asDict() | {"rank_correlation": correlation}
