"""Customer analytics: cohort retention, RFM scores, CLV and segment transitions, and purchase flows."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.money import combine_money, money_sum, split_money
from ordermill.models.fact import completed
from ordermill.operators.dedup import INGEST_SEQ
from ordermill.operators.joins import lookup
from ordermill.operators.ordering import with_previous_row, with_quantile_scores
from ordermill.operators.totals import add_up
from ordermill.sources.scratch import materialize


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts, defined by month of first purchase.

    Orders are pre-aggregated by customer and month, so each window partition has at most one row per month.
    """
    orders = completed(fact, "customer_id", "order_date").select(
        "customer_id",
        F.expr("trunc(order_date, 'month') AS month"),
        *split_money("net_revenue", "revenue"),
    )
    activity = add_up(["customer_id", "month"], orders).withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohort_activity = activity.selectExpr(
        "cohort_month",
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS months_since",
        "1L AS active_customers",
        "revenue_units",
        "revenue_micros",
    )
    cohorts = add_up(["cohort_month", "months_since"], cohort_activity).withColumn(
        "cohort_size",
        F.first("active_customers").over(
            Window.partitionBy("cohort_month").orderBy("months_since")
        ),
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        F.expr("active_customers / cohort_size AS retention"),
        combine_money("revenue").alias("revenue"),
    )


def rfm_scores(customer_mart: DataFrame, as_of: date) -> DataFrame:
    """Assign recency, frequency and monetary quintile scores (1 to 5) to each customer with a dated order."""
    rfm_metrics = customer_mart.filter("last_order IS NOT NULL").select(
        "customer_id",
        F.datediff(F.lit(as_of), "last_order").alias("recency_days"),
        "total_orders",
        "total_spent",
    )
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("total_orders"),
        "monetary_score": F.col("total_spent"),
    }
    return with_quantile_scores(materialize(rfm_metrics), measures, levels=5)


def clv_bucket_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize lifetime-value bucket transitions between two mart snapshots, for the customers in ``after``.

    The bucket is ``none`` for a spend of 0 or less, and ``absent`` for a customer missing from ``before``.
    """

    def select_buckets(mart: DataFrame, suffix: str, *extra_columns: str) -> DataFrame:
        return mart.selectExpr(
            "customer_id",
            *extra_columns,
            f"coalesce(clv_bucket, 'none') AS bucket_{suffix}",
            f"total_spent AS spent_{suffix}",
        )

    return (
        lookup(
            select_buckets(after, "after", "segment"),
            select_buckets(before, "before"),
            "customer_id",
        )
        .fillna({"bucket_before": "absent"})
        .groupBy("segment", "bucket_before", "bucket_after")
        .agg(
            F.expr("count(*) AS customers"),
            money_sum("spent_before").alias("spent_before"),
            money_sum("spent_after").alias("spent_after"),
        )
    )


def segment_transitions(history: DataFrame) -> DataFrame:
    """Count the segment changes in a customer history by quarter, previous segment and new segment."""
    version_window = Window.partitionBy("customer_id").orderBy("valid_from")
    return (
        history.withColumn("earlier", F.lag(F.struct("segment")).over(version_window))
        .filter("earlier IS NOT NULL AND NOT earlier.segment <=> segment")
        .selectExpr(
            "customer_id",
            "year(valid_from) AS move_year",
            "quarter(valid_from) AS move_quarter",
            "earlier.segment AS from_segment",
            "segment AS to_segment",
        )
        .groupBy("move_year", "move_quarter", "from_segment", "to_segment")
        .agg(
            F.expr("count(*) AS moves"),
            F.expr("count(DISTINCT customer_id) AS customers"),
        )
    )


def purchase_flows(orders: DataFrame) -> DataFrame:
    """Count category transitions between each customer's consecutive purchases, with the average gap in days.

    ``orders`` must be fact rows that include ``ingest_seq``, the tiebreaker for purchases with the same timestamp.
    """
    purchases = completed(orders, "customer_id", "order_date", "category").select(
        "customer_id", "order_date", INGEST_SEQ, "category"
    )
    return (
        with_previous_row(purchases, "customer_id", ["order_date", INGEST_SEQ])
        .filter("previous IS NOT NULL")
        .groupBy(
            F.col("previous.category").alias("from_category"),
            F.col("category").alias("to_category"),
        )
        .agg(
            F.expr("count(*) AS purchases"),
            F.expr("count(DISTINCT customer_id) AS customers"),
            F.expr("avg(datediff(order_date, previous.order_date)) AS avg_gap_days"),
        )
    )
