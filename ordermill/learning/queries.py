"""Machine learning jobs that run on a folder of source tables.

Each job writes its model or result, and its ``evaluation.json``, to ``work_dir`` or a new scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.learning import cancellations, customer_value, demand, recommendations
from ordermill.learning.cancellations import CancellationModel
from ordermill.learning.clusters import ClusterModel, filter_clusterable_customers
from ordermill.learning.evaluation import Split, report_metrics
from ordermill.models import queries as tables
from ordermill.models.fact import detect_order_skew
from ordermill.models.staging import stage_orders
from ordermill.sources.raw import read_source
from ordermill.sources.scratch import materialize, create_scratch_folder
from ordermill.sources.tables import Layer


def customer_clusters(
    spark: SparkSession, source_dir: str, groups: int = 4, work_dir: str | None = None
) -> DataFrame:
    """Cluster customers by order frequency and order value, and save the model for assigning new customers."""
    layer = Layer(spark, work_dir or create_scratch_folder(spark, "clusters"))
    customers = materialize(
        filter_clusterable_customers(tables.mart_customer_segments(spark, source_dir))
    )
    model = ClusterModel.fit(customers, groups)
    model.save(layer.folder)
    return model.assign(customers)


def cancellation_model(
    spark: SparkSession,
    source_dir: str,
    split: Split = Split(),
    work_dir: str | None = None,
) -> DataFrame:
    """Fit a cancellation model on the training period, save it, and score the holdout orders."""
    layer = Layer(spark, work_dir or create_scratch_folder(spark, "cancellations"))
    orders = materialize(
        cancellations.get_labelled_orders(
            tables.enriched_orders(spark, source_dir, customers=True)
        )
    )
    model = CancellationModel.fit(orders.filter(split.is_past()))
    model.save(layer.folder)
    scores = model.score(orders.filter(split.is_held_out())).select(
        "order_id", "was_cancelled", "cancel_probability"
    )
    report_metrics(layer.folder, "cancellation_model", cancellations.evaluate(scores))
    return scores


def customer_value_forecast(
    spark: SparkSession,
    source_dir: str,
    split: Split = Split(),
    work_dir: str | None = None,
) -> DataFrame:
    """Predict each customer's spend after the cutoff from their orders before it."""
    layer = Layer(spark, work_dir or create_scratch_folder(spark, "customer-value"))
    orders = tables.enriched_orders(spark, source_dir)
    customers = tables.stg_customers(spark, source_dir)
    forecast = layer.store(
        "forecast", customer_value.forecast_spend(orders, customers, split)
    )
    report_metrics(
        layer.folder, "customer_value_forecast", customer_value.evaluate(forecast)
    )
    return forecast


def daily_orders_forecast(
    spark: SparkSession,
    source_dir: str,
    split: Split = demand.FOUR_WEEK_HOLDOUT,
    work_dir: str | None = None,
) -> DataFrame:
    """Forecast each region's daily completed orders after the cutoff."""
    layer = Layer(spark, work_dir or create_scratch_folder(spark, "demand"))
    orders = tables.enriched_orders(spark, source_dir, customers=True)
    forecast = layer.store("forecast", demand.forecast_orders(orders, split))
    report_metrics(layer.folder, "daily_orders_forecast", demand.evaluate(forecast))
    return forecast


def product_recommendations(
    spark: SparkSession,
    source_dir: str,
    count: int = 10,
    split: Split = Split(),
    work_dir: str | None = None,
) -> DataFrame:
    """Recommend available products that each customer had not purchased by the cutoff."""
    layer = Layer(spark, work_dir or create_scratch_folder(spark, "recommendations"))
    raw = read_source(spark, source_dir, "raw_orders")
    customers = tables.stg_customers(spark, source_dir)
    products = tables.stg_products(spark, source_dir)
    purchases = materialize(
        recommendations.build_purchases(
            stage_orders(raw), customers, products, split, detect_order_skew(raw)
        )
    )
    recs = layer.store(
        "recommendations",
        recommendations.recommend(purchases.filter("earlier"), products, count),
    )
    report_metrics(
        layer.folder,
        "product_recommendations",
        recommendations.evaluate(recs, purchases.filter("later")),
    )
    return recs
