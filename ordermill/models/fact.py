"""The order fact table, with its three enrichment steps exposed for reports that need only some of them.

Guest accounts and best sellers are hot keys. The ``skew`` argument tells the lookup joins where to detect
them when the customer or product table is too large to broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import date_key
from ordermill.models.staging import order_calendar_columns
from ordermill.operators.dedup import INGEST_SEQ
from ordermill.operators.history import lookup_as_of
from ordermill.operators.joins import lookup
from ordermill.operators.skew import SkewConfig
from ordermill.operators.star import lookup_two_dimensions
from ordermill.schemas import MART_SCHEMAS

CUSTOMER_ATTRIBUTES = ("city", "region", "segment")
PRODUCT_ATTRIBUTES = ("category", "brand")

IS_COMPLETED = "status = 'completed'"
IS_CANCELLED = "status = 'cancelled'"


def detect_order_skew(stored_orders: DataFrame) -> SkewConfig:
    """Return the skew config for staged orders that are read or derived from a stored table."""
    return SkewConfig(stored_orders, INGEST_SEQ)


def with_revenue(orders: DataFrame) -> DataFrame:
    """Add the date key and the revenue measures to staged orders.

    ``amount`` is already discounted, and net revenue subtracts the discount again: two units at 500
    with 10% off have a net revenue of 800. This is the shop's established definition, and every
    published revenue figure depends on it.
    """
    return orders.withColumn("date_id", date_key("order_date")).selectExpr(
        "*",
        "amount AS gross_revenue",
        "unit_price * quantity * discount AS discount_amount",
        "amount - unit_price * quantity * discount AS net_revenue",
    )


def with_customers(
    df: DataFrame, customers: DataFrame, skew: SkewConfig | None = None
) -> DataFrame:
    """Add the customer's city, region and segment; null for an unknown customer."""
    return lookup(
        df,
        customers.selectExpr("customer_id", *CUSTOMER_ATTRIBUTES),
        "customer_id",
        skew=skew,
    )


def cost_measures(unit_cost: str) -> dict[str, str]:
    """Return SQL expressions for cost of goods sold and gross profit, given a product's unit cost."""
    return {
        "cogs": f"{unit_cost} * quantity",
        "gross_profit": f"net_revenue - {unit_cost} * quantity",
    }


def _with_costs(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {name: F.expr(sql) for name, sql in cost_measures("cost").items()}
    ).drop("cost")


def with_products(
    orders: DataFrame, products: DataFrame, skew: SkewConfig | None = None
) -> DataFrame:
    """Add the product's category and brand, cost of goods sold and gross profit; null for an unknown product."""
    joined = lookup(
        orders,
        products.selectExpr("product_id", *PRODUCT_ATTRIBUTES, "cost"),
        "product_id",
        skew=skew,
    )
    return _with_costs(joined)


def with_customers_as_of(
    orders: DataFrame, history: DataFrame, skew: SkewConfig | None = None
) -> DataFrame:
    """Add the customer's ``valid_from``, city, region and segment using a point-in-time join on the order date."""
    return lookup_as_of(
        orders, history, "customer_id", "order_date", CUSTOMER_ATTRIBUTES, skew
    )


def build_order_fact(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    skew: SkewConfig | None = None,
) -> DataFrame:
    """Build the fact table: one row per staged order of any status, with staged customer and product attributes.

    Derived order columns are computed after the joins to keep them out of the shuffle.
    """
    dimensions = {
        "customer_id": customers.selectExpr("customer_id", *CUSTOMER_ATTRIBUTES),
        "product_id": products.selectExpr("product_id", *PRODUCT_ATTRIBUTES, "cost"),
    }
    enriched = _with_costs(
        with_revenue(
            lookup_two_dimensions(orders, dimensions, skew).withColumns(
                order_calendar_columns()
            )
        )
    )
    return enriched.selectExpr(*MART_SCHEMAS["fact_orders"].names)


def completed(fact: DataFrame, *required_columns: str) -> DataFrame:
    """Filter to completed orders with no nulls in ``required_columns``. Only completed orders count as revenue."""
    return fact.filter(
        " AND ".join(
            [IS_COMPLETED, *(f"`{name}` IS NOT NULL" for name in required_columns)]
        )
    )


def if_completed(measure: str) -> str:
    """Return SQL for a measure that is null unless the order is completed, for aggregates over all statuses."""
    return f"if({IS_COMPLETED}, {measure}, NULL)"
