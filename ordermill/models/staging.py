"""Staging: one clean row per order, customer and product.

The ``clean_*`` functions are row-level transformations, so they also work on updates and streams. The
``stage_*`` functions deduplicate by id before cleaning, keeping the first record ingested.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ordermill.functions.dates import day_name, is_weekend, parse_timestamp
from ordermill.functions.money import percent, round_money
from ordermill.functions.text import normalise_email, strip_text, title_case
from ordermill.operators.dedup import SOURCE_RANK, first_copies, first_of_few_copies

# Valid order statuses, and the shop's heuristic rates for estimating profit and imputing a missing cost.
ORDER_STATUSES = ("completed", "pending", "cancelled", "refunded")
ESTIMATED_PROFIT_RATE = 0.35
ESTIMATED_COST_RATE = 0.5


def has_known_status() -> Column:
    """Return whether an order's status exactly matches one of ``ORDER_STATUSES``; never null."""
    return F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False))


def has_negative_amount() -> Column:
    """Return whether an order's amount is negative; false for a null amount."""
    return F.expr("coalesce(amount < 0, false)")


def order_calendar_columns() -> dict[str, Column]:
    """Return the calendar columns derived from a parsed ``order_date``."""
    return {
        "order_year": F.year("order_date"),
        "order_month": F.month("order_date"),
        "order_quarter": F.quarter("order_date"),
        "order_dow": day_name("order_date"),
        "is_weekend": is_weekend("order_date"),
    }


def clean_orders(orders: DataFrame) -> DataFrame:
    """Drop orders with a negative amount or unknown status, fill missing values and add calendar and monetary columns.

    Orders with an unparseable date are kept, with a null date.
    """
    valid_orders = orders.filter(has_known_status() & ~has_negative_amount())
    cleaned = valid_orders.withColumns(
        {
            "order_date": parse_timestamp("order_date"),
            "unit_price": F.expr("nanvl(unit_price, NULL)"),
            "discount": F.expr("coalesce(nanvl(discount, NULL), 0D)"),
            "amount": F.expr("coalesce(nanvl(amount, NULL), 0D)"),
        }
    )
    measures = {
        "revenue": F.col("amount"),
        "profit": F.col("amount") * ESTIMATED_PROFIT_RATE,
    }
    return cleaned.withColumns(order_calendar_columns() | measures)


def clean_customers(customers: DataFrame) -> DataFrame:
    """Normalise name and email, parse the signup date, and default a null ``is_active`` to true."""
    return customers.withColumns(
        {
            "customer_name": title_case(strip_text("customer_name")),
            "email": normalise_email("email"),
            "signup_date": parse_timestamp("signup_date"),
            "is_active": F.expr("coalesce(is_active, true)"),
        }
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Clamp a negative price to 0, impute a missing cost from that price, and add the margin percentage."""
    price = F.expr("if(price < 0, 0D, nanvl(price, NULL))")
    cost = F.coalesce(F.expr("nanvl(cost, NULL)"), price * ESTIMATED_COST_RATE)
    return products.withColumns(
        {
            "price": price,
            "cost": cost,
            "is_available": F.expr("coalesce(is_available, true)"),
            "margin": round_money(percent(price - cost, price)),
        }
    )


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Keep and clean the first record per order. If it is invalid, drop the order even if a later record is valid."""
    return clean_orders(first_of_few_copies(raw_orders, "order_id"))


def stage_and_count_orders(
    raw_orders: DataFrame,
) -> tuple[DataFrame, Callable[[], int]]:
    """Return the staged orders and a function that counts the duplicates removed. Call it after writing the orders.

    The count comes from an ``Observation`` collected during staging and from file footers, so it needs no extra scan.
    """
    observation = Observation()
    deduplicated = first_of_few_copies(raw_orders, "order_id").drop(SOURCE_RANK)

    def count_duplicates() -> int:
        raw_count = raw_orders.count()
        return raw_count - observation.get["orders"] if raw_count else 0

    return (
        clean_orders(deduplicated.observe(observation, F.expr("count(*) AS orders"))),
        count_duplicates,
    )


def stage_customers(raw_customers: DataFrame, few_copies: bool = False) -> DataFrame:
    """Deduplicate and clean customers, keeping the first record per id.

    Set ``few_copies`` for a stored table with few duplicates to avoid shuffling most rows.
    """
    deduplicate = first_of_few_copies if few_copies else first_copies
    return clean_customers(deduplicate(raw_customers, "customer_id"))


def stage_products(raw_products: DataFrame, few_copies: bool = False) -> DataFrame:
    """Deduplicate and clean products, keeping the first record per id.

    Set ``few_copies`` for a stored table with few duplicates to avoid shuffling most rows.
    """
    deduplicate = first_of_few_copies if few_copies else first_copies
    return clean_products(deduplicate(raw_products, "product_id"))
