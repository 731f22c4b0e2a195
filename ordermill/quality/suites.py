"""Data quality rule suites for the source and mart tables."""

from ordermill.models.staging import ORDER_STATUSES
from ordermill.quality.rules import (
    AcceptedValues,
    HasColumn,
    InRange,
    NonEmpty,
    NotNull,
    Rule,
    Unique,
)

# Source columns that must be present and non-null.
REQUIRED_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "amount",
    "order_date",
)
REQUIRED_CUSTOMER_COLUMNS = ("customer_id", "customer_name", "city", "region")
REQUIRED_PRODUCT_COLUMNS = ("product_id", "product_name", "category", "price")


def _build_source_rules(required_columns: tuple[str, ...]) -> tuple[Rule, ...]:
    return (
        NonEmpty(),
        *map(HasColumn, required_columns),
        *map(NotNull, required_columns),
    )


SOURCE_RULES = {
    "raw_orders": _build_source_rules(REQUIRED_ORDER_COLUMNS),
    "raw_customers": _build_source_rules(REQUIRED_CUSTOMER_COLUMNS),
    "raw_products": _build_source_rules(REQUIRED_PRODUCT_COLUMNS),
    "order_feed": _build_source_rules(REQUIRED_ORDER_COLUMNS),
    "customer_updates": _build_source_rules(REQUIRED_CUSTOMER_COLUMNS),
    "product_updates": _build_source_rules(REQUIRED_PRODUCT_COLUMNS),
}

ORDER_RANGE_RULES = (InRange("quantity", 1, 100), InRange("discount", 0, 1))

# Shared by the fact table and raw orders. Only raw orders have an amount column.
ORDER_RULES = (
    NonEmpty(),
    NotNull("order_id"),
    NotNull("customer_id"),
    NotNull("product_id"),
    NotNull("amount"),
    Unique("order_id"),
    AcceptedValues("status", ORDER_STATUSES),
    *ORDER_RANGE_RULES,
)

MART_RULES = {
    "fact_orders": ORDER_RULES,
    "dim_customers": (
        NonEmpty(),
        NotNull("customer_id"),
        NotNull("customer_name"),
        NotNull("region"),
        Unique("customer_id", where="is_current"),
    ),
    "dim_products": (
        NonEmpty(),
        NotNull("product_id"),
        NotNull("product_name"),
        NotNull("category"),
        Unique("product_id"),
        InRange("price", 0, 500_000),
    ),
    "dim_date": (
        NonEmpty(),
        NotNull("date_id"),
        NotNull("full_date"),
        Unique("date_id"),
    ),
    "mart_monthly_revenue": (
        NonEmpty(),
        NotNull("order_year"),
        NotNull("order_month"),
        NotNull("total_revenue"),
    ),
}

# Rules for the two remaining marts, applied when auditing a mart layer.
AUDIT_RULES = {
    "mart_customer_segments": (
        NonEmpty(),
        NotNull("customer_id"),
        NotNull("total_spent"),
    ),
    "mart_product_performance": (
        NonEmpty(),
        NotNull("product_id"),
        NotNull("total_revenue"),
    ),
}
