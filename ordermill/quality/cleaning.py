"""Count the values that staging changes without rejecting the row. A spike indicates that a source has changed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.models.staging import stage_customers, stage_orders, stage_products
from ordermill.quality.rules import nan_as_null
from ordermill.session import union_all
from ordermill.sources.raw import ShopTables


def _count_cleaning_changes(
    raw_df: DataFrame,
    staging_fn: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
) -> DataFrame:
    """Count changes per column, carrying the raw values through staging as extra columns to avoid a join."""
    staged_df = staging_fn(
        nan_as_null(raw_df).withColumns(
            {f"raw_{name}": F.col(name) for name in columns}
        )
    )

    def build_counts_expr(name: str) -> str:
        same_type = raw_df.schema[name].dataType == staged_df.schema[name].dataType
        changed_expr = f"raw_{name} <> {name}" if same_type else "false"
        return (
            f"struct('{name}' AS column_name, count(*) AS row_count,"
            f" count_if(raw_{name} IS NULL AND {name} IS NOT NULL) AS filled,"
            f" count_if({changed_expr}) AS corrected,"
            f" count_if(raw_{name} IS NOT NULL AND {name} IS NULL) AS unreadable)"
        )

    return staged_df.selectExpr(
        f"inline(array({', '.join(map(build_counts_expr, columns))}))"
    )


def count_staging_changes(raw_tables: ShopTables) -> DataFrame:
    """Count the ``filled``, ``corrected`` and ``unreadable`` values in each column that staging cleans."""
    orders_df, customers_df, products_df = raw_tables
    changes_by_table = {
        "stg_orders": _count_cleaning_changes(
            orders_df, stage_orders, ["order_date", "discount", "amount"]
        ),
        "stg_customers": _count_cleaning_changes(
            customers_df,
            stage_customers,
            ["customer_name", "email", "signup_date", "is_active"],
        ),
        "stg_products": _count_cleaning_changes(
            products_df, stage_products, ["price", "cost", "is_available"]
        ),
    }
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in changes_by_table.items()
    )
