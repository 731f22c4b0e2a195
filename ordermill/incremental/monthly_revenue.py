"""Incremental updates to the monthly revenue mart, without rescanning historical orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import combine_money, round_money, split_money
from ordermill.incremental.job import ORDER_LEDGER, FactJob
from ordermill.models.fact import completed
from ordermill.models.marts import MONTH_KEYS
from ordermill.operators.totals import add_up
from ordermill.schemas import BIGINT, DOUBLE, INT, MART_SCHEMAS, STRING, build_schema
from ordermill.sources.loads import LoadTransaction, TableSpec

_MONTH_COLUMNS = ("order_year", "order_month")
_BUYER_KEY_SCHEMA = build_schema(
    order_year=INT, order_month=INT, region=STRING, customer_id=STRING
)
_SUBTOTALS_SCHEMA = build_schema(
    orders=BIGINT,
    priced=BIGINT,
    revenue_units=DOUBLE,
    revenue_micros=DOUBLE,
    profit_units=DOUBLE,
    profit_micros=DOUBLE,
)


def _aggregate_buyer_subtotals(fact: DataFrame) -> DataFrame:
    orders = completed(fact, *MONTH_KEYS).select(
        *_BUYER_KEY_SCHEMA.names,
        F.expr("bigint(order_id IS NOT NULL) AS orders"),
        F.expr("bigint(net_revenue IS NOT NULL) AS priced"),
        *split_money("net_revenue", "revenue"),
        *split_money("gross_profit", "profit"),
    )
    return add_up(_BUYER_KEY_SCHEMA.names, orders)


def _build_mart_rows(buyer_subtotals: DataFrame) -> DataFrame:
    totals = buyer_subtotals.groupBy(*MONTH_KEYS).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in _SUBTOTALS_SCHEMA.names),
        F.expr("count(DISTINCT customer_id) AS total_customers"),
    )
    return totals.withColumns(
        {
            "total_orders": F.col("orders"),
            "total_revenue": round_money(combine_money("revenue")),
            "total_profit": round_money(combine_money("profit")),
            "avg_order_value": round_money(
                F.try_divide(combine_money("revenue"), "priced")
            ),
        }
    )


class IncrementalMonthlyRevenue(FactJob):
    """Maintains a monthly revenue mart that matches a full recompute of all loaded batches, including rounding.

    Rounded totals and distinct counts are not additive, so each batch appends exact subtotals per
    month, region and customer. Only months with new orders are recomputed from those subtotals.
    """

    tables = ORDER_LEDGER | {
        "buyers": TableSpec(build_schema(_BUYER_KEY_SCHEMA, _SUBTOTALS_SCHEMA)),
        "mart_monthly_revenue": TableSpec(
            MART_SCHEMAS["mart_monthly_revenue"], keys=_MONTH_COLUMNS
        ),
    }

    def merge(self, load: LoadTransaction, batch: DataFrame) -> None:
        subtotals = _aggregate_buyer_subtotals(self.new_fact_rows(load, batch))
        # Sort by month so later loads can use Parquet statistics to skip unaffected months.
        new_subtotals = load.add(
            "buyers", subtotals.sortWithinPartitions(*_MONTH_COLUMNS)
        )
        months_by_year = (
            new_subtotals.groupBy("order_year")
            .agg(F.collect_set("order_month"))
            .collect()
        )
        if months_by_year:
            month_filter = " OR ".join(
                f"order_year = {year} AND order_month IN ({', '.join(map(str, months))})"
                for year, months in months_by_year
            )
            load.add(
                "mart_monthly_revenue",
                _build_mart_rows(load.read("buyers").filter(month_filter)),
            )

    def read(self) -> DataFrame:
        return self.log.snapshot().read("mart_monthly_revenue")
