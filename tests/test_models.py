"""Tests for the data model, using small inputs with hand-computed expected results."""

import logging
from datetime import date, datetime

from ordermill.models import marts, queries
from ordermill.models.dimensions import build_date_dimension
from ordermill.models.fact import build_order_fact
from ordermill.models.staging import stage_customers, stage_orders, stage_products
from ordermill.schemas import MART_SCHEMAS
from tests.compare import (
    assert_matches_reference,
    assert_rows,
    assert_same_rows,
    get_final_plan,
)
from tests.shops import NAN, make_customer, make_order, make_product, source


def make_fact(
    spark, orders, customers=(make_customer(1),), products=(make_product(1),)
):
    return build_order_fact(
        stage_orders(source(spark, "raw_orders", orders)),
        stage_customers(source(spark, "raw_customers", list(customers))),
        stage_products(source(spark, "raw_products", list(products))),
    )


def test_staging_drops_order_when_first_record_is_invalid(spark):
    raw_orders = [
        make_order(2, "negative"),
        make_order(1, "negative", amount=-1.0),
        make_order(3, "shouting", status="COMPLETED"),
        make_order(4, "shouting"),
        make_order(5, "kept", amount=NAN, discount=None, unit_price=NAN),
        make_order(6, "kept", amount=-1.0),
    ]
    staged_df = stage_orders(source(spark, "raw_orders", raw_orders))
    assert_rows(
        staged_df.select("order_id", "amount", "discount", "unit_price"),
        [("kept", 0.0, 0.0, None)],
    )


def test_staging_keeps_order_with_unparseable_date(spark):
    staged_df = stage_orders(
        source(
            spark,
            "raw_orders",
            [make_order(1, "a"), make_order(2, "b", order_date="2023-02-30")],
        )
    )
    assert_rows(
        staged_df.select(
            "order_id",
            "order_year",
            "order_quarter",
            "order_dow",
            "is_weekend",
            "profit",
        ),
        [("a", 2023, 1, "Sunday", True, 35.0), ("b", None, None, None, False, 35.0)],
    )


def test_staging_logs_removed_duplicate_count(spark, tidy_shop, caplog):
    with caplog.at_level(logging.INFO, "ordermill"):
        queries.stg_orders(spark, tidy_shop)
    assert "1 duplicate" in caplog.text


def test_prices_are_clipped_before_costs_are_imputed(spark):
    raw_products = [
        make_product(1, "plain", price=500.0, cost=300.0),
        make_product(2, "no cost", price=1500.0, cost=NAN, is_available=None),
        make_product(3, "negative", price=-5.0, cost=None, is_available=False),
        make_product(4, "no price", price=None, cost=None),
    ]
    staged_df = stage_products(source(spark, "raw_products", raw_products))
    assert_rows(
        staged_df.select("product_id", "price", "cost", "margin", "is_available"),
        [
            ("plain", 500.0, 300.0, 40.0, True),
            ("no cost", 1500.0, 750.0, 50.0, True),
            ("negative", 0.0, 0.0, None, False),
            ("no price", None, None, None, True),
        ],
    )


def test_net_revenue_applies_discount_a_second_time(spark, tidy_shop):
    fact_df = queries.fact_orders(spark, tidy_shop)
    measures = (
        "date_id",
        "gross_revenue",
        "discount_amount",
        "net_revenue",
        "cogs",
        "gross_profit",
    )
    assert_rows(
        fact_df.filter("order_id = 'O1'").select(*measures),
        [(20230115, 900.0, 100.0, 800.0, 600.0, 200.0)],
    )

    order_date = datetime(2023, 1, 15)
    assert_rows(
        marts.monthly_revenue(fact_df), [(2023, 1, "Coast", 1, 800.0, 200.0, 800.0, 1)]
    )
    assert_rows(
        marts.customer_segments(fact_df),
        [("C1", "Standard", "Coast", 1, 800.0, 800.0, order_date, order_date, "Low")],
    )
    assert_rows(
        marts.product_performance(fact_df),
        [("P1", "Audio", "Hush", 1, 2, 800.0, 200.0, 500.0, 0.1, 25.0, 1)],
    )


def test_unmatched_products_have_no_profit_and_unmatched_customers_have_no_region(
    spark,
):
    orders = [
        make_order(1, "a", product_id="P1 "),
        make_order(2, "b", customer_id="c1"),
        make_order(3, "c", customer_id=None),
    ]
    fact_df = make_fact(
        spark,
        orders,
        customers=[make_customer(1), make_customer(2), make_customer(3, None)],
    )
    assert fact_df.count() == 3
    assert_rows(
        marts.monthly_revenue(fact_df), [(2023, 1, "Coast", 1, 100.0, 0.0, 100.0, 1)]
    )


def test_clv_bucket_upper_bounds_are_inclusive(spark):
    boundary_buckets = {
        0.0: None,
        10_000.0: "Low",
        50_000.0: "Medium",
        200_000.0: "High",
    }
    buckets = boundary_buckets | {
        0.01: "Low",
        10_000.01: "Medium",
        50_000.01: "High",
        200_000.01: "Platinum",
    }
    orders = [
        make_order(n, f"O{n}", customer_id=f"C{n}", amount=spend)
        for n, spend in enumerate(buckets)
    ]
    fact_df = make_fact(
        spark,
        orders,
        customers=[make_customer(n, f"C{n}") for n in range(len(buckets))],
    )
    assert_rows(
        marts.customer_segments(fact_df).select("total_spent", "clv_bucket"),
        buckets.items(),
    )


def test_tied_products_get_average_rank_rounded_down(spark):
    revenues = [100.0, 90.0, 90.0, 90.0, 50.0, 50.0, 10.0]
    ranks = [1, 3, 3, 3, 5, 5, 7]
    orders = [
        make_order(n, f"O{n}", product_id=f"P{n}", amount=revenue)
        for n, revenue in enumerate(revenues)
    ]
    fact_df = make_fact(
        spark, orders, products=[make_product(n, f"P{n}") for n in range(len(revenues))]
    )
    assert_rows(
        marts.product_performance(fact_df).select("total_revenue", "revenue_rank"),
        zip(revenues, ranks),
    )


def test_product_totals_handle_quantity_overflow_and_nulls(spark):
    orders = [make_order(n, f"O{n}", quantity=2**62) for n in (1, 2)] + [
        make_order(3, "O3", product_id="P2", quantity=None)
    ]
    fact_df = make_fact(
        spark, orders, products=[make_product(1, "P1"), make_product(2, "P2")]
    )
    assert_rows(
        marts.aggregate_product_totals(fact_df).select("product_id", "total_qty"),
        [("P1", None), ("P2", 0)],
    )


def test_customer_join_is_equivalent_before_and_after_aggregation(spark, messy_shop):
    segments_df = marts.customer_segments(queries.fact_orders(spark, messy_shop))
    assert_same_rows(segments_df, queries.mart_customer_segments(spark, messy_shop))


def test_date_dimension_covers_three_years(spark, empty_shop):
    dim_date_df = build_date_dimension(spark)
    count_exprs = (
        "count(DISTINCT date_id)",
        "count_if(is_weekend)",
        "count_if(is_month_end)",
        "count_if(is_quarter_end)",
    )
    assert_rows(dim_date_df.selectExpr(*count_exprs), [(1096, 314, 36, 12)])
    start_date = date(2022, 1, 1)
    assert dim_date_df.first() == (
        20220101,
        start_date,
        2022,
        1,
        1,
        "January",
        52,
        1,
        "Saturday",
        True,
        False,
        False,
    )
    assert dim_date_df.schema.toNullable() == MART_SCHEMAS["dim_date"]
    assert_matches_reference(dim_date_df, "dim_date", empty_shop)


def test_fact_shuffles_each_source_once_without_python_udfs(spark, sample_shop):
    plan = get_final_plan(queries.fact_orders(spark, sample_shop))
    assert plan.count("Exchange hashpartitioning") == 3
    assert "Python" not in plan
