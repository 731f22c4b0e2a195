"""Tests for report behaviour not covered by the fixed-parameter SQL definitions."""

import pytest

from ordermill.plans.model import build_models
from ordermill.plans.warehouse import Warehouse
from ordermill.reports import dashboard, queries, restatements
from ordermill.reports.dashboard import Slice
from ordermill.session import settings, create_local_df
from ordermill.sources.raw import Sources
from ordermill.sources.tables import Layer
from tests.compare import (
    assert_rows,
    assert_same_rows,
    get_final_plan,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def tables(spark, messy_shop, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    build_models(Sources(spark, messy_shop).raw_tables(), warehouse)
    return dashboard.load_tables(warehouse.mart)


def test_filters_affect_only_filterable_widgets(tables):
    unfiltered_rows = set(collect_sorted_rows(dashboard.page(tables)))
    filtered_rows = set(
        collect_sorted_rows(dashboard.page(tables, Slice(2023, "Coast")))
    )
    assert {widget for widget, _, _ in unfiltered_rows ^ filtered_rows} == {
        "kpis",
        "monthly_trend",
        "monthly_orders",
        "revenue_by_region",
        "top_categories",
        "revenue_by_payment",
    }


def test_page_is_empty_when_layer_has_no_tables(spark, tmp_path):
    assert_rows(dashboard.page(dashboard.load_tables(Layer(spark, tmp_path))), [])


def test_precomputed_slices_match_filtered_kpis(tables):
    kpis_by_filter = {
        Slice(*row[:3]): row[3:]
        for row in collect_sorted_rows(dashboard.kpis_by_slice(tables["fact_orders"]))
    }
    for filters in (
        Slice(),
        Slice(2022),
        Slice(region=""),
        Slice(2023, "Coast", "Audio"),
    ):
        assert_rows(
            dashboard.kpis(tables["fact_orders"], filters), [kpis_by_filter[filters]]
        )


def test_empty_slice_has_zero_revenue_and_null_average(tables):
    unmatched_filter = Slice(region="Atlantis")
    assert_rows(
        dashboard.kpis(tables["fact_orders"], unmatched_filter), [(0, 0.0, None, 0)]
    )
    filtered_cards, unfiltered_cards = (
        dict(collect_sorted_rows(dashboard.kpi_cards(tables["fact_orders"], filters)))
        for filters in (unmatched_filter, Slice())
    )
    empty_cards = {
        "total_orders": "0",
        "total_revenue": "₹0.0M",
        "avg_order_value": None,
        "unique_customers": "0",
    }
    assert filtered_cards == unfiltered_cards | empty_cards


@pytest.mark.parametrize(
    "report",
    [
        "kpis",
        "monthly_trend",
        "revenue_by_region",
        "revenue_by_payment",
        "top_categories",
    ],
)
def test_report_from_sources_matches_report_from_stored_fact(
    spark, messy_shop, tables, report
):
    for filters in (Slice(), Slice(2022, "Highlands", "Décor")):
        expected_df = getattr(dashboard, report)(tables["fact_orders"], filters)
        assert_same_rows(
            getattr(queries, report)(spark, messy_shop, filters), expected_df
        )


def test_filtered_kpis_prune_partitions_and_columns_and_push_down_predicates(
    spark, tables
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            dashboard.kpis(tables["fact_orders"], Slice(2023, "Coast"))
        )
    assert "= 2023)], PushedFilters" in plan
    assert "EqualTo(region,Coast)" in plan
    assert (
        "ReadSchema: struct<customer_id:string,net_revenue:double,status:string,region:string>"
        in plan
    )


def test_shares_are_null_for_zero_total_revenue_and_ties_break_alphabetically(spark):
    rows = [
        ("completed", name, name, revenue)
        for name, revenue in (("b", 0.1), ("b", 0.2), ("a", 0.3), ("c", -0.6))
    ]
    fact = create_local_df(
        spark, rows, "status string, region string, category string, net_revenue double"
    )
    assert_rows(
        dashboard.revenue_by_region(fact),
        [("a", 0.3, None), ("b", 0.3, None), ("c", -0.6, None)],
    )
    assert_rows(dashboard.top_categories(fact, count=1), [("a", 0.3, 1)])


def test_versions_are_compared_by_key_with_null_safe_equality(spark):
    before = create_local_df(
        spark, [("same", None), ("moved", 1), ("gone", 2)], "id string, total int"
    )
    after = create_local_df(
        spark, [("same", None), ("moved", None), ("new", 3)], "id string, total int"
    )
    assert_rows(
        restatements.compare_versions(before, after, ["id"], {"total": "total"}),
        [
            ("same", "unchanged", None, None),
            ("moved", "changed", 1, None),
            ("gone", "removed", 2, None),
            ("new", "added", None, 3),
        ],
    )
